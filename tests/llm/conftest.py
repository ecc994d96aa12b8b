"""Helpers for tests of the training-data operators, whose rows the tests make up."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="session")
def documents(spark):
    """Makes documents with every column of the table, and one whose name an operator might use."""

    def make(*rows):
        return spark.createDataFrame(
            [(i, t, "en", "made-up", None if t is None else len(t), "clash") for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars long, bits string")

    return make
