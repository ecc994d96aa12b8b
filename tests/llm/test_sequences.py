"""Packed sequences of made-up documents."""

import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlake.llm import sequences


@pytest.fixture(scope="module")
def byte_tokenizer(tokenizer_file):
    return Path(tokenizer_file).with_name("byte_bpe_50k.json").read_text(encoding="utf-8")


@pytest.mark.parametrize("lengths", [
    [1], [64], [3, 5, 64, 65, 1000], [33] * 50, [22] * 100, [1] * 500, [random.Random(1).randint(1, 150) for _ in range(900)]])
def test_every_id_is_packed_once(lengths):
    packer, made = sequences.Packer(64, waiting=3), []
    documents = [np.arange(n, dtype="<u4") for n in lengths]
    for doc, ids in enumerate(documents):
        made += packer.add(doc, ids)
    assert all(sequences._size(s) == 64 for s in made)
    last = list(packer.finish())
    sizes = [sequences._size(s) for s in last]
    assert all(n == 64 or n.bit_count() == 1 for n in sizes) and sum(n < 64 for n in sizes) <= 6
    pieces = sorted((doc, start, ids.tolist(), total) for s in made + last for doc, start, ids, total in s)
    for doc, ids in enumerate(documents):
        own = [p for p in pieces if p[0] == doc]
        assert [i for p in own for i in p[2]] == ids.tolist() and all(p[1] == p[2][0] and p[3] == len(ids) for p in own)


def test_most_documents_stay_whole():
    rng, packer, made = random.Random(5), sequences.Packer(), []
    for doc in range(5000):
        made += packer.add(doc, np.zeros(int(rng.lognormvariate(6, 1)) + 1, "<u4"))
    made += packer.finish()
    pieces = {}
    for s in made:
        for doc, *_ in s:
            pieces[doc] = pieces.get(doc, 0) + 1
    assert sum(n == 1 for n in pieces.values()) > 0.7 * len(pieces)


def test_documents_are_packed_with_the_librarys_ids(documents, byte_tokenizer):
    made = ["", None, "It's  a <|endoftext|> test\n\n x", "é漢字 ½ ²́ \x1c \x85", "😀" * 9, "word " * 5000, "a" * 3000, " " * 3000]
    docs = documents(*enumerate(made), (2, "again"), (None, "no id"))
    rows = sequences.pack_documents(docs, byte_tokenizer, end_id=1).collect()
    tokenizer = Tokenizer.from_str(byte_tokenizer)
    want = sorted([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in [*made, "again", "no id"])
    got, own = [], {}
    for r in rows:
        own.setdefault((r.doc_id, r.doc_tokens), []).append(r)
    for (_, total), pieces in own.items():
        pieces.sort(key=lambda r: r.start)
        got.append([i for r in pieces for i in np.frombuffer(r.ids, "<u4").tolist()])
        assert len(got[-1]) == total and [r.start for r in pieces] == [
            sum(len(p.ids) // 4 for p in pieces[:i]) for i in range(len(pieces))]
    assert sorted(got) == want
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + len(r.ids) // 4
    assert all(n == 2048 or n < 2048 and n.bit_count() == 1 for n in filled.values())
    assert sequences.pack_documents(docs.limit(0), byte_tokenizer, end_id=1).count() == 0
