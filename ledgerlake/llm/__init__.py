"""Preparation of language-model training data: cleaning, deduplication,
decontamination, tokenisation, chat rendering and sharding of documents.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables. Nothing else in the library imports this subpackage.
"""
