"""Ranked search in made-up documents against scores worked out one by one."""

import math
import random
import re
from collections import Counter

import pytest

from ledgerlake.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain_search(docs, items, top):
    held = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs]
    held = [h for h in held if h[2]]
    n, total, df = len(held), sum(h[2] for h in held), Counter(t for h in held for t in h[1])
    rows = []
    for item, text in items:
        scores = []
        for doc, counts, size in held:
            m = 100 - 25 + (25 * size * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
                        for t in terms(text) if t in counts)
            if score > 0:
                scores.append((-score, doc is not None, doc or 0, doc))
        rows += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("bucket_bytes,bundle,top", [(1 << 20, 1000, 20), (2000, 7, 3)])
def test_search_matches_scores_worked_out_one_by_one(spark, documents, monkeypatch, bucket_bytes, bundle, top):
    monkeypatch.setattr(ranked_search, "BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(ranked_search, "BUNDLE", bundle)
    rng = random.Random(1)
    vocabulary = [f"w{i}" if i % 9 else f"É{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]

    def prose(n):
        return " ".join(rng.choices(vocabulary, weights, k=n))

    docs = [(i, prose(rng.choice([1, 5, 40, 200]))) for i in range(400)] + [(1000 + i, "W250, w251 w0") for i in range(60)]
    docs += [(None, "w250 w7"), (3, "w250 w251"), (3, "w250 w251"), (2000, None), (2001, ""), (2002, "--")]
    items = [(i, prose(rng.choice([2, 10, 30]))) for i in range(12)] + [(50, "w250 w250 w0"), (51, None), (52, "unheard"), (50, "w3")]
    queries = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(map(tuple, ranked_search.search(documents(*docs), queries, top).collect()), key=str)
    assert got == plain_search(docs, items, top)
    assert ranked_search.search(documents(*docs).limit(0), queries).count() == 0
    assert ranked_search.search(documents(*docs), queries.limit(0)).count() == 0
