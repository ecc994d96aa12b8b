"""Decontamination and shared passages against plain versions over made-up words."""

import random

import numpy as np

from ledgerlake.llm import decontaminate, passages
from ledgerlake.llm.fm_index import FmIndex


def prose(seed, n):
    rng = random.Random(seed)
    return [f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.randrange(500)}" for _ in range(n)]


def test_index_finds_and_locates_every_occurrence():
    rng = random.Random(1)
    for _ in range(100):
        text = [rng.randint(1, 4) for _ in range(rng.randint(1, 90))]
        size = rng.randint(1, 4)
        phrases = np.array([[rng.randint(1, 6) for _ in range(size)] for _ in range(12)])
        index = FmIndex(np.array(text))
        found, low, high = index.search(phrases)
        got = {int(i): sorted(index.locate(np.arange(a, b)).tolist()) for i, a, b in zip(found, low, high)}
        want = {i: [k for k in range(len(text) - size + 1) if text[k:k + size] == list(p)] for i, p in enumerate(phrases)}
        assert got == {i: w for i, w in want.items() if w}


def test_passages_of_the_benchmark_are_found_and_cut(spark, documents, monkeypatch):
    item, short = prose(1, 30), ["Only", "three", "words"]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (10, " ".join(item)), (3, ""), (4, None),
                                       (None, " ".join(prose(9, 12)))], "item_id long, text string")
    rows = [(1, "Before, it: " + " ".join(item[5:20]).upper() + " -- after."), (2, " ".join(item[:9])),
            (3, "x only THREE words y"), (4, ""), (5, None), (6, " ".join(item)), (6, " ".join(item)),
            (7, " ".join(prose(9, 12))), (8, " ".join(prose(2, 20_000)))]
    docs = documents(*rows)
    for size in (1 << 20, 40):  # the second needs several passes
        monkeypatch.setattr(decontaminate, "BENCHMARK_BYTES", size)
        found = sorted((r.doc_id, r.n_words, [tuple(s) for s in r.spans], r.items)
                       for r in decontaminate.find_passages(docs, benchmark).collect())
        assert found == [(1, 18, [(2, 17)], ["1", "10"]), (2, 9, [], []), (3, 5, [(1, 4)], ["2"]), (4, 0, [], []),
                         (5, 0, [], []), (6, 30, [(0, 30)], ["1", "10"]), (6, 30, [(0, 30)], ["1", "10"]),
                         (7, 12, [(0, 12)], []), (8, 20_000, [], [])]
        left = {r.doc_id: r.text for r in decontaminate.remove_passages(docs, benchmark).collect()}
        assert left == {1: "Before, it:  -- after.", 2: rows[1][1], 3: "x  y", 4: "", 5: None, 8: rows[8][1]}
    assert decontaminate.find_passages(docs.limit(0), benchmark).count() == 0
    assert decontaminate.remove_passages(docs, benchmark.limit(0)).count() == len(rows)


def test_passes_do_not_see_each_others_cuts(spark, documents, monkeypatch):
    monkeypatch.setattr(decontaminate, "BENCHMARK_BYTES", 1)  # a pass for each item
    item = prose(1, 30)
    left = [*item[:5], *item[20:]]
    benchmark = spark.createDataFrame([(1, " ".join(item[5:20])), (2, " ".join(left[:12])), (3, " ".join(item[:12]))], "item_id long, text string")
    got = decontaminate.remove_passages(documents((1, " ".join(item)), (2, " ".join(["x", *item[:20], "y"]))), benchmark).collect()
    assert {r.doc_id: r.text.split() for r in got} == {1: item[20:], 2: ["x", "y"]}


def test_shared_passages(documents):
    shared, near = prose(3, 60), prose(4, 200)
    changed = [*near[:100], "other", *near[101:]]
    docs = documents(
        (1, " ".join(prose(11, 40) + shared + prose(12, 40))), (2, " ".join(prose(13, 25) + shared).upper()),
        (3, " ".join(near)), (4, " ".join(changed)), (5, " ".join(prose(14, 300))), (6, None), (7, ""), (8, "a b"),
        (9, " ".join(prose(15, 80))), (9, " ".join(prose(15, 80))), (None, " ".join(shared)),
        (10, " ".join(prose(16, 30) + prose(17, 8))), (11, " ".join(prose(17, 8) + prose(18, 30))))
    rows = passages.repeated_passages(docs).collect()
    assert {r.doc_id for r in rows} == {1, 2, 3, 4}
    assert {r.doc_id for r in rows if r.removed} == {2, 4}
    for r in rows:
        if r.doc_id == 1:
            assert 35 <= r.start < r.stop <= 105  # a similar paragraph may reach past the passage
    assert sum(r.stop - r.start for r in rows if r.doc_id == 4) > 150
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def test_copies_of_a_passage_share_an_id(documents):
    rows = [(10 * n + i, " ".join(prose(1000 + 10 * n + i, 30) + prose(500 + n, 60) + prose(2000 + 10 * n + i, 30)))
            for n in range(12) for i in range(10)]
    ids = {}
    for r in passages.repeated_passages(documents(*rows)).collect():
        ids.setdefault(r.doc_id // 10, set()).add(r.component_id)
    assert [len(ids[n]) for n in range(12)] == [1] * 12 and len(set.union(*ids.values())) == 12


def test_short_passages_with_a_changed_word_are_found_whole(documents):
    rng, rows, at = random.Random(7), [], {}
    for n in range(150):
        passage = prose(3000 + n, 51)
        for doc in (2 * n, 2 * n + 1):
            before = prose(5000 + doc, rng.randrange(60))
            at[doc] = range(len(before), len(before) + 51)
            rows.append((doc, " ".join([*before, *passage, *prose(7000 + doc, rng.randrange(60))])))
            passage = [*passage]
            if n % 3:
                passage[rng.randrange(51)] = "changed"
    covered = dict.fromkeys(at, 0)
    for r in passages.repeated_passages(documents(*rows)).collect():
        assert r.removed == r.doc_id % 2
        covered[r.doc_id] += len(set(range(r.start, r.stop)) & set(at[r.doc_id]))
        assert r.stop - r.start <= 53  # chance may add an equal word
    assert min(covered.values()) >= 45 and sum(covered.values()) >= 0.98 * 51 * len(covered)


def test_variants_of_one_sentence_are_no_passage(documents):
    first, second = prose(21, 11), prose(22, 11)
    rows = [(i, " ".join([*prose(10_000 + i, 12), *first, f"no{i}", f"of{i}", f"by{i}", *second, *prose(20_000 + i, 12)]))
            for i in range(3000)]
    assert passages.repeated_passages(documents(*rows)).count() == 0


def test_every_long_run_in_common_is_found(documents):
    rng, size = random.Random(8), passages.MIN_WORDS
    stock = [prose(400 + n, rng.randint(5, 45)) for n in range(12)]
    split = [[w for _ in range(rng.randint(1, 6)) for w in rng.choice(stock)] for _ in range(30)]
    earlier: set[tuple[str, ...]] = set()
    want = {}
    for doc, words in enumerate(split):
        windows = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
        want[doc] = {k for i, w in enumerate(windows) if w in earlier for k in range(i, i + size)}
        earlier.update(windows)
    got = {doc: set() for doc in want}
    for r in passages.repeated_passages(documents(*((i, " ".join(w)) for i, w in enumerate(split)))).where("removed").collect():
        got[r.doc_id].update(range(r.start, r.stop))
    missed = sum(len(want[doc] - got[doc]) for doc in want)
    assert missed <= 0.02 * sum(map(len, want.values()))


def test_ranges_keep_their_similarity():
    def shingles(words):
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    rng, size = random.Random(9), passages.MIN_WORDS
    for _ in range(300):
        ours = np.arange(rng.randint(1, 150))
        theirs = np.where(np.array([rng.random() < 0.03 for _ in ours]), -1 - ours, ours)
        ranges = list(passages.similar_ranges(ours, theirs))
        for a, b in ranges:
            one, other = shingles(ours[a:b].tolist()), shingles(theirs[a:b].tolist())
            assert b - a >= size and len(one & other) >= 0.8 * len(one | other)
        for a in range(len(ours) - size + 1):
            if (ours[a:a + size] == theirs[a:a + size]).all():
                assert any(x <= a and a + size <= y for x, y in ranges)
