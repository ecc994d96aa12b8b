"""Quality, near duplicates, line chunks, shards and components of made-up documents."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
import zstandard

from ledgerlake.llm import compression, hilbert, line_chunks, simhash
from ledgerlake.llm.components import components


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ba", "de", "fi", "go", "lu", "ran", "ster", "tion"]) for _ in range(rng.randint(1, 4)))
                    for _ in range(n))


def test_quality_counts_and_verdicts(documents):
    rng = random.Random(2)
    good = " ".join("".join(rng.choice("aaeeeeiioonnttsrhldcum") for _ in range(rng.randint(1, 9))) for _ in range(400))
    noise = " ".join("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(8)) for _ in range(200))
    repeated = " ".join(f"{a} {b}" for a, b in itertools.product("abcdefgh", repeat=2)) * 12
    rows = [(1, good), (2, noise), (3, repeated), (4, "a b c\na b c\n\n \na b c #|"), (5, None), (6, ""), (1, good)]
    got = {r.doc_id: r for r in compression.quality(documents(*rows)).collect()}
    assert [i for i, r in sorted(got.items()) if r.kept] == [1]
    assert got[3].base_failed and not got[2].base_failed
    r = got[4]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (10, 11, 2, 1, 9, True)
    assert got[5].n_words == got[6].n_words == 0
    assert sorted(r.doc_id for r in compression.keep_good(documents(*rows)).collect()) == [1, 1]
    assert compression.quality(documents(*rows).limit(0)).count() == 0


def test_long_prose_is_judged_like_short_prose():
    rng = random.Random(8)
    parts = ["".join(rng.choice("aaeeeeiioonnttsrhldcum") for _ in range(rng.randint(1, 4))) for _ in range(300)]
    vocabulary = ["".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(8000)]
    weights = [1 / (i + 20) for i in range(8000)]
    text = " ".join(rng.choices(vocabulary, weights, k=150_000))
    compressor = zstandard.ZstdCompressor(level=3)
    for size in (12_800, 12_801, 30_000, 100_000, 400_000, len(text)):
        assert compression.judge(text[:size], compressor)[-1], size
    assert not compression.judge(text[:20_000] * 20, compressor)[-1]


def test_repeated_words_match_a_plain_count():
    rng = random.Random(3)
    for _ in range(200):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 25))]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert compression.repeated_words(words) == len(hit)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, links):
    group = {n: n for n in nodes}
    for a, b in links:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {n: new if g == old else g for n, g in group.items()}
    return group


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(100, 140)] + [(500, 600 + i) for i in range(50)]
    links += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    links = [(a, b) for a, b in links if a != b]
    df = spark.createDataFrame([*links, (7, 7), (None, 8), links[0]], "a long, b long")
    assert {r.node: r.component for r in components(df).collect()} == plain_components({n for x in links for n in x}, links)
    assert components(df.limit(0)).count() == 0


def test_near_duplicates_match_all_pairs(documents, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_POINTS", 30)  # several shards, deep trees
    monkeypatch.setattr(simhash, "SAMPLE_POINTS", 8)
    monkeypatch.setattr(simhash, "LEAF_POINTS", 4)
    rows = [(i, prose(i % 90, 60 + i % 7)) for i in range(3, 170)]
    rows += [(200 + i, prose(5, 300) + " " + "x" * i) for i in range(30)] + [(0, None), (1, ""), (2, "Two WORDS"), (300, "two\nwords")]
    bits = {i: plain_fingerprint(t or "") for i, t in rows}
    links = [(a, b) for a, b in itertools.combinations(bits, 2) if (bits[a] ^ bits[b]).bit_count() <= 4]
    want = plain_components(bits, links)
    got = simhash.near_duplicates(documents(*rows))
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got.collect()} == {i: (f"{bits[i]:016x}", want[i]) for i in bits}
    kept = simhash.keep_one_of_each(documents(*rows))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    odd = documents((None, "a b c d e"), (4, "q r s t u"), (4, "q r s t u"))
    assert simhash.near_duplicates(odd).count() == 3
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


@pytest.mark.parametrize("parts", [1, 2, 5])
def test_links_cross_shard_boundaries(spark, tmp_path, monkeypatch, parts):
    monkeypatch.setattr(simhash, "SHARD_POINTS", 16)
    monkeypatch.setattr(simhash, "SAMPLE_POINTS", 8)
    made = random.Random(parts)
    bits = {made.getrandbits(64) for _ in range(60)}
    for _ in range(3):  # neighbours of neighbours, 1 to 6 bits away
        bits |= {b ^ sum(1 << i for i in made.sample(range(64), made.randint(1, 6))) for b in bits}
    nodes = dict(enumerate(sorted(bits)))
    rows = [(n, b - (b >> 63 << 64)) for n, b in nodes.items()]
    spark.createDataFrame(rows, "node long, bits long").write.parquet(str(tmp_path / "points"))
    found = simhash.near_links(spark.read.parquet(str(tmp_path / "points")), parts=parts).collect()
    links = [(a, b) for a, b in itertools.combinations(nodes, 2) if (nodes[a] ^ nodes[b]).bit_count() <= 4]
    assert plain_components(nodes, [(r.a, r.b) for r in found]) == plain_components(nodes, links)


def test_repeated_lines_stay_once(documents):
    shared = "\n".join(prose(40 + i, 6) for i in range(40))
    own = {i: "\n".join(prose(1000 * i + k, 6) for k in range(10)) for i in range(1, 6)}
    docs = documents((1, own[1] + "\n" + shared), (2, own[2] + "\n" + shared + "\n" + own[3]), (3, own[4]), (3, own[4]),
                     (4, None), (5, ""), (6, "\n\n\n"), (None, shared), (7, "one line"), (8, "one line"))
    got = {r.doc_id: r.text for r in line_chunks.drop_repeated_chunks(docs).collect()}
    assert got[1] == own[1] + "\n" + shared and got[3] == own[4] and got[None] == shared
    assert (got[4], got[5], got[6], got[7], got[8]) == (None, "", "\n\n\n", "one line", "one line")
    assert got[2] == own[2] + "\n" + own[3]
    assert line_chunks.drop_repeated_chunks(docs.limit(0)).count() == 0


def test_short_shared_passages_go_whole(documents):
    rows, want = [], {}
    for n in range(40):  # passages of 2 to 5 lines, each between other neighbours
        shared = [prose(7000 + 10 * n + k, 6) for k in range(2 + n % 4)]
        if n % 8 > 3:
            shared = "\n\n".join(shared).split("\n")
        for i in (n, 100 + n):
            own = [prose(50_000 + 10 * i + k, 6) for k in range(4)]
            rows.append((i, "\n".join(own[:2] + shared + own[2:])))
            want[i] = rows[-1][1] if i < 100 else "\n".join(own)
    again = "a b\nc d\ne\na b\nc d\nf"
    rows += [(200, again), (201, "x\nx\nx"), (202, "\n\nTitle\n\nown 1"), (203, "\n\nTitle\n\nown 2")]
    want |= dict(rows[-4:]) | {200: "a b\nc d\ne\nf"}
    assert {r.doc_id: r.text for r in line_chunks.drop_repeated_chunks(documents(*rows), min_words=2).collect()} == want


def plain_line_dedup(docs, min_words):
    """Removes runs of lines that, two by two, stand in an earlier document or further up."""
    held = {i: t.split("\n") for i, t in docs}
    pairs = {i: list(zip(own, own[1:])) for i, own in held.items()}
    left = {}
    for i, own in held.items():
        gone = set()
        for at, pair in enumerate(pairs[i]):
            if any(pair in pairs[j] for j in held if j < i) or pair in pairs[i][:max(0, at - 1)]:
                gone |= {at, at + 1}
        runs = [[at for at in gone if at >= start and set(range(start, at + 1)) <= gone] for start in gone if start - 1 not in gone]
        for run in runs:
            if sum(len(own[at].split()) for at in run) < min_words:
                gone -= set(run)
        left[i] = "\n".join(line for at, line in enumerate(own) if at not in gone)
    return left


def test_line_dedup_matches_a_plain_one(documents):
    rng = random.Random(6)
    lines = ["}", "end", "Read more", "Share", *(prose(i, 1 + i % 7) for i in range(30))]
    docs = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(1, 25)))) for i in range(60)]
    for min_words in (1, 10):
        got = line_chunks.drop_repeated_chunks(documents(*docs), min_words=min_words).collect()
        assert {r.doc_id: r.text for r in got} == plain_line_dedup(docs, min_words)


def test_brackets_and_menus_stay(documents):
    # Code and a page made up for the test.
    code = "def a(x):\n  if x {\n    y\n  }\n}\ndef b(x):\n  if x {\n    z\n  }\n}"
    docs = documents((1, code), (2, "News\nRead more\nShare"), (3, "Sport\nRead more\nShare"), (4, ""), (5, None))
    rows = {r.doc_id: r for r in line_chunks.line_report(docs).collect()}
    assert rows[1].text == code and rows[3].text == "Sport\nRead more\nShare"
    assert all(r.n_removed == 0 for r in rows.values()) and rows[4].n_lines == 0 and rows[3].n_lines == 3


def test_longer_chunks_are_cut_alike_wherever_they_stand(monkeypatch):
    monkeypatch.setattr(line_chunks, "SPACING", 4)
    shared = [prose(i, 6) for i in range(80)]
    one, two = ({d for *_, d in line_chunks.chunks(own)} for own in (["x", *shared, "y"], ["a", "b", "c", *shared]))
    assert len(one & two) > 10 and len(one - two) <= 2


def test_a_rolling_hash_cuts_chunks_of_several_lines():
    shared = [prose(i, 6) for i in range(400)]
    one, two = ([c for *_, c in line_chunks.chunks(own)] for own in (["x", *shared], ["a", "b", *shared]))
    assert 20 < len(one) < 100 and len(set(one) - set(two)) <= 1
    pairs = [at for i, stop, _ in line_chunks.chunks(shared) for at in range(i, stop - 1)]
    assert pairs == list(range(399))


def test_chunks_are_compared_by_their_bytes(spark):
    # The equal hash of different chunks is made up for the test.
    held = [(1, 7, "a\nb"), (2, 7, "a\nb"), (3, 8, "c\nd"), (4, 8, "e\nf"), (5, 9, "g\nh")]
    found = line_chunks.repeated_chunks(spark.createDataFrame(held, "doc_id long, chunk long, text string"))
    assert [tuple(r) for r in found.collect()] == [(7, 1)]


def test_long_and_short_repeats_match_a_plain_dedup(documents):
    made = random.Random(9)
    pool = [prose(300 + i, 4) for i in range(400)]
    docs = []
    for i in range(40):
        own = []
        for _ in range(6):
            at = made.randrange(380)
            own += pool[at:at + made.choice([1, 2, 3, 20, 60])] + [prose(90_000 + 10 * i, 5)] * made.randint(0, 1)
        docs.append((i, "\n".join(own)))
    got = line_chunks.drop_repeated_chunks(documents(*docs), min_words=5).collect()
    assert {r.doc_id: r.text for r in got} == plain_line_dedup(docs, 5)


def test_lines_join_to_the_text():
    for text in ("", "\n", "a", *(prose(i, 50).replace(" ", "\n") for i in range(20))):
        assert "\n".join(line_chunks.split_lines(text)) == text


def test_long_text_with_distant_repeats_is_rejected():
    rng = random.Random(8)
    parts = ["".join(rng.choice("aaeeeeiioonnttsrhldcum") for _ in range(rng.randint(1, 4))) for _ in range(300)]
    vocabulary = ["".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(8000)]
    weights = [1 / (i + 20) for i in range(8000)]
    passage, new = rng.choices(vocabulary, weights, k=5000), iter(rng.choices(vocabulary, weights, k=100_000))
    text = " ".join(next(new) if rng.random() < 0.38 else word for _ in range(20) for word in passage)
    judged = compression.judge(text, zstandard.ZstdCompressor(level=3))
    assert not judged[5] and not judged[-1]  # the rule on repeated words lets it pass


def test_shards_can_be_skipped_by_any_column(documents):
    rng = random.Random(3)
    rows = [(i, rng.choice(["site-de", "site-en", "site-es", "site-fr"]), rng.choice([f"source-{k:02d}" for k in range(16)]), rng.random())
            for i in range(6000)]
    df = documents().sparkSession.createDataFrame(rows, "doc_id long, lang string, source string, size double")
    placed = hilbert.assign_shards(df, ["lang", "source", "size"], 24, "doc_id").collect()
    for column, values in (("lang", ["site-de", "site-fr"]), ("source", ["source-00", "source-07", "source-15"]), ("size", [0.01, 0.5, 0.99])):
        ranges = [(min(own), max(own)) for own in ([r[column] for r in placed if r.shard == s] for s in range(24))]
        for value in values:
            assert sum(low <= value <= high for low, high in ranges) <= 14, (column, value)


def test_curve_visits_every_cell_by_single_steps():
    for axes, bits in ((2, 4), (3, 3), (4, 2), (3, 1)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
        place = hilbert.curve_index(cells, bits)
        assert sorted(place.tolist()) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(1) == 1).all()


def test_shards_are_even_and_gapless(documents, tmp_path):
    docs = documents(*((i, None if i % 50 == 0 else "w " * (i % 37)) for i in range(500)))
    rows = hilbert.shard_documents(docs, 24).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(24)}
    assert len(rows) == 500 and {len(s) for s in slots.values()} == {20, 21}
    assert all(s == list(range(len(s))) for s in slots.values())
    assert hilbert.shard_documents(docs.limit(0)).count() == 0
    assert hilbert.shard_documents(documents((1, "a"), (None, "a"), (1, "a"))).count() == 3
    placed = hilbert.assign_shards(docs.select("doc_id", "n_chars", "source"), ["n_chars", "source"], 5, "doc_id")
    hilbert.write_shards(placed, str(tmp_path / "shards"))
    assert docs.sparkSession.read.parquet(str(tmp_path / "shards")).count() == 500
