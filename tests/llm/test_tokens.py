"""Token ids against the tokenizers library, and exact round trips of the files."""

import hashlib
import zlib

import numpy as np
from tokenizers import Tokenizer

from ledgerlake.llm import bpe, token_files

#: Texts with characters that tokenizers treat specially.
ODD = ["", "  ", "a", "It's we'll I'M don't", "a<|endoftext|>b <|startoftext|>", "x\x1cy \x1f z\x85q\xa0w", "J̌ ǰ İ ΣΑΣ ß ẞ",
       "½ ² ٣ 12345 ⅷ", "漢字 かな 한국어", "é é ́a", "​zero‍width", "ab" * 3000, "<|end <|startoftext|",
       "\x00\x01", "😀😀👍🏽 ok", "ﬁ Å K", "_a_b ___", "Word " * 500, None]


def test_ids_and_decoded_texts_are_the_librarys(documents, tokenizer_file):
    tokenizer, spec = Tokenizer.from_file(tokenizer_file), open(tokenizer_file, encoding="utf-8").read()
    docs = documents(*enumerate(ODD), (0, "repeated id"), (None, "no id"))
    want = {}
    for text in [*ODD, "repeated id", "no id"]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want[text or ""] = ids, tokenizer.decode(ids, skip_special_tokens=False)
    got = bpe.encode(docs, spec)
    assert sorted((r.doc_id or 0, r.ids) for r in got.collect()) == sorted(
        (i or 0, want[t or ""][0]) for i, t in [*enumerate(ODD), (0, "repeated id"), (None, "no id")])
    decoded = {(r.doc_id, r.text) for r in bpe.decode(got, spec).collect()}
    assert {(3, want[ODD[3]][1]), (12, want[ODD[12]][1]), (18, "")} <= decoded
    for r in bpe.round_trip_digests(docs, spec).where("doc_id > 0").collect():
        ids, text = want[ODD[r.doc_id] or ""]
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    assert bpe.encode(docs.limit(0), spec).count() == 0


def test_merges_pick_the_leftmost_of_the_lowest_rank():
    letters = {c: i for i, c in enumerate(bpe.byte_letters().values())}
    vocab = letters | {"aa": 256, "ab": 257, "aaab": 258}
    merges = bpe.PairMerges(vocab, [["a", "a"], ["a", "b"], ["aa", "ab"]])
    ids = [np.frombuffer(i, "<u4").tolist() for i in merges.encode([b"aaab", b"aaa", b"b", b"aab"])]
    assert ids == [[256, 257][:0] or [258], [256, vocab["a"]], [vocab["b"]], [256, vocab["b"]]]


def test_files_return_what_was_packed():
    rng = np.random.default_rng(1)
    for sizes in ([], [0], [1], [5, 0, 3], [70_000, 1]):
        documents = [rng.integers(0, 70_000, n).astype(np.uint32) for n in sizes]
        got = token_files.unpack(token_files.pack(documents))
        assert len(got) == len(documents) and all((a == b).all() for a, b in zip(got, documents))


def test_token_files_hold_documents_in_order(documents, tokenizer_file, monkeypatch):
    tokenizer, spec = Tokenizer.from_file(tokenizer_file), open(tokenizer_file, encoding="utf-8").read()
    docs = documents(*((i, t) for i, t in reversed(list(enumerate(ODD)))))
    start = 0
    for r in token_files.token_file_index(docs, spec).orderBy("doc_id").collect():
        ids = [*tokenizer.encode(ODD[r.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_files.token_file_index(docs.limit(0), spec).count() == 0
    assert token_files.token_file_index(documents((None, "a"), (1, "b"), (1, "b")), spec).count() == 3
