"""Text to token ids through a cache of pieces, for tokenizers whose tokens
never cross white space."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from itertools import islice
from unicodedata import category

from tokenizers import Tokenizer

#: White space as the tokenizers see it; Python also counts U+001C to U+001F.
_WHITE = r"\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Latin letters, digits, symbols and common punctuation. Unicode has not changed
#: them since they were added, and normalising them only puts them in lower case.
_COMMON = r"\x00-\u024f\u2010-\u2027\u2030-\u205e\u20ac"
_ALL_COMMON = re.compile(f"[{_COMMON}]*+")
#: A word with any other character.
_RARE_WORD = re.compile(f"(?<![^{_WHITE}])((?:(?![{_WHITE}])[{_COMMON}])*+[^{_WHITE}{_COMMON}][^{_WHITE}]*+)")


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level
    vocabularies: itself if printable, else the next code point from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def _common_pattern(pattern: str) -> re.Pattern[str]:
    """A tokenizer's split pattern for text of common characters only, with its
    Unicode classes written out as ranges."""
    def of_class(first: str) -> str:
        held = [category(chr(c))[0] == first for c in range(0x250)] + [False]
        starts = [c for c in range(0x250) if held[c] and not (c and held[c - 1])]
        return "".join(f"{chr(c)}-{chr(held.index(False, c) - 1)}" for c in starts)

    return re.compile(pattern.replace(r"\p{L}", of_class("L")).replace(r"\p{N}", of_class("N")).replace(r"\s", _WHITE))


class TextEncoder:
    """Encodes whole texts as ``tokenizer`` would without added special tokens.

    ``encode_pieces`` turns normalised pieces (runs of letters, single digits,
    runs of symbols) into ids, each as little-endian unsigned 32-bit integers
    in ``bytes``. The ids of a text are those of its pieces in order, and each
    piece is worked out once while it stays in the cache. Of a cache with over
    ``cache_size`` entries the older half goes, which bounds memory and never
    changes a result.
    """

    def __init__(self, tokenizer: Tokenizer, split_pattern: str,
                 encode_pieces: Callable[[list[str]], list[bytes]], cache_size: int = 1_000_000):
        self._tokenizer = tokenizer
        self._split = _common_pattern(split_pattern).findall
        self._encode_pieces = encode_pieces
        self._size = cache_size
        self._known: dict[str, bytes] = {}
        added = tokenizer.get_added_tokens_decoder()
        self._special = {t.content: i.to_bytes(4, "little") for i, t in added.items()}
        self._special_split = re.compile("(" + "|".join(map(re.escape, self._special)) + ")").split

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text."""
        split = [self._pieces_of(t) for t in texts]
        if len(self._known) > self._size:
            self._known = dict(islice(self._known.items(), self._size // 2, None))
        known = self._known
        missing = list(set().union(*split).difference(known, self._special))
        known.update(zip(missing, self._encode_pieces(missing), strict=True))
        known.update(self._special)
        return [b"".join(map(known.__getitem__, pieces)) for pieces in split]

    def _pieces_of(self, text: str) -> list[str]:
        if "<" in text and len(parts := self._special_split(text)) > 1:
            return [p for part in parts if part
                    for p in ([part] if part in self._special else self._pieces_of(part))]
        if text.isascii() or _ALL_COMMON.fullmatch(text):
            return self._split(text.lower())
        return [p for i, part in enumerate(_RARE_WORD.split(text))
                for p in (self._by_library(part) if i % 2 else self._split(part.lower()))]

    def _by_library(self, word: str) -> list[str]:
        word = self._tokenizer.normalizer.normalize_str(word)
        return [word[a:b] for _, (a, b) in self._tokenizer.pre_tokenizer.pre_tokenize_str(word)]
