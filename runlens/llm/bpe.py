"""Byte-pair merging with a heap and a linked list, over a tokenizer's merge table."""

from __future__ import annotations

import json
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

from tokenizers import Tokenizer

# A space that another white space follows does not begin a word.
SPACE_RUN = re.compile(r" (?:\s|$)")
WORD_START = re.compile(r" (?=\S)")
LATIN_END = "\u0250"  # letters below it are letters in every version of Unicode
PAIR = 1 << 20  # above any symbol's id
PLACES = 1 << 32  # above any place in a text
GONE = -1  # a symbol that became part of the one before it


class MergeTable:
    """Symbols and merges of a tokenizer file: pair -> (rank, merged symbol)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.vocab: dict[str, int] = spec["model"]["vocab"]
        self.end_of_word: str = spec["model"]["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.find_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.pairs: dict[int, tuple[int, int]] = {}
        for rank, (left, right) in enumerate(spec["model"]["merges"]):
            self.pairs[self.vocab[left] * PAIR + self.vocab[right]] = (rank, self.vocab[left + right])

    def parts(self, text: str) -> list[tuple[str, bool]]:
        """The text cut at special tokens: (part, whether it is special)."""
        if self.find_special is None:
            return [(text, False)]
        return [(part, i % 2 == 1) for i, part in enumerate(self.find_special.split(text)) if part]

    def pieces(self, text: str) -> list[str]:
        """Units of a text without special tokens that merges never cross, in the vocabulary's characters."""
        if self.tokenizer.normalizer is not None:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def symbols(self, piece: str, ends: bool = True) -> list[int]:
        """Initial symbols of a piece; ``ends``: it reaches the end of its word."""
        if not ends or not self.end_of_word or not piece:
            return [self.vocab[c] for c in piece]
        return [self.vocab[c] for c in piece[:-1]] + [self.vocab[piece[-1] + self.end_of_word]]


@lru_cache(maxsize=4)
def merge_table(path: str) -> MergeTable:
    """The table of a file, read once per worker."""
    return MergeTable(path)


def merge(symbols: list[int], pairs: dict[int, tuple[int, int]]) -> int:
    """Merge in place until no pair is left; returns the number of merges.

    The heap gives the adjacent pair of lowest rank, the leftmost of equals.  A
    merged symbol takes the left one's place; ``after`` and ``before`` link the
    symbols that remain.  Time is n log n in the number of symbols.
    """
    n = len(symbols)
    if n < 2:
        return 0
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    # One integer per pair orders by rank, then by place.
    find = pairs.get
    heap = [found[0] * PLACES + i for i in range(n - 1) if (found := find(symbols[i] * PAIR + symbols[i + 1]))]
    heapify(heap)
    merges = 0
    while heap:
        rank, i = divmod(heappop(heap), PLACES)
        right = after[i]
        if symbols[i] == GONE or right >= n:
            continue
        found = find(symbols[i] * PAIR + symbols[right])
        if found is None or found[0] != rank:
            continue  # one of the two has changed since
        symbols[i], symbols[right] = found[1], GONE
        merges += 1
        after[i] = then = after[right]
        if then < n:
            before[then] = i
            if found := find(symbols[i] * PAIR + symbols[then]):
                heappush(heap, found[0] * PLACES + i)
        first = before[i]
        if first >= 0 and (found := find(symbols[first] * PAIR + symbols[i])):
            heappush(heap, found[0] * PLACES + first)
    return merges


def spaced_words(text: str) -> list[str]:
    """The text cut before every space that begins a word.

    No token of a byte-level tokenizer with the usual split pattern spans such
    a place.  The spaces themselves are left out, so all strings but the first
    stand for a space and what follows.
    """
    return WORD_START.split(text) if SPACE_RUN.search(text) else text.split(" ")
