"""Token counts of texts without encoding them.

A byte-pair tokenizer starts from one symbol per byte and every merge removes
one, so the count is the initial symbols minus the merges.  Merges never cross
words, and words recur, so every worker remembers the counts of a bounded
number of words.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.bpe import LATIN_END, MergeTable, merge, merge_table, spaced_words
from runlens.llm.texts import map_texts, utf8


SPACE = "Ġ"  # the space in the vocabulary's characters


class Tails(dict):
    """Tokens of a word's final punctuation."""

    def __init__(self, count: Callable[[str], int]):
        super().__init__()
        self.count = count

    def __missing__(self, tail: str) -> int:
        return self.count(tail) if len(tail) > 8 else self.setdefault(tail, self.count(tail))


class WordCounts(dict):
    """Tokens of a word with the space before it."""

    LIMIT = 800_000

    def __init__(self, table: MergeTable):
        super().__init__()
        self.table = table
        split = table.tokenizer.pre_tokenizer.pre_tokenize_str
        self.bytes = {b: table.vocab[c] for i in range(1, ord(LATIN_END)) for b, c in zip(chr(i).encode(), "".join(p for p, _ in split(chr(i))), strict=True)}
        self.tails = Tails(self.count)

    def __missing__(self, word: str) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        stem = word.rstrip(".,")
        if not (stem.isalpha() and max(stem) < LATIN_END):
            value = self.count(" " + word)
        elif stem == word:  # letters are one unit, whose first symbol is the space
            value = self.merged([self.table.vocab[SPACE], *map(self.bytes.__getitem__, word.encode())])
        else:  # so is the punctuation after them
            return self[stem] + self.tails[word[len(stem) :]]
        self[word] = value
        return value

    def merged(self, symbols: list[int]) -> int:
        return len(symbols) - merge(symbols, self.table.pairs)

    def count(self, text: str) -> int:
        """Tokens of any string; a special token in it counts as one."""
        total = 0
        for part, special in self.table.parts(text):
            if special:
                total += 1
                continue
            for piece in self.table.pieces(part):
                total += self.merged(self.table.symbols(piece))
        return total

    def of_text(self, text: str) -> int:
        first, *rest = spaced_words(text)
        return self.count(first) + sum(map(self.__getitem__, rest))


@lru_cache(maxsize=2)
def word_counts(path: str) -> WordCounts:
    return WordCounts(merge_table(path))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text, as the tokenizer file at path ``tokenizer`` gives them.

    The file must be a byte-level byte-pair tokenizer, readable at that path on
    every machine.  Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens), one row per row of ``docs``;
    only the id and text columns are read.

    Special tokens written in a text count as one token each; none are added.  A
    null text is an empty one and has 0 tokens.  Null and repeated ids pass
    through.
    """

    def make():
        counts = word_counts(tokenizer)
        return lambda texts: {"n_tokens": [counts.of_text(t.decode("utf-8", "replace")) for t in texts]}

    rows = docs.select(F.col(id_col).alias("doc_id"), utf8(text_col).alias("text"))
    rows = rows.withColumn("n_bytes", F.octet_length("text").cast("long"))
    return map_texts(rows, "n_tokens long", make).withColumn("over_limit", F.col("n_tokens") > limit)
