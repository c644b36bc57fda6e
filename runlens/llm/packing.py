"""Packing of tokenised documents into sequences of fixed length.

Documents are placed by the sum-of-squares rule: of all open sequences that have
room, and a new one, take the choice that leaves the smallest sum of squared
counts of open sequences per gap.  That keeps gaps of every size at hand, so few
sequences stay unfilled.

Only lengths matter for the placement.  Texts are tokenised where they are read
and cross no shuffle; narrow rows of lengths are dealt evenly to groups of bounded
size, and every group is packed by one task, longest pieces first.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from runlens.llm.bpe import LATIN_END, spaced_words
from runlens.llm.texts import WORKER_STATE, cut_lineage, map_texts, utf8

CAPACITY = 2048
# Larger groups leave fewer gaps; from this size on the gain is below 0.2 %.
PIECES_PER_GROUP = 10_000
GROUP = 1 << 32  # above any sequence number within a group
# How a byte-level tokenizer splits texts before it merges.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
NOT_LATIN = re.compile(f"[{LATIN_END}-\U0010ffff]")
LONG = 500_000  # characters
PIECES = "array<struct<piece int, start long, length long, ids_crc32 long>>"


def byte_ranks(tokenizer: Tokenizer) -> dict[bytes, int]:
    """Ids of a byte-level vocabulary by the bytes of each token.

    Such a vocabulary writes printable Latin-1 bytes as themselves and all others
    as the characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in tokenizer.get_vocab(with_added_tokens=False).items()}


class TokenIds:
    """Token ids of texts as bytes (little-endian, 32 bits each).

    Latin texts are encoded whole by the faster of two libraries.  They may differ
    in what they take for a letter elsewhere, so other texts are encoded by word.
    """

    LIMIT = 300_000  # words remembered, about 80 MB; rarer ones are as quickly encoded again

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        ranks = byte_ranks(self.tokenizer)
        # The same merges in a library that is several times faster on long texts.
        self.merges = tiktoken.Encoding("merges", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[str, bytes] = {}
        self.tails: dict[str, bytes] = {}

    def of_texts(self, texts: list[str]) -> list[bytes]:
        found = [np.array(self.merges.encode_ordinary(t), "<u4").tobytes() if self._is_plain(t) else None for t in texts]
        others = iter(self._by_word([t for t, ids in zip(texts, found, strict=True) if ids is None]))
        return [next(others) if ids is None else ids for ids in found]

    def _is_plain(self, text: str) -> bool:
        latin = text.isascii() or not NOT_LATIN.search(text)
        return latin and len(text) <= LONG and not any(token in text for token in self.special)

    def _by_word(self, texts: list[str]) -> list[bytes]:
        if len(self.words) >= self.LIMIT:
            self.words.clear()
        split = [spaced_words(t) for t in texts]
        firsts = self._encode([words.pop(0) for words in split])
        found = [list(map(self.words.get, words)) for words in split]
        # Looking words up costs most, so only those not found are looked up again.
        unknown = [(ids, words, at) for ids, words in zip(found, split, strict=True) for at, i in enumerate(ids) if i is None]
        self._learn({words[at] for _, words, at in unknown})
        for ids, words, at in unknown:
            ids[at] = self.words[words[at]]
        return [first + b"".join(ids) for first, ids in zip(firsts, found, strict=True)]

    def _learn(self, new: set[str]) -> None:
        """Encode words with the space before them; letters and punctuation after them apart."""
        known = self.words
        stems = {w: stem for w in new if (stem := w.rstrip(".,")).isalpha() and max(stem) < LATIN_END}
        rest = list(new - stems.keys())
        known.update(zip(rest, self._encode([" " + w for w in rest]), strict=True))
        known.update(self._encode_letters(list(set(stems.values()).difference(known))))
        for word, stem in stems.items():
            if tail := word[len(stem) :]:
                if tail not in self.tails:
                    self.tails.update(zip([tail], self._encode([tail]), strict=True))
                known[word] = known[stem] + self.tails[tail]

    def _encode_letters(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Encode words of letters, each after a space, as one text and cut the ids at the spaces.

        No token spans the start of a word, so the ids are those of each word alone.
        """
        ids = np.array(self.merges.encode_ordinary("".join([" " + w for w in words])), np.int64)
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(w.encode()) + 1 for w in words])) + 1
        data, start = ids.astype("<u4").tobytes(), 0
        for word, end in zip(words, (4 * ends.astype(int)).tolist(), strict=True):
            yield word, data[start:end]
            start = end

    def _encode(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in (e.ids for e in encoded)]


def token_ids(path: str) -> TokenIds:
    return WORKER_STATE.get((TokenIds, path), lambda: TokenIds(path))


def cut(ids: bytes, capacity: int) -> list[dict]:
    """Pieces of a document: one if it fits, else full ones after a shorter first."""
    n = len(ids) // 4
    ends = range(n % capacity or capacity, n + 1, capacity)
    found, start = [], 0
    for piece, end in enumerate(ends):
        crc = zlib.crc32(ids[4 * start : 4 * end])
        found.append({"piece": piece, "start": start, "length": end - start, "ids_crc32": crc})
        start = end
    return found


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece, by the sum-of-squares rule.

    Moving a sequence from gap g to gap g - s changes the sum of squares by
    2 (count[g - s] - count[g]) + 2; filling it up takes its square away.  Of
    equal choices, the smallest gap that remains is taken.
    """
    count = np.zeros(capacity + 1, np.int64)
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        # Entry k: what remains is a gap of k.  The last one is a new sequence.
        before, after = count[size:], count[: capacity - size + 1]
        change = 2 * (after - before) + 2
        change[0] = 1 - 2 * before[0]
        change[before == 0] = np.iinfo(np.int64).max
        change[-1] = 2 * after[-1] + 1 if size < capacity else 0
        left = int(np.argmin(change))
        gap = left + size
        if gap == capacity:
            at, made = made, made + 1
        else:
            at = open_at[gap].pop()
            count[gap] -= 1
        if left:
            open_at[left].append(at)
            count[left] += 1
        sequence[i], offset[i] = at, capacity - gap
    return sequence, offset


def pack(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    A document is its tokens by the tokenizer file at path ``tokenizer``, then
    ``end_id``.  One longer than a sequence is cut into full pieces, of which
    the first may be shorter.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    unsigned 32-bit numbers), ``sequence_id`` and ``offset`` in the sequence.
    Only the id and text columns are read.

    A null or empty text is a document of just ``end_id``.  Null and repeated
    ids are packed like any others.  An empty table gives no sequences.
    """

    def make():
        ids = token_ids(tokenizer)
        end = np.array([end_id], "<u4").tobytes()

        def work(texts: list[bytes]) -> dict[str, list]:
            return {"pieces": [cut(i + end, capacity) for i in ids.of_texts([t.decode("utf-8", "replace") for t in texts])]}

        return work

    rows = docs.select(F.col(id_col).alias("doc_id"), utf8(text_col).alias("text"))
    pieces = cut_lineage(map_texts(rows, f"pieces {PIECES}", make).select("doc_id", F.inline("pieces")))
    return place_pieces(pieces, capacity)


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of at most ``capacity``.

    Full pieces are sequences of their own, with negative numbers.
    """
    full = pieces.filter(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    short = pieces.filter(F.col("length") < capacity)
    groups = max(1, -(-short.count() // PIECES_PER_GROUP))
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)

    def pack_group(pdf: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = place(pdf["length"].to_numpy(), capacity)
        return pdf.assign(sequence_id=pdf["deal"] * GROUP + sequence, offset=offset).drop(columns="deal")

    deal = F.pmod(F.monotonically_increasing_id(), F.lit(groups))
    packed = short.withColumn("deal", deal).groupBy("deal")
    return full.unionByName(packed.applyInPandas(pack_group, f"{columns}, sequence_id long, offset long"))
