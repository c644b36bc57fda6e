"""Exact duplicates, found through minimal perfect hashes over known digests.

The digests of texts already in the corpus (the history) are spread over
shards.  Each shard holds a minimal perfect hash: a function that gives every
known digest a slot of its own, with no empty slots.  A slot stores the full
digest, the id of the text's winner and the number of its copies.  A new digest
is looked up by computing its slot and comparing all its bytes with the stored
ones, since the function also sends unknown digests to some slot.  Members are
repeats of known texts; the others are grouped among themselves.

Texts cross no shuffle, only their digests; a text with any number of copies is
one row per task after partial aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.texts import cut_lineage, keep_marked, utf8

DIGEST_BYTES = 32
NO_ID = np.iinfo(np.int64).min  # stands for a null id in the slots
# Bits per key of a level: more bits, fewer collisions and so fewer levels.
GAMMA = 2
KEYS_PER_SHARD = 500_000
LEAST_SHARDS = 128


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, digest) of every row: the SHA-256 of the text's UTF-8 bytes."""
    return docs.select(F.col(id_col).cast("long").alias("id"), F.unhex(F.sha2(utf8(text_col), 256)).alias("digest"))


def _words(keys: np.ndarray) -> np.ndarray:
    """Digests (n x 32 bytes) as n x 4 unsigned integers."""
    return np.ascontiguousarray(keys).view(np.uint64).reshape(-1, 4)


def _positions(words: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = words[:, 1] ^ (words[:, 2] + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15 + 2 * level)
    mixed ^= mixed >> np.uint64(29)
    return ((mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(11)) % np.uint64(size)


def build_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Minimal perfect hash of distinct digests, as one bit array per level.

    On each level, keys alone at their position take it and set its bit; keys
    that collide go on to the next level.  A key's slot is the number of set
    bits before its own.
    """
    levels, left = [], _words(keys)
    while len(left):
        size = max(8, GAMMA * len(left))
        at = _positions(left, len(levels), size)
        alone = np.bincount(at.astype(np.int64), minlength=size) == 1
        levels.append(alone)
        left = left[~alone[at]]
    return levels


def slots_of(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Slot of each digest; -1 where a digest certainly is no member."""
    words = _words(keys)
    slots, open_keys, base = np.full(len(words), -1, np.int64), np.arange(len(words)), 0
    for level, bits in enumerate(levels):
        at = _positions(words[open_keys], level, len(bits))
        found = bits[at]
        ranks = np.cumsum(bits) - 1
        slots[open_keys[found]] = base + ranks[at[found]]
        base += int(bits.sum())
        open_keys = open_keys[~found]
    return slots


def _matrix(values) -> np.ndarray:
    return np.frombuffer(b"".join(bytes(v) for v in values), np.uint8).reshape(-1, DIGEST_BYTES)


def build_index(history: DataFrame, shards: int) -> DataFrame:
    """Index of the known digests: one row per shard with its hash and slots.

    ``history``: (id, digest) rows.  The winner of a text is its largest id.
    Levels are packed bits; ``level_sizes`` has their lengths.
    """
    known = _groups(history, shards)

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        keys = _matrix(pdf["digest"])
        levels = build_hash(keys)
        order = np.argsort(slots_of(levels, keys))
        return pd.DataFrame(
            {
                "shard": [int(pdf["shard"].iloc[0])],
                "level_sizes": [[len(x) for x in levels]],
                "levels": [[np.packbits(x).tobytes() for x in levels]],
                "slot_digests": [keys[order].tobytes()],
                "slot_winners": [pdf["winner"].fillna(NO_ID).to_numpy(np.int64)[order].tobytes()],
                "slot_copies": [pdf["copies"].to_numpy(np.int64)[order].tobytes()],
            }
        )

    return known.groupBy("shard").applyInPandas(
        build,
        "shard int, level_sizes array<long>, levels array<binary>, "
        "slot_digests binary, slot_winners binary, slot_copies binary",
    )


def _groups(rows: DataFrame, shards: int) -> DataFrame:
    """One row per digest, with its shard.  A missing id is the least of all."""
    shard = F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int")
    winner = F.max(F.coalesce("id", F.lit(int(NO_ID))))
    return rows.groupBy("digest").agg(winner.alias("winner"), F.count(F.lit(1)).alias("copies")).withColumn("shard", shard)


def resolve(index: DataFrame, incoming: DataFrame, shards: int) -> DataFrame:
    """Groups of equal texts over the history and the new rows together.

    Returns (digest, winner, copies, known) for every digest of either side.  A
    new row whose digest is known joins the group in its slot; the larger id
    wins.  Other new rows form groups of their own.
    """

    def look_up(left: pd.DataFrame, right: pd.DataFrame) -> Iterator[pd.DataFrame]:
        new = _matrix(right["digest"])
        winners, copies = right["winner"].to_numpy(np.int64), right["copies"].to_numpy(np.int64)
        unknown = np.ones(len(new), bool)
        if len(left):
            shard = left.iloc[0]
            levels = [
                np.unpackbits(np.frombuffer(bits, np.uint8), count=size).astype(bool)
                for bits, size in zip(shard["levels"], shard["level_sizes"], strict=True)
            ]
            stored = np.frombuffer(shard["slot_digests"], np.uint8).reshape(-1, DIGEST_BYTES)
            slot_winners = np.frombuffer(shard["slot_winners"], np.int64).copy()
            slot_copies = np.frombuffer(shard["slot_copies"], np.int64).copy()
            slots = slots_of(levels, new)
            unknown = (slots < 0) | (stored[slots] != new).any(axis=1)
            hit = slots[~unknown]
            slot_winners[hit] = np.maximum(slot_winners[hit], winners[~unknown])
            slot_copies[hit] += copies[~unknown]
            yield _resolved(stored, slot_winners, slot_copies, True)
        yield _resolved(new[unknown], winners[unknown], copies[unknown], False)

    def both(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return pd.concat(look_up(left, right), ignore_index=True)

    return (
        index.groupBy("shard")
        .cogroup(_groups(incoming, shards).groupBy("shard"))
        .applyInPandas(both, "digest binary, winner long, copies long, known boolean")
    )


def _resolved(keys: np.ndarray, winners: np.ndarray, copies: np.ndarray, known: bool) -> pd.DataFrame:
    return pd.DataFrame(
        {"digest": [k.tobytes() for k in keys], "winner": winners, "copies": copies, "known": np.full(len(keys), known)}
    )


def mark_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", history_from: int | None = None
) -> DataFrame:
    """Of equal texts, keep the row with the largest id.

    Rows with an id of at least ``history_from`` are the history whose digests
    are indexed; by default that is the upper half of the range of ids, so a
    winner is usually found in its slot.  The result does not depend on it.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (id of the row
    that stays), ``group_size``, ``kept``, ``text_sha256`` and ``known`` (the
    text occurs in the history).  Only the id and text columns are read.

    * A null text is an empty one; empty texts are equal to each other.
    * A null id loses to every other; a group of null ids has a null ``keep_id``
      and all its rows are kept.
    * If the winner's row is repeated whole, all its copies are marked as kept.
    * An empty table gives an empty result.
    """
    rows = cut_lineage(digests(docs, id_col, text_col))
    low, high, n = rows.agg(F.min("id"), F.max("id"), F.count(F.lit(1))).first()
    if history_from is None:
        history_from = 0 if low is None else low + (high - low) // 2
    shards = max(LEAST_SHARDS, -(-n // KEYS_PER_SHARD))
    old = F.coalesce(F.col("id") >= history_from, F.lit(False))
    groups = resolve(build_index(rows.filter(old), shards), rows.filter(~old), shards)
    keep = F.when(F.col("winner") != int(NO_ID), F.col("winner"))
    return rows.join(groups, "digest").select(
        F.col("id").alias("doc_id"),
        keep.alias("keep_id"),
        F.col("copies").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "known",
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of equal texts, with all its columns.

    The largest id stays; of copies of a whole row, and of rows without id, one.
    """
    marked = mark_duplicates(docs, id_col, text_col).withColumn("fingerprint", F.col("text_sha256"))
    return keep_marked(docs, marked, F.sha2(utf8(text_col), 256), id_col)
