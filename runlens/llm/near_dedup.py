"""Near duplicates by word shingles: circulant MinHash, banding and exact verification.

Signature.  One permutation shuffles the hashed shingles, a second one, shifted
circularly by 1, 2, 3 ..., gives all the coordinates as least values.  Two texts
agree in a coordinate with a probability equal to the Jaccard similarity of
their sets.  Texts that agree in a whole band of coordinates meet in a bucket.

Pruning.  Every set has a bitmap of its hashes.  Bits that one set has and another
lacks stand for as many shingles at least that they do not share, so pairs that
cannot be similar enough are dropped where they meet, before any set is fetched.

Verification.  Texts with equal sets are one from the start.  In every bucket
one member, the likeliest original, is compared with all others, on full sets.  Links
are drawn together into components; a bucket whose members are all in one is
done.  The others go on without their tested members, with four times as many
compared at once, until no bucket is large.  Then all pairs left across components
are compared.  So a group of thousands of copies costs about one comparison per copy
and bucket, not one per pair, and no link between different components is missed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.texts import WORKER_STATE, Scratch, WordHashes, cut_lineage, keep_marked, map_texts, mix, utf8, words_of

# At a similarity of 0.8, all bands miss a pair once in 20,000, at 0.85 once in 2 million.
BANDS, ROWS = 25, 5
BITMAP_WORDS = 32  # of 64 bits; longer texts fill them up and are compared in full
PAIRWISE = 4000  # members left in a bucket, up to which all are compared with each other at once
BLOCK = 512  # members whose bitmaps are compared in one piece with those of another block


def shingles(text: bytes, size: int) -> np.ndarray:
    """Distinct hashed sequences of ``size`` words, in order; the whole text if it has fewer."""
    h = WORKER_STATE.get(WordHashes, WordHashes).of(words_of(text))
    if not len(h):
        return h
    size = min(size, len(h))
    found = h[: len(h) - size + 1]
    for i in range(1, size):
        found = mix(found, h[i : len(h) - size + 1 + i])
    return np.unique(found)


# Odd factors of the two permutations.
SHUFFLE, SHIFTED = (0x85EBCA6B, 0xC2B2AE35), (0x9E3779B1, 0x27D4EB2F)


def _permute(x: np.ndarray, factors: tuple[int, int]) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers that looks random."""
    x = x ^ (x >> np.uint32(16))
    x *= np.uint32(factors[0])
    x ^= x >> np.uint32(13)
    x *= np.uint32(factors[1])
    x ^= x >> np.uint32(16)
    return x


def signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """Coordinates of non-empty sets, one row per set."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    first = _permute((np.concatenate(sets) >> np.uint64(17)).astype(np.uint32), SHUFFLE)
    return np.stack([np.minimum.reduceat(_permute(first + np.uint32(k), SHIFTED), starts) for k in range(coordinates)], axis=1)


def buckets(sets: list[np.ndarray]) -> list[list[int]]:
    """Bucket numbers of each set, one per band; none for an empty set."""
    full = [s for s in sets if len(s)]
    if not full:
        return [[] for _ in sets]
    bands = signatures(full, BANDS * ROWS).astype(np.uint64).reshape(len(full), BANDS, ROWS)
    out = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for row in range(ROWS):
        out = mix(out, bands[:, :, row])
    found = iter(out.astype(np.int64).tolist())
    return [next(found) if len(s) else [] for s in sets]


def bitmap(hashes: np.ndarray) -> np.ndarray:
    """Which of the last bits of the hashes occur, as 64-bit words."""
    bits = np.zeros(BITMAP_WORDS * 64, np.uint8)
    bits[(hashes % np.uint64(len(bits))).astype(np.int64)] = 1
    return np.packbits(bits).view(np.int64)


def _common(a: str, b: str) -> Column:
    """Bits that two bitmaps share."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseAND(y))), F.lit(0), lambda total, n: total + n)


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(key, component) of every key in rows of ``a`` and ``b``; a component is its least key.

    Every key points to the least it knows of.  In turn, keys tell their larger
    and their smaller neighbours of it, until nothing changes.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.union(least.filter("m < a").select("a", F.col("m").alias("b"))).filter("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")
        new = scratch.store("edges", smaller.union(least.select("a", F.col("m").alias("b"))).distinct())
        # Done when no key points to two others and none is pointed to that points on.
        n, keys = new.agg(F.count(F.lit(1)), F.count_distinct("a")).first()
        if n == keys and new.select("b").join(new.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            roots = new.select("b").distinct()
            return new.select(F.col("a").alias("key"), F.col("b").alias("component")).union(roots.select(F.col("b").alias("key"), "b"))
        edges = new


def verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) that share at least ``percent`` of their union."""
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(sets.select(F.col("key").alias("a"), F.col("set").alias("set_a")), "a")
        .join(sets.select(F.col("key").alias("b"), F.col("set").alias("set_b")), "b")
        .filter(shared * 100 >= (F.size("set_a") + F.size("set_b") - shared) * percent)
        .select("a", "b")
    )


def all_pairs(members: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components in each bucket that their bitmaps do not rule out.

    ``members``: (bucket, key, size, component, n), with the number of members in the
    bucket.  Buckets are split into blocks, and every two blocks meet in a group.
    """

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        blocks = [part for _, part in pdf.groupby("block")]
        x, y = blocks[0], blocks[-1]
        if len(blocks) == 1 and pdf["low"].iloc[0] != pdf["high"].iloc[0]:
            return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)  # the other block is empty
        common = np.zeros((len(x), len(y)), np.int64)
        for p, q in zip(*(np.stack(side["bits"]).view(np.uint64).T for side in (x, y)), strict=True):
            common += np.bitwise_count(p[:, None] & q)

        def sides(column: str) -> tuple[np.ndarray, np.ndarray]:
            return x[column].to_numpy()[:, None], y[column].to_numpy()[None]

        (size, other_size), (ones, other_ones), (key, other) = sides("size"), sides("ones"), sides("key")
        shared = common + np.minimum(size - ones, other_size - other_ones)
        alike = np.minimum(shared, np.minimum(size, other_size)) * (100 + percent) >= (size + other_size) * percent
        alike &= np.not_equal(*sides("component"))
        if len(blocks) == 1:
            alike &= key > other
        i, j = np.nonzero(alike)
        a, b = key[i, 0], other[0, j]
        return pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b)})

    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    rows = members.join(bitmaps, "key").withColumn("block", F.pmod(F.xxhash64("key"), blocks).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    rows = rows.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    rows = rows.select("bucket", "low", "high", "block", "key", F.col("size").cast("long").alias("size"), "component", "bits", "ones")
    return rows.groupBy("bucket", "low", "high").applyInPandas(compare, "a long, b long").distinct()


def find_links(members: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame | None:
    """(key, component) of all keys with a link; None without any.

    ``members``: (bucket, key, size, company) of buckets with several keys, ``sets``:
    (key, set, bits, ones).  Keys are linked if their sets share at least ``percent``
    of their union.  Of a bucket, members with the most ``company`` are tested first.
    """
    found: DataFrame | None = None
    bitmaps = sets.select("key", "bits", "ones")

    def add_links(pairs: DataFrame) -> DataFrame | None:
        new = scratch.store("new", verify(scratch.store("pairs", pairs), sets, percent))
        if new.isEmpty():
            return found
        return components(new if found is None else new.union(found), scratch)

    members = members.withColumn("component", F.col("key"))
    at_once = 1
    while True:
        part = F.pmod(F.xxhash64("key", F.lit(at_once)), F.lit(at_once))
        chosen = members.groupBy("bucket", part.alias("part")).agg(F.max(F.struct("company", "key", "size", "component")).alias("p"))
        chosen = scratch.store("chosen", chosen.select("bucket", F.col("p.key").alias("other"), F.col("p.size").alias("other_size"), F.col("p.component").alias("other_component")))
        # What two sets share, times (100 + percent), must reach this for them to be linked.
        needed = (F.col("size") + F.col("other_size")) * percent
        alike = F.least("size", "other_size") * (100 + percent) >= needed
        # Bits that one set has and the other lacks stand for as many shingles at least.
        shared = _common("bits", "other_bits") + F.least(F.col("size") - F.col("ones"), F.col("other_size") - F.col("other_ones"))
        alike &= shared * (100 + percent) >= needed
        # Bitmaps come along for the join alone, which then makes no pair that they rule out.
        others = chosen.join(bitmaps.select(F.col("key").alias("other"), F.col("bits").alias("other_bits"), F.col("ones").alias("other_ones")), "other")
        pairs = members.join(bitmaps, "key").join(others, "bucket").filter((F.col("component") != F.col("other_component")) & alike)
        found = add_links(pairs.select(F.greatest("key", "other").alias("a"), F.least("key", "other").alias("b")).distinct())

        tested = chosen.select("bucket", F.col("other").alias("key"))
        members = members.select("bucket", "key", "size", "company").join(tested, ["bucket", "key"], "left_anti")
        if found is not None:
            members = members.join(found, "key", "left")
        members = members.withColumn("component", F.coalesce("component", "key") if found is not None else F.col("key"))
        # A bucket with members of one component only is done.
        left = members.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.count(F.lit(1)).alias("n"))
        members = scratch.store("members", members.join(left.filter("lo < hi").select("bucket", "n"), "bucket"))
        largest = members.agg(F.max("n")).first()[0]
        if largest is None:
            return found
        if largest <= PAIRWISE:
            return add_links(all_pairs(members, bitmaps, percent))
        at_once *= 4


def mark_near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Components of texts that share at least ``percent`` of their ``size``-word shingles.

    Words are runs without ASCII white space, A-Z in lower case.  Similarity is
    shared shingles by the union of both sets.

    Returns, per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``
    (smallest id that links lead to, the row's own included), ``kept`` (the row has
    that id) and ``text_hash``.  Only the id and text columns are read.

    * A text with fewer words than a shingle is one shingle.
    * Null, empty and blank texts have none and are linked with nothing.
    * A null id is no smallest one; a component of null ids has a null
      ``component_id`` and all its rows are kept.
    * Copies of a whole row are all kept or all dropped.
    """

    def make():
        def work(texts: list[bytes]) -> dict[str, list]:
            sets = [shingles(t, size) for t in texts]
            keys = [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets]
            return {"n_shingles": [len(s) for s in sets], "key": keys, "buckets": buckets(sets)}

        return work

    rows = docs.select(F.col(id_col).alias("doc_id"), utf8(text_col).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    scratch = Scratch(docs.sparkSession)
    signed = scratch.store("signed", map_texts(rows, "n_shingles long, key long, buckets array<long>", make))
    members = signed.select("key", F.col("n_shingles").alias("size"), F.explode("buckets").alias("bucket")).distinct()
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    # Copies keep most of an original's band values, so the member with the most
    # company in all its buckets is the likeliest to be similar to all others.
    company = F.sum("n").over(Window.partitionBy("key")).alias("company")
    members = scratch.store("shared", members.join(shared, "bucket").select("bucket", "key", "size", company))

    # Sets are made again for one text of each key that shares a bucket.
    texts = signed.join(members.select("key").distinct(), "key", "left_semi").groupBy("key").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("text")
    )
    texts = texts.select("key", F.col("text.doc_id").alias("of_id"), F.col("text.text_hash").alias("text_hash"))
    same = rows["text_hash"].eqNullSafe(texts["text_hash"]) & rows["doc_id"].eqNullSafe(texts["of_id"])
    needed = rows.join(texts, same).select("key", "text")

    def make_sets():
        def work(texts: list[bytes]) -> dict[str, list]:
            found = [shingles(t, size) for t in texts]
            bits = [bitmap(s) for s in found]
            return {"set": [s.astype(np.int64) for s in found], "bits": bits, "ones": [int(np.bitwise_count(b.view(np.uint64)).sum()) for b in bits]}

        return work

    sets = scratch.store("sets", map_texts(needed, "set array<long>, bits array<long>, ones int", make_sets).dropDuplicates(["key"]))

    ids = signed.filter("key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("least_id"))
    linked = find_links(members, sets, percent, scratch)
    if linked is not None:
        ids = ids.join(linked, "key", "left")
        together = ids.filter("component IS NOT NULL").groupBy("component").agg(F.min("least_id").alias("component_id"))
        ids = ids.join(together, "component", "left").select("key", F.coalesce("component_id", "least_id").alias("least_id"))
    component = F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("least_id"))
    return signed.join(ids, "key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "text_hash"
    )


def drop_near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row of each component of near duplicates, with all its columns.

    The smallest id stays; of copies of a whole row, and of rows without id that
    have the same text, one.
    """
    marked = mark_near_duplicates(docs, size, percent, id_col, text_col).withColumn("fingerprint", F.col("text_hash"))
    return keep_marked(docs, marked, F.xxhash64(utf8(text_col)), id_col)
