"""Exact nearest vectors by inner product, with cover trees over queries and data.

A cover tree is kept as an order of its vectors: each one is as far as possible
from all before it.  The first vectors of this order, as many as it takes to come
within half the distance that the level above needed, are the centres of a level,
and every centre hangs below its nearest one in the level above.

The upper levels are common to the whole table and made from a bounded sample:
cells, and regions of cells.  The driver compares regions, Spark the groups of rows
within them, and tasks go down the trees of those pairs of groups that may matter.
A pair of nodes is passed over if no query below it could find a score as good as
the worst kth score of these queries.  These start from the k best vectors in the
sample, and every vector takes part, so results are exact.

What is passed over depends on the vectors.  Clustered ones are mostly skipped.
Ones spread evenly in many dimensions have no near neighbours, so all are compared,
as one matrix product for each pair of groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.texts import cut_lineage

SAMPLE_ROWS = 4_096  # rows that upper levels and first scores come from
REGIONS = 64
GROUP_ROWS = 1_024  # vectors in a group of data, about
QUERIES = 1_024  # queries in a group, about
SLACK = 1e-9  # relative; bounds are computed in floating point
ANGLE_SLACK = 1e-6  # small angles lose half of their digits in a cosine


def spread(vectors: np.ndarray, first: int = 0, count: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows from ``first`` on, each as far as possible from those before it, and how far."""
    count = len(vectors) if count is None else min(count, len(vectors))
    order, gaps = np.empty(count, np.int64), np.empty(count)
    far = np.full(len(vectors), np.inf)
    squares = (vectors**2).sum(axis=1)
    row = first
    for place in range(count):
        order[place], gaps[place] = row, far[row]
        far = np.minimum(far, np.maximum(squares - 2 * (vectors @ vectors[row]) + squares[row], 0))
        far[row] = -1  # taken; equal rows still follow
        row = int(far.argmax())
    return order, np.sqrt(gaps)


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)


def measures(vectors: np.ndarray, centres: np.ndarray, at: np.ndarray) -> np.ndarray:
    """What bounds need of nodes: norm of the centre, covering radius, widest angle, shortest and longest row.

    Row i belongs to node ``at[i]``; every node has a row.
    """
    own, size = centres[at], np.linalg.norm(vectors, axis=1)
    norms = np.linalg.norm(centres, axis=1)
    both = size * norms[at]
    cosine = np.divide((vectors * own).sum(axis=1), both, out=np.full(len(at), -1.0), where=both > 0)
    found = np.array([norms, np.zeros_like(norms), np.zeros_like(norms), np.full_like(norms, np.inf), np.zeros_like(norms)])
    np.maximum.at(found[1], at, np.linalg.norm(vectors - own, axis=1))
    np.maximum.at(found[2], at, np.arccos(np.clip(cosine, -1, 1)))
    np.minimum.at(found[3], at, size)
    np.maximum.at(found[4], at, size)
    return found


def bound(dots: np.ndarray, q: np.ndarray, d: np.ndarray) -> np.ndarray:
    """No two rows of two nodes have a higher inner product; ``dots`` are those of the centres.

    The lower of two limits: by covering radii, and by the angle left between the
    two cones around the centres.
    """
    radii = dots + q[1] * d[0] + d[1] * q[0] + q[1] * d[1]
    both = q[0] * d[0]
    cosine = np.divide(dots, both, out=np.ones_like(dots), where=both > 0)
    left = np.cos(np.maximum(np.arccos(np.clip(cosine, -1, 1)) - q[2] - d[2] - ANGLE_SLACK, 0))
    cones = left * np.where(left > 0, q[4] * d[4], q[3] * d[3])
    return np.minimum(radii, cones) + SLACK * (q[0] + q[1]) * (d[0] + d[1])


class CoverTree:
    """Levels over vectors in the order of ``spread``; the last has a node for every row."""

    def __init__(self, vectors: np.ndarray, gaps: np.ndarray):
        self.vectors = vectors
        widths, width = [1], gaps[1] / 2 if len(gaps) > 1 else 0.0
        while widths[-1] < len(vectors):
            reached = int((gaps > width).sum()) if width > 0 else len(vectors)
            if reached > widths[-1]:
                widths.append(reached)
            width = width / 2 if reached < len(vectors) and width > gaps[1] * 1e-6 else 0.0
        self.widths = widths
        self.parents = [np.zeros(1, np.int64)]
        for above, here in zip(widths, widths[1:]):
            self.parents.append(nearest(vectors[:here], vectors[:above]) if above > 1 else np.zeros(here, np.int64))
        self.nodes = [np.arange(len(vectors))]  # each row's node, level by level
        for parents in reversed(self.parents[1:]):
            self.nodes.insert(0, parents[self.nodes[0]])
        self.measures = [measures(vectors, vectors[:width], at) for width, at in zip(widths, self.nodes)]

    def __len__(self) -> int:
        return len(self.widths)

    def lowest(self, level: int, values: np.ndarray) -> np.ndarray:
        """The lowest of the rows' values below each node of a level."""
        low = np.full(self.widths[level], np.inf)
        np.minimum.at(low, self.nodes[level], values)
        return low


def search(q: CoverTree, d: CoverTree, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, data row, score) of all pairs that no bound rules out and that reach the query's floor.

    Both trees are gone down together, a level at a time.
    """
    open_pairs, a, b = np.ones((1, 1), bool), 0, 0
    while True:
        rows, columns = np.flatnonzero(open_pairs.any(axis=1)), np.flatnonzero(open_pairs.any(axis=0))
        dots = q.vectors[rows] @ d.vectors[columns].T
        inner = open_pairs[np.ix_(rows, columns)]
        if a == len(q) - 1 and b == len(d) - 1:
            x, y = np.nonzero(inner & (dots >= floors[rows][:, None]))
            return rows[x], columns[y], dots[x, y]
        limits = bound(dots, q.measures[a][:, rows, None], d.measures[b][:, None, columns])
        open_pairs[np.ix_(rows, columns)] = inner & (limits >= q.lowest(a, floors)[rows][:, None])
        if a < len(q) - 1:
            a += 1
            open_pairs = open_pairs[q.parents[a]]
        if b < len(d) - 1:
            b += 1
            open_pairs = open_pairs[:, d.parents[b]]


def _matrix(blob: bytes, n: int) -> np.ndarray:
    return np.frombuffer(blob, np.float64).reshape(n, -1)


def _groups(rows: DataFrame, cells: np.ndarray, size: int, first: np.ndarray, first_ids: np.ndarray, k: int) -> DataFrame:
    """Pack (id, vector) rows into groups: vectors in the order of their tree, gaps, ids and first kth scores.

    ``around`` and ``within`` are the measures of the group's rows about its first
    vector and about the centre of its region.  A cell with more than ``size``
    vectors, even equal ones, has several groups.
    """
    regions = cells[:REGIONS]
    region_of = nearest(cells, regions)

    def cell(vectors: pd.Series) -> pd.Series:
        return pd.Series(nearest(np.stack(vectors), cells))

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        vectors, ids = np.stack(pdf["vector"]), pdf["id"].to_numpy(np.int64)
        order, gaps = spread(vectors, int(nearest(vectors.mean(axis=0)[None], vectors)[0]))
        vectors, ids = vectors[order], ids[order]
        floors = np.full(len(ids), -np.inf)
        if 0 < k <= len(first):
            scores = vectors @ first.T
            scores[ids[:, None] == first_ids] = -np.inf
            floors = np.partition(scores, -k, axis=1)[:, -k]
        region, whole = int(region_of[pdf["cell"].iloc[0]]), np.zeros(len(ids), np.int64)
        return pd.DataFrame(
            {
                "group": [f"{pdf['cell'].iloc[0]}:{pdf['part'].iloc[0]}"], "region": [region], "centre": [vectors[0]],
                "around": [measures(vectors, vectors[:1], whole)[:, 0]],
                "within": [measures(vectors, regions[region][None], whole)[:, 0]],
                "vectors": [vectors.tobytes()], "gaps": [gaps.tobytes()], "ids": [ids.tobytes()],
                "floors": [floors.tobytes()], "floor": [float(floors.min())],
            }
        )

    placed = rows.withColumn("cell", F.pandas_udf(cell, "int")("vector"))
    parts = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / size).alias("parts"))
    # One row per cell, of which there are no more than rows in the sample.
    placed = placed.join(F.broadcast(parts), "cell").withColumn("part", F.pmod(F.xxhash64("id"), "parts")).drop("parts")
    schema = "group string, region int, centre array<double>, around array<double>, within array<double>, vectors binary, gaps binary, ids binary, floors binary, floor double"
    return placed.groupBy("cell", "part").applyInPandas(pack, schema)


def _regions(groups: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers, measures and lowest floors of the regions that hold groups."""
    at = [F.col("within")[i] for i in range(5)]
    wide = [F.max(at[0]), F.max(at[1]), F.max(at[2]), F.min(at[3]), F.max(at[4])]
    found = groups.groupBy("region").agg(F.array(*wide).alias("m"), F.min("floor").alias("floor")).toPandas()
    return found["region"].to_numpy(np.int64), np.stack(found["m"]).T, found["floor"].to_numpy()


def group_pairs(queries: DataFrame, data: DataFrame, cells: np.ndarray) -> DataFrame:
    """Pairs (q, d) of groups that may hold a result: first by region, then group by group."""
    (q, q_measures, floors), (d, d_measures, _) = _regions(queries), _regions(data)
    limits = bound(cells[q] @ cells[d].T, q_measures[:, :, None], d_measures[:, None, :])
    x, y = np.nonzero(limits >= floors[:, None])
    near = queries.sparkSession.createDataFrame([(int(q[i]), int(d[j])) for i, j in zip(x, y)], "q_region int, d_region int")

    def may_matter(qc: pd.Series, qm: pd.Series, floor: pd.Series, dc: pd.Series, dm: pd.Series) -> pd.Series:
        dots = np.einsum("ij,ij->i", np.stack(qc), np.stack(dc))
        return pd.Series(bound(dots, np.stack(qm).T, np.stack(dm).T) >= floor.to_numpy())

    left = queries.select(F.col("group").alias("q"), F.col("region").alias("q_region"), F.col("centre").alias("qc"), F.col("around").alias("qm"), "floor")
    right = data.select(F.col("group").alias("d"), F.col("region").alias("d_region"), F.col("centre").alias("dc"), F.col("around").alias("dm"))
    # REGIONS squared rows at most.
    pairs = left.join(F.broadcast(near), "q_region").join(right, "d_region")
    return pairs.filter(F.pandas_udf(may_matter, "boolean")("qc", "qm", "floor", "dc", "dm")).select("q", "d")


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: float = 256.0) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, itself excepted.

    Components become floor(``scale`` x).  ``is_query`` is a condition on the
    columns of ``vectors`` that chooses the queries; every other row of another
    id is a candidate.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; equal scores go to the smaller id.  A query has fewer rows if
    there are fewer candidates.

    * Rows without id or vector, and vectors with null or non-finite components,
      take no part.  Nor do those of another length than most.
    * Copies of a whole row count once.
    * An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    x = F.col(vector_col)
    fine = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.filter(F.col(id_col).isNotNull() & fine).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double")).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    )
    rows = cut_lineage(rows.distinct())
    result = "query_id long, rank int, vec_id long, score long"
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"), F.count_if("is_query").alias("queries"))
    usual = lengths.orderBy(F.desc("n"), "length").first()
    if usual is None or not usual["queries"]:
        return spark.createDataFrame([], result)
    rows = rows.filter(F.size("vector") == usual["length"])
    share = int(min(1.0, SAMPLE_ROWS / usual["n"]) * 1_000_000)
    sample = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share).select("id", "vector").toPandas()
    if sample.empty:
        sample = rows.limit(1).select("id", "vector").toPandas()
    first, first_ids = np.stack(sample["vector"]), sample["id"].to_numpy(np.int64)
    distinct = np.unique(first_ids, return_index=True)[1]  # an id may have several vectors
    first, first_ids = first[distinct], first_ids[distinct]
    cells = first[spread(first, count=-(-usual["n"] // GROUP_ROWS))[0]]

    data = cut_lineage(_groups(rows.select("id", "vector"), cells, GROUP_ROWS, first, first_ids, 0))
    queries = rows.filter("is_query").select("id", "vector")
    queries = cut_lineage(_groups(queries, cells[: -(-usual["queries"] // QUERIES)], QUERIES, first, first_ids, k))

    def search_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for pair in pdf.itertuples():
                query_ids, ids = np.frombuffer(pair.query_ids, np.int64), np.frombuffer(pair.ids, np.int64)
                q = CoverTree(_matrix(pair.queries, len(query_ids)), np.frombuffer(pair.query_gaps))
                d = CoverTree(_matrix(pair.vectors, len(ids)), np.frombuffer(pair.gaps))
                x, y, scores = search(q, d, np.frombuffer(pair.floors))
                found = pd.DataFrame({"query_id": query_ids[x], "vec_id": ids[y], "score": scores.astype(np.int64)})
                found = found[found["query_id"] != found["vec_id"]].sort_values(["score", "vec_id"], ascending=[False, True])
                yield found.groupby("query_id").head(k)

    # Queries travel to the groups of data, each of which is moved once.
    work = (
        group_pairs(queries, data, cells)
        .join(queries.select(F.col("group").alias("q"), F.col("vectors").alias("queries"), F.col("gaps").alias("query_gaps"), F.col("ids").alias("query_ids"), "floors"), "q")
        .join(data.select(F.col("group").alias("d"), "vectors", "gaps", "ids"), "d")
    )
    found = work.mapInPandas(search_pairs, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
