"""Merkle manifest of a dataset: proofs that a document belongs to it unchanged.

Documents are leaves of one tree per source, in the order of their ids.  The
roots of these trees are the leaves of a last tree, whose root stands for the whole
table.  A node's witness is what it takes to compute the root from it: at every
level, the digests left and right of it in its run of siblings.

Witnesses grow while leaves are appended.  A run of siblings stays open until it is
full; completing it extends the witnesses of everything beneath.  Each source is cut
into aligned blocks, which tasks append on their own.  The blocks' roots are then
appended to the next layer in the same way, and what that adds to their witnesses is
handed down to the leaves.  So no task sees more than one block, whatever the
size of a source.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.texts import cut_lineage
from runlens.operators.ranking import rank_within

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

Step = tuple[str, str]  # the digests left and right of a node among its siblings


@dataclass(frozen=True)
class Shape:
    """Siblings under one parent, and levels that a full block has."""

    fan_out: int = 16
    block_levels: int = 3

    @property
    def block(self) -> int:
        return self.fan_out**self.block_levels

    def block_of(self, pos: str) -> Column:
        return F.floor(F.col(pos) / self.block).alias("block")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class Appender:
    """A tree that takes one leaf after the other and keeps all their witnesses."""

    def __init__(self, fan_out: int) -> None:
        self.fan_out = fan_out
        self.witnesses: list[list[Step]] = []
        self.runs: list[list[tuple[str, int]]] = [[]]  # per level, the open run: nodes with their first leaves

    def append(self, leaf: str) -> None:
        self.runs[0].append((leaf, len(self.witnesses)))
        self.witnesses.append([])
        level = 0
        while len(self.runs[level]) == self.fan_out:
            self._complete(level)
            level += 1

    def _complete(self, level: int) -> None:
        nodes, firsts = zip(*self.runs[level], strict=True)
        for i, (first, end) in enumerate(zip(firsts, [*firsts[1:], len(self.witnesses)], strict=True)):
            step = ("".join(nodes[:i]), "".join(nodes[i + 1 :]))
            for witness in self.witnesses[first:end]:
                witness.append(step)
        if level + 1 == len(self.runs):
            self.runs.append([])
        self.runs[level + 1].append((digest("".join(nodes)), firsts[0]))
        self.runs[level] = []

    def finish(self, levels: int | None = None) -> str:
        """Complete the open runs; the root after ``levels`` levels, or where one node is left."""
        level = 0
        while level != levels if levels is not None else (level + 1 < len(self.runs) or len(self.runs[level]) > 1):
            if self.runs[level]:
                self._complete(level)
            level += 1
        return self.runs[level][0][0]


def append_block(shape: Shape, block: int, leaves: list[str]) -> tuple[str, list[list[Step]]]:
    """Root and witnesses of one aligned block of a tree.

    A tree of a single block ends where one node is left.  Its block is the first
    one and not full; a full one has all levels in any case.
    """
    tree = Appender(shape.fan_out)
    for leaf in leaves:
        tree.append(leaf)
    return tree.finish(None if block == 0 and len(leaves) < shape.block else shape.block_levels), tree.witnesses


def fold(leaf: str, witness: list[Step]) -> str:
    """The root computed from a leaf and its witness."""
    for before, after in witness:
        leaf = digest(before + leaf + after)
    return leaf


def proof_digest(witness: list[Step]) -> str:
    return digest("".join(before + after for before, after in witness))


# A tree's nodes are rows of (tree, pos, digest), with positions from 0.
NODES = "tree string, pos long, digest string"
STEPS = "array<struct<before: string, after: string>>"
WITNESSES = f"tree string, pos long, subroot string, witness {STEPS}"


def build_layers(nodes: DataFrame, shape: Shape) -> list[DataFrame]:
    """``nodes`` and, layer by layer, the roots of their blocks, until each tree has one node."""

    def root_of(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        root, _ = append_block(shape, int(key[1]), rows.sort_values("pos")["digest"].tolist())
        return pd.DataFrame({"tree": [key[0]], "pos": [key[1]], "digest": [root]})

    layers = [nodes]
    while len(layers) == 1 or not layers[-1].filter("pos > 0").isEmpty():
        blocks = layers[-1].select("tree", "pos", "digest").groupBy("tree", shape.block_of("pos"))
        layers.append(cut_lineage(blocks.applyInPandas(root_of, NODES)))
    return layers


def hand_down(
    nodes: DataFrame, above: DataFrame, shape: Shape, make: Callable[[pd.DataFrame, list[list[Step]], str | None], pd.DataFrame], schema: str
) -> DataFrame:
    """Extend the witnesses of ``nodes`` within their blocks by those of the blocks' roots.

    ``make`` turns a block's rows, their witnesses and the root of the source's tree
    into the result.
    """

    def extend(key: tuple, rows: pd.DataFrame, root: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pos")
        _, witnesses = append_block(shape, int(key[1]), rows["digest"].tolist())
        higher = [(step["before"], step["after"]) for step in root["witness"][0]]
        return make(rows, [witness + higher for witness in witnesses], root["subroot"][0])

    return nodes.groupBy("tree", shape.block_of("pos")).cogroup(above.groupBy("tree", F.col("pos").alias("block"))).applyInPandas(extend, schema)


def _witness_rows(rows: pd.DataFrame, witnesses: list[list[Step]], subroot: str | None) -> pd.DataFrame:
    steps = [[{"before": before, "after": after} for before, after in witness] for witness in witnesses]
    return pd.DataFrame({"tree": rows["tree"], "pos": rows["pos"], "subroot": subroot, "witness": steps})


def _witnesses(layers: list[DataFrame], top: DataFrame, shape: Shape) -> DataFrame:
    """Witnesses of the second of ``layers``, from those of the last one."""
    for nodes in reversed(layers[1:-1]):
        top = hand_down(nodes, top, shape, _witness_rows, WITNESSES)
    return top


def leaf_digest(text: str | Column = "text") -> Column:
    """Digest of a document's fields, each with its length in bytes; ``-`` for a null."""
    fields = [F.col(name).cast("string") for name in FIELDS[:-1]] + [F.col(text) if isinstance(text, str) else text]
    parts = [F.when(field.isNull(), "-").otherwise(F.concat(F.octet_length(field).cast("string"), F.lit(":"), field)) for field in fields]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def prove_documents(docs: DataFrame, presented: Column | None = None, shape: Shape = Shape()) -> DataFrame:
    """Root of all documents, each one's proof, and whether a presented text passes it.

    ``docs`` has ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``; other
    columns are not read.  ``presented`` is the text that someone shows as the
    document's, the stored one by default.

    Returns per document: ``doc_id``; ``leaf``, the digest of its fields; ``subroot`` of
    its source; ``root`` of the table; ``proof_sha256``, the digest of all siblings
    on its way to the root; ``folded_root``, computed from the presented text and these
    siblings; ``verified``, whether that is the root.  Digests are SHA-256 in
    lower-case hex.

    * Any column can be null; a null is told from an empty text.
    * A null source is a source of its own, before all others.
    * Null ids come first in a source; rows with equal ids are ordered by their leaves.
    * An only document has no siblings, and its leaf is the root.
    * Without documents there is no root and the result is empty.
    """
    stored = F.col("text").cast("string")
    leaf = leaf_digest(stored)
    shown = leaf if presented is None else F.when(presented.eqNullSafe(stored), leaf).otherwise(leaf_digest(presented.cast("string")))
    tree = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), F.col("source").cast("string")))
    rows = cut_lineage(docs.select("doc_id", tree.alias("tree"), leaf.alias("digest"), shown.alias("shown")))

    def numbered(nodes: DataFrame, *order: Column) -> DataFrame:
        return cut_lineage(rank_within(nodes, ["tree"], list(order), "pos").withColumn("pos", F.col("pos") - 1))

    sources = build_layers(numbered(rows, F.col("doc_id").asc_nulls_first(), F.col("digest")), shape)
    subroots = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    whole = build_layers(numbered(subroots, F.col("source")), shape)

    no_steps = F.array().cast(STEPS).alias("witness")
    root = whole[-1].select("tree", "pos", F.lit(None).cast("string").alias("subroot"), no_steps)

    def of_source(rows: pd.DataFrame, witnesses: list[list[Step]], _: str | None) -> pd.DataFrame:
        return _witness_rows(rows.assign(tree=rows["source"], pos=0), witnesses, None).assign(subroot=rows["digest"])

    tops = cut_lineage(hand_down(whole[0], _witnesses(whole, root, shape), shape, of_source, WITNESSES))

    def proven(rows: pd.DataFrame, witnesses: list[list[Step]], subroot: str | None) -> pd.DataFrame:
        return pd.DataFrame({
            "doc_id": rows["doc_id"],
            "leaf": rows["digest"],
            "subroot": subroot,
            "proof_sha256": [proof_digest(witness) for witness in witnesses],
            "folded_root": [fold(shown, witness) for shown, witness in zip(rows["shown"], witnesses, strict=True)],
        })

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = hand_down(
        sources[0], _witnesses(sources, tops, shape), shape, proven, f"doc_id {id_type}, leaf string, subroot string, proof_sha256 string, folded_root string"
    )
    root_digest = F.broadcast(whole[-1].select(F.col("digest").alias("root")))  # one row
    return found.join(root_digest).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
