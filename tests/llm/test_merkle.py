"""The dataset manifest compared with trees built level by level."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from runlens.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, digest int, pos int"


def sha(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels_over(nodes, fan_out):
    """All levels of a tree, from the leaves to the root."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha(*below[i : i + fan_out]) for i in range(0, len(below), fan_out)])
    return levels


def siblings(levels, at, fan_out):
    """Per level: the other nodes of the run, and the place of the node among them."""
    out = []
    for nodes in levels[:-1]:
        start = at - at % fan_out
        out.append((nodes[start:at], nodes[at + 1 : start + fan_out]))
        at //= fan_out
    return out


def leaf(row, text):
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def expected(rows, shown, fan_out):
    """What the manifest must hold, as sorted tuples."""
    trees = {}
    for row in rows:
        trees.setdefault(row.source, []).append(row)
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    for docs in trees.values():
        docs.sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r, r.text)))
    built = {s: levels_over([leaf(r, r.text) for r in trees[s]], fan_out) for s in order}
    top = levels_over([built[s][-1][0] for s in order], fan_out)
    out = []
    for place, source in enumerate(order):
        for at, row in enumerate(trees[source]):
            way = siblings(built[source], at, fan_out) + siblings(top, place, fan_out)
            node = leaf(row, shown(row))
            for before, after in way:
                node = sha(*before, node, *after)
            proof = sha(*[d for before, after in way for d in before + after])
            root = top[-1][0]
            out.append((row.doc_id, leaf(row, row.text), built[source][-1][0], root, proof, node, node == root))
    return sorted(map(repr, out))


@pytest.mark.parametrize("fan_out, levels", [(16, 3), (3, 1), (2, 2)])
def test_manifest(spark, fan_out, levels):
    """Small fans make many blocks and layers of the same rows."""
    sizes = {"hot": 61, "b": 16, "é": 17, "Z": 1, None: 4, "": 3}
    rows = [(i, s, "en", i, f"Text {i}" if i % 3 else f"text {i}") for s, n in sizes.items() for i in range(n)]
    rows += [(5, "hot", None, None, None), (None, "hot", "en", 3, "No id"), (None, None, None, None, None)]
    rows += [(7, "hot", "en", 1, ""), (7, "hot", "en", 1, ""), (8, "hot", "de", 1, "Ä" * 50_000)]
    docs = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA).repartition(5)

    def shown(row):
        return row.text if row.text is None or (row.doc_id or 0) % 2 else row.text.lower().replace("ä", "Ä")

    even = F.coalesce(F.col("doc_id"), F.lit(0)) % 2 == 0
    presented = F.when(even, F.translate("text", "TN", "tn")).otherwise(F.col("text"))
    got = merkle.prove_documents(docs, presented, merkle.Shape(fan_out, levels))
    assert sorted(repr(tuple(r)) for r in got.collect()) == expected(docs.collect(), shown, fan_out)


def test_one_document_and_none(spark):
    one = spark.createDataFrame([(1, "a", "en", 4, "Text", "", 0, 0)], SCHEMA)
    row = merkle.prove_documents(one).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified
    assert row.proof_sha256 == sha()
    assert merkle.prove_documents(one.limit(0)).count() == 0
