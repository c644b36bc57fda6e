"""The audit of filter orders compared with applying every order to every text."""

import re
from itertools import permutations

from runlens.llm.filter_audit import audit_filters

LONG = " ".join(f"word{i}" for i in range(250))
COMMON = "again and " * 200
TEXTS = [None, "", LONG, LONG + " $", LONG.upper(), LONG.title(), COMMON, COMMON + "#", "A B c\x0bd", "one\ttwo|", LONG * 30]


def failed(row, rows):
    text = row.text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": any((r.text or "") == text and r.doc_id is not None and (row.doc_id is None or r.doc_id < row.doc_id) for r in rows),
    }


def expected(rows, good, toxic):
    fails = [failed(row, rows) for row in rows]
    out = {}
    for part in {row.source or "" for row in rows}:
        docs = [(row, f) for row, f in zip(rows, fails, strict=True) if (row.source or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if d[1][letter]]
                left = [d for d in left if not d[1][letter]]
                all_fails = [f for _, f in docs if f[letter]]
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(all_fails) - len(gone), sum(sum(f.values()) == 1 for f in all_fails),
                    sum(row.doc_id in good for row, _ in gone), sum(row.doc_id in toxic for row, _ in gone),
                ]
                removed_by[letter] += len(gone)
        for (at, order, step), values in out.items():
            if at == part:
                values.append(removed_by[order[step - 1]])
    return out


def test_all_orders(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], ["a", "b", None, ""][i % 4]) for i in range(40)]
    rows += [(3, TEXTS[3], "b"), (3, TEXTS[3], "b"), (None, LONG, "a"), (None, "only null ids", "c"), (None, "only null ids", "c")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, source string, mask string, part int").repartition(4)
    marks = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 30, 2)] + [(1, None, None), (3, 1, 1), (3, 0, None), (None, 1, 1), (99, 1, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    good = {i for i, quality, _ in marks if quality == 1 and i is not None}
    toxic = {i for i, _, bad in marks if bad == 1 and i is not None}
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in audit_filters(docs, labels).collect()}
    assert got == expected(docs.collect(), good, toxic)
    assert len(got) == 4 * 600
    assert audit_filters(docs.limit(0), labels).count() == 0
