"""Secrets, toxicity and language model on made-up texts."""

import math
import random
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from runlens.llm import language_model, secret_scan, toxicity
from runlens.llm.texts import likely_in, map_texts, slices

WORDS = ["the", "workflow", "failed", "again", "because", "token", "server", "restarted", "nightly", "job"]


def test_spans_of_secrets(spark):
    # made-up credentials for the test
    rng = random.Random(8)
    unknown = "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(40))
    texts = [
        None, "", "é password = 'hunter2x' and token:abc", f"key AKIA{'Q7' * 8} end", "x" + "0af1" * 7, f"see {unknown} there",
        "secret: short getUserNameByIdentifierAndTenant", 'API_KEY="0123456789abcdef01234567"', "AKIASHORT " + "a" * 23,
    ]
    # ordinary text and a few keys to learn from
    ordinary = [*WORDS, "getUser", "byName", "tenantIds", "userIdentifier", "forTenant", "andName", "Nightly"]
    texts += [" ".join(rng.choice(ordinary) for _ in range(300)) for _ in range(20)]
    texts += ["password=" + "".join(rng.choice("0123456789abcdef") for _ in range(18)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.find_secrets(docs).collect()}
    assert got[0] == got[1] == got[6] == got[8] == []
    assert got[2] == [("assign", 2, 22)]
    assert got[3] == [("access", 4, 24)]
    assert got[4] == [("hex", 1, 29)]
    assert got[5] == [("random", 4, 44)]
    assert got[7] == [("assign", 0, 33), ("hex", 9, 33)]
    assert all(got[i] == [] for i in range(9, 29))
    clean = {r.doc_id: r.text for r in secret_scan.redact(docs).collect()}
    assert clean[0] is None and clean[5] == "see [secret] there" and clean[7] == '[secret]"'
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0


def toxic_docs(spark):
    """Made-up insults, half of them inflected, in otherwise random texts; ids without meaning."""
    rng = random.Random(3)
    rows = []
    for i in range(1500):
        words = ["".join(rng.choice("abcdehilmnorstu") for _ in range(rng.randint(2, 7))) for _ in range(60)]
        toxic = i % 8 == 0
        if toxic:
            words[rng.randrange(60)] = rng.choice(["zorkface", "grumblor" + rng.choice(["en", "um", "ix", "a"])])
            words[rng.randrange(60)] = rng.choice(["zorkface", "vilestum"])
        rows.append((i, " ".join(words), int(toxic), "x"))
    rows += [(5000, None, None, "x"), (5001, "", None, "x"), (None, "zorkface vilestum", None, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, hits string").repartition(4)


def test_toxicity_on_held_out_texts(spark):
    docs = toxic_docs(spark)
    labels = docs.select("doc_id", "toxic")
    scored = toxicity.score_toxicity(docs.drop("toxic"), labels, lambda i: i % 5 == 0).join(labels, "doc_id")
    held = scored.filter("held_out").toPandas()
    assert ((held.predicted == 1) == (held.toxic == 1)).mean() > 0.98
    assert held.score.between(0, 1).all()
    blank = toxicity.score_toxicity(docs.drop("toxic"), labels, lambda i: i % 5 == 0).filter("doc_id >= 5000 OR doc_id IS NULL")
    assert sorted((str(r.doc_id), r.predicted) for r in blank.collect()) == [("5000", 0), ("5001", 0), ("None", 1)]
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.filter("toxic = 1").count() < 5 and kept.filter("toxic = 0").count() > 1300
    nothing = toxicity.score_toxicity(docs, labels.limit(0), lambda i: i % 5 == 0)
    assert nothing.filter("predicted = 1").count() == 0
    assert toxicity.score_toxicity(docs.limit(0), labels, lambda i: i % 5 == 0).count() == 0


def brute_force(train: list[list], texts: list[list]) -> list[float]:
    """Interpolated modified Kneser-Ney scores of tokens, None being the end of a text."""
    single, triples, starts = Counter(), Counter(), Counter()
    for t in train:
        single.update(t)
        starts[None, t[0]] += 1
        triples.update(zip([None, *t[:-2]], t[:-1], t[1:]))
    pairs = Counter((v, w) for _, v, w in triples) + starts  # different words before; at the start, occurrences
    before = Counter(w for _, w in pairs)

    def cuts(counts):
        return language_model.discounts(*(sum(c == i for c in counts.values()) for i in (1, 2, 3, 4)))

    d_triple, d_pair, d_word = cuts(triples), cuts(pairs), cuts(before)
    mass, total = Counter(), Counter()
    for counts, d in ((triples, d_triple), (pairs, d_pair)):
        for (*context, _), c in counts.items():
            mass[tuple(context)] += d[min(c, 3)]
            total[tuple(context)] += c
    left = sum(d_word[min(c, 3)] for c in before.values())

    def p(*words):
        *context, w = words
        if not context:
            return (before[w] - d_word[min(before[w], 3)] + left / (len(single) + 1)) / len(pairs)
        counts, d = (triples, d_triple) if len(context) == 2 else (pairs, d_pair)
        lower, key = p(*words[1:]), tuple(context)
        return (counts[words] - d[min(counts[words], 3)] + mass[key] * lower) / total[key] if total[key] else lower

    for context in [(None,), (None, "the"), ("the", "job"), ("job", "the")]:
        assert abs(sum(p(*context, w) for w in single) + p(*context, "unseen") - 1) < 1e-9
    return [math.log10(p(None, t[0])) + sum(math.log10(p(*x)) for x in zip([None, *t[:-2]], t[:-1], t[1:])) for t in texts]


def test_language_model_equals_brute_force(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choice(WORDS) for _ in range(rng.randint(0, 40))).capitalize() for _ in range(200)]
    texts += [None, "  ", "Unseen words here", "the job"]
    texts += [" ".join(rng.choice([*WORDS, *(f"rare{i}" for i in range(300))]) for _ in range(150)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double").repartition(5)
    got = language_model.score_texts(docs, F.col("doc_id") % 5 == 2).orderBy("doc_id").toPandas()
    tokens = [[*(w.decode() for w in (t or "").encode().lower().split()), None] for t in texts]
    train = [t for i, t in enumerate(tokens) if i % 5 != 2]
    assert np.allclose(got.score, brute_force(train, tokens))
    seen = Counter(w for t in train for w in t)
    n, v = sum(seen.values()), len(seen)
    assert (got.train_tokens == n).all()
    assert list(got.n_known) == [sum(seen[w] > 0 for w in t) for t in tokens]
    assert np.allclose(got.base_score, [sum(math.log10((seen[w] + 0.1) / (n + 0.1 * (v + 1))) for w in t) for t in tokens])
    untrained = language_model.score_texts(docs, F.lit(True))
    assert untrained.filter("score <> 0 OR n_known > 0").count() == 0
    assert language_model.score_texts(docs.limit(0), F.lit(False)).count() == 0


def test_scoring_takes_many_short_texts_at_once(spark, monkeypatch):
    """Each look-up visits all files of the model, so few of them must do for many texts."""
    batch = pa.RecordBatch.from_pydict({"text": [b"the job"] * 3000 + [b"x" * 3000, None] * 200})
    parts = list(slices(batch, "text", 30_000))
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))
    assert [p.num_rows for p in parts] == [3006, 128, 128, 128, 10]
    assert [p.num_rows for p in slices(batch, "text", 0)] == [128] * 26 + [72]
    assert not list(slices(batch.slice(0, 0), "text", 1))
    sizes = []
    monkeypatch.setattr(language_model, "map_texts", lambda *args, bytes_at_once=0, **kw: sizes.append(bytes_at_once) or map_texts(*args, **kw))
    language_model.score_texts(spark.createDataFrame([(1, "the job")], "doc_id long, text string"), F.lit(False))
    assert sizes[0] >= 1 << 20


def test_language_model_uses_two_words_of_context(spark):
    # made-up texts: "or" is followed by the word before it, which a single word of context cannot tell
    names = ["red", "green", "blue", "grey"]
    texts = [f"{name} or {name}" for name in names for _ in range(50)] + ["red or red", "red or blue"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    same, other = language_model.score_texts(docs, F.col("doc_id") >= 200).filter("held_out").orderBy("doc_id").collect()
    assert same.perplexity < 1.6 and other.perplexity > 2 * same.perplexity


def test_few_texts_without_label_reach_the_join(spark):
    rows = spark.range(20_000).selectExpr("nullif(id, 7) AS doc_id", "encode('text ' || id, 'UTF-8') AS text")
    labels = spark.range(0, 40_000, 10).selectExpr("id AS doc_id", "cast(id % 20 = 0 AS int) AS toxic")
    wanted = likely_in(rows, labels)
    assert wanted.schema == rows.schema
    assert wanted.join(labels, "doc_id").count() == 2_000 and wanted.count() < 2_020
    assert likely_in(rows.union(rows), labels.union(labels)).count() == 2 * wanted.count()
    assert likely_in(rows, labels.limit(0)).count() == 0
    assert likely_in(rows, labels.withColumn("doc_id", F.col("doc_id").cast("int"))).count() == 20_000
    labelled = toxicity.labelled_texts(rows, labels)
    plan = labelled._jdf.queryExecution().executedPlan().toString()
    # The marks are read first, then texts are compressed, and what is left is shuffled.
    assert plan.index("SortMergeJoin") < plan.index("Exchange") < plan.index("ArrowEvalPython") < plan.index("BroadcastHashJoin")
    assert labelled.count() == 2_000


def test_labelled_texts_travel_compressed(spark):
    docs = toxic_docs(spark).filter("doc_id < 1500")
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    moved = toxicity.labelled_texts(rows, docs.select("doc_id", "toxic"))
    got, texts = moved.collect(), docs.collect()
    assert sorted((zlib.decompress(r.text).decode(), r.toxic) for r in got) == sorted((r.text, r.toxic) for r in texts)
    assert sum(len(r.text) for r in got) < 0.7 * sum(len(r.text) for r in texts)


def test_votes_of_patterns(spark):
    texts = ["STOP it !!", "STOP !!", "nooooo way", "what a f**l", "plain words !!", "** no"]
    rows = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "doc_id long, text binary")
    votes = {r.doc_id: r.votes >> toxicity.LEXICON_VOTERS for r in toxicity.find_hits(rows, ["vile"]).collect()}
    assert votes == {0: 0, 1: 1, 2: 2, 3: 4, 4: 0, 5: 0}


def test_rare_toxic_words_outside_the_classifiers_sample(spark):
    """Words are counted over all labels, however few texts the classifier is fitted to."""
    docs = toxic_docs(spark).filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    rare = F.when((F.col("toxic") == 1) & (F.col("doc_id") % 80 == 0), F.concat("text", F.lit(" zworfling"))).otherwise(F.col("text"))
    docs = docs.withColumn("text", rare)
    shown = spark.createDataFrame([(10**6, "you zworfling")], "doc_id long, text string")
    both = docs.select("doc_id", "text").unionByName(shown)
    scored = toxicity.score_toxicity(both, docs.select("doc_id", "toxic"), lambda i: i < 0, sample_rows=150)
    plain = scored.filter("doc_id = 1000000").first()
    assert plain.score > 0.3
