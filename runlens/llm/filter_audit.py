"""How quality filters interact: what each one removes in every possible order.

Every text fails some of five filters; the set of them is its mask.  There are 32
masks, so the texts are counted once by part and mask, and all orders are worked out
on masks alone.  A recursive query extends orders of filters by one unused filter
at a time and notes for every mask what that step does to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.texts import cut_lineage

# A: few words, B: few distinct words, C: many capitals, D: special characters, E: copy.
FILTERS = "ABCDE"
WORD = r"[^\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPECIAL = r"[#$%&*|]"

# ``letters`` has each filter's letter and bit, ``masks`` all sets of failed filters.
# Every level holds, for all masks, what an order's last filter does: it removes a
# text, meets one that is gone already (redundant), or lets it pass.
STEPS_SQL = """
WITH RECURSIVE steps (filter_order, step, mask, applied, fails, gone) AS (
    SELECT CAST('' AS STRING), 0, mask, 0, false, false FROM {masks}
    UNION ALL
    SELECT concat(filter_order, letter), step + 1, mask, applied | bit, (mask & bit) > 0, (mask & applied) > 0
    FROM steps JOIN {letters} ON (applied & bit) = 0
)
SELECT filter_order AS prefix, step, mask,
    (mask & applied) = 0 AS kept,
    fails AND NOT gone AS removed,
    fails AND gone AS redundant,
    fails AND bit_count(mask) = 1 AS only_this
FROM steps WHERE step > 0
"""


def failed_filters(text: Column) -> Column:
    """Bits 0 to 3: which of the filters A to D the text fails."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    fails = [
        F.size(words) < 200,
        F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        capitals * 100 > F.length(text) * 2,
        text.rlike(SPECIAL),
    ]
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(fails)]
    return bits[0] + bits[1] + bits[2] + bits[3]


def count_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, docs, good, toxic): documents and labelled ones by what they fail."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        failed_filters(text).alias("failed"),
    )
    rows = cut_lineage(rows)
    # The first document of each text, found by its id, so a text with many copies
    # is never one task's work.
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("digest", "first_digest")
    marked = rows.join(firsts, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("digest") == F.col("first_digest")), "left")
    is_copy = F.when(F.col("first_digest").isNull(), 1 << 4).otherwise(0)
    known = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic")
    )
    return (
        marked.join(known, F.col("doc_id") == F.col("labelled_id"), "left")
        .groupBy("part", (F.col("failed") + is_copy).alias("mask"))
        .agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effect of each filter at each place of all 120 orders, for every part.

    ``docs`` has ``doc_id``, ``text`` and ``source`` (the part), ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``; other columns are not read.  The
    filters reject texts with A: under 200 words; B: less than half of the
    words distinct; C: over 2 % capitals A to Z; D: any of ``#$%&*|``; E: the same
    text as a document with a smaller id, whatever its part.

    Returns, per ``part``, ``filter_order`` and ``step`` (1 to 5), numbers of
    documents: ``kept`` after the step; ``removed`` by it; ``redundant``, which
    fail its filter but were removed before; ``unique_fails``, which fail no other
    filter; ``good_lost`` and ``toxic_lost``, removed ones labelled so; and
    ``shapley``, what its filter removes over all orders together.

    * A null text is empty, and a null source is the part ''.
    * Rows with the smallest id of a text are all originals.  A null id is larger
      than any other.
    * If an id has several labels, 1 counts.  Documents without label are neither
      good nor toxic.
    * Without documents there are no parts and no rows.
    """
    spark = docs.sparkSession
    counts = cut_lineage(count_masks(docs, labels))
    letters = spark.createDataFrame([(letter, 1 << i) for i, letter in enumerate(FILTERS)], "letter string, bit int").coalesce(1)
    masks = spark.range(0, 1 << len(FILTERS), 1, 1).select(F.col("id").cast("int").alias("mask"))
    steps = cut_lineage(spark.sql(STEPS_SQL, letters=F.broadcast(letters), masks=masks))

    measures = {
        "kept": ("kept", "docs"),
        "removed": ("removed", "docs"),
        "redundant": ("redundant", "docs"),
        "unique_fails": ("only_this", "docs"),
        "good_lost": ("removed", "good"),
        "toxic_lost": ("removed", "toxic"),
    }
    sums = [F.sum(F.when(F.col(when), F.col(what)).otherwise(0)).alias(name) for name, (when, what) in measures.items()]
    # A prefix is shared by all orders that begin with it: 325 of them stand for 600 steps.
    per_prefix = counts.join(F.broadcast(steps), "mask").groupBy("part", "prefix", "step").agg(*sums)
    orders = steps.filter(F.col("step") == len(FILTERS)).select(F.col("prefix").alias("filter_order")).distinct()
    prefixes = orders.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("length"))
    prefixes = prefixes.select("filter_order", F.expr("substring(filter_order, 1, length)").alias("prefix"))
    same_filter = Window.partitionBy("part", F.substring("prefix", -1, 1))
    return (
        per_prefix.join(F.broadcast(prefixes), "prefix")
        .withColumn("shapley", F.sum("removed").over(same_filter))
        .select("part", "filter_order", "step", *measures, "shapley")
    )
