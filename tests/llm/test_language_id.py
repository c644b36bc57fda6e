"""Languages learnt from short texts that the test builds."""

import random

import numpy as np
from pyspark.sql import functions as F

from runlens.llm import language_id

WORDS = {
    "en": "the of and to in is was that for with they have this from which".split(),
    "de": "der die und das nicht ist für über auch ein sich dass werden größer".split(),
    "ру": "и в не на что он как это по но они мы этот который".split(),
}
SCHEMA = "doc_id long, text string, lang string, source string, score int, held_out int"


def make_rows():
    rng = random.Random(3)
    rows = []
    for i in range(300):
        lang = list(WORDS)[i % 3]
        rows.append((i, " ".join(rng.choice(WORDS[lang]) for _ in range(rng.choice([5, 30, 200]))), lang))
    return rows


def test_held_out_texts_and_odd_ones(spark):
    rows = make_rows()
    odd = {
        1000: (None, None, "und"),
        1001: ("", "en", "und"),
        1002: (" 12, 34 – 56!\n", "en", "und"),
        1003: ("ДЛЯ НЕ НА ЭТО КАК ОНИ " * 3, None, "ру"),
        1004: ("These are the words that they have. " * 30_000 + "über die", None, "en"),
        1005: ("DER DIE UND DAS NICHT IST", None, "de"),
    }
    rows += [(i, text, lang) for i, (text, lang, _) in odd.items()] + [(None, *rows[0][1:]), rows[7], rows[7]]
    docs = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA).repartition(4)
    got = language_id.identify_languages(docs, F.col("doc_id") % 4 == 2)
    assert got.columns == ["doc_id", "held_out", "lang_pred", "score"]
    found = got.collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert all(by_id[i].lang_pred == want for i, (_, _, want) in odd.items())
    assert all(0 <= r.score <= 1 for r in found) and by_id[1000].score == 0
    assert not by_id[None].held_out and by_id[2].held_out
    held_out = [by_id[i].lang_pred == lang for i, _, lang in rows[:300] if i % 4 == 2]
    assert np.mean(held_out) >= 0.97


def test_without_known_languages(spark):
    docs = spark.createDataFrame([(1, "the text", None, "", 0, 0)], SCHEMA)
    assert [tuple(r) for r in language_id.identify_languages(docs, F.lit(False)).collect()] == [(1, False, "und", 0.0)]
    assert language_id.identify_languages(docs.limit(0), F.lit(False)).count() == 0


def test_filters_see_whole_windows_and_their_width():
    """A filter's value is the sum over its own bytes, wherever they stand."""
    net = language_id.Network.untrained(["a", "b"], np.random.default_rng(1))
    window = language_id.windows_of([b"some bytes"])
    values = net.responses(window)[0]
    for position in (0, 4, 8):
        for at, width in enumerate(language_id.WIDTHS):
            seen = net.vectors[window[0, position : position + width]].ravel()
            kept = net.filters[: width * language_id.VECTOR, at * language_id.FILTERS]
            assert np.isclose(values[position, at * language_id.FILTERS], seen @ kept, atol=1e-5)
