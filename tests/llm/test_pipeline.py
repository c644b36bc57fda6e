"""The chain of stages on a small folder with odd rows."""

import os

import pytest

import corpus_pipeline

WORDS = "orange river table window quiet garden summer letter market stone bridge winter".split()


def test_odd_rows_go_through_all_stages(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    # made-up texts; the password is invented
    texts = [f"{' '.join(WORDS[i % 12:] + WORDS[: i % 12])} number {i} " * 3 for i in range(30)]
    rows = [(i, text, None, 1) for i, text in enumerate(texts)]
    rows += [(100, None, None, None), (101, "", "x", 1), (102, texts[3], "x", 1), (None, "no id " * 9, None, None)]
    rows += [(103, "the password = Zx81kQ93mmT4 is set", None, 2), rows[5], (104, "many words " * 50_000, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string, hits int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), str(tmp_path)).columns == docs.columns
    clean = corpus_pipeline.redact_secrets(spark, docs, str(tmp_path)).filter("doc_id = 103").first()
    assert clean.text == "the [secret] is set"  # the whole assignment is the secret

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in packed}
    assert {None, 103, 104} <= ids and len(ids & {3, 102}) == 1 and len(ids & {100, 101}) == 1
    assert ids >= set(range(30)) - {3}
