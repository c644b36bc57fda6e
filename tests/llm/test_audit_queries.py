"""Settings of the queries for languages, the manifest and the filter audit, on small folders."""

from zlib import crc32

from runlens.llm import queries


def test_queries_of_a_folder(spark, tmp_path):
    rows = [(i, f"Text Number {i} of the folder" if i % 2 else f"text {i} of the folder", "en", f"s{i % 3}", 7) for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (2, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    proofs = queries.dataset_manifest(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in proofs if not r.verified} == {i for i in range(1, 40, 2) if crc32(str(i).encode()) % 5 == 0}
    assert len({r.root for r in proofs}) == 1 and len({r.subroot for r in proofs}) == 3

    languages = queries.predicted_languages(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in languages if r.held_out} == {i for i in range(40) if crc32(str(i).encode()) % 4 == 2}
    assert {r.lang_pred for r in languages} == {"en"}

    effects = queries.filter_interactions(spark, str(tmp_path))
    assert effects.columns == [
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    ]
    assert effects.count() == 3 * 600
    first_step = effects.filter("filter_order = 'ABCDE' AND step = 1")
    assert first_step.selectExpr("sum(removed)", "sum(good_lost)", "sum(toxic_lost)").first()[:] == (40, 1, 1)
