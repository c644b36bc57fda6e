"""The corpus operators applied to whole tables of a folder, with production settings.

Every function takes (spark, folder), where the folder holds ``documents.parquet``
and the other tables, and returns one row per document, vector or page.
"""

from __future__ import annotations

import os
import uuid
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import bpe_codec, exact_dedup, filter_audit, language_id, language_model, merkle, near_dedup, packing, secret_scan, token_counts, toxicity, vector_search, warc
from runlens.session import output_root

# Environment variable with the folder of tokenizer files, the same on every machine.
TOKENIZER_DIR = "TOKENIZER_DIR"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ[TOKENIZER_DIR], name)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical texts; the one with the largest id stays."""
    return exact_dedup.mark_duplicates(_table(spark, folder, "documents"))


def token_counts_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds a context of 1024 tokens."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every text's token ids and of the text decoded from them."""
    ids = F.col("ids")
    return bpe_codec.encode(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), decoded=True).select(
        "doc_id",
        F.when(ids == "", 0).otherwise(F.length(ids) - F.length(F.replace(ids, F.lit(" "))) + 1).cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, read them back and report each record's payload."""
    path = f"{output_root(spark)}/archives/{uuid.uuid4().hex}"
    warc.write_archives(warc.archive_records(_table(spark, folder, "pages")), path)
    return warc.payloads_read(warc.read_archives(spark, path)).drop("target_uri")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as pieces placed in training sequences of 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a trigram model of nine tenths of them, chosen by id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return language_model.score_texts(_table(spark, folder, "documents"), held_out)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learnt from three quarters of the labelled ones."""

    def held_out(doc_id: Column) -> Column:
        return F.crc32(doc_id.cast("string")) % 4 == 2

    return toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"), held_out)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: how many of each known form, and where all of them are."""
    spans = F.col("spans")

    def joined(wanted: Column) -> Column:
        text = F.transform(wanted, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.concat_ws(",", text)

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter(spans, lambda s: s["kind"] != secret_scan.RANDOM)
    return secret_scan.find_secrets(_table(spark, folder, "documents")).select(
        "doc_id",
        *[count(kind) for kind, *_ in secret_scan.FORMS],
        F.sha2(joined(known), 256).alias("base_sha256"),
        joined(spans).alias("spans"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85 % or more of their three-word shingles."""
    return near_dedup.mark_near_duplicates(_table(spark, folder, "documents"), size=3, percent=85)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return vector_search.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learnt from three quarters of those whose language is known."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return language_id.identify_languages(_table(spark, folder, "documents"), held_out)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proofs of all documents; a fifth of the texts are presented in lower case and must not pass."""
    text = F.col("text")
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    presented = F.when(tampered, F.translate(text, ascii_uppercase, ascii_lowercase)).otherwise(text)
    return merkle.prove_documents(_table(spark, folder, "documents"), presented)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes per source, in every order of the filters."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
