"""Runnable queries over the text tables: functions of (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import (
    byte_pairs, collocations, decontamination, languages, licenses, mixing, near_duplicates, neighbours, repeated_lines,
    token_alignment, token_files, toxicity, url_reputation)
from contrail.llm.tables import table, work_path


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(table(spark, root, "documents"))


def lines_kept(spark: SparkSession, root: str) -> DataFrame:
    """How many lines every document has and loses to others, and the hash of what it keeps."""
    kept = repeated_lines.drop_repeated_lines(table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and summarise every document as read back."""
    path = work_path(spark, "token-files")
    token_files.write_token_files(table(spark, root, "documents"), path,
                                  os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.token_file_summary(spark, path).withColumnRenamed("id", "doc_id")


def toxicity_severity(spark: SparkSession, root: str) -> DataFrame:
    """The expected severity of toxic language in every document."""
    docs = table(spark, root, "documents")
    return toxicity.severity(docs, toxicity.fit(docs, table(spark, root, "labels")))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    mix = mixing.mixed(table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that each document holds."""
    return decontamination.benchmark_matches(table(spark, root, "documents"), table(spark, root, "benchmark"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether every page is allowed or blocked by its URL."""
    return url_reputation.judge(table(spark, root, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "good_bound")


def license_statements(spark: SparkSession, root: str) -> DataFrame:
    """The licence statements of every document."""
    return licenses.license_statements(table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them."""
    docs = table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    models = languages.learn(docs.where(~held_out))
    return languages.identify(docs, models).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document as byte-pair tokens and decode them again: counts and hashes of both."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    both = byte_pairs.decode(byte_pairs.encode(table(spark, root, "documents"), ranks), ranks)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_groups(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and of a word-piece vocabulary align in every document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return token_alignment.align(table(spark, root, "documents"), *files)


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of every language whose words belong together most."""
    return collocations.collocations(table(spark, root, "documents"))
