"""Predefined jobs that each apply one text operator to a table in a directory of Parquet tables.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url). Large outputs are reported as digests, which can be
compared across runs; the operators themselves return the full texts, spans and ids.
"""

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from semgraph.llm import bpe, pii
from semgraph.llm.alignment import align_tokens
from semgraph.llm.decontamination import find_contamination
from semgraph.llm.exact_dedup import deduplicate, split_into_batches
from semgraph.llm.fill_in_middle import fill_in_middle, restore_text
from semgraph.llm.near_dedup import near_duplicate_classes
from semgraph.llm.quality import score_quality
from semgraph.llm.simhash import simhash_components
from semgraph.llm.substring_dedup import remove_repeated_passages
from semgraph.llm.token_store import write_tokens
from semgraph.llm.toxicity import score_toxicity
from semgraph.llm.url_filter import Rule, is_thin, classify_urls
from semgraph.runtime import new_scratch_path
from semgraph.sources.tables import Tables

TOKENIZER = "word_bpe_49k.json"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_ID = 1
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word passages and report word counts and a digest of each result."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    return _select_predictions(
        score_quality(docs, training_labels(spark, data_dir, "quality")),
        QUALITY_THRESHOLD,
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, ignoring whitespace."""
    verdicts = deduplicate(split_into_batches(read_table(spark, data_dir, "documents")))
    return verdicts.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer: str = TOKENIZER,
) -> DataFrame:
    """Write all documents as compressed token ids, then read them back and report checksums."""

    def compute_checksums(token_arrays: list[np.ndarray]) -> list[list[int]]:
        return [[zlib.crc32(ids.astype("<u4")) for ids in token_arrays]]

    path = out_dir or new_scratch_path(spark, "tokens")
    store = write_tokens(
        read_table(spark, data_dir, "documents"), path, tokenizer, END_ID
    )
    return store.map_ids(compute_checksums, "ids_crc32 bigint")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and select one to keep per cluster."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on ``URL_RULES`` or on thin content among similar pages."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES, is_thin())


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's matched word and item counts against ten-word benchmark passages."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans in each document that contain PII or terms that disclose it."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return pii.sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii.PATTERNS
        ),
        sha2(format_spans(filter_spans(*pii.PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str = TOKENIZER
) -> DataFrame:
    """Encode and decode each document, and report digests of the token ids and decoded text."""
    return token_digests(
        bpe.round_trip(read_table(spark, data_dir, "documents"), tokenizer)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with supporting examples from the training split only."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, training_labels(spark, data_dir, "toxic"))
    return _select_predictions(scored, TOXICITY_THRESHOLD, "evidence")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate connected component."""
    return simhash_components(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "format_string('%016x', fingerprint) AS fingerprint",
        "component_id",
        "component_size",
    )


def token_alignment(
    spark: SparkSession,
    data_dir: str,
    byte_level: str = BYTE_LEVEL_TOKENIZER,
    pieces: str = PIECE_TOKENIZER,
) -> DataFrame:
    """Align two tokenizations of each document and score how common the alignment links are."""
    aligned = align_tokens(read_table(spark, data_dir, "documents"), byte_level, pieces)
    digest_sql = "IF(n_groups = 0, '', sha2(`groups`, 256)) AS groups_sha256"
    return aligned.selectExpr("* EXCEPT (`groups`)", digest_sql)


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to half the documents and hash the output and restored texts."""
    return fill_in_middle(read_table(spark, data_dir, "documents")).select(
        expr("* EXCEPT (text)"),
        sha2("text", 256).alias("output_sha256"),
        sha2(restore_text(), 256).alias("restored_sha256"),
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Tables(spark, data_dir).read_plain(name)


def training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read ``column`` from ``labels`` as ``label``, excluding the 20% holdout split."""
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return labels.select("doc_id", col(column).alias("label"))


def token_digests(round_trips: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return each document's token count and digests of its ``ids`` and ``decoded`` columns."""
    return round_trips.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        *extra_exprs,
    )


def _is_held_out() -> Column:
    return expr("crc32(string(doc_id)) % 5 <=> 0")


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, *extra_cols
    )
