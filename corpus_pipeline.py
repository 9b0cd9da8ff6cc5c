"""Corpus pipeline: filter out toxic, duplicate and contaminated documents, then tokenise.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Filters return retained rows unchanged, with all
their columns. Null text is treated as empty, rows that share an id are evaluated on their own text,
deduplication keeps one of each set of identical rows, and empty input gives empty output. Text is
never truncated. Only ``doc_id`` and ``text`` are read, so other columns may have any name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from semgraph.llm import bpe, jobs
from semgraph.llm.corpus import filter_kept_docs, without
from semgraph.llm.decontamination import find_contamination
from semgraph.llm.exact_dedup import deduplicate, split_into_batches
from semgraph.llm.near_dedup import near_duplicate_classes
from semgraph.llm.toxicity import score_toxicity
from semgraph.runtime import spill


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a vote of their nearest labelled neighbours."""
    labels = jobs.training_labels(spark, sf_dir, "toxic")
    scored = score_toxicity(docs, labels, jobs.read_table(spark, sf_dir, "documents"))
    return without(docs, scored.where(col("score") >= jobs.TOXICITY_THRESHOLD))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest, breaking ties by smallest id."""
    return filter_kept_docs(docs, deduplicate(split_into_batches(docs)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return filter_kept_docs(docs, near_duplicate_classes(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    contamination = find_contamination(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )
    return without(docs, contamination.where("contaminated"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and digests of the ids and decoded text."""
    return jobs.token_digests(bpe.round_trip(docs, jobs.TOKENIZER), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = spill(stage(spark, docs, sf_dir))
    return docs
