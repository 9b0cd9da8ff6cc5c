"""Test the built-in jobs on realistic tables and the pipeline on synthetic cases."""

import hashlib
import random
import runpy
import zlib
from itertools import accumulate

import numpy as np
import pytest

import corpus_pipeline
from semgraph.llm import jobs, statements
from semgraph.llm.token_store import TokenStore
from semgraph.runtime import spill
from semgraph.sources.versions import VersionedFolder
from tests.comparison import assert_same_table, run_statement
from tests.llm.rows import sort_null_safe, make_edge_case_rows, generate_words, table
from tests.llm.test_classifiers import TOXIC_WORDS
from tests.llm.test_pii import REFERENCE_PATTERNS, reference_pii_spans
from tests.llm.test_tokens import encode_token_ids, load_reference_tokenizer
from tests.tables import read_table_rows


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.repeated_passages, statements.REPEATED_PASSAGES),
        (jobs.exact_duplicates, statements.EXACT_DUPLICATES),
        (jobs.benchmark_overlap, statements.BENCHMARK_OVERLAP),
        (jobs.infilling_examples, statements.INFILLING_EXAMPLES),
    ],
    ids=[
        "repeated_passages",
        "exact_duplicates",
        "benchmark_overlap",
        "infilling_examples",
    ],
)
def test_job_matches_reference_sql(spark, sample, job, statement):
    assert_same_table(job(spark, sample).toArrow(), run_statement(statement, sample))


def test_token_digests_match_reference_tokenizer(spark, sample):
    tokenizer = load_reference_tokenizer(jobs.TOKENIZER)
    encoded = sorted(
        (d.doc_id, encode_token_ids(tokenizer, d.text))
        for d in read_table_rows(sample, "documents")
    )
    assert sorted(jobs.bpe_round_trip(spark, sample).collect()) == [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, False)),
        )
        for doc_id, ids in encoded
    ]
    offsets = accumulate((len(ids) + 1 for _, ids in encoded), initial=0)
    assert sorted(jobs.token_files(spark, sample).collect()) == [
        (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
        for (doc_id, ids), offset in zip(encoded, offsets)
    ]


def test_personal_data_job_reports_pii_counts_and_spans(spark, sample):
    rows_by_id = {
        row.doc_id: row for row in jobs.personal_data(spark, sample).collect()
    }
    for doc in read_table_rows(sample, "documents"):
        spans, row = reference_pii_spans(doc.text), rows_by_id.pop(doc.doc_id)
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        assert (
            row[1:6] == (*counts, sha256(serialised))
            and row.spans.partition(",term:")[0] == serialised
        )
    assert not rows_by_id


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write synthetic input tables and return their directory and the rows each stage must drop."""
    rng = random.Random(13)
    input_dir = tmp_path_factory.mktemp("planted")
    clean = [(n, " ".join(generate_words(rng, 150))) for n in range(100)]
    toxic = [
        (n, " ".join(generate_words(rng, 150) + TOXIC_WORDS)) for n in range(100, 150)
    ]
    benchmark_text = " ".join(generate_words(rng, 12))
    edge_cases = make_edge_case_rows()
    dropped_by_stage = [
        [*toxic, (7, " ".join(generate_words(rng, 150) + TOXIC_WORDS))],
        [
            (200, clean[0][1]),
            (201, clean[1][1].replace(" ", "")),
            edge_cases[0],
            edge_cases[1],
            edge_cases[4],
            edge_cases[8],
        ],
        [(300, clean[2][1] + " tail"), (None, "head " + clean[3][1])],
        [(400, f"{' '.join(generate_words(rng, 99))} {benchmark_text}")],
    ]
    rows = [
        *clean,
        *edge_cases,
        *(
            row
            for dropped in dropped_by_stage
            for row in dropped
            if row not in edge_cases
        ),
    ]
    labels = [(n, int(n >= 100)) for n in range(10, 140)]
    table(spark, rows).write.parquet(f"{input_dir}/documents.parquet")
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    benchmark_df = table(spark, [(1, benchmark_text)], "item_id int, text string")
    benchmark_df.write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir), dropped_by_stage


def test_each_stage_drops_exactly_the_expected_rows(spark, planted):
    input_dir, dropped_by_stage = planted
    docs_df = jobs.read_table(spark, input_dir, "documents")
    for (name, stage), expected_dropped in zip(
        corpus_pipeline.STAGES, dropped_by_stage
    ):
        filtered_df = spill(stage(spark, docs_df, input_dir))
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and filtered_df.exceptAll(docs_df).isEmpty()
        ), name
        assert sort_null_safe(
            row[:2] for row in docs_df.exceptAll(filtered_df).collect()
        ) == sort_null_safe(expected_dropped), name
        docs_df = filtered_df
    tokenizer = load_reference_tokenizer(jobs.TOKENIZER)
    encoded_df = corpus_pipeline.run(spark, input_dir)
    assert sort_null_safe(
        encoded_df.select("doc_id", "ids").collect()
    ) == sort_null_safe(
        (row.doc_id, encode_token_ids(tokenizer, row.text)) for row in docs_df.collect()
    )


def test_each_stage_handles_empty_input(spark, planted):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, spill(table(spark, [])), planted[0]).collect() == [], name


def test_jobs_tolerate_invalid_utf8(spark, tmp_path):
    # The corrupted text is synthetic test data.
    docs_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(unhex('61FF2062')) AS text"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.repeated_passages(spark, tmp_path).first().n_words == 2
    expected = encode_token_ids(load_reference_tokenizer(jobs.TOKENIZER), "a\ufffd b")
    assert jobs.bpe_round_trip(spark, tmp_path).first().n_tokens == len(expected)


def test_cli_runs_token_files_job(spark, planted, tmp_path, monkeypatch):
    monkeypatch.setattr("semgraph.cli.build_session", lambda master: spark)
    monkeypatch.setattr(
        "sys.argv", ["llm", "token_files", planted[0], "--out", str(tmp_path)]
    )
    runpy.run_module("semgraph.llm")
    stored_count = TokenStore.open(spark, str(tmp_path)).read().count()
    assert VersionedFolder(spark, tmp_path).read("result").count() == stored_count > 150
