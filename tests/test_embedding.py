import hashlib
import json
from contextlib import nullcontext
from types import SimpleNamespace
from urllib.error import HTTPError

import numpy as np

from semgraph.functions.embedders import (
    hashed_embedding,
    hashing_embedder,
    service_embedder,
)
from semgraph.model import DIMENSION
from semgraph.operators.embedding import embed_calls
from semgraph.plans import embedding
from semgraph.plans.sql import load_statements
from semgraph.sources.tables import Tables
from semgraph.sources.versions import VersionedFolder
from tests.comparison import run_statement
from tests.tables import read_table_rows, write_tables


def test_document_embeddings_match_embedder_output(spark, data_dir):
    texts = {
        document.doc_id: document.text
        for document in read_table_rows(data_dir, "documents")
    }
    first_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    rows = embedding.embed_documents(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        if (text := texts[row.doc_id]) is None:
            assert row[1:] == (None,) * 4
            continue
        digest = hashlib.sha256(text.encode()).hexdigest()
        first_id = first_id_by_text[text]
        assert row[1:] == (
            digest,
            first_id,
            first_id != row.doc_id,
            hashing_embedder()([text])[0].tolist(),
        )
    assert len({str(row.embedding) for row in rows}) >= 0.85 * len(first_id_by_text)


def test_default_embedder_does_not_truncate_input():
    long_prefix = "word " * 100_000
    first, second, empty = hashing_embedder()(
        [long_prefix + "one", long_prefix + "two", ""]
    )
    assert (
        (first != second).any() and np.isfinite(empty).all() and len(empty) == DIMENSION
    )


def test_default_embedder_runs_without_python_worker(spark, tmp_path, monkeypatch):
    whitespace_text = "x".join(filter(str.isspace, map(chr, range(0x3100))))
    texts = [
        "",
        " ",
        " a  b ",
        "a\u200bb \U0001f600",
        whitespace_text,
        "word " * 100_000 + "end",
    ]
    documents = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    input_dir = write_tables(tmp_path, documents=documents)
    monkeypatch.setattr(type(spark.range(1)), "mapInArrow", None)
    rows = sorted(embedding.embed_documents(spark, input_dir).collect())
    assert [row.embedding for row in rows] == hashing_embedder()(texts).tolist()
    assert spark.range(1).select(hashed_embedding("string(NULL)")).first() == (None,)


def test_service_embedder_posts_texts_and_validates_responses(monkeypatch):
    # The service is mocked with synthetic responses; no network requests are made.
    def fake_urlopen(request, timeout):
        length = len(json.loads(request.data)["inputs"])
        if not length:
            raise HTTPError(request.full_url, 422, "empty input", None, None)
        body = json.dumps({"data": [{"embedding": [0.5] * length}]}).encode()
        return nullcontext(SimpleNamespace(status=200, read=lambda: body))

    monkeypatch.setattr("semgraph.functions.embedders.urlopen", fake_urlopen)
    embed = service_embedder("http://embedder.invalid/embed", dim=2)
    assert np.array(embed(["ab", "cd"])).tolist() == [[0.5, 0.5]] * 2
    assert [vector is None for vector in embed(["abc", "ab", ""])] == [
        True,
        False,
        True,
    ]


def test_each_text_is_embedded_once_across_runs(spark, tmp_path):
    embedded_count = spark.sparkContext.accumulator(0)

    def fake_embedder(texts):
        embedded_count.add(len(texts))
        return [[1.0] * (3 if text == "short" else DIMENSION) for text in texts]

    def run_job(*texts):
        documents = [
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
        ]
        input_dir = write_tables(tmp_path / str(len(texts)), documents=documents)
        df = embedding.embed_documents(
            spark, input_dir, tmp_path / "out", fake_embedder, commits=2
        )
        return [row.embedding is not None for row in sorted(df.collect())]

    assert (
        run_job("a", "a", "b", "short") == [True, True, True, False]
        and embedded_count.value == 3
    )
    assert (
        VersionedFolder(spark, tmp_path / "out").read("refused").first().reason
        == "bad_dim"
    )
    assert run_job("a", "c") == [True, True] and embedded_count.value == 4
    assert (
        run_job("a", "c", "short") == [True, True, False] and embedded_count.value == 5
    )
    cache_df, rejected_df = map(
        VersionedFolder(spark, tmp_path / "out").read, ("cache", "refused")
    )
    assert (cache_df.count(), rejected_df.count()) == (3, 1)


def test_rerun_with_warm_cache_adds_no_entries(spark, awkward, tmp_path):
    embedding.embed_texts_cached(spark, awkward, tmp_path)
    folder = VersionedFolder(spark, tmp_path)
    rerun_result = embed_calls(
        Tables(spark, awkward).calls("embed_calls"), folder.read("cache")
    )
    assert rerun_result.cache.count() == folder.read("cache").count() > 1
    calls, responses = (
        run_statement(load_statements()[name], awkward).sort_by("text_id").to_pylist()
        for name in ("embed_texts_cached", "embedding_reply_decode")
    )
    assert dict(folder.read("failed").select("text_id", "reason").collect()) == {
        call["text_id"]: response["outcome"] if call["content_hash"] else "null_content"
        for call, response in zip(calls, responses)
        if call["outcome"] == "failed"
    }
