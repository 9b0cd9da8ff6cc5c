import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from semgraph.llm import substring_dedup
from semgraph.llm.substring_dedup import remove_repeated_passages
from tests.llm.rows import sort_null_safe, make_edge_case_rows, generate_words, table


def reference_substring_dedup(rows, window_size):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    ngrams = [
        [tuple(t[i : i + window_size]) for i in range(len(t) - window_size + 1)]
        for t in texts
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    for (doc_id, _), words, doc_ngrams in zip(rows, texts, ngrams):
        removed = {
            i + j
            for i, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for j in range(window_size)
        }
        deduplicated_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        yield doc_id, len(words), len(removed), sorted(removed), deduplicated_text


def spelled_out(row):
    return (
        *row[:3],
        [position for span in row.removed for position in range(*span)],
        row.text,
    )


@pytest.mark.parametrize("window, width", [(35, 1 << 20), (35, 7), (1, 1 << 12)])
def test_deduplication_is_exact_regardless_of_sketch_saturation(
    spark, monkeypatch, window, width
):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 30_000)
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 50_000)
    rng = random.Random(1)
    passages = [generate_words(rng, length) for length in (34, 35, 36, 80)]
    texts = [
        generate_words(rng, n % 7 * 9)
        + passages[n % 4]
        + generate_words(rng, n % 3 * 20)
        for n in range(40)
    ]
    intra_doc_repeat = generate_words(rng, 40)
    texts += [
        intra_doc_repeat + generate_words(rng, 5) + intra_doc_repeat,
        ["echo"] * 35,
        ["again"] * 36,
    ]
    rows = [
        (n, rng.choice([" ", "\n", " \t"]).join(t)) for n, t in enumerate(texts)
    ] + make_edge_case_rows()
    actual = remove_repeated_passages(table(spark, rows), window, width=width).collect()
    assert sort_null_safe(map(spelled_out, actual)) == sort_null_safe(
        reference_substring_dedup(rows, window)
    )


def test_heavily_duplicated_rows_do_not_skew_blocks(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 30_000)
    rng = random.Random(3)
    boilerplate = generate_words(rng, 50)
    rows = [
        (n, " ".join(generate_words(rng, 40) + boilerplate[: n % 50]))
        for n in range(200)
    ]
    rows += [(None, " ".join(boilerplate))] * 400 + [
        (7, " ".join(generate_words(rng, 30)))
    ] * 400
    assigned_df, _ = substring_dedup._assign_blocks(
        table(spark, rows).select("doc_id", "text")
    )
    assert max(Counter(row.block for row in assigned_df.collect()).values()) < 150
    actual = remove_repeated_passages(table(spark, rows), width=1 << 16).collect()
    assert sort_null_safe(map(spelled_out, actual)) == sort_null_safe(
        reference_substring_dedup(rows, 35)
    )


def test_merged_sketch_has_no_false_negatives_and_few_false_positives():
    rng = random.Random(2)
    shared_text = " ".join(generate_words(rng, 134))
    blocks = [
        {"block": [n] * 2, "text": [shared_text, " ".join(generate_words(rng, 5034))]}
        for n in range(2)
    ]
    window_counts = [substring_dedup._Tally.of(pa.table(block), 35) for block in blocks]
    sketches = pa.concat_tables(counts.sketch(n_shards=1) for counts in window_counts)
    flags = substring_dedup._flag_estimated_duplicates(
        sketches, depth=3, width=1 << 16
    )[window_counts[0].entry]
    assert flags[:100].all() and 0 < flags[100:].mean() < 0.02


def test_partially_matching_fingerprints_are_grouped_separately():
    fingerprints = np.array([[5, 1], [5, 2], [5, 1], [4, 2]], np.uint64)
    assert substring_dedup._group_fingerprints(fingerprints)[1].tolist() == [1, 2, 1, 0]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []
