import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from semgraph.llm import arrays, block_max, jobs, quality, toxicity
from semgraph.llm.block_max import BlockMaxIndex
from semgraph.llm.quality import Discriminant, compute_text_statistics, score_quality
from semgraph.llm.toxicity import STEM_BYTES, score_toxicity
from tests.llm.rows import sort_null_safe, make_edge_case_rows, generate_words, table
from tests.tables import read_table_rows

LABELS_SCHEMA = "doc_id bigint, label int"
# Synthetic placeholders for abusive words.
TOXIC_WORDS = ["zorp", "blag", "snik", "grux"]


def held_out(spark, data_dir, job):
    scored_df = job(spark, data_dir).join(
        jobs.read_table(spark, data_dir, "labels"), "doc_id"
    )
    return scored_df.where("held_out").collect()


def min_class_f1(rows, label_column):
    confusion = Counter((row.predicted, row[label_column]) for row in rows)
    num_errors = confusion[0, 1] + confusion[1, 0]
    return min(2 * confusion[n, n] / (2 * confusion[n, n] + num_errors) for n in (0, 1))


@pytest.fixture(scope="module")
def held_out_toxicity(spark, sample):
    return held_out(spark, f"{sample}/../sf0.1", jobs.toxicity_scores)


def test_quality_f1_meets_threshold_on_held_out_rows(spark, sample):
    assert min_class_f1(held_out(spark, sample, jobs.quality_scores), "quality") >= 0.95


def test_toxicity_f1_meets_threshold_on_held_out_rows(held_out_toxicity):
    assert min_class_f1(held_out_toxicity, "toxic") >= 0.9


def test_toxicity_scores_are_calibrated(held_out_toxicity):
    scores, labels = np.array([(row.score, row.toxic) for row in held_out_toxicity]).T
    bin_residuals = np.bincount((10 * scores).astype(int), scores - labels)
    assert np.abs(bin_residuals).sum() / len(scores) < 0.02
    assert np.mean((scores - labels) ** 2) < 0.15 * labels.var()


def test_different_texts_have_different_evidence(held_out_toxicity):
    evidence_counts = Counter(
        tuple(e.doc_id for e in row.evidence) for row in held_out_toxicity
    )
    assert len(evidence_counts) > 0.95 * len(held_out_toxicity)


def test_training_excludes_held_out_labels(spark, sample):
    training_folds_df = jobs.training_labels(spark, sample, "toxic").selectExpr(
        "crc32(string(doc_id)) % 5"
    )
    assert {fold for (fold,) in training_folds_df.collect()} == {1, 2, 3, 4}


def reference_probabilities(groups, features, pooling, sphering):
    covariances = [np.cov(group.T, bias=True) for group in groups]
    pooled_cov = np.average(covariances, axis=0, weights=[*map(len, groups)])
    diagonal_cov = np.diag(np.maximum(np.vstack(groups).var(axis=0), 1e-4))
    log_densities = []
    for group, class_cov in zip(groups, covariances):
        shrunk_cov = (1 - sphering) * (
            (1 - pooling) * class_cov + pooling * pooled_cov
        ) + sphering * diagonal_cov
        centered = features - group.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(shrunk_cov), centered
        )
        log_det = np.linalg.slogdet(shrunk_cov).logabsdet
        log_densities.append(np.log(len(group) + 1) - (mahalanobis_sq + log_det) / 2)
    return np.exp(log_densities[1] - np.logaddexp(*log_densities))


def reference_text_statistics(text):
    data = (text or "").encode()
    words = data.split()
    lines = re.findall(rb"[^\n\r]+", data)
    trigrams = [*zip(words, words[1:], words[2:])]
    byte_counts = [
        sum(map(data.count, chars.encode())) for chars in quality._BYTE_CLASSES.values()
    ]
    word_counts = [
        len(words) - len({*words}),
        max(Counter(words).values(), default=1) - 1,
        sum(word == next_word for word, next_word in zip(words, words[1:])),
        len(trigrams) - len({*trigrams}),
        sum(chr(word[0]) in string.punctuation for word in words),
    ]
    line_counts = [
        len(lines) - len({*lines}),
        sum(chr(line[-1]) not in ".!?\"')" for line in lines),
    ]
    count_groups = (byte_counts, data), (word_counts, words), (line_counts, lines)
    ratios = [
        count / (len(items) + 1) for counts, items in count_groups for count in counts
    ]
    sizes = [len(words), len(data) / (len(words) + 1), len(words) / (len(lines) + 1)]
    return [*map(math.log1p, sizes), *(math.asin(ratio**0.5) for ratio in ratios)]


def test_discriminant_matches_reference_formula(spark):
    rng = np.random.default_rng(0)
    num_features = len(quality.STATISTICS)
    groups = [
        rng.normal(0, 1, (40, num_features)),
        rng.normal(0.2, 1.2, (70, num_features)),
    ]
    rows = [
        (features, label)
        for label, group in enumerate(groups)
        for features in group.tolist()
    ]
    training_df = spark.createDataFrame(rows, "statistics array<double>, label int")
    actual = Discriminant.fit(training_df, pooling=0.3, sphering=0.2).probabilities(
        np.vstack(groups)
    )
    assert actual == pytest.approx(
        reference_probabilities(groups, np.vstack(groups), 0.3, 0.2)
    )


def test_quality_scores_match_reference_end_to_end(spark, sample):
    rows = [
        (doc.doc_id, doc.text) for doc in read_table_rows(sample, "documents")
    ] + make_edge_case_rows(10**9)[:4]
    labels = {row.doc_id: row.quality for row in read_table_rows(sample, "labels")}
    features = np.array([reference_text_statistics(text) for _, text in rows])
    groups = [
        features[[labels.get(doc_id) == label for doc_id, _ in rows]]
        for label in (0, 1)
    ]
    labels_df = table(spark, [*labels.items()], LABELS_SCHEMA)
    actual = dict(score_quality(table(spark, rows), labels_df).collect())
    expected = reference_probabilities(groups, features, pooling=0.05, sphering=0.05)
    assert [actual[doc_id] for doc_id, _ in rows] == pytest.approx(expected, abs=1e-6)


def test_text_statistics_match_known_values(spark):
    values = (
        compute_text_statistics(table(spark, [(1, "Go go go go go\n#1 go!\n#1 go!")]))
        .first()
        .statistics
    )
    sizes = np.expm1(values[:3])
    ratios = np.sin(values[3:]) ** 2
    assert sizes == pytest.approx([9, 28 / 10, 9 / 4])
    assert ratios[:6] * 29 == pytest.approx([1, 2, 8, 0, 2, 2])
    assert ratios[6:] == pytest.approx(
        [5 / 10, 3 / 10, 3 / 10, 1 / 10, 2 / 10, 1 / 4, 1 / 4]
    )


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
def test_scoring_handles_edge_case_rows_and_labels(spark, score):
    rows = [
        (1, "plain words."),
        (2, "zorp ZORP zorp!!"),
        (3, "disputed"),
        *make_edge_case_rows(),
    ]
    labels = [
        (1, 0),
        (1, 0),
        (2, 1),
        (3, 0),
        (3, 1),
        (9000, 0),
        (9004, 1),
        (None, 1),
        (9003, None),
    ]
    scored = score(table(spark, rows), table(spark, labels, LABELS_SCHEMA)).collect()
    assert sort_null_safe(row[:1] for row in scored) == sort_null_safe(
        row[:1] for row in rows
    )
    assert all(0 <= row.score <= 1 for row in scored)
    assert (
        len({round(row.score, 9) for row in scored if row.doc_id in (9000, 9001)}) == 1
    )


@pytest.mark.parametrize("score, prior", [(score_quality, 0.5), (score_toxicity, 0.25)])
def test_empty_tables(spark, score, prior):
    docs_df = table(spark, [(1, "text"), (2, None)])
    labels_df = table(spark, [(1, 1)], LABELS_SCHEMA)
    assert [row.score for row in score(docs_df, labels_df.limit(0)).collect()] == [
        prior
    ] * 2
    assert score(table(spark, []), labels_df).collect() == []


def compute_tf_idf_vectors(texts, labels):
    """Return L2-normalized TF-IDF vectors over all words and the stems predictive of toxicity.

    Predictive terms are selected by a G-test on the texts in ``labels`` and get a higher weight.
    """
    term_counts = []
    for text in texts:
        words = [word.encode() for word in re.findall(r"\w+", text.lower())]
        stems = [
            (word[:size],) for word in words for size in STEM_BYTES if len(word) > size
        ]
        term_counts.append(Counter(words + stems))
    weights = {}
    base_rate = np.mean([*labels.values()])
    for term, doc_freq in Counter(term for tf in term_counts for term in tf).items():
        observed = np.zeros((2, 2))
        for doc_idx, label in labels.items():
            observed[int(term in term_counts[doc_idx]), label] += 1
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        g_stat = 2 * sum(
            o * math.log(o / e) for o, e in zip(observed.flat, expected.flat) if o
        )
        lift = (observed[1, 1] / (observed[1].sum() + 1) - base_rate) / (1 - base_rate)
        boost = toxicity.TERM_BOOST * lift**2 if g_stat >= 15 and lift > 0 else 0
        if boost or isinstance(term, bytes):
            weights[term] = (1 + boost) * (
                1 + math.log((1 + len(texts)) / (1 + doc_freq))
            )
    vectors = [
        [tf[t] and (1 + math.log(tf[t])) * weights[t] for t in weights]
        for tf in term_counts
    ]
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("shared_terms", [toxicity.SHARED_TERMS, 10])
def test_evidence_matches_cosine_nearest_neighbors(spark, monkeypatch, shared_terms):
    monkeypatch.setattr(toxicity, "SHARED_TERMS", shared_terms)
    monkeypatch.setattr(block_max, "BLOCK_ROWS", 32)
    rng, rows = random.Random(10), []
    for n in range(400):
        toxic_terms = [
            word + rng.choice(["", "s", "ing"])
            for word in rng.choices(TOXIC_WORDS, k=3 + n % 4)
        ]
        rare_terms = [f"n{n}", f"pair{n // 2}", *[f"group{n // 7}"] * (n % 3)]
        rows.append(
            (
                n,
                " ".join(
                    generate_words(rng, 20 + n % 30)
                    + rare_terms
                    + toxic_terms * (n % 3 == 0)
                ),
            )
        )
    labels = [(n, int(n % 3 == 0)) for n in range(300)]
    labels_df = table(spark, labels, LABELS_SCHEMA)
    training_rows = labels_df.where(
        f"hash(doc_id) % {toxicity.CALIBRATION_INTERVAL} != 0"
    ).collect()
    vectors = compute_tf_idf_vectors(
        [text for _, text in rows], {row.doc_id: row.label for row in training_rows}
    )
    scored = score_toxicity(table(spark, rows), labels_df).collect()
    assert len(scored) == len(rows)
    for row in scored:
        similarities = (vectors[:300] @ vectors[row.doc_id]).round(9)
        nearest = np.argsort(-similarities, kind="stable")[:15]
        assert [(e.doc_id, e.label) for e in row.evidence] == [
            labels[n] for n in nearest
        ]
        assert [e.similarity for e in row.evidence] == pytest.approx(
            similarities[nearest]
        )
        assert all(e.similarity < 0.999 or e.doc_id == row.doc_id for e in row.evidence)
        assert (row.score >= 0.5) == (row.doc_id % 3 == 0)


def test_examples_respect_count_and_size_limits(spark):
    rng = random.Random(12)
    lengths = [3000 if n % 10 < 2 else 30 for n in range(200)]
    rows = [
        (n, " ".join(generate_words(rng, lengths[n]) + TOXIC_WORDS * (n % 4 == 0)))
        for n in range(200)
    ]
    labels_df = table(spark, [(n, int(n % 4 == 0)) for n in range(200)], LABELS_SCHEMA)
    limits = {"k": 100, "max_examples": 40, "max_example_bytes": 12_000}
    scored = score_toxicity(table(spark, rows), labels_df, **limits).collect()
    example_labels = {e.doc_id: e.label for row in scored for e in row.evidence}
    assert len(scored) == 200 and {lengths[n] for n in example_labels} == {30}
    assert all(10 < count <= 20 for count in Counter(example_labels.values()).values())


def test_toxic_near_duplicates_do_not_cause_false_positives_on_benign_words(spark):
    rng = random.Random(11)
    benign_words = generate_words(rng, 200)
    rows = [
        (n, " ".join(generate_words(rng, 60) + TOXIC_WORDS * (n % 3 == 0)))
        for n in range(150)
    ]
    rows += [
        (n, " ".join([*benign_words, *TOXIC_WORDS, f"copy{n}"]))
        for n in range(150, 450, 3)
    ]
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id, _ in rows]
    docs_df = table(spark, [*rows, (1000, " ".join(reversed(benign_words)))])
    scored = score_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA)).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 3 == 0) for row in scored)


def test_block_max_index_returns_exact_top_k_and_prunes_most_blocks(monkeypatch):
    monkeypatch.setattr(block_max, "BLOCK_ROWS", 8)
    rng = np.random.default_rng(1)
    dense = (
        rng.integers(1, 3, (2000, 40)) * (rng.random((2000, 40)) < 0.03) + np.eye(40)[0]
    )
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    ids = rng.permutation(2000)
    offsets = arrays.lengths_to_offsets((dense > 0).sum(axis=1))
    sparse_vectors = np.nonzero(dense)[1], dense[dense > 0], offsets
    index = BlockMaxIndex(ids, *sparse_vectors)
    scored_blocks, original_score = [], index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda *args: scored_blocks.extend(args[0]) or original_score(*args),
    )
    rows, _, hit_offsets = index.search(*sparse_vectors, k=7)
    for query, hits in zip(dense, np.split(rows, hit_offsets[1:-1]), strict=True):
        assert (
            hits.tolist() == np.lexsort((ids, -(dense @ query).round(9)))[:7].tolist()
        )
    assert len(scored_blocks) < 0.2 * 2000 * 250
