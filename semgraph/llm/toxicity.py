"""k-nearest-neighbour toxicity scoring using exact TF-IDF cosine similarity.

Each lower-cased word is a term with weight ``(1 + ln tf) * (1 + ln((1 + N) / (1 + df)))``, where
document frequencies are computed over the whole corpus. A few abusive words barely affect the
cosine similarity of two long texts, so supervised term weighting is used (Debole and Sebastiani,
2003): words that a G-test associates with the toxic label are *indicative* and get a higher weight.
Indicative stems are added as extra terms to match other forms of those words. No words are dropped.

The labelled examples, capped in count and size, are broadcast as a block-max inverted index. Each
document is scored by a distance-weighted vote of its nearest neighbours. Logistic regression,
fitted on labelled texts held out from term selection, calibrates the votes into a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    explode,
    expr,
    make_valid_utf8,
    monotonically_increasing_id,
    transform,
    xxhash64,
)

from semgraph.llm import arrays
from semgraph.llm.block_max import BlockMaxIndex
from semgraph.llm.corpus import (
    map_chunks,
    select_texts_with_hash,
    share,
    select_texts,
    clean_labels,
)
from semgraph.llm.shingles import WeightedShingles
from semgraph.llm.words import NOT_ALPHANUMERIC, Words
from semgraph.runtime import spill

STEM_BYTES = (4, 6)
# Extra weight for a term found only in toxic texts, as a multiple of its base weight.
TERM_BOOST = 16.0
MAX_INDICATIVE_TERMS = 1 << 16
# Broadcast document frequencies for up to this many terms. Rarer terms are looked up with a join.
SHARED_TERMS = 1 << 21
# A task flushes its partial document frequencies after buffering this many (text, term) pairs.
TERM_COUNT_BATCH_SIZE = 1 << 21
# A vote has weight 1 / (1 + distance / VOTE_RANGE). Each class total starts at PRIOR_VOTE.
VOTE_RANGE = 0.1
PRIOR_VOTE = 0.05
# One in this many labelled texts is held out for calibration.
CALIBRATION_INTERVAL = 5
# MinHash signature length. A labelled text is a near-duplicate if at least half of its signature
# values match those of texts with the same label and a lower id.
COPY_REGISTERS = 16

_EVIDENCE_SCHEMA = (
    "evidence array<struct<doc_id: bigint, similarity: double, label: int>>"
)
_OOV_SCHEMA = "squared_norm double, unlisted array<struct<term: bigint, count: bigint>>"


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    labelled_docs: DataFrame | None = None,
    k: int = 15,
    max_labelled: int = 30_000,
    max_examples: int = 4_000,
    max_example_bytes: int = 24 << 20,
    min_g: float = 15.0,
) -> DataFrame:
    """Return each document's ``doc_id``, ``text_hash``, ``score`` and top-``k`` ``evidence``.

    ``labels`` (``doc_id``, ``label``) refer to ``labelled_docs``, which defaults to ``docs``.
    Training uses a hash-based sample of at most ``max_labelled`` documents, with near-duplicates
    removed. A term is indicative if its G statistic is at least ``min_g``. At most half of
    ``max_examples`` are indexed per label, and the longest are dropped to keep the total text size
    within ``max_example_bytes``.

    Null and conflicting labels are ignored. Duplicate labels and duplicate labelled rows count
    once; if several texts share an id, the label applies to the one that sorts first. Every row is
    scored on its full text, and other columns are ignored. Ties between neighbours are broken by
    id. A text that shares no term with any example, such as a null or empty one, has no neighbours
    and is assigned the smoothed toxic base rate, which is 0.25 when there are no labels.
    """
    if min(k, max_labelled, max_examples // 2, max_example_bytes) < 1:
        raise ValueError(
            "k and the bounds must be positive, and max_examples at least 2"
        )
    spark = docs.sparkSession
    texts = select_texts_with_hash(docs)
    labelled = _sample_labelled_docs(
        docs if labelled_docs is None else labelled_docs, labels, max_labelled
    )
    indicative = _find_indicative_terms(labelled.where("NOT calibrates"), min_g)
    doc_freqs = _Frequencies.of(texts, indicative)
    examples = _sample_index_examples(labelled, max_examples, max_example_bytes)
    model_bc = share(spark, _Jury.of(examples, indicative, doc_freqs))
    slope, intercept = _fit_calibration(labelled.where("calibrates"), model_bc, k)
    base_rate = labelled.selectExpr(
        "(count_if(label = 1) + 1) / (count(*) + 4)"
    ).first()[0]
    probability_sql = (
        f"1 / (1 + exp(-({slope!r}D * {_log_vote_ratio('evidence')} + {intercept!r}D)))"
    )
    score_sql = f"IF(size(evidence) > 0, {probability_sql}, {base_rate!r}D) AS score"
    return _retrieve_evidence(texts, model_bc, doc_freqs, k).selectExpr(
        "doc_id", "text_hash", score_sql, "evidence"
    )


def _sample_labelled_docs(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` labelled documents and remove near-duplicates.

    Returns ``doc_id``, ``label``, ``text`` and ``calibrates``, which flags the calibration set.
    """
    texts = select_texts(docs)
    matched_labels = clean_labels(labels).join(
        texts.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id")).limit(limit)
    sampled_docs = texts.join(broadcast(sampled_labels), "doc_id").groupBy(
        "doc_id", "label"
    )
    sampled_docs = spill(sampled_docs.agg(F.min("text").alias("text")))

    def compute_signatures(chunk: pa.Array) -> list[pa.Array]:
        signatures = (
            WeightedShingles.of(chunk, 5).signatures(COPY_REGISTERS).view(np.int64)
        )
        return [
            arrays.as_lists(
                signatures.ravel(), COPY_REGISTERS * np.arange(len(chunk) + 1)
            )
        ]

    near_duplicates = spill(
        map_chunks(sampled_docs, compute_signatures, "registers array<bigint>")
        .selectExpr("doc_id", "label", "posexplode(registers)")
        .selectExpr(
            "doc_id", "min(doc_id) OVER (PARTITION BY label, pos, col) AS first"
        )
        .groupBy("doc_id")
        .agg(expr("count_if(first < doc_id) AS shared"))
        .where(col("shared") * 2 >= COPY_REGISTERS)
    )
    deduplicated = sampled_docs.join(broadcast(near_duplicates), "doc_id", "left_anti")
    return deduplicated.withColumn(
        "calibrates", F.hash("doc_id") % CALIBRATION_INTERVAL == 0
    )


def _sample_index_examples(
    labelled: DataFrame, limit: int, max_bytes: int
) -> DataFrame:
    """Sample the rows to index, capping each label so the minority class stays well represented."""
    sizes = labelled.selectExpr("doc_id", "label", "octet_length(text) AS size")
    strata = (
        sizes.where(f"label = {label}").orderBy(xxhash64("doc_id", "label"))
        for label in (0, 1)
    )
    sampled = DataFrame.union(*(stratum.limit(limit // 2) for stratum in strata))
    cumulative_sizes = sampled.selectExpr(
        "doc_id", "sum(size) OVER (ORDER BY size, doc_id) AS total"
    )
    return labelled.join(
        broadcast(cumulative_sizes.where(f"total <= {max_bytes}")), "doc_id", "semi"
    )


def _extract_terms(
    texts: pa.Array, stems: arrays.HashLookup | None
) -> tuple[np.ndarray, ...]:
    """Return the hashes and counts of each text's distinct words and stems, plus per-text offsets.

    A stem is a fixed-length prefix of a longer word. Only those in ``stems`` are included, or all
    of them if ``stems`` is None.
    """
    words = Words.split(pc.utf8_lower(texts), NOT_ALPHANUMERIC)
    hashes = [words.hashes()]
    text_index_parts = [arrays.run_indices(words.counts)]
    for size in STEM_BYTES:
        longer_words = np.flatnonzero(words.ends - words.starts > size)
        stem_hashes = words.hashes(seed=size, first_bytes=size)[longer_words]
        selected = slice(None) if stems is None else stems.find(stem_hashes)[0]
        hashes.append(stem_hashes[selected])
        text_index_parts.append(text_index_parts[0][longer_words[selected]])
    hashes = np.concatenate(hashes)
    text_indices = np.concatenate(text_index_parts)
    positions, counts = arrays.distinct_per_run(hashes, text_indices)
    text_order = np.argsort(text_indices[positions], kind="stable")
    offsets = arrays.lengths_to_offsets(
        np.bincount(text_indices[positions], minlength=len(texts))
    )
    return hashes[positions[text_order]].view(np.int64), counts[text_order], offsets


class _IndicativeTerms(NamedTuple):
    """Indicative words and stems, each with its extra weight as a multiple of its base weight."""

    terms: arrays.HashLookup
    gains: np.ndarray


def _find_indicative_terms(labelled: DataFrame, min_g: float) -> _IndicativeTerms:
    """Find the terms that are significantly more common in toxic texts, using a G-test.

    In a large sample even weak associations are significant. The gain is therefore proportional to
    the squared lift: how far a term raises the toxic rate from the base rate towards 1.
    """

    def extract_distinct_terms(chunk: pa.Array) -> list[pa.Array]:
        terms, _, offsets = _extract_terms(chunk, stems=None)
        return [arrays.as_lists(terms, offsets)]

    def sum_x_log_x(*counts: str | int) -> str:
        return " + ".join(f"({count}) * ln(greatest({count}, 1))" for count in counts)

    num_docs, num_toxic = labelled.agg(
        F.count("*"), count_if(col("label") == 1)
    ).first()
    num_clean = num_docs - num_toxic
    cells_sql = sum_x_log_x(
        "hits", "n - hits", f"{num_toxic} - hits", f"{num_clean} - n + hits", num_docs
    )
    marginals_sql = sum_x_log_x("n", f"{num_docs} - n", num_toxic, num_clean)
    lift_sql = (
        f"(hits / (n + 1) * {num_docs} - {num_toxic}) / {max(num_clean, 1)} AS lift"
    )
    top_terms = (
        map_chunks(
            labelled.select("label", "text"),
            extract_distinct_terms,
            "terms array<bigint>",
        )
        .select("label", explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n"), F.sum("label").alias("hits"))
        .selectExpr("term", f"2 * ({cells_sql} - ({marginals_sql})) AS g", lift_sql)
        .where((col("lift") > 0) & (col("g") >= min_g))
        .orderBy(desc("g"), "term")
        .limit(MAX_INDICATIVE_TERMS)
        .toArrow()
    )
    hashes = top_terms["term"].to_numpy().view(np.uint64)
    lifts = top_terms["lift"].to_numpy()[np.argsort(hashes)]
    return _IndicativeTerms(arrays.HashLookup(hashes), TERM_BOOST * lifts**2)


@dataclass(frozen=True)
class _Frequencies:
    """The document frequency ``n`` of each ``term`` in a corpus of size ``documents``.

    Terms with a document frequency of at least ``shared_from`` are few enough to broadcast.
    """

    table: DataFrame
    documents: int
    shared_from: int

    @classmethod
    def of(cls, texts: DataFrame, indicative: _IndicativeTerms) -> "_Frequencies":
        def aggregate_buffer(buffer: list[np.ndarray]) -> pa.RecordBatch:
            terms, counts = np.unique(np.concatenate(buffer), return_counts=True)
            return pa.record_batch({"term": terms, "n": counts})

        def count_partition_terms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer = []
            for chunk in arrays.iter_chunks(batches):
                buffer.append(_extract_terms(chunk["text"], indicative.terms)[0])
                if sum(map(len, buffer)) >= TERM_COUNT_BATCH_SIZE:
                    yield aggregate_buffer(buffer)
                    buffer = []
            if buffer:
                yield aggregate_buffer(buffer)

        valid_texts = texts.select(make_valid_utf8("text").alias("text"))
        partial_counts = valid_texts.mapInArrow(
            count_partition_terms, "term bigint, n bigint"
        )
        table = spill(partial_counts.groupBy("term").agg(F.sum("n").alias("n")))
        log2_histogram = dict(table.groupBy(expr("length(bin(n))")).count().collect())
        min_bits = 2
        while (
            sum(count for bits, count in log2_histogram.items() if bits >= min_bits)
            > SHARED_TERMS
        ):
            min_bits += 1
        return cls(table, texts.count(), 1 << min_bits - 1)

    def idf(self, n: str) -> str:
        """Return a SQL expression for the IDF of a term with document frequency ``n``."""
        return f"(1 + ln({self.documents + 1}D / (1 + {n})))"

    def listing(self, required_terms: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Collect the sorted vocabulary (frequent terms plus ``required_terms``) and its IDFs."""
        term_idfs = (
            self.table.selectExpr("term", "n", f"n >= {self.shared_from} AS wanted")
            .union(required_terms.selectExpr("term", "0", "true"))
            .groupBy("term")
            .agg(
                expr(f"{self.idf('sum(n)')} AS idf"), expr("bool_or(wanted) AS wanted")
            )
        )
        vocabulary = (
            term_idfs.where("wanted").select("term", "idf").toArrow().sort_by("term")
        )
        return vocabulary["term"].to_numpy(), vocabulary["idf"].to_numpy().copy()


@dataclass(frozen=True)
class _Jury:
    """The k-NN model: indexed examples, vocabulary ``terms`` and each term's weight at tf = 1."""

    ids: np.ndarray
    labels: np.ndarray
    index: BlockMaxIndex
    stems: arrays.HashLookup
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, examples: DataFrame, indicative: _IndicativeTerms, doc_freqs: _Frequencies
    ) -> "_Jury":
        def count_terms(chunk: pa.Array) -> list[pa.Array]:
            *columns, offsets = _extract_terms(chunk, indicative.terms)
            return [arrays.as_lists(column, offsets) for column in columns]

        term_counts = spill(
            map_chunks(
                examples, count_terms, "terms array<bigint>, counts array<bigint>"
            )
        )
        boosted_terms = indicative.terms.hashes.view(np.int64)
        boosted_df = examples.sparkSession.createDataFrame(
            pa.table({"term": boosted_terms})
        )
        terms, weights = doc_freqs.listing(
            boosted_df.union(term_counts.select(explode("terms")))
        )
        weights[np.searchsorted(terms, boosted_terms)] *= 1 + indicative.gains
        weights = np.append(weights, 1 + np.log((1 + doc_freqs.documents) / 2))

        term_counts = term_counts.toArrow()
        (hashes, offsets), (counts, _) = map(
            arrays.from_lists, (term_counts["terms"], term_counts["counts"])
        )
        ids = term_counts["doc_id"].to_numpy()
        term_indices = _lookup_term_indices(terms, hashes)
        unit_vectors, _ = _tfidf_vectors(weights[term_indices], counts, offsets)
        index = BlockMaxIndex(ids, term_indices, unit_vectors, offsets)
        return cls(
            ids,
            term_counts["label"].to_numpy(),
            index,
            indicative.terms,
            terms,
            weights,
        )

    def hear(self, texts: pa.Array, k: int) -> list:
        """Return each text's nearest neighbours, squared norm and out-of-vocabulary (OOV) terms.

        OOV terms use the last entry of ``weights``, which assumes a document frequency of 1.
        """
        hashes, counts, offsets = _extract_terms(texts, self.stems)
        term_indices = _lookup_term_indices(self.terms, hashes)
        unit_vectors, squared_norms = _tfidf_vectors(
            self.weights[term_indices], counts, offsets
        )
        rows, similarities, neighbour_offsets = self.index.search(
            term_indices, unit_vectors, offsets, k
        )
        fields = [self.ids[rows], similarities, self.labels[rows]]
        neighbours = pa.StructArray.from_arrays(
            fields, ["doc_id", "similarity", "label"]
        )
        oov_positions = np.flatnonzero(term_indices == len(self.terms))
        oov_terms = pa.StructArray.from_arrays(
            [hashes[oov_positions], counts[oov_positions]], ["term", "count"]
        )
        oov_terms = arrays.as_lists(oov_terms, np.searchsorted(oov_positions, offsets))
        return [
            arrays.as_lists(neighbours, neighbour_offsets),
            squared_norms,
            oov_terms,
        ]


def _lookup_term_indices(vocabulary: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return each term's index in the sorted ``vocabulary``, or ``len(vocabulary)`` if absent."""
    unique_terms, inverse = np.unique(terms, return_inverse=True)
    left, right = (
        np.searchsorted(vocabulary, unique_terms, side) for side in ("left", "right")
    )
    return np.where(right > left, left, len(vocabulary))[inverse]


def _tfidf_vectors(
    weights: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return L2-normalised sublinear TF-IDF weights and each text's original squared norm."""
    text_indices = arrays.run_indices(np.diff(offsets))
    weights = (1 + np.log(counts)) * weights
    squared_norms = np.bincount(text_indices, weights**2, len(offsets) - 1).astype(
        float
    )
    return weights / np.sqrt(squared_norms)[text_indices], squared_norms


def _retrieve_evidence(
    texts: DataFrame, model_bc: Broadcast, doc_freqs: _Frequencies, k: int
) -> DataFrame:
    """Replace the ``text`` column with ``evidence``, its ``k`` nearest examples.

    OOV terms occur in no example, so they affect a text's norm but not its neighbour ranking. If
    any occur in multiple documents, their frequencies are joined in afterwards to correct the
    similarities. None is a hot key, as ``SHARED_TERMS`` other terms are at least half as frequent.
    """
    if doc_freqs.shared_from == 2:
        return map_chunks(
            texts, lambda chunk: model_bc.value.hear(chunk, k)[:1], _EVIDENCE_SCHEMA
        )
    results = map_chunks(
        texts,
        lambda chunk: model_bc.value.hear(chunk, k),
        f"{_EVIDENCE_SCHEMA}, {_OOV_SCHEMA}",
    )
    results = spill(results.withColumn("row", monotonically_increasing_id()))
    excess_sql = f"pow({doc_freqs.idf('1')}, 2) - pow({doc_freqs.idf('n')}, 2)"
    norm_corrections = (
        results.selectExpr("row", "inline(unlisted)")
        .join(
            doc_freqs.table.where(f"n BETWEEN 2 AND {doc_freqs.shared_from - 1}"),
            "term",
        )
        .groupBy("row")
        .agg(expr(f"sum(pow(1 + ln(count), 2) * ({excess_sql})) AS excess"))
    )
    scale = expr("sqrt(squared_norm / (squared_norm - nvl(excess, 0)))")
    rescaled = transform(
        "evidence",
        lambda neighbour: neighbour.withField(
            "similarity", F.round(neighbour.similarity * scale, 9)
        ),
    )
    return results.join(norm_corrections, "row", "left").withColumn(
        "evidence", rescaled
    )


def _fit_calibration(
    calibration_docs: DataFrame, model_bc: Broadcast, k: int
) -> tuple[float, float]:
    """Fit the slope and intercept that map log vote ratios to log odds, excluding self-matches."""
    results = map_chunks(
        calibration_docs,
        lambda chunk: model_bc.value.hear(chunk, k + 1)[:1],
        _EVIDENCE_SCHEMA,
    )
    exclude_self_sql = (
        f"slice(filter(evidence, near -> near.doc_id != doc_id), 1, {k}) AS others"
    )
    with_neighbours = results.selectExpr("doc_id", "label", exclude_self_sql).where(
        "size(others) > 0"
    )
    votes = with_neighbours.selectExpr(
        "doc_id", "label", f"{_log_vote_ratio('others')} AS ratio"
    ).toArrow()
    votes = votes.sort_by("doc_id")
    return _fit_logistic_regression(
        votes["ratio"].to_numpy(), votes["label"].to_numpy()
    )


def _log_vote_ratio(evidence_col: str) -> str:
    """Return a SQL expression for the log ratio of toxic to non-toxic weighted votes."""
    vote_sql = f"1 / (1 + (1 - near.similarity) / {VOTE_RANGE}D)"
    clean_sql, toxic_sql = (
        f"aggregate({evidence_col}, {PRIOR_VOTE}D, (sum, near) -> sum + IF({condition}, {vote_sql}, 0))"
        for condition in ("near.label = 0", "near.label = 1")
    )
    return f"ln({toxic_sql} / {clean_sql})"


def _fit_logistic_regression(
    log_ratios: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression, L2-regularised towards slope 1 and intercept 0.

    With few samples, the prior keeps the result close to the uncalibrated vote ratio. Newton steps
    are halved until the loss does not increase, so the fit converges from any starting point.
    """
    features = np.column_stack([log_ratios, np.ones(len(log_ratios))])
    prior = np.array([1.0, 0.0])

    def loss(coefs: np.ndarray) -> float:
        margins = (2 * labels - 1) * (features @ coefs)
        return np.logaddexp(0, -margins).sum() + ((coefs - prior) ** 2).sum() / 2

    coefs, step = prior, np.ones(2)
    while np.abs(step).max() > 1e-8:
        probabilities = _sigmoid(features @ coefs)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + coefs - prior
        )
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs = coefs - step
    return float(coefs[0]), float(coefs[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
