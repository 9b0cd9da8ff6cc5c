"""Redaction of PII and the terms that disclose it, using only DataFrame functions.

Regexes detect the *protected entities*: e-mail and IP addresses, card and phone numbers, and any
phrases supplied by the caller. Masking them is not enough if another word in the text, such as a
name, rarely occurs elsewhere. Following Sánchez and Batet ("C-sanitized", 2016), a term t discloses

    PMI(c; t) / IC(c) = log(p(c | t) / p(c)) / -log p(c)

of the information in an entity c. Probabilities are fractions of all documents, and t co-occurs
with c in each document that contains both. A term above the disclosure threshold is generalised to
its stem, or removed if the stem is also above the threshold.

Entities and terms are paired directly only in texts with few entities. In *directories* (texts with
many entities), those that occur in exactly the same directories form an equivalence *class*, and
only the classes are paired. The two counts sum to the exact co-occurrence count, so the cost of a
directory is roughly linear in its length.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_prepend,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    forall,
    format_string,
    greatest,
    inline,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    upper,
    when,
)

from semgraph.llm.corpus import select_texts
from semgraph.llm.spans import let, matches, replace_spans, prefix_scan
from semgraph.operators.blocks import SaltedTable
from semgraph.operators.keyed import join_facts
from semgraph.runtime import run_concurrently, prepare_skew_join_side, measure, spill

STEM_CHARACTERS = 3
# A text with more entities than this is treated as a directory.
DIRECTORY_ENTITIES = 8

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
# Possessive quantifiers and anchoring at the start of a run keep matching linear and stack-safe.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_LETTERS = r"\p{L}\p{M}\p{N}"
_TERM_PATTERN = f"[{_LETTERS}]++"
# A term with anything other than lowercase letters: uppercase, a digit or a caseless script.
_NAME_PATTERN = rf"(?<![{_LETTERS}])[\p{{Ll}}\p{{M}}]*+[{_LETTERS}]++"
_CLASS_COLUMNS = ["term_class", "entity_class"]


def sanitise(
    docs: DataFrame,
    protected: Sequence[str] = (),
    max_disclosure: float = 0.9,
    smoothing: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, the redacted ``spans`` and the sanitised ``text`` for each document.

    A span has a ``kind``, a ``start`` and an ``end`` in code points, and a ``replacement``. Spans
    are ordered by kind: those in ``PATTERNS``, 'protected' for the given phrases (matched
    case-insensitively), then 'term'.

    If a term discloses more than ``max_disclosure`` of an entity, it is redacted throughout each
    document containing that entity, except inside a masked entity. Every entity is scored, however
    rare, and duplicate rows all count. To discount sparse evidence, each term gets a pseudocount of
    ``smoothing`` documents that contain the entity at its base rate. That value applies to names:
    terms that are part of an entity, or that are not all lowercase letters in some text with an
    entity. In a corpus of N documents, many contain a unique ordinary word, so ordinary words get
    ``2 * N ** (1 - max_disclosure)`` times the smoothing. By default this just outweighs a single
    occurrence at any corpus size.

    Documents without entities are unchanged. A null text is treated as empty and has no spans. The
    cost per text is roughly linear in its length.
    """
    if not 0 < max_disclosure <= 1 or smoothing < 0 or not all(protected):
        raise ValueError("a threshold is out of range, or a protected phrase is empty")
    texts = select_texts(docs).withColumn("digest", unhex(sha2("text", 256)))
    pii_texts = _find_pii_texts(texts, protected)
    disclosing_terms = _find_disclosing_terms(
        texts, pii_texts, _DisclosureTest(texts.count(), max_disclosure, smoothing)
    )

    def mask_entity(entity: Column) -> Column:
        return _span(
            entity["kind"], entity, format_string("[%s]", upper(entity["kind"]))
        )

    def append_term_spans(masks: Column) -> Column:
        all_spans = concat(masks, _unmasked_spans(col("terms"), masks))
        return when(col("terms").isNull(), masks).otherwise(all_spans)

    spans_by_digest = pii_texts.join(
        _term_spans(pii_texts, _choose_replacements(disclosing_terms)), "bearer", "left"
    ).select(
        "digest", let(transform("found", mask_entity), append_term_spans).alias("spans")
    )
    joined = join_facts(
        texts, spans_by_digest, ["digest"], spread_by="doc_id", how="left"
    )
    annotated = joined.selectExpr("doc_id", "nvl(spans, array()) AS spans", "text")
    return annotated.withColumn("text", replace_spans(col("text"), col("spans")))


class _DisclosureTest(NamedTuple):
    """Disclosure check for term rows with ``n_term`` (document frequency) and ``is_name``."""

    documents: int
    limit: float
    smoothing: float

    def exceeded(self, n_both: str, n_entity: str) -> Column:
        """Test if disclosure exceeds the limit, given SQL for joint and entity document counts."""
        multiplier = when(col("is_name"), 1.0).otherwise(
            2 * self.documents ** (1 - self.limit)
        )
        prior = expr(n_entity) / self.documents
        pseudocount = self.smoothing * multiplier
        posterior = (expr(n_both) + pseudocount * prior) / (col("n_term") + pseudocount)
        return posterior > F.pow(prior, 1 - self.limit)


def _span(kind: Column, place: Column, replacement: Column) -> Column:
    bounds = (place[name].alias(name) for name in ("start", "end"))
    return struct(kind.alias("kind"), *bounds, replacement.alias("replacement"))


def _unmasked_spans(terms: Column, masks: Column) -> Column:
    """Return the spans in ``terms`` that are not contained in any of the ``masks``."""

    def with_sort_key(span: Column) -> Column:
        is_term = (span["kind"] == "term").alias("is_term")
        return struct(span["start"].alias("start"), is_term, span.alias("span"))

    def select_uncovered(items: Column, max_ends: Column) -> Column:
        uncovered = F.filter(
            items, lambda item, i: item["is_term"] & (item["span"]["end"] > max_ends[i])
        )
        return uncovered["span"]

    def sweep(items: Column) -> Column:
        running_max = array_prepend(
            prefix_scan(items["span"]["end"], lambda a, b: greatest(a, b)), 0
        )
        return let(running_max, lambda max_ends: select_uncovered(items, max_ends))

    return let(sort_array(transform(concat(masks, terms), with_sort_key)), sweep)


def _entities(text: Column, protected: Sequence[str]) -> Column:
    """Return the valid matches of every kind as (``start``, ``end``, ``value``, ``kind``)."""
    patterns = dict(PATTERNS)
    if protected:
        phrases = "|".join(map(re.escape, sorted(protected, key=len, reverse=True)))
        patterns["protected"] = f"(?iu)(?<![{_LETTERS}])(?:{phrases})(?![{_LETTERS}])"

    def find_matches(kind: str) -> Column:
        search_text = (
            when(text.contains("@"), text).otherwise("") if kind == "email" else text
        )
        valid = F.filter(
            matches(search_text, patterns[kind]), lambda m: _is_valid(kind, m["value"])
        )
        return transform(valid, lambda match: match.withField("kind", lit(kind)))

    return concat(*map(find_matches, patterns))


def _is_valid(kind: str, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)
    if kind == "card":
        return when(length(digits).between(13, 19), _passes_luhn(digits)).otherwise(
            False
        )
    if kind == "phone":
        return length(digits).between(9, 15)
    return lit(True)


def _passes_luhn(digits: Column) -> Column:
    weighted = transform(
        split(reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2)
    )
    checksum = aggregate(
        weighted, lit(0), lambda acc, x: acc + when(x > 9, x - 9).otherwise(x)
    )
    return checksum % 10 == 0


def _stem(term: Column) -> Column:
    return concat(left(term, lit(STEM_CHARACTERS)), lit("*"))


def _terms_and_stems(text: Column) -> Column:
    terms = array_distinct(regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0))
    return let(
        terms, lambda tokens: concat(tokens, array_distinct(transform(tokens, _stem)))
    )


def _find_pii_texts(texts: DataFrame, protected: Sequence[str]) -> DataFrame:
    """Return distinct texts with PII, with their ``entities``, ``copies`` and a ``bearer`` id."""
    # Wrap the matches in a generator so the following filter does not re-evaluate the regexes.
    entity_matches = explode(array(_entities(col("text"), protected))).alias("found")
    entity_keys = transform(
        "found", lambda e: concat_ws(":", e["kind"], lower(e["value"]))
    )
    return spill(
        texts.select("digest", "text", entity_matches)
        .where("size(found) > 0")
        .groupBy("digest", "text", "found")
        .agg(count("*").alias("copies"))
        .withColumn("entities", array_distinct(entity_keys))
        .withColumn("in_directory", size("entities") > DIRECTORY_ENTITIES)
        .withColumn("bearer", monotonically_increasing_id())
    )


def _class_fingerprint() -> Column:
    """Aggregate a group's directories into a 128-bit fingerprint, or null if it has none."""
    hash_exprs = (
        f"bit_xor(xxhash64({seed}, bearer)) FILTER (WHERE in_directory)"
        for seed in (0, 1)
    )
    return expr(" || ':' || ".join(f"hex({hash_expr})" for hash_expr in hash_exprs))


def _explode_entities(pii_texts: DataFrame) -> DataFrame:
    """Return one row per text and ``entity``, with its document count ``n_entity`` and class."""
    text_entities = pii_texts.select(
        "bearer", "copies", "in_directory", explode("entities").alias("entity")
    )
    entity_stats = text_entities.groupBy("entity").agg(
        F.sum("copies").alias("n_entity"), _class_fingerprint().alias("entity_class")
    )
    return spill(
        join_facts(text_entities, entity_stats, ["entity"], spread_by="bearer")
    )


def _find_candidate_terms(
    texts: DataFrame, pii_texts: DataFrame, disclosure: _DisclosureTest
) -> DataFrame:
    """Return each ``term`` of each PII text whose worst-case disclosure exceeds the limit.

    The worst case is an entity that occurs in exactly the same PII texts as the term. This is an
    upper bound, so all other terms can be safely skipped.
    """
    terms = explode(_terms_and_stems(col("text"))).alias("term")
    text_terms = pii_texts.select("bearer", "copies", "in_directory", terms)
    name_tokens = concat(
        regexp_extract_all("text", lit(_NAME_PATTERN), 0),
        regexp_extract_all(array_join("found.value", " "), lit(_TERM_PATTERN), 0),
    )
    names = pii_texts.select(explode(name_tokens).alias("name")).selectExpr(
        "lower(name) AS term"
    )
    term_stats = measure(
        text_terms.unionByName(names, allowMissingColumns=True)
        .groupBy("term")
        .agg(
            F.sum("copies").alias("n_beside"),
            expr("bool_or(bearer IS NULL) OR endswith(term, '*') AS is_name"),
            _class_fingerprint().alias("term_class"),
        )
    )
    occurrences = texts.select(terms)
    if term_stats.is_small:
        occurrences = occurrences.join(term_stats.for_join, "term", "left_semi")
    doc_counts = occurrences.groupBy("term").agg(count("*").alias("n_term"))
    candidates = doc_counts.join(term_stats.for_join, "term").where(
        disclosure.exceeded("n_beside", "n_beside")
    )
    return spill(
        join_facts(text_terms.drop("copies"), candidates, ["term"], spread_by="bearer")
    )


def _find_disclosing_terms(
    texts: DataFrame, pii_texts: DataFrame, disclosure: _DisclosureTest
) -> DataFrame:
    """Return (``bearer``, ``term``) for terms that disclose too much of an entity in that text."""
    entities, terms = run_concurrently(
        texts.sparkSession,
        lambda: _explode_entities(pii_texts),
        lambda: _find_candidate_terms(texts, pii_texts, disclosure),
    )
    directory_terms = terms.where("in_directory")
    pairs = terms.where("NOT in_directory").join(entities, ["bearer", "in_directory"])
    pairs, cooccurrences = run_concurrently(
        texts.sparkSession,
        lambda: spill(
            pairs.where(disclosure.exceeded("least(n_entity, n_beside)", "n_entity"))
        ),
        lambda: _class_cooccurrences(entities.where("in_directory"), directory_terms),
    )
    class_counts = measure(
        cooccurrences.groupBy(*_CLASS_COLUMNS).agg(F.sum("copies").alias("n_listed"))
    )
    pair_counts = pairs.groupBy(
        "entity", "n_entity", "term", "n_term", "is_name", *_CLASS_COLUMNS
    ).agg(F.sum("copies").alias("n_paired"))
    disclosing_pairs = measure(
        join_facts(
            pair_counts,
            class_counts,
            _CLASS_COLUMNS,
            spread_by="entity, term",
            how="left",
        )
        .where(disclosure.exceeded("n_paired + nvl(n_listed, 0)", "n_entity"))
        .select("entity", "term", *_CLASS_COLUMNS)
    )
    direct_hits = join_facts(
        pairs.drop(*_CLASS_COLUMNS),
        disclosing_pairs,
        ["entity", "term"],
        spread_by="bearer",
    )
    directory_hits = (
        disclosing_pairs.rows.drop("entity")
        .dropna()
        .distinct()
        .join(cooccurrences, _CLASS_COLUMNS)
    )
    # Among entities with the same co-occurrence count, disclosure is highest for the rarest.
    rarest_entities = (
        join_facts(cooccurrences, class_counts, _CLASS_COLUMNS, spread_by="bearer")
        .groupBy("bearer", "term_class", "n_listed")
        .agg(F.min("n_entity").alias("n_entity"))
    )
    directory_only_hits = directory_terms.join(
        rarest_entities, ["bearer", "term_class"]
    ).where(disclosure.exceeded("n_listed", "n_entity"))
    direct, directory, directory_only = (
        df["bearer", "term"]
        for df in (direct_hits, directory_hits, directory_only_hits)
    )
    return spill(direct.union(directory).union(directory_only).distinct())


def _class_cooccurrences(entities: DataFrame, terms: DataFrame) -> DataFrame:
    """Pair term and entity classes per directory, with each entity class's minimum ``n_entity``."""
    entity_classes = entities.groupBy("bearer", "copies", "entity_class").agg(
        F.min("n_entity").alias("n_entity")
    )
    salted_classes = SaltedTable(entity_classes, ["bearer"], "entity_class")
    return spill(salted_classes.join(terms.select("bearer", "term_class").distinct()))


def _choose_replacements(disclosing_terms: DataFrame) -> DataFrame:
    """Choose a ``replacement`` per (``bearer``, ``term``): the stem if safe, else "[REMOVED]"."""
    is_stem = col("term").endswith("*")
    disclosing_stems = disclosing_terms.where(is_stem).selectExpr(
        "bearer", "term AS stem", "true AS tells"
    )
    is_stem_safe = col("tells").isNull() & (length("term") > STEM_CHARACTERS)
    replacement = when(is_stem_safe, col("stem")).otherwise("[REMOVED]")
    return (
        disclosing_terms.where(~is_stem)
        .withColumn("stem", _stem(col("term")))
        .join(disclosing_stems, ["bearer", "stem"], "left")
        .select("bearer", "term", replacement.alias("replacement"))
    )


def _term_spans(pii_texts: DataFrame, replacements: DataFrame) -> DataFrame:
    """Collect the spans of the ``terms`` to redact in each affected text, at most one per word."""
    affected_texts = pii_texts.join(
        prepare_skew_join_side(replacements.select("bearer").distinct()), "bearer"
    )
    words = affected_texts.select("bearer", inline(matches(col("text"), _TERM_PATTERN)))
    span = struct(lit("term").alias("kind"), "start", "end", "replacement")
    return (
        words.withColumn("term", lower("value"))
        .join(prepare_skew_join_side(replacements), ["bearer", "term"])
        .groupBy("bearer")
        .agg(collect_list(span).alias("terms"))
    )
