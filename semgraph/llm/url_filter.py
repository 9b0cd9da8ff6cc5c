"""URL filtering using explicit rules and a learned per-host tree of path templates.

Each host's paths form a tree of segments. Numbers and identifiers are first replaced with
placeholders. Then, level by level, large groups of rare siblings collapse into the wildcard ``*``,
and labelled siblings with statistically indistinguishable bad-page rates are merged, along with
their subtrees. A template is blocked if its *purity*, the smoothed fraction of bad labels, is high.

The tree is stored as a table of counts per path shape. A host that fits in one task is processed
there in memory, to any depth. Larger hosts are processed one level at a time with joins until their
subtrees fit, so they are never collected in one place.
"""

import math
import string
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    translate,
    when,
)

from semgraph.operators.keyed import join_facts
from semgraph.runtime import measure, spill

# Maximum number of path segments in a subtree processed by a single task. Smaller subtrees are
# grouped into buckets of about this size.
TASK_SEGMENTS = 200_000

_COUNT_COLUMNS = ("pages", "labelled", "bad")
# Patterns for the variable parts of a path (ids and numbers), mapped to their placeholders.
_PLACEHOLDER_PATTERNS = {
    r"(?i)\b(?=[a-f-]{0,40}+[0-9])[0-9a-f]{8}[0-9a-f-]{8,}+\b": "<id>",
    r"[0-9]+": "<n>",
}
# Matches non-content HTML: boilerplate elements, comments, tags and entities.
_MARKUP_PATTERN = (
    r"(?is)<(head|script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
    r"|<[^<>]*+>|&#?\w++;"
)
_WORD_PATTERN = r"\p{IsIdeographic}|[\p{L}\p{M}&&\P{IsIdeographic}]++"


class Rule(NamedTuple):
    """An 'allow' or 'block' rule for the prefix ``path`` on a host and its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for learning and classifying path templates.

    A branch with fewer than ``min_support`` pages is rare, and ``min_variants`` or more rare
    siblings collapse into a wildcard. Branches with at least ``min_support`` labels are merged
    unless they differ by more than ``max_z`` standard errors. ``smoothing`` is the pseudocount
    added to each template's bad and good label counts. A template is blocked if its purity is at
    least ``min_purity``.
    """

    min_support: int = 5
    min_variants: int = 8
    max_z: float = 2.0
    smoothing: float = 1.0
    min_purity: float = 0.85

    def __post_init__(self):
        if min(self.min_support, self.min_variants) < 1 or self.smoothing <= 0:
            raise ValueError("min_support, min_variants and smoothing must be positive")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    labels: DataFrame | Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each page's URL as 'allow' or 'block'.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    The longest matching rule applies, with ties resolved in favour of 'block'. Pages that match no
    rule are classified by their template. Templates are learned from ``labels``, falling back to
    rule verdicts for unlabelled pages. ``labels`` is either a DataFrame (``page_id``, ``bad``), in
    which any bad row marks the page as bad, or a predicate on ``pages``, such as ``is_thin``.

    Apart from that predicate's columns, only ``page_id`` and ``url`` are read. A null URL, or one
    without '://', has an empty host and path; long URLs are not truncated. Templates without labels
    are allowed. Duplicate rows are all counted and returned.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("the verdict of a rule must be 'allow' or 'block'")
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    inline_label = (
        (labels if isinstance(labels, Column) else lit(None))
        .cast("boolean")
        .alias("own")
    )
    parsed_pages = pages.select(
        "page_id", host.alias("host"), path.alias("path"), inline_label
    ).withColumns({"ruling": _match_rule(rules), "shape": _path_shape(col("path"))})
    is_bad = coalesce("own", col("ruling.verdict") == "block")
    training_pages = parsed_pages
    if isinstance(labels, DataFrame):
        page_labels = labels.groupBy("page_id").agg(
            expr("bool_or(boolean(bad)) AS bad")
        )
        training_pages = join_facts(
            parsed_pages, page_labels, ["page_id"], spread_by="path", how="left"
        )
        is_bad = coalesce("bad", is_bad)
    shape_counts = training_pages.groupBy("host", "shape").agg(
        count("*").alias("pages"),
        count(is_bad).alias("labelled"),
        count_if(is_bad).alias("bad"),
    )
    templates = learn_templates(shape_counts, settings)
    template_verdict = when(col("purity") >= settings.min_purity, "block").otherwise(
        "allow"
    )
    return join_facts(
        parsed_pages, templates, ["host", "shape"], spread_by="page_id, path"
    ).select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        coalesce("ruling.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def is_thin(html_col: str = "html", min_words: int = 50) -> Column:
    """Flag pages with fewer than ``min_words`` distinct alphabetic words after stripping markup.

    This heuristic label needs no manual annotation and catches stubs, error pages and keyword
    stuffing. It is null when the HTML is null.
    """
    text = lower(regexp_replace(col(html_col).cast("string"), _MARKUP_PATTERN, " "))
    words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    return array_size(array_distinct(words)) < min_words


def learn_templates(shape_counts: DataFrame, settings: TreeSettings) -> DataFrame:
    """Learn the ``template`` and ``purity`` of each (``host``, ``shape``) from its page counts."""
    leaves = spill(shape_counts.withColumn("template", col("shape")))
    level = 0
    completed = []
    while True:
        with_parent = leaves.withColumn("parent", F.slice("template", 1, level))
        processed, oversized = _process_small_subtrees(with_parent, level, settings)
        completed.append(processed)
        if oversized is None:
            break
        # Levels without siblings can be skipped, unless a single branch can become a wildcard.
        if (
            settings.min_variants > 1
            and (level := _next_branching_level(oversized, level)) is None
        ):
            completed.append(oversized)
            break
        leaves = _process_level(oversized, level, settings)
        level = level + 1
    leaves = spill(reduce(DataFrame.unionByName, completed))
    purity = (F.sum("bad") + settings.smoothing) / (
        F.sum("labelled") + 2 * settings.smoothing
    )
    purities = leaves.groupBy("host", "template").agg(purity.alias("purity"))
    return join_facts(
        leaves, purities, ["host", "template"], spread_by="shape"
    ).selectExpr(
        "host", "shape", "'/' || array_join(template, '/') AS template", "purity"
    )


def _process_small_subtrees(
    leaves: DataFrame, level: int, settings: TreeSettings
) -> tuple[DataFrame, DataFrame | None]:
    """Process the subtrees that fit in one task.

    Returns their finished leaves, and the leaves of oversized subtrees (None if there are none).
    """
    subtree_key = ["host", "parent"]
    oversized_sql = f"segments > {TASK_SEGMENTS} AND open"
    sizes = leaves.groupBy(*subtree_key).agg(
        expr("sum(size(template) + 1) AS segments"),
        expr(f"max(size(template)) > {level} AS open"),
    )
    sizes = measure(sizes, oversized_sql, segments="nvl(sum(segments), 0)")
    oversized_keys = sizes.where(oversized_sql).project(
        *subtree_key, "true AS is_large"
    )
    oversized = None
    if not oversized_keys.is_empty:
        flagged = spill(
            join_facts(
                leaves, oversized_keys, subtree_key, spread_by="shape", how="left"
            )
        )
        leaves = flagged.where("is_large IS NULL").drop("is_large")
        oversized = flagged.where("is_large").drop("is_large", "parent")
    bucket_sql = f"pmod(xxhash64(host, parent), {sizes.metrics['segments'] // TASK_SEGMENTS + 1})"
    finished = leaves.where(size("template") <= level).drop("parent")
    buckets = leaves.where(size("template") > level).groupBy(expr(bucket_sql))
    return (
        finished.union(
            buckets.applyInArrow(
                _make_subtree_processor(level, settings), finished.schema
            )
        ),
        oversized,
    )


def _make_subtree_processor(
    top: int, settings: TreeSettings
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that merges siblings in complete subtrees, from level ``top`` down."""

    def process_subtrees(leaves: pa.Table) -> pa.Table:
        rows = leaves.to_pylist()
        subtrees = _group_by(rows, lambda row: (row["host"], *row["parent"]))
        stack = [(top, subtree) for subtree in subtrees.values()]
        while stack:
            level, subtree = stack.pop()
            descendants = [row for row in subtree if len(row["template"]) > level]
            get_segment = partial(_segment, level)
            branches = _group_by(descendants, get_segment)
            for segment, merged_name in _merge_siblings(branches, settings).items():
                for row in branches[segment]:
                    row["template"][level] = merged_name
            stack += [
                (level + 1, branch)
                for branch in _group_by(descendants, get_segment).values()
            ]
        return pa.Table.from_pylist(rows, leaves.schema).drop_columns("parent")

    return process_subtrees


def _segment(level: int, leaf: dict) -> str:
    return leaf["template"][level]


def _group_by(items: Iterable, key: Callable[..., Hashable]) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def _merge_siblings(
    branches: dict[str, list[dict]], settings: TreeSettings
) -> dict[str, str]:
    """Map one parent's child segments to merged names; an in-memory ``_find_sibling_merges``."""
    groups, merges = defaultdict(list), {}
    for segment, rows in branches.items():
        num_pages, num_labelled, num_bad = (
            sum(row[column] for row in rows) for column in _COUNT_COLUMNS
        )
        if num_pages < settings.min_support:
            groups["rare"].append(segment)
        elif num_labelled >= settings.min_support:
            groups[2 * num_bad > num_labelled].append((segment, num_labelled, num_bad))
    if len(rare_segments := groups.pop("rare", [])) >= settings.min_variants:
        merges = dict.fromkeys(rare_segments, "*")
    for group in (group for group in groups.values() if len(group) > 1):
        segments, labelled_counts, bad_counts = zip(*group)
        pooled_count = sum(labelled_counts)
        merged_name = f"{{{min(segments)},...}}"
        bad_rate = sum(bad_counts) / pooled_count
        for segment, num_labelled, num_bad in group:
            variance = (
                num_labelled
                * bad_rate
                * (1 - bad_rate)
                * (1 - num_labelled / pooled_count)
            )
            if abs(num_bad - num_labelled * bad_rate) <= settings.max_z * math.sqrt(
                variance
            ):
                merges[segment] = merged_name
    return merges


def _process_level(leaves: DataFrame, level: int, settings: TreeSettings) -> DataFrame:
    keyed_leaves = leaves.withColumns(
        {"parent": F.slice("template", 1, level), "segment": get("template", level)}
    )
    merges = _find_sibling_merges(keyed_leaves.where("segment IS NOT NULL"), settings)
    joined = join_facts(
        keyed_leaves,
        merges,
        ["host", "parent", "segment"],
        spread_by="shape",
        how="left",
    )
    new_template = expr(
        f"transform(template, (old, i) -> IF(i = {level}, nvl(merged, old), old))"
    )
    return spill(joined.withColumn("template", new_template).select(leaves.columns))


def _next_branching_level(leaves: DataFrame, level: int) -> int | None:
    """Return the first level at or after ``level`` with sibling branches, or None."""
    descendants = leaves.where(size("template") > level)
    descendants = descendants.withColumn("parent", F.slice("template", 1, level))
    max_templates = descendants.groupBy("host", "parent").agg(
        F.max("template").alias("last")
    )
    first_mismatch_sql = (
        "array_min(transform(template, (name, i) -> IF(name != get(last, i), i, NULL)))"
    )
    joined = join_facts(
        descendants, max_templates, ["host", "parent"], spread_by="shape"
    )
    return joined.agg(F.min(expr(first_mismatch_sql))).first()[0]


def _find_sibling_merges(leaves: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the branches to merge at one level, with the name of their ``merged`` branch.

    Siblings are compared within three groups (the ``camp`` column): rare, mostly bad and mostly
    good. A labelled branch is not merged if a two-proportion z-test finds that it differs from the
    rest of its group.
    """
    group_sql = f"""CASE WHEN pages < {settings.min_support} THEN 'rare'
                    WHEN labelled < {settings.min_support} THEN NULL
                    WHEN 2 * bad > labelled THEN 'bad' ELSE 'good' END"""
    branches = (
        leaves.groupBy("host", "parent", "segment")
        .agg(*(F.sum(column).alias(column) for column in _COUNT_COLUMNS))
        .withColumn("camp", expr(group_sql))
        .where("camp IS NOT NULL")
    )
    group_stats = branches.groupBy("host", "parent", "camp").agg(
        expr("count(*) AS siblings"),
        expr("min(segment) AS first"),
        expr("sum(labelled) AS pooled"),
        expr("try_divide(sum(bad), sum(labelled)) AS rate"),
    )
    group_stats = group_stats.where(
        f"siblings >= IF(camp = 'rare', {settings.min_variants}, 2)"
    )
    variance_sql = "labelled * rate * (1 - rate) * (1 - try_divide(labelled, pooled))"
    within_max_z_sql = (
        f"abs(bad - labelled * rate) <= {settings.max_z} * sqrt({variance_sql})"
    )
    merged_name_sql = "IF(camp = 'rare', '*', '{' || first || ',...}')"
    return (
        join_facts(
            branches, group_stats, ["host", "parent", "camp"], spread_by="segment"
        )
        .where(f"camp = 'rare' OR {within_max_z_sql}")
        .selectExpr("host", "parent", "segment", f"{merged_name_sql} AS merged")
    )


def _path_shape(path: Column) -> Column:
    for pattern, placeholder in _PLACEHOLDER_PATTERNS.items():
        path = regexp_replace(path, pattern, placeholder)
    return array_remove(split(path, "/"), "")


def _match_rule(rules: Sequence[Rule]) -> Column:
    """Return the name and verdict of the longest rule matching ``host`` and ``path``, or null."""

    def when_matched(rule: Rule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        rule_struct = struct(lit(rule.host + rule.path), lit(rule.verdict))
        return when(host_matches & col("path").startswith(rule.path), rule_struct)

    ranked_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    first_match = coalesce(*map(when_matched, ranked_rules), lit(None))
    return first_match.cast("struct<rule: string, verdict: string>")
