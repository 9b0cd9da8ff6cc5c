import math
import random
import re

import pytest

from semgraph.llm import decontamination
from semgraph.llm.decontamination import find_contamination
from tests.llm.rows import sort_null_safe, make_edge_case_rows, generate_words, table

ITEMS_SCHEMA = "item_id bigint, text string"


def split_words(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def contains(candidate, window, threshold):
    width = min(len(window), 3)
    starts = range(len(window) - width + 1)
    n_matches = sum(candidate[i : i + width] == window[i : i + width] for i in starts)
    return n_matches >= math.ceil(threshold * len(starts))


def reference_decontamination(rows, items, threshold):
    texts = [(item_id, split_words(text)) for item_id, text in items]
    windows = [
        (id_, t[i : i + 10]) for id_, t in texts if t for i in range(max(len(t) - 9, 1))
    ]
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        unique_words = set(words)
        for item_id, window in (
            entry for entry in windows if unique_words & set(entry[1])
        ):
            for start in range(len(words) - len(window) + 1):
                if contains(words[start : start + len(window)], window, threshold):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
        item_ids = sorted(map(str, matched_ids - {None}))
        yield doc_id, len(words), sorted(hit_positions), len(
            hit_positions
        ), item_ids, bool(hit_positions)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(7)
    texts = [
        [f"z{w}" for w in generate_words(rng, n, 60)]
        for n in (1, 2, 3, 9, 10, 11, 25, 25, 25, 40, 40)
    ]
    items = [
        *enumerate(map(" ".join, texts)),
        (20, None),
        (21, "?!"),
        (None, "no item id"),
    ]
    items += [items[6], (100, items[6][1]), (3, "second text of ÉÉ one id")]
    rows = [(500, "No item-ID."), (501, "SECOND text of ÉÉ one id")]
    rows.append((502, "second text of éé one id"))
    for doc_id in range(70):
        excerpt = rng.choice(texts)[rng.randrange(3) :][: rng.randrange(5, 30)]
        if excerpt and doc_id % 3 == 0:
            excerpt[rng.randrange(len(excerpt))] = "changed"
        words = (
            generate_words(rng, doc_id % 4)
            + excerpt
            + generate_words(rng, doc_id % 5)
            + rng.choice(texts)[:12]
        )
        rows.append(
            (doc_id, rng.choice([" ", ", ", "_\n"]).join(words).replace("z", "Z", 3))
        )
    rows += [(600, " ".join(texts[4][:5])), (601, " ".join(texts[4][5:]))]
    return rows + rows[:5] + make_edge_case_rows(), items


@pytest.mark.parametrize(
    "share, block_bytes", [(1.0, 1 << 20), (1.0, 1500), (0.6, 1 << 20)]
)
def test_contamination_matches_brute_force_reference(
    spark, corpus, monkeypatch, share, block_bytes
):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontamination, "VERIFY_WORDS", 200)
    rows, items = corpus
    result_df = find_contamination(
        table(spark, rows), table(spark, items, ITEMS_SCHEMA), containment=share
    )
    actual = [
        (
            r.doc_id,
            r.n_words,
            [p for s in r.hit for p in range(*s)],
            r.n_hit,
            r["items"],
            r[-1],
        )
        for r in result_df.collect()
    ]
    assert sort_null_safe(actual) == sort_null_safe(
        reference_decontamination(rows, items, share)
    )


def test_large_benchmark_is_not_collected_to_driver(
    spark, corpus, monkeypatch, nothing_is_small
):
    rows, items = corpus
    docs_df = table(spark, rows)
    benchmark_df = table(spark, items, ITEMS_SCHEMA)
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", 1500)
    monkeypatch.setattr(
        type(benchmark_df), "toArrow", lambda _: pytest.fail("rows were collected")
    )
    actual = [
        (
            r.doc_id,
            r.n_words,
            [p for s in r.hit for p in range(*s)],
            r.n_hit,
            r["items"],
            r[-1],
        )
        for r in find_contamination(docs_df, benchmark_df, containment=0.6).collect()
    ]
    assert sort_null_safe(actual) == sort_null_safe(
        reference_decontamination(rows, items, 0.6)
    )


def test_skewed_shingles_are_aggregated_before_join(spark, capsys, nothing_is_small):
    shingles_df = spark.range(1000).selectExpr("least(id, 7) AS shingle")
    counts_df = decontamination._count_shingles(
        shingles_df, spark.range(6, 9).toDF("shingle")
    )
    counts_df.explain()
    assert "Join" not in capsys.readouterr().out.split("partial_count")[1]
    assert dict(counts_df.collect()) == {6: 1, 7: 993}


def test_empty_tables(spark):
    docs_df = table(spark, [(1, "two words")])
    benchmark_df = table(spark, [(1, "words")], ITEMS_SCHEMA)
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []
    row = find_contamination(docs_df, benchmark_df.limit(0)).first()
    assert (row.n_words, row.n_hit, row["items"], row.contaminated) == (2, 0, [], False)
