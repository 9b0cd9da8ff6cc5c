import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from semgraph.llm import skip_list
from semgraph.llm.fill_in_middle import Sentinels, fill_in_middle, restore_text
from semgraph.llm.skip_list import SkipList
from tests.llm.rows import sort_null_safe, make_edge_case_rows, table

UNIT_PATTERN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXT_FRAGMENTS = [
    "a",
    "bc",
    " ",
    "  ",
    "\n",
    "\t",
    "é",
    "語",
    "😀",
    " ",
    "\x00",
    "<",
    "<S",
    "M>",
    ">",
]


def reference_fill_in_middle(doc_id, text, seed=42, fim_percent=50, spm_percent=80):
    units = UNIT_PATTERN.findall(text)
    digest = hashlib.sha256(
        f"{seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    h1, h2, h3, h4 = (int(digest[start : start + 8], 16) for start in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= fim_percent:
        return doc_id, len(units), "plain", None, None, text
    low, high = sorted(h % (len(units) + 1) for h in (h1, h2))
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    form = "spm" if h4 % 100 < spm_percent else "psm"
    context = f"<S>{suffix}<P>{prefix}" if form == "spm" else f"<P>{prefix}<S>{suffix}"
    return doc_id, len(units), form, len(prefix), len(middle), f"{context}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    random_texts = (
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(1500)
    )
    return [
        *enumerate(random_texts),
        (2000, "a <M> b"),
        (2001, "😀" * 300_000),
        *make_edge_case_rows(),
    ]


@given(st.lists(st.integers(1, 50), max_size=700))
def test_skip_list_offsets_match_prefix_sums(lengths):
    offsets = SkipList(np.array(lengths, np.int64)).offsets(np.arange(len(lengths) + 1))
    assert offsets.tolist() == np.cumsum([0, *lengths]).tolist()


def test_skip_list_levels_shrink_and_track_unit_and_code_point_widths():
    levels = SkipList(np.full(100_000, 3)).lanes
    assert 4 <= len(levels) <= 8 and len(levels[-1].units) <= skip_list.PROMOTION_FACTOR
    assert all((level.points[:-1] == 3 * level.units[:-1]).all() for level in levels)


@pytest.mark.parametrize("options", [(), (7, 100, 30)])
def test_fill_in_middle_matches_reference(spark, rows, options):
    actual = fill_in_middle(table(spark, rows), *options).collect()
    assert sort_null_safe(actual) == sort_null_safe(
        reference_fill_in_middle(id_, text or "", *options) for id_, text in rows
    )
    assert {row.form for row in actual} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("marks", [Sentinels(), Sentinels("[pre]", "[suf]", "語a")])
def test_restore_text_recovers_original_text(spark, rows, marks):
    transformed_df = fill_in_middle(table(spark, rows), percent=100, sentinels=marks)
    restored = transformed_df.select("doc_id", restore_text(marks)).collect()
    assert sort_null_safe(restored) == sort_null_safe(
        (doc_id, text or "") for doc_id, text in rows
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_table_and_null_or_empty_text(spark, texts):
    actual = fill_in_middle(table(spark, [*enumerate(texts)])).collect()
    assert sort_null_safe(actual) == [
        (n, 0, "plain", None, None, "") for n in range(len(texts))
    ]


@pytest.mark.parametrize("marks", ["a,a,b", ",a,b", "ab,bc,d", "$$,a,b"])
def test_rejects_ambiguous_sentinels(spark, marks):
    with pytest.raises(ValueError):
        fill_in_middle(table(spark, []), sentinels=Sentinels(*marks.split(",")))
