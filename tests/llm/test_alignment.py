import hashlib
import json
import os
import random
import re
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from semgraph.llm import alignment, jobs, word_cache
from semgraph.llm.aligner import TokenAligner
from semgraph.llm.alignment import LinkCounts, align_tokens
from semgraph.llm.perfect_hash import PerfectHash
from tests.llm.rows import sort_null_safe, make_edge_case_rows, generate_words, table
from tests.tables import read_table_rows

TOKENIZER_FILES = jobs.BYTE_LEVEL_TOKENIZER, jobs.PIECE_TOKENIZER
TEXT_FRAGMENTS = [
    *"aZ7é語😀'.;)_ \n\t\r\x0b\x0c\x00\x1c\x85  　᠎ﬁ́�",
    *[
        "the",
        "ing",
        "'s",
        "'ll",
        "  ",
        "    ",
        "\r\n",
        "\n\n",
        "<s>",
        "<|endoftext|>",
        "<0x41>",
    ],
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILES[0]))
    tokenizer_a.encode_special_tokens = True
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    printable_bytes = [ord(char) for char in alphabet if ord(char) < 256]
    char_to_byte = dict(
        zip(alphabet, printable_bytes + sorted({*range(256)} - {*printable_bytes}))
    )
    return (
        tokenizer_a,
        char_to_byte,
        SentencePieceProcessor(model_file=get_tokenizer_path(TOKENIZER_FILES[1])),
    )


@cache
def shared_aligner():
    return TokenAligner(*TOKENIZER_FILES)


@cache
def groups_of(text):
    """Tokenize the full text and return the (A token IDs, B token IDs) of each aligned group."""
    tokenizer_a, char_to_byte, tokenizer_b = libraries()
    a_ids = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
    b_ids = tokenizer_b.encode(text or "")
    a_bytes = [
        bytes(char_to_byte[char] for char in tokenizer_a.id_to_token(id_))
        for id_ in a_ids
    ]
    b_bytes = [
        (
            bytes([int(p[1:-1], 16)])
            if re.fullmatch("<0x..>", p)
            else p.replace("▁", " ").encode()
        )
        for p in map(tokenizer_b.id_to_piece, b_ids)
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    a_id_by_end = dict(zip(accumulate(map(len, a_bytes)), a_ids))
    b_id_by_end = dict(zip(accumulate(map(len, b_bytes)), b_ids))
    groups = [([], [])]
    for end in sorted(a_id_by_end | b_id_by_end):
        for token_ids, id_by_end in zip(groups[-1], (a_id_by_end, b_id_by_end)):
            token_ids += [id_by_end[end]] if end in id_by_end else []
        groups += [([], [])] if end in a_id_by_end and end in b_id_by_end else []
    return groups[:-1]


def format_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def count_links(rows):
    return Counter((a[-1], b[-1]) for _, text in rows for a, b in groups_of(text))


def reference_alignment(rows, counts):
    max_count_by_b_id = {b: count for (_, b), count in reversed(counts.most_common())}
    for doc_id, text in rows:
        groups = groups_of(text)
        links = [(a[-1], b[-1]) for a, b in groups]
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        num_best = sum(counts[link] == max_count_by_b_id.get(link[1]) for link in links)
        total = sum(counts[link] for link in links)
        yield doc_id, *token_counts, len(groups), len(
            links
        ), num_best, total, format_groups(groups)


@given(st.sets(st.integers(-(2**63), 2**63 - 1)), st.integers(0, 5000))
def test_perfect_hash_is_minimal_and_detects_unknown_keys(
    random_keys, num_sequential_keys
):
    keys = np.array([*(random_keys | {*range(num_sequential_keys)})], np.int64)
    perfect_hash = PerfectHash(keys)
    assert sorted(perfect_hash.slots(keys)) == [*range(len(keys))]
    assert (perfect_hash.keys[perfect_hash.slots(keys)] == keys).all()
    assert (perfect_hash.slots(np.setdiff1d(np.arange(9000), keys)) == len(keys)).all()


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
    )
)
def test_segmented_tokenization_matches_full_text_tokenization(texts):
    aligner = shared_aligner()
    actual = aligner.spell(*aligner.align(pa.array(texts))).to_pylist()
    assert actual == [format_groups(groups_of(text)) for text in texts]


def test_full_cache_and_unrecognized_tokenizer_preserve_tokens(monkeypatch, tmp_path):
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 0)
    with open(get_tokenizer_path(TOKENIZER_FILES[0]), encoding="utf-8") as file:
        lowercase_config = json.load(file) | {"normalizer": {"type": "Lowercase"}}
    (tmp_path / "a.json").write_text(json.dumps(lowercase_config))
    texts = ["", " all  lower, 語.\n", "Not all lower"]
    expected = [format_groups(groups_of(text)) for text in texts]
    standard = TokenAligner(*TOKENIZER_FILES)
    custom = TokenAligner(f"{tmp_path}/a.json", TOKENIZER_FILES[1])
    for aligner, expected_last in [
        (standard, expected[2]),
        (standard, expected[2]),
        (custom, ""),
    ]:
        assert aligner.spell(*aligner.align(pa.array(texts))).to_pylist() == [
            *expected[:2],
            expected_last,
        ]


def test_link_counts_and_groups_match_reference(spark, monkeypatch):
    monkeypatch.setattr(alignment, "FAN_IN", 2)
    monkeypatch.setattr(alignment, "PENDING_TALLIES", 2)
    rng = random.Random(6)
    rows = [
        (n, " ".join(generate_words(rng, 30) + rng.choices(TEXT_FRAGMENTS, k=9)))
        for n in range(200)
    ]
    rows += [
        (300, "a lower block ▁ is lost"),
        (301, "ab " * 200_000),
        *make_edge_case_rows(),
    ]
    expected_counts = count_links(rows)
    link_counts = LinkCounts.of(table(spark, rows).repartition(7), *TOKENIZER_FILES)
    assert {
        (row.a_id, row.b_id): row[2] for row in link_counts.table().collect()
    } == expected_counts
    assert sort_null_safe(
        link_counts.align(table(spark, rows)).collect()
    ) == sort_null_safe(reference_alignment(rows, expected_counts))
    unseen_rows = [(1, "Pairs that the corpus never linked, ab ab")]
    assert sort_null_safe(link_counts.align(table(spark, unseen_rows)).collect()) == [
        *reference_alignment(unseen_rows, expected_counts)
    ]


def test_saved_batch_counts_sum_to_full_corpus_counts(spark, tmp_path):
    rng = random.Random(8)
    rows = [(n, " ".join(generate_words(rng, 30, vocabulary=80))) for n in range(60)]
    for batch in (rows[:25], rows[25:], []):
        link_counts = LinkCounts.of(table(spark, batch), *TOKENIZER_FILES)
        link_counts.table().write.mode("append").parquet(f"{tmp_path}/counts")
    saved_df = spark.read.parquet(f"{tmp_path}/counts")
    with_nulls_df = saved_df.union(
        saved_df.selectExpr("NULL", "b_id", "count", "is_best")
    )
    actual_df = LinkCounts.from_table(with_nulls_df, *TOKENIZER_FILES).align(
        table(spark, rows)
    )
    assert sort_null_safe(actual_df.collect()) == sort_null_safe(
        reference_alignment(rows, count_links(rows))
    )


@pytest.mark.parametrize("texts", [[], [None, "", "▁"]])
def test_alignment_handles_tables_without_tokens(spark, texts):
    actual = align_tokens(table(spark, [*enumerate(texts)]), *TOKENIZER_FILES).collect()
    assert sort_null_safe(actual) == [
        (n, 0, 0, 0, 0, 0, 0, "") for n in range(len(texts))
    ]


def test_alignment_job_matches_reference_on_sample_data(spark, sample):
    rows = [(doc.doc_id, doc.text) for doc in read_table_rows(sample, "documents")]
    expected = (
        (*fields, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *fields, groups in reference_alignment(rows, count_links(rows))
    )
    assert sort_null_safe(
        jobs.token_alignment(spark, sample).collect()
    ) == sort_null_safe(expected)
