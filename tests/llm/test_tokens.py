"""Test the BPE codec and the token store against the ``tokenizers`` library."""

import json
import random
from itertools import accumulate, product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import length
from tokenizers import Tokenizer, models

from semgraph.llm import bpe, token_store, word_cache
from semgraph.llm.token_store import TokenStore, write_tokens
from semgraph.llm.word_cache import read_tokenizer
from tests.llm.rows import sort_null_safe, make_edge_case_rows, table

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *"aAbzZ09 \n\t.,!?'<|>/",
    *[
        "'s",
        "'LL",
        "ing",
        "the",
        "aaaaaaa",
        "!!!!",
        "</w>",
        "<|endoftext|>",
        "<|STARTOFTEXT|>",
    ],
    *[
        "é",
        "É",
        "e\u0301",
        "J\u030c",
        "\u0301",
        "ß",
        "µ",
        "½",
        "ª",
        "İ",
        "ΟΔΟΣ",
        "語",
        "😀",
    ],
    *["\u212a", "\u0338", "×", "ÿ", "Ÿ"],
    *[
        "\x00",
        "\x1c",
        "\x7f",
        "\x85",
        "\xa0",
        "\xad",
        "\u2003",
        "\u200b",
        "\ufeff",
        "\U00010d50",
    ],
]


def load_reference_tokenizer(name):
    return Tokenizer.from_str(read_tokenizer(name))


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def texts(sample):
    rng = random.Random(9)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(3000)
    ]
    latin_texts = [
        f"a{chr(code_point)}b {chr(code_point)}. 1{chr(code_point)}"
        for code_point in range(0x250)
    ]
    sample_texts = pq.read_table(f"{sample}/documents.parquet")["text"][
        :150
    ].to_pylist()
    return [
        *random_texts,
        *latin_texts,
        *sample_texts,
        "a" * 50_001,
        "ab" * 9000 + "=" * 9001,
    ]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_codec_matches_reference_tokenizer(texts, monkeypatch, name):
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 500_000)
    monkeypatch.setattr(word_cache, "SLOT_BITS", 10)
    monkeypatch.setattr(bpe, "CACHED_PIECES", 2000)
    monkeypatch.setattr(bpe, "CACHED_PAIRS", 2000)
    codec = bpe.BpeCodec(read_tokenizer(name))
    tokenizer = load_reference_tokenizer(name)
    without_special_tokens = [text for text in texts if "<|" not in text]
    for batch in (without_special_tokens, *(texts[start::5] for start in range(5))):
        ids, expected = codec.encode(pa.array(batch)), [
            encode_token_ids(tokenizer, text) for text in batch
        ]
        assert ids.to_pylist() == expected
        decoded = [
            tokenizer.decode(token_ids, skip_special_tokens=False)
            for token_ids in expected
        ]
        assert codec.decode(ids).to_pylist() == decoded


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_encoder_matches_rank_based_bpe_on_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        pair = tuple(
            rng.choices(tokens, [1 / len(token) ** 2 for token in tokens], k=2)
        )
        if "".join(pair) not in tokens:
            tokens.append("".join(pair))
            merges.append(pair)
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    encoder = bpe.BacktrackingEncoder({"vocab": vocabulary, "merges": merges})
    reference_model = models.BPE(vocabulary, merges)
    for piece in map("".join, product("ab", repeat=9)):
        assert encoder.encode(piece) == [
            token.id for token in reference_model.tokenize(piece)
        ]


def test_encodes_and_decodes_dataframes(spark):
    rows = make_edge_case_rows()
    tokenizer = load_reference_tokenizer(WORDS)
    encoded = [(doc_id, encode_token_ids(tokenizer, text)) for doc_id, text in rows]
    expected = [
        (*row, tokenizer.decode(row[1], skip_special_tokens=False)) for row in encoded
    ]
    assert sort_null_safe(
        bpe.round_trip(table(spark, rows), WORDS).collect()
    ) == sort_null_safe(expected)
    restored = bpe.decode(bpe.encode(table(spark, rows), BYTES), BYTES).collect()
    assert sort_null_safe(restored) == sort_null_safe(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert bpe.round_trip(table(spark, []), WORDS).collect() == []


def test_decode_skips_null_and_out_of_range_token_ids(spark):
    rows = [(1, None), (2, [0, None, -5, 10**6, 1])]
    encoded_df = table(spark, rows, "doc_id bigint, ids array<int>")
    assert sorted(bpe.decode(encoded_df, WORDS).collect()) == [(1, ""), (2, '! "')]


def test_rejects_unsupported_tokenizer():
    spec = json.loads(read_tokenizer(WORDS)) | {"pre_tokenizer": {"type": "Whitespace"}}
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BpeCodec(json.dumps(spec))


@pytest.mark.parametrize("name, end_id", [(WORDS, 1), (BYTES, 70_000)])
def test_token_store_round_trip(spark, texts, tmp_path, monkeypatch, name, end_id):
    monkeypatch.setattr(token_store, "SHARD_BYTES", 300_000)
    rows = [*enumerate(texts), *make_edge_case_rows()][::-1]
    tokenizer = load_reference_tokenizer(name)
    write_tokens(table(spark, rows), str(tmp_path), name, end_id)
    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    encoded = [[*encode_token_ids(tokenizer, text), end_id] for _, text in rows]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, encoded)
    ]
    store = TokenStore.open(spark, str(tmp_path))
    assert store.shards.count() > 1 and store.manifest.dictionary
    assert sort_null_safe(store.read().collect()) == sort_null_safe(expected)
    expected_subset = [row for row in expected if row[0] in (-9000, 7, 9004)]
    assert sort_null_safe(
        store.read([-9000, 7, 9004, 10**9]).collect()
    ) == sort_null_safe(expected_subset)


def test_dictionary_improves_short_document_compression_and_is_validated(
    spark, sample, tmp_path
):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet").where(
        "length(text) < 1500"
    )
    dict_store = write_tokens(docs_df, str(tmp_path / "trained"), WORDS, 1)
    no_dict_store = write_tokens(
        docs_df, str(tmp_path / "plain"), WORDS, 1, sample_bytes=0
    )
    sizes = [
        s.packs.agg(F.sum(length("payload"))).first()[0]
        for s in (dict_store, no_dict_store)
    ]
    assert sizes[0] < 0.9 * sizes[1] and no_dict_store.read().count() == docs_df.count()
    with pytest.raises(SparkRuntimeException, match="another dictionary"):
        TokenStore(
            dict_store.packs, dict_store.shards, no_dict_store.manifest
        ).read().collect()


def test_empty_input_writes_empty_store(spark, tmp_path):
    assert (
        write_tokens(table(spark, []), str(tmp_path), WORDS, 1).read().collect() == []
    )
