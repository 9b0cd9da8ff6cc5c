"""On-disk token id storage: one zstandard frame per document, using a shared trained dictionary.

A store is a directory of three Parquet tables, so it works on any file system that Spark can write
to and task retries leave no duplicate output.

- ``packs``: the frames in ascending ``doc_id`` order, about half a megabyte per ``payload``. Each
  pack has the dictionary hash and an offset index: ``doc_ids``, ``byte_offsets`` into the
  payload, and ``token_offsets`` from the start of its shard. A frame holds little-endian ids.
- ``shards``: the global token offset at which each ``doc_id`` range starts.
- ``manifest``: the dictionary, its hash and the byte width of a token id. It is written last.

The dictionary lets short documents compress well individually, so one can be read without
decompressing adjacent documents.
"""

import hashlib
import json
import math
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    left,
    lit,
    octet_length,
    pmod,
    raise_error,
    when,
    xxhash64,
)
from tokenizers import AddedToken, Tokenizer

from semgraph.llm import arrays
from semgraph.llm.corpus import map_chunks, share, select_texts
from semgraph.llm.word_cache import (
    LATIN_LETTERS,
    WordCache,
    read_tokenizer,
    supports_word_caching,
)
from semgraph.operators.keyed import with_running_aggregate
from semgraph.runtime import prepare_skew_join_side

SHARD_BYTES = 32 << 20
WORDS_PER_CALL = 256
# Minimum number of samples zstandard needs to train a dictionary.
MIN_SAMPLES = 7

_PACK_SCHEMA = """shard int, first_doc_id bigint, last_doc_id bigint, dictionary_sha256 string,
    doc_ids array<bigint>, byte_offsets array<int>, token_offsets array<bigint>, payload binary"""
# Small row groups and one page per pack improve data skipping and keep read buffers small.
_PACK_WRITE_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}
_MANIFEST_SCHEMA = (
    "dictionary binary, dictionary_sha256 string, tokenizer_sha256 string, id_bytes int"
)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    dictionary_bytes: int = 112 << 10,
    sample_bytes: int = 4 << 20,
    level: int = 3,
) -> "TokenStore":
    """Tokenise each full text, append ``end_id``, and write a store to a new directory.

    The dictionary is trained on about ``sample_bytes`` of text, sampled uniformly by hash, and is
    omitted if the corpus is too small. A null or empty text is stored as just ``end_id``. Null ids
    sort first, rows that share an id are ordered by text, and duplicate rows are all written. Empty
    input produces an empty store.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    serialiser = _TokenSerialiser(read_tokenizer(tokenizer_path), end_id)
    serialiser_bc = share(spark, serialiser)
    total_bytes = (
        texts.agg(F.sum(octet_length("text") + arrays.ROW_BYTES)).first()[0] or 1
    )
    dictionary = _train_dictionary(
        texts,
        serialiser_bc,
        sample_bytes / total_bytes,
        sample_bytes,
        dictionary_bytes,
        level,
    )
    digest = hashlib.sha256(dictionary).hexdigest()

    def build_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            level, _load_dictionary(dictionary), write_checksum=True
        )
        base_offset = 0
        for chunk in arrays.iter_chunks(batches):
            serialised = serialiser_bc.value.serialise(chunk["text"])
            frames = [*map(compressor.compress, serialised)]
            token_offsets = (
                arrays.lengths_to_offsets([*map(len, serialised)])
                // serialiser_bc.value.id_bytes
            )
            yield pa.record_batch(
                {
                    "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "first_doc_id": chunk["doc_id"][:1],
                    "last_doc_id": chunk["doc_id"][-1:],
                    "dictionary_sha256": [digest],
                    "doc_ids": arrays.as_lists(chunk["doc_id"], [0, len(chunk)]),
                    "byte_offsets": [
                        arrays.lengths_to_offsets([*map(len, frames)]).astype(np.int32)
                    ],
                    "token_offsets": [base_offset + token_offsets],
                    "payload": [b"".join(frames)],
                }
            )
            base_offset += token_offsets[-1]

    # Include a text prefix in the partition key so that even a hot doc_id spreads across shards.
    n_shards = math.ceil(total_bytes / SHARD_BYTES)
    partitioned = texts.repartitionByRange(n_shards, "doc_id", left("text", lit(64)))
    packs = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        build_packs, _PACK_SCHEMA
    )
    packs.write.options(**_PACK_WRITE_OPTIONS).parquet(
        f"{path}/packs", compression="none"
    )

    written_packs = spark.read.schema(_PACK_SCHEMA).parquet(f"{path}/packs")
    shard_totals = written_packs.groupBy("shard").agg(
        expr("max(array_max(token_offsets)) AS n_tokens")
    )
    shard_offsets = with_running_aggregate(
        shard_totals,
        "before",
        "sum",
        "n_tokens",
        keys=[],
        order=["shard"],
        slices=["shard >> 12"],
    )
    shard_offsets.fillna({"before": 0}).write.parquet(f"{path}/shards")
    manifest = (dictionary, digest, serialiser.sha256, serialiser.id_bytes)
    spark.range(0, 1, 1, 1).select(*map(lit, manifest)).toDF(
        "dictionary", "dictionary_sha256", "tokenizer_sha256", "id_bytes"
    ).write.parquet(f"{path}/manifest")
    return TokenStore.open(spark, path)


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store. Verifies the dictionary hash and each frame's checksum."""

    packs: DataFrame
    shards: DataFrame
    manifest: Row

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        manifest = (
            spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest").first()
        )
        if (
            hashlib.sha256(manifest.dictionary).hexdigest()
            != manifest.dictionary_sha256
        ):
            raise ValueError(f"the dictionary of {path} does not match its hash")
        shards = spark.read.schema("shard int, before bigint").parquet(f"{path}/shards")
        return cls(
            spark.read.schema(_PACK_SCHEMA).parquet(f"{path}/packs"), shards, manifest
        )

    def read(self, doc_ids: Sequence[int] | None = None) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

        If ``doc_ids`` is given, packs outside their range are skipped and only the requested
        documents are decompressed.
        """

        def build_ids_column(ids: list[np.ndarray]) -> list[pa.Array]:
            offsets = arrays.lengths_to_offsets([*map(len, ids)])
            return [arrays.as_lists(np.concatenate(ids).astype(np.int32), offsets)]

        return self.map_ids(build_ids_column, "ids array<int>", doc_ids)

    def map_ids(
        self,
        func: Callable[[list[np.ndarray]], Sequence],
        schema: str,
        doc_ids: Sequence[int] | None = None,
    ) -> DataFrame:
        """Like ``read``, but map ``func`` over batches of token ids to get ``schema``'s columns."""
        packs = self.packs
        dictionary = bytes(self.manifest.dictionary)
        dtype = f"<u{self.manifest.id_bytes}"
        if doc_ids:
            within_upper_bound = col("first_doc_id").isNull() | (
                col("first_doc_id") <= max(doc_ids)
            )
            packs = packs.where(
                within_upper_bound & (col("last_doc_id") >= min(doc_ids))
            )
        dictionary_matches = col("dictionary_sha256") == self.manifest.dictionary_sha256
        mismatch_error = raise_error("a pack was written with another dictionary")
        # Bind the payload to a lambda variable to avoid copying it from the row for every document.
        entries_sql = """transform(array(payload), bytes -> transform(doc_ids, (doc_id, i) -> struct(
            doc_id,
            before + token_offsets[i] AS start,
            token_offsets[i + 1] - token_offsets[i] AS n_tokens,
            substr(bytes, byte_offsets[i] + 1, byte_offsets[i + 1] - byte_offsets[i]) AS frame
        )))[0]"""
        frames = packs.join(prepare_skew_join_side(self.shards), "shard").select(
            inline(
                when(dictionary_matches, expr(entries_sql)).otherwise(mismatch_error)
            )
        )
        if doc_ids is not None:
            frames = frames.where(col("doc_id").isin([*doc_ids]))

        def decompress_and_apply(chunk: pa.Array) -> Sequence:
            decompressor = zstandard.ZstdDecompressor(_load_dictionary(dictionary))
            decompressed = map(decompressor.decompress, chunk.to_pylist())
            return func([np.frombuffer(ids, dtype) for ids in decompressed])

        return map_chunks(frames, decompress_and_apply, schema, source="frame")


class _TokenSerialiser:
    """Tokenises texts and serialises the ids to bytes. Each worker loads the tokenizer once."""

    def __init__(self, tokenizer_json: str, end_id: int):
        if not 0 <= end_id < 1 << 31:
            raise ValueError("end_id must be a non-negative 32-bit integer")
        self._json = tokenizer_json
        self._by_word = supports_word_caching(json.loads(tokenizer_json))
        self.sha256 = hashlib.sha256(tokenizer_json.encode()).hexdigest()
        max_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        self.id_bytes = 2 if max_id < 1 << 16 else 4
        self._end = end_id.to_bytes(self.id_bytes, "little")

    def serialise(self, texts: pa.Array) -> list[bytes]:
        encoder = self._encode_words if self._by_word else self._encode_texts
        serialised = arrays.as_binary(*self._cache.encode(texts, encoder))
        return [ids + self._end for ids in serialised.to_pylist()]

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(json.loads(self._json))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so the library's thread pool would only add overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self._by_word:
            tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        return tokenizer

    def _ids(self, text: str) -> np.ndarray:
        encoding = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ]
        return np.array(encoding.ids, np.uint32)

    def _encode_texts(self, texts: list[str]) -> list[bytes]:
        return [
            self._ids(text).astype(f"<u{self.id_bytes}").tobytes() for text in texts
        ]

    @cached_property
    def _ends_piece(self) -> np.ndarray:
        """Boolean mask, indexed by token id, of tokens with the end-of-word suffix (if any)."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        word_end_ids = [
            id_
            for token, id_ in vocabulary.items()
            if suffix and token.endswith(suffix)
        ]
        return np.isin(np.arange(max(vocabulary.values()) + 1), word_end_ids)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words, batching many into each tokenizer call.

        If the tokenizer has an end-of-word suffix, words of only Latin letters are self-delimiting.
        """
        has_end_suffix = bool(self._ends_piece.any())
        is_self_delimiting = [
            has_end_suffix and not word.strip(LATIN_LETTERS) for word in words
        ]
        encoded = {
            flag: self._joined(
                [
                    word
                    for word, word_flag in zip(words, is_self_delimiting)
                    if word_flag is flag
                ],
                flag,
            )
            for flag in (True, False)
        }
        return [next(encoded[flag]) for flag in is_self_delimiting]

    def _joined(self, words: list[str], self_delimiting: bool) -> Iterator[bytes]:
        """Yield each word's serialised ids, split on newline tokens unless ``self_delimiting``."""
        separator = " " if self_delimiting else "\n"
        newline_id = self._tokenizer.token_to_id("\n")
        for batch in batched(words, WORDS_PER_CALL):
            ids = self._ids(separator.join(batch) + separator)
            ends = np.cumsum(ids != newline_id)[
                self._ends_piece[ids] if self_delimiting else ids == newline_id
            ]
            data = ids[ids != newline_id].astype(f"<u{self.id_bytes}")
            yield from arrays.as_binary(
                data, np.append(0, ends) * self.id_bytes
            ).to_pylist()


def _train_dictionary(
    texts: DataFrame,
    serialiser_bc: Broadcast,
    fraction: float,
    sample_bytes: int,
    size: int,
    level: int,
) -> bytes:
    """Train a zstandard dictionary on the serialised token ids of a sample of texts.

    Long texts compress well without a dictionary and are excluded from the sample.
    """
    uniform_hash = pmod(xxhash64("text"), lit(1 << 40)) / (1 << 40)
    sample = texts.where(
        (octet_length("text") <= sample_bytes // 64) & (uniform_hash < fraction)
    )
    serialised = map_chunks(
        sample.select("text").distinct(),
        lambda chunk: [serialiser_bc.value.serialise(chunk)],
        "ids binary",
    )
    samples = sorted(serialised.toArrow()["ids"].to_pylist())
    if len(samples) < MIN_SAMPLES:
        return b""
    return zstandard.train_dictionary(size, samples, k=256, d=6, level=level).as_bytes()


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None
