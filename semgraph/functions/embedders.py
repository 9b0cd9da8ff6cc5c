"""The embedder interface, a client for embedding services and a feature-hashing default."""

import json
import zlib
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import expr

from semgraph.functions.bindings import let
from semgraph.functions.matrices import normalize_rows
from semgraph.functions.replies import parse_response
from semgraph.model import DIMENSION

# A callable that runs on the executors and maps a batch of texts to one vector each, or None for a
# rejected text. Can also be an expression over the ``text`` column, which is evaluated in the JVM.
Embedder = Callable[[list[str]], Sequence[Sequence[float] | None]] | Column

# Unicode whitespace characters used to split text into words.
_WHITESPACE_CHARS = (
    r"\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
)


def service_embedder(
    url: str, dim: int = DIMENSION, timeout: float = 60, max_connections: int = 8
) -> Embedder:
    """Create an embedder that POSTs each text as ``{"inputs": text}`` using concurrent requests.

    An HTTP error or invalid response rejects only that text, which is retried on the next run. An
    unreachable service fails the task, which Spark retries.
    """

    def embed_one(text: str) -> np.ndarray | None:
        payload = json.dumps({"inputs": text}).encode()
        request = Request(url, payload, {"Content-Type": "application/json"})
        try:
            with urlopen(request, timeout=timeout) as response:
                status = response.status
                response_body = response.read().decode(errors="replace")
        except HTTPError:
            return None
        outcome, _, vector = parse_response(status, response_body, dim)
        return vector if outcome == "ok" else None

    def embed(texts: list[str]) -> list[np.ndarray | None]:
        with ThreadPoolExecutor(max_connections) as pool:
            return [*pool.map(embed_one, texts)]

    return embed


def hashed_embedding(text_col: str = "text", dim: int = DIMENSION) -> Column:
    """Embed text by signed feature hashing of its words, word bigrams and the full string.

    Each feature's dimension and sign are encoded as an odd number. The codes are sorted together
    with even separators and counted from the gaps between them, avoiding O(words * dim) cost.
    """
    feature_code = f"int(4 * (hash % {dim}) + 2 * (hash DIV {dim} % 2) + 1)"
    signed_count = "2D * marks[n] - marks[n - 1] - marks[n + 1]"
    unit_vector = let(
        "transform(counts, count -> float(count / greatest(length, 1)))",
        words=f"transform(split({text_col}, r'[{_WHITESPACE_CHARS}]+'), word -> crc32(word))",
        pairs="transform(slice(words, 2, size(words)), (word, n) -> words[n] * 1000003 + word)",
        codes=f"transform(concat(words, pairs, array(crc32({text_col}))), hash -> {feature_code})",
        merged=f"sort_array(concat(codes, sequence(0, {4 * dim}, 2)))",
        marks="array_remove(transform(merged, (code, n) -> IF(code % 2 = 0, n, -1)), -1)",
        counts=f"transform(sequence(1, {2 * dim}, 2), n -> {signed_count})",
        length="sqrt(aggregate(counts, 0D, (sum, count) -> sum + count * count))",
    )
    return expr(f"IF({text_col} IS NULL, NULL, {unit_vector})")


def hashing_embedder(dim: int = DIMENSION) -> Embedder:
    """Create an embedder matching ``hashed_embedding`` without Spark, e.g. for a single query."""

    def embed(texts: list[str]) -> np.ndarray:
        word_lists = pc.utf8_split_whitespace(pa.array(texts, pa.large_string()))
        words = word_lists.flatten().dictionary_encode()
        vocabulary = words.dictionary.cast(pa.large_binary()).to_pylist()
        hashes = np.fromiter(map(zlib.crc32, vocabulary), np.int64)[
            words.indices.to_numpy()
        ]
        text_idx = pc.list_parent_indices(word_lists).to_numpy()
        same_text = text_idx[1:] == text_idx[:-1]
        bigrams = (hashes[:-1] * 1_000_003 + hashes[1:])[same_text]
        features = np.concatenate(
            [hashes, bigrams, [zlib.crc32(text.encode()) for text in texts]]
        )
        text_idx = np.concatenate(
            [text_idx, text_idx[1:][same_text], np.arange(len(texts))]
        )
        signs = 1 - 2 * (features // dim % 2)
        counts = np.bincount(text_idx * dim + features % dim, signs, len(texts) * dim)
        return normalize_rows(counts.reshape(len(texts), dim)).astype(np.float32)

    return embed
