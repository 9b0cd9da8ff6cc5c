"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022) and its exact inverse.

A text is split at two *unit* boundaries and its middle is moved to the end, so that a left-to-right
model learns infilling. A unit is a word with its leading whitespace, or the text's trailing
whitespace. All random choices derive from a hash of the document id, so they are deterministic
across runs and retries and need no shuffle. A skip list maps unit indices to character offsets.
"""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    conv,
    expr,
    left,
    lit,
    make_valid_utf8,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from semgraph.llm import arrays
from semgraph.llm.corpus import select_texts
from semgraph.llm.skip_list import SkipList
from semgraph.llm.words import WHITE_SPACE

_IS_WORD_BYTE = bytes(byte not in WHITE_SPACE for byte in range(256))
_SPLIT_SCHEMA = (
    "doc_id bigint, text string, n bigint, prefix_chars bigint, middle_chars bigint"
)


class Sentinels(NamedTuple):
    """Sentinel tokens that precede the three segments of a transformed text."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def check(self) -> None:
        """Reject sentinels that contain one another or could form across a segment boundary."""
        has_nested = sum(token in other for token, other in product(self, self)) > len(
            self
        )
        tails = (token[start:] for token in self for start in range(1, len(token)))
        if has_nested or any(
            other.startswith(tail) for tail, other in product(tails, self)
        ):
            raise ValueError(
                "no sentinel may contain another, or begin with the end of one"
            )


def fill_in_middle(
    docs: DataFrame,
    seed: int = 42,
    percent: int = 50,
    suffix_first_percent: int = 80,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Apply the FIM transformation to ``percent`` percent of the documents.

    Returns ``doc_id``, ``n`` (unit count), ``form``, ``prefix_chars``, ``middle_chars`` and ``text``
    for each row. Of the transformed documents, ``suffix_first_percent`` percent use the 'spm' form
    (suffix, prefix, middle) and the others 'psm'; any segment may be empty. The rest stay 'plain',
    with null lengths, as do null and empty texts and texts that contain a sentinel.

    Texts are split as a whole, regardless of length. Rows with the same id get the same random
    values, so duplicate rows produce identical output. A null id is hashed as the empty string.
    Other columns are ignored.
    """
    if not (0 <= percent <= 100 and 0 <= suffix_first_percent <= 100):
        raise ValueError("percentages must lie between 0 and 100")
    sentinels.check()
    with_draws = select_texts(docs).select(
        "doc_id",
        make_valid_utf8("text").alias("text"),
        array(_seeded_random(seed, 0), _seeded_random(seed, 1)).alias("draws"),
    )
    text = col("text")
    is_plain = (text == "") | (_seeded_random(seed, 2) % 100 >= percent)
    for sentinel in sentinels:
        is_plain |= text.contains(sentinel)
    form = when(is_plain, "plain").when(
        _seeded_random(seed, 3) % 100 < suffix_first_percent, "spm"
    )
    splits = with_draws.mapInArrow(_cut, _SPLIT_SCHEMA).withColumn(
        "form", form.otherwise("psm")
    )

    start = col("prefix_chars").cast("int")
    length = col("middle_chars").cast("int")
    segments = (
        left(text, start),
        substr(text, start + length + 1),
        text.substr(start + 1, length),
    )
    prefix, suffix, middle = (
        concat(lit(token), segment) for token, segment in zip(sentinels, segments)
    )
    fim_text = _by_form(concat(prefix, suffix, middle), concat(suffix, prefix, middle))
    length_exprs = (
        f"IF(form = 'plain', NULL, {name}) {name}" for name in splits.columns[3:5]
    )
    return splits.select(
        "doc_id", "n", "form", *map(expr, length_exprs), fim_text.alias("text")
    )


def restore_text(sentinels: Sentinels = Sentinels()) -> Column:
    """Reconstruct the original text from the ``text`` and ``form`` output of ``fill_in_middle``."""

    def extract_between(start_token: str, end_token: str) -> Column:
        return substring_index(substring_index("text", end_token, 1), start_token, -1)

    prefix, suffix, middle = sentinels
    middle_text = substring_index("text", middle, -1)
    return _by_form(
        psm=concat(
            extract_between(prefix, suffix),
            middle_text,
            extract_between(suffix, middle),
        ),
        spm=concat(
            extract_between(prefix, middle),
            middle_text,
            extract_between(suffix, prefix),
        ),
    )


def _by_form(psm: Column, spm: Column) -> Column:
    form = col("form")
    return when(form == "psm", psm).when(form == "spm", spm).otherwise(col("text"))


def _seeded_random(seed: int, index: int) -> Column:
    """Return the 32-bit integer at ``index`` in the SHA-256 digest of the seed and ``doc_id``."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    return conv(substring(digest, 8 * index + 1, 8), 16, 10).cast("bigint")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each text's unit count and its prefix and middle lengths.

    Each chunk uses a single skip list, in which each text is a range of unit indices.
    """
    for chunk in arrays.iter_chunks(batches):
        unit_lengths, text_offsets = _split_units(chunk["text"])
        unit_counts = np.diff(text_offsets)
        draws = arrays.from_lists(chunk["draws"])[0].reshape(-1, 2)
        split_idx = text_offsets[:-1, None] + np.sort(
            np.pad(draws % (unit_counts[:, None] + 1), ((0, 0), (1, 0)))
        )
        prefix_chars, middle_chars = np.diff(
            SkipList(unit_lengths).offsets(split_idx.ravel()).reshape(-1, 3)
        ).T
        split_columns = {
            "n": unit_counts,
            "prefix_chars": prefix_chars,
            "middle_chars": middle_chars,
        }
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "text": chunk["text"], **split_columns}
        )


def _split_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit's length in code points and the index of each text's first unit."""
    data, offsets = arrays.from_binary(texts)
    in_word = np.frombuffer(data.tobytes().translate(_IS_WORD_BYTE), bool)
    is_unit_start = np.zeros(len(data) + 1, bool)
    is_unit_start[1 : len(data)] = in_word[:-1] & ~in_word[1:]
    is_unit_start[offsets] = True
    starts = np.flatnonzero(is_unit_start[:-1])
    lengths = np.add.reduceat(data & 0xC0 != 0x80, starts, dtype=np.int64)
    return lengths, np.searchsorted(starts, offsets)
