import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from semgraph.llm import arrays
from semgraph.llm.words import Words, ngram_hashes


@given(st.lists(st.text("ab é\n\x00", max_size=60), min_size=2, max_size=6))
@settings(max_examples=200, deadline=None, database=None, derandomize=True)
def test_words_and_ngram_hashes_match_regex_tokenization(texts):
    words = Words.split(pa.array(texts)[1:])
    expected = [re.findall(r"[^ \n]+", text) for text in texts[1:]]
    flat_words = [word.encode() for text_words in expected for word in text_words]
    assert words.counts.tolist() == [*map(len, expected)]
    assert words.take(np.arange(len(words))).to_pylist() == flat_words
    for width in (1, 3):
        ngrams = [
            tuple(flat_words[start : start + width])
            for start in words.gram_starts(width)
        ]
        hashes = ngram_hashes(words.hashes(), width)[words.gram_starts(width)].tolist()
        assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_iter_chunks_bounds_size_and_preserves_rows():
    batch = pa.record_batch(
        {"text": ["x" * size for size in (0, 5000, 1, 1, 300, 0, 900, 900)]}
    )
    chunks = [
        chunk["text"].to_pylist()
        for chunk in arrays.iter_chunks([batch, batch[:0]], size=1000)
    ]
    assert sum(chunks, []) == batch["text"].to_pylist()
    assert len(chunks) > 2 and all(
        sum(map(len, chunk[:-1])) <= 1000 for chunk in chunks
    )


def test_spans_do_not_cross_text_boundaries():
    mask = np.array([1, 1, 0, 1, 1, 1], bool)
    spans = arrays.mask_to_spans(mask, np.array([0, 4, 4, 6])).to_pylist()
    assert [[tuple(span.values()) for span in text_spans] for text_spans in spans] == [
        [(0, 2), (3, 4)],
        [],
        [(0, 2)],
    ]
