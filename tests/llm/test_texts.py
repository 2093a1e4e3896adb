import unicodedata
from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from thermolake.llm.texts import TextBuffer, iter_chunk_slices, sanitize_utf8

hypothesis_settings = settings(max_examples=200, deadline=None, database=None)


@hypothesis_settings
@given(st.lists(st.text() | st.text("ab é。\n"), max_size=6))
def test_splits_words_into_runs_of_letters_marks_and_digits(texts):
    def split_words(text):
        groups = groupby(text, lambda char: unicodedata.category(char)[0] in "LMN")
        return ["".join(chars) for is_word, chars in groups if is_word]

    words = TextBuffer.of(pa.array(["skipped", *texts], pa.string())[1:]).words()
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.strings().to_pylist() == [
        word for text in texts for word in split_words(text)
    ]


@hypothesis_settings
@given(st.lists(st.text("ab", min_size=1, max_size=30), max_size=30))
def test_word_hashes_are_consistent_and_do_not_collide(words):
    hashes = TextBuffer.of(pa.array([" ".join(words)])).words().hashes().tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_chunks_respect_size_limit_except_for_single_oversized_text():
    chunks = iter_chunk_slices(pa.array([3, None, 4, 50, 2, 2]), limit=10)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [(0, 3), (3, 4), (4, 6)]


def test_replaces_invalid_utf8_bytes():
    # The first value is deliberately truncated to make it invalid UTF-8.
    malformed_texts = pa.array([b"caf\xc3", None, b"fine"]).view(pa.string())
    assert sanitize_utf8(malformed_texts).to_pylist() == ["caf\ufffd", "", "fine"]
    assert np.array_equal(
        TextBuffer.of(sanitize_utf8(malformed_texts)).words().counts, [1, 0, 1]
    )
