"""Test vectorized word splitting and hashing against a regex reference implementation."""

import itertools

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_on_whitespace
from wordtide.llm import arrays

TEXTS = st.lists(
    st.none() | st.text("aAbÉé\x00\x1c\x85\xa0 \t\n\x0b\x0c\r😀", max_size=60),
    min_size=1,
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None)
def test_split_matches_regex_and_only_equal_words_share_a_hash(texts):
    words = arrays.split_words(
        pa.array(["skipped", *texts], pa.string())[1:], lower=True
    )
    actual = [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ]
    expected = [
        [word.encode().lower() for word in split_on_whitespace(text)] for text in texts
    ]
    assert [
        actual[start:end] for start, end in itertools.pairwise(words.offsets)
    ] == expected
    hashes = arrays.word_hashes(words).tolist()
    assert len(set(hashes)) == len(set(actual)) == len(set(zip(hashes, actual)))


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["x" * i + "y" + "x" * (99 - i) for i in range(100)]
    assert len(set(arrays.word_hashes(arrays.split_words(pa.array(variants))))) == 100
