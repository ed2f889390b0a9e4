"""Vectorized word splitting for batches of text."""

import unicodedata
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Unicode has no letters or digits at or above this code point.
CODE_POINT_LIMIT = 0x34000

# Kana and ideographs are written without spaces, so each counts as a term.
CJK_CODE_POINTS = range(0x3040, 0xA000)

HASH_BASE = 0x9E3779B97F4A7C15


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` on ASCII whitespace and return the flattened words and the row index of each."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_word),
        pc.list_parent_indices(word_lists).filter(is_word).to_numpy(),
    )


def join_to_bytes(strings: pa.Array, separator: str = "") -> bytes:
    """Join ``strings`` with ``separator`` and return the result as UTF-8 bytes."""
    list_array = pa.LargeListArray.from_arrays([0, len(strings)], strings)
    return (
        pc.binary_join(list_array, pa.scalar(separator, strings.type))[0]
        .as_buffer()
        .to_pybytes()
    )


@cache
def _case_fold_table() -> np.ndarray:
    """Build a code point lookup table that maps letters, marks and numbers to lowercase and everything else to 0."""
    characters = map(chr, range(CODE_POINT_LIMIT))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
            for c in characters
        ],
        np.uint32,
    )


class Terms:
    """The alphanumeric terms in a batch of texts, ignoring case and punctuation.

    ``codes`` holds the concatenated texts, with 0 for separators, and ``origins`` their start offsets. Term ``i`` is
    ``codes[starts[i]:ends[i]]``, and text ``t`` contains terms ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array):
        strings = [
            text.decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        code_points = np.frombuffer(
            "\n".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
        )
        self.codes = _case_fold_table().take(code_points, mode="clip")
        in_term = self.codes != 0
        in_non_cjk_term = in_term & (
            self.codes - np.uint32(CJK_CODE_POINTS.start) >= len(CJK_CODE_POINTS)
        )
        is_boundary = ~(in_non_cjk_term[1:] & in_non_cjk_term[:-1])
        self.starts = np.flatnonzero(in_term[1:] & is_boundary) + 1
        self.ends = np.flatnonzero(in_term[:-1] & is_boundary) + 1
        self.origins = np.cumsum([1, *(len(string) + 1 for string in strings)])
        self.bounds = np.searchsorted(self.starts, self.origins)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that each term belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit polynomial hash of each term, computed as the difference of two prefix sums."""
        size = len(self.codes)
        powers = np.cumprod(np.broadcast_to(np.uint64(HASH_BASE), size))
        prefix_sums = np.cumsum(powers * self.codes)
        inverse_powers = powers[size - self.starts] * np.uint64(
            pow(HASH_BASE, -size, 2**64)
        )
        hashes = (
            prefix_sums[self.ends - 1] - prefix_sums[self.starts - 1]
        ) * inverse_powers
        return (hashes ^ hashes >> np.uint64(31)) * np.uint64(HASH_BASE)
