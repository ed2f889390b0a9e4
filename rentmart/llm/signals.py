"""Text statistics (counts and ratios) used as quality signals."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import greatest, lit

from rentmart.llm.tasks import apply_text_udf
from rentmart.llm.words import join_to_bytes, split_words

CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_sentence_marks": ".!?",
}
COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *CHARACTER_CLASSES,
)

RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "sentence_marks_per_word": ("n_sentence_marks", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}

REPEAT_WINDOW = 5


def text_counts(spark: SparkSession) -> Column:
    """Return a struct of the exact :data:`COUNT_FIELDS` for the ``text`` column; all are 0 for null or empty text.

    Words are delimited by ASCII whitespace, and ``word_chars`` is their total length in code points. ``n_lines`` counts
    non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the
    words covered by any five-word window that occurs more than once in the text.
    """
    return apply_text_udf(
        spark, _compute_text_counts, ", ".join(f"{name} long" for name in COUNT_FIELDS)
    )


def text_ratios(counts: Column) -> dict[str, Column]:
    """Compute the :data:`RATIOS` from a struct of counts. A ratio is 0 when its denominator is 0."""
    return {
        name: counts[numer] / greatest(counts[denom], lit(1))
        for name, (numer, denom) in RATIOS.items()
    }


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    def count_per_row(row_indices: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, minlength=len(texts))

    words, word_rows = split_words(texts)
    word_ids = _factorize_within_text(words, word_rows)
    all_lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(all_lines.flatten(), r"[^\x20\x09-\x0D]")
    line_rows = pc.list_parent_indices(all_lines).filter(has_word).to_numpy()
    line_ids = _factorize_within_text(all_lines.flatten().filter(has_word), line_rows)
    counts = {
        "n_words": count_per_row(word_rows),
        "n_distinct_words": count_per_row(word_rows[_is_first_occurrence(word_ids)]),
        "n_repeat_words": count_per_row(word_rows[_in_repeated_window(word_ids)]),
        "n_lines": count_per_row(line_rows),
        "n_dup_lines": count_per_row(line_rows[~_is_first_occurrence(line_ids)]),
        **_count_characters(texts),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_FIELDS], COUNT_FIELDS
    )


def _count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    bin_indices = np.repeat(
        np.arange(len(texts)) * 256, pc.binary_length(texts).to_numpy()
    )
    bin_indices += np.frombuffer(join_to_bytes(texts), np.uint8)
    byte_counts = np.bincount(bin_indices, minlength=len(texts) * 256).reshape(-1, 256)
    counts = {
        name: byte_counts[:, list(chars.encode())].sum(axis=1)
        for name, chars in CHARACTER_CLASSES.items()
    }
    spaces_and_continuations = [*string.whitespace.encode(), *range(0x80, 0xC0)]
    return counts | {
        "word_chars": np.delete(byte_counts, spaces_and_continuations, axis=1).sum(
            axis=1
        )
    }


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign an integer ID to each distinct pair, in order of first appearance."""
    return pd.factorize(left * (int(right.max(initial=0)) + 1) + right)[0]


def _factorize_within_text(strings: pa.Array, row_indices: np.ndarray) -> np.ndarray:
    """Assign an integer ID to each distinct (row, string) pair, so IDs are never shared across texts."""
    return _factorize_pairs(row_indices, strings.dictionary_encode().indices.to_numpy())


def _is_first_occurrence(ids: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


def _in_repeated_window(word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated window.

    Prefix doubling gives collision-free window IDs. A window spanning two texts is unique, as texts share no word IDs.
    """
    window_ids, width = word_ids, 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        window_ids = _factorize_pairs(window_ids[:-step], window_ids[step:])
        width = width + step
    repeat_starts = np.flatnonzero(np.bincount(window_ids)[window_ids] > 1)
    mask = np.zeros(len(word_ids), bool)
    mask[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask
