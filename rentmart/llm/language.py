"""Span-level language identification.

Each word's script determines its candidate languages, which are scored on character unigrams and trigrams. Viterbi
decoding then finds the label sequence with the highest total score. Every language switch incurs a penalty, so an
isolated word does not become a separate span.
"""

from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from rentmart.llm.corpus import text_or_empty
from rentmart.llm.tasks import apply_text_udf, aggregate_to_array, text_slices
from rentmart.llm.words import CODE_POINT_LIMIT, Terms

# Inclusive Unicode code point ranges per script. Letters outside these ranges map to OTHER_SCRIPT.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x02AF), (0x1E00, 0x1EFF)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x137F),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF), (0x20000, 0x323AF)),
}
NO_LETTER, OTHER_SCRIPT = 0, 1
NR_SCRIPTS = 2 + len(SCRIPT_RANGES)

# Minimum fraction of a language's letters that a script needs to count as one of its scripts.
MIN_SCRIPT_SHARE = 0.02

# Feature hash width in bits. It is reduced if the weights for all languages would exceed the model size limit.
FEATURE_BITS = 16
MODEL_BITS = 24
SMOOTHING = 0.1

# Each letter appears in three trigrams, so evidence is weighted by 1/3. The evidence from any one word is capped.
EVIDENCE_WEIGHT = 1 / 3
MAX_WORD_EVIDENCE = 6.0
EXCLUDED_LOG_PROB = -1e4
SWITCH_PENALTY = 12.0

# Batch size limit for labelling, as text bytes times the number of languages.
LABELLING_BUDGET = 1 << 25

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Feature log-probabilities and a script mask per language, ordered by descending language frequency."""

    languages: list[str]
    weights: np.ndarray
    is_written_in: np.ndarray


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model from the feature and script counts of rows with a non-null ``lang``, including duplicates.

    The model takes 256 KB per language and at most 64 MB in total, regardless of corpus size.
    """
    examples = docs.select(col("lang").cast("string"), text_or_empty()).filter(
        "lang IS NOT NULL"
    )
    language_counts = examples.groupBy("lang").count().orderBy(desc("count"), "lang")
    languages = {row.lang: index for index, row in enumerate(language_counts.collect())}
    feature_bits = min(FEATURE_BITS, MODEL_BITS - len(languages).bit_length())
    shape = (len(languages), NR_SCRIPTS + (1 << feature_bits))
    counts = aggregate_to_array(
        examples, partial(_add_counts, languages), shape, np.int64
    )
    has_letters = counts.any(axis=1)
    script_counts = counts[has_letters, :NR_SCRIPTS]
    feature_counts = counts[has_letters, NR_SCRIPTS:] + SMOOTHING
    return LanguageModel(
        [
            language
            for language, is_learned in zip(languages, has_letters)
            if is_learned
        ],
        (
            EVIDENCE_WEIGHT
            * np.log(feature_counts / feature_counts.sum(axis=1, keepdims=True))
        ).astype(np.float32),
        script_counts >= MIN_SCRIPT_SHARE * script_counts.sum(axis=1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` for every row, including duplicates and null ids.

    Each span has a ``lang`` and zero-based ``start`` and ``end`` (exclusive) offsets in code points. Spans cover every
    word; long texts are not truncated. ``lang_pred`` is the language with the most letters, and ``score`` is its
    fraction of all letters, weighted by span confidence. Ties, such as for an unseen script, resolve to the more
    frequent language. The result is ``und`` with score 0 if the text is null or has no letters, or the model is empty.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predictions = apply_text_udf(
        docs.sparkSession,
        lambda texts: _predict_languages(broadcast_model.value, switch_penalty, texts),
        "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>",
        LABELLING_BUDGET // max(len(model.languages), 8),
    )
    return docs.select("doc_id", predictions.alias("labelled")).select(
        "doc_id", "labelled.*"
    )


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Decode the best label for each word, given one row of ``scores`` per word and text ``lengths`` in words.

    Decoding is vectorized across texts, sorted longest first, so the loop runs once per position instead of per word.
    """
    longest_first = np.argsort(-lengths)
    starts = (np.cumsum(lengths) - lengths)[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    best_labels = np.empty(len(scores), np.intp)
    switches = np.empty(scores.shape, bool)
    path_scores = np.zeros((len(lengths), scores.shape[1]), scores.dtype)
    for position, nr_active in enumerate(active_counts):
        word_indices = starts[:nr_active] + position
        path_scores = (
            np.maximum(path_scores[:nr_active], -penalty) + scores[word_indices]
        )
        path_scores -= path_scores.max(axis=1, keepdims=True)
        # If a label trails the best by more than the penalty, its predecessor at the next word is the best label.
        best_labels[word_indices], switches[word_indices] = (
            path_scores.argmax(axis=1),
            path_scores < -penalty,
        )
    labels = best_labels.copy()
    for position in range(len(active_counts) - 1, 0, -1):
        prev_indices = starts[: active_counts[position]] + (position - 1)
        next_labels = labels[prev_indices + 1]
        labels[prev_indices] = np.where(
            switches[prev_indices, next_labels], best_labels[prev_indices], next_labels
        )
    return labels


@cache
def _build_script_lookup() -> np.ndarray:
    scripts = np.full(CODE_POINT_LIMIT, OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=OTHER_SCRIPT + 1):
        for first, last in ranges:
            scripts[first : last + 1] = script_id
    scripts[
        [not chr(code_point).isalpha() for code_point in range(CODE_POINT_LIMIT)]
    ] = NO_LETTER
    return scripts


def _extract_letter_features(
    terms: Terms, nr_features: int
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return each letter's position, script, and hashed unigram and centred trigram features."""
    codes = terms.codes
    multiplier = np.uint32(0x9E3779B1)
    scripts = _build_script_lookup().take(codes)
    positions = np.flatnonzero(scripts != NO_LETTER)
    unigrams = codes[positions] * multiplier
    trigrams = (
        (unigrams + codes[positions - 1]) * multiplier + codes[positions + 1]
    ) * multiplier
    return (
        positions,
        scripts[positions],
        [(h // (2**32 // nr_features)).astype(np.intp) for h in (unigrams, trigrams)],
    )


def _add_counts(
    languages: dict[str, int], counts: np.ndarray, batch: pa.RecordBatch
) -> None:
    encoded = batch["lang"].dictionary_encode()
    for index, language in enumerate(encoded.dictionary.to_pylist()):
        script_counts, feature_counts = np.split(
            counts[languages[language]], [NR_SCRIPTS]
        )
        _, scripts, features = _extract_letter_features(
            Terms(batch["text"].filter(encoded.indices.to_numpy() == index)),
            len(feature_counts),
        )
        script_counts += np.bincount(scripts, minlength=NR_SCRIPTS)
        for feature in features:
            feature_counts += np.bincount(feature, minlength=len(feature_counts))


def _score_words(
    model: LanguageModel, texts: pa.Array, rows: slice
) -> tuple[np.ndarray, np.ndarray]:
    """Return (text index, start, end, letter count) and per-language scores for each word that contains a letter."""
    terms = Terms(texts[rows])
    positions, scripts, (unigrams, trigrams) = _extract_letter_features(
        terms, model.weights.shape[1]
    )
    first_letters = np.searchsorted(positions, terms.starts)
    nr_letters = np.diff(first_letters, append=len(positions))
    origins = terms.origins[terms.text_numbers]
    words = np.column_stack(
        [
            terms.text_numbers + rows.start,
            terms.starts - origins,
            terms.ends - origins,
            nr_letters,
        ]
    )
    words = words[nr_letters > 0].astype(np.int32)
    first_letters = first_letters[nr_letters > 0]

    is_candidate = model.is_written_in[:, scripts[first_letters]]
    scores = np.full(is_candidate.shape, -np.finfo(np.float32).max)
    for language in np.flatnonzero(is_candidate.any(axis=1)):
        weights = model.weights[language]
        word_scores = np.add.reduceat(
            weights.take(unigrams) + weights.take(trigrams), first_letters
        )
        np.copyto(scores[language], word_scores, where=is_candidate[language])
    evidence = np.maximum(scores - scores.max(axis=0), -MAX_WORD_EVIDENCE)
    return (
        words,
        np.where(
            is_candidate | ~is_candidate.any(axis=0), evidence, EXCLUDED_LOG_PROB
        ).T,
    )


def _predict_languages(
    model: LanguageModel, penalty: float, texts: pa.Array
) -> pa.Array:
    if model.languages:
        words, scores = map(
            np.concatenate,
            zip(*(_score_words(model, texts, rows) for rows in text_slices(texts))),
        )
    else:
        words = np.zeros((0, 4), np.int32)
        scores = np.zeros((0, 1), np.float32)
    rows, starts, ends, nr_letters = words.T
    scores = np.ascontiguousarray(scores)
    labels = viterbi(scores, np.bincount(rows, minlength=len(texts)), penalty)

    first_words = np.flatnonzero(
        np.diff(rows, prepend=-1) | np.diff(labels, prepend=-1)
    )
    last_words = np.roll(first_words, -1) - 1
    span_scores = np.add.reduceat(scores, first_words, dtype=float)
    odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    confidence = odds[np.arange(len(first_words)), labels[first_words]] / odds.sum(
        axis=1
    )

    # Column 0 is "undetermined"; argmax selects it only when every language has a letter count of zero.
    names = pa.array([UNDETERMINED, *model.languages])
    letter_counts, weighted_counts = np.zeros((2, len(texts), len(names)))
    span_letters = np.add.reduceat(nr_letters, first_words)
    indices = (rows[first_words], labels[first_words] + 1)
    np.add.at(letter_counts, indices, span_letters)
    np.add.at(weighted_counts, indices, span_letters * confidence)
    predictions = letter_counts.argmax(axis=1)
    score = weighted_counts[np.arange(len(texts)), predictions] / np.maximum(
        letter_counts.sum(axis=1), 1
    )

    fields = [
        starts[first_words].astype(np.int64),
        ends[last_words].astype(np.int64),
        names.take(indices[1]),
    ]
    offsets = np.searchsorted(rows[first_words], np.arange(len(texts) + 1))
    spans = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    )
    return pa.StructArray.from_arrays(
        [names.take(predictions), score, spans], ["lang_pred", "score", "spans"]
    )
