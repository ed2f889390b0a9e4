"""Detect verbatim or paraphrased benchmark items in documents.

Every document passage is compared with the benchmark passages in a latent semantic space. The few pairs with high
cosine similarity are then verified term by term, using their longest common subsequence (LCS) and checking for the
item's answer nearby. Exact n-gram matches are looked up by hash, so they are found regardless of cosine similarity.
The benchmark is broadcast in fixed-size blocks, so the search never shuffles the documents.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, struct, xxhash64

from rentmart.llm.corpus import document_key, with_document_key, text_or_empty
from rentmart.llm.latent import (
    PADDING,
    PASSAGE_TERMS,
    RANK,
    STRIDE,
    LatentSpace,
    Passages,
    fit_latent_space,
)
from rentmart.llm.tasks import Batches, slice_batches, map_batches
from rentmart.llm.words import HASH_BASE, Terms
from rentmart.operators.frames import union_all
from rentmart.sources.scratch import materialize

# Shorter term sequences match by chance, so they are not evidence of contamination.
MIN_TERMS = 6

# A match of this many consecutive terms, from anywhere in an item, counts as a leak.
NGRAM_SIZE = 13

# An item without an answer is treated as a completion task, with this many trailing terms as the answer.
SUFFIX_TERMS = 4

PASSAGES_PER_BLOCK = 8_192
CANDIDATES_PER_BATCH = 4_096

MATCH_FIELDS = {
    "lcs_share": "double",
    "has_answer": "boolean",
    "cosine": "double",
    "start": "long",
    "end": "long",
}


@dataclass(frozen=True)
class DecontaminationConfig:
    """Leak detection thresholds and index fitting options.

    A pair is a candidate if its cosine similarity reaches ``min_cosine``, scaled down for benchmark passages shorter
    than a full document passage. A window the length of the benchmark passage then slides along the item. The pair is
    a leak if ``copied_share`` of a window's terms match in order, or if ``reworded_share`` do and the item's answer
    appears nearby. A match of :data:`NGRAM_SIZE` consecutive terms is always a leak. The SVD is fitted on all passages
    unless ``fit_passages`` sets a sample size.
    """

    min_cosine: float = 0.33
    copied_share: float = 0.7
    reworded_share: float = 0.5
    rank: int = RANK
    fit_passages: int | None = None
    block_passages: int = PASSAGES_PER_BLOCK


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return one row per ``document`` (its ``doc_id`` and text hash) and leaked ``item_id``.

    ``benchmark_df`` has ``item_id``, ``text`` and optionally ``answer``. Only an item's best match in each document is
    returned: the ``start`` and ``end`` of the enclosing span in code points, plus ``cosine``, ``lcs_share`` and
    ``has_answer``. Matching ignores case and punctuation. Texts and items are never truncated; those that are null or
    have fewer than six terms match nothing. Null ids are treated like any other id, and duplicate rows produce no
    extra matches.
    """
    sc = docs_df.sparkSession.sparkContext
    queries_df = materialize(build_benchmark_passages(benchmark_df))
    space = sc.broadcast(
        fit_latent_space(docs_df, queries_df, settings.rank, settings.fit_passages)
    )
    num_blocks = max(1, math.ceil(queries_df.count() / settings.block_passages))
    texts_df = docs_df.select(document_key(), text_or_empty())
    fields = {"document": texts_df.dtypes[0][1], "item_id": "long", **MATCH_FIELDS}
    schema = ", ".join(f"{name} {dtype}" for name, dtype in fields.items())

    def search_block(block_idx: int) -> DataFrame:
        block_df = queries_df.filter(
            pmod(xxhash64(*queries_df.columns), lit(num_blocks)) == block_idx
        )
        block = sc.broadcast(block_df.toArrow())
        block_matches_df = materialize(
            map_batches(
                texts_df, partial(_search_batches, space, block, settings), schema
            )
        )
        block.destroy()
        return block_matches_df

    matches_df = union_all(map(search_block, range(num_blocks)))
    space.destroy()
    best_matches_df = matches_df.groupBy("document", "item_id").agg(
        F.max(struct(*MATCH_FIELDS)).alias("match")
    )
    return best_matches_df.select("document", "item_id", "match.*")


def flag_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, ``n_items`` leaked and the maximum ``lcs_share`` per input row."""
    grouped_leaks = find_leaks(docs_df, benchmark_df, settings).groupBy("document")
    leak_stats_df = materialize(
        grouped_leaks.agg(
            count("*").alias("n_items"), F.max("lcs_share").alias("lcs_share")
        )
    )
    flagged_df = docs_df.select(document_key()).join(leak_stats_df, "document", "left")
    return flagged_df.selectExpr(
        "document.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(lcs_share, 0) AS lcs_share",
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the rows of ``docs_df`` in which :func:`find_leaks` finds a leak, leaving the rest unchanged."""
    contaminated_df = materialize(
        find_leaks(docs_df, benchmark_df, settings).select("document").distinct()
    )
    return (
        with_document_key(docs_df)
        .join(contaminated_df, "document", "left_anti")
        .select("row.*")
    )


def build_benchmark_passages(benchmark_df: DataFrame) -> DataFrame:
    """Split each item evenly into passages with 50% overlap: ``item_id``, ``text``, ``answer`` and ``item_terms``.

    ``context`` is the passage extended by one stride on each side, so every passage-length window and every n-gram
    is fully contained in at least one context.
    """
    answer = (
        col("answer").cast("string") if "answer" in benchmark_df.columns else lit("")
    )
    items_df = benchmark_df.select(
        col("item_id").cast("long"),
        text_or_empty(),
        coalesce(answer, lit("")).alias("answer"),
    )
    schema = "item_id long, text string, answer string, item_terms long, context string"
    return map_batches(items_df, _split_into_passages, schema).distinct()


def lcs_length(short_seq: Sequence[int], long_seq: Sequence[int]) -> int:
    """Compute the length of the longest common subsequence using Hyyrö's bit-parallel recurrence."""
    term_masks: dict[int, int] = {}
    for pos, term in enumerate(short_seq):
        term_masks[term] = term_masks.get(term, 0) | (1 << pos)
    unmatched = full_mask = (1 << len(short_seq)) - 1
    for term in long_seq:
        if matched := unmatched & term_masks.get(term, 0):
            unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(short_seq) - unmatched.bit_count()


def _split_into_passages(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        terms, passages = Terms(batch["text"]), []
        for item_idx, item in enumerate(batch.to_pylist()):
            item_slice = slice(*terms.bounds[item_idx : item_idx + 2])
            starts = terms.starts[item_slice] - terms.origins[item_idx]
            ends = terms.ends[item_slice] - terms.origins[item_idx]
            if len(starts) >= MIN_TERMS:
                text = item["text"]
                answer = item["answer"].strip() or text[starts[-SUFFIX_TERMS] :]
                boundaries = (
                    np.linspace(
                        0, len(starts), 2 * math.ceil(len(starts) / PASSAGE_TERMS) + 1
                    )
                    .round()
                    .astype(int)
                )
                for lo, hi in zip(boundaries, boundaries[2:]):
                    context = text[
                        starts[max(lo - STRIDE, 0)] : ends[
                            min(hi + STRIDE, len(ends)) - 1
                        ]
                    ]
                    passages.append(
                        (
                            item_idx,
                            text[starts[lo] : ends[hi - 1]],
                            answer,
                            len(starts),
                            context,
                        )
                    )
        if passages:
            item_indices, *columns = map(list, zip(*passages))
            names = [*batch.column_names, "item_terms", "context"]
            yield pa.record_batch(
                [batch["item_id"].take(item_indices), *columns], names
            )


class _NgramIndex:
    """Hash index of every n-gram of :data:`NGRAM_SIZE` terms in the given contexts."""

    FILTER_BITS = 22

    def __init__(self, contexts: Terms):
        starts, hashes = _runs(contexts)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._owners = contexts.text_numbers[starts[order]]
        # This pre-filter rejects most of a document's n-grams much faster than a binary search.
        self._may_occur = np.zeros(1 << self.FILTER_BITS, bool)
        self._may_occur[hashes >> (64 - self.FILTER_BITS)] = True

    def find(self, passages: Passages) -> dict[int, list[np.ndarray]]:
        """Map each passage to arrays of matching context indices, one array per indexed n-gram starting in it."""
        starts, hashes = _runs(passages.terms)
        is_candidate = self._may_occur[hashes >> (64 - self.FILTER_BITS)]
        lows, highs = (
            np.searchsorted(self._hashes, hashes[is_candidate], side)
            for side in ("left", "right")
        )
        passage_indices = (
            np.searchsorted(passages.first_terms, starts[is_candidate], "right") - 1
        )
        matches: dict[int, list[np.ndarray]] = {}
        for passage_idx, low, high in np.column_stack([passage_indices, lows, highs])[
            lows < highs
        ].tolist():
            matches.setdefault(passage_idx, []).append(self._owners[low:high])
        return matches


class _PassageMatcher:
    """Matches documents against one block of benchmark passages (the queries)."""

    def __init__(
        self, space: LatentSpace, block: pa.Table, settings: DecontaminationConfig
    ):
        self._space, self._settings = space, settings
        passages, contexts = (
            Passages(block[name].combine_chunks()) for name in ("text", "context")
        )
        self._contexts = contexts.terms
        self._answers = Terms(block["answer"].combine_chunks())
        self._runs = _NgramIndex(contexts.terms)
        self._item_terms = block["item_terms"].to_numpy()
        self._queries = space.queries(passages).T
        self._nr_terms = num_terms = np.diff(passages.terms.bounds)
        self._min_cosines = (
            settings.min_cosine * np.sqrt(num_terms / PASSAGE_TERMS)
        ).astype(np.float32)
        self._min_common = np.maximum(
            min(settings.reworded_share, settings.copied_share) * num_terms, MIN_TERMS
        )
        self._features = np.full(
            (len(block), PASSAGE_TERMS + 2 * STRIDE), PADDING, np.int32
        )
        has_term = (
            np.arange(self._features.shape[1]) < np.diff(contexts.terms.bounds)[:, None]
        )
        self._features[has_term] = contexts.strides[contexts.strides != PADDING]

    def matches(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield the text index, benchmark passage index and :data:`MATCH_FIELDS` of each match."""
        passages = Passages(texts)
        ngram_matches = self._runs.find(passages)
        for offset, vectors in self._space.embed(passages):
            cosines = vectors @ self._queries
            has_ngram = np.zeros(cosines.shape, bool)
            for passage_idx in ngram_matches.keys() & range(
                offset, offset + len(vectors)
            ):
                has_ngram[
                    passage_idx - offset, np.concatenate(ngram_matches[passage_idx])
                ] = True
            candidates = np.flatnonzero((cosines >= self._min_cosines) | has_ngram)
            for start in range(0, len(candidates), CANDIDATES_PER_BATCH):
                rows, query_indices = np.divmod(
                    candidates[start : start + CANDIDATES_PER_BATCH], cosines.shape[1]
                )
                overlap_counts = self._shared_terms(
                    passages, offset + rows, query_indices
                )
                may_match = (
                    overlap_counts.max(axis=1) >= self._min_common[query_indices]
                ) | has_ngram[rows, query_indices]
                for row, query_idx, counts in zip(
                    rows[may_match], query_indices[may_match], overlap_counts[may_match]
                ):
                    cosine = min(float(cosines[row, query_idx]), 1.0)
                    if match := self._check(
                        passages,
                        offset + row,
                        query_idx,
                        counts,
                        cosine,
                        has_ngram[row, query_idx],
                    ):
                        yield match

    def _shared_terms(
        self, passages: Passages, passage_indices: np.ndarray, query_indices: np.ndarray
    ) -> np.ndarray:
        """For each candidate pair and context window, count the window's terms that occur near the document passage."""
        query_features = self._features[query_indices]
        doc_features = passages.features(passage_indices, margin=1)
        is_shared = (query_features[:, None, :] == doc_features[:, :, None]).any(
            axis=1
        ) & (query_features != PADDING)
        prefix_sums = is_shared.cumsum(axis=1)
        width = query_features.shape[1]
        window_ends = (
            np.minimum(np.arange(width) + self._nr_terms[query_indices, None], width)
            - 1
        )
        return (
            np.take_along_axis(prefix_sums, window_ends, axis=1)
            - prefix_sums
            + is_shared
        )

    def _most_in_order(
        self, query_idx: int, overlap_counts: np.ndarray, doc_hashes: list[int]
    ) -> int:
        """Return the maximum LCS length between ``doc_hashes`` and any window of the query's context.

        A window's LCS is bounded by its overlap count and by the full context's LCS, so most windows are pruned.
        """
        context = _get_term_hashes(self._contexts, query_idx).tolist()
        width = self._nr_terms[query_idx]
        best = 0
        upper_bound = lcs_length(context, doc_hashes)
        for start in np.argsort(-overlap_counts[: len(context) - width + 1]).tolist():
            if best >= min(overlap_counts[start], upper_bound):
                break
            best = max(best, lcs_length(context[start : start + width], doc_hashes))
        return best

    def _check(
        self,
        passages: Passages,
        passage_idx: int,
        query_idx: int,
        overlap_counts: np.ndarray,
        cosine: float,
        has_ngram: bool,
    ) -> tuple | None:
        terms = passages.terms
        text_idx = passages.text_numbers[passage_idx]
        first_term = passages.first_terms[passage_idx]
        text_start, text_end = terms.bounds[text_idx : text_idx + 2]

        def expand_passage(margin: int) -> slice:
            return slice(
                max(first_term - margin, text_start),
                min(first_term + PASSAGE_TERMS + margin, text_end),
            )

        span = expand_passage(STRIDE)
        lcs_len = self._most_in_order(
            query_idx, overlap_counts, terms.hashes[span].tolist()
        )
        lcs_share = lcs_len / self._nr_terms[query_idx]
        if lcs_len < self._min_common[query_idx] and not has_ngram:
            return None
        answer = _get_term_hashes(self._answers, query_idx).tobytes()
        has_answer = (
            bool(answer)
            and answer
            in terms.hashes[
                expand_passage(self._item_terms[query_idx] + STRIDE)
            ].tobytes()
        )
        if lcs_share < self._settings.copied_share and not has_answer and not has_ngram:
            return None
        start, end = (
            np.array([terms.starts[span.start], terms.ends[span.stop - 1]])
            - terms.origins[text_idx]
        )
        return text_idx, query_idx, lcs_share, has_answer, cosine, start, end


def _runs(terms: Terms) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and 64-bit hash of every n-gram of :data:`NGRAM_SIZE` terms within a single text."""
    starts = np.flatnonzero(
        terms.text_numbers[: 1 - NGRAM_SIZE] == terms.text_numbers[NGRAM_SIZE - 1 :]
    )
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    powers = np.cumprod(np.full(NGRAM_SIZE, HASH_BASE, np.uint64))
    return starts, (sliding_window_view(terms.hashes, NGRAM_SIZE) @ powers)[starts]


def _get_term_hashes(terms: Terms, text_idx: int) -> np.ndarray:
    return terms.hashes[terms.bounds[text_idx] : terms.bounds[text_idx + 1]]


def _search_batches(
    space: Broadcast,
    block: Broadcast,
    settings: DecontaminationConfig,
    batches: Batches,
) -> Batches:
    matcher = (
        _PassageMatcher(space.value, block.value, settings)
        if len(block.value)
        else None
    )
    item_ids = block.value["item_id"].combine_chunks()
    for batch in slice_batches(batches):
        if matcher and (matches := list(matcher.matches(batch["text"]))):
            text_indices, query_indices, *match_columns = map(np.array, zip(*matches))
            columns = [
                batch["document"].take(text_indices),
                item_ids.take(query_indices),
                *match_columns,
            ]
            yield pa.record_batch(columns, ["document", "item_id", *MATCH_FIELDS])
