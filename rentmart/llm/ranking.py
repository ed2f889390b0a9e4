"""Document quality scoring learned from pairwise preferences.

In the Bradley-Terry model, document A is preferred over B with probability ``sigmoid(strength_a - strength_b)``.
Strength is a sum of piecewise-linear functions of a text's ratios, so the model is fitted by logistic regression on
the feature differences between winners and losers. Preferences determine only the ranking; the quality threshold is
a quantile of the strengths of all documents.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count_if,
    exp,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    xxhash64,
)

from rentmart.llm.corpus import sample_by_hash, deduplicate_quality_labels
from rentmart.llm.signals import RATIOS, text_ratios, text_counts
from rentmart.operators.joins import lookup_join
from rentmart.sources.scratch import materialize

MAX_PAIRS = 50_000
PAIRING_GROUP_SIZE = 64

KNOT_QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)
L2_PENALTY = 1e-3
NEWTON_STEPS = 25

STRENGTH_BINS = 10_000
SCORE_THRESHOLD = 0.3


@dataclass(frozen=True)
class RampFeature:
    """A feature that scales the signal at index ``signal`` from [``low``, ``high``] to [0, 1], with clipping."""

    signal: int
    low: float
    high: float

    def of_rows(self, signals: np.ndarray) -> np.ndarray:
        return np.clip(
            (signals[:, self.signal] - self.low) / (self.high - self.low), 0, 1
        )

    def of_column(self, signals: Column) -> Column:
        return least(
            greatest(
                (signals[self.signal] - self.low) / (self.high - self.low), lit(0.0)
            ),
            lit(1.0),
        )


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model with one weight per ramp feature."""

    weights: dict[RampFeature, float]

    def strength(self, signals: Column) -> Column:
        terms = array(
            lit(0.0),
            *(
                weight * ramp.of_column(signals)
                for ramp, weight in self.weights.items()
            ),
        )
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    @property
    def spread(self) -> float:
        """Upper bound on the difference between any two strengths."""
        return sum(map(abs, self.weights.values())) or 1.0


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    preferences: DataFrame | None = None,
    drop_fraction: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1] and ``predicted`` (1 if the score is at least 0.3) for every row.

    The ranking is learned from at most ``max_pairs`` ``preferences`` (``winner`` and ``loser`` ids), which default to
    pairs built from ``labels`` (``doc_id``, ``quality``). Scores are scaled so that 0.3 falls on the ``drop_fraction``
    quantile of all documents or, by default, on the quantile that misclassifies the fewest labels.

    A score depends only on the full text, so identical texts score the same and null is treated as empty. Duplicate
    rows and rows with a null id are scored normally. Labels with nulls or no matching document are ignored. Without
    training data, all documents get the same passing score.
    """
    signals = materialize(compute_document_signals(docs))
    unique_labels = materialize(deduplicate_quality_labels(labels))
    ranker = fit_ranker(
        signals,
        build_preference_pairs(unique_labels) if preferences is None else preferences,
        max_pairs,
    )
    strengths = signals.select(
        "doc_id", ranker.strength(col("signals")).alias("strength")
    )
    threshold = _estimate_quantile_threshold(
        lookup_join(strengths, unique_labels, "doc_id"),
        ranker.spread / STRENGTH_BINS,
        drop_fraction,
    )
    score = 1 / (1 + exp(threshold - col("strength")) * (1 / SCORE_THRESHOLD - 1))
    scored = strengths.select("doc_id", score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= SCORE_THRESHOLD).cast("int"))


def compute_document_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``signals``, an array of the log1p-transformed text ratios in definition order."""
    doc_counts = docs.select("doc_id", text_counts(docs.sparkSession).alias("counts"))
    return doc_counts.select(
        "doc_id",
        array(*map(log1p, text_ratios(col("counts")).values())).alias("signals"),
    )


def build_preference_pairs(labels: DataFrame) -> DataFrame:
    """Pair good (``winner``) with bad (``loser``) documents, producing at most as many pairs as there are labels.

    Labelled documents are hashed into small buckets. Within each, the minority class is paired round-robin with the
    majority class.
    """
    bucket = pmod(xxhash64("doc_id"), lit(max(1, labels.count() // PAIRING_GROUP_SIZE)))
    ids_by_class = labels.groupBy(bucket).agg(
        expr("sort_array(collect_list(doc_id) FILTER (WHERE is_good)) AS good"),
        expr("sort_array(collect_list(doc_id) FILTER (WHERE NOT is_good)) AS bad"),
    )
    return (
        ids_by_class.filter("size(good) > 0 AND size(bad) > 0")
        .selectExpr(
            "good",
            "bad",
            "explode(sequence(1, greatest(size(good), size(bad)))) AS turn",
        )
        .selectExpr(
            "good[turn % size(good)] AS winner", "bad[turn % size(bad)] AS loser"
        )
    )


def fit_ranker(
    signals: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Fit the model on at most ``max_pairs`` hash-sampled preferences, ignoring pairs with a missing document."""
    pairs = (
        sample_by_hash(preferences.select("winner", "loser"), max_pairs)
        .toArrow()
        .drop_null()
    )
    sampled_ids = signals.sparkSession.createDataFrame(pairs).selectExpr(
        "explode(array(winner, loser)) AS doc_id"
    )
    matched = (
        signals.join(broadcast(sampled_ids), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("signals"))
    )
    ids, values = matched.toArrow().sort_by("doc_id").columns
    ids = ids.to_numpy()
    values = values.combine_chunks().flatten().to_numpy().reshape(-1, len(RATIOS))
    pair_ids = np.array([column.to_numpy() for column in pairs.columns])
    winners, losers = values[
        np.searchsorted(ids, pair_ids[:, np.isin(pair_ids, ids).all(axis=0)])
    ]
    ramps = _build_ramp_features(np.concatenate([winners, losers]))
    if not ramps:
        return Ranker({})
    differences = np.column_stack(
        [ramp.of_rows(winners) - ramp.of_rows(losers) for ramp in ramps]
    )
    return Ranker(dict(zip(ramps, _minimise_logistic_loss(differences).tolist())))


def _build_ramp_features(signals: np.ndarray) -> list[RampFeature]:
    quantiles = np.quantile(signals, KNOT_QUANTILES, axis=0).T if len(signals) else []
    return [
        RampFeature(signal, *bounds)
        for signal, knots in enumerate(quantiles)
        for bounds in pairwise(np.unique(knots).tolist())
    ]


def _minimise_logistic_loss(differences: np.ndarray) -> np.ndarray:
    """Minimise the mean of ``log(1 + exp(-weights . difference))`` plus an L2 penalty using Newton's method."""
    nr_pairs, nr_features = differences.shape
    weights = np.zeros(nr_features)
    for _ in range(NEWTON_STEPS):
        residuals = (1 - np.tanh(differences @ weights / 2)) / 2
        gradient = L2_PENALTY * weights - residuals @ differences / nr_pairs
        hessian = (
            L2_PENALTY * np.eye(nr_features)
            + (differences.T * (residuals * (1 - residuals))) @ differences / nr_pairs
        )
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def _estimate_quantile_threshold(
    strengths: DataFrame, bin_width: float, drop_fraction: float | None
) -> float:
    """Estimate the quantile threshold from a strength histogram. It falls between bins, so ties are never split."""
    histogram = strengths.groupBy(floor(col("strength") / bin_width)).agg(
        F.count("*"), count_if("is_good"), count_if(~col("is_good"))
    )
    bins, *counts = np.array(sorted(histogram.collect())).reshape(-1, 4).T
    nr_below, good_below, bad_below = (np.cumsum(count) - count for count in counts)
    if len(bins) < 2:
        return -math.inf
    thresholds = (
        np.concatenate([[bins[0] - 1], (bins[:-1] + 1 + bins[1:]) / 2]) * bin_width
    )
    if drop_fraction is not None:
        return float(thresholds[nr_below <= drop_fraction * counts[0].sum()][-1])
    errors = good_below - bad_below
    best = thresholds[errors == errors.min()]
    return float(best[np.abs(best - (best[0] + best[-1]) / 2).argmin()])
