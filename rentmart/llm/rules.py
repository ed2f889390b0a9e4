"""Quality filtering with a learned decision list.

Sequential covering learns one rule at a time, as in Cohen, "Fast Effective Rule Induction" (1995): grow a
conjunction of thresholds on two thirds of the labelled rows, prune it on the held-out third, and remove the rows it
covers. The list compiles to a single ``CASE`` expression, so applying it requires no shuffle.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when, xxhash64

from rentmart.llm.corpus import sample_by_hash, deduplicate_quality_labels, select_texts
from rentmart.llm.signals import RATIOS, text_ratios, text_counts

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

MAX_TRAINING_ROWS = 50_000
MAX_CONDITIONS = 4

# A rule is accepted if it covers at least MIN_SUPPORT bad rows and reaches MIN_PRECISION on the pruning set.
MIN_SUPPORT = 3
MIN_PRECISION = 0.8


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on one of the :data:`~rentmart.llm.signals.RATIOS`."""

    ratio: str
    is_above: bool
    threshold: float

    def holds(self, values: pd.DataFrame | dict[str, Column]) -> pd.Series | Column:
        return (
            values[self.ratio] > self.threshold
            if self.is_above
            else values[self.ratio] <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.ratio} {'>' if self.is_above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A rule that rejects texts matching all of its conditions."""

    conditions: tuple[Condition, ...]

    def covers(self, values: pd.DataFrame | dict[str, Column]) -> pd.Series | Column:
        return reduce(and_, (condition.holds(values) for condition in self.conditions))

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def fails_base_rules(counts: Column) -> Column:
    """Return whether a text is too short or too repetitive to keep, regardless of labels."""
    return rejection_reason([], counts).isNotNull()


def rejection_reason(rules: list[Rule], counts: Column) -> Column:
    """Return a description of the first rule that rejects a text with these ``counts``, or null if none does."""
    too_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    reason = when(counts["n_words"] < MIN_WORDS, "too short").when(
        too_repetitive, "too repetitive"
    )
    for rule in rules:
        reason = reason.when(rule.covers(text_ratios(counts)), str(rule))
    return reason


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> list[Rule]:
    """Learn rules that reject documents that pass both base rules but are labelled with ``quality`` 0.

    Training uses at most ``max_training_rows`` documents, hash-sampled from ``labels`` (``doc_id``, ``quality``).
    Labels with nulls or no matching document are ignored, and duplicate ids count once. Returns an empty list if
    there are no labels.
    """
    sample = broadcast(
        sample_by_hash(deduplicate_quality_labels(labels), max_training_rows)
    )
    labelled_docs = (
        select_texts(docs)
        .join(sample, "doc_id")
        .withColumn("counts", text_counts(docs.sparkSession))
    )
    counts = col("counts")
    examples = (
        labelled_docs.groupBy("doc_id", "is_good")
        .agg(F.min(counts).alias("counts"))
        .where(~fails_base_rules(counts))
        .select(
            xxhash64("doc_id").alias("draw"),
            "is_good",
            *(v.alias(name) for name, v in text_ratios(counts).items()),
        )
    )
    return sequential_covering(examples.toArrow().to_pandas().sort_values("draw"))


def apply_rules(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Return text counts, filter flags and the ``rejected_by`` rule for every row, including duplicates and null ids.

    A null or empty text has no words and fails the base rules. Long texts are not truncated before counting.
    """
    counts = col("counts")
    return docs.select("doc_id", text_counts(docs.sparkSession).alias("counts")).select(
        "doc_id",
        *(
            f"counts.{name}"
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ),
        fails_base_rules(counts).alias("base_failed"),
        rejection_reason(rules, counts).isNull().alias("kept"),
        rejection_reason(rules, counts).alias("rejected_by"),
    )


def drop_rejected(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Filter ``docs`` to the rows that :func:`apply_rules` keeps, without modifying them."""
    return docs.where(rejection_reason(rules, text_counts(docs.sparkSession)).isNull())


def sequential_covering(examples: pd.DataFrame) -> list[Rule]:
    """Learn rules from randomly ordered rows of ratios and ``is_good`` until a rule fails on its pruning set."""
    rules: list[Rule] = []
    while (~examples.is_good).sum() >= MIN_SUPPORT:
        is_holdout = examples.groupby("is_good").cumcount() % 3 == 2
        rule = _prune_rule(_grow_rule(examples[~is_holdout]), examples[is_holdout])
        if (
            rule is None
            or (rule.covers(examples) & ~examples.is_good).sum() < MIN_SUPPORT
        ):
            break
        rules.append(rule)
        examples = examples[~rule.covers(examples)]
    return rules


def _grow_rule(covered: pd.DataFrame) -> list[Condition]:
    """Greedily add the highest-gain condition until no good row is covered, up to ``MAX_CONDITIONS``."""
    conditions: list[Condition] = []
    while covered.is_good.any() and len(conditions) < MAX_CONDITIONS:
        splits = [
            split
            for ratio in RATIOS
            for is_above in (True, False)
            if (split := _find_best_split(covered, ratio, is_above))
        ]
        if not splits:
            break
        conditions.append(max(splits, key=lambda split: split[0])[1])
        covered = covered[conditions[-1].holds(covered)]
    return conditions


def _find_best_split(
    rows: pd.DataFrame, ratio: str, is_above: bool
) -> tuple[tuple[float, float], Condition] | None:
    """Return ``((gain, margin), condition)`` for the highest FOIL gain. The margin to the good rows breaks ties."""
    sorted_rows = rows[[ratio, "is_good"]].sort_values(ratio, ascending=not is_above)
    values = sorted_rows[ratio].to_numpy()
    is_bad = ~sorted_rows.is_good.to_numpy()
    nr_bad = np.cumsum(is_bad)
    split_indices = np.flatnonzero((values[:-1] != values[1:]) & (nr_bad[:-1] > 0))
    gains = nr_bad[split_indices] * np.log2(
        nr_bad[split_indices] / (split_indices + 1) / is_bad.mean()
    )
    if gains.max(initial=0) <= 0:
        return None
    last_covered, first_uncovered = values[split_indices[gains.argmax()] :][:2]
    margin = abs(last_covered - first_uncovered) / (values[~is_bad].std() + 1e-9)
    return (gains.max(), margin), Condition(
        ratio, is_above, float(last_covered + first_uncovered) / 2
    )


def _prune_rule(conditions: list[Condition], holdout: pd.DataFrame) -> Rule | None:
    """Return the shortest prefix of ``conditions`` that scores best on ``holdout``; None if none is precise enough."""
    best_rule, best_score = None, 0
    for length in range(1, len(conditions) + 1):
        rule = Rule(tuple(conditions[:length]))
        is_bad = ~holdout.is_good[rule.covers(holdout)]
        score = 2 * is_bad.sum() - len(is_bad)
        if score > best_score and is_bad.mean() >= MIN_PRECISION:
            best_rule, best_score = rule, score
    return best_rule
