"""Tests for text counts against a brute-force reference, and for decision lists on synthetic and held-out labels."""

import re
from collections import Counter

import numpy as np
import pandas as pd

from rentmart.llm.corpus import sample_by_hash, is_held_out, read_table
from rentmart.llm.rules import (
    Condition,
    Rule,
    apply_rules,
    drop_rejected,
    learn_rules,
    sequential_covering,
)
from rentmart.llm.signals import RATIOS
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_df,
    generate_text,
    read_sample_rows,
    split_on_whitespace,
)

LABELS_SCHEMA = "doc_id long, quality int"


def reference_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    nr_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        nr_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
        not failed,
    )


def random_examples(nr_rows):
    return pd.DataFrame(
        np.random.default_rng(1).random((nr_rows, len(RATIOS))), columns=list(RATIOS)
    )


def test_counts_match_brute_force(spark, data_dir):
    numbers_text = " ".join(map(str, range(40)))
    boundary_texts = [
        "a " * 9,
        "a b c d e f g h i j",
        *(f"a b c d e {numbers_text[start:]} a b c d e" for start in (0, 2)),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            boundary_texts + ["x\n x\nx\n \n \nx\r\nX", "p q r", "s t p q r", "s t"]
        ),
    ]
    rows += [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(data_dir, "documents", "sf0.001")
    ]
    actual = (
        apply_rules(make_documents_df(spark, rows), []).drop("rejected_by").collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )


def test_sequential_covering_recovers_known_rules_despite_label_noise():
    examples = random_examples(4000)
    is_bad = (examples.symbols_per_word > 0.8) | (
        (examples.capital_share > 0.6) & (examples.mean_word_length <= 0.3)
    )
    is_flipped = np.random.default_rng(2).random(len(examples)) < 0.03
    rules = sequential_covering(examples.assign(is_good=is_bad == is_flipped))
    assert [
        {
            (cond.ratio, cond.is_above, round(cond.threshold, 1))
            for cond in rule.conditions
        }
        for rule in rules
    ] == [
        {("symbols_per_word", True, 0.8)},
        {("capital_share", True, 0.6), ("mean_word_length", False, 0.3)},
    ]


def test_learns_no_rules_from_noise_ties_or_single_class():
    examples = random_examples(2000)
    assert (
        sequential_covering(
            examples.assign(
                is_good=np.random.default_rng(3).random(len(examples)) > 0.1
            )
        )
        == []
    )
    assert (
        sequential_covering((examples * 0).assign(is_good=examples.index % 2 == 0))
        == []
    )
    assert (
        sequential_covering(examples.assign(is_good=False))
        == sequential_covering(examples.assign(is_good=True))
        == []
    )


def test_learned_rules_reject_unlabelled_low_quality_docs_and_ignore_invalid_labels(
    spark,
):
    # Inject symbols into every fourth document to make it low quality.
    rows = [
        (
            n,
            (
                generate_text(n, 60).replace(" ", "|| ")
                if n % 4 == 0
                else generate_text(n, 60)
            ),
        )
        for n in range(120)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(60)] + [
        (1, None),
        (None, 0),
        (2, 1),
        (3, 0),
        (5000, 0),
        (901, 1),
    ]
    docs_df = make_documents_df(spark, rows + EDGE_CASE_ROWS)
    rules = learn_rules(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    assert [condition.ratio for rule in rules for condition in rule.conditions] == [
        "symbols_per_word"
    ]
    filtered_df = drop_rejected(docs_df, rules)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(
        row
        for row in rows + EDGE_CASE_ROWS
        if reference_counts(row[1])[-1] and "|" not in row[1]
    )


def test_reports_first_matching_rule(spark):
    rules = [
        Rule((Condition("digit_share", True, 0.5),)),
        Rule((Condition("mean_word_length", False, 1.0),)),
    ]
    rows = enumerate(
        ["1 2 3 4 5 6 7 8 9 0", "a b c d e f g h i j", "1", generate_text(0, 20)]
    )
    actual = (
        apply_rules(make_documents_df(spark, list(rows)), rules)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.rejected_by for row in actual] == [
        "digit_share > 0.5",
        "mean_word_length <= 1",
        "too short",
        None,
    ]


def test_held_out_accuracy(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, data_dir / "sf0.01", name) for name in ("documents", "labels")
    )
    predictions_df = apply_rules(
        docs_df, learn_rules(docs_df, labels_df.where(~is_held_out()))
    ).where("NOT base_failed")
    held_out_rows = predictions_df.join(
        labels_df.where(is_held_out()), "doc_id"
    ).collect()
    assert {row.quality for row in held_out_rows} == {0, 1}
    assert np.mean([row.kept == row.quality for row in held_out_rows]) >= 0.98


def test_empty_tables(spark):
    docs_df = make_documents_df(spark, [])
    assert learn_rules(docs_df, make_df(spark, [], LABELS_SCHEMA)) == []
    assert apply_rules(docs_df, []).collect() == []


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        sample_by_hash(spark.range(5000, numPartitions=n), 100).collect()
        for n in (1, 7)
    ]
    assert len(samples[0]) == 100 and samples[0] == samples[1]
