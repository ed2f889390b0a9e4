"""Tests for sharding invariants: balanced sizes, co-located groups and contiguous slots."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from rentmart.llm.corpus import read_table
from rentmart.llm.sharding import assign_shards, place_by_dot_product, write_shards
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_sample_rows,
    split_on_whitespace,
)


def check_and_measure_shards(assignments, rows, nr_cuts=0):
    """Validate the rows, groups and slots, then return the byte, token and row counts of each shard."""
    expected = (
        (doc_id, text, len((text or "").encode()) + 1, len(split_on_whitespace(text)))
        for doc_id, text in rows
    )
    assert Counter(
        (row.doc_id, row.carried.text, row.size, row.tokens) for row in assignments
    ) == Counter(expected)
    nr_groups = len({text or "" for _, text in rows})
    assert (
        len({(row.carried.text or "", row.shard) for row in assignments})
        == nr_groups + nr_cuts
    )
    shards = defaultdict(list)
    for row in assignments:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return np.array(
        [
            np.sum([(row.size, row.tokens, 1) for row in shard_rows], axis=0)
            for shard_rows in shards.values()
        ]
    )


def test_dot_product_placement_pairs_complementary_groups():
    groups = np.array(
        [[0.5, 0.9, 0.1], [0.5, 0.9, 0.1], [0.5, 0.1, 0.9], [0.5, 0.1, 0.9]]
    )
    remaining_capacity = np.ones((2, 3))
    assert place_by_dot_product(groups, remaining_capacity).tolist() == [0, 1, 1, 0]
    assert remaining_capacity == pytest.approx(0)


@pytest.mark.parametrize("groups_per_batch", [20_000, 400])
def test_byte_token_and_row_counts_are_balanced(spark, data_dir, groups_per_batch):
    docs_df = read_table(spark, data_dir / "sf0.01", "documents")
    assignments = assign_shards(
        docs_df, carry=("text",), groups_per_batch=groups_per_batch
    ).collect()
    sizes = check_and_measure_shards(
        assignments,
        [
            (row["doc_id"], row["text"])
            for row in read_sample_rows(data_dir, "documents")
        ],
    )
    assert (
        len(sizes) == 8
        and (np.ptp(sizes, axis=0) / sizes.mean(axis=0) < (0.01, 0.05, 0.1)).all()
    )


def test_bytes_stay_balanced_with_skewed_group(spark_without_broadcasts):
    rows = [
        (n, generate_text(n, 20 + n % 90) if n % 3 else "a copy") for n in range(1500)
    ]
    sizes = check_and_measure_shards(
        assign_shards(
            make_documents_df(spark_without_broadcasts, rows), carry=("text",)
        ).collect(),
        rows,
    )
    assert np.ptp(sizes[:, 0]) < 0.02 * sizes[:, 0].mean()


def test_splits_only_groups_larger_than_a_shard(spark_without_broadcasts):
    """The duplicates make up a third of the bytes, so they span three of the eight shards."""
    rows = [
        (
            (n, generate_text(n, 20 + n % 90))
            if n % 3
            else (n if n % 2 else None, generate_text("copy", 65))
        )
        for n in range(1500)
    ]
    sizes = check_and_measure_shards(
        assign_shards(
            make_documents_df(spark_without_broadcasts, rows), carry=("text",)
        ).collect(),
        rows,
        nr_cuts=2,
    )
    assert (
        len(sizes) == 8
        and (np.ptp(sizes, axis=0) / sizes.mean(axis=0) < (0.01, 0.1, 0.1)).all()
    )


def test_partially_filled_shard_gets_proportional_share_of_large_groups():
    sizes = np.random.default_rng(0).lognormal(0, 0.6, 4000)
    groups = (
        np.column_stack(
            [sizes / sizes.sum(), sizes / sizes.sum(), np.full(4000, 1 / 4000)]
        )
        * 3.5
    )
    remaining_capacity = np.array([[0.5] * 3, [1.0] * 3, [1.0] * 3, [1.0] * 3])
    place_by_dot_product(groups, remaining_capacity)
    assert np.abs(remaining_capacity).max() < 0.02


def test_edge_case_rows(spark):
    sizes = check_and_measure_shards(
        assign_shards(
            make_documents_df(spark, EDGE_CASE_ROWS), 3, carry=("text",)
        ).collect(),
        EDGE_CASE_ROWS,
    )
    assert len(sizes) == 3 and sizes[sizes[:, 0].argmax()].tolist() == [
        len(generate_text("long", 60_000)) + 1,
        60_000,
        1,
    ]


def test_written_shards_contain_all_rows(spark, output):
    rows = [(n, generate_text(n, 30)) for n in range(50)]
    write_shards(make_documents_df(spark, rows), output, nr_shards=4)
    written = spark.read.parquet(output).collect()
    assert sorted(row[:2] for row in written) == rows and {
        row.shard for row in written
    } == {0, 1, 2, 3}


def test_empty_table(spark):
    assert assign_shards(make_documents_df(spark, [])).collect() == []
