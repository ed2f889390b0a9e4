"""Tests for the data shuffled during a build, using synthetic rows."""

import pytest

from rentmart.functions.compact import encode_ids, row_digest, decode_ids
from rentmart.models.access import Models, open_models
from rentmart.models.catalog import MODELS
from rentmart.operators import dedup
from rentmart.sources.raw import Sources
from tests.support.scans import shuffles
from tests.support.stories import collect_sorted_rows

UUID = "0123abcd-4567-89ef-0123-456789abcdef"


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with broadcast joins enabled but a threshold so low that every table exceeds it."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    return session


def test_id_encoding_round_trips_without_collisions(spark):
    ids = [
        UUID,
        UUID.upper(),
        UUID + "\n",
        UUID.replace("-", ""),
        "",
        None,
        "é" * 8,
        "x" * 15,
        "x" * 15 + "\0",
    ]
    encoded_df = encode_ids(
        spark.createDataFrame([(value,) for value in ids], "id string"), ["id"]
    )
    assert len(encoded_df.first().id) == 16 and encoded_df.distinct().count() == len(
        ids
    )
    assert [row.id for row in decode_ids(encoded_df, ["id"]).collect()] == ids


def test_row_digest_distinguishes_nulls_field_boundaries_and_microseconds(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", "null"),
        ("a", ""),
        ("", "a"),
        ('a","', ""),
        ("a", '","'),
    ]
    df = spark.createDataFrame(
        [(*pair, n) for pair in pairs for n in (1, 2, 2)], "a string, b string, n int"
    )
    timestamped_df = df.selectExpr(
        "a", "b", "to_timestamp_ntz(concat('2025-03-09 02:30:00.00000', n)) AS time"
    )
    assert timestamped_df.select(
        row_digest(timestamped_df.columns)
    ).distinct().count() == 2 * len(pairs)


@pytest.mark.parametrize(
    "nr_words, nr_compared", [(dedup.FILTER_WORDS, range(20, 22)), (1, range(50, 1000))]
)
def test_dedup_compares_only_candidate_duplicates(
    large, output, monkeypatch, nr_words, nr_compared
):
    large.range(1010).selectExpr("nullif(id % 1000, 0) AS key", "id").write.parquet(
        output
    )
    compared_counts = []
    first_per_key = dedup.first_per_key

    def first_per_key_spy(df, *args):
        compared_counts.append(df.count())
        return first_per_key(df, *args)

    monkeypatch.setattr(dedup, "FILTER_WORDS", nr_words)
    monkeypatch.setattr(dedup, "first_per_key", first_per_key_spy)
    deduplicated_df = dedup.first_per_mostly_unique_key(
        large.read.parquet(output), "key", "id"
    )
    assert sorted(row.id for row in deduplicated_df.collect()) == list(range(1000))
    assert sum(compared_counts) in nr_compared


@pytest.mark.parametrize(
    "name", ["stg_sessions", "int_valid_searches", "fct_bookings", "fct_sessions"]
)
def test_large_and_small_source_plans_return_same_rows(
    spark, large, awkward_folder, name
):
    small_plan_df, large_plan_df = (
        Models(Sources(session, awkward_folder).after_load())[name]
        for session in (spark, large)
    )
    assert collect_sorted_rows(large_plan_df) == collect_sorted_rows(small_plan_df)


def test_large_searches_are_not_materialized_for_size_estimation(large, awkward_folder):
    assert any(
        "raw_searches" in file
        for file in open_models(large, awkward_folder)[
            "int_valid_searches"
        ].inputFiles()
    )


def test_weekly_model_is_written_compressed_without_extra_shuffle(
    spark, awkward_folder, output
):
    sessions_df = open_models(spark, awkward_folder)["int_valid_sessions"]
    with shuffles(spark) as exchanges:
        stored_df = (
            MODELS["int_valid_sessions"]
            .table(spark, output)
            .replace(sessions_df)
            .read()
        )
    assert exchanges and not any(
        "week_started" in partitioning for partitioning, _ in exchanges
    )
    assert all(
        file.endswith(".zstd.parquet") for file in stored_df.inputFiles()
    ) and collect_sorted_rows(stored_df) == collect_sorted_rows(sessions_df)
