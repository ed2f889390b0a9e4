"""Test the operators against brute-force implementations, using synthetic data with ties, nulls and one hot key."""

import random
import statistics
from collections import Counter
from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from rentmart.operators import skew
from rentmart.operators.asof import forward_fill, asof_join
from rentmart.operators.components import connected_components
from rentmart.operators.dedup import latest_per_key
from rentmart.operators.joins import lookup_join
from rentmart.operators.ranks import exact_median, rank_table
from rentmart.operators.rolling import trailing_count
from rentmart.operators.sessionize import (
    aggregate_activity_cells,
    merge_cells_into_visits,
)
from rentmart.operators.timeline import sum_active_spans_by_day, fill_gaps
from rentmart.operators.upsert import delete_insert
from tests.support.compare import collect_by_key, collect_records

START = datetime(2025, 3, 9)
DAY = timedelta(days=1)


def make_dataframe(spark, columns, rows):
    table = pa.table(dict(zip(columns.split(), zip(*rows))))
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


@pytest.fixture
def events():
    """Return (id, key, time) tuples at whole minutes, with up to one microsecond of jitter."""
    rng = random.Random(7)
    offsets = (
        timedelta(minutes=rng.randrange(400), microseconds=rng.choice((0, 1)))
        for _ in range(500)
    )
    return [
        (event_id, rng.choice("aaabcd"), START + offset)
        for event_id, offset in enumerate(offsets)
    ]


def test_latest_per_key_ranks_nulls_last_and_removes_duplicates(spark):
    df = make_dataframe(
        spark,
        "key time",
        [("a", None), ("a", 1), ("a", 2), ("a", 2), ("b", None), ("b", None)],
    )
    assert collect_by_key(latest_per_key(df, "key", "time"), "key", "time") == {
        "a": 2,
        "b": None,
    }


def test_delete_insert_preserves_duplicates_in_target_and_batch(spark):
    target_df = make_dataframe(
        spark, "key value", [("a", 1), ("a", 1), ("b", 2), ("b", 3)]
    )
    batch_df = make_dataframe(spark, "key value", [("b", 4), ("b", 4), ("c", 5)])
    assert sorted(delete_insert(target_df, batch_df, "key").collect()) == [
        ("a", 1),
        ("a", 1),
        ("b", 4),
        ("b", 4),
        ("c", 5),
    ]


@pytest.mark.parametrize("is_large", [False, True])
def test_trailing_count(spark, is_large, events, monkeypatch, capsys):
    """A third of the rows form a burst at the end of a time slice, which is counted in cells for large inputs."""
    if is_large:
        spark = spark.newSession()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.shuffle.partitions", "16")
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 0.4)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    window_duration = timedelta(minutes=5)
    offsets = (0, 0, 0, 1, 99_999, 100_000, 7_000_000, 120_000_000)
    events += [
        (500 + n, "a", START + timedelta(minutes=27, microseconds=offsets[n % 8]))
        for n in range(250)
    ]
    df = make_dataframe(spark, "id key time", events)
    counts_df = trailing_count(
        df,
        "key",
        "time",
        window_duration,
        "n",
        "id",
        among=make_dataframe(spark, "key", "abc"),
    )
    assert collect_by_key(counts_df, "id", "n") == {
        event_id: sum(
            key == other_key and time - window_duration <= other_time <= time
            for _, other_key, other_time in events
        )
        for event_id, key, time in events
        if key != "d"
    }
    counts_df.explain()
    assert ("_step" in capsys.readouterr().out) == is_large


def test_forward_fill_across_range_partitions(spark, events):
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "30")
    rows = [
        (event_id, key, time, event_id if event_id % 23 == 0 else None)
        for event_id, key, time in events
    ]
    expected, last_values = {}, {}
    for event_id, key, _, value in sorted(rows, key=lambda row: row[2], reverse=True):
        expected[event_id] = last_values.get(key)
        last_values[key] = last_values.get(key) if value is None else value
    filled_df = forward_fill(
        make_dataframe(spark, "id key time value", rows),
        "key",
        [desc("time"), "id"],
        "value",
        "last",
    )
    assert len(filled_df.inputFiles()) == 30
    assert collect_by_key(filled_df, "id", "last") == expected


def test_visits_end_after_inactivity_gap(spark, events):
    gap, expected = timedelta(minutes=4), []
    for key, time in sorted((key, time) for _, key, time in events):
        same_key = bool(expected) and expected[-1][0] == key
        if not same_key or time - expected[-1][3] > gap:
            expected.append(
                [key, expected[-1][1] + 1 if same_key else 1, time, time, 0]
            )
        expected[-1][3:] = time, expected[-1][4] + 1
    cells_df = aggregate_activity_cells(
        make_dataframe(spark, "id key time", events),
        "key",
        "time",
        gap,
        {"n": F.count("*")},
    )
    assert (
        sorted(
            list(visit.values())
            for visit in collect_records(merge_cells_into_visits(cells_df, "key", gap))
        )
        == expected
    )


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_asof_join_returns_last_known_quote(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(3)
    start_date = date(1969, 6, 1)
    quotes = [
        ("often", start_date + rng.randrange(300) * DAY, rng.randrange(99))
        for _ in range(200)
    ]
    quotes += [
        ("rarely", start_date + days * DAY, days) for days in (10, 73, 137, 202)
    ] + [("rarely", date.max, 0)]
    keys = ("often", "rarely", "never", None)
    rows = [
        (row_id, keys[row_id % 4], start_date + (row_id // 4 - 5) * DAY)
        for row_id in range(1600)
    ]

    def get_expected_quote(key, day):
        candidates = [
            (quote_date, value)
            for quote_key, quote_date, value in quotes
            if quote_key == key and quote_date <= day
        ]
        return max(candidates)[1] if candidates else None

    joined_df = asof_join(
        make_dataframe(spark, "id key day", rows),
        col("key"),
        col("day"),
        make_dataframe(spark, "k d value", quotes),
        "id",
    )
    assert collect_by_key(joined_df, "id", "value") == {
        row_id: get_expected_quote(key, day) for row_id, key, day in rows
    }


@pytest.fixture
def skewed(spark_without_broadcasts):
    """Return 60,000 rows (a third with one hot key, a sixth with a null key) and a lookup table of the even keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 1001 END AS key"
    df = spark_without_broadcasts.range(60_000, numPartitions=16).selectExpr(
        "id", key_expr
    )
    return df, spark_without_broadcasts.range(0, 1001, 2).selectExpr(
        "int(id) AS key", "id * 7 AS value"
    )


@pytest.mark.parametrize(
    "how, spread_by",
    [("left", "id"), ("inner", None), ("left_semi", None), ("left_anti", "id")],
)
def test_salted_lookup_join_matches_plain_join(skewed, how, spread_by):
    df, lookup_df = skewed
    salted_df = lookup_join(df, lookup_df, "key", how, spread_by)
    plain_df = df.join(lookup_df, "key", how)
    assert Counter(salted_df.collect()) == Counter(plain_df.collect())


def test_lookup_join_salts_only_hot_keys(skewed):
    df, lookup_df = skewed
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    df.sparkSession.conf.set(conf_key, "false")
    try:
        joined_df = lookup_join(df, lookup_df, "key", spread_by="id").select(
            "key", spark_partition_id()
        )
        partitions_per_key = Counter(row.key for row in joined_df.distinct().collect())
    finally:
        df.sparkSession.conf.unset(conf_key)
    assert {key for key, count in partitions_per_key.items() if count > 1} == {0, None}


def test_trailing_count_with_key_filter_reuses_salted_join_shuffle(skewed, capsys):
    df, lookup_df = skewed
    events_df = df.selectExpr(
        "*", "timestamp_ntz'2025-01-01' + make_dt_interval(0, 0, 0, id) AS time"
    )
    window_duration = timedelta(minutes=20)
    counts_df = trailing_count(
        events_df, "key", "time", window_duration, "n", "id", among=lookup_df
    )
    counts_df.explain()
    plan = capsys.readouterr().out
    assert (
        "_salt" in plan
        and plan.count("Exchange") - plan.count("BroadcastExchange") == 2
    )
    expected_df = trailing_count(
        events_df.where("key % 2 = 0"), "key", "time", window_duration, "n", "id"
    )
    assert collect_by_key(counts_df, "id", "n") == collect_by_key(
        expected_df, "id", "n"
    )


def test_ranks_and_medians_are_exact(spark):
    rng = random.Random(5)
    values_by_key = {
        "wide": [
            rng.choice((0, 0, -1, 1)) * rng.randrange(10 ** rng.randrange(1, 12))
            for _ in range(300)
        ],
        "narrow": [10**9 + rng.randrange(50) for _ in range(100)],
        "two": [1, 4],
        "one": [7],
    }
    df = make_dataframe(
        spark,
        "key value",
        [
            (key, value)
            for key, values in values_by_key.items()
            for value in [*values, None]
        ],
    )
    assert set(rank_table(df, "key", "value").collect()) == {
        (
            key,
            value,
            values.count(value),
            sum(other < value for other in values),
            len(values),
        )
        for key, values in values_by_key.items()
        for value in values
    }
    medians = collect_by_key(
        exact_median(df, "key", "value", "median"), "key", "median"
    )
    assert medians == {
        key: statistics.median(values) for key, values in values_by_key.items()
    }


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(9).sample(range(100), 100)
    edges = list(zip(chain, chain[1:])) + [(150, leaf) for leaf in range(100, 200)]
    edges += [(201, 202), (202, 200), (200, 201), (201, 200), (300, 300)]
    components = collect_by_key(
        connected_components(make_dataframe(spark, "a b", edges)), "node", "component"
    )
    assert components == {node: node // 100 * 100 for node in range(203)}


def test_missing_months_are_filled_with_zeros(spark):
    monthly_df = make_dataframe(
        spark, "month n", [(date(2024, 11, 1), 5), (date(2025, 2, 1), 7)]
    )
    assert [
        row.n
        for row in fill_gaps(monthly_df, "month", "month").orderBy("month").collect()
    ] == [5, 0, 0, 7]


def test_active_spans_are_summed_by_day(spark):
    start_date = date(2024, 2, 27)
    spans_df = make_dataframe(
        spark,
        "a b n",
        [
            (start_date, start_date + 3 * DAY, 1),
            (start_date + DAY, None, 10),
            (start_date, start_date, 100),
        ],
    )
    daily_totals = collect_by_key(
        sum_active_spans_by_day(spans_df, "a", "b", {"level": col("n")}),
        "dt_date",
        "level",
    )
    assert daily_totals == {
        start_date + days * DAY: total for days, total in enumerate([1, 11, 11, 10])
    }


def test_every_hot_key_is_salted_in_proportion_to_row_count(spark, monkeypatch):
    """With 40,000 tasks, all 1,500 regular keys count as hot. One additional key has a third of all rows."""
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(skew, "nr_tasks", lambda df: 40_000)
    df = spark.range(45_000).selectExpr("if(id < 30000, id % 1500, -1) AS key")
    salt_counts = sorted(
        row._nr_salts for row in skew.find_hot_keys(df, "key").keys.collect()
    )
    assert (
        len(salt_counts) == 1501 and salt_counts[0] > 1 and salt_counts[-1] > 40_000 / 3
    )


def test_long_date_range_is_generated_across_partitions(spark):
    spans_df = make_dataframe(
        spark, "since until", [(date(2025, 1, 1), date(2400, 1, 1))]
    )
    daily_df = sum_active_spans_by_day(
        spans_df, "since", "until", {"level": lit(1)}
    ).where("level > 0")
    partition_sizes = [
        row["count"] for row in daily_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == (date(2400, 1, 1) - date(2025, 1, 1)).days
        and max(partition_sizes) < sum(partition_sizes) / 2
    )
