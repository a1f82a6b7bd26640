"""Tests that approximate reports match exact results within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta
from math import ceil, floor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from seclog.operators import sketches
from seclog.plans import analytics, streams
from tests.helpers import read_parquet_rows


def assert_near_quantile(estimate, values, quantile, rank_error):
    values, n = sorted(values), len(values)
    min_rank = max(1, floor((quantile - rank_error) * n))
    max_rank = min(n, ceil((quantile + rank_error) * n))
    assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def read_event_history(data_dir, *non_null_columns):
    rows = read_parquet_rows(data_dir, "event_history")
    return [
        row
        for row in rows
        if all(row[column] is not None for column in non_null_columns)
    ]


def test_latency_p95(spark, data_dir):
    latencies = {row["sourcetype"]: [] for row in read_event_history(data_dir)}
    for row in read_event_history(data_dir, "latency_ms"):
        latencies[row["sourcetype"]].append(row["latency_ms"])
    actual = dict(analytics.latency_p95_by_sourcetype(spark, data_dir).collect())
    assert actual.keys() == latencies.keys()
    for sourcetype, values in latencies.items():
        if values:
            assert_near_quantile(actual[sourcetype], values, 0.95, 0.005)
        else:
            assert actual[sourcetype] is None
    estimates = [estimate for estimate in actual.values() if estimate is not None]
    assert estimates == sorted(estimates, reverse=True)


def test_streaming_daily_latency_p95(spark, data_dir):
    latencies = defaultdict(list)
    for row in read_event_history(data_dir, "event_ts", "latency_ms"):
        latencies[row["event_ts"].date(), row["sourcetype"]].append(row["latency_ms"])
    actual = streams.stream_latency_p95(spark, data_dir).collect()
    assert Counter(row[:3] for row in actual) == {
        (*key, len(v)): 1 for key, v in latencies.items()
    }
    for row in actual:
        assert_near_quantile(row.p95_latency_ms, latencies[row[:2]], 0.95, 0.01)


def test_latency_rollup(spark, data_dir):
    latencies = defaultdict(list)
    for row in read_event_history(data_dir, "host", "event_ts", "latency_ms"):
        day = row["event_ts"].date()
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", None),
        ):
            latencies[row["host"], *period].append(row["latency_ms"])
    actual = analytics.approx_latency_rollup(spark, data_dir).collect()
    assert Counter(row[:4] for row in actual) == {
        (*key, len(v)): 1 for key, v in latencies.items()
    }
    for row in actual:
        for estimate, quantile in zip(row[4:], (0.5, 0.95, 0.99)):
            assert_near_quantile(estimate, latencies[row[:3]], quantile, 0.02)


def test_distinct_actors(spark, data_dir):
    rows = read_event_history(data_dir, "event_ts")
    actual = analytics.approx_distinct_actors(spark, data_dir).collect()
    assert dict(row[:2] for row in actual) == Counter(
        row["event_ts"].date() for row in rows
    )
    for daily_row in actual:
        for suffix, window_days in (("", 1), ("_7d", 7)):
            window_rows = [
                r
                for r in rows
                if 0 <= (daily_row.event_date - r["event_ts"].date()).days < window_days
            ]
            for metric, column in (("addresses", "src_ip"), ("users", "user_name")):
                exact_count = len({row[column] for row in window_rows} - {None})
                assert (
                    abs(daily_row[metric + suffix] - exact_count) <= 0.05 * exact_count
                )


def assert_heavy_hitters(actual, exact_counts):
    total = sum(exact_counts.values())
    estimates = {row.field_value: row.estimated_events for row in actual}
    assert {row.total for row in actual} <= {total}
    assert {
        value for value, n in exact_counts.items() if n >= 0.002 * total
    } <= estimates.keys()
    for value, estimate in estimates.items():
        assert exact_counts[value] >= 0.001 * total
        assert abs(estimate - exact_counts[value]) <= 0.001 * total


def test_heavy_hitters(spark, data_dir):
    actual = analytics.approx_heavy_hitters(spark, data_dir).collect()
    for column in ("src_ip", "user_name", "uri"):
        exact_counts = Counter(
            row[column] for row in read_event_history(data_dir, column)
        )
        assert_heavy_hitters(
            [row for row in actual if row.field_name == column], exact_counts
        )


@pytest.mark.parametrize("fan_in", [512, 2])
def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch, fan_in
):
    monkeypatch.setattr(sketches, "_MERGE_FAN_IN", fan_in)
    uri_expr = "if(id % 500 = 0, 'on the limit', if(id % 1100 = 1, 'rare', string(id)))"
    events_df = spark.range(1_100_000, numPartitions=16).selectExpr(
        f"{uri_expr} AS uri"
    )
    exact_counts = {"on the limit": 2200, "rare": 1000} | dict.fromkeys(
        range(1_096_800), 1
    )
    assert_heavy_hitters(
        sketches.heavy_hitters(events_df, ["uri"]).collect(), exact_counts
    )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    row_count = 600_000
    events_df = spark.range(row_count).selectExpr(
        "timestampadd(DAY, id % 3, TIMESTAMP_NTZ '2025-03-03') AS event_ts",
        "'a' AS host",
        "id AS latency_ms",
        "string(id) AS src_ip",
        "string(id div 3) AS user_name",
    )
    summaries_df = sketches.latency_summaries(events_df)
    assert summaries_df.agg(F.max(length("sketch"))).first()[0] < 16_000
    overall = sketches.latency_rollup(summaries_df).where("grain = 'all'").first()
    for estimate, quantile in zip(overall[4:], (0.5, 0.95, 0.99)):
        assert_near_quantile(estimate, range(row_count), quantile, 0.02)
    last_day = max(sketches.distinct_actors(events_df).collect())
    assert abs(last_day.addresses_7d / row_count - 1) < 0.05
    assert abs(last_day.users_7d / (row_count / 3) - 1) < 0.05
