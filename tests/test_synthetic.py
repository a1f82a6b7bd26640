"""Synthetic events are reproducible and match the specified value ranges and distributions."""

from collections import Counter
from datetime import timezone

import pytest
from pyspark.sql.functions import col, floor

from seclog.schemas import SOURCE_EVENTS
from seclog.session import override_settings
from seclog.sources.datasets import read_table
from seclog.sources.synthetic import CHOICES, generate_events, generate_like
from tests.helpers import START, to_multiset, run_sql


@pytest.fixture(scope="module")
def generated(spark):
    return generate_events(spark, now=START).toArrow().to_pydict()


def test_events_depend_on_seed_but_not_partitioning(spark):
    def generate(seed, num_partitions):
        with override_settings(
            spark, {"spark.sql.leafNodeDefaultParallelism": num_partitions}
        ):
            return to_multiset(generate_events(spark, 200, seed, START))

    assert generate(1, 1) == generate(1, 7) != generate(2, 7)


def test_category_frequencies_match_weights(generated):
    assert list(generated) == SOURCE_EVENTS.names
    for column, values in CHOICES.items():
        weights = Counter(values)
        expected = {
            value: 12_000 * weight / weights.total()
            for value, weight in weights.items()
        }
        assert Counter(generated[column]) == pytest.approx(expected, rel=0.1)


def test_values_respect_inclusive_bounds(generated):
    assert set(generated["host"]) == {f"host-{n}" for n in range(1, 61)}
    assert set(generated["user_name"]) == {f"user{n}" for n in range(1, 801)}
    octets = zip(*(map(int, src_ip.split(".")) for src_ip in generated["src_ip"]))
    assert [(min(part), max(part)) for part in octets] == [
        (1, 255),
        (0, 255),
        (0, 255),
        (1, 254),
    ]
    assert all(200 <= size <= 50_000 for size in generated["bytes_out"])
    assert all(5 <= latency <= 6000 for latency in generated["latency_ms"])
    now = int(START.replace(tzinfo=timezone.utc).timestamp())
    assert all(
        now - 86_400 <= timestamp < now + 1 for timestamp in generated["time_epoch"]
    )
    assert len({timestamp % 1 for timestamp in generated["time_epoch"]}) == 1000


def test_columns_are_independent(generated):
    assert (
        len(
            set(
                zip(generated["event"], generated["http_status"], generated["severity"])
            )
        )
        == 120
    )


def test_generate_like_matches_hourly_volume(spark, data_dir):
    synthetic_df = generate_like(read_table(spark, data_dir, "event_history"))
    hours_df = synthetic_df.select(floor(col("time_epoch") / 3600))
    reference_sql = "SELECT floor(epoch(event_ts) / 3600)::BIGINT FROM event_history"
    assert to_multiset(hours_df) == to_multiset(run_sql(data_dir, reference_sql))


def test_generates_all_rows_when_hourly_volume_exceeds_chunk_size(spark):
    history_df = spark.range(250_001).selectExpr(
        "TIMESTAMP_NTZ '2025-03-09 02:30:00' AS event_ts"
    )
    assert generate_like(history_df).distinct().count() == 250_001
