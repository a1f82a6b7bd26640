"""Test the physical plan properties that queries need to scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, spark_partition_id

from seclog import plans
from seclog.functions.evaluation import isin_strings
from seclog.operators.classification import classify
from seclog.operators.curation import curate
from seclog.operators.joins import lookup_join, salted_lookup_join
from seclog.operators.ranking import add_global_row_number
from seclog.operators.reports import status_counts
from seclog.session import override_settings
from seclog.sources.datasets import read_table
from tests.helpers import final_plan

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which two thirds of the rows share one key."""
    return spark.range(300_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, id, 0) AS key"
    )


def test_status_trend_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = final_plan(plans.analytics.suspicious_status_trend(spark, sample_dir))
    assert "PushedFilters: [In(http_status, [401,403,429])]" in plan
    assert "ReadSchema: struct<event_ts:timestamp_ntz,http_status:bigint>" in plan


def test_filename_filter_skips_unmatched_parquet_row_groups(spark, tmp_path):
    # Filenames interleave across the eight loads, so min/max statistics alone would prune nothing.
    filename_expr = (
        "format_string('relay-%02d/load-%d', id % 50, id div 1000) AS filename"
    )
    spark.range(8000, numPartitions=8).selectExpr(filename_expr).write.parquet(
        str(tmp_path / "landed")
    )
    predicate = isin_strings("filename", [f"relay-{n:02}/load-3" for n in range(50)])
    df = spark.read.parquet(str(tmp_path / "landed")).where(predicate)
    assert len(df.collect()) == 1000
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 1000


@pytest.mark.parametrize(
    "name", ["top_source_ips", "latest_ingested", "latest_classified"]
)
def test_top_n_queries_avoid_global_sort(spark, sample_dir, name):
    plan = final_plan(plans.queries()[name](spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "daily_top_source_ips",
        "summary_by_sourcetype",
        "message_field_values",
        "threat_digest",
    ],
)
def test_top_n_per_group_applies_limit_before_shuffle(spark, sample_dir, name):
    plan = final_plan(plans.queries()[name](spark, sample_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "threat_mix",
        "incident_summary",
        "watchlist_matches",
        "suspicious_by_team",
        "status_spikes",
    ],
)
def test_queries_avoid_python_udfs_and_non_equi_joins(spark, sample_dir, name):
    plan = final_plan(plans.queries()[name](spark, sample_dir))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_filters_do_not_repeat_parsing_or_classification(spark, sample_dir):
    landed_df, history_df = (
        read_table(spark, sample_dir, n) for n in ("landed_events", "event_history")
    )
    assert final_plan(status_counts(curate(landed_df))).count("parseJson") == 1
    labeled_df = classify(history_df, col("event"), ["session", "charge"])
    assert final_plan(labeled_df.where("top_label = 'charge'")).count("lower(") == 1


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_between_aggregations_splits_skewed_partition(spark, lopsided, how):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with override_settings(spark, NO_BROADCAST_CONF | skew_conf):
        joined_df = lookup_join(lopsided, lopsided.groupBy("key").count(), ["key"], how)
        assert "skew=true" in final_plan(joined_df.agg(F.sum("id")))


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_lookup_join_distributes_hot_key_across_partitions(
    spark, lopsided, hot_key
):
    df = lopsided.replace(0, hot_key, "key")
    counts_df = df.dropna().groupBy("key").count().withColumn("double", 2 * col("key"))
    with override_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = salted_lookup_join(df, counts_df, "key", "count").where(
            "double <=> 2 * key"
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 120_000


def test_global_row_number_distributes_ties_across_range_partitions(spark, lopsided):
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = add_global_row_number(lopsided.select("key"), [asc("key")], "seq")
        assert (
            numbered_df.where("key = 0").select(spark_partition_id()).distinct().count()
            > 3
        )
    table = numbered_df.orderBy("seq").toArrow().to_pydict()
    assert table["seq"] == list(range(1, 300_001)) and table["key"] == sorted(
        table["key"]
    )
