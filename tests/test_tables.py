"""Tables apply each batch exactly once despite crashes; layers manage only their own tables."""

import time
from datetime import date

import pyarrow.parquet as pq
import pytest

from seclog.schemas import DATE, EVENTS, NUMBER, build_schema
from seclog.sources import locks
from seclog.sources.folders import SharedPath, materialize, scratch_scope
from seclog.sources.layers import Layers
from seclog.sources.tables import Table
from tests.helpers import (
    SimulatedCrash,
    at,
    events,
    create_df,
    simulate_crash,
    write_files,
)

SCHEMA = build_schema(n=NUMBER, day=DATE)
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
ROWS = [(1, MONDAY), (2, TUESDAY), (3, None)]


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), SCHEMA, "day")


def read_sorted_rows(table, days=None):
    return sorted(table.read(days).collect())


def test_append_is_idempotent(spark, table):
    assert read_sorted_rows(table) == []
    for batch_id in ("first", "first"):
        table.append(create_df(spark, SCHEMA, ROWS), batch_id)
    assert read_sorted_rows(table) == ROWS
    assert read_sorted_rows(table, {MONDAY, None}) == [ROWS[0], ROWS[2]]
    assert read_sorted_rows(table, set()) == []


@pytest.mark.parametrize("move", range(1, 6))
def test_retry_completes_interrupted_append(spark, table, move):
    with simulate_crash(SharedPath, "move_to", move), pytest.raises(SimulatedCrash):
        table.append(create_df(spark, SCHEMA, ROWS), "first")
    table.append(create_df(spark, SCHEMA, ROWS), "first")
    assert read_sorted_rows(table) == ROWS


@pytest.mark.parametrize("call", range(1, 4))
@pytest.mark.parametrize("operation", ["move_to", "remove"])
def test_interrupted_rewrite_is_applied_exactly_once(spark, table, operation, call):
    def increment_monday_and_clear_null_partition():
        table.recover()
        incremented_df = table.read({MONDAY}).selectExpr("n + 10 AS n", "day")
        table.rewrite(incremented_df, "second", {MONDAY, None})

    table.append(create_df(spark, SCHEMA, ROWS), "first")
    with simulate_crash(SharedPath, operation, call), pytest.raises(SimulatedCrash):
        increment_monday_and_clear_null_partition()
    increment_monday_and_clear_null_partition()
    assert read_sorted_rows(table) == [(2, TUESDAY), (11, MONDAY)]


@pytest.mark.parametrize("day_column", [None, "day"])
def test_writer_deletes_only_its_own_files(spark, tmp_path, day_column):
    Table(spark, str(tmp_path), SCHEMA, day_column).append(
        create_df(spark, SCHEMA, ROWS), "earlier"
    )
    table = Table(spark, str(tmp_path), SCHEMA, day_column)
    for n in (10, 20):
        table.overwrite(create_df(spark, SCHEMA, [(n, MONDAY)]))
    assert read_sorted_rows(table) == [(20, MONDAY)]
    on_disk = [
        pq.ParquetFile(file).read()["n"] for file in tmp_path.rglob("part-*.parquet")
    ]
    assert sorted(n.as_py() for column in on_disk for n in column) == [1, 2, 3, 20]


@pytest.mark.parametrize("move", range(1, 5))
def test_overwrite_is_atomic_for_readers(spark, tmp_path, move):
    def open_table():
        return Table(spark, str(tmp_path), SCHEMA)

    open_table().append(create_df(spark, SCHEMA, ROWS), "earlier")
    with simulate_crash(SharedPath, "move_to", move), pytest.raises(SimulatedCrash):
        open_table().overwrite(create_df(spark, SCHEMA, ROWS[:1]))
    assert read_sorted_rows(open_table()) == (ROWS if move == 1 else ROWS[:1])


def test_writer_waits_for_other_application_lease_to_expire(
    table, tmp_path, monkeypatch
):
    monkeypatch.setattr(locks, "LEASE_SECONDS", 2)
    start_time = time.time()
    write_files(tmp_path, {"journal/writer": "another application"})
    with table.writing():
        assert time.time() - start_time > 1.9
        time.sleep(2)
        assert (table.path / "journal/writer").age_seconds() < 1.5
    assert not (tmp_path / "journal/writer").exists()


def test_replace_files_rejects_paths_outside_table(spark, table):
    for path in ("file:/elsewhere/data/a.parquet", f"{table.data}/../../a.parquet"):
        with pytest.raises(ValueError):
            table.replace_files([path], create_df(spark, SCHEMA, ROWS), "first")


def test_date_filter_prunes_partitions(spark, layers):
    timestamps = [at(0), at(86_400), None]
    layers.events().append(
        events(spark, *({"event_ts": ts} for ts in timestamps)), "first"
    )
    partition_df = layers.events().read({at(0).date()})
    assert partition_df.columns == EVENTS.names and len(partition_df.inputFiles()) == 1
    sql_df = spark.sql(
        f"FROM {layers.curated}.events |> WHERE event_date = '{at(0).date()}'"
    )
    assert [row.event_ts for row in sql_df.collect()] == timestamps[:1]
    assert len(sql_df.inputFiles()) == 1


@pytest.mark.parametrize("batch", ["", "../up", "_hidden", "a/b"])
def test_append_rejects_unsafe_batch_ids(spark, table, batch):
    with pytest.raises(ValueError):
        table.append(create_df(spark, SCHEMA, ROWS), batch)


def test_materialized_data_stays_in_checkpoint_dir_until_scope_exits(spark):
    with scratch_scope():
        file = SharedPath(spark, materialize(spark.range(3)).inputFiles()[0])
        assert file.exists() and spark.conf.get("spark.checkpoint.dir") in str(file)
    assert not file.exists()


def test_layer_table_writes_are_visible_in_sql(spark, layers):
    count_sql = f"SELECT count(*) FROM {layers.curated}.events"
    table = layers.events()
    assert spark.sql(count_sql).first()[0] == 0
    table.append(events(spark, {"host": "a"}, {"host": "b"}), "first")
    assert spark.sql(count_sql).first()[0] == 2
    table.overwrite(events(spark, {"host": "c"}))
    assert spark.sql(count_sql).first()[0] == 1


def test_table_missing_from_catalog_is_reregistered(spark, layers):
    layers.events().append(events(spark, {"host": "a"}), "first")
    spark.sql(f"DROP TABLE {layers.curated}.events")
    assert layers.events().read().count() == 1


def test_drop_removes_both_layers_and_is_idempotent(spark, layers):
    layers.events().append(events(spark, {"host": "a"}), "first")
    for _ in range(2):
        layers.drop()
        assert not any(map(spark.catalog.databaseExists, (layers.raw, layers.curated)))
    assert layers.events().read().isEmpty()
    assert layers.events().batches() == set()
    assert spark.read.parquet(f"{layers.root}/_retired/*/events/data").count() == 1


def test_drop_rejects_tables_and_databases_owned_by_others(spark, layers, tmp_path):
    layers.events().append(events(spark, {"host": "a"}), "first")
    layers.create()
    spark.range(1).write.saveAsTable(f"{layers.raw}.notes")
    with pytest.raises(ValueError, match="notes"):
        layers.drop()
    with pytest.raises(ValueError, match="exists"):
        Layers(spark, str(tmp_path), layers.raw, layers.curated).drop()
    assert layers.events().read().count() == 1


def test_layer_names_must_be_identifiers(spark, tmp_path):
    with pytest.raises(ValueError):
        Layers(spark, str(tmp_path), raw="raw; DROP DATABASE x")
