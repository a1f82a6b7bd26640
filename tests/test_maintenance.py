"""Test that incremental jobs produce the same tables when rerun, reordered or interrupted."""

from itertools import permutations

import pytest

from seclog.operators import curation, merging
from seclog.operators.compaction import compact, list_data_files
from seclog.operators.landing import refresh
from seclog.operators.reports import status_counts
from seclog.operators.retention import Archive
from seclog.plans.ingest import compact_landing
from seclog.schemas import LANDING
from seclog.sources.folders import SharedPath
from seclog.sources.load_tables import LandingTable
from seclog.sources.tables import Table
from tests.helpers import (
    SimulatedCrash,
    at,
    to_multiset,
    events,
    create_df,
    simulate_crash,
    run_sql,
    write_files,
)
from tests.odd_data import SECONDS_PER_DAY


def load(name, seconds, *hosts):
    return [
        (at(seconds), name, n + 1, f'{{"host":"{host}"}}')
        for n, host in enumerate(hosts)
    ]


def collect_hosts(df):
    return "".join(sorted(row.host for row in df.collect()))


def append_landing_batch(layers, batch_id, rows):
    layers.landing().append(create_df(layers.spark, LANDING, rows), batch_id)


def test_curates_late_committed_load(text_layers):
    append_landing_batch(text_layers, "first", load("x", 10, "a", "a"))
    curation.replace_curated(text_layers.landing().read(), text_layers)
    append_landing_batch(
        text_layers,
        "second",
        load("y", 5, "b") + load("z", 10, "c") + load("x", 20, "d"),
    )
    for _ in range(2):
        assert collect_hosts(curation.append_new_loads(text_layers)) == "aabcd"


def test_curates_only_new_loads_from_compacted_batch(text_layers):
    append_landing_batch(text_layers, "first", load("x", 10, "a", "b"))
    curation.append_new_loads(text_layers)
    append_landing_batch(text_layers, "second", load("x", 20, "c"))
    compact(text_layers.landing())
    append_landing_batch(text_layers, "third", load("y", 30, "d"))
    assert collect_hosts(curation.append_new_loads(text_layers)) == "abcd"


# A batch commit makes four moves: journal entry, data, ledger entries, then journal entry again.
@pytest.mark.parametrize("move", range(1, 5))
def test_interrupted_append_creates_no_duplicates(text_layers, move):
    append_landing_batch(text_layers, "first", load("x", 10, "a", "b"))
    with simulate_crash(SharedPath, "move_to", move), pytest.raises(SimulatedCrash):
        curation.append_new_loads(text_layers)
    append_landing_batch(text_layers, "second", load("y", 20, "c"))
    assert collect_hosts(curation.append_new_loads(text_layers)) == "abc"


@pytest.mark.parametrize("move", range(1, 7))
def test_interrupted_replace_leaves_complete_table(text_layers, move):
    append_landing_batch(text_layers, "first", load("x", 10, "a"))
    curation.append_new_loads(text_layers)
    append_landing_batch(text_layers, "second", load("y", 20, "b"))
    with simulate_crash(SharedPath, "move_to", move), pytest.raises(SimulatedCrash):
        curation.replace_curated(text_layers.landing().read(), text_layers)
    assert collect_hosts(text_layers.events().read()) == ("a" if move == 1 else "ab")
    assert collect_hosts(curation.append_new_loads(text_layers)) == "ab"


@pytest.mark.parametrize("move", [1, 2, 3, 5])
def test_compaction_preserves_rows_and_ledger_after_crash(text_layers, tmp_path, move):
    append_landing_batch(text_layers, "first", load("x", 10, "a", "b"))
    append_landing_batch(text_layers, "second", load("y", 20, "c"))
    table = text_layers.landing()
    rows = to_multiset(table.read())
    loads = to_multiset(table.loads())
    with simulate_crash(SharedPath, "move_to", move), pytest.raises(SimulatedCrash):
        compact(table)
    assert to_multiset(table.read()) == rows
    compact(table)
    (compacted_file,) = table.read().inputFiles()
    compact(table)
    refresh(write_files(tmp_path, {"x": "1", "y": "2"}), table)
    assert (to_multiset(table.read()), to_multiset(table.loads())) == (rows, loads)
    assert table.read().inputFiles() == [compacted_file]
    assert collect_hosts(curation.append_new_loads(text_layers)) == "abc"


def test_compaction_skips_large_files(spark, tmp_path):
    table = LandingTable(spark, str(tmp_path), LANDING)
    table.append(
        create_df(spark, LANDING, load("x", 0, *range(5000))).coalesce(1), "large"
    )
    (large_file,) = list_data_files(table).collect()
    for name in "abc":
        table.append(create_df(spark, LANDING, load(name, 0, name)), name)
    compact(table, target_bytes=large_file.size_bytes)
    files = list_data_files(table).collect()
    assert len(files) == 2 and large_file in files and table.read().count() == 5003


def test_compacted_table_matches_landed_rows(spark, data_dir):
    compacted = compact_landing(spark, data_dir).toArrow()
    assert to_multiset(compacted.select(LANDING.names)) == to_multiset(
        run_sql(data_dir, "FROM landed_events")
    )
    hours = run_sql(
        data_dir, "SELECT DISTINCT date_trunc('hour', ingest_ts) FROM landed_events"
    )
    for files_before, files_after, small_files in to_multiset(
        compacted.drop(LANDING.names)
    ):
        assert files_before >= len(hours) and files_after == small_files == 1


def test_backfills_missing_ledger(spark, tmp_path):
    df = create_df(spark, LANDING, load("x", 0, "a", "b"))
    Table(spark, str(tmp_path), LANDING).append(df, "old")
    assert LandingTable(spark, str(tmp_path), LANDING).loads().collect() == [
        ("x", at(0), 2)
    ]


@pytest.mark.parametrize("order", list(permutations(range(3))))
def test_merge_keeps_latest_load_regardless_of_arrival_order(spark, tmp_path, order):
    batches = [
        load("x", 0, "a", "b", "c"),
        load("x", SECONDS_PER_DAY, "d", "e") + load("y", SECONDS_PER_DAY, "f"),
        load("x", 2 * SECONDS_PER_DAY, "g"),
    ]
    current_table = merging.current_landing(spark, str(tmp_path))
    for n in (*order, order[0]):
        merging.merge_loads(current_table, create_df(spark, LANDING, batches[n]))
    assert collect_hosts(curation.curate(current_table.read())) == "fg"


def test_retried_batch_is_not_double_counted(spark, tmp_path):
    def merge_batch(batch_id, *rows):
        batch_df = events(
            spark, *({"event_ts": ts, "http_status": status} for ts, status in rows)
        )
        merging.add_counts(trend_table, status_counts(batch_df), batch_id)

    trend_table = Table(spark, str(tmp_path), merging.STORED_TREND)
    merge_batch("first", (None, 401), (at(1), 403))
    with simulate_crash(Table, "_take_out"), pytest.raises(SimulatedCrash):
        merge_batch("second", (None, 401), (at(2), 429))
    for _ in range(2):
        merge_batch("second", (None, 401), (at(2), 429))
    expected = [
        (None, 401, 2, "updated"),
        (at(0), 403, 1, "kept"),
        (at(0), 429, 1, "inserted"),
    ]
    assert to_multiset(trend_table.read()) == dict.fromkeys(expected, 1)


@pytest.mark.parametrize("stop", [("_publish", 1), ("rewrite", 1), ("_publish", 2)])
def test_retention_counts_each_event_once_despite_crashes_and_late_data(
    spark, tmp_path, stop
):
    def add_batch(batch_id, *days):
        timestamps = [
            None if day is None else at(day * SECONDS_PER_DAY) for day in days
        ]
        archive.add(
            events(spark, *({"event_ts": ts, "bytes_out": 10} for ts in timestamps)),
            batch_id,
        )

    archive = Archive(spark, str(tmp_path))
    add_batch("first", 0, 0, 1, 2, None)
    with simulate_crash(Table, *stop), pytest.raises(SimulatedCrash):
        archive.expire(retention_days=2)
    assert sum(row.events for row in archive.report().collect()) == 5
    add_batch("late", 0)
    for _ in range(2):
        archive.expire(retention_days=2)
        assert archive.detail.read().count() == 3
        totals = archive.report().where("tier = 'totals'").collect()
        assert totals == [(at(0).date(), None, "totals", 3, 30)]
