"""Test event export, landing and curation, including reruns.

All input files, including the malformed ones, are synthetic.
"""

import gzip
import json
import os
from dataclasses import replace
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest

from seclog import flow
from seclog.errors import MalformedDocumentError, ReconciliationError, reconcile_counts
from seclog.functions.variants import to_json_text
from seclog.operators import curation, inspection, landing
from seclog.schemas import SOURCE_EVENTS, TEXT, Field
from seclog.sources import exports
from seclog.sources.datasets import read_table
from seclog.sources.layers import Layers
from seclog.sources.stage import restore_files
from tests.helpers import (
    at,
    to_multiset,
    events,
    create_df,
    capture_spark_events,
    write_files,
    write_tables,
)


def positions(layers):
    landed_df = layers.landing().read()
    return sorted(
        landed_df.select(
            "filename", "row_number", to_json_text(landed_df).alias("raw")
        ).collect()
    )


def test_envelope_nests_fields_preserves_values_and_omits_nulls(spark, tmp_path):
    time = Decimal("1741487400.120")
    event = {"time_epoch": time, "event": "a\nü", "user_name": "", "bytes_out": 5}
    source_df = create_df(spark, SOURCE_EVENTS, [event, {}]).coalesce(1)
    for _ in range(2):
        exports.export_json(
            exports.create_envelope_view(source_df, "outgoing"), str(tmp_path)
        )
    (file,) = tmp_path.glob("part-*")
    lines = file.read_text("utf-8").splitlines()
    assert [json.loads(line, parse_float=Decimal) for line in lines] == [
        {"time": time, "event": "a\nü", "fields": {"user": "", "bytes_out": 5}},
        {"fields": {}},
    ]
    assert (
        spark.sql("SELECT sum(envelope.fields.bytes_out) FROM outgoing").first()[0] == 5
    )


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    write_files(tmp_path, {"relay/chunk.json": "{}"})
    with pytest.raises(FileExistsError):
        exports.export_json(
            exports.create_envelope_view(create_df(spark, SOURCE_EVENTS, [{}])),
            str(tmp_path),
        )
    assert (tmp_path / "relay/chunk.json").exists()


def test_export_by_day_removes_stale_partitions(spark, odd_dir, tmp_path):
    history_df = read_table(spark, odd_dir, "event_history")
    exports.export_by_day(history_df, str(tmp_path))
    exports.export_by_day(history_df.where("event_ts IS NULL"), str(tmp_path))
    manifest = exports.daily_manifest(spark, str(tmp_path)).collect()
    assert {row.event_date for row in manifest} == {None}


def test_export_reads_each_event_once_and_probes_one_file(spark, tmp_path):
    rows = 2 * [
        {},
        *({"event_ts": at(day * 86_400), "user_name": ""} for day in range(12)),
    ]
    history_df = read_table(
        spark, write_tables(tmp_path, event_history=rows), "event_history"
    )
    export_dir = str(tmp_path / "export")
    event_log = capture_spark_events(
        spark, tmp_path, lambda: exports.export_by_day(history_df, export_dir)
    )
    task_metrics = (
        event["Task Metrics"] for event in event_log if "Task Metrics" in event
    )
    assert (
        sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)
        == len(rows) + 1
    )
    manifest_df = exports.daily_manifest(spark, export_dir).select(
        "index_name", "documents", "with_user"
    )
    assert to_multiset(manifest_df) == {(None, 2, 2): 12, (None, 2, 0): 1}


def test_export_without_output_files_raises_only_for_nonempty_input(
    spark, tmp_path, monkeypatch
):
    exports.export_by_day(events(spark), str(tmp_path))
    assert exports.daily_manifest(spark, str(tmp_path)).isEmpty()
    monkeypatch.setattr("pyspark.sql.DataFrameWriter.text", lambda *_: None)
    with pytest.raises(ReconciliationError, match="left no files"):
        exports.export_by_day(events(spark, {}), str(tmp_path))


def test_refresh_loads_only_new_filenames(layers, tmp_path):
    stage = write_files(
        tmp_path, {"a/x.json": "1\n2", "b/x.json": "[3]", "c.json": "4"}
    )
    landing.refresh(stage, layers.landing(), files_per_load=2)
    write_files(tmp_path, {"a/x.json": "changed", "d.json": "5"})
    for _ in range(2):
        landing.refresh(stage, layers.landing())
    assert [row.raw for row in positions(layers)] == ["1", "2", "3", "4", "5"]


def test_file_without_documents_is_reloaded_only_when_changed(layers, tmp_path):
    def refresh_and_count_batches(content):
        stage = write_files(tmp_path, {"a.json": content})
        os.utime(tmp_path / "a.json", (0, 0))
        landing.refresh(stage, layers.landing())
        return len(layers.landing().batches())

    assert [*map(refresh_and_count_batches, ["[]", "[]", "[1]", "[22]"])] == [
        1,
        1,
        2,
        2,
    ]
    assert positions(layers) == [("a.json", 1, "1")]


def test_ingest_timestamp_is_utc(layers, tmp_path):
    landing.load_stage(write_files(tmp_path, {"a.json": "1"}), layers.landing())
    ingest_ts = layers.landing().read().first().ingest_ts.replace(tzinfo=timezone.utc)
    assert timedelta(0) < datetime.now(timezone.utc) - ingest_ts < timedelta(minutes=5)


def test_strict_load_writes_nothing_on_malformed_document(layers, tmp_path):
    stage = write_files(tmp_path, {"good.json": "1", "bad.json": "1\n{\n3"})
    with pytest.raises(MalformedDocumentError, match="document 2 of bad.json"):
        landing.load_stage(stage, layers.landing(), strict=True)
    assert positions(layers) == []


def test_rejected_file_is_quarantined_in_full(layers, tmp_path):
    stage = write_files(tmp_path, {"good.json": "1", "bad.json": "1\n{\n3"})
    landing.load_valid_files(stage, layers.landing(), layers.rejected_files())
    assert positions(layers) == [("good.json", 1, "1")]
    assert sorted(layers.rejected_files().read().drop("ingest_ts").collect()) == [
        ("bad.json", 1, "1", None, 2, 0),
        ("bad.json", 2, None, "{", 2, 0),
        ("bad.json", 3, "3", None, 2, 0),
    ]


def test_quarantine_preserves_text_of_large_malformed_array(layers, tmp_path):
    text = json.dumps(
        [{"n": n, "event": "ü" * 20} for n in range(9000)], ensure_ascii=False
    )[:-5]
    stage = write_files(tmp_path, {"cut.json.gz": gzip.compress(text.encode())})
    report_df = landing.load_valid_files(
        stage, layers.landing(), layers.rejected_files()
    )
    assert report_df.collect() == [("cut.json.gz", "rejected", 1, 1, 1, 0)]
    chunks = layers.rejected_files().read().orderBy("piece").collect()
    assert len(chunks) > 1 and "".join(chunk.malformed_text for chunk in chunks) == text


def test_load_valid_files_rerun_adds_only_corrected_file(layers, tmp_path):
    stage = write_files(
        tmp_path, {"good.json": "1", "mended.json": "{", "bad.json": "}"}
    )
    landing.load_valid_files(stage, layers.landing(), layers.rejected_files())
    write_files(tmp_path, {"mended.json": "2"})
    landing.load_valid_files(stage, layers.landing(), layers.rejected_files())
    assert positions(layers) == [("good.json", 1, "1"), ("mended.json", 1, "2")]
    assert layers.rejected_files().read().select("filename").collect() == [
        ("bad.json",)
    ]


def test_incremental_load_does_not_scan_previously_landed_data(layers, tmp_path):
    stage = write_files(tmp_path, {"a.json": '{"host":"a"}'})
    flow.refresh_layers(stage, layers)
    for file in layers.landing().read().inputFiles():
        Path(urlparse(file).path).write_text(
            "deliberately ruined, so that any read of it fails"
        )
    write_files(tmp_path, {"b.json": '{"host":"b"}'})
    flow.refresh_layers(stage, layers)
    write_files(tmp_path, {"c.json": '{"host":"c"}'})
    flow.watch(stage, layers).awaitTermination()
    assert sorted(row.host for row in layers.events().read().collect()) == [
        "a",
        "b",
        "c",
    ]


def test_variant_and_text_landing_produce_same_results(spark, odd_dir, tmp_path):
    restore_files(read_table(spark, odd_dir, "stage_files"), str(tmp_path))
    results = []
    for variant in (False, True):
        layers = Layers.fresh(spark, variant)
        curated_rows = to_multiset(flow.rebuild(str(tmp_path), layers))
        landed_df = replace(layers, variant=not variant).landing().read()
        assert dict(landed_df.dtypes)["raw"] == ("variant" if variant else "string")
        quarantined_df = curation.replace_curated_strictly(landed_df, layers).drop(
            "ingest_ts", "raw"
        )
        profile_df = inspection.schema_profile(landed_df).select(
            "path", "json_type", "documents"
        )
        reports = inspection.landing_totals(landed_df), inspection.route_summary(
            landed_df
        )
        results.append(
            [curated_rows, *map(to_multiset, (quarantined_df, profile_df, *reports))]
        )
    assert results[0] == results[1]


def test_landed_variants_support_sql_path_extraction(spark, tmp_path):
    layers = Layers.fresh(spark, variant=True)
    stage = write_files(
        tmp_path, {"a.json": '[{"fields":{"user":"ann"},"tags":["x"]}]'}
    )
    landing.load_stage(stage, layers.landing())
    paths = "raw:fields.user::string, raw:tags[0]::string"
    assert spark.sql(f"SELECT {paths} FROM {layers.raw}.landed_events").collect() == [
        ("ann", "x")
    ]


def test_curation_accepts_custom_field_mapping(spark):
    landed_df = spark.sql("""SELECT '{"trace":{"id":"t1"}}' AS raw""")
    assert curation.curate(landed_df, [Field("trace", "trace.id", TEXT)]).collect() == [
        ("t1",)
    ]


def test_strict_curation_splits_rows_into_curated_and_quarantined(
    spark, odd_dir, layers
):
    landed_df = read_table(spark, odd_dir, "landed_events")
    quarantined_df = curation.curate(
        curation.replace_curated_strictly(landed_df, layers)
    )
    assert to_multiset(layers.events().read()) + to_multiset(
        quarantined_df
    ) == to_multiset(curation.curate(landed_df))


def test_rebuild_reloads_overwritten_files(layers, tmp_path):
    stage = write_files(tmp_path, {"a.json": '{"host":"old"}\n{"host":"old"}'})
    flow.rebuild(stage, layers)
    Path(stage, "a.json").write_text('{"host":"new"}')
    assert flow.rebuild(stage, layers).select("host").collect() == [("new",)]
    with pytest.raises(FileNotFoundError):
        flow.rebuild(f"{stage}/mistyped", layers)
    assert layers.events().read().count() == 1


def test_flow_is_idempotent(spark, odd_dir, layers, tmp_path):
    def run_pipeline():
        inputs = (
            read_table(spark, odd_dir, name)
            for name in ("source_events", "threat_phrases")
        )
        published = flow.run_flow(*inputs, str(tmp_path), layers)
        return {
            name: to_multiset(spark.table(f"{layers.curated}.{name}"))
            for name in published
        }

    first_run = run_pipeline()
    assert run_pipeline() == first_run
    assert all(
        first_run[name]
        for name in ("latency_p95", "incident_summary", "latest_classified")
    )


def test_reconcile_counts_raises_on_mismatch():
    reconcile_counts(landed=2, curated=2)
    with pytest.raises(ReconciliationError, match="landed=2, curated=1"):
        reconcile_counts(landed=2, curated=1)
