"""End-to-end pipeline orchestration: JSON event export, ingestion, curation and reporting."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from seclog.errors import reconcile_counts
from seclog.functions.events import log_line
from seclog.operators import inspection, messages, reports, threats
from seclog.operators.classification import classify_events
from seclog.operators.curation import append_new_loads, replace_curated
from seclog.operators.landing import load_stage, refresh
from seclog.session import run_concurrently
from seclog.sources.exports import create_envelope_view, export_json
from seclog.sources.folders import SharedPath
from seclog.sources.layers import Layers
from seclog.streaming.ingest import start_load

# Tables are unordered, so reports are sorted on read. Each entry is {column: ascending}.
_REPORT_ORDER = {
    "sourcetypes": {"cnt": False},
    "status_trend": {"hr": False, "cnt": False},
    "top_source_ips": {"events": False, "src_ip": True},
    "latency_p95": {"p95_latency_ms": False},
    "sourcetype_summaries": {"sourcetype": True},
    "latest_classified": {"event_ts": False},
    "threat_mix": {"cnt": False},
}


def rebuild(stage_path: str, layers: Layers) -> DataFrame:
    """Drop the layers, reload and curate all staged files, and return the curated table.

    Use this to reprocess files that were overwritten after ingestion. Staged files are unchanged.
    """
    if not SharedPath(layers.spark, stage_path).exists():
        raise FileNotFoundError(
            f"there is no stage at {stage_path}; the layers are left as they are"
        )
    layers.replace()
    landing = layers.landing()
    load_stage(stage_path, landing)
    return replace_curated(landing.read(), layers)


def publish_reports(layers: Layers, phrases: DataFrame) -> dict[str, DataFrame]:
    """Overwrite the standard report tables in the curated layer and return them by name."""
    raw_df = layers.landing().read()
    events = layers.events().read()
    message = col("event")
    builders = {
        "row_counts": lambda: inspection.row_counts(raw_df, events),
        "sourcetypes": lambda: inspection.field_distribution(raw_df),
        "status_trend": lambda: reports.status_counts(events),
        "top_source_ips": lambda: reports.top_talkers(events),
        "latency_p95": lambda: reports.latency_percentile(events),
        "incident_summary": lambda: messages.summarize(events, log_line()),
        "sourcetype_summaries": lambda: messages.summarize(
            events, message, ["sourcetype"]
        ),
        "latest_classified": lambda: threats.latest_classified(events, phrases),
        "threat_mix": lambda: threats.label_counts(classify_events(events, phrases)),
    }

    def publish(name: str) -> DataFrame:
        report_df = builders[name]()
        table = layers.table(layers.curated, name, report_df.schema)
        table.overwrite(report_df)
        stored_df = table.read()
        order = _REPORT_ORDER.get(name)
        return (
            stored_df.orderBy(*order, ascending=[*order.values()])
            if order
            else stored_df
        )

    return dict(
        zip(
            builders,
            run_concurrently(layers.spark, *(partial(publish, n) for n in builders)),
        )
    )


def watch(
    stage_path: str,
    layers: Layers,
    phrases: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest and curate files on arrival. With ``phrases``, publish reports after each batch."""
    publish = None if phrases is None else lambda: publish_reports(layers, phrases)
    return start_load(
        stage_path, layers, with_curation=True, interval=interval, after_batch=publish
    )


def refresh_layers(
    stage_path: str, layers: Layers, phrases: DataFrame | None = None
) -> None:
    """Run the batch equivalent of ``watch``, whether or not the stream is running."""
    refresh(stage_path, layers.landing())
    append_new_loads(layers)
    if phrases is not None:
        publish_reports(layers, phrases)


def run_flow(
    source_df: DataFrame, phrases: DataFrame, stage_path: str, layers: Layers
) -> dict[str, DataFrame]:
    """Export flat events to the staging directory, rebuild both layers, and publish the reports.

    Every step overwrites its previous output, so the pipeline is safe to rerun.
    """
    export_json(create_envelope_view(source_df, f"{layers.raw}_envelopes"), stage_path)
    counts = run_concurrently(
        layers.spark, source_df.count, lambda: rebuild(stage_path, layers).count()
    )
    reconcile_counts(source=counts[0], landed_and_curated=counts[1])
    return publish_reports(layers, phrases)


def read_report(layers: Layers, name: str) -> DataFrame:
    """Read a report published in this session. Row order is not guaranteed."""
    return layers.spark.table(f"{layers.curated}.{name}")


def build_overview(layers: Layers) -> DataFrame:
    """Union the published count reports into one DataFrame of ``(report, item, hr, cnt)``."""
    load_report = partial(read_report, layers)
    sections = {
        "sourcetype": load_report("sourcetypes").toDF("item", "cnt"),
        "status_trend": load_report("status_trend").toDF("hr", "item", "cnt"),
        "top_ip": load_report("top_source_ips").toDF("item", "cnt"),
        "threat_mix": load_report("threat_mix").toDF("item", "cnt"),
    }
    overview_df = load_report("row_counts").unpivot(
        [], ["raw_rows", "curated_rows"], "report", "cnt"
    )
    for name, section in sections.items():
        section = section.withColumns(
            {"report": lit(name), "item": col("item").cast("string")}
        )
        overview_df = overview_df.unionByName(section, allowMissingColumns=True)
    return overview_df.select("report", "item", "hr", "cnt")
