"""Run seclog's jobs from a shell or a scheduler."""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seclog import flow, plans
from seclog.operators.compaction import compact
from seclog.operators.curation import append_new_loads
from seclog.session import LAUNCH_SETTINGS
from seclog.sources import synthetic
from seclog.sources.folders import SharedPath
from seclog.sources.layers import Layers
from seclog.streaming.ingest import load_status


def _layers(spark: SparkSession, options: argparse.Namespace) -> Layers:
    return Layers(spark, options.root, options.raw, options.curated, not options.text)


def _read_phrases(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    return spark.read.parquet(options.phrases) if options.phrases else None


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query against a directory of tables."""
    result = plans.queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=100)


def _demo(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the full pipeline on synthetic events, overwriting both layers, and show the reports."""
    source_df = synthetic.generate_events(spark, options.events)
    phrases = synthetic.phrases(spark)
    reports = flow.run_flow(source_df, phrases, options.stage, _layers(spark, options))
    for name, report in reports.items():
        print(name)
        report.show(truncate=100)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest newly staged files and curate all pending rows."""
    flow.refresh_layers(
        options.stage, _layers(spark, options), _read_phrases(spark, options)
    )


def _curate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Curate pending rows from the landing table."""
    append_new_loads(_layers(spark, options))


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest and curate staged files as they arrive, until stopped."""
    layers = _layers(spark, options)
    phrases = _read_phrases(spark, options)
    flow.watch(options.stage, layers, phrases, options.every).awaitTermination()


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact small files in the landing table."""
    compact(_layers(spark, options).landing())


def _status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print ingestion progress for the staged files."""
    status = load_status(options.stage, _layers(spark, options))
    # Only the Spark application running a load can tell whether it is active.
    del status["is_running"]
    print(json.dumps(status, default=str))


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite the standard reports in the curated layer."""
    flow.publish_reports(_layers(spark, options), _read_phrases(spark, options))


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Drop both layers and rebuild them from the staged files."""
    flow.rebuild(options.stage, _layers(spark, options))


def _drop(spark: SparkSession, options: argparse.Namespace) -> None:
    """Drop both layers, keeping the staged files."""
    _layers(spark, options).drop()


def _retired(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the directories no longer referenced by any table, with their sizes in bytes."""
    print(json.dumps(SharedPath(spark, options.root).retired_bytes()))


def _parser() -> argparse.ArgumentParser:
    layers_parser = argparse.ArgumentParser(add_help=False)
    layers_parser.add_argument(
        "--root", required=True, help="folder that holds the layers"
    )
    layers_parser.add_argument(
        "--raw", default=Layers.raw, help="name of the raw layer"
    )
    layers_parser.add_argument(
        "--curated", default=Layers.curated, help="name of the curated layer"
    )
    layers_parser.add_argument(
        "--text", action="store_true", help="a new landing table holds JSON text"
    )
    stage_parser = argparse.ArgumentParser(add_help=False)
    stage_parser.add_argument("--stage", required=True, help="folder of JSON files")
    phrases_parser = argparse.ArgumentParser(add_help=False)
    phrases_parser.add_argument(
        "--phrases", help="phrase table with which to publish the reports too"
    )

    parser = argparse.ArgumentParser(prog="seclog", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        doc = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=doc, description=doc
        )
        subparser.set_defaults(run=handler)
        return subparser

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=plans.queries(), metavar="name", help="one of %(choices)s"
    )
    query_parser.add_argument("--data", required=True, help="folder of input tables")
    query_parser.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )
    add_command("demo", _demo, stage_parser, layers_parser).add_argument(
        "--events", type=int, default=12_000
    )
    add_command("refresh", _refresh, stage_parser, layers_parser, phrases_parser)
    add_command(
        "watch", _watch, stage_parser, layers_parser, phrases_parser
    ).add_argument("--every", default="1 minute")
    add_command("curate", _curate, layers_parser)
    add_command("compact", _compact, layers_parser)
    add_command("status", _status, stage_parser, layers_parser)
    report_parser = add_command("report", _report, layers_parser)
    report_parser.add_argument(
        "--phrases", required=True, help="Parquet table of label, phrase, weight"
    )
    add_command("rebuild", _rebuild, stage_parser, layers_parser)
    add_command("drop", _drop, layers_parser)
    add_command("retired", _retired, layers_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command on the active Spark session, creating one if needed."""
    options = _parser().parse_args(argv)
    builder = SparkSession.builder.appName("seclog").config(map=LAUNCH_SETTINGS)
    options.run(SparkSession.getActiveSession() or builder.getOrCreate(), options)
