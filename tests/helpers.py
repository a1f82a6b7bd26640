"""Helpers for building small test inputs and inspecting results."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from seclog.schemas import EVENTS
from seclog.sources.datasets import TABLES

# Daylight saving time starts in New York on this date: clocks jump from 02:00 to 03:00.
START = datetime(2025, 3, 9)


def at(seconds):
    return START + timedelta(seconds=seconds)


def arrow_table(schema, rows):
    """Build an Arrow table from dicts (missing columns become null) or complete tuples."""
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def create_df(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def events(spark, *rows):
    return create_df(spark, EVENTS, rows)


def write_tables(folder, **tables):
    for name, rows in tables.items():
        pq.write_table(arrow_table(TABLES[name], rows), Path(folder, f"{name}.parquet"))
    return str(folder)


def write_files(folder, files):
    for name, content in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(folder)


def read_parquet_rows(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def to_multiset(result):
    """Return DataFrame or Arrow table rows as a multiset, with floats at 10 significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.10g}")
        return tuple(value) if isinstance(value, list) else value

    table = result if isinstance(result, pa.Table) else result.toArrow()
    return Counter(tuple(map(normalize, row.values())) for row in table.to_pylist())


def final_plan(df):
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_spark_events(spark, folder, job):
    """Run the job and return its parsed Spark event log."""
    sc, jvm = spark._jsc.sc(), spark._jvm
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        job()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with open(folder / "events", encoding="utf-8") as log_file:
        return [json.loads(line) for line in log_file]


def measure_task_result_bytes(spark, folder, job):
    """Return the total size of the results that the job's tasks send to the driver."""
    metrics = (
        event.get("Task Metrics") for event in capture_spark_events(spark, folder, job)
    )
    return sum(task["Result Size"] for task in metrics if task)


def count_broadcast_rows(spark, folder, job):
    """Count the rows that the job collects on the driver for broadcast joins."""
    event_log, accumulator_ids = capture_spark_events(spark, folder, job), set()
    nodes = [event["sparkPlanInfo"] for event in event_log if "sparkPlanInfo" in event]
    assert nodes
    while nodes:
        node = nodes.pop()
        nodes += node["children"]
        if node["nodeName"] == "BroadcastExchange":
            accumulator_ids |= {
                m["accumulatorId"] for m in node["metrics"] if "rows" in m["name"]
            }
    values = dict(
        update for event in event_log for update in event.get("accumUpdates", ())
    )
    return sum(values.get(accumulator_id, 0) for accumulator_id in accumulator_ids)


class SimulatedCrash(Exception):
    """Raised to simulate a driver crash."""


@contextmanager
def simulate_crash(owner, method, call=1):
    """Patch a method so that call number ``call`` raises SimulatedCrash instead of running."""
    original, calls = getattr(owner, method), []

    def fail_on_nth_call(*args, **kwargs):
        calls.append(args)
        if len(calls) == call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    setattr(owner, method, fail_on_nth_call)
    try:
        yield
    finally:
        setattr(owner, method, original)
