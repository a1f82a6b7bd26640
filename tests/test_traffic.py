"""Task results sent to the driver stay small. All test rows and files are synthetic."""

import pytest

from seclog import plans
from seclog.plans import sql
from seclog.schemas import THREAT_LABELS
from seclog.sources.datasets import TABLES
from tests.helpers import (
    at,
    to_multiset,
    count_broadcast_rows,
    measure_task_result_bytes,
    run_sql,
    write_tables,
)


def test_training_task_results_are_smaller_than_dense_weight_matrix(spark, tmp_path):
    reviews = [
        {"review_id": n, "reviewed_ts": at(n * 86_400), "event": label, "label": label}
        for n, label in enumerate([*THREAT_LABELS] * 3)
    ]
    data_dir = write_tables(tmp_path, analyst_labels=reviews)
    rows = []

    def train():
        rows.extend(
            plans.queries()["train_threat_classifier"](spark, data_dir).collect()
        )

    assert (
        0
        < measure_task_result_bytes(spark, tmp_path, train)
        < 8 * len(THREAT_LABELS) * 2**15
    )
    assert sorted(row.label for row in rows if row.predicted == row.label) == sorted(
        THREAT_LABELS
    )


@pytest.mark.parametrize(
    "name",
    [
        "refresh_running_load",
        "ingest_stream_restart",
        "live_stage_to_reports",
        "stream_stage_to_curated",
        "ingest_refresh_new_files",
        "ingest_reject_bad_files",
    ],
)
def test_load_task_results_are_smaller_than_file_listing(spark, tmp_path, name):
    filenames = [
        f"{'a' * 250}/{'b' * 250}{n % 40}/{'c' * 240}{n}.json" for n in range(4000)
    ]
    files = [(filename, at(n), '{"event":"x"}') for n, filename in enumerate(filenames)]
    data_dir = write_tables(
        tmp_path, **dict.fromkeys(TABLES, []) | {"stage_files": files}
    )
    results = []

    def load():
        results.append(plans.queries()[name](spark, data_dir))

    assert (
        0 < measure_task_result_bytes(spark, tmp_path, load) < sum(map(len, filenames))
    )
    assert to_multiset(results[0]) == to_multiset(
        run_sql(data_dir, sql.statements()[name])
    )


@pytest.mark.parametrize(
    "name",
    [
        "ingest_stream_restart",
        "live_stage_to_reports",
        "stream_stage_to_curated",
        "ingest_refresh_new_files",
        "ingest_reject_bad_files",
    ],
)
def test_load_does_not_broadcast_file_listing(spark, tmp_path, name):
    files = [
        (f"{n % 4}/{n}.json", at(n), '{"event":"x"}' if n else "{") for n in range(300)
    ]
    data_dir = write_tables(
        tmp_path, **dict.fromkeys(TABLES, []) | {"stage_files": files}
    )
    results = []

    def load():
        results.append(to_multiset(plans.queries()[name](spark, data_dir)))

    assert count_broadcast_rows(spark, tmp_path, load) < len(files) / 10
    assert results[0] == to_multiset(run_sql(data_dir, sql.statements()[name]))
