"""Test listing a mounted stage and restoring files and modification times to a remote stage."""

from datetime import timedelta

from seclog.schemas import STAGE_FILES
from seclog.sources.folders import SharedPath
from seclog.sources.stage import (
    list_files_on_driver,
    list_files,
    restore_files,
    watch_files,
)
from tests.helpers import START, to_multiset, create_df, write_files


def test_restores_modification_times_without_fetching_rows_to_driver(
    spark, tmp_path, monkeypatch
):
    def get_modification_times():
        rows = list_files(spark, stage).select("filename", "modified_ts").collect()
        return sorted(map(tuple, rows))

    stage = str(tmp_path)
    later_ts = START + timedelta(days=1)
    names = ["_hidden.json", "a.json", "b/c d.json"]
    files_df = create_df(spark, STAGE_FILES, [(name, START, "{}") for name in names])
    # Omit the URI scheme so that the directory is treated as a remote store.
    monkeypatch.setattr(SharedPath, "resolved", lambda _: stage)
    monkeypatch.setattr(type(files_df), "toLocalIterator", None)
    restore_files(files_df, stage, exact_times=True)
    assert get_modification_times() == [(name, START) for name in names]

    restore_files(
        create_df(spark, STAGE_FILES, [("a.json", later_ts, "{}")]),
        stage,
        exact_times=True,
    )
    (tmp_path / names[2]).write_text("[]")
    *restored, (_, overwritten_ts) = get_modification_times()
    assert (
        restored == [(names[0], START), ("a.json", later_ts)]
        and overwritten_ts > later_ts
    )


def test_distributed_listing_of_mounted_stage_matches_driver_listing(spark, tmp_path):
    visible = [
        "a.json",
        "it's 100% ü+.json",
        "k=[v]/a\\b,?#%20.json",
        "_day=1/b/c.json",
    ]
    hidden = ["_a.json", ".a.json", "_b/c.json", ".b/c.json", "d.json._COPYING_"]
    stage = write_files(
        tmp_path / "the stage", dict.fromkeys(visible + hidden, "{}") | {"empty": ""}
    )
    actual_df, expected_df = (
        f(spark, stage).drop("file_path") for f in (list_files, list_files_on_driver)
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)
    assert sorted(row.filename for row in actual_df.collect()) == sorted(visible)


def test_multiple_sessions_can_watch_mounted_stage(spark, tmp_path):
    stage = write_files(tmp_path, {"a.json": "{}"})
    seen = []
    for session in (spark, spark.newSession()):
        filenames_df = watch_files(session, stage, 10).select("filename")
        writer = filenames_df.writeStream.foreachBatch(
            lambda batch_df, _: seen.extend(batch_df.collect())
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    assert seen == [("a.json",)] * 2
