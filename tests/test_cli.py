"""End-to-end tests for the CLI commands."""

import json

from seclog.cli import main
from tests.helpers import write_files


def test_layer_lifecycle_end_to_end(spark, layers, odd_dir, tmp_path, capsys):
    stage_args = ["--stage", str(tmp_path)]
    layer_args = [
        "--root",
        layers.root,
        "--raw",
        layers.raw,
        "--curated",
        layers.curated,
    ]
    main(["demo", "--events", "300", *stage_args, *layer_args])
    assert "credential_attack" in capsys.readouterr().out

    write_files(tmp_path, {"relay/late.json": '{"host":"a"}\n{"host":"b"}'})
    main(["refresh", *stage_args, *layer_args])
    main(["compact", *layer_args])
    main(["status", *stage_args, *layer_args])
    assert json.loads(capsys.readouterr().out)["rows_loaded"] == 302

    main(["report", "--phrases", f"{odd_dir}/threat_phrases.parquet", *layer_args])
    assert spark.table(f"{layers.curated}.row_counts").collect() == [(302, 302)]
    main(["drop", *layer_args])
    assert not spark.catalog.databaseExists(layers.raw)
    main(["retired", *layer_args])
    assert json.loads(capsys.readouterr().out)[f"{layers.root}/_retired"] > 0
    main(["rebuild", *stage_args, *layer_args])
    assert layers.events().read().count() == 302


def test_query_command_writes_full_result(spark, sample_dir, tmp_path):
    main(
        [
            "query",
            "top_source_ips",
            "--data",
            sample_dir,
            "--output",
            str(tmp_path / "top"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 20
