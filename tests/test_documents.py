"""Tests for whole-file and block-based document reads, using Python's JSON parser as reference.

The malformed and adversarial files are synthetic test data.
"""

import gzip
import json
import random
import re

import pytest
from pyspark.errors import SparkRuntimeException

from seclog.errors import DocumentTooLargeError
from seclog.plans.ingest import ingest_stage_files
from seclog.schemas import STAGE_FILES
from seclog.session import override_settings
from seclog.sources import large_files
from seclog.sources.documents import WHOLE_FILE_BYTES, read_documents
from seclog.sources.stage import list_files, restore_files
from tests import odd_data
from tests.helpers import START, final_plan, create_df, read_parquet_rows, write_files
from tests.odd_data import random_json

MALFORMED = object()

# Synthetic arrays designed to break a reader that naively splits on braces or commas.
JSON_ARRAYS = [
    '[{"a":"}"},{"b":"\\"}]"},{"c":"\\\\"},"}",{"d":{"e":{}}},[{},{}],7]',
    " [ {} , {} ]\n",
    "[1,2,3]",
    *[
        '[{"a":1}',
        '[{"a":1},',
        '[{"a":1},]',
        '[{"a":1}{"a":2}]',
        '[{"a":1} 5]',
        '[{"a":1}.5]',
    ],
    *[
        '[{"a":1}]}',
        '[{"a":1}]}}',
        '[{"a":1}],[{"a":2}]',
        '[{"a":"}]',
        '[{"a":1}}]',
        '[,{"a":1}]',
    ],
    '}[{"a":1}]',
    *[
        ",[1]",
        "[1],",
        "[1],\n",
        "[,]",
        "[1,,2]",
        "[ ]",
        '[",",",\\",",null,[null]]',
        '[1,"\\,"]',
    ],
]


def parse(text):
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        return json.loads(
            text, object_pairs_hook=reject_duplicate_keys, parse_constant=int
        )
    except ValueError:
        return MALFORMED


def expected_documents(files):
    expected = {}
    for name, content in files.items():
        if re.match(r"\s*\[", content, re.ASCII):
            documents = [MALFORMED] if parse(content) is MALFORMED else parse(content)
        else:
            lines = re.split(r"\r?\n", content)
            documents = [
                parse(line) for line in lines if re.search(r"\S", line, re.ASCII)
            ]
        expected |= {(name, n + 1): document for n, document in enumerate(documents)}
    return expected


def collect_documents(documents_df):
    rows = documents_df.collect()
    documents = {
        row[:2]: MALFORMED if row.raw is None else json.loads(row.raw) for row in rows
    }
    assert len(documents) == len(rows)
    return documents


def test_ingested_documents_match_staged_values(spark, data_dir):
    files = {
        row["filename"]: row["content"]
        for row in read_parquet_rows(data_dir, "stage_files")
    }
    assert collect_documents(ingest_stage_files(spark, data_dir)) == expected_documents(
        files
    )


@pytest.mark.parametrize("whole_file_bytes", [WHOLE_FILE_BYTES, 300, 0])
def test_block_reads_match_whole_file_reads(spark, tmp_path, whole_file_bytes):
    files = {
        name: content for name, _, content in odd_data.generate_tables()["stage_files"]
    }
    files |= {f"array-{n}.json": content for n, content in enumerate(JSON_ARRAYS)}
    stage_dir = str(tmp_path / "the stage")
    restore_files(
        create_df(
            spark, STAGE_FILES, [(name, START, text) for name, text in files.items()]
        ),
        stage_dir,
    )
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": 500,
        "spark.sql.files.openCostInBytes": 0,
    }
    with override_settings(spark, small_partition_conf):
        documents_df = read_documents(
            spark, stage_dir, whole_file_bytes=whole_file_bytes
        )
        assert collect_documents(documents_df) == expected_documents(files)
    assert [path.name for path in tmp_path.iterdir()] == ["the stage"]


@pytest.mark.parametrize("whole_file_bytes", [WHOLE_FILE_BYTES, 0])
def test_random_and_mutated_arrays_match_reference_parser(
    spark, tmp_path, whole_file_bytes
):
    rng, files = random.Random(11), {}
    for n in range(200):
        text = json.dumps([random_json(rng, 3) for _ in range(4)], indent=n % 2 or None)
        position = rng.randrange(len(text) + 1)
        replacement = rng.choice(["", *'"\\{}[], 0'])
        files |= {
            f"{n}.json": text,
            f"{n}-damaged.json": text[:position] + replacement + text[position + 1 :],
        }
    # Use small Arrow batches so that every array is split into several chunks.
    with override_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        documents_df = read_documents(
            spark, write_files(tmp_path, files), None, whole_file_bytes
        )
    assert collect_documents(documents_df) == expected_documents(files)


@pytest.mark.parametrize("whole_file_bytes", [WHOLE_FILE_BYTES, 0])
def test_reads_gzip_files(spark, tmp_path, whole_file_bytes):
    files = {
        "lines.json.gz": '{"a":1}\r\n\n{"a":2}',
        "array.json.gz": '[{"a":3},\n{"a":4}]',
    }
    stage_dir = write_files(
        tmp_path, {name: gzip.compress(text.encode()) for name, text in files.items()}
    )
    documents_df = read_documents(spark, stage_dir, whole_file_bytes=whole_file_bytes)
    assert collect_documents(documents_df) == expected_documents(files)


@pytest.mark.parametrize("whole_file_bytes", [WHOLE_FILE_BYTES, 0])
def test_ignores_byte_order_mark(spark, tmp_path, whole_file_bytes):
    files = {"lines": '{"a":1}\n2', "array": "[3,4]", "final comma": "[5],", "bare": ""}
    stage_dir = write_files(
        tmp_path, {name: f"\ufeff{text}" for name, text in files.items()}
    )
    documents_df = read_documents(spark, stage_dir, whole_file_bytes=whole_file_bytes)
    assert collect_documents(documents_df) == expected_documents(files)


def test_reads_all_elements_of_highly_compressed_scalar_array(spark, tmp_path):
    compressed = gzip.compress(
        json.dumps(["x" * 1000] * 140_000).encode(), compresslevel=1
    )
    assert len(compressed) < 1024 * 1024
    documents_df = read_documents(
        spark, write_files(tmp_path, {"a.json.gz": compressed})
    )
    agg_exprs = "sum(length(raw))", "count(DISTINCT row_number)", "max(row_number)"
    assert documents_df.selectExpr(*agg_exprs).first() == (
        1002 * 140_000,
        140_000,
        140_000,
    )


@pytest.mark.parametrize("form", ['"{}"', '[1,"{}"]'])
def test_document_exceeding_max_value_size_raises(spark, tmp_path, form):
    compressed = gzip.compress(
        form.format(("x" * 999 + ",") * 140_000).encode(), compresslevel=1
    )
    with pytest.raises(
        (DocumentTooLargeError, SparkRuntimeException), match="too large"
    ):
        read_documents(spark, write_files(tmp_path, {"a.json.gz": compressed})).select(
            "raw"
        ).collect()


def test_line_numbering_does_not_shuffle_text(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(large_files, "split_arrays")
    stage_dir = write_files(tmp_path, {"a.json": "\n".join(map(str, range(1, 2001)))})
    spark_conf = {
        "spark.sql.files.maxPartitionBytes": 999,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with override_settings(spark, spark_conf):
        documents_df = read_documents(spark, stage_dir, whole_file_bytes=0)
        assert not re.search(r"(?<!Broadcast)Exchange", final_plan(documents_df))
    assert documents_df.where("raw = string(row_number)").count() == 2000


def test_array_remainder_is_not_buffered_after_unmatched_quote(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(large_files, "_MAX_VALUE_BYTES", 100)
    elements = ",".join(['{"a":1}'] * 50)
    files = {"sound.json": f"[{elements}]", "stray quote.json": f'[{{}},"{elements}]'}
    documents_df = read_documents(
        spark, write_files(tmp_path, files), whole_file_bytes=0
    )
    assert collect_documents(documents_df) == expected_documents(files)


def test_reads_only_selected_files(spark, tmp_path):
    selected_files = {
        "it's ${x} 100% ü+.json": "1",
        "k=[v]/a\\b,?#%20.json": "2",
        "*": "3",
    }
    stage_dir = write_files(
        tmp_path, {**selected_files, "would fail.gz": "not compressed"}
    )
    paths = [
        row.file_path
        for row in list_files(spark, stage_dir).collect()
        if row.filename in selected_files
    ]
    assert collect_documents(
        read_documents(spark, stage_dir, paths)
    ) == expected_documents(selected_files)
    assert read_documents(spark, stage_dir, []).isEmpty()
