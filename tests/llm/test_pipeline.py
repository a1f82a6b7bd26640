"""Test the pipeline end to end, and the built-in queries on sample and empty tables."""

import hashlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from seclog.llm import queries
from tests.helpers import to_multiset, read_parquet_rows
from tests.llm import test_decontamination, test_substrings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    random_text,
    table,
    with_conflicting_columns,
)

QUERIES = {
    queries.quality_rules: "documents",
    queries.toxicity_scores: "documents",
    queries.masked_model_scores: "documents",
    queries.url_verdicts: "pages",
    queries.token_counts: "documents",
    queries.near_duplicate_groups: "documents",
    queries.substring_dedup: "documents",
    queries.benchmark_contamination: "documents",
    queries.source_mix: "documents",
    queries.main_texts: "pages",
}


def run_concurrently(spark, data_dir, jobs):
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(jobs, pool.map(lambda job: job(spark, data_dir).toArrow(), jobs))
        )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return run_concurrently(spark, sample_dir, [*QUERIES])


def test_pipeline_applies_all_stages_and_handles_edge_case_rows_and_columns(
    spark, tmp_path
):
    passage = random_text("passage", 60)
    benchmark_text = random_text("item", 30)
    rows = [(n, random_text(n, 200)) for n in range(60)] + EDGE_CASE_ROWS
    rows += [
        (100, random_text(100, 200).replace(" ", " | ")),
        (101, random_text(1, 200)),
        (102, replace_random_words(random_text(2, 200), 0, 2)),
        (103, f"{random_text(103, 99)} {passage}"),
        (104, f"{passage} {random_text(104, 99)}"),
        (105, f"{random_text(105, 99)} {benchmark_text}"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = table(spark, [(1, benchmark_text)], item_id="int64", text="string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(mixed_df.columns) == sorted(docs.columns)
    first_epoch = mixed_df.where("epoch = 1").collect()
    assert Counter(row.doc_id for row in first_epoch) == Counter(
        [*range(60), 103, 104, 906, 909, 910, 910, None, -5]
    )
    texts = {row.doc_id: row.text for row in first_epoch}
    assert texts[103].endswith(passage) and texts[104] == random_text(104, 99)
    assert all(
        row.n_chars == len(row.text) and row.kept == "own" for row in first_epoch
    )


def test_empty_tables_return_empty_results(spark, sample_dir, tmp_path, results):
    for name in ("documents", "labels", "benchmark", "pages"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    actual = run_concurrently(spark, str(tmp_path), [corpus_pipeline.run, *QUERIES])
    assert not any(map(len, actual.values()))
    assert all(
        actual[query].schema.types == results[query].schema.types for query in QUERIES
    )


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_one_row_per_input_row(results, sample_dir, query):
    key = results[query].column_names[0]
    expected = [row[key] for row in read_parquet_rows(sample_dir, QUERIES[query])]
    assert sorted(results[query][key].to_pylist()) == sorted(expected)


def test_digests_match_brute_force(results, sample_dir):
    docs, items = (
        [tuple(row.values()) for row in read_parquet_rows(sample_dir, name)]
        for name in ("documents", "benchmark")
    )
    assert to_multiset(results[queries.substring_dedup]) == Counter(
        (*counts, sha256(deduped_text))
        for *counts, deduped_text in test_substrings.brute_force_substring_dedup(
            docs, 20
        )
    )
    assert to_multiset(
        results[queries.benchmark_contamination].drop("n_near_items")
    ) == Counter(
        (*counts, len(ids), sha256(",".join(ids)), is_contaminated)
        for *counts, is_contaminated, ids in test_decontamination.brute_force_contamination(
            docs, items
        )
    )


def test_toxicity_predictions_agree_with_held_out_labels(results, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_parquet_rows(sample_dir, "labels")
    }
    confusion_matrix = Counter(
        (labels[row["doc_id"]], row["predicted"])
        for row in results[queries.toxicity_scores].to_pylist()
        if row["held_out"] and row["doc_id"] in labels
    )
    assert confusion_matrix[1, 1] >= 3 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )
