"""Test source mixing against hand-computed targets and check weighted sampling properties."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from seclog.llm.mixing import MixConfig, apply_mix, plan_mix
from tests.helpers import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
    with_conflicting_columns,
    words,
)

MIX = MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)


def test_redistributes_excess_budget_and_allocates_full_epochs_first(spark):
    counts = {"B": 50, "a": 300, "b": 1500, None: 150}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = create_documents_df(
        spark,
        [(n, random_text(n, 10), "en", source) for n, source in enumerate(sources)],
    )
    plan_rows = plan_mix(docs, MIX).collect()

    # With a 30,000-word budget, B and null are capped at 1,000 and 3,000, then a at 6,000.
    targets = {"B": 1000, "a": 6000, "b": 20_000, None: 3000}
    assert {row.source_size: row.target for row in plan_rows} == pytest.approx(
        {10 * counts[source]: target for source, target in targets.items()}
    )
    copies_by_source = defaultdict(Counter)
    for row in plan_rows:
        copies_by_source[sources[row.doc_id]][row.copies] += 1
    assert copies_by_source == {
        "B": {2: 50},
        "a": {2: 300},
        "b": {1: 1000, 2: 500},
        None: {2: 150},
    }

    mixed_df = apply_mix(docs.repartition(5), MIX).select("doc_id", "epoch")
    assert to_multiset(mixed_df) == {
        (r.doc_id, n + 1): 1 for r in plan_rows for n in range(r.copies)
    }


def test_sampling_is_proportional_to_quality(spark):
    rows = [(n, "word", "en", "web") for n in range(10_000)] + [
        (-1, "word", "en", "unnamed")
    ]
    quality = when(col("doc_id") % 2 == 0, 3.0).otherwise(1.0)
    plan_df = plan_mix(
        create_documents_df(spark, rows), MixConfig({"web": 1}, budget=0.08), quality
    )
    sampled_ids = [row.doc_id for row in plan_df.where("copies = 1").collect()]
    assert len(sampled_ids) == 800 and -1 not in sampled_ids
    assert sum(doc_id % 2 == 0 for doc_id in sampled_ids) / len(
        sampled_ids
    ) == pytest.approx(0.74, abs=0.05)


def test_edge_case_rows_stay_within_half_a_document_of_target(spark):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    plan_rows = plan_mix(docs, MIX, keep=["doc_id", "source", "size"]).collect()
    assert Counter((r.doc_id, r.size) for r in plan_rows) == Counter(
        (row[0], len(words(row[1]))) for row in EDGE_CASE_ROWS
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in plan_rows)
    assert len({row.copies for row in plan_rows if row.doc_id == 909}) == 1
    for source in {row.source for row in plan_rows}:
        source_rows = [row for row in plan_rows if row.source == source]
        assert (
            abs(sum(r.taken for r in source_rows) - source_rows[0].target)
            <= max(r.size for r in source_rows) / 2
        )


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixConfig([1, -1])
