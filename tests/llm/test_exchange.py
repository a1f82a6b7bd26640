"""Aggregates are returned by position, so they must not depend on a task's input key order."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from seclog.llm import exchange
from seclog.llm.batches import mix64
from seclog.llm.columns import document_key
from tests.helpers import to_multiset
from tests.llm.corpora import create_documents_df


@pytest.mark.parametrize("max_fan_out", [exchange._MAX_FAN_OUT, 3])
def test_recomputed_task_gets_same_totals_regardless_of_key_order(
    spark, monkeypatch, max_fan_out
):
    def extract_keys(shard):
        numbers = [
            int(word) for text in shard["text"].to_pylist() for word in text.split()
        ]
        shuffled = np.random.default_rng().permutation(np.array(numbers, np.int64))
        return exchange.Keys.counted(mix64(shuffled.view(np.uint64)), shuffled)

    def build_result(shard, keys, totals):
        return pa.table({"number": keys.context, "total": totals.astype(np.int64)})

    monkeypatch.setattr(exchange, "_MAX_FAN_OUT", max_fan_out)
    # Skew the data: one hot key accounts for a third of all occurrences.
    rows = [(n, f"7 {n % 40} {1000 + n}") for n in range(300)] + [(300, "")]
    docs = create_documents_df(spark, rows).select(*document_key(), "text")
    result_df = exchange.map_with_aggregates(
        docs,
        "text",
        exchange.COUNT,
        extract_keys,
        build_result,
        "number long, total long",
    )
    counts = Counter(int(word) for _, text in rows for word in text.split())
    assert to_multiset(result_df) == {
        (number, total): total for number, total in counts.items()
    }
