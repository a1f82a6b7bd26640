"""Test benchmark contamination matching against a brute-force scan of every position."""

import random
import re
from collections import Counter, defaultdict

import pytest

from seclog.llm import decontamination
from seclog.llm.decontamination import MatchConfig, PositionalIndex, find_contamination
from tests.helpers import to_multiset, final_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    lower_ascii,
    random_text,
    table,
    with_conflicting_columns,
)


def tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def create_benchmark_df(spark, items):
    return table(spark, items, item_id="int64", text="string")


def brute_force_contamination(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        for start in range(max(len(tokenize(text)) - 12, 1) if tokenize(text) else 0):
            ngram_index[tokenize(text)[start : start + 13]].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    for doc_id, text, *_ in rows:
        tokens = tokenize(text)
        hits = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if tokens[start : start + length] in ngram_index:
                    hits |= set(range(start, start + length))
                    item_ids |= ngram_index[tokens[start : start + length]]
        sorted_ids = tuple(sorted(map(str, item_ids - {None})))
        yield doc_id, len(tokens), len(hits), bool(hits) and 20 * len(hits) >= len(
            tokens
        ), sorted_ids


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(slop=0, probed_terms=4)]
)
def test_hits_match_brute_force(spark, monkeypatch, matching):
    if matching.slop == 0:
        monkeypatch.setattr(decontamination, "_MAX_BROADCAST_PROBES", 0)
    rng = random.Random(2)

    def generate_repetitive_text(count):
        return " ".join(rng.choices("ab", [6, 1], k=count))

    items = [
        (2, random_text(1, 40)),
        (10, random_text(1, 15)),
        (3, "Tiny item"),
        (4, "?!"),
        (5, None),
    ]
    items += [
        (2, random_text(1, 40)),
        (None, random_text(6, 13)),
        (7, "again " * 14),
        (8, "İ"),
        (9, "absent"),
    ]
    items += [(20 + n, generate_repetitive_text(15)) for n in range(8)]
    leaks = (random_text(1, count).upper().replace(" ", "_") for count in range(45))
    rows = [
        (n, f"{random_text(100 + n, 20)}, {leak}") for n, leak in enumerate(leaks)
    ] + EDGE_CASE_ROWS
    rows += [
        (50 + n, f"{random_text(6, 13)} {random_text(50, 247 + n)}") for n in range(2)
    ]
    rows += [
        (60, "a tiny-ITEM"),
        (61, "tiny"),
        *((70 + n, generate_repetitive_text(60)) for n in range(15)),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    result_df = find_contamination(
        docs, with_conflicting_columns(create_benchmark_df(spark, items)), matching
    )
    assert to_multiset(result_df.drop("near_item_ids", "matches")) == Counter(
        brute_force_contamination(rows, items)
    )
    assert "Python" not in final_plan(result_df)


def test_persisted_index_matches_passages_with_inserted_words(spark, tmp_path):
    item_words = [f"w{n}" for n in range(13)]
    rows = [
        (n, " ".join(["lead", *item_words[:6], *["extra"] * n, *item_words[6:]]))
        for n in range(4)
    ]
    docs = create_documents_df(spark, rows)
    PositionalIndex.build(docs, str(tmp_path))
    index = PositionalIndex.open(spark, str(tmp_path))
    result_df = find_contamination(
        docs, create_benchmark_df(spark, [(1, " ".join(item_words))]), index=index
    )
    assert sorted(
        result_df.select("doc_id", "n_hit", "near_item_ids", "matches").collect()
    ) == [
        (0, 13, [], [(1, 13, True, ["1"])]),
        (1, 0, ["1"], [(1, 13, False, ["1"])]),
        (2, 0, ["1"], [(1, 13, False, ["1"])]),
        (3, 0, [], []),
    ]
