"""Test substring deduplication against a brute-force index of all word windows."""

import math
import random
from collections import Counter

import pytest

from seclog.llm import exchange, substrings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
    with_conflicting_columns,
    words,
)


def brute_force_substring_dedup(rows, length):
    def get_windows(doc_id, text, *_):
        tokens = words(text)
        rank = math.inf if doc_id is None else doc_id
        return [
            (tuple(tokens[i : i + length]), (rank, i))
            for i in range(len(tokens) - length + 1)
        ]

    first_seen = {}
    for window, position in (entry for row in rows for entry in get_windows(*row)):
        first_seen[window] = min(position, first_seen.get(window, position))
    for row in rows:
        starts = [
            position[1]
            for window, position in get_windows(*row)
            if first_seen[window] < position
        ]
        removed = {start + offset for start in starts for offset in range(length)}
        remaining_words = [
            word for n, word in enumerate(words(row[1])) if n not in removed
        ]
        yield row[0], len(remaining_words) + len(removed), len(removed), " ".join(
            remaining_words
        )


# A fan-out of 2 routes every block through two intermediate shuffle stages.
@pytest.mark.parametrize(
    "length, fan_out", [(20, 8192), (20, 2), (13, 8192), (1, 8192)]
)
def test_removal_matches_brute_force(spark, monkeypatch, length, fan_out):
    monkeypatch.setattr(exchange, "_MAX_FAN_OUT", fan_out)
    rng = random.Random(length)
    passages = [
        random_text(n, count)
        for n, count in enumerate((4, 9, 12, 13, 19, 20, 21, 55, 200))
    ]

    def concat_random_passages():
        parts = (
            rng.choice([*passages, random_text(rng.random(), 7)]) for _ in range(4)
        )
        return rng.choice([" ", "\n", " \t "]).join(parts)

    rows = [
        (doc_id, concat_random_passages()) for doc_id in rng.sample(range(-50, -6), 30)
    ]
    rows += [
        (n, " ".join(rng.choices("ab", [9, 1], k=80))) for n in range(10)
    ] + EDGE_CASE_ROWS
    result_df = substrings.remove_repeats_with_stats(
        with_conflicting_columns(create_documents_df(spark, rows)), length
    )
    assert Counter(
        (r.doc_id, r.n_words, r.n_removed, " ".join(words(r.text)))
        for r in result_df.collect()
    ) == Counter(brute_force_substring_dedup(rows, length))


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, " a  b c d\n"),
        (2, "\tTitle\n\na b\nc d\nThe  end.\n"),
        (3, None),
        (4, "A b c d"),
    ]
    actual = substrings.remove_repeats_with_stats(
        create_documents_df(spark, rows), window_words=4
    ).collect()
    assert sorted((row.doc_id, row.text, row.removed_spans) for row in actual) == [
        (1, " a  b c d\n", []),
        (2, "\tTitle\n\nThe  end.\n", [(1, 5)]),
        (3, None, []),
        (4, "A b c d", []),
    ]


def test_window_length_doubles_until_no_repeats_remain(spark):
    rows = [
        (1, random_text(1, 45)),
        (2, f"x {random_text(1, 40)} y"),
        (3, random_text(1, 19)),
        (4, random_text(4, 99)),
    ]
    result_df = substrings.find_longest_repeats(
        create_documents_df(spark, rows), seed_words=10
    )
    assert dict(result_df.collect()) == {1: 40, 2: 40, 3: 10, 4: 0}
