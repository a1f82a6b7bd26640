"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from seclog.llm import near_duplicates, tiles
from seclog.llm.components import connected_components
from seclog.llm.near_duplicates import find_duplicate_groups, find_similar_pairs
from seclog.llm.shingles import SimilarityConfig
from seclog.session import override_settings
from tests.helpers import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    lower_ascii,
    random_text,
    table,
    with_conflicting_columns,
    words,
)


def get_shingles(text, length):
    tokens = words(lower_ascii(text))
    starts = range(max(len(tokens) - length + 1, 1) if tokens else 0)
    return frozenset(tuple(tokens[start : start + length]) for start in starts)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return components


def brute_force_near_duplicates(rows, similarity):
    """Return the expected duplicate groups and similar pairs, without similarity scores."""
    shingle_sets = [get_shingles(row[1], similarity.shingle_words) for row in rows]

    def get_min_doc_id(members):
        return min(
            (rows[n][0] for n in members if rows[n][0] is not None), default=None
        )

    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap >= similarity.percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    components = find_connected_components(range(len(rows)), edges)
    exact_groups = find_connected_components(
        range(len(rows)),
        [(a, b) for a, b in edges if shingle_sets[a] == shingle_sets[b]],
    )
    groups = Counter(
        (
            row[0],
            len(shingle_sets[n]),
            get_min_doc_id(components[n]),
            get_min_doc_id(exact_groups[n]),
        )
        for n, row in enumerate(rows)
    )
    similar_pairs = {
        (
            *sorted(get_min_doc_id(exact_groups[n]) for n in (a, b)),
            len(shingle_sets[a] & shingle_sets[b]),
        )
        for a, b in edges
        if shingle_sets[a] != shingle_sets[b]
    }
    return groups, Counter(similar_pairs)


def generate_edge_case_corpus():
    """Generate near-threshold clusters, an overlap chain, prefixes and small-vocabulary texts."""
    rng = random.Random(3)
    texts = [
        replace_random_words(random_text(n % 4, 150), n, rng.randint(0, 4))
        for n in range(100)
    ]
    texts += [
        " ".join(random_text(7, 400).split()[start : start + 100])
        for start in range(0, 300, 9)
    ]
    texts += [
        random_text(8, count)
        for count in (3, 4, 5, 6, 8, 9, 12, 14, 44, 54, 67, 68, 84)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(60)]
    texts += ["Two Words", "two\n\nWORDS", "two words!", "É", "é"]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    "similarity, block_size", [(SimilarityConfig(), 4), (SimilarityConfig(3, 55), 512)]
)
def test_groups_and_pairs_match_brute_force(spark, similarity, block_size):
    rows = generate_edge_case_corpus()
    expected_groups, expected_pairs = brute_force_near_duplicates(rows, similarity)
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    assert (
        to_multiset(find_duplicate_groups(docs, similarity, block_size))
        == expected_groups
    )
    assert (
        to_multiset(find_similar_pairs(docs, similarity, block_size).drop("similarity"))
        == expected_pairs
    )


def test_full_search_finds_matches_missed_by_likely_pairs(spark, monkeypatch):
    original_likely_pairs = tiles.likely_pairs
    monkeypatch.setattr(
        tiles,
        "likely_pairs",
        lambda *args: original_likely_pairs(*args).where("hash(a) > 0"),
    )
    rows = generate_edge_case_corpus()
    groups_df = find_duplicate_groups(create_documents_df(spark, rows), block_size=3)
    assert (
        to_multiset(groups_df)
        == brute_force_near_duplicates(rows, SimilarityConfig())[0]
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    original_verify = near_duplicates._verify
    pair_counts = []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    rows = [(n, f"{random_text(1, 80)} copy{n}") for n in range(1500)]
    groups_df = find_duplicate_groups(create_documents_df(spark, rows), block_size=64)
    assert to_multiset(groups_df.select("component_id")) == {(0,): 1500}
    assert sum(pair_counts) < 5 * len(rows)


def test_connected_components_of_path_and_star_graphs_across_partitions(spark):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(-200, 200)] + [
        (1000, 1001 + n) for n in range(300)
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)
    ]
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = connected_components(
            table(spark, edges, a="int64", b="int64").repartition(8)
        ).collect()
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert len(actual) == len(expected)
    assert find_connected_components(expected, actual) == expected
    assert len({row.component for row in actual}) == len(
        {min(g) for g in expected.values()}
    )
