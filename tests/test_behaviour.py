"""Tests for source IP clustering, daily account anomaly scores and graph algorithms."""

import random
from collections import Counter

import numpy as np
import pytest

from seclog.operators.accounts import compute_anomaly_scores
from seclog.operators.addresses import cluster_addresses
from seclog.operators.graphs import connected_components, find_nearest_seeds
from seclog.plans import hunting
from seclog.schemas import TEXT, build_schema
from tests.helpers import at, to_multiset, events, create_df, run_sql
from tests.odd_data import SECONDS_PER_DAY

EDGE_SCHEMA = build_schema(a=TEXT, b=TEXT)


def squared_error(points, cluster_ids):
    clusters = (points[cluster_ids == cluster_id] for cluster_id in set(cluster_ids))
    return sum(((cluster - cluster.mean(0)) ** 2).sum() for cluster in clusters)


def test_clusters_converge_and_beat_volume_bucket_baseline(spark, data_dir):
    result_df = hunting.cluster_source_ips(spark, data_dir)
    features_sql = """
        SELECT src_ip, count(*), count(*) FILTER (http_status IN (401, 403, 429)),
               count(DISTINCT user_name), count(DISTINCT uri)
        FROM event_history WHERE src_ip IS NOT NULL GROUP BY src_ip
    """
    assert to_multiset(result_df.drop("cluster_id")) == to_multiset(
        run_sql(data_dir, features_sql)
    )
    if result_df.isEmpty():
        return
    matrix = np.array([row[1:] for row in result_df.collect()])
    points = np.log1p(matrix[:, :4])
    cluster_ids = matrix[:, 4]
    assert set(cluster_ids) == set(range(6))
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(0) for cluster_id in range(6)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest == cluster_ids).mean() >= 0.98
    volume_buckets = np.digitize(matrix[:, 0], [2, 4, 8, 16, 32])
    assert squared_error(points, cluster_ids) <= squared_error(points, volume_buckets)


@pytest.mark.parametrize(
    "sizes, clusters", [([3, 3], 1), ([2, 3, 3, 9], 3), (range(32, 40), 6)]
)
def test_cluster_count_is_capped_by_distinct_points(spark, sizes, clusters):
    events_df = events(
        spark,
        *({"src_ip": str(n)} for n, size in enumerate(sizes) for _ in range(size)),
    )
    assert {row.cluster_id for row in cluster_addresses(events_df).collect()} == set(
        range(clusters)
    )


def test_each_anomaly_type_ranks_above_normal_days(spark):
    def make_daily_events(user, day, hour=9, count=4, **overrides):
        defaults = {
            "user_name": user,
            "src_ip": "home",
            "action": "api_request",
            "bytes_out": 1000,
        }
        return [
            {
                **defaults,
                "event_ts": at(day * SECONDS_PER_DAY + hour * 3600),
                **overrides,
            }
        ] * count

    anomalies = {
        "hours": {"hour": 2},
        "addresses": {"src_ip": "abroad"},
        "actions": {"action": "role_change"},
        "volume": {"count": 200, "bytes_out": 20},
        "egress": {"bytes_out": 10**8},
    }
    rows = make_daily_events("newcomer", 0, count=500)
    for day in range(10):
        rows += make_daily_events("roamer", day, src_ip=f"hotel{day}")
        for user, anomaly in anomalies.items():
            rows += make_daily_events(user, day, **(anomaly if day == 6 else {}))
    ranked = compute_anomaly_scores(events(spark, *rows)).orderBy("place").collect()
    assert {(row.user_name, row.event_date, row.main_reason) for row in ranked[:5]} == {
        (user, at(6 * SECONDS_PER_DAY).date(), user) for user in anomalies
    }
    assert all(row.score == 0 and row.main_reason is None for row in ranked[5:])


def test_every_account_day_is_ranked(spark, data_dir):
    ranked_df = hunting.user_anomaly_scores(spark, data_dir)
    daily_counts_sql = """
        SELECT user_name, event_ts::DATE, count(*) FROM event_history
        WHERE user_name IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
    """
    assert to_multiset(
        ranked_df.select("user_name", "event_date", "events")
    ) == to_multiset(run_sql(data_dir, daily_counts_sql))
    rows = sorted(
        ranked_df.collect(), key=lambda row: (-row.score, row.user_name, row.event_date)
    )
    assert [row.place for row in rows] == list(range(1, len(rows) + 1))


@pytest.fixture(scope="module")
def links():
    rng = random.Random(3)
    chain = [(f"chain{n:03}", f"chain{n + 1:03}") for n in range(56)]
    star = [("hub", f"spoke{n}") for n in range(300)]
    random_edges = [
        (f"n{rng.randrange(300)}", f"n{rng.randrange(300)}") for _ in range(200)
    ]
    return chain + star + random_edges + [("loop", "loop")] + chain[:3]


def propagate_until_converged(edges, node_values, message_fn):
    """Propagate values along undirected edges, keeping each node's minimum, until convergence."""
    while True:
        previous_values = dict(node_values)
        for a, b in edges + [(b, a) for a, b in edges]:
            if a in node_values:
                node_values[b] = min(
                    message_fn(node_values[a]),
                    node_values.get(b, message_fn(node_values[a])),
                )
        if node_values == previous_values:
            return node_values


def test_connected_components_match_reference(spark, links):
    expected = propagate_until_converged(
        links, {node: node for edge in links for node in edge}, lambda label: label
    )
    actual = connected_components(create_df(spark, EDGE_SCHEMA, links)).collect()
    assert Counter(row.node for row in actual) == Counter(expected.keys())
    component_pairs = {(row.component, expected[row.node]) for row in actual}
    assert (
        len(component_pairs)
        == len(set(expected.values()))
        == len({row.component for row in actual})
    )


def test_nearest_seeds_match_reference(spark, links):
    seeds = ["chain056", "chain000", "spoke7", "spoke3", "n1", "n2", "n3", "unlinked"]
    expected = propagate_until_converged(
        links, {seed: (0, seed) for seed in seeds}, lambda path: (path[0] + 1, path[1])
    )
    seeds_df = create_df(spark, build_schema(node=TEXT), [(seed,) for seed in seeds])
    result_df = find_nearest_seeds(create_df(spark, EDGE_SCHEMA, links), seeds_df)
    assert to_multiset(result_df) == {
        (node, seed, hops): 1 for node, (hops, seed) in expected.items()
    }
