"""Correlate IP addresses and user accounts that appear in the same events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    instr,
    lit,
    substr,
    substring_index,
    when,
)

from seclog.functions.events import all_not_null, is_suspicious
from seclog.operators.graphs import connected_components, find_nearest_seeds
from seclog.operators.joins import lookup_join
from seclog.operators.reports import top_talkers
from seclog.sources.folders import materialize


def _node_id(node_type: str, column: str) -> Column:
    return concat(lit(f"{node_type}:"), column)


def _node_type(column: str) -> Column:
    return substring_index(column, ":", 1)


def _node_name(column: str) -> Column:
    return substr(column, instr(column, ":") + 1)


def _build_edges(events: DataFrame) -> DataFrame:
    pairs = events.select("src_ip", "user_name").distinct()
    return pairs.select(
        _node_id("ip", "src_ip").alias("a"), _node_id("user", "user_name").alias("b")
    )


def incident_groups(events: DataFrame) -> DataFrame:
    """Group addresses and accounts into connected components linked by suspicious events.

    Returns one row per member, with the group's smallest address and its address and user counts.
    """
    edges = _build_edges(
        events.where(is_suspicious() & all_not_null("src_ip", "user_name"))
    )
    members = materialize(
        connected_components(edges).select(
            _node_type("node").alias("kind"),
            _node_name("node").alias("name"),
            "component",
        )
    )
    is_address = col("kind") == "ip"
    groups = members.groupBy("component").agg(
        F.min(when(is_address, col("name"))).alias("group_ip"),
        count_if(is_address).alias("group_addresses"),
        count_if(~is_address).alias("group_users"),
    )
    return lookup_join(members, groups, ["component"]).drop("component")


def pivot_from_top_suspicious_ips(events: DataFrame, seed_count: int = 20) -> DataFrame:
    """Return every address and account reachable from the IPs with the most suspicious events.

    ``seed_ip`` is the nearest of those IPs, and ``hops`` is the number of edges to it.
    """
    valid_events = events.where(all_not_null("src_ip", "user_name"))
    seed_ips = top_talkers(valid_events.where(is_suspicious()), "src_ip", seed_count)
    reachable = find_nearest_seeds(
        _build_edges(valid_events),
        seed_ips.select(_node_id("ip", "src_ip").alias("node")),
    )
    return reachable.select(
        _node_type("node").alias("kind"),
        _node_name("node").alias("name"),
        col("hops").cast("int"),
        _node_name("seed").alias("seed_ip"),
    )
