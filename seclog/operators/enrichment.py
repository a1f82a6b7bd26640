"""Enrich events with reference data: an IP reputation feed and the host inventory."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lead,
    lit,
    lower,
    max_by,
    nvl,
    struct,
    substring_index,
)

from seclog.functions.addresses import ipv4_to_int, cidr_size, network_address
from seclog.functions.events import all_not_null, is_suspicious
from seclog.functions.times import (
    HOUR,
    SECOND,
    floor_to_multiple,
    from_micros,
    to_micros,
)
from seclog.operators.joins import lookup_join
from seclog.operators.ranking import add_exclusive_prefix_sums
from seclog.operators.timelines import gap_statistics
from seclog.sources.folders import materialize

# Sentinel later than any timestamp, in microseconds.
_NO_EXPIRY_TIME = 2**62


def watchlist_matches(events: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Aggregate the events from each watchlist entry's IPv4 range while the entry was active.

    Events are never joined directly to entries, so many nested ranges around a busy gateway stay
    cheap. Instead, each address gets a cumulative event count. A listing's event count is the
    difference between the values at its start and end, which also locate its first and last event.
    """
    events = events.where(all_not_null("src_ip", "event_ts"))
    listings = materialize(
        _join_addresses_to_ranges(events.select("src_ip").distinct(), watchlist)
    )
    bounds = {
        "start": to_micros("listed_ts"),
        "end": nvl(to_micros("expires_ts"), lit(_NO_EXPIRY_TIME)),
    }
    timeline = materialize(_cumulative_event_counts(events, listings, bounds.values()))

    for name, time in bounds.items():
        counts = timeline.select("src_ip", "time", col("earlier").alias(name))
        listings = lookup_join(
            listings.withColumn("time", time), counts, ["src_ip", "time"], "inner"
        )
    matched = materialize(listings.where(col("end") > col("start")))
    event_times = timeline.where(col("count") > 0).withColumn(
        "seen", from_micros("time")
    )
    first_seen = event_times.selectExpr(
        "src_ip", "earlier AS start", "seen AS first_seen"
    )
    last_seen = event_times.selectExpr(
        "src_ip", "earlier + count AS end", "seen AS last_seen"
    )
    matched = matched.join(first_seen, ["src_ip", "start"]).join(
        last_seen, ["src_ip", "end"]
    )
    return matched.groupBy("entry_id", "cidr", "category").agg(
        F.sum(col("end") - col("start")).alias("events"),
        count("*").alias("addresses"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def _cumulative_event_counts(
    events: DataFrame, listings: DataFrame, bounds: Iterable[Column]
) -> DataFrame:
    """Count events per listed address at (``count``) and before (``earlier``) each event or bound."""
    listed_events = lookup_join(
        events, listings.select("src_ip").distinct(), ["src_ip"], "left_semi"
    )
    event_rows = listed_events.select(
        "src_ip", to_micros("event_ts").alias("time"), lit(1).alias("n")
    )
    boundary_rows = listings.select("src_ip", explode(array(*bounds)), lit(0))
    counts = (
        event_rows.union(boundary_rows)
        .groupBy("src_ip", "time")
        .agg(F.sum("n").alias("count"))
    )
    counts = counts.withColumn("hour", floor_to_multiple("time", HOUR))
    return add_exclusive_prefix_sums(
        counts, ["src_ip"], "hour", "time", earlier=col("count")
    )


def _join_addresses_to_ranges(addresses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Join addresses to the CIDR ranges that contain them, with one equi-join key per range size."""
    cidr, size = col("cidr"), col("size")
    base_address = ipv4_to_int(substring_index(cidr, "/", 1))
    ranges = watchlist.withColumn("size", cidr_size(cidr)).where(all_not_null("size"))
    ranges = ranges.withColumn("start", network_address(base_address, size))
    # IPv4 ranges come in at most 33 sizes.
    sizes = ranges.agg(collect_set("size")).scalar()
    candidates = (
        addresses.withColumn("number", ipv4_to_int(col("src_ip")))
        .where(all_not_null("number"))
        .withColumn("sizes", sizes)
        .select("src_ip", "number", explode("sizes").alias("size"))
        .withColumn("start", network_address(col("number"), size))
    )
    matched = lookup_join(candidates, ranges, ["size", "start"], "inner")
    return matched.select("src_ip", *watchlist.columns)


def with_owners(events: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add the ``team`` and ``environment`` of each event's host as of the event time.

    Host matching is case-insensitive. ``is_matched`` indicates whether an inventory record was in
    effect. Records are converted to non-overlapping validity periods, so the join never duplicates
    an event. Each event is compared with every period of its host, which is acceptable because
    host ownership rarely changes.
    """
    records = inventory.groupBy(lower("host").alias("_host"), "valid_from").agg(
        max_by(struct("team", "environment"), "record_id").alias("_owner")
    )
    host_window = Window.partitionBy("_host").orderBy("valid_from")
    periods = records.withColumn("valid_to", lead("valid_from").over(host_window))
    event_ts = col("event_ts")
    valid_to = col("valid_to")
    in_period = (event_ts >= col("valid_from")) & (
        valid_to.isNull() | (event_ts < valid_to)
    )
    keyed_events = events.withColumn("_host", lower("host"))
    enriched = lookup_join(keyed_events, periods, ["_host"], "left", in_period)
    return enriched.select(
        *events.columns, all_not_null("_owner").alias("is_matched"), "_owner.*"
    )


def suspicious_by_team(events: DataFrame, inventory: DataFrame) -> DataFrame:
    """Count events, suspicious events and distinct hosts per owning team and environment."""
    return (
        with_owners(events, inventory)
        .groupBy("is_matched", "team", "environment")
        .agg(
            count("*").alias("events"),
            count_if(is_suspicious()).alias("suspicious"),
            count_distinct(lower("host")).alias("hosts"),
        )
    )


def logging_gaps(events: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the last event time and longest logging gap of each host in the events or inventory."""
    host = lower("host").alias("host")
    host_events = events.where(all_not_null("host", "event_ts")).select(
        host, "event_ts"
    )
    gap_stats = gap_statistics(host_events, ["host"], to_micros("event_ts"))
    inventory_hosts = inventory.select(host, lit(True).alias("known")).distinct()
    return gap_stats.join(inventory_hosts, "host", "full").select(
        "host",
        all_not_null("known").alias("in_inventory"),
        coalesce("events", lit(0)).alias("events"),
        from_micros("last").alias("last_seen"),
        expr(f"longest_gap div {SECOND}").alias("longest_gap_s"),
        from_micros("gap_start").alias("gap_start"),
    )
