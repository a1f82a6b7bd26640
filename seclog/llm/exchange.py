"""Aggregate a corpus's hashed windows by key and join each key's total back to its windows.

This is equivalent to a ``groupBy`` followed by a join, for inputs with hundreds of keys per row.
One row per key would shuffle many times the corpus size, so keys are shuffled in packed blocks:

1. Rows are hash-partitioned into shards of a few megabytes. Each shard pre-aggregates its keys, so
   even a heavily skewed key yields one entry per shard, and sends one block to each bucket.
2. Each bucket aggregates entries by fingerprint and returns each block's totals in request order.
3. Each shard is cogrouped with its responses, recomputes its keys and looks up totals by position.

The number of shards and buckets scales with the input size to keep each one small. When there are
too many buckets for a shard to fill a block for each, blocks are routed through relay nodes, as in
a butterfly network. A relay pre-aggregates and forwards incoming keys the same way a shard does.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from seclog.llm.batches import pack, run_starts, unpack
from seclog.llm.columns import DOCUMENT_KEY

# A worker needs about 40x the shard size in memory, and retains it while idle between tasks.
_SHARD_BYTES = 2 * 1024 * 1024
_MAX_FAN_OUT = 8192

_REQUEST_SCHEMA = "node long, sender long, hashes binary, prints binary, values binary"
_RESPONSE_SCHEMA = "node long, sender long, totals binary"


@dataclass(frozen=True)
class Aggregator:
    """The reduce function for a key's values, and the dtypes of shuffled fingerprints and values."""

    combine: np.ufunc
    fingerprint: type
    value: type


# 32-bit fingerprints occasionally collide, so a count may be overestimated but never underestimated.
# All occurrences of a key still get the same count.
COUNT = Aggregator(np.add, np.uint32, np.uint32)
MIN = Aggregator(np.minimum, np.uint64, np.int64)


class Keys(NamedTuple):
    """A shard's keys: ``hashes`` select the bucket and ``fingerprints`` identify keys within it.

    ``context`` is arbitrary caller data that is passed back along with the totals.
    """

    hashes: np.ndarray
    fingerprints: np.ndarray
    values: np.ndarray
    context: Any

    @classmethod
    def counted(cls, hashes: np.ndarray, context: Any) -> "Keys":
        """Create keys for ``COUNT``, each with a value of 1."""
        return cls(hashes, hashes, np.ones(len(hashes), np.uint32), context)


def map_with_aggregates(
    rows: DataFrame,
    payload_col: str,
    aggregator: Aggregator,
    extract_keys: Callable[[pa.Table], Keys],
    finalize: Callable[[pa.Table, Keys, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``finalize(shard, keys, totals)`` to each shard, with one global total per key.

    ``rows`` must contain the ``DOCUMENT_KEY`` columns. The size of ``payload_col`` is used to
    estimate the size of the keys. Exact duplicate rows are dropped before aggregation.
    """
    total_bytes = rows.agg(F.sum(octet_length(payload_col))).first()[0] or 0
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_shards = max(math.ceil(total_bytes / _SHARD_BYTES), shuffle_partitions)
    n_hops = max(math.ceil(math.log(min_shards, _MAX_FAN_OUT)), 1)
    fan_out = math.ceil(min_shards ** (1 / n_hops))
    first_hop = _RoutingHop(
        aggregator, fan_out**n_hops, fan_out, stride=fan_out ** (n_hops - 1)
    )

    node = pmod(xxhash64(*DOCUMENT_KEY), lit(first_hop.n_nodes))
    shards = (
        rows.withColumn("node", node).repartition("node").distinct().groupBy("node")
    )
    return first_hop.there_and_back(shards, extract_keys, finalize, schema)


@dataclass(frozen=True)
class _RoutingHop:
    """A routing step that sets the node id's base-``fan_out`` digit at ``stride`` to the bucket's."""

    tally: Aggregator
    n_nodes: int
    fan_out: int
    stride: int

    def there_and_back(
        self,
        nodes: GroupedData,
        extract_keys: Callable,
        finalize: Callable,
        schema: str,
    ) -> DataFrame:
        def build_requests(shard: pa.Table) -> pa.Table:
            return self._requests(extract_keys(shard), shard["node"][0].as_py())

        def aggregate_requests(requests: pa.Table) -> pa.Table:
            keys = self._received(requests)
            groups = _KeyGroups(keys.fingerprints)
            return _build_responses(
                requests, keys, groups.spread(groups.reduce(keys.values, self.tally))
            )

        def apply_responses(shard: pa.Table, responses: pa.Table) -> pa.Table:
            keys = extract_keys(shard)
            totals, _ = unpack(responses.sort_by("sender")["totals"], self.tally.value)
            return finalize(shard, keys, _KeyGroups(keys.hashes).spread(totals))

        grouped_requests = nodes.applyInArrow(build_requests, _REQUEST_SCHEMA).groupBy(
            "node"
        )
        if self.stride == 1:
            responses_df = grouped_requests.applyInArrow(
                aggregate_requests, _RESPONSE_SCHEMA
            )
        else:
            next_hop = replace(self, stride=self.stride // self.fan_out)
            responses_df = next_hop.there_and_back(
                grouped_requests, self._received, _build_responses, _RESPONSE_SCHEMA
            )
        return nodes.cogroup(responses_df.groupBy("node")).applyInArrow(
            apply_responses, schema
        )

    def _requests(self, keys: Keys, node: int) -> pa.Table:
        groups = _KeyGroups(keys.hashes)
        hashes = keys.hashes[groups.members]
        fingerprints = keys.fingerprints[groups.members]
        # Buckets are hash ranges, so the sorted keys are already in block order.
        buckets = (((hashes >> 32) * np.uint64(self.n_nodes)) >> 32).astype(np.int64)
        starts = run_starts(buckets // self.stride)
        offsets = np.append(starts, len(buckets))
        digit_deltas = (
            buckets[starts] // self.stride % self.fan_out
            - node // self.stride % self.fan_out
        )
        return pa.table(
            {
                "node": node + digit_deltas * self.stride,
                "sender": np.full(len(starts), node, np.int64),
                # Only relay nodes need the hashes, so omit them on the last hop.
                "hashes": pack(hashes, offsets * (self.stride > 1)),
                "prints": pack(fingerprints.astype(self.tally.fingerprint), offsets),
                "values": pack(groups.reduce(keys.values, self.tally), offsets),
            }
        )

    def _received(self, requests: pa.Table) -> Keys:
        hashes, _ = unpack(requests["hashes"], np.uint64)
        fingerprints, _ = unpack(requests["prints"], self.tally.fingerprint)
        return Keys(hashes, fingerprints, *unpack(requests["values"], self.tally.value))


def _build_responses(requests: pa.Table, keys: Keys, totals: np.ndarray) -> pa.Table:
    blocks = pack(totals, keys.context)
    return pa.table(
        {"node": requests["sender"], "sender": requests["node"], "totals": blocks}
    )


class _KeyGroups:
    """Sort-based grouping of an array of keys, in ascending key order."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        self._starts = run_starts(keys[self._order])
        self.members = self._order[self._starts]

    def reduce(self, values: np.ndarray, aggregator: Aggregator) -> np.ndarray:
        totals = aggregator.combine.reduceat(
            values[self._order].astype(np.int64), self._starts
        )
        return np.minimum(totals, np.iinfo(aggregator.value).max).astype(
            aggregator.value
        )

    def spread(self, totals: np.ndarray) -> np.ndarray:
        expanded = np.empty(len(self._order), totals.dtype)
        expanded[self._order] = np.repeat(
            totals, np.diff(self._starts, append=len(expanded))
        )
        return expanded
