"""Connected components over integer node IDs, with map-side contraction before each shuffle."""

from collections.abc import Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from seclog.llm.batches import mix64
from seclog.operators.joins import lookup_join
from seclog.sources.folders import materialize

_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the ``(a, b)`` edges.

    Each component is labelled with the ID of one of its nodes.

    Each task contracts its edges into star graphs. Roots that share a node are connected in the
    next, smaller graph, until no edges remain. A node is shuffled once per task regardless of its
    degree, and roots are chosen at random so that long chains contract quickly.

    ``edges`` should be materialized so that a retried task reads them in the same order.
    """
    label_mappings = []
    for iteration in count():
        stars = edges.mapInArrow(
            partial(_contract_to_stars, seed=iteration), "node long, centre long"
        )
        min_root = F.min("centre").over(Window.partitionBy("node"))
        stars = materialize(stars.withColumn("component", min_root))
        label_mappings.append(stars.select("node", "component").distinct())
        cross_edges = stars.where(F.col("centre") != F.col("component"))
        if cross_edges.isEmpty():
            break
        edges = materialize(
            cross_edges.select("centre", "component").toDF("a", "b").distinct()
        )

    components = label_mappings.pop()
    for mapping_df in reversed(label_mappings):
        components = merge_components(mapping_df, components)
    return materialize(components)


def merge_components(df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Relabel each ``component`` in ``df`` that matches a ``node`` in ``mapping_df``."""
    joined_df = lookup_join(df, mapping_df.toDF("component", "merged"), ["component"])
    return joined_df.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _contract_to_stars(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = np.concatenate(
            [batch[col].to_numpy() for col in ("a", "b") for batch in chunk]
        )
        ranks = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed))
        _, first_indices, inverse = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes, (a, b) = endpoints[first_indices], inverse.reshape(2, -1)
        parents = np.arange(len(nodes))
        while (a != b).any():
            np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
            while (parents[parents] != parents).any():
                parents = parents[parents]
            a, b = parents[a], parents[b]
        yield pa.record_batch({"node": nodes, "centre": nodes[parents]})
