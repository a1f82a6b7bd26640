"""Generate candidate pairs of shingle sets using size-banded tiles and bitmap signatures.

A *posting list* holds the sets in one size band whose prefix contains a given shingle. A *tile*
compares two blocks of a posting list, so its cost is bounded regardless of the list's length. The
Hamming distance between two bitmaps gives an upper bound on the sets' overlap (Sandes, Teodoro and
Melo, Information Systems 2020), and a tile only emits pairs whose bound meets the threshold.

The input has one row per distinct set: a ``set_id``, its currently known connected ``component``,
and the columns of ``shingles.build_shingle_sets``. The output is distinct ``(a, b)`` set id pairs.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    some,
    struct,
    when,
    xxhash64,
)

from seclog.llm.batches import unpack
from seclog.llm.columns import ceil_div
from seclog.llm.shingles import SimilarityConfig
from seclog.llm.steps import MaterializedStep
from seclog.operators.joins import lookup_join

_BAND_RATIO = 1.25
_PAIR_SCHEMA = "a long, b long"


def likely_pairs(
    sets: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return a few pairs per set that are likely to match and to connect most of its cluster.

    Each block of an anchor's posting list yields a maximum spanning forest weighted by similarity
    upper bounds. Multi-block lists are hash-partitioned with two salts so that their blocks overlap.
    """
    postings = _build_posting_lists(sets, "anchors", lit(True), similarity)
    num_blocks = ceil_div(col("list_size"), block_size)
    salted = postings.withColumn(
        "deal", explode(sequence(lit(1), least(num_blocks, lit(2))))
    )
    block = pmod(xxhash64("list_id", "deal", "set_id"), num_blocks)

    def find_forest_edges(tile: pa.Table) -> pa.Table:
        return _build_pair_table(
            tile,
            tile,
            *_max_spanning_forest(_similarity_bounds(tile, tile, similarity))
        )

    assignments = salted.select("list_id", "deal", block.alias("block"), "set_id")
    tiles = _with_signatures(assignments, sets).groupBy("list_id", "deal", "block")
    return tiles.applyInArrow(find_forest_edges, _PAIR_SCHEMA).distinct()


def find_candidate_pairs(
    sets: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return all pairs of sets in different components that the similarity bounds cannot prune.

    The smaller set of a pair is indexed by a shorter prefix and goes on the left side of a tile. In
    a long posting list, the largest component gets dedicated blocks, never compared with each other.
    """
    size = col("n_shingles")
    percent = similarity.percent
    short_prefix_length = size - ceil_div(2 * percent * size, 100 + percent) + 1
    in_short_prefix = col("n_unique") + col("rank") < short_prefix_length
    postings = MaterializedStep(
        _build_posting_lists(sets, "prefix", in_short_prefix, similarity)
    ).rows

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        on_left = tile["on_left"].to_numpy()
        left = tile.filter(on_left)
        right = tile.filter(~on_left)
        (size_a, size_b), (id_a, id_b), (component_a, component_b) = (
            _broadcast_column(left, right, name)
            for name in ("n_shingles", "set_id", "component")
        )
        is_ordered = (size_a < size_b) | ((size_a == size_b) & (id_a < id_b))
        is_candidate = _similarity_bounds(left, right, similarity) > 0
        pair_indices = np.nonzero(
            is_candidate & is_ordered & (component_a != component_b)
        )
        return _build_pair_table(left, right, *pair_indices)

    tiles = _with_signatures(_assign_tiles(postings, block_size), sets).groupBy(
        "list_id", "row", "column"
    )
    return tiles.applyInArrow(find_tile_pairs, _PAIR_SCHEMA).distinct()


def _build_posting_lists(
    sets: DataFrame,
    shingles_col: str,
    is_left_eligible: Column,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the postings of lists that span multiple components, deduplicating identical lists."""

    def size_band(size: Column) -> Column:
        return floor(log(size) / math.log(_BAND_RATIO))

    # Replicate each set to the size bands of all smaller sets that it could match.
    size = col("n_shingles")
    bands = sequence(
        size_band(ceil_div(size * similarity.percent, 100)), size_band(size)
    )
    postings = (
        sets.withColumns({"own_band": size_band(size), "band": explode(bands)})
        .select("*", posexplode(shingles_col).alias("rank", "shingle"))
        .select(
            xxhash64("shingle", "band").alias("list_id"),
            "set_id",
            "component",
            (is_left_eligible & (col("band") == col("own_band"))).alias("may_be_left"),
        )
    )
    list_stats = postings.groupBy("list_id").agg(
        count("*").alias("list_size"),
        F.min("set_id").alias("first_member"),
        bit_xor(xxhash64("set_id", "may_be_left")).alias("membership"),
        (some("may_be_left") & (F.min("component") < F.max("component"))).alias(
            "is_open"
        ),
    )
    distinct_lists = (
        list_stats.where("is_open")
        .groupBy("list_size", "first_member", "membership")
        .agg(F.min("list_id").alias("list_id"))
        .select("list_id", "list_size")
    )
    return lookup_join(
        postings, MaterializedStep(distinct_lists).rows, ["list_id"], "inner"
    )


def _assign_tiles(postings: DataFrame, block_size: int) -> DataFrame:
    """Replicate each posting to the ``row`` and ``column`` of all its tiles, on each eligible side."""
    largest_components = (
        postings.where(col("list_size") > block_size)
        .groupBy("list_id", "component")
        .count()
        .groupBy("list_id")
        .agg(F.max(struct("count", "component"))["component"].alias("majority"))
    )
    sides = when(col("may_be_left"), lit([True, False])).otherwise(lit([False]))
    postings_by_side = lookup_join(postings, largest_components, ["list_id"]).select(
        "list_id",
        "set_id",
        col("component").eqNullSafe(col("majority")).alias("is_major"),
        explode(sides).alias("on_left"),
    )
    on_left = col("on_left")
    is_major = col("is_major")

    def count_blocks(side: Column) -> Column:
        conditions = {"minor": side & ~is_major, "major": side & is_major}
        return struct(
            *(
                ceil_div(count_if(cond), block_size).alias(name)
                for name, cond in conditions.items()
            )
        )

    grid_shapes = postings_by_side.groupBy("list_id").agg(
        count_blocks(on_left).alias("rows"), count_blocks(~on_left).alias("columns")
    )
    own_counts = when(on_left, col("rows")).otherwise(col("columns"))
    other_counts = when(on_left, col("columns")).otherwise(col("rows"))
    posting_hash = xxhash64("list_id", "set_id")
    major_block = when(
        is_major, own_counts["minor"] + pmod(posting_hash, own_counts["major"])
    )
    num_partners = other_counts["minor"] + when(is_major, 0).otherwise(
        other_counts["major"]
    )
    assignments = lookup_join(postings_by_side, grid_shapes, ["list_id"]).withColumns(
        {
            "block": major_block.otherwise(pmod(posting_hash, own_counts["minor"])),
            "partner": explode(
                when(num_partners > 0, sequence(lit(0), num_partners - 1))
            ),
        }
    )
    return assignments.select(
        "list_id",
        when(on_left, col("block")).otherwise(col("partner")).alias("row"),
        when(on_left, col("partner")).otherwise(col("block")).alias("column"),
        "on_left",
        "set_id",
    )


def _with_signatures(assignments: DataFrame, sets: DataFrame) -> DataFrame:
    signatures = sets.select("set_id", "component", "n_shingles", "n_unique", "bitmap")
    return lookup_join(assignments, signatures, ["set_id"], "inner")


def _broadcast_column(
    left: pa.Table, right: pa.Table, name: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the named column from both sides, shaped for NumPy broadcasting over the tile."""
    return left[name].to_numpy()[:, None], right[name].to_numpy()[None, :]


def _similarity_bounds(
    left: pa.Table, right: pa.Table, similarity: SimilarityConfig
) -> np.ndarray:
    """Return an upper bound on each pair's similarity, or 0 if the bound is below the threshold."""
    if not (len(left) and len(right)):
        return np.zeros((len(left), len(right)))
    unpacked = [unpack(side["bitmap"], np.uint64) for side in (left, right)]
    width = min(np.diff(offsets).min() for _, offsets in unpacked)
    # XOR-folding a bitmap gives exactly the bitmap that the set would have at the smaller width.
    left_bitmaps, right_bitmaps = (
        np.array(
            [
                np.bitwise_xor.reduce(bitmap.reshape(-1, width))
                for bitmap in np.split(words, word_offsets[1:-1])
            ]
        )
        for words, word_offsets in unpacked
    )
    hamming = np.array(
        [
            np.bitwise_count(row ^ right_bitmaps).sum(1, dtype=np.int64)
            for row in left_bitmaps
        ]
    )
    size_a, size_b = _broadcast_column(left, right, "n_shingles")
    min_symmetric_diff = hamming + sum(_broadcast_column(left, right, "n_unique"))
    overlap = np.minimum(
        (size_a + size_b - min_symmetric_diff) // 2, np.minimum(size_a, size_b)
    )
    return (
        similarity.links(overlap, size_a, size_b)
        * overlap
        / (size_a + size_b - overlap)
    )


def _max_spanning_forest(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum spanning forest's edge endpoints (Prim's algorithm); weight 0 means no edge."""
    best_weights = np.zeros(len(weights))
    parents = np.full(len(weights), -1)
    is_unvisited = np.ones(len(weights), bool)
    for _ in weights:
        node = np.argmax(np.where(is_unvisited, best_weights, -1))
        is_unvisited[node] = False
        is_improved = is_unvisited & (weights[node] > best_weights)
        best_weights[is_improved], parents[is_improved] = (
            weights[node, is_improved],
            node,
        )
    return np.flatnonzero(parents >= 0), parents[parents >= 0]


def _build_pair_table(
    left: pa.Table, right: pa.Table, rows: np.ndarray, columns: np.ndarray
) -> pa.Table:
    endpoint_ids = left["set_id"].to_numpy()[rows], right["set_id"].to_numpy()[columns]
    return pa.table({"a": np.minimum(*endpoint_ids), "b": np.maximum(*endpoint_ids)})
