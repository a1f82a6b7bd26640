"""Find and group near-duplicate documents with an exact Jaccard similarity join on word shingles.

Each document is represented by its set of distinct shingles, with ASCII letters lowercased. A text
shorter than the shingle size forms a single shingle. A text that is null or has no words has an
empty set and matches nothing. Rows with the same ``doc_id`` and ``text`` count as one document;
rows that share only an ID are different documents. Null IDs sort last.

Identical sets are deduplicated first. The rest are compared in size-banded tiles of ``block_size``
sets per side, using bitmaps to bound their overlap (see ``tiles``). The remaining candidate pairs
are verified by intersecting their sorted shingles.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    col,
    greatest,
    least,
    monotonically_increasing_id,
    row_number,
    struct,
)

from seclog.llm import tiles
from seclog.llm.columns import DOCUMENT_KEY, PassthroughColumns, document_key
from seclog.llm.components import connected_components, merge_components
from seclog.llm.shingles import SimilarityConfig, build_shingle_sets
from seclog.llm.steps import MaterializedStep, materialize_result
from seclog.operators.joins import lookup_join

BLOCK_SIZE = 512


def find_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = BLOCK_SIZE,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``class_id`` for each row.

    ``component_id`` is the smallest ID in the row's connected component, and ``class_id`` is the
    smallest among documents with the same shingle set. Edges within a component are not enumerated
    exhaustively, so very large groups stay cheap.
    """
    assignments = materialize_result(
        docs.sparkSession, lambda: _assign_components(docs, similarity, block_size)
    )
    passthrough = PassthroughColumns(keep)
    joined_df = lookup_join(
        passthrough.take(docs, *document_key()), assignments, DOCUMENT_KEY
    )
    return passthrough.restore(joined_df, "n_shingles", "component_id", "class_id")


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``(class_a, class_b, overlap, similarity)`` for each matching pair of distinct sets.

    The number of pairs is quadratic in the size of a near-duplicate group.
    """

    def compute_pairs() -> DataFrame:
        sets = _distinct_shingle_sets(
            MaterializedStep(build_shingle_sets(docs, similarity)).rows
        )
        matches = _verify(
            tiles.find_candidate_pairs(sets, similarity, block_size), sets, similarity
        )
        union_size = col("a.n_shingles") + col("b.n_shingles") - col("overlap")
        return matches.select(
            least("a.first", "b.first")["doc_id"].alias("class_a"),
            greatest("a.first", "b.first")["doc_id"].alias("class_b"),
            "overlap",
            (col("overlap") / union_size).alias("similarity"),
        )

    return materialize_result(docs.sparkSession, compute_pairs)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Deduplicate the input, keeping exactly one row for the first document of each group."""
    assignments = materialize_result(
        docs.sparkSession, lambda: _assign_components(docs, similarity, block_size)
    )
    passthrough = PassthroughColumns(docs.columns, working=["text"])
    key = struct(*DOCUMENT_KEY).alias("key")
    keyed_df = passthrough.take(docs, *document_key(), "text").select("*", key)
    # Rows with the same key may differ in other columns, so use those as the tiebreaker.
    window = Window.partitionBy("key").orderBy(
        struct(*passthrough.aliases).cast("string")
    )
    deduped_df = keyed_df.withColumn("copy", row_number().over(window)).where(
        col("copy") == 1
    )
    return passthrough.restore(
        deduped_df.join(assignments.where("is_first").select(key), "key", "left_semi")
    )


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Assign components: merge likely pairs first, then search exhaustively across components."""
    shingled_df = MaterializedStep(build_shingle_sets(docs, similarity)).rows
    sets = _distinct_shingle_sets(shingled_df)
    for find_candidates in (tiles.likely_pairs, tiles.find_candidate_pairs):
        matches = _verify(
            find_candidates(sets, similarity, block_size), sets, similarity
        )
        edges = MaterializedStep(
            matches.select("a.component", "b.component").toDF("a", "b")
        ).rows
        if not edges.isEmpty():
            sets = merge_components(sets, connected_components(edges))

    representatives = sets.groupBy("component").agg(F.min("first").alias("head"))
    classes = lookup_join(sets, representatives, ["component"]).select(
        "digest", "first", "head"
    )
    is_isolated = col("n_unique").isNull()
    isolated_df = shingled_df.where(is_isolated).withColumns(
        {"first": _order(), "head": _order()}
    )
    clustered_df = lookup_join(
        shingled_df.where(~is_isolated), MaterializedStep(classes).rows, ["digest"]
    )
    return isolated_df.unionByName(clustered_df).select(
        *DOCUMENT_KEY,
        "n_shingles",
        col("head.doc_id").alias("component_id"),
        col("first.doc_id").alias("class_id"),
        (col("head") == _order()).alias("is_first"),
    )


def _order() -> Column:
    """Return the document sort key, with null IDs last."""
    return struct(col("doc_id").isNull().alias("is_nameless"), *DOCUMENT_KEY)


def _distinct_shingle_sets(shingled_df: DataFrame) -> DataFrame:
    """Deduplicate the sets that may match, giving each its own component and ``first`` document."""
    value_cols = [
        name for name in shingled_df.columns if name not in (*DOCUMENT_KEY, "digest")
    ]
    sets = (
        shingled_df.where(col("n_unique").isNotNull())
        .groupBy("digest")
        .agg(
            F.min(_order()).alias("first"),
            *(any_value(name).alias(name) for name in value_cols),
        )
    )
    indexed_df = MaterializedStep(
        sets.withColumn("set_id", monotonically_increasing_id())
    ).rows
    return indexed_df.withColumn("component", col("set_id"))


def _verify(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs that match, with their ``overlap`` and a metadata struct for each side."""
    pairs = MaterializedStep(pairs).rows
    for side in ("a", "b"):
        details = struct("first", "component", "n_shingles").alias("details")
        side_df = sets.select(col("set_id").alias(side), details, "shared")
        pairs = lookup_join(pairs, side_df, [side], "inner").drop(side)
        pairs = pairs.withColumnsRenamed({"details": side, "shared": f"shared_{side}"})
    overlap = arrow_udf(_intersection_sizes, "long")("shared_a", "shared_b").alias(
        "overlap"
    )
    sizes = col("a.n_shingles"), col("b.n_shingles")
    return pairs.select("a", "b", overlap).where(
        similarity.links(col("overlap"), *sizes)
    )


def _intersection_sizes(left: pa.Array, right: pa.Array) -> pa.Array:
    def count_overlap(packed_a: pa.BinaryScalar, packed_b: pa.BinaryScalar) -> int:
        a, b = (
            np.frombuffer(packed.as_py(), np.uint64) for packed in (packed_a, packed_b)
        )
        return np.count_nonzero(a.take(a.searchsorted(b), mode="clip") == b)

    return pa.array(map(count_overlap, left, right), pa.int64())
