"""Mix corpus sources in target proportions of a word budget.

Each source is first repeated for as many full epochs as fit in its target. The remainder is filled
by weighted sampling without replacement (Efraimidis and Spirakis, 2006): each document gets an
exponentially distributed key divided by its quality, and documents are selected in key order until
their cumulative size reaches the budget. Documents are never truncated.

Keys are derived from hashes, so reruns and task retries produce the same sample. No per-source data
is collected to the driver, and the cumulative sum of a large source is partitioned by key range.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    sequence,
    shiftrightunsigned,
    size,
    try_divide,
    when,
    xxhash64,
)

from seclog.functions.evaluation import evaluate_once
from seclog.llm.columns import PassthroughColumns, text_or_empty, split_words
from seclog.operators.joins import lookup_join
from seclog.operators.ranking import add_global_row_number, add_exclusive_prefix_sums
from seclog.sources.folders import materialize

_MIN_QUALITY = 0.01
_DOCUMENTS_PER_RANGE = 200


@dataclass(frozen=True)
class MixConfig:
    """Settings for splitting ``budget`` times the corpus size across sources by ``weights``.

    ``weights`` is either a mapping by source, where missing sources get weight 0, or a list
    assigned round-robin to sources in code point order, nulls last. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            [*self.weights.values()]
            if isinstance(self.weights, Mapping)
            else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "a mix needs weights, and none of its numbers may be negative"
            )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    quality: Column | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute how many times each ``(doc_id, text, source)`` row appears in the mix.

    Returns the row's ``size`` in words, its source's ``source_size`` and ``target``, the words it
    contributes (``taken``) and its number of ``copies``. Each source ends up within half a document
    of its target.

    ``quality`` is the row's sampling weight; nulls and values below 0.01 become 0.01. By default it
    is 1 and decreases once a text's distinct-word ratio falls below 0.5. A null source is treated
    as its own source. Null or empty texts have size 0 and are never selected. Rows with the same
    ID, text and quality get the same key and are sampled together as one large document.
    """
    passthrough = PassthroughColumns(keep)
    sampled_words = (col("copies") * col("size")).alias("taken")
    plan_df = _build_plan(docs, config, quality, passthrough)
    return passthrough.restore(
        plan_df, "size", "source_size", "target", sampled_words, "copies"
    )


def apply_mix(
    docs: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Return the mixed corpus, with rows repeated per ``plan_mix`` and a 1-based ``epoch``."""
    passthrough = PassthroughColumns(docs.columns)
    selected_df = _build_plan(docs, config, quality, passthrough).where(
        col("copies") > 0
    )
    return passthrough.restore(
        selected_df, explode(sequence(lit(1), "copies")).alias("epoch")
    )


def _build_plan(
    docs: DataFrame,
    config: MixConfig,
    quality: Column | None,
    passthrough: PassthroughColumns,
) -> DataFrame:
    keyed_df = materialize(_with_sampling_keys(docs, config.seed, quality, passthrough))
    sources = keyed_df.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        count("*").alias("documents"),
        avg("quality").alias("mean_quality"),
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = materialize(
        _allocate_targets(sources, config).withColumn("epochs", epochs)
    )
    quotas = materialize(
        lookup_join(targets, _cutoff_keys(keyed_df, targets), ["source"])
    )
    is_sampled = coalesce(col("key") <= col("last_key"), lit(False))
    copies = when(col("size") > 0, col("epochs") + is_sampled.cast("long")).otherwise(0)
    return lookup_join(keyed_df, quotas, ["source"]).withColumn("copies", copies)


def _with_sampling_keys(
    docs: DataFrame, seed: int, quality: Column | None, passthrough: PassthroughColumns
) -> DataFrame:
    """Compute each row's ``source``, ``size``, ``quality`` and exponential sampling ``key``."""
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", text_or_empty()), 12)
    df = passthrough.take(
        docs,
        col("source").cast("string"),
        ((hash_bits + 0.5) / 2**52).alias("uniform"),
        (lit(None) if quality is None else quality).cast("double").alias("quality"),
        evaluate_once(split_words(text_or_empty())).alias("words"),
    )
    diversity = least(lit(1.0), try_divide(2 * size(array_distinct("words")), "size"))
    weight = diversity if quality is None else nanvl("quality", lit(0.0))
    return (
        df.withColumn("size", size("words").cast("long"))
        .withColumn("quality", greatest(weight, lit(_MIN_QUALITY)))
        .withColumn("key", -log("uniform") / col("quality"))
        .drop("uniform", "words")
    )


def _with_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(s), float(w))
            for s, w in config.weights.items()
        ]
        return materialize(sources.withColumn("weight", coalesce(*cases, lit(0.0))))
    ranked_df = add_global_row_number(sources, [asc_nulls_last("source")], "place")
    weights = lit([float(weight) for weight in config.weights])
    return ranked_df.withColumn(
        "weight", weights[((col("place") - 1) % size(weights)).cast("int")]
    )


def _allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate by water-filling: raise words per unit weight until no new source hits its cap."""
    sources = _with_weights(sources, config)
    weight = col("weight")
    cap = float(config.max_epochs) * col("source_size")
    rate, n_capped = 0.0, None
    while True:
        is_capped = rate * weight >= cap
        totals = sources.agg(
            count_if(is_capped).alias("n_full"),
            F.sum("source_size").alias("size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)).alias("full_size"),
            F.sum(when(~is_capped, weight.cast("decimal(38, 18)"))).alias(
                "open_weight"
            ),
        ).first()
        if totals.n_full == n_capped or not totals.open_weight:
            return sources.withColumn("target", least(rate * weight, cap))
        remaining_budget = (
            config.budget * totals.size - config.max_epochs * totals.full_size
        )
        rate = max(rate, remaining_budget / float(totals.open_weight))
        n_capped = totals.n_full


def _cutoff_keys(keyed_df: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the largest key sampled in each source's partial epoch, if any."""
    key_sizes = (
        keyed_df.where(col("size") > 0)
        .groupBy("source", "key")
        .agg(F.sum("size").alias("size"))
    )
    remainder = col("target") - col("epochs") * col("source_size")
    # Keys are roughly exponential, so bucketing by the CDF gives ranges of similar size.
    cdf = -expm1(-col("key") * col("mean_quality"))
    key_range = floor(cdf * col("documents") / _DOCUMENTS_PER_RANGE)
    bucketed_df = lookup_join(
        key_sizes, targets.where(remainder > 0), ["source"], "inner"
    ).select(
        "source",
        "key",
        "size",
        remainder.alias("fraction"),
        key_range.alias("key_range"),
    )
    prefix_sums = add_exclusive_prefix_sums(
        bucketed_df, ["source"], "key_range", "key", before=col("size")
    )
    sampled_df = prefix_sums.where(col("before") + col("size") / 2 <= col("fraction"))
    return sampled_df.groupBy("source").agg(F.max("key").alias("last_key"))
