"""Run distributed batch inference on text with user-supplied models.

A model is any picklable callable and runs on the executors. Input texts are deduplicated, and
model outputs are materialized, so later actions on the result do not call the model again.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from seclog.errors import ModelError
from seclog.functions.events import context, event_date, all_not_null, log_line
from seclog.operators.joins import lookup_join, salted_lookup_join
from seclog.schemas import THREAT_LABELS
from seclog.sources.folders import materialize

# (texts, labels) -> one predicted label per text
LabelModel = Callable[[list[str], list[str]], Sequence[str]]
# texts -> one summary
SummaryModel = Callable[[list[str]], str]

REJECTED = "rejected"


def classify_with_model(
    rows: DataFrame,
    text: Column,
    labels: Sequence[str],
    model: LabelModel,
    batch_size: int = 1024,
    attempts: int = 1,
) -> DataFrame:
    """Add the prediction as ``top_label``, or ``rejected`` if no attempt returns one of ``labels``.

    Null texts are not sent to the model and get a null label.
    """
    labels = list(labels)

    def predict_with_retries(texts: list[str], attempts_left: int) -> list[str]:
        if not texts or not attempts_left:
            return [REJECTED] * len(texts)
        predictions = list(model(list(texts), list(labels)))
        if len(predictions) != len(texts):
            raise ModelError(f"{len(predictions)} answers for {len(texts)} texts")
        failed_texts = [
            text for text, label in zip(texts, predictions) if label not in labels
        ]
        retry_labels = iter(predict_with_retries(failed_texts, attempts_left - 1))
        return [
            label if label in labels else next(retry_labels) for label in predictions
        ]

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                texts = batch.slice(start, batch_size)
                top_labels = predict_with_retries(texts.column(0).to_pylist(), attempts)
                yield texts.append_column(
                    "top_label", pa.array(top_labels, pa.string())
                )

    rows = rows.withColumn("_text", text)
    texts = rows.where(all_not_null("_text")).groupBy("_text").count()
    predictions = materialize(
        texts.mapInArrow(
            classify_batches, "_text string, count bigint, top_label string"
        )
    )
    return salted_lookup_join(rows, predictions, "_text", "count").drop("_text")


def summarize_with_model(
    rows: DataFrame,
    text: Column,
    model: SummaryModel,
    by: Sequence[str] = (),
    max_chars: int = 20_000,
    calls_per_task: int = 32,
    keep_repeats: bool = False,
) -> DataFrame:
    """Return a ``summary`` and a count of non-null ``messages`` per group, or for all rows.

    Each model call receives texts from one group: at most ``max_chars`` characters, or a single
    longer text. Nothing is truncated. A group's texts are hashed into buckets sized for about
    ``calls_per_task`` calls, each bucket is reduced to one summary, and this repeats until one
    bucket remains. Texts are deduplicated unless ``keep_repeats`` is set.
    """
    by = list(by)
    rows = rows.select(*by, text.alias("text"))

    def with_bucket_hash(texts: DataFrame) -> DataFrame:
        """Add the bucketing hash ``draw``, materialized so that retries use the same value."""
        hash_key = monotonically_increasing_id() if keep_repeats else col("text")
        texts = texts.withColumn("draw", xxhash64(hash_key))
        return materialize(texts if keep_repeats else texts.distinct())

    pending = with_bucket_hash(
        rows.where(all_not_null("text")).withColumn("is_final", lit(False))
    )
    schema = pending.schema

    def summarize_bucket(bucket: pa.Table) -> pa.Table:
        summary = _reduce_to_summary(
            sorted(bucket["text"].to_pylist()), model, max_chars
        )
        first_row = bucket.slice(0, 1).select(schema.names)
        return first_row.set_column(
            len(by), "text", pa.array([summary], bucket["text"].type)
        )

    finished = [pending.limit(0)]
    while not pending.isEmpty():
        buckets_by_size = ceil(F.sum(length("text") + 1) / (max_chars * calls_per_task))
        # Use at most one bucket per two texts, so that every iteration reduces the row count.
        num_buckets = least(buckets_by_size, ceil(count("*") / 2)).alias("buckets")
        with_bucket_counts = (
            lookup_join(pending, pending.groupBy(by).agg(num_buckets), by)
            if by
            else pending.withColumn("buckets", lit(pending.agg(num_buckets).first()[0]))
        )
        bucketed = with_bucket_counts.withColumns(
            {"bucket": pmod("draw", "buckets"), "is_final": col("buckets") == 1}
        )
        bucket_summaries = materialize(
            bucketed.groupBy(*by, "bucket").applyInArrow(summarize_bucket, schema)
        )
        finished.append(bucket_summaries.where("is_final"))
        pending = with_bucket_hash(bucket_summaries.where(~col("is_final")))

    summaries = reduce(DataFrame.union, finished).select(
        *by, col("text").alias("summary")
    )
    counts = rows.groupBy(by).agg(count("text").alias("messages"))
    return (
        lookup_join(counts, summaries, by)
        if by
        else counts.withColumn("summary", summaries.scalar())
    )


def build_briefing(
    events: DataFrame,
    classifier: LabelModel,
    summariser: SummaryModel,
    labels: Sequence[str] = THREAT_LABELS,
    max_chars: int = 20_000,
) -> DataFrame:
    """Return a ``summary`` and a count of log ``lines`` per ``day``, per ``label`` and for ``all``.

    The classifier receives each event's full context, with one retry for invalid labels. Every
    line, including duplicates, is summarized once within its day and label, and those summaries are
    rolled up into the three scopes. Events without a log line are excluded.
    """
    lines = events.select(
        event_date(), log_line().alias("line"), context().alias("context")
    )
    lines = lines.where(all_not_null("line"))
    labelled = classify_with_model(
        lines, col("context"), labels, classifier, attempts=2
    )
    summarize = partial(
        summarize_with_model, model=summariser, max_chars=max_chars, keep_repeats=True
    )
    base_summaries = materialize(
        summarize(labelled, col("line"), by=["event_date", "top_label"])
    )

    scope = col("scope")
    keys = ["scope", "event_date", "label"]
    scoped = base_summaries.withColumn(
        "scope", explode(lit(["day", "label", "all"]))
    ).withColumns(
        {
            "event_date": when(scope == "day", col("event_date")),
            "label": when(scope == "label", col("top_label")),
        }
    )
    counts = scoped.groupBy(keys).agg(F.sum("messages").alias("lines"))
    return lookup_join(counts, summarize(scoped, col("summary"), by=keys), keys).drop(
        "messages"
    )


def _reduce_to_summary(texts: list[str], model: SummaryModel, max_chars: int) -> str:
    summaries = [model(batch) for batch in _batch_texts(texts, max_chars)]
    while len(summaries) > 1:
        reduced = [model(batch) for batch in _batch_texts(summaries, max_chars)]
        if len(reduced) == len(summaries) and sum(map(len, reduced)) >= sum(
            map(len, summaries)
        ):
            raise ModelError(
                f"answers are too long to be combined within {max_chars} characters"
            )
        summaries = reduced
    return summaries[0]


def _batch_texts(texts: list[str], max_chars: int) -> Iterator[list[str]]:
    """Batch texts in order, reserving one separator character between adjacent texts."""
    batch, batch_chars = [], 0
    for text in texts:
        if batch and batch_chars + len(text) > max_chars:
            yield batch
            batch, batch_chars = [], 0
        batch.append(text)
        batch_chars += len(text) + 1
    yield batch
