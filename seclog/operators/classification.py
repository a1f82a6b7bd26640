"""Classify text into caller-supplied labels by weighted phrase matching, with no trained model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    format_string,
    get,
    least,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from seclog.functions.evaluation import evaluate_once, sql_string_literal
from seclog.functions.events import context, all_not_null
from seclog.functions.text import digest
from seclog.operators.joins import lookup_join
from seclog.schemas import THREAT_LABELS
from seclog.sources.folders import materialize

# Up to this many phrases are inlined in the query plan. Longer lists are matched with a join.
MAX_INLINE_PHRASES = 256

_ANCHOR_LENGTH = 4


def classify(
    df: DataFrame,
    text: Column,
    labels: Sequence[str],
    phrases: DataFrame | None = None,
    max_inline_phrases: int = MAX_INLINE_PHRASES,
    name_weight: int = 1,
) -> DataFrame:
    """Add ``top_label``, its ``score`` and the ranked ``labels``; all null if ``text`` is null.

    A label's score is the total weight of its ``(label, phrase, weight)`` rows whose phrase occurs
    in the text, ignoring case. A label without phrases falls back to the words in its name, each
    with ``name_weight``. Ties go to the earlier label, so the first is the default when nothing
    matches. ``labels`` lists the top label, then every other label with a positive score.
    """
    if not labels:
        raise ValueError("at least one label is needed")
    df = df.withColumn("_text", lower(text))
    phrase_rows = []
    if phrases is not None:
        phrases = phrases.where(col("label").isin(*labels))
        phrases = phrases.withColumn("phrase", lower("phrase"))
        phrase_rows = phrases.take(max_inline_phrases + 1)
    if len(phrase_rows) <= max_inline_phrases:
        scores = _inline_scores(phrase_rows)
    else:
        df, scores = _joined_scores(df, phrases)

    for label in set(labels) - set(scores):
        words = set(label.lower().split("_")) - {""}
        scores[label] = _score([(word, name_weight) for word in sorted(words)])
    score_array = array(*(scores[label] for label in labels))
    scored = df.withColumn(
        "_scores", evaluate_once(when(all_not_null("_text"), score_array))
    )
    return _rank_labels(scored, labels).drop("_text", "_found", "_scores")


def classify_events(events: DataFrame, phrases: DataFrame) -> DataFrame:
    """Classify each event's message and context into the threat labels, using only ``phrases``."""
    return classify(events, context(), THREAT_LABELS, phrases, name_weight=0)


def _score(weighted_phrases: Sequence[tuple[str, int]]) -> Column:
    return expr(_score_sql(weighted_phrases))


def _score_sql(weighted_phrases: Sequence[tuple[str, int]]) -> str:
    # Build a balanced tree, because a long chain of additions would overflow the planner's stack.
    if (mid := len(weighted_phrases) // 2) > 0:
        return f"({_score_sql(weighted_phrases[:mid])} + {_score_sql(weighted_phrases[mid:])})"
    if not weighted_phrases or None in weighted_phrases[0]:
        return "0L"
    phrase, weight = weighted_phrases[0]
    return f"if(contains(_text, {sql_string_literal(phrase)}), {int(weight)}L, 0L)"


def _inline_scores(phrases: Sequence[Row]) -> dict[str, Column]:
    return {
        label: _score(
            [(row.phrase, row.weight) for row in phrases if row.label == label]
        )
        for label in {row.label for row in phrases}
    }


def _joined_scores(
    df: DataFrame, phrases: DataFrame
) -> tuple[DataFrame, dict[str, Column]]:
    """Score texts with a join, which scales to any number of phrases.

    Each phrase is compared only with texts that contain its anchor, a blocking key chosen as the
    phrase's character n-gram with the lowest document frequency.
    """

    def extract_ngrams(column: str, length: Column) -> Column:
        return regexp_extract_all(column, format_string("(?s)(?=(.{%d}))", length))

    anchor_length = least(F.length("phrase"), lit(_ANCHOR_LENGTH))
    anchor_lengths, labels = phrases.agg(
        collect_set(anchor_length), collect_set("label")
    ).first()
    texts = materialize(df.select("_text").distinct().withColumn("id", digest("_text")))
    distinct_ngrams = array_distinct(
        concat(*(extract_ngrams("_text", lit(n)) for n in anchor_lengths))
    )
    text_ngrams = texts.select("id", explode(distinct_ngrams).alias("anchor"))

    weighted_phrases = phrases.groupBy("label", "phrase").agg(
        F.sum("weight").alias("weight")
    )
    phrase_ngrams = weighted_phrases.withColumn(
        "anchor", explode(extract_ngrams("phrase", anchor_length))
    )
    rarest_ngram = F.min(struct("count", "anchor"))["anchor"].alias("anchor")
    ngram_frequencies = lookup_join(
        phrase_ngrams, text_ngrams.groupBy("anchor").count(), ["anchor"]
    )
    phrase_anchors = materialize(
        ngram_frequencies.groupBy(weighted_phrases.columns).agg(rarest_ngram)
    )
    candidates = lookup_join(text_ngrams, phrase_anchors, ["anchor"], "inner").join(
        texts, "id"
    )
    scores_by_text = (
        candidates.where(col("_text").contains(col("phrase")))
        .groupBy("_text", "label")
        .agg(F.sum("weight").alias("score"))
        .groupBy("_text")
        .agg(map_from_entries(collect_list(struct("label", "score"))).alias("_found"))
    )
    scores = {label: coalesce(col("_found")[label], lit(0)) for label in labels}
    return lookup_join(df, scores_by_text, ["_text"]), scores


def _rank_labels(scored: DataFrame, labels: Sequence[str]) -> DataFrame:
    label_array = lit(list(labels))
    max_score = array_max("_scores")
    ranked_entries = sort_array(
        transform(
            "_scores", lambda score, i: struct((-score).alias("deficit"), i.alias("n"))
        )
    )
    top_entries = F.filter(
        ranked_entries, lambda entry, rank: (rank == 0) | (entry["deficit"] < 0)
    )
    return scored.withColumns(
        {
            "top_label": get(
                label_array, array_position("_scores", max_score).cast("int") - 1
            ),
            "score": max_score,
            "labels": transform(
                top_entries, lambda entry: get(label_array, entry["n"])
            ),
        }
    )
