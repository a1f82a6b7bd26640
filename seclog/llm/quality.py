"""Quality filters with adaptive thresholds per language and source, using only DataFrame functions.

Typical values vary by group: German words are longer than French ones, and a code forum uses more
symbols than a newspaper. Each signal therefore gets a quantile sketch per language and source, and
a document is rejected if it falls far outside its group's quartiles (Tukey's fences). Unlike a
percentile cutoff, this rejects nothing from a group that has no outliers.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from seclog.functions.evaluation import evaluate_once
from seclog.llm import sketches
from seclog.llm.columns import (
    DOCUMENT_KEY,
    WORD,
    PassthroughColumns,
    document_key,
    let,
    text_or_empty,
    split_words,
)
from seclog.operators.joins import lookup_join, anti_join
from seclog.sources.folders import materialize

GROUP_COLUMNS = ["lang", "source"]
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_REPEAT_WINDOW = 5
_SYMBOL = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Signal:
    """A quality signal defined as the ratio of two per-document counts.

    ``min_spread`` is a lower bound on the interquartile range (IQR), for groups where it is near 0.
    The ratio is smoothed toward the group median with a pseudocount of ``padding`` denominator
    units, so a single unusual word does not get a short text rejected.
    """

    name: str
    numerator: str
    denominator: str
    min_spread: float
    padding: int
    is_two_sided: bool = False


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.75, 20, is_two_sided=True),
    Signal("symbols", "n_symbols", "word_chars", 0.01, 50),
    Signal("capitals", "n_capitals", "word_chars", 0.06, 50),
    Signal("duplicate_lines", "dup_line_chars", "n_chars", 0.08, 100),
    Signal("repetition", "n_repeat_words", "n_words", 0.06, 20),
)


@dataclass(frozen=True)
class QualityRules:
    """Outlier detection settings. Thresholds lie ``fence`` IQRs beyond the quartiles.

    A group with fewer than ``min_documents`` documents falls back to its language's thresholds, and
    a language with too few falls back to the corpus-wide thresholds.
    """

    signals: Sequence[Signal] = SIGNALS
    fence: float = 3.0
    min_documents: int = 50


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``COUNT_COLUMNS`` and quality check results for each ``(text, lang, source)`` row.

    ``base_failed`` flags texts that are too short or too repetitive regardless of group, including
    null and empty ones. ``outliers`` lists the signals outside the group's thresholds. ``kept`` is
    true if the row passes both checks. A null language or source forms its own group, and rows are
    not deduplicated.
    """
    passthrough = PassthroughColumns(keep)
    evaluated_df = _apply_rules(
        passthrough.take(docs, *_group_keys(), text_or_empty().alias("text")), rules
    )
    return passthrough.restore(
        evaluated_df, *COUNT_COLUMNS, "base_failed", "kept", "outliers"
    )


def filter_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged. Also requires ``doc_id``."""
    passthrough = PassthroughColumns(docs.columns)
    keys = [*document_key(), *_group_keys()]
    evaluated_df = _apply_rules(
        docs.select(*keys, text_or_empty().alias("text")), rules
    )
    rejected_df = materialize(
        evaluated_df.where(~col("kept")).select(*DOCUMENT_KEY, *GROUP_COLUMNS)
    )
    return passthrough.restore(
        anti_join(passthrough.take(docs, *keys), rejected_df, rejected_df.columns)
    )


def _group_keys() -> list[Column]:
    return [col(name).cast("string") for name in GROUP_COLUMNS]


def _apply_rules(rows: DataFrame, rules: QualityRules) -> DataFrame:
    stats_df = materialize(compute_text_stats(rows))
    thresholds = materialize(
        compute_thresholds(sketch_signals(stats_df, rules.signals), rules)
    )
    is_short = col("n_words") < MIN_WORDS
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    outliers = array(
        *(when(_is_outlier(signal), signal.name) for signal in rules.signals)
    )
    evaluated_df = lookup_join(stats_df, thresholds, GROUP_COLUMNS).withColumns(
        {"base_failed": is_short | is_repetitive, "outliers": array_compact(outliers)}
    )
    return evaluated_df.withColumn(
        "kept", ~col("base_failed") & (size("outliers") == 0)
    )


def compute_text_stats(rows: DataFrame) -> DataFrame:
    """Replace ``text``, which must be non-null, with the counts used to compute the signals."""
    text, words, lines, distinct_lines = map(
        col, ("text", "words", "lines", "distinct_lines")
    )
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    tokenized_df = (
        rows.withColumn("words", evaluate_once(split_words(text)))
        .withColumn("lines", evaluate_once(non_blank_lines))
        .withColumn("distinct_lines", array_distinct(lines))
        .withColumn("window_hashes", _window_hashes(words))
    )

    def total_length(texts: Column) -> Column:
        return length(concat_ws("", texts))

    counts = {
        "n_chars": length(text),
        "n_words": size(words),
        "word_chars": total_length(words),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_dup_lines": size(lines) - size(distinct_lines),
        "dup_line_chars": total_length(lines) - total_length(distinct_lines),
        "n_repeat_words": _words_in_repeated_windows(words, col("window_hashes")),
    }
    other_cols = [name for name in rows.columns if name != "text"]
    return tokenized_df.select(
        *other_cols, *(n.cast("long").alias(name) for name, n in counts.items())
    )


def _window_hashes(words: Column) -> Column:
    """Return a 32-bit hash of each sliding window of words."""
    n_windows = greatest(size(words) - _REPEAT_WINDOW + 1, lit(0))
    shifted = (
        F.slice(words, offset + 1, n_windows) for offset in range(_REPEAT_WINDOW)
    )
    return transform(arrays_zip(*shifted), lambda window: F.hash(window))


def _words_in_repeated_windows(words: Column, hashes: Column) -> Column:
    """Count the words covered by repeated windows.

    Only windows with duplicate hashes are compared as text, which rules out hash collisions.
    """

    def find_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
        def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
            def matches_neighbor(entry: Column, index: Column) -> Column:
                prev_key, next_key = (
                    key(get(sorted_entries, index + offset)) for offset in (-1, 1)
                )
                return (key(entry) == prev_key) | (key(entry) == next_key)

            return F.filter(sorted_entries, matches_neighbor)

        return let(sort_array(entries), keep_adjacent_duplicates)

    def extract_window(entry: Column) -> Column:
        start = entry.bitwiseAND(2**31 - 1).cast("int")
        window = array_join(F.slice(words, start + 1, _REPEAT_WINDOW), " ")
        return struct(window.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(_REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    # Pack each hash and its start offset into one long, which sorts faster than a struct.
    packed = transform(
        hashes, lambda value, start: shiftleft(value.cast("long"), 32) + start
    )
    candidates = find_duplicates(packed, lambda entry: shiftright(entry, 32))
    duplicates = find_duplicates(
        transform(candidates, extract_window), lambda entry: entry["window"]
    )
    # Most texts have no duplicate hashes and can skip the sort.
    has_duplicate_hash = size(array_distinct(hashes)) < size(hashes)
    return when(
        has_duplicate_hash, let(sort_array(duplicates["start"]), count_covered_words)
    ).otherwise(0)


def sketch_signals(
    stats_df: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Build a quantile sketch per group and signal, which can be stored and merged across loads."""
    entries = [
        struct(
            lit(signal.name).alias("signal"),
            try_divide(signal.numerator, signal.denominator).alias("value"),
        )
        for signal in signals
    ]
    values = stats_df.select(*GROUP_COLUMNS, inline(array(*entries)))
    return sketches.build_sketches(values, [*GROUP_COLUMNS, "signal"], "value")


def compute_thresholds(
    signal_sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per group with each signal's ``low``, ``median`` and ``high`` in ``limits``."""
    signal_sketches = materialize(signal_sketches)
    groups = signal_sketches.select(*GROUP_COLUMNS, "signal").distinct()
    levels = {
        "of_group": GROUP_COLUMNS,
        "of_language": GROUP_COLUMNS[:1],
        "of_corpus": [],
    }
    for name, level_cols in levels.items():
        keys = [*level_cols, "signal"]
        merged = sketches.merge_sketches(signal_sketches, keys)
        estimates = sketches.estimate_quantiles(
            merged, keys, lower=0.25, median=0.5, upper=0.75
        )
        reliable_estimates = estimates.where(
            col("cnt") >= (rules.min_documents if level_cols else 0)
        )
        quartiles = struct("lower", "median", "upper").alias(name)
        groups = lookup_join(groups, reliable_estimates.select(*keys, quartiles), keys)

    def build_limits(signal: Signal) -> Column:
        stats = F.max(when(col("signal") == signal.name, coalesce(*levels)))
        margin = rules.fence * greatest(
            stats["upper"] - stats["lower"], lit(signal.min_spread)
        )
        low = stats["lower"] - margin if signal.is_two_sided else lit(0.0)
        bounds = {
            "low": low,
            "median": stats["median"],
            "high": stats["upper"] + margin,
        }
        return struct(*(bound.alias(name) for name, bound in bounds.items())).alias(
            signal.name
        )

    return groups.groupBy(GROUP_COLUMNS).agg(
        struct(*map(build_limits, rules.signals)).alias("limits")
    )


def _is_outlier(signal: Signal) -> Column:
    limits = col("limits")[signal.name]
    smoothed_ratio = try_divide(
        col(signal.numerator) + signal.padding * limits["median"],
        col(signal.denominator) + signal.padding,
    )
    return (smoothed_ratio < limits["low"]) | (smoothed_ratio > limits["high"])
