"""Detect benchmark contamination in a corpus with a positional index, using only DataFrame functions.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Benchmark
items are split into sliding windows of words (n-grams). An item shorter than the window size yields
a single window, and an item with no words yields none.

The posting lists of each window's rarest terms are shifted by the terms' offsets and intersected,
which avoids shuffling the long posting lists of common words. The few remaining candidate positions
are then verified against the document's words.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from seclog.functions.evaluation import evaluate_once
from seclog.llm.columns import (
    PassthroughColumns,
    let,
    lower_ascii,
    text_or_empty,
    split_words,
)
from seclog.llm.steps import materialize_result
from seclog.operators.joins import lookup_join
from seclog.sources.folders import materialize, scratch_folder

# Java regexes check listed characters with a single bit set lookup, but check ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_TERM = f"[^{_SEPARATORS}]+"

# Limits the broadcast size, at 20 bytes per probe.
_MAX_BROADCAST_PROBES = 1_000_000


@dataclass(frozen=True)
class MatchConfig:
    """Matching parameters and the contamination threshold.

    A window is a *near match* if each of its words is within ``slop`` positions of its expected
    position relative to the rarest word. A document is contaminated if exact matches cover at least
    ``percent`` percent of its words, and at least one word. ``probed_terms`` only affects performance.
    """

    window_words: int = 13
    slop: int = 2
    percent: int = 5
    probed_terms: int = 2

    def __post_init__(self) -> None:
        if self.window_words < 1 or self.slop < 0 or not 1 <= self.probed_terms <= 30:
            raise ValueError(
                f"{self} needs a word per window, a slop from 0 and 1 to 30 terms"
            )


@dataclass(frozen=True)
class PositionalIndex:
    """Inverted index of ``(term, doc, position)`` postings and ``(term, frequency)`` counts.

    Terms and documents are stored as hashes. A collision only adds a false candidate, which
    verification rejects. Each file holds the postings of a subset of documents, sorted by term, so
    building the postings needs no shuffle and common terms do not become hot keys.
    """

    postings: DataFrame
    frequencies: DataFrame

    @classmethod
    def build(cls, docs_df: DataFrame, path: str | None = None) -> "PositionalIndex":
        """Index the documents. Pass a new directory as ``path`` to reuse the index later."""
        spark = docs_df.sparkSession
        path = path or scratch_folder(spark, "index")
        keyed_df = docs_df.select(_document_hash().alias("doc"), "text")
        words_df = keyed_df.select(
            "doc", posexplode(_terms(text_or_empty())).alias("position", "word")
        )
        postings_df = words_df.select(F.hash("word").alias("term"), "doc", "position")
        postings_df.sortWithinPartitions("term").write.parquet(f"{path}/postings")
        frequencies_df = (
            _read_postings(spark, path)
            .groupBy("term")
            .agg(F.count("*").alias("frequency"))
        )
        frequencies_df.write.parquet(f"{path}/frequencies")
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an existing index from ``path``."""
        frequencies_df = spark.read.schema("term int, frequency long").parquet(
            f"{path}/frequencies"
        )
        return cls(_read_postings(spark, path), frequencies_df)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    index: PositionalIndex | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Match ``(item_id, text)`` benchmark items against ``(doc_id, text)`` documents.

    Returns ``n_words``, ``n_hit`` (the number of words covered by exact matches), ``contaminated``,
    the sorted ``item_ids`` with exact matches, the ``near_item_ids`` with only near matches, and all
    ``matches`` as ``(start, length, is_exact, item_ids)`` with zero-based word positions.

    If given, ``index`` must cover all the documents. Null or empty text has no words and is never
    contaminated. Rows are evaluated independently, regardless of their ids. Item ids are cast to
    strings and deduplicated; an item with a null id counts towards ``n_hit`` but is not listed.
    """
    passthrough = PassthroughColumns(keep, working=["text"])
    matched_df = _match_benchmark(docs_df, benchmark_df, config, index, passthrough)

    def distinct_item_ids(matches_col: str) -> Column:
        return sort_array(array_distinct(flatten(col(matches_col)["item_ids"])))

    return passthrough.restore(
        matched_df,
        "n_words",
        "n_hit",
        "contaminated",
        distinct_item_ids("exact").alias("item_ids"),
        array_except(distinct_item_ids("matches"), distinct_item_ids("exact")).alias(
            "near_item_ids"
        ),
        "matches",
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(slop=0),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags and return the rest unchanged."""
    passthrough = PassthroughColumns(docs_df.columns, working=["text"])
    matched_df = _match_benchmark(docs_df, benchmark_df, config, None, passthrough)
    return passthrough.restore(matched_df.where(~col("contaminated")))


def _terms(text: Column) -> Column:
    return split_words(lower_ascii(text), _TERM)


def _document_hash() -> Column:
    return xxhash64(col("doc_id").cast("string"), text_or_empty())


def _read_postings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("term int, doc long, position int").parquet(
        f"{path}/postings"
    )


def _match_benchmark(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig,
    index: PositionalIndex | None,
    passthrough: PassthroughColumns,
) -> DataFrame:
    def find_candidates() -> DataFrame:
        windows_df = materialize(_benchmark_windows(benchmark_df, config.window_words))
        positions_df = _candidate_positions(
            index or PositionalIndex.build(docs_df), windows_df, config
        )
        candidate_list = collect_list(struct("start", "anchor", "words", "item_ids"))
        candidates_df = lookup_join(positions_df, windows_df, ["window_id"], "inner")
        return candidates_df.groupBy("doc").agg(candidate_list.alias("candidates"))

    df = passthrough.take(docs_df, _document_hash().alias("doc"), "text")
    df = lookup_join(
        df, materialize_result(docs_df.sparkSession, find_candidates), ["doc"]
    )

    verified = let(
        _terms(text_or_empty()), lambda words: _verify_candidates(words, config.slop)
    )
    matches = coalesce(when(col("candidates").isNotNull(), verified), array())
    hit_positions = transform(
        "exact", lambda m: sequence(m["start"], m["start"] + m["length"] - 1)
    )
    n_hit, n_words = col("n_hit"), col("n_words")
    return (
        df.withColumn("matches", evaluate_once(matches))
        .withColumn("exact", F.filter("matches", lambda match: match["is_exact"]))
        .withColumn("n_hit", size(array_distinct(flatten(hit_positions))).cast("long"))
        .withColumn("n_words", regexp_count(text_or_empty(), lit(_TERM)).cast("long"))
        .withColumn(
            "contaminated", (n_hit > 0) & (100 * n_hit >= config.percent * n_words)
        )
    )


def _benchmark_windows(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    """Return ``(words, item_ids, window_id)`` for each distinct window."""
    items_df = benchmark_df.select(
        col("item_id").cast("string"),
        evaluate_once(_terms(text_or_empty())).alias("all"),
    )
    starts = sequence(lit(1), greatest(size("all") - window_words + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("all", start, window_words))
    return (
        items_df.where(size("all") > 0)
        .select("item_id", explode(windows).alias("words"))
        .groupBy("words")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .withColumn("window_id", monotonically_increasing_id())
    )


def _select_probe_terms(
    index: PositionalIndex, windows_df: DataFrame, count: int
) -> DataFrame:
    """Return ``(window_id, rank, term, offset)`` for the ``count`` rarest terms of each window.

    Shorter windows are padded by repeating their last-ranked term.
    """
    words_df = windows_df.select(
        "window_id", posexplode("words").alias("offset", "word")
    )
    terms_df = lookup_join(
        words_df.withColumn("term", F.hash("word")), index.frequencies, ["term"]
    )
    ranked = sort_array(collect_list(struct("frequency", "offset", "term")))
    probe_terms = array(
        *(ranked[least(lit(rank), size(ranked) - 1)] for rank in range(count))
    )
    probes_df = materialize(
        terms_df.groupBy("window_id")
        .agg(probe_terms.alias("chosen"))
        # A window cannot match if any of its terms is missing from the corpus.
        .where(col("chosen")[0]["frequency"].isNotNull())
        .select("window_id", posexplode("chosen").alias("rank", "probe"))
        .select("window_id", "rank", "probe.term", "probe.offset")
    )
    return (
        broadcast(probes_df)
        if probes_df.count() <= _MAX_BROADCAST_PROBES
        else probes_df
    )


def _candidate_positions(
    index: PositionalIndex, windows_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return ``(doc, window_id, start, anchor)`` where all probe terms align within the slop."""
    postings_df = index.postings.join(
        _select_probe_terms(index, windows_df, config.probed_terms), "term"
    ).select(
        "doc",
        "window_id",
        "rank",
        (col("position") - col("offset")).alias("start"),
        col("offset").alias("anchor"),
    )
    window_spec = Window.partitionBy("doc", "window_id").orderBy("start")
    slop_frame = window_spec.rangeBetween(-config.slop, config.slop)
    n_matched_probes = bit_count(bit_or(expr("shiftleft(1, rank)")).over(slop_frame))
    return (
        postings_df.withColumn("agreeing", n_matched_probes)
        .where((col("rank") == 0) & (col("agreeing") == config.probed_terms))
        .select("doc", "window_id", "start", "anchor")
        .distinct()
    )


def _verify_candidates(words: Column, slop: int) -> Column:
    """Verify ``candidates`` against the document's words and return the sorted matches."""

    def matches_within(candidate: Column, tolerance: int) -> Column:
        def word_matches(word: Column, offset: Column) -> Column:
            position = candidate["start"] + offset
            return word.isin(
                [get(words, position + s) for s in range(-tolerance, tolerance + 1)]
            )

        return size(F.filter(candidate["words"], word_matches)) == size(
            candidate["words"]
        )

    def is_match(candidate: Column) -> Column:
        anchor_word = candidate["words"][candidate["anchor"]]
        is_anchored = (
            get(words, candidate["start"] + candidate["anchor"]) == anchor_word
        )
        return is_anchored & matches_within(candidate, slop)

    def build_match(candidate: Column) -> Column:
        return struct(
            greatest(candidate["start"], lit(0)).alias("start"),
            size(candidate["words"]).alias("length"),
            matches_within(candidate, 0).alias("is_exact"),
            candidate["item_ids"].alias("item_ids"),
        )

    return sort_array(transform(F.filter("candidates", is_match), build_match))
