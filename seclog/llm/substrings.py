"""Deduplicate substrings across a corpus, keeping the first occurrence of each.

Repeats are found by level-wise doubling (Karp, Miller and Rosenberg, STOC 1972). Short windows are
counted over the whole corpus. A window can repeat only if both its halves do, so only the repeated
windows of each level are combined into windows of twice the length, until none remain or the target
length is reached. Only the first level reads the texts; later levels use the window hashes.

The pruning levels may admit false positives through hash collisions. The final level distinguishes
windows by a 64-bit hash within buckets assigned by a second hash.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    regexp_extract,
    size,
    when,
    zip_with,
)

from seclog.llm import batches
from seclog.llm.batches import Words, pack, hash_pairs, run_starts, mix64, unpack
from seclog.llm.columns import (
    DOCUMENT_KEY,
    SPACE,
    WORD,
    PassthroughColumns,
    document_key,
    let,
    text_or_empty,
    split_words,
)
from seclog.llm.exchange import COUNT, MIN, Keys, map_with_aggregates
from seclog.llm.steps import MaterializedStep, materialize_result
from seclog.operators.joins import lookup_join

WINDOW_WORDS = 20
SEED_WORDS = 5

_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_repeats_with_stats(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    seed_words: int = SEED_WORDS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Remove every word covered by a window that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start position within the same text, and are
    matched against the original input. Returns the remaining ``text``, the input's ``n_words``,
    ``n_removed``, and ``removed_spans`` as zero-based, end-exclusive word positions. Each word is
    removed with its trailing whitespace; all other whitespace is preserved.

    Rows with the same id are not deduplicated against each other, and null ids sort last. Texts
    with nothing to remove, including null and empty texts, are returned unchanged.
    """
    passthrough = PassthroughColumns(keep, working=["text"])
    deduplicated = _remove_repeated_spans(docs, window_words, seed_words, passthrough)
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return passthrough.restore(
        deduplicated, "text", "n_words", n_removed.alias("n_removed"), "removed_spans"
    )


def remove_repeated_substrings(
    docs: DataFrame, window_words: int = WINDOW_WORDS, seed_words: int = SEED_WORDS
) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_repeats_with_stats``, leaving other columns unchanged."""
    passthrough = PassthroughColumns(docs.columns, working=["text"])
    return passthrough.restore(
        _remove_repeated_spans(docs, window_words, seed_words, passthrough)
    )


def find_longest_repeats(
    docs: DataFrame, seed_words: int = SEED_WORDS, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Profile repeat lengths by doubling until no repeats remain, to help choose a window size.

    ``repeat_words`` is the largest tested length at which the row has a window that occurs at least
    twice in the corpus, or 0. Rows with the same id and text do not count as repeats of each other.
    """
    lengths = (seed_words << level for level in count())
    level_dfs = [
        MaterializedStep(
            level.rows.select(*DOCUMENT_KEY, lit(level.length).alias("length"))
        ).rows
        for level in _iter_levels(_Level.of_texts(docs), lengths)
    ]
    max_lengths = reduce(DataFrame.union, level_dfs).groupBy(DOCUMENT_KEY).max("length")
    passthrough = PassthroughColumns(keep)
    joined = lookup_join(
        passthrough.take(docs, *document_key()), max_lengths, DOCUMENT_KEY
    )
    return passthrough.restore(
        joined, coalesce("max(length)", lit(0)).alias("repeat_words")
    )


class _Windows(NamedTuple):
    """A shard's windows in text order, each with a row index, a start position and two hashes."""

    owners: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray
    checks: np.ndarray

    def where(self, mask: np.ndarray) -> "_Windows":
        return _Windows(*(values[mask] for values in self))


@dataclass(frozen=True)
class _Level:
    """Documents with repeated windows of ``length`` words, or the raw texts if ``length`` is 0."""

    rows: DataFrame
    length: int

    @classmethod
    def of_texts(cls, docs: DataFrame) -> "_Level":
        return cls(docs.select(*document_key(), text_or_empty().alias("payload")), 0)


def _remove_repeated_spans(
    docs: DataFrame, window_words: int, seed_words: int, passthrough: PassthroughColumns
) -> DataFrame:
    if min(window_words, seed_words) < 1:
        raise ValueError("a window needs at least one word")
    text, spans = col("text"), col("spans")
    keyed_docs = passthrough.take(docs, *document_key(), text.cast("string"))
    repeats = materialize_result(
        docs.sparkSession, lambda: _find_repeated_spans(docs, window_words, seed_words)
    )
    return lookup_join(keyed_docs, repeats, DOCUMENT_KEY).withColumns(
        {
            "text": when(spans.isNull(), text).otherwise(_remove_spans(text, spans)),
            "n_words": size(split_words(text_or_empty())).cast("long"),
            "removed_spans": coalesce(spans, array()),
        }
    )


def _find_repeated_spans(
    docs: DataFrame, window_words: int, seed_words: int
) -> DataFrame:
    """Return the ``spans`` to remove from each document, omitting documents with none."""
    seed_words = min(seed_words, (window_words + 1) // 2)
    lengths = takewhile(
        lambda n: n < window_words, (seed_words << level for level in count(1))
    )
    *_, last_level = _iter_levels(_Level.of_texts(docs), [seed_words, *lengths])
    prev_length = last_level.length

    def extract_keys(shard: pa.Table) -> Keys:
        windows = _candidate_windows(shard, prev_length, window_words)
        doc_ids = shard["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        return Keys(windows.hashes, windows.checks, doc_ids[windows.owners], windows)

    def build_spans(shard: pa.Table, keys: Keys, min_doc_ids: np.ndarray) -> pa.Table:
        is_repeat = (min_doc_ids < keys.values) | _repeats_within_text(keys.context)
        return _merge_spans(shard, keys.context.where(is_repeat), window_words)

    schema = f"doc_id long, text_hash long, spans {_SPANS_TYPE}"
    return map_with_aggregates(
        last_level.rows, "payload", MIN, extract_keys, build_spans, schema
    )


def _iter_levels(level: _Level, lengths: Iterable[int]) -> Iterator[_Level]:
    """Yield one level per length, stopping after the first empty level.

    Each level's table is deleted as soon as the next one is materialized.
    """
    step = None
    for length in lengths:
        prev_step = step
        step = MaterializedStep(
            _find_repeated_windows(level.rows, level.length, length)
        )
        if prev_step:
            prev_step.release()
        yield (level := _Level(step.rows, length))
        if level.rows.isEmpty():
            return


def _find_repeated_windows(df: DataFrame, prev_length: int, length: int) -> DataFrame:
    """Return each document's repeated windows as hashes (``payload``) and ``skipped`` counts."""

    def extract_keys(shard: pa.Table) -> Keys:
        windows = _candidate_windows(shard, prev_length, length)
        return Keys.counted(windows.hashes, windows)

    def keep_repeated(shard: pa.Table, keys: Keys, counts: np.ndarray) -> pa.Table:
        windows = keys.context.where(counts > 1)
        offsets = np.append(run_starts(windows.owners), len(windows.owners))
        # The skipped word count is constant within a repeated passage, so it compresses very well.
        skipped = (windows.starts - _local_positions(offsets)).astype(np.int32)
        doc_keys = shard.select(DOCUMENT_KEY).take(windows.owners[offsets[:-1]])
        with_hashes = doc_keys.append_column("payload", pack(windows.hashes, offsets))
        return with_hashes.append_column("skipped", pack(skipped, offsets))

    schema = "doc_id long, text_hash long, payload binary, skipped binary"
    return map_with_aggregates(
        df, "payload", COUNT, extract_keys, keep_repeated, schema
    )


def _local_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, as delimited by ``offsets``."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def _candidate_windows(shard: pa.Table, prev_length: int, length: int) -> _Windows:
    """Return the windows of ``length`` words whose ``prev_length`` subwindows all repeat."""
    if prev_length == 0:
        words = Words.split(shard["payload"].combine_chunks())
        in_bounds = np.flatnonzero(
            words.positions + length <= words.sizes[words.owners]
        )
        hashes = batches.hash_windows(words.hashes(), length)[in_bounds]
        return _Windows(
            words.owners[in_bounds], words.positions[in_bounds], hashes, hashes
        )

    hashes, offsets = unpack(shard["payload"], np.uint64)
    skipped, _ = unpack(shard["skipped"], np.int32)
    row_ids = np.repeat(np.arange(len(shard)), np.diff(offsets))
    shift = length - prev_length
    heads = slice(0, max(len(hashes) - shift, 0))
    is_contiguous = (row_ids[heads] == row_ids[shift:]) & (
        skipped[heads] == skipped[shift:]
    )
    left_indices = np.flatnonzero(is_contiguous)
    left = hashes[left_indices]
    right = hashes[left_indices + shift]
    return _Windows(
        row_ids[left_indices],
        (skipped + _local_positions(offsets))[left_indices],
        mix64(hash_pairs(left, right)),
        mix64(hash_pairs(right, ~left)),
    )


def _repeats_within_text(windows: _Windows) -> np.ndarray:
    """Return a mask of the windows that also occur earlier in the same text."""
    keys = hash_pairs(windows.hashes, windows.owners.astype(np.uint64))
    is_repeat = np.ones(len(keys), bool)
    is_repeat[np.unique(keys, return_index=True)[1]] = False
    return is_repeat


def _merge_spans(shard: pa.Table, windows: _Windows, length: int) -> pa.Table:
    """Merge each document's overlapping or adjacent windows into spans."""
    row_ids, starts = windows.owners, windows.starts
    is_start = np.ones(len(starts), bool)
    is_start[1:] = (np.diff(row_ids) != 0) | (np.diff(starts) > length)
    spans = batches.make_struct_array(
        start=starts[is_start], end=starts[np.roll(is_start, -1)] + length
    )
    offsets = run_starts(row_ids[is_start])
    lists = pa.ListArray.from_arrays(
        np.append(offsets, len(spans)).astype(np.int32), spans
    )
    return (
        shard.select(DOCUMENT_KEY)
        .take(row_ids[is_start][offsets])
        .append_column("spans", lists)
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def slice_around_spans(words: Column) -> Column:
        starts = array_prepend(spans["end"], lit(0).cast("long"))
        ends = array_append(spans["start"], size(words).cast("long"))
        return zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )

    remaining = flatten(let(split_words(text, f"{WORD}{SPACE}*"), slice_around_spans))
    return concat(regexp_extract(text, f"^{SPACE}*", 0), array_join(remaining, ""))
