"""Score text toxicity by fuzzy-matching lexicon terms and weighting each hit by its context.

The surrounding words distinguish use from mention. Hits that address the reader are upweighted;
hits inside quotation marks or after a reporting word such as "called" are downweighted.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from seclog.llm.batches import (
    Words,
    sizes_to_offsets,
    map_text_batches,
    make_struct_array,
)
from seclog.llm.columns import PassthroughColumns, text_or_empty
from seclog.llm.lexicon import Lexicon, tokenize_and_normalize

# Words that address the reader or report speech, in English, German, French and Spanish.
SECOND_PERSON_WORDS = tuple(
    "you your you're yours yourself u ur du dich dir tu toi vous tú eres".split()
)
REPORTED_SPEECH_WORDS = tuple(
    "said says wrote called calls calling quoted word term insult sagte nannte wort "
    "dit traité mot dijo llamó palabra".split()
)

_OPENING_QUOTES = "\"'«“„‘"
_CLOSING_QUOTES = "\"'»”“’"
_MIN_WEIGHT = 0.25
_RESULT_SCHEMA = "score double, n_hits long, n_mentions long, terms array<string>"


@dataclass(frozen=True)
class ContextConfig:
    """Settings for adjusting a hit's odds of being abusive from the ``window`` words on each side.

    ``neutral`` is the probability that a text is toxic given a definite insult in neutral context.
    """

    window: int = 8
    neutral: float = 0.85
    addressed_odds: float = 4.0
    quoted_odds: float = 0.02
    reported_odds: float = 0.2
    addressing: Collection[str] = SECOND_PERSON_WORDS
    reporting: Collection[str] = REPORTED_SPEECH_WORDS


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon = Lexicon.of(),
    context: ContextConfig = ContextConfig(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute each ``text``'s ``score``: the probability that at least one hit is abusive.

    Each term counts once, at its highest-scoring occurrence. ``terms`` lists the matched terms,
    ``n_hits`` counts their occurrences and ``n_mentions`` counts the quoted or reported ones. The
    score is independent of other rows, and is 0 for texts without hits, including null or empty.
    """
    passthrough = PassthroughColumns(keep)
    scored = map_text_batches(
        text_or_empty(),
        lambda texts: _score_batch(texts, lexicon, context),
        _RESULT_SCHEMA,
    )
    return passthrough.restore(
        passthrough.take(docs, scored.alias("scored")), "scored.*"
    )


def _score_batch(
    texts: pa.Array, lexicon: Lexicon, context: ContextConfig
) -> pa.StructArray:
    raw_words, words = tokenize_and_normalize(texts)
    weights = np.fromiter(map(lexicon.weight, words.vocabulary.to_numpy(False)), float)
    hits = np.flatnonzero((weights >= _MIN_WEIGHT)[words.codes])

    def is_near(cues: Collection[str], max_before: int, max_after: int) -> np.ndarray:
        positions = _find_positions(words, words.vocabulary, cues)
        dist_before, dist_after = (
            _nearest_distances(words, hits, positions, direction)
            for direction in (-1, 1)
        )
        return (dist_before <= max_before) | (dist_after <= max_after)

    half_window = context.window // 2
    is_quoted = _is_quoted(raw_words, hits, context.window)
    is_reported = is_near(context.reporting, half_window, 0)
    base_probs = context.neutral * weights[words.codes[hits]]
    odds = base_probs / (1 - base_probs)
    odds[
        is_near(context.addressing, half_window, half_window)
    ] *= context.addressed_odds
    odds[is_quoted] *= context.quoted_odds
    odds[is_reported] *= context.reported_odds

    hit_row_ids = words.owners[hits]
    row_terms, inverse = np.unique(
        np.stack([hit_row_ids, words.codes[hits]]), axis=1, return_inverse=True
    )
    max_scores = np.zeros(row_terms.shape[1])
    np.maximum.at(max_scores, inverse, np.log1p(odds))
    term_scores = pa.table(
        {
            "owner": row_terms[0],
            "term": words.vocabulary.take(row_terms[1]),
            "worst": max_scores,
        }
    )
    term_scores = term_scores.sort_by([("owner", "ascending"), ("term", "ascending")])

    def sum_by_text(
        row_ids: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_ids, values, len(texts))

    term_offsets = sizes_to_offsets(sum_by_text(row_terms[0])).astype(np.int32)
    return make_struct_array(
        score=1 - np.exp(-sum_by_text(row_terms[0], term_scores["worst"].to_numpy())),
        n_hits=sum_by_text(hit_row_ids),
        n_mentions=sum_by_text(hit_row_ids[is_quoted | is_reported]),
        terms=pa.ListArray.from_arrays(
            term_offsets, term_scores["term"].combine_chunks()
        ),
    )


def _find_positions(
    words: Words, features: pa.Array, targets: Collection[str]
) -> np.ndarray:
    """Return the positions of words whose feature (one per vocabulary entry) is in ``targets``."""
    is_match = pc.is_in(features, pa.array(list(targets), pa.string()))
    return np.flatnonzero(is_match.to_numpy(zero_copy_only=False)[words.codes])


def _nearest_distances(
    words: Words, hits: np.ndarray, positions: np.ndarray, direction: int
) -> np.ndarray:
    """Return the distance from each hit to the nearest of ``positions`` in the given direction.

    The hit's own position is included. The distance is infinite if there is none in the same text.
    """
    if len(positions) == 0:
        return np.full(len(hits), np.inf)
    index = (
        positions.searchsorted(hits)
        if direction > 0
        else positions.searchsorted(hits, "right") - 1
    )
    nearest = positions.take(index, mode="clip")
    distances = direction * (nearest - hits)
    is_found = (distances >= 0) & (words.owners[nearest] == words.owners[hits])
    return np.where(is_found, distances, np.inf)


def _is_quoted(raw_words: Words, hits: np.ndarray, window: int) -> np.ndarray:
    """Return whether each hit is in a quotation that opens and closes within ``window`` words."""
    last_chars = pc.utf8_slice_codeunits(pc.utf8_rtrim(raw_words.vocabulary, ".!?"), -1)
    open_quotes = _find_positions(
        raw_words, pc.utf8_slice_codeunits(raw_words.vocabulary, 0, 1), _OPENING_QUOTES
    )
    close_quotes = _find_positions(raw_words, last_chars, _CLOSING_QUOTES)
    open_dist = _nearest_distances(raw_words, hits, open_quotes, -1)
    is_still_open = close_quotes.searchsorted(
        hits - open_dist
    ) == close_quotes.searchsorted(hits)
    close_dist = _nearest_distances(raw_words, hits, close_quotes, 1)
    return (open_dist <= window) & is_still_open & (close_dist <= window)
