"""Count the tokens of each text under a unigram vocabulary, without tokenizing word by word.

As in SentencePiece, text is split before every space, and each resulting pre-token is segmented
into its most likely pieces. Each task inserts its distinct pre-tokens into a trie. A prefix's
Viterbi score is computed once, cached at its node and reused by every pre-token with that prefix.
A pre-token's final node holds its token count. No shuffle is required.
"""

import math
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from seclog.llm.batches import Words, map_text_batches, make_struct_array
from seclog.llm.columns import PassthroughColumns, text_or_empty

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_BYTE_PENALTY = 10.0
_MAX_TRIE_NODES = 800_000
_CHARACTERS_AT_ONCE = 4096
# Scores are quantized to multiples of this so that equally likely segmentations tie exactly.
_SCORE_UNIT = 2.0**-20


@dataclass(frozen=True)
class Vocabulary:
    """Piece log-probabilities. Out-of-vocabulary characters fall back to one token per byte."""

    scores: Mapping[str, float]

    @classmethod
    def from_sentencepiece(cls, path: str | None = None) -> "Vocabulary":
        """Load a SentencePiece model, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

        Unigram models store log-probabilities. BPE models store integer merge ranks, which are
        converted to probabilities using Zipf's law, so the counts only approximate those of BPE.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in range(len(model))
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            ranks = {
                p: n
                for n, p in enumerate(sorted(scores, key=scores.get, reverse=True), 1)
            }
            total = sum(1 / rank for rank in ranks.values())
            scores = {piece: -math.log(rank * total) for piece, rank in ranks.items()}
        return cls(scores)

    @cached_property
    def endings(self) -> dict[str, float]:
        """The score of every piece suffix, or ``-inf`` if the suffix is not itself a piece."""
        suffixes = {
            piece[n:]: -math.inf for piece in self.scores for n in range(len(piece))
        }
        return suffixes | {
            piece: _quantize_score(score) for piece, score in self.scores.items()
        }

    @cached_property
    def longest_piece(self) -> int:
        """The maximum token length in characters."""
        return max([1, *map(len, self.scores)])

    @cached_property
    def byte_score(self) -> float:
        """The score of a byte fallback token, well below that of any piece."""
        return _quantize_score(min(self.scores.values(), default=0.0) - _BYTE_PENALTY)


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute ``n_pretokens``, ``n_tokens`` and the tokens' ``log_probability`` for each ``text``.

    Ties between equally likely segmentations go to the one with the fewest tokens. No characters
    are dropped, including whitespace. All three values are 0 for null or empty text.
    """
    passthrough = PassthroughColumns(keep)
    trie = PrefixTrie(vocabulary)
    schema = "n_pretokens long, n_tokens long, log_probability double"
    counts = map_text_batches(text_or_empty(), trie.count, schema).alias("counted")
    return passthrough.restore(passthrough.take(docs, counts), "counted.*")


class PrefixTrie:
    """A trie of pre-tokens that caches the score and length of each prefix's best segmentation.

    The trie resets when full, even partway through a pre-token, which costs time but not accuracy.
    This bounds its size even for languages written without spaces.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._clear()

    def __len__(self) -> int:
        return len(self._scores)

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's pre-token count, token count and log-probability."""
        non_empty = np.flatnonzero(pc.binary_length(texts).to_numpy())
        lists = pc.split_pattern(
            pc.replace_substring(texts.take(non_empty), _SPACE_MARK, " "), " "
        )
        row_ids = non_empty[pc.list_parent_indices(lists).to_numpy()]
        pretokens = Words(lists.flatten(), row_ids, len(texts))
        stats = [
            self._insert(_SPACE_MARK + text)
            for text in pretokens.vocabulary.to_numpy(False)
        ]
        token_counts = np.array([n_tokens for n_tokens, _ in stats], np.int64)
        scores = np.array([score for _, score in stats], np.float64)
        return make_struct_array(
            n_pretokens=pretokens.sizes,
            n_tokens=pretokens.sum_by_text(token_counts[pretokens.codes]),
            log_probability=pretokens.sum_by_text(scores[pretokens.codes]),
        )

    def _clear(self) -> None:
        # Maps character -> parent node -> child node. Node 0 is the root.
        self._children: dict[str, dict[int, int]] = {}
        self._scores, self._tokens = [0.0], [0]

    def _insert(self, pretoken: str) -> tuple[int, float]:
        """Insert a pre-token and return the token count and score of its best segmentation."""
        path = [0]
        max_piece_length = self._vocabulary.longest_piece
        for start in range(0, len(pretoken), _CHARACTERS_AT_ONCE):
            # No piece is long enough to need any earlier nodes.
            path = path[-max_piece_length:]
            if len(self._scores) > _MAX_TRIE_NODES:
                path = self._start_afresh(path)
            self._descend(
                pretoken[start + 1 - len(path) : start + _CHARACTERS_AT_ONCE], path
            )
        return self._tokens[path[-1]], self._scores[path[-1]]

    def _start_afresh(self, path: list[int]) -> list[int]:
        """Reset the trie, keeping only the nodes in ``path``, and return their new ids."""
        scores, counts = (
            [vals[node] for node in path] for vals in (self._scores, self._tokens)
        )
        self._clear()
        self._scores += scores
        self._tokens += counts
        return [*range(1, len(self))]

    def _descend(self, text: str, path: list[int]) -> None:
        """Extend ``path`` in place to the end of ``text``.

        On entry, ``path`` holds the node preceding ``text`` and one node per consumed character.
        """
        children, node = self._children, path[-1]
        for character in text[len(path) - 1 :]:
            edges = children.get(character) or children.setdefault(character, {})
            node = edges.get(node) or edges.setdefault(node, self._extend(text, path))
            path.append(node)

    def _extend(self, pretoken: str, path: list[int]) -> int:
        """Add and return the node after ``path``, choosing the best segmentation ending there."""
        scores = self._scores
        token_counts = self._tokens
        suffix_scores = self._vocabulary.endings
        end = len(path)
        best_score = -math.inf
        best_count = 0
        if pretoken[end - 1] not in self._vocabulary.scores:
            n_bytes = len(pretoken[end - 1].encode())
            best_score = scores[path[-1]] + n_bytes * self._vocabulary.byte_score
            best_count = token_counts[path[-1]] + n_bytes
        start = end - 1
        while (
            start >= 0 and (score := suffix_scores.get(pretoken[start:end])) is not None
        ):
            prev_node = path[start]
            score += scores[prev_node]
            if score > best_score or (
                score == best_score and token_counts[prev_node] < best_count
            ):
                best_score = score
                best_count = token_counts[prev_node] + 1
            start -= 1
        scores.append(best_score)
        token_counts.append(best_count)
        return len(scores) - 1


def _quantize_score(score: float) -> float:
    return round(score / _SCORE_UNIT) * _SCORE_UNIT
