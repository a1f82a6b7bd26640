"""Score texts by pseudo-log-likelihood (Salazar, Liang, Nguyen and Kirchhoff, ACL 2020).

Each word is masked in turn and predicted from its left and right context. A text's score is the sum
of these conditional log-probabilities. Prediction has two levels, both conditioned on the context.
The first predicts the word class: the most frequent words each have their own class, and the rest
are bucketed by prefix and trailing punctuation. The second predicts the word within its class: its
corpus count times its affinity to the context, normalized over all words in the class. Affinities
are learned by ranking the masked word against a negative sample from the same class (Ma and
Collins, EMNLP 2018).

The vocabulary is not truncated. Frequent words form a shortlist that is shipped to executors with
the network; rare words stay in a table that is joined at scoring time. Only out-of-vocabulary (OOV)
words fall back to a byte bigram model, so every word has a probability.

Each training epoch scans the full corpus. Every task trains a local copy of the network on randomly
masked words from its partition, and Spark averages the resulting weights.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    try_divide,
)

from seclog.llm.batches import (
    Words,
    sizes_to_offsets,
    map_text_batches,
    mix64,
    iter_slices,
    make_struct_array,
    unpack,
)
from seclog.llm.columns import PassthroughColumns, text_or_empty
from seclog.llm.network import WindowNetwork
from seclog.llm.steps import MaterializedStep

_CLASSES, _OWN_CLASSES = 128, 48
_EMBEDDED_WORDS = 2048
# Common words are encoded as a rank and two filler IDs, all others as a class and two hash buckets.
_HASH_VALUES = 1024
_HASH_OFFSET = _EMBEDDED_WORDS + _CLASSES
_FILLER_ID = _HASH_OFFSET + 2 * _HASH_VALUES
_BOUNDARY_ID = _FILLER_ID + 1
_MAX_SHORTLIST_WORD_BYTES = 64
_PUNCTUATION = np.frombuffer(b".,;:!?", np.uint8)
_SPACE, _BYTE_VALUES = ord(" "), 256
_SCORE_SCHEMA = "n_tokens long, total double, rare array<struct<word string, uses long, unseen double>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    A word needs a relative frequency of at least ``min_share`` to be shortlisted, which caps the
    shortlist at ``1 / min_share`` words; the rest are looked up with a join. Each epoch masks a new
    random ``mask_rate`` fraction of the words, whereas scoring masks every word.
    """

    reach: int = 2
    epochs: int = 2
    mask_rate: float = 0.15
    batch_size: int = 512
    learning_rate: float = 0.08
    min_share: float = 1e-6
    seed: int = 0


@dataclass(frozen=True)
class WordClasses:
    """The shortlist (``listed``), sorted by descending count, with within-class log-probabilities.

    An OOV word's log-probability is the ``unseen`` value for its class plus the log-probabilities
    of its byte bigrams.
    """

    listed: pa.Array
    within_class: np.ndarray
    unseen: np.ndarray
    byte_pairs: np.ndarray
    class_shares: np.ndarray

    def ranks(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's shortlist index, or -1 if it is not shortlisted."""
        return pc.index_in(vocabulary, self.listed).fill_null(-1).to_numpy()

    def describe(
        self, words: Words, ranks: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's input IDs, class and within-class log-probability.

        Words outside the shortlist are treated as OOV.
        """
        ranks = self.ranks(words.vocabulary) if ranks is None else ranks
        (input_ids, classes), in_shortlist = (
            _encode(words.vocabulary, ranks),
            ranks >= 0,
        )
        bigrams, word_indices = _byte_bigrams(words.vocabulary.filter(~in_shortlist))
        log_probs = self.unseen[classes]
        log_probs[~in_shortlist] += np.bincount(word_indices, self.byte_pairs[bigrams])
        log_probs[in_shortlist] = self.within_class[ranks[in_shortlist]]
        return input_ids[words.codes], classes[words.codes], log_probs[words.codes]


@dataclass(frozen=True)
class MaskedModel:
    """A trained masked language model. Its size grows with the corpus vocabulary.

    ``rare_words`` holds ``(word, within_class)`` for every training word outside the shortlist. It
    is backed by a scratch table, so write it elsewhere if the model must outlive the application.
    ``class_affinities`` holds the frequency-weighted mean affinities of the words in each class.
    """

    word_classes: WordClasses
    rare_words: DataFrame
    network: WindowNetwork
    weights: np.ndarray
    class_affinities: np.ndarray


def train_masked_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> MaskedModel:
    """Train a model on the ``text`` column, deterministically for the same rows and partitioning.

    Rows are not deduplicated. A corpus with no words yields a model with only the byte fallback.
    """
    texts = docs.select(text_or_empty().alias("text"))
    word_classes, rare_words = _count_words(texts, config.min_share)
    network = WindowNetwork(_BOUNDARY_ID + 1, _CLASSES, config.reach)
    zero_init_ids = slice(_HASH_OFFSET, _BOUNDARY_ID)
    weights = network.initial_weights(
        word_classes.class_shares, config.seed, zero_init_ids
    )
    for epoch in range(config.epochs):
        weights = _train_epoch(texts, word_classes, network, weights, config, epoch)
    class_affinities = _class_normalizers(word_classes, rare_words, network, weights)
    return MaskedModel(word_classes, rare_words, network, weights, class_affinities)


def score_texts(
    docs: DataFrame, model: MaskedModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity`` for each ``text``.

    Lower perplexity means the text is closer to the training corpus. A text that is null or has no
    words gets zero tokens, a log-likelihood of 0 and a null perplexity. Context windows never cross
    document boundaries.
    """
    word_classes = model.word_classes
    network = model.network
    weights = model.weights
    class_affinities = model.class_affinities

    def score_batch(texts: pa.Array) -> pa.StructArray:
        words = Words.split(texts)
        ranks = word_classes.ranks(words.vocabulary)
        input_ids, classes, word_log_probs = word_classes.describe(words, ranks)
        contexts = _context_windows(
            words, input_ids, np.arange(len(input_ids)), network.reach
        )
        scores, mixtures = network.predict(weights, contexts, classes)
        log_affinities = np.log(
            np.einsum("ij,ij->i", mixtures, network.affinities(weights, input_ids))
        )
        scores += log_affinities - np.log(
            np.einsum("ij,ij->i", mixtures, class_affinities.take(classes, 0))
        )
        is_rare = (ranks < 0)[words.codes]
        return make_struct_array(
            n_tokens=words.sizes,
            total=words.sum_by_text(scores + np.where(is_rare, 0, word_log_probs)),
            # An OOV word has an affinity of 1 to every context.
            rare=_rare_word_stats(words, is_rare, word_log_probs - log_affinities),
        )

    passthrough = PassthroughColumns(keep)
    # IDs may be null or duplicated, so add a surrogate key and materialize it to keep it stable.
    row_id = monotonically_increasing_id().alias("row")
    scored = map_text_batches(text_or_empty(), score_batch, _SCORE_SCHEMA).alias(
        "scored"
    )
    scored_df = MaterializedStep(passthrough.take(docs, row_id, scored)).rows
    within_class = coalesce(col("uses") * col("within_class"), "unseen")
    rare_totals = (
        scored_df.select("row", inline("scored.rare"))
        .join(model.rare_words, "word", "left")
        .groupBy("row")
        .agg(F.sum(within_class).alias("rare_total"))
    )
    log_likelihood = col("scored.total") + coalesce("rare_total", lit(0.0))
    return passthrough.restore(
        scored_df.join(rare_totals, "row", "left"),
        "scored.n_tokens",
        log_likelihood.alias("pseudo_log_likelihood"),
        exp(-try_divide(log_likelihood, "scored.n_tokens")).alias("pseudo_perplexity"),
    )


def _rare_word_stats(
    words: Words, is_rare: np.ndarray, oov_scores: np.ndarray
) -> pa.ListArray:
    """Return each text's distinct rare words with their counts and summed ``oov_scores``."""
    text_indices = words.owners[is_rare]
    codes = words.codes[is_rare]
    pairs = np.unique_all(text_indices * len(words.vocabulary) + codes)
    entries = make_struct_array(
        word=words.vocabulary.take(codes[pairs.indices]),
        uses=pairs.counts,
        unseen=np.bincount(pairs.inverse_indices, oov_scores[is_rare]).astype(
            np.float64
        ),
    )
    sizes = np.bincount(text_indices[pairs.indices], minlength=len(words.sizes))
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), entries
    )


def _encode(
    vocabulary: pa.Array, ranks: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's input IDs and class, given its shortlist rank (-1 if absent)."""
    classes = _assign_classes(vocabulary, ranks)
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, word_bytes), np.int64)
    bucket_a = hashes % _HASH_VALUES
    bucket_b = _HASH_VALUES + hashes // _HASH_VALUES % _HASH_VALUES
    is_common = (ranks >= 0) & (ranks < _EMBEDDED_WORDS)
    input_ids = [np.where(is_common, ranks, _EMBEDDED_WORDS + classes)]
    input_ids += [
        np.where(is_common, _FILLER_ID, _HASH_OFFSET + bucket)
        for bucket in (bucket_a, bucket_b)
    ]
    return np.stack(input_ids, axis=1, dtype=np.int32), classes


def _assign_classes(vocabulary: pa.Array, ranks: np.ndarray | int) -> np.ndarray:
    """Return each word's class, given its shortlist rank (-1 if absent)."""
    data, offsets = unpack(vocabulary, np.uint8)
    first, last = offsets[:-1], offsets[1:] - 1
    prefix = (
        data[first].astype(np.uint64) * _BYTE_VALUES + data[np.minimum(first + 1, last)]
    )
    shape_hash = mix64(2 * prefix + np.isin(data[last], _PUNCTUATION))
    hashed_classes = _OWN_CLASSES + (shape_hash % (_CLASSES - _OWN_CLASSES)).astype(
        np.int32
    )
    return np.where((ranks >= 0) & (ranks < _OWN_CLASSES), ranks, hashed_classes)


def _byte_bigrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte bigrams of each space-padded word, and the word index of each bigram."""
    data, offsets = unpack(vocabulary, np.uint8)
    padded = np.insert(data, offsets, _SPACE).astype(np.int64)
    word_indices = np.repeat(np.arange(len(vocabulary)), np.diff(offsets) + 1)
    return padded[:-1] * _BYTE_VALUES + padded[1:], word_indices


def _context_windows(
    words: Words, input_ids: np.ndarray, masked: np.ndarray, radius: int
) -> np.ndarray:
    """Return the input IDs on both sides of each masked word, excluding the word itself."""
    positions = np.arange(len(input_ids)) + (words.owners + 1) * radius
    length = len(input_ids) + (len(words.sizes) + 1) * radius
    padded = np.full((length, input_ids.shape[1]), _BOUNDARY_ID, input_ids.dtype)
    padded[positions] = input_ids
    offsets = [offset for offset in range(-radius, radius + 1) if offset]
    return padded.take(positions[masked, None] + offsets, axis=0)


def _sample_negatives(classes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """For each example, sample the index of a random example from the same class."""
    sizes = np.bincount(classes)
    return np.argsort(classes)[
        sizes_to_offsets(sizes)[classes] + rng.integers(sizes[classes])
    ]


def _tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Words]:
    return (
        Words.split(texts) for batch in batches for texts in iter_slices(batch["text"])
    )


def _sum_over_tasks(
    df: DataFrame,
    partition_fn: Callable[[Iterable[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum one vector per task, aggregating by index in Spark so only the result is collected."""

    def emit_nonzero(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = partition_fn(batches)
        yield pa.record_batch(
            {"cell": np.flatnonzero(vector), "value": vector[vector != 0]}
        )

    sums = (
        df.mapInArrow(emit_nonzero, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(size)
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def _count_words(texts: DataFrame, min_share: float) -> tuple[WordClasses, DataFrame]:
    """Build the shortlist and rare-word table, estimating OOV probabilities from singletons."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _tokenize_batches(batches):
            yield pa.record_batch(
                {"word": words.vocabulary, "cnt": np.bincount(words.codes)}
            )

    def compute_rare_stats(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        by_class = np.zeros(_CLASSES)
        singletons = np.zeros(_CLASSES)
        by_bigram = np.zeros(_BYTE_VALUES**2)
        for batch in batches:
            counts = batch["cnt"].to_numpy()
            classes = _assign_classes(batch["word"], -1)
            bigrams, _ = _byte_bigrams(batch["word"].filter(counts == 1))
            by_class += np.bincount(classes, counts, _CLASSES)
            singletons += np.bincount(classes[counts == 1], minlength=_CLASSES)
            by_bigram += np.bincount(bigrams, minlength=len(by_bigram))
        return np.concatenate([by_class, singletons, by_bigram])

    partial_counts = texts.mapInArrow(count_partition, "word string, cnt long")
    word_counts = MaterializedStep(
        partial_counts.groupBy("word").agg(F.sum("cnt").alias("cnt"))
    )
    min_count = max(2, min_share * (word_counts.rows.agg(F.sum("cnt")).first()[0] or 0))
    in_shortlist = (col("cnt") >= min_count) & (
        octet_length("word") <= _MAX_SHORTLIST_WORD_BYTES
    )
    shortlist = word_counts.rows.where(in_shortlist).toArrow()
    shortlist = shortlist.sort_by([("cnt", "descending"), ("word", "ascending")])
    rare_df = word_counts.rows.where(~in_shortlist)
    rare_stats = _sum_over_tasks(
        rare_df, compute_rare_stats, 2 * _CLASSES + _BYTE_VALUES**2
    )
    rare_counts, singleton_counts, bigram_counts = np.split(
        rare_stats, [_CLASSES, 2 * _CLASSES]
    )

    words = shortlist["word"].combine_chunks()
    counts = shortlist["cnt"].to_numpy()
    classes = _assign_classes(words, np.arange(len(words)))
    oov_counts = singleton_counts + 1
    class_counts = np.bincount(classes, counts, _CLASSES) + rare_counts + oov_counts
    smoothed_bigrams = bigram_counts.reshape(_BYTE_VALUES, -1) + 0.1

    def compute_log_probs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probs = (
                batch["cnt"].to_numpy()
                / class_counts[_assign_classes(batch["word"], -1)]
            )
            yield pa.record_batch(
                {"word": batch["word"], "within_class": np.log(probs)}
            )

    rare_words = MaterializedStep(
        rare_df.mapInArrow(compute_log_probs, "word string, within_class double")
    ).rows
    word_counts.release()
    word_classes = WordClasses(
        listed=words,
        within_class=np.log(counts / class_counts[classes]),
        unseen=np.log(oov_counts / class_counts),
        byte_pairs=np.log(
            smoothed_bigrams / smoothed_bigrams.sum(1, keepdims=True)
        ).ravel(),
        class_shares=class_counts / class_counts.sum(),
    )
    return word_classes, rare_words


def _class_normalizers(
    word_classes: WordClasses,
    rare_words: DataFrame,
    network: WindowNetwork,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute the within-class normalization constants over the full vocabulary."""

    def sum_by_class(
        vocabulary: pa.Array, ranks: np.ndarray | int, log_probs: np.ndarray
    ) -> np.ndarray:
        input_ids, classes = _encode(vocabulary, ranks)
        weighted = network.affinities(weights, input_ids).T * np.exp(log_probs)
        return np.stack(
            [np.bincount(classes, factor, _CLASSES) for factor in weighted], axis=1
        )

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        batch_sums = (
            sum_by_class(batch["word"], -1, batch["within_class"].to_numpy())
            for batch in batches
        )
        return sum(batch_sums, np.zeros((_CLASSES, network.n_traits))).ravel()

    ranks = np.arange(len(word_classes.listed))
    shortlist_sums = sum_by_class(word_classes.listed, ranks, word_classes.within_class)
    rare_sums = _sum_over_tasks(rare_words, sum_partition, shortlist_sums.size).reshape(
        shortlist_sums.shape
    )
    return (shortlist_sums + rare_sums + np.exp(word_classes.unseen)[:, None]).astype(
        np.float32
    )


def _train_epoch(
    texts: DataFrame,
    word_classes: WordClasses,
    network: WindowNetwork,
    initial_weights: np.ndarray,
    config: TrainingConfig,
    epoch: int,
) -> np.ndarray:
    """Run AdaGrad on each partition and average the results, weighted by example count."""

    def train_partition(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        rng = np.random.default_rng(
            [config.seed, epoch, TaskContext.get().partitionId()]
        )
        weights = initial_weights.copy()
        grad_sq_sum = np.full_like(initial_weights, 1e-5)
        n_examples = 0
        for words in _tokenize_batches(batches):
            encoded = _encode(words.vocabulary, word_classes.ranks(words.vocabulary))
            input_ids, classes = (
                values.take(words.codes, axis=0) for values in encoded
            )
            is_masked = rng.random(len(input_ids)) < config.mask_rate
            masked = rng.permutation(np.flatnonzero(is_masked))
            contexts = _context_windows(words, input_ids, masked, config.reach)
            targets = classes[masked]
            candidates = input_ids[
                np.stack([masked, masked[_sample_negatives(targets, rng)]], axis=1)
            ]
            for start in range(0, len(masked), config.batch_size):
                batch = slice(start, start + config.batch_size)
                gradient = network.gradient(
                    weights, contexts[batch], targets[batch], candidates[batch]
                )
                grad_sq_sum += gradient * gradient
                weights -= config.learning_rate * gradient / np.sqrt(grad_sq_sum)
            n_examples += len(masked)
        return np.append(weights.astype(np.float64), 1) * n_examples

    total = _sum_over_tasks(texts, train_partition, len(initial_weights) + 1)
    return (total[:-1] / total[-1]).astype(np.float32) if total[-1] else initial_weights
