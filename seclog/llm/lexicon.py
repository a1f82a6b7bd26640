"""Define the lexicon of abusive terms for toxicity scoring and learn it from labelled documents."""

import math
import string
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    col,
    concat,
    count_distinct,
    explode,
    greatest,
    length,
    lit,
    substring,
    when,
    xxhash64,
)

from seclog.llm.batches import Words, hash_pairs, map_text_batches, iter_slices
from seclog.llm.columns import text_or_empty
from seclog.llm.fuzzy import STEM_MARK, FuzzyTrie
from seclog.sources.folders import materialize

# Common English insults used as seeds. Labels can add terms in any language or down-weight these.
INSULTS = tuple(
    "asshole bastard bitch cretin dimwit dumbass halfwit idiot imbecile jackass loser moron "
    "scum scumbag stupid".split()
)

MAX_LABELLED = 100_000

_SEPARATORS = rb"-_/\|,;:()[]{}<>"
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_PUNCTUATION = string.punctuation + "«»“”„‘’…¡¿"
_LEETSPEAK_MAP = dict(zip("013457@$", "oieastas"))

# Prior weights for variants of seed terms and of learned terms.
_VARIANT_PRIOR, _LEARNED_VARIANT_PRIOR = 0.75, 0.5
# Use in a clean text is stronger evidence, since a toxic label may be due to other words.
_CLEAN_USE_WEIGHT = 3
# Pseudo-counts for the prior of a single word and of an entry's unseen variants.
_WORD_PRIOR_USES, _VARIANT_PRIOR_USES = 5, 2
_RARE_WORD_THRESHOLD = 2
_STEM_LENGTHS = range(4, 9)
_MAX_TERM_LENGTH = 64
# Priors: the expected number of abusive terms and their relative frequency in clean texts.
_EXPECTED_TERMS, _CLEAN_USE = 10, 0.05


@dataclass(frozen=True)
class Lexicon:
    """Weights that estimate the probability that a word is abusive.

    ``known`` holds the weights for exact matches. ``entries`` holds the fallback weights for other
    words that are misspellings of an entry or, if the entry is a stem, start with it.
    """

    known: Mapping[str, float]
    entries: Mapping[str, float]

    @classmethod
    def of(cls, terms: Collection[str] = INSULTS) -> "Lexicon":
        """Build a lexicon from lowercase terms using default weights, without labelled data."""
        return cls(dict.fromkeys(terms, 1.0), dict.fromkeys(terms, _VARIANT_PRIOR))

    @cached_property
    def trie(self) -> FuzzyTrie:
        """A trie of the entries for fuzzy matching."""
        return FuzzyTrie(self.entries)

    def weight(self, form: str) -> float:
        """Return the weight of a normalized word, or 0 if it has no match."""
        if form in self.known:
            return self.known[form]
        match = self.trie.match(form)
        return self.entries[match.entry] if match else 0.0


def tokenize_and_normalize(texts: pa.Array) -> tuple[Words, Words]:
    """Return the raw and normalized words of the texts.

    Normalization lowercases, strips surrounding punctuation and decodes leetspeak, so that
    ``1d10t`` becomes ``idiot``.
    """
    raw_words = Words.split(texts, _SEPARATORS_TO_SPACES)
    stripped = pc.utf8_rtrim(pc.utf8_lower(raw_words.vocabulary), _PUNCTUATION)
    stripped = pc.utf8_ltrim(stripped, "".join(set(_PUNCTUATION) - set(_LEETSPEAK_MAP)))
    is_obfuscated = pc.invert(
        pc.or_(pc.utf8_is_alpha(stripped), pc.utf8_is_digit(stripped))
    )
    decoded = stripped.filter(is_obfuscated)
    for symbol, letter in _LEETSPEAK_MAP.items():
        decoded = pc.replace_substring(decoded, symbol, letter)
    return raw_words, raw_words.respelled(
        pc.replace_with_mask(stripped, is_obfuscated, decoded)
    )


def learn_lexicon(
    docs_df: DataFrame,
    labels_df: DataFrame,
    seeds: Collection[str] = INSULTS,
    max_labelled: int = MAX_LABELLED,
) -> Lexicon:
    """Extend the seed terms with abusive words and stems learned from ``(doc_id, toxic)`` labels.

    At most ``max_labelled`` labels are sampled by hash, and every word and stem classified as
    abusive becomes an entry. False positives of fuzzy matching, such as ``lower`` for ``loser``,
    are learned too.

    Label rows with nulls are ignored, and an id with conflicting labels is treated as toxic. If the
    sample lacks either toxic or clean documents, the lexicon contains only the seeds.
    """
    doc_labels = labels_df.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(col("toxic").cast("boolean")).alias("is_toxic"))
    sample_df = materialize(doc_labels.orderBy(xxhash64("doc_id")).limit(max_labelled))
    labelled_df = docs_df.select("doc_id").join(broadcast(sample_df), "doc_id")
    toxic_rate = labelled_df.agg(avg(col("is_toxic").cast("int"))).first()[0]
    if toxic_rate in (None, 0, 1):
        return Lexicon.of(seeds)

    examples_df = docs_df.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample_df), "doc_id"
    )
    usage_df = materialize(
        examples_df.mapInArrow(
            _collect_word_usage, "form string, context long, clean long"
        )
        .groupBy("form")
        .agg(count_distinct("context").alias("toxic"), F.sum("clean").alias("clean"))
    )
    entries = {*seeds, *_select_abusive_terms(usage_df, toxic_rate)}
    return _estimate_weights(usage_df, entries, seeds, toxic_rate)


def _collect_word_usage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency in clean texts and its context hash in each toxic text.

    Toxic uses are counted by distinct context (the adjacent words). Otherwise, duplicates of one
    toxic text would cause all its rare words to be classified as abusive.
    """
    for batch in batches:
        labels = batch["is_toxic"].to_numpy(zero_copy_only=False)
        for texts in iter_slices(batch["text"]):
            (_, forms), (slice_labels, labels) = tokenize_and_normalize(
                texts
            ), np.split(labels, [len(texts)])
            n_forms = len(forms.vocabulary)
            first_indices = np.unique(
                forms.owners * n_forms + forms.codes, return_index=True
            )[1]
            is_toxic = slice_labels[forms.owners[first_indices]]

            hashes = forms.hashes()
            is_first_word = forms.positions == 0
            prev_hashes = np.where(is_first_word, 0, np.roll(hashes, 1))
            next_hashes = np.roll(np.where(is_first_word, 0, hashes), -1)
            contexts = hash_pairs(prev_hashes, next_hashes)[
                first_indices[is_toxic]
            ].view(np.int64)
            toxic_forms = forms.vocabulary.take(forms.codes[first_indices[is_toxic]])
            yield pa.record_batch(
                {"form": toxic_forms, "context": contexts, "clean": 0 * contexts}
            )

            clean_counts = np.bincount(
                forms.codes[first_indices[~is_toxic]], minlength=n_forms
            )
            null_contexts = pa.nulls(n_forms, pa.int64())
            yield pa.record_batch(
                {
                    "form": forms.vocabulary,
                    "context": null_contexts,
                    "clean": clean_counts,
                }
            )


def _select_abusive_terms(usage_df: DataFrame, toxic_rate: float) -> list[str]:
    """Return the words and stems whose posterior probability of being abusive exceeds 0.5."""
    form, toxic, clean = map(col, ("form", "toxic", "clean"))
    words_df = usage_df.where(length(form).between(1, _MAX_TERM_LENGTH))
    prefixes = [when(length(form) > n, substring(form, 1, n)) for n in _STEM_LENGTHS]
    # Subtract each stem's highest toxic count so that a single word cannot get the stem selected.
    stems_df = (
        words_df.withColumn("stem", explode(array_compact(array(*prefixes))))
        .groupBy(concat("stem", lit(STEM_MARK)).alias("form"))
        .agg((F.sum(toxic) - F.max(toxic)).alias("toxic"), F.sum(clean).alias("clean"))
    )
    toxic_likelihood_ratio = (1 - _CLEAN_USE * (1 - toxic_rate)) / toxic_rate
    log_prior = math.log(_EXPECTED_TERMS / (usage_df.count() + 100 * _EXPECTED_TERMS))
    log_odds = (
        log_prior
        + toxic * math.log(toxic_likelihood_ratio)
        + clean * math.log(_CLEAN_USE)
    )
    abusive_df = words_df.unionByName(stems_df).where(log_odds > 0).select(form)
    return [row.form for row in abusive_df.collect()]


def _estimate_weights(
    usage_df: DataFrame, entries: set[str], seeds: Collection[str], toxic_rate: float
) -> Lexicon:
    """Estimate weights for matched words from their counts, and for unseen variants from rare ones."""
    base_lexicon = Lexicon.of(sorted(entries))

    def match_entries(forms: pa.Array) -> pa.Array:
        matches = map(base_lexicon.trie.match, forms.to_pylist())
        return pa.array([match and match.entry for match in matches], pa.string())

    def excess_toxic_count(toxic: Column, clean: Column) -> Column:
        return greatest(toxic - clean * toxic_rate / (1 - toxic_rate), lit(0.0))

    form, toxic, clean = map(col, ("form", "toxic", "clean"))
    weighted_uses = toxic + _CLEAN_USE_WEIGHT * clean
    matched_df = materialize(
        usage_df.withColumn(
            "entry", map_text_batches(form, match_entries, "string")
        ).dropna()
    )
    rare_df = matched_df.where(
        (toxic + clean <= _RARE_WORD_THRESHOLD) & (form != col("entry"))
    )
    entry_counts_df = rare_df.groupBy("entry").agg(
        excess_toxic_count(F.sum(toxic), F.sum(clean)), F.sum(weighted_uses)
    )
    variant_weights = (
        dict.fromkeys(base_lexicon.entries, _LEARNED_VARIANT_PRIOR)
        | Lexicon.of(seeds).entries
    )
    for entry, abusive_uses, total_uses in entry_counts_df.collect():
        variant_weights[entry] = _smoothed_rate(
            abusive_uses, total_uses, variant_weights[entry], _VARIANT_PRIOR_USES
        )

    word_weights = dict.fromkeys(seeds, 1.0)
    word_counts_df = matched_df.select(
        form, "entry", excess_toxic_count(toxic, clean), weighted_uses.alias("uses")
    )
    for word, entry, abusive_uses, total_uses in word_counts_df.collect():
        prior = word_weights.get(word, 0.0 if word == entry else variant_weights[entry])
        word_weights[word] = _smoothed_rate(
            abusive_uses, total_uses, prior, _WORD_PRIOR_USES
        )
    return Lexicon(word_weights, variant_weights)


def _smoothed_rate(
    abusive_uses: float, total_uses: int, prior: float, pseudo_count: int
) -> float:
    return (abusive_uses + prior * pseudo_count) / (total_uses + pseudo_count)
