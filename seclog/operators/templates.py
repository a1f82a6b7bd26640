"""Mine log templates from free-text messages, without hand-written masks.

Messages with the same word count may form a group if they all match in more than half of their
positions. A *token* is a word paired with its position, and a *signature* is such a majority of
tokens. All groups with the same signature can be merged at once. Each iteration finds shared
signatures and assigns every group to its most frequent one, until no two groups can be merged.

The first iteration uses only each message's most frequent words, which merges most of any log.
Later iterations find candidate pairs by blocking on combinations of rare words, and prune the
groups that have no candidates.

A group is a row ``(id, words)``, with a null for each position in which its members differ.
"""

from functools import reduce
from itertools import combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    explode_outer,
    first,
    flatten,
    floor,
    get,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from seclog.functions.evaluation import array_literal, evaluate_once
from seclog.functions.text import WILDCARD, digest, words
from seclog.operators.joins import lookup_join
from seclog.sources.folders import materialize

# Words per blocking key -> maximum message length that still yields fewer than 500 keys.
_KEY_SIZES = {6: 12, 5: 14, 4: 18, 3: 26, 2: 62}
# Words per key and maximum positions per stripe, for messages too long for three-word keys.
_STRIPE_KEY_SIZE, _MAX_STRIPE_WIDTH = 5, 11


def mine_templates(events: DataFrame) -> DataFrame:
    """Return ``(event, events, template)`` for every distinct non-blank message."""
    message_counts = events.groupBy("event").agg(F.count("*").alias("events"))
    non_blank = message_counts.where(col("event").rlike(r"\S"))
    messages = materialize(non_blank.withColumn("id", digest("event")))
    groups = messages.select("id", words("event").alias("words"))
    mappings = [
        _select_merge_targets(
            _shared_tokens(groups).select("id", _signature("shared")), step=0
        )
    ]
    finalized = []
    for step in count(1):
        groups = materialize(_merge_groups(groups, mappings[-1]))
        shared = materialize(_shared_tokens(groups))
        keys = materialize(_shared_keys(shared))
        if (
            keys.isEmpty()
            or (mapping := _find_next_merges(shared, keys, step)).isEmpty()
        ):
            break
        mappings.append(mapping)
        # Merging only removes words, so a group that shares no key now never will.
        candidate_ids = keys.select("id").distinct()
        finalized.append(groups.join(candidate_ids, "id", "left_anti"))
        groups = groups.join(candidate_ids, "id")

    template = array_join("words", " ", WILDCARD).alias("template")
    templates = reduce(DataFrame.union, finalized, groups).select("id", template)
    for mapping in reversed(mappings):
        templates = materialize(templates)
        inherited = lookup_join(
            mapping, templates.withColumnRenamed("id", "target"), ["target"]
        )
        templates = templates.union(inherited.select("id", "template"))
    return messages.join(templates, "id").select("event", "events", "template")


def _majority_threshold() -> Column:
    return shiftright("length", 1) + 1


def _token(word: Column, position: Column) -> Column:
    """Prefix a word with its position, or return null if the word is null."""
    return concat(position.cast("string"), lit(":"), word)


def _signature(tokens: str) -> Column:
    """Hash the word count and a majority of the tokens, taking the last (most frequent) ones."""
    majority_tokens = sort_array(
        F.slice(tokens, -_majority_threshold(), _majority_threshold())
    )
    serialized = concat_ws(" ", col("length").cast("string"), majority_tokens)
    return digest(serialized).alias("signature")


def _shared_tokens(groups: DataFrame) -> DataFrame:
    """Return ``(id, length, shared)``: each group's tokens found in other groups, rarest first.

    Groups with too few shared tokens cannot be merged and are dropped.
    """
    token_col = explode(transform("words", _token)).alias("token")
    with_length = groups.withColumn("length", size("words"))
    tokens = with_length.select("id", "length", token_col).dropna()
    shared_counts = tokens.groupBy("length", "token").count().where(col("count") > 1)
    by_frequency = sort_array(collect_list(struct("count", "token")))
    return (
        lookup_join(tokens, materialize(shared_counts), ["length", "token"], "inner")
        .groupBy("id", "length")
        .agg(by_frequency["token"].alias("shared"))
        .where(size("shared") >= _majority_threshold())
    )


def _shared_keys(groups: DataFrame) -> DataFrame:
    """Return ``(id, key)`` for shared blocking keys. Mergeable groups always share at least one.

    Long messages have two blocking strategies, each of which finds every match. Rare-word keys are
    more selective for large vocabularies and stripe keys for small ones, so each message length
    uses the strategy that yields fewer candidate pairs.
    """
    keys = _rare_word_keys(groups).withColumn("kind", lit("rare words"))
    keys = keys.union(_stripe_keys(groups).withColumn("kind", lit("stripes")))
    key_counts = materialize(keys.groupBy("length", "kind", "key").count())
    pair_count = col("count") * (col("count") - 1.0)
    costs = key_counts.groupBy("length", "kind").agg(F.sum(pair_count).alias("pairs"))
    cheapest = costs.groupBy("length").agg(
        F.min(struct("pairs", "kind"))["kind"].alias("kind")
    )
    shared = lookup_join(
        key_counts.where(col("count") > 1), cheapest, ["length", "kind"], "left_semi"
    )
    shared = materialize(shared.select("key"))
    return lookup_join(keys.select("id", "key"), shared, ["key"], "left_semi")


def _stripe_keys(groups: DataFrame) -> DataFrame:
    """Return ``(id, length, key)`` for each five-token combination in a stripe of a long message.

    Positions are assigned to stripes round-robin. There are few enough stripes that any majority
    of positions has at least five in one stripe (pigeonhole principle).
    """
    num_stripes = floor((_majority_threshold() - 1) / (_STRIPE_KEY_SIZE - 1))

    def is_in_stripe(token: Column) -> Column:
        return substring_index(token, ":", 1).cast("int") % num_stripes == col("stripe")

    tokens = F.filter("shared", is_in_stripe)
    lookup = [
        [*combinations(range(n), _STRIPE_KEY_SIZE)]
        for n in range(_MAX_STRIPE_WIDTH + 1)
    ]
    striped = (
        groups.where(col("length") > _KEY_SIZES[3])
        .withColumn("stripe", explode(sequence(lit(0), num_stripes - 1)))
        .select("id", "length", evaluate_once(tokens).alias("shared"))
    )
    return _build_blocking_keys(
        striped, array_literal(lookup, "array<array<array<int>>>")[size("shared")]
    )


def _rare_word_keys(groups: DataFrame) -> DataFrame:
    """Return ``(id, length, key)`` for each ``key_size`` combination of a group's rarest words.

    If two groups match in a majority of positions, their ``key_size`` rarest matching words are
    among the ``surplus + key_size`` rarest of each, where ``surplus`` is the group's number of
    shared tokens beyond a majority (prefix filtering; Wang, Li and Feng, SIGMOD 2012).
    """
    allowed_sizes = (
        when(col("length") <= max_length, n) for n, max_length in _KEY_SIZES.items()
    )
    key_size = least(_majority_threshold(), coalesce(*allowed_sizes, lit(1)))
    prefix_length = size("shared") - _majority_threshold() + key_size
    singletons = transform("shared", lambda _, rank: array(array(rank)))
    by_last_rank = coalesce(get(_rank_combinations(), key_size - 2), singletons)
    return _build_blocking_keys(
        groups, flatten(F.slice(by_last_rank, 1, prefix_length))
    )


def _build_blocking_keys(groups: DataFrame, choices: Column) -> DataFrame:
    """Build one key per entry of ``choices``, each an array of indices into ``shared``."""
    hashes = transform("shared", lambda token: xxhash64("length", token))
    key = xxhash64(transform("ranks", lambda rank: get("hashes", rank))).alias("key")
    return (
        groups.select("id", "length", hashes.alias("hashes"), choices.alias("choices"))
        .withColumn("ranks", explode_outer("choices"))
        .where(col("ranks").isNotNull())
        .select("id", "length", key)
    )


def _rank_combinations() -> Column:
    """Return all rank combinations, indexed by size (starting at two) and then by last rank."""
    lookup = [
        [
            [
                (*prefix, last_rank)
                for prefix in combinations(range(last_rank), key_size - 1)
            ]
            for last_rank in range((max_length - 1) // 2 + key_size)
        ]
        for key_size, max_length in sorted(_KEY_SIZES.items())
    ]
    return array_literal(lookup, "array<array<array<array<int>>>>")


def _find_next_merges(groups: DataFrame, keys: DataFrame, step: int) -> DataFrame:
    """Find merges by comparing each group with one leader per key, which is linear in block size.

    If that finds no match, fall back to pairwise comparison of the other groups sharing each key.
    """
    keys = lookup_join(
        keys, keys.groupBy("key").agg(F.min("id").alias("leader")), ["key"]
    )
    mapping = _select_merge_targets(
        _agreements(groups, keys.select("id", "leader")), step
    )
    if mapping.isEmpty():
        non_leaders = keys.where(col("id") != col("leader")).select("id", "key")
        others = non_leaders.withColumnRenamed("id", "other")
        pairs = lookup_join(
            non_leaders, others, ["key"], "inner", col("id") < col("other")
        )
        mapping = _select_merge_targets(_agreements(groups, pairs.drop("key")), step)
    return mapping


def _agreements(groups: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``(id, signature)`` for both sides of each pair that shares a majority of tokens."""
    pairs = (
        candidates.toDF("id", "partner").where(col("id") != col("partner")).distinct()
    )
    partners = groups.toDF("partner", "length", "others")
    joined = lookup_join(
        lookup_join(pairs, groups, ["id"]), partners, ["partner", "length"], "inner"
    )
    with_overlap = joined.withColumn("agreed", array_intersect("shared", "others"))
    matches = with_overlap.where(size("agreed") >= _majority_threshold())
    pair_ids = explode(array("id", "partner")).alias("id")
    return matches.select(pair_ids, _signature("agreed")).distinct()


def _select_merge_targets(signatures: DataFrame, step: int) -> DataFrame:
    """Return ``(id, target)``, deriving the target from the group's most frequent shared signature.

    Every group with the globally most frequent signature selects it, so each iteration merges at
    least two groups.
    """
    signatures = materialize(signatures)
    support = signatures.groupBy("signature").count().where(col("count") > 1)
    top_signature = F.max(struct("count", "signature"))["signature"]
    target = digest(concat(top_signature, lit(str(step)).cast("binary"))).alias(
        "target"
    )
    return materialize(
        lookup_join(signatures, support, ["signature"], "inner")
        .groupBy("id")
        .agg(target)
    )


def _merge_groups(groups: DataFrame, mapping: DataFrame) -> DataFrame:
    variants = groups.join(mapping, "id", "left").select(
        coalesce("target", "id").alias("id"),
        posexplode("words").alias("position", "word"),
    )
    word = when(F.count("*") == 1, first("word")).alias("word")
    by_position = sort_array(collect_list(struct("position", "word")))
    positions = variants.distinct().groupBy("id", "position").agg(word)
    return positions.groupBy("id").agg(by_position["word"].alias("words"))
