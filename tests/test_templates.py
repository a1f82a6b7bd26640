"""Validate template mining invariants with a brute-force pairwise comparison of groups."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from seclog.operators import templates
from seclog.operators.templates import mine_templates
from seclog.plans.summaries import mine_message_templates
from tests.helpers import events, read_parquet_rows


def words(message):
    return [token.decode() for token in message.encode().split()]


def extract_common_template(messages):
    return [
        tokens[0] if len(set(tokens)) == 1 else None
        for tokens in zip(*messages, strict=True)
    ]


def has_constant_majority(template):
    return 2 * template.count(None) < len(template)


def assert_grouping_converged(result_df, messages):
    rows = result_df.collect()
    counts = Counter(message for message in messages if message and words(message))
    assert sorted(row[:2] for row in rows) == sorted(counts.items())
    groups = defaultdict(list)
    for row in rows:
        groups[row.template].append(words(row.event))
    templates = [extract_common_template(members) for members in groups.values()]
    assert [
        " ".join(token or "<*>" for token in template) for template in templates
    ] == list(groups)
    assert all(map(has_constant_majority, templates))
    for left, right in combinations(templates, 2):
        assert len(left) != len(right) or not has_constant_majority(
            extract_common_template([left, right])
        )


def test_grouping_converges_on_event_history(spark, data_dir):
    messages = [row["event"] for row in read_parquet_rows(data_dir, "event_history")]
    assert_grouping_converged(mine_message_templates(spark, data_dir), messages)


@pytest.mark.parametrize(
    "lengths, alphabet",
    [
        ((1, 2, 3, 4, 7, 10), "abc"),
        ((11, 12, 14, 18, 26, 30), "abc"),
        ((62, 63, 90), "aaabbc"),
    ],
)
def test_grouping_converges_on_random_overlapping_messages(spark, lengths, alphabet):
    rng = random.Random(1)
    messages = [
        " ".join(rng.choices(alphabet, k=n)) for n in lengths for _ in range(60)
    ]
    result_df = mine_templates(
        events(spark, *({"event": message} for message in messages))
    )
    assert_grouping_converged(result_df, messages)


def test_finds_pairs_at_majority_threshold_for_every_length(spark):
    messages = []
    for n in range(3, 70):
        suffix_len = (n - 1) // 2
        for token in "ab":
            messages.append(
                " ".join(["same"] * (n - suffix_len) + [token] * suffix_len)
            )
            # Make the suffix tokens frequent enough that the first pass misses the pair.
            messages += [
                " ".join([f"{token}{k}"] * (n - suffix_len) + [token] * suffix_len)
                for k in range(2)
            ]
    result_df = mine_templates(
        events(spark, *({"event": message} for message in messages))
    )
    assert_grouping_converged(result_df, messages)


def test_candidate_pairs_are_bounded_for_long_messages_with_small_vocabulary(
    spark, monkeypatch
):
    original_agreements = templates._agreements
    candidate_counts = []

    def spy_agreements(groups_df, pairs_df):
        candidate_counts.append(pairs_df.count())
        return original_agreements(groups_df, pairs_df)

    monkeypatch.setattr(templates, "_agreements", spy_agreements)
    rng = random.Random(2)
    messages = [" ".join(rng.choices("abcdefghij", k=70)) for _ in range(500)]
    messages += [messages[n][:72] + messages[n + 1][72:] for n in range(0, 20, 2)]
    result_df = mine_templates(
        events(spark, *({"event": message} for message in messages))
    )
    assert_grouping_converged(result_df, messages)
    assert max(candidate_counts) < 10 * len(messages)


def test_mines_templates_from_unknown_log_format(spark):
    messages = [f"disk {d} on {h} is nearly full" for d in "ab" for h in "xy"] + [
        "a\tlone  one"
    ]
    result_df = mine_templates(
        events(spark, *({"event": message} for message in messages))
    )
    templates = {row.template for row in result_df.collect()}
    assert templates == {"disk <*> on <*> is nearly full", "a lone one"}
