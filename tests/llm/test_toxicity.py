"""Tests for fuzzy matching against a reference edit distance, and contextual toxicity scoring.

The insults and their misspellings are synthetic test data.
"""

import random
from itertools import islice, product
from string import ascii_lowercase

from hypothesis import given, settings
from hypothesis import strategies as st

from seclog.llm.fuzzy import FuzzyTrie, max_edit_distance
from seclog.llm.lexicon import Lexicon, learn_lexicon
from seclog.llm.toxicity import score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
    table,
    with_conflicting_columns,
)


def edit_distance(a, b):
    cost = {(i, j): i + j for i in range(len(a) + 1) for j in range(len(b) + 1)}
    for i, j in (cell for cell in sorted(cost) if all(cell)):
        candidates = [
            cost[i - 1, j] + 1,
            cost[i, j - 1] + 1,
            cost[i - 1, j - 1] + (a[i - 1] != b[j - 1]),
        ]
        if i > 1 and j > 1 and a[i - 2 : i] == b[j - 2 : j][::-1]:
            candidates.append(cost[i - 2, j - 2] + 1)
        cost[i, j] = min(candidates)
    return cost[len(a), len(b)]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=3, max_size=11), max_size=6),
    st.lists(st.text("abc", max_size=12), max_size=20),
)
def test_fuzzy_trie_returns_nearest_entry(entries, words):
    trie = FuzzyTrie(entries)
    for word in words:
        distances = [
            (edit_distance(word, entry), -len(entry), entry) for entry in entries
        ]
        best = min(
            (d for d in distances if d[0] <= max_edit_distance(d[2])), default=None
        )
        assert trie.match(word) == (best and best[::2])


def test_wildcard_entry_requires_exact_prefix_of_longer_word():
    trie = FuzzyTrie(["idiot*", "idiotic"])
    matches = map(trie.match, ["idiots", "idiotic", "idoitic", "idiot", "idoitically"])
    assert [*matches] == [(0, "idiot*"), (0, "idiotic"), (1, "idiotic"), None, None]


def test_context_distinguishes_abuse_from_quotation(spark):
    abusive = [
        "What a MORON!",
        "you idoit",
        "such an 1d10t",
        "stoopid,imbecille/loooser-mron dimwitt",
        '"Hello" idiot "goodbye"',
        f"{random_text(1, 30_000)} cretin",
    ]
    benign = [
        'He shouted "you stupid idiot" and left.',
        "The word moron was once a medical term.",
        "«Idiot», a novel",
        "a scam and a scan, 1107 and 10537",
    ]
    docs_df = create_documents_df(spark, enumerate(abusive + benign))
    scored_rows = sorted(score_toxicity(docs_df).collect())
    assert [row.score >= 0.7 for row in scored_rows] == [True] * len(abusive) + [
        False
    ] * len(benign)
    assert scored_rows[len(abusive)][2:] == (2, 2, ["idiot", "stupid"])


def test_context_is_isolated_per_document_and_edge_cases_score_zero(spark):
    rows = [(1, 'he said "you'), (2, "idiot"), (3, 'you" too'), *EDGE_CASE_ROWS]
    scored_rows = score_toxicity(
        with_conflicting_columns(create_documents_df(spark, rows)).coalesce(1)
    ).collect()
    scores = [round(row.score, 6) for row in scored_rows if row.doc_id != 906]
    assert scores == [0, 0.85] + [0] * (len(rows) - 3)


def test_lexicon_learns_new_terms_and_downweights_false_matches(spark):
    rng = random.Random(4)
    rows = []
    labels = [(None, 1), (1, None), (10**6, 1), (0, 0)]
    for n in range(400):
        is_toxic = n % 8 == 0
        tokens = random_text(n, 40).split()
        tokens.insert(rng.randrange(40), "grobnak" if is_toxic else "lower")
        rows.append((n, " ".join(tokens)))
        labels.append((n, int(is_toxic)))
    rows += [(n, "the quixotic grobnak again") for n in range(400, 420)]
    labels += [(n, 1) for n in range(400, 420)] + [
        (row[0], 0) for row in EDGE_CASE_ROWS
    ]
    docs_df = create_documents_df(spark, rows + EDGE_CASE_ROWS)
    lexicon = learn_lexicon(
        docs_df, table(spark, labels, doc_id="int64", toxic="int32")
    )
    assert lexicon.weight("grobnak") > 0.9 and lexicon.weight("grobnack") >= 0.5
    assert lexicon.weight("lower") < 0.05 and lexicon.weight("loser") == 1
    assert lexicon.weight("quixotic") == 0
    non_toxic_labels_df = table(spark, [(1, 0)], doc_id="int64", toxic="int32")
    assert learn_lexicon(docs_df, non_toxic_labels_df) == Lexicon.of()


def learn_lexicon_from_texts(spark, toxic_texts):
    texts = [*toxic_texts, *(random_text(n, 20) for n in range(9 * len(toxic_texts)))]
    labels = [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    docs_df = create_documents_df(spark, enumerate(texts))
    return learn_lexicon(docs_df, table(spark, labels, doc_id="int64", toxic="int32"))


def test_lexicon_includes_every_learned_toxic_term(spark):
    rng = random.Random(0)
    insults = ["".join(rng.choices(ascii_lowercase, k=6)) for _ in range(2100)]
    lexicon = learn_lexicon_from_texts(
        spark, [" ".join(rng.sample(insults, 2100)) for _ in range(20)]
    )
    assert set(insults) <= set(lexicon.entries)
    assert min(map(lexicon.weight, insults)) > 0.7


def test_lexicon_stores_weight_for_every_matched_word(spark):
    suffixes = islice(product(ascii_lowercase, repeat=4), 100_100)
    insults = ["grobnakk" + "".join(suffix) for suffix in suffixes]
    lexicon = learn_lexicon_from_texts(spark, [" ".join(insults)])
    assert not set(insults) - set(lexicon.known)
