"""Test token counts against exhaustive segmentation and a reference unigram tokenizer."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from seclog.llm import token_counts
from seclog.llm.token_counts import PrefixTrie, Vocabulary, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)


def enumerate_segmentations(text, vocabulary):
    """Yield ``(score, -token_count)`` for every possible segmentation of the text."""
    if not text:
        yield 0, 0
    for end in range(1, len(text) + 1):
        if text[:end] in vocabulary.scores:
            head = vocabulary.scores[text[:end]], 1
        elif end == 1:
            head = len(text[0].encode()) * vocabulary.byte_score, len(text[0].encode())
        else:
            continue
        for score, neg_count in enumerate_segmentations(text[end:], vocabulary):
            yield score + head[0], neg_count - head[1]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("▁abé", min_size=1, max_size=4), st.integers(-6, -1), max_size=25
    ),
    st.lists(st.text("ab é\n", max_size=10), min_size=1, max_size=5),
)
def test_counts_match_optimal_segmentation(scores, texts):
    vocabulary = Vocabulary(scores)
    for text, actual in zip(
        texts, PrefixTrie(vocabulary).count(pa.array(texts)).to_pylist()
    ):
        best = [
            max(enumerate_segmentations("▁" + word, vocabulary))
            for word in text.split(" ")
            if text
        ]
        expected = (
            len(best),
            -sum(neg_count for _, neg_count in best),
            sum(score for score, _ in best),
        )
        assert tuple(actual.values()) == expected


def test_shared_prefixes_are_scored_once_and_node_limit_does_not_affect_counts(
    monkeypatch,
):
    trie = PrefixTrie(Vocabulary({"▁a": -1.0, "b": -1.0}))
    texts = pa.array(["abc abd ab", "abc"])
    counts = trie.count(texts)
    assert len(trie) == len(["", "▁", "▁a", "▁ab", "▁abc", "▁abd"])
    monkeypatch.setattr(token_counts, "_MAX_TRIE_NODES", 1)
    assert trie.count(texts) == counts


def test_trie_size_is_bounded_for_text_without_spaces(monkeypatch):
    vocabulary = Vocabulary.from_sentencepiece()
    texts = pa.array(
        [random_text(n % 3, 2000 + n).replace(" ", "漢" * (n % 2)) for n in range(9)]
    )
    monkeypatch.setattr(token_counts, "_CHARACTERS_AT_ONCE", 10**6)
    counts = PrefixTrie(vocabulary).count(texts)
    monkeypatch.setattr(token_counts, "_CHARACTERS_AT_ONCE", 7)
    monkeypatch.setattr(token_counts, "_MAX_TRIE_NODES", 100)
    trie = PrefixTrie(vocabulary)
    assert trie.count(texts) == counts
    assert len(trie) <= 107


def test_counts_match_unigram_tokenizer_on_real_vocabulary(spark):
    vocabulary = Vocabulary.from_sentencepiece()
    special_tokens = [("<unk>", 0.0), *((f"<0x{n:02X}>", 0.0) for n in range(256))]
    tokenizer = Tokenizer(
        models.Unigram([*special_tokens, *vocabulary.scores.items()], 0, True)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="never")
    rows = [
        (n, f"The {random_text(n, 50)}.\nÜber 42  naïve tests") for n in range(20)
    ] + EDGE_CASE_ROWS
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    actual = count_tokens(docs, vocabulary, keep=["text"]).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.n_tokens == (
            len(tokenizer.encode(f" {row.text}").ids) if row.text else 0
        )
