"""Large batches are processed in slices; per-text results must not depend on slice boundaries.

The insults are synthetic test data.
"""

import pyarrow as pa
import pytest

from seclog.llm import batches, toxicity
from seclog.llm.batches import LOWER_ASCII, Words
from seclog.llm.lexicon import Lexicon
from seclog.llm.token_counts import PrefixTrie, Vocabulary, count_tokens
from tests.helpers import to_multiset
from tests.llm.corpora import create_documents_df, random_text

VOCABULARY = Vocabulary({"▁b": -1.0, "a": -2.0, "ke": -2.0})
TEXTS = [
    *(random_text(n, n) for n in range(30)),
    *["", " ", "You 1d10t", "", 'Ünï "moron" 漢字', "x" * 300, "", ""],
]


def compute_word_digests(texts, translation=None):
    words = Words.split(texts, translation)
    return batches.make_struct_array(
        size=words.sizes, digest=words.sum_by_text(words.hashes() >> 32)
    )


BATCH_FUNCTIONS = {
    "words": compute_word_digests,
    "lower-case words": lambda texts: compute_word_digests(texts, LOWER_ASCII),
    "tokens": lambda texts: PrefixTrie(VOCABULARY).count(texts),
    "toxicity": lambda texts: toxicity._score_batch(
        texts, Lexicon.of(), toxicity.ContextConfig()
    ),
}


@pytest.mark.parametrize("size", [1, 200])
@pytest.mark.parametrize("name", BATCH_FUNCTIONS)
def test_sliced_results_match_full_batch(name, size):
    texts = pa.array(TEXTS)
    batch_fn = BATCH_FUNCTIONS[name]
    sliced = pa.concat_arrays(
        [batch_fn(chunk) for chunk in batches.iter_slices(texts, size)]
    )
    assert sliced.to_pylist() == batch_fn(texts).to_pylist()


def test_duplicate_texts_have_equal_token_counts_across_slices(spark):
    text = random_text(1, 20_000)
    n_copies = 3 * batches._SLICE_BYTES // len(text)
    docs = create_documents_df(spark, [(1, text)]).selectExpr(
        f"explode(array_repeat(text, {n_copies})) text"
    )
    (expected,) = PrefixTrie(VOCABULARY).count(pa.array([text])).to_pylist()
    assert to_multiset(count_tokens(docs, VOCABULARY, keep=[])) == {
        tuple(expected.values()): n_copies
    }
