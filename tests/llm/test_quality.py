"""Test quality counts against a Python reference, and thresholds per language and source."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import transform

from seclog.llm import quality, sketches
from tests.helpers import final_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
    table,
    with_conflicting_columns,
    words,
)


def expected_counts(doc_id, text, *_):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(5)
        }
    )
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        n_repeated,
        len(tokens) < 10 or 100 * n_repeated > 20 * len(tokens),
    )


def test_counts_match_python_reference_on_random_and_edge_case_rows(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "#c\n", "\n", " \n", "a\r\n", "é|\t"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(120)
    ] + EDGE_CASE_ROWS
    rows += [
        (200 + n, f"a b c d e {random_text(n, 39 + n)} a b c d e") for n in range(2)
    ]
    quality_df = quality.evaluate_quality(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    actual = quality_df.collect()
    assert Counter(row[:7] for row in actual) == Counter(
        expected_counts(*row) for row in rows
    )
    assert all(row.kept == (not row.base_failed and not row.outliers) for row in actual)
    assert "Python" not in final_plan(quality_df)


def test_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    original_hash_fn = quality._window_hashes
    monkeypatch.setattr(
        quality,
        "_window_hashes",
        lambda words: transform(original_hash_fn(words), lambda h: h % 2),
    )
    rows = [
        (n, f"{random_text(n, n)} {random_text(0, n)} between {random_text(0, 9)}")
        for n in range(20)
    ]
    actual = quality.compute_text_stats(
        create_documents_df(spark, rows).select("doc_id", "text")
    ).collect()
    expected = {row[0]: expected_counts(*row)[5] for row in rows}
    assert {row.doc_id: row.n_repeat_words for row in actual} == expected


def test_splits_words_on_ascii_whitespace_only(spark):
    rows = [(code, f"a{chr(code)}b") for code in [*range(0xA1), 0x2003, 0x2028, 0x3000]]
    actual = quality.compute_text_stats(
        create_documents_df(spark, rows).select("doc_id", "text")
    ).collect()
    assert {row.doc_id for row in actual if row.n_words == 2} == {
        *range(0x09, 0x0E),
        0x20,
    }


def test_thresholds_are_per_group_with_language_fallback_for_small_groups(spark):
    def make_symbol_text(seed):
        return random_text(seed, 100).replace(" ", "* ")

    def make_long_word_text(seed):
        return random_text(seed, 100, syllables=(5, 7))

    rows = [(n, random_text(n, 100), "en", "news") for n in range(150)]
    rows += [(n, make_symbol_text(n), "en", "forum") for n in range(200, 260)]
    rows += [(n, make_long_word_text(n), "de", "news") for n in range(300, 360)]
    rows += [
        (400, make_long_word_text(400), "de", "tiny"),
        (401, random_text(401, 100), None, None),
    ]
    outliers = [
        (500, make_symbol_text(500), "en", "news"),
        (501, make_long_word_text(501), "en", "news"),
    ]
    outliers += [
        (502, random_text(502, 100).upper(), "en", "news"),
        (503, random_text(503, 100), "de", "tiny"),
    ]
    quality_df = quality.evaluate_quality(create_documents_df(spark, rows + outliers))
    assert {
        row.doc_id: row.outliers for row in quality_df.where("NOT kept").collect()
    } == {
        500: ["symbols"],
        501: ["word_length"],
        502: ["capitals"],
        503: ["word_length"],
    }


def test_merged_sketches_approximate_global_quantiles(spark):
    values = [*np.random.default_rng(0).lognormal(0, 3, 1800), *[0.0] * 200]
    rows = [("all", n % 7, value) for n, value in enumerate([*values, None])]
    values_df = table(spark, rows, k="string", part="int64", v="double")
    sketches_df = sketches.build_sketches(values_df, ["k", "part"], "v")
    quantiles = {"low": 0.05, "middle": 0.5, "high": 0.99}
    estimates = sketches.estimate_quantiles(
        sketches.merge_sketches(sketches_df, ["k"]), ["k"], **quantiles
    ).first()
    assert estimates.cnt == len(values)
    for name, quantile in quantiles.items():
        exact = np.quantile(values, quantile, method="inverted_cdf")
        assert estimates[name] == pytest.approx(exact, rel=sketches.RELATIVE_ERROR)
