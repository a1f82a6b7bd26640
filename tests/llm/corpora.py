"""Small synthetic corpora for the tests."""

import random
import re

import pyarrow as pa

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names of the operators' output and intermediate columns, plus some that need escaping.
CONFLICTING_COLUMNS = (
    "n_words kept size key words shard text_hash spans score copies quality doc matches blocks "
    "host limits carried_0 component_id scored counted epoch a.b it`s"
).split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def random_text(seed, count, syllables=(1, 3)):
    """Generate ``count`` random words in which repeated 5-grams are very unlikely."""
    rng = random.Random(seed)
    syllable_pool = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"
    ]
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(*syllables)))
        for _ in range(count)
    )


def replace_random_words(text, seed, count):
    """Return the text with ``count`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(tokens)), count):
        tokens[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def create_documents_df(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    records = [
        dict(zip(SCHEMA.names, (*row, len(row[1] or "")))) for row in padded_rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def table(spark, rows, **types):
    schema = pa.schema(
        {name: pa.type_for_alias(dtype) for name, dtype in types.items()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(types, r)) for r in rows], schema)
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'own' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS)
    )


EDGE_CASE_ROWS = [
    (901, None, None, None),
    (902, "", "en", None),
    (903, " \t\r\n\x0b\x0c", None, "web"),
    (904, "one", "en", "web"),
    (905, "Ünï\u00a0CODE  İ 漢字 \U0001f600\x00x\r\n\r\nend ", "zh", "wéb"),
    (906, random_text(906, 30_000), "en", "web"),
    (907, "x" * 50_000, "en", "web"),
    (908, "again " * 300, "en", "web"),
    (909, random_text(909, 60), "en", "web"),
    (909, random_text(909, 60), "en", "web"),
    (910, random_text(910, 60), "en", "web"),
    (910, random_text(911, 60), "en", "web"),
    (None, random_text(912, 60), "en", "web"),
    (None, random_text(910, 60), "en", "web"),
    (None, None, None, None),
    (-5, random_text(913, 25), "", ""),
]
