"""Pluggable models for the inference operators: the configured language model and dry-run stubs."""

import pkgutil
import re
import zlib
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

# prompts -> one completion per prompt
LanguageModel = Callable[[list[str]], Sequence[str]]

LANGUAGE_MODEL_SETTING = "spark.seclog.languageModel"


def configured_language_model(spark: SparkSession) -> LanguageModel | None:
    """Resolve the callable set in the session config as ``package.module:function``, if any."""
    name = spark.conf.get(LANGUAGE_MODEL_SETTING, None)
    return pkgutil.resolve_name(name) if name else None


def label_by_length(texts: list[str], labels: list[str]) -> list[str]:
    """Classify texts by byte length for dry runs, sometimes returning a label not in ``labels``."""
    candidates = [*labels, "unsure"]
    return [candidates[len(text.encode()) % len(candidates)] for text in texts]


def smallest_words(texts: list[str]) -> str:
    """Summarise texts for dry runs as their first ten distinct words in lexicographic order.

    Only words of 4 to 40 alphanumeric characters count. The result does not depend on how the
    texts are batched, so it can reveal a dropped text.
    """
    words = set(re.findall(r"[A-Za-z0-9]+", " ".join(texts)))
    return " ".join(sorted(word for word in words if 4 <= len(word) <= 40)[:10])


def line_checksum(texts: list[str]) -> str:
    """Summarise log lines for dry runs as a count and checksum, to detect drops and duplicates."""
    line_count = checksum = 0
    for text in texts:
        is_log_line = text.startswith("[")
        subtotals = (
            (1, zlib.crc32(text.encode()))
            if is_log_line
            else [*map(int, re.findall(r"\d+", text))]
        )
        line_count = line_count + subtotals[0]
        checksum = (checksum + subtotals[1]) % 2**32
    return f"{line_count} lines, check {checksum}"
