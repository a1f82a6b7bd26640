"""Build each document's shingle set and signature for a similarity join.

Shingles are 64-bit hashes. Those unique to one document cannot contribute to an overlap, so they
are only counted. Documents with too many unique shingles to reach the threshold are pruned early.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from seclog.llm.batches import (
    LOWER_ASCII,
    Words,
    sizes_to_offsets,
    run_starts,
    hash_windows,
)
from seclog.llm.columns import DOCUMENT_KEY, document_key, text_or_empty
from seclog.llm.exchange import COUNT, Keys, map_with_aggregates

_NUM_ANCHORS = 4
_BITS_PER_SHINGLE = 4
_BITMAP_BITS = (2**6, 2**17)

_SIGNATURE_SCHEMA = pa.schema(
    {
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "n_unique": pa.int64(),
        "shared": pa.binary(),
        "bitmap": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "anchors": pa.list_(pa.int64()),
    }
)
_SCHEMA = """doc_id long, text_hash long, n_shingles long, digest binary, n_unique long,
    shared binary, bitmap binary, prefix array<long>, anchors array<long>"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their shingle sets is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"{self} needs a word per shingle and a percentage from 1 to 100"
            )

    def links(self, overlap, size_a, size_b):
        """Return whether two sets meet the threshold. Accepts scalars, arrays or Columns."""
        return 100 * overlap >= self.percent * (size_a + size_b - overlap)


def build_shingle_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct document, with ``n_shingles`` and a ``digest`` of its set.

    The remaining columns are populated only for documents that could match another:

    - ``n_unique`` counts shingles unique to the document; ``shared`` holds the rest, sorted.
    - ``bitmap`` has one bit flipped for each shared shingle. Its width is a power of two.
    - ``prefix`` lists the shared shingles among its rarest, by ascending document frequency.
      Matching sets always have one of these in common (Xiao, Wang, Lin and Yu, WWW 2008).
    - ``anchors`` are its smallest shared hashes. Matching sets usually have one in common.
    """

    def extract_keys(shard: pa.Table) -> Keys:
        sets = _sorted_shingle_sets(
            shard["text"].combine_chunks(), similarity.shingle_words
        )
        return Keys.counted(np.concatenate(sets), sets)

    def build_signatures(
        shard: pa.Table, keys: Keys, doc_freqs: np.ndarray
    ) -> pa.Table:
        sets = keys.context
        freqs_by_set = np.split(doc_freqs, sizes_to_offsets([*map(len, sets)])[1:-1])
        rows = [
            _build_signature(*pair, similarity.percent)
            for pair in zip(sets, freqs_by_set)
        ]
        signatures = pa.Table.from_pylist(rows, _SIGNATURE_SCHEMA)
        columns = [*shard.select(DOCUMENT_KEY).columns, *signatures.columns]
        return pa.table(columns, [*DOCUMENT_KEY, *signatures.column_names])

    texts = docs.select(*document_key(), text_or_empty().alias("text"))
    return map_with_aggregates(
        texts, "text", COUNT, extract_keys, build_signatures, _SCHEMA
    )


def _sorted_shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    words = Words.split(texts, LOWER_ASCII)
    # Zero-pad texts shorter than the shingle length so that each forms a single shingle.
    padded_sizes = np.maximum(words.sizes, length)
    starts = sizes_to_offsets(padded_sizes)
    padded = np.zeros(starts[-1], np.uint64)
    padded[starts[words.owners] + words.positions] = words.hashes()
    shingles = hash_windows(padded, length)
    counts = np.where(words.sizes > 0, padded_sizes - length + 1, 0)
    per_text = (
        np.sort(shingles[start : start + count]) for start, count in zip(starts, counts)
    )
    return [hashes[run_starts(hashes)] for hashes in per_text]


def _build_signature(shingles: np.ndarray, doc_freqs: np.ndarray, percent: int) -> dict:
    size = len(shingles)
    row = {"n_shingles": size, "digest": xxhash.xxh3_128_digest(shingles.tobytes())}
    shared = shingles[doc_freqs > 1]
    min_overlap = max(-(-size * percent // 100), 1)
    if len(shared) < min_overlap:
        return row
    rarest = np.argsort(doc_freqs[doc_freqs > 1], kind="stable")[
        : len(shared) - min_overlap + 1
    ]
    width = int(
        np.clip(1 << (_BITS_PER_SHINGLE * size - 1).bit_length(), *_BITMAP_BITS)
    )
    flip_counts = np.bincount(
        (shared % np.uint64(width)).astype(np.int64), minlength=width
    )
    return row | {
        "n_unique": size - len(shared),
        "shared": shared.tobytes(),
        "bitmap": np.packbits(flip_counts & 1).tobytes(),
        "prefix": shared[rarest].view(np.int64),
        "anchors": shared[:_NUM_ANCHORS].view(np.int64),
    }
