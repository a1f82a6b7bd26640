"""Vectorized text batch processing, using flat arrays instead of one Python object per word."""

import copy
import string
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

LOWER_ASCII = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)

_SLICE_BYTES = 4 * 1024 * 1024

# The odd multipliers of the SplitMix64 generator.
_GAMMA, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class Words:
    """Dictionary-encoded words from a batch of texts, in order, as ``codes`` into ``vocabulary``.

    ``owners`` holds the index of each word's source text.
    """

    def __init__(self, words: pa.Array, text_indices: np.ndarray, n_texts: int):
        encoded = words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.owners = text_indices
        self.sizes = np.bincount(text_indices, minlength=n_texts)

    @classmethod
    def split(cls, texts: pa.Array, translation: bytes | None = None) -> "Words":
        """Split on ASCII whitespace, after an optional ``bytes.translate`` of ASCII characters."""
        if translation:
            data, offsets = unpack(texts, np.uint8)
            translated = np.frombuffer(data.tobytes().translate(translation), np.uint8)
            texts = pack(translated, offsets).view(pa.string())
        word_lists = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(word_lists.flatten(), "")
        text_indices = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
        return cls(word_lists.flatten().filter(is_word), text_indices, len(texts))

    def respelled(self, replacements: pa.Array) -> "Words":
        """Return a copy with each vocabulary entry replaced, merging any resulting duplicates."""
        result = copy.copy(self)
        encoded = replacements.dictionary_encode()
        result.vocabulary, result.codes = (
            encoded.dictionary,
            encoded.indices.to_numpy()[self.codes],
        )
        return result

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self.codes)) - np.repeat(
            sizes_to_offsets(self.sizes)[:-1], self.sizes
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.codes
        ]

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word values for each text."""
        return np.bincount(self.owners, values, len(self.sizes)).astype(values.dtype)


def iter_slices(
    texts: pa.Array, target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of whole texts, capped at ``target_bytes`` plus one text to bound memory use."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [*run_starts(offsets // target_bytes), len(texts)]
    return (texts[start:end] for start, end in zip(boundaries, boundaries[1:]))


def map_text_batches(
    text: Column, func: Callable[[pa.Array], pa.Array], dtype: str
) -> Column:
    """Apply ``func`` to slices of texts in an Arrow UDF. It must return one value per text."""

    @arrow_udf(dtype)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_slices(texts)])

    return process_batch(text)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from one array per field."""
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], [*fields]
    )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split a flat array at ``offsets`` into binary values to avoid per-element work in Spark."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a string array or an array created by ``pack``."""
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    packed = packed.cast(pa.large_binary())
    _, offsets_buffer, data = packed.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(packed) + 1, packed.offset * 8
    )
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    return (left ^ (left >> 32)) * _GAMMA + right


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` consecutive hashes."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = hashes[:n_windows]
    for offset in range(1, window_size):
        window_hashes = hash_pairs(window_hashes, hashes[offset : offset + n_windows])
    return mix64(window_hashes)
