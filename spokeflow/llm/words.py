"""Vectorized tokenization and word n-gram hashing for a batch of texts within a single task."""

import re
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Token patterns. Non-ASCII characters are always treated as word characters.
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NON_BLANK = r"[^\x20\x09-\x0D]+"

CHUNK_BYTES = 2 * 1024**2
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def word_list(text_col: str, pattern: str) -> Column:
    """Tokenize a text column with A-Z lowercased, matching the tokenization of ``Words``."""
    lowercased = F.translate(
        F.coalesce(text_col, F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(pattern), 0)


def word_count(text_col: str, pattern: str) -> Column:
    return F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(pattern)).cast("long")


def text_bytes(text_col: str = "text") -> Column:
    return F.coalesce(text_col, F.lit("")).cast("binary").alias("text")


def encoded_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, with the text encoded as non-null UTF-8 bytes."""
    return docs.select(F.col("doc_id").cast("long"), text_bytes())


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices whose total size is at most ``limit``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``text`` to bound the size of derived arrays."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[row_slice]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    return np.repeat(starts - sizes_to_offsets(sizes)[:-1], sizes) + np.arange(
        sizes.sum()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` into one binary value, which Spark treats as opaque bytes."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(values)]
    )


def flatten_binary_array(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of a binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def fold_hashes(arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Combine arrays element-wise into order-sensitive 64-bit hashes."""
    arrays = iter(arrays)
    acc = next(arrays).astype(np.uint64)
    for array in arrays:
        acc *= _GOLDEN_RATIO
        acc ^= acc >> np.uint64(29)
        acc += array
    return acc


class Words:
    """A tokenized batch of texts, with A-Z lowercased and words indexed across the whole batch.

    Text ``i`` contains words ``bounds[i]`` to ``bounds[i + 1]`` (exclusive). Word ``j``, in its
    original case, is ``data[starts[j]:ends[j]]``.
    """

    def __init__(self, texts: pa.Array, pattern: str):
        is_word_byte = bytes(bool(re.match(pattern, chr(byte))) for byte in range(256))
        self._separators = bytes(byte for byte in range(256) if not is_word_byte[byte])
        self.data, self.byte_bounds = flatten_binary_array(texts)
        word_mask = np.frombuffer(self.data.translate(is_word_byte), bool)
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        self.ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        word_bytes = np.frombuffer(
            self.data.translate(None, self._separators).lower(), np.uint8
        )
        encoded = to_binary_array(
            word_bytes, sizes_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        vocabulary, indices = self.encoded()
        distinct_words = vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
            indices
        ]


def gram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word ``k``-gram and each text's offsets into those hashes."""
    counts = np.maximum(np.diff(offsets) - k + 1, 0)
    num_windows = max(len(hashes) - k + 1, 0)
    window_hashes = fold_hashes(
        hashes[shift : shift + num_windows] for shift in range(k)
    )
    return window_hashes[concat_ranges(offsets[:-1], counts)], sizes_to_offsets(counts)
