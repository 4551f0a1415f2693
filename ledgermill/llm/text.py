"""Executor-side text utilities: size-bounded blocks, word tokenization and word shingling."""

import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.llm import arrays
from ledgermill.relational import ensure_min_parallelism
from ledgermill.tasks import make_arrow_udf

BLOCK_BYTES = 1 << 19
SHINGLE_WORDS = 5
SPACE = ord(" ")

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII ``separators`` to spaces."""
    old = string.ascii_uppercase + separators
    new = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(old.encode(), new.encode())


WHITESPACE_TABLE = build_translation_table(string.whitespace)
PUNCTUATION_TABLE = build_translation_table(string.whitespace + string.punctuation)


def sanitize_text(text: Column | str = "text") -> Column:
    """Return the text as non-null, valid UTF-8, the form that all operators work on."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def prepare_for_arrow_udf(docs: DataFrame) -> DataFrame:
    """Ensure ``docs`` is partitioned to use all cores, and lower the session's Arrow batch size.

    Spark's default is 64 MB, and both the JVM and each worker hold several times that off-heap.
    A batch size already configured on the session is left unchanged.
    """
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return ensure_min_parallelism(docs)


def iter_block_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices whose sizes sum to at most ``limit``. An oversized row gets its own slice."""
    offsets, start = arrays.sizes_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def blocks(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column to bound a task's working memory."""
    for batch in batches:
        for row_slice in iter_block_slices(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[row_slice]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to blocks of whole texts as an Arrow UDF, returning a ``return_type`` column."""

    def apply_to_blocks(texts: pa.Array) -> Iterator[pa.Array]:
        for row_slice in iter_block_slices(
            pc.binary_length(texts).to_numpy(), BLOCK_BYTES
        ):
            yield func(texts[row_slice])

    return make_arrow_udf(apply_to_blocks, return_type)(sanitize_text(text))


class TokenizedBlock:
    """A block of texts tokenized into words, which are stored as byte offsets and lengths.

    ``raw`` holds the texts, each followed by a space, and ``data`` the same bytes after translation.
    ``text_bounds`` holds each text's byte offsets, and ``bounds`` each text's word offsets.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes = WHITESPACE_TABLE):
        delimited = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        self.raw, self.text_bounds = arrays.flatten_bytes(delimited)
        self.data = np.frombuffer(
            self.raw.tobytes().translate(translation_table), np.uint8
        )
        self.in_word = self.data != SPACE
        edges = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = edges[::2]
        self.lengths = edges[1::2] - edges[::2]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    def sequences(self) -> list[np.ndarray]:
        """Return each text's normalized bytes, with every word followed by a single space."""
        normalized = self.data[self.in_word | np.roll(self.in_word, 1)]
        return np.split(
            normalized, arrays.sizes_to_bounds(self.lengths + 1)[self.bounds[1:-1]]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        chunk_counts = (self.lengths + 7) >> 3
        offsets = arrays.concat_ranges(self.starts, chunk_counts, 8)
        remaining = (
            np.repeat(self.starts + self.lengths, chunk_counts) - offsets
        ).astype(np.uint64)
        chunks = arrays.sliding_uint64(self.data)[offsets] << (
            64 - 8 * np.minimum(remaining, 8)
        )
        chunk_hashes = arrays.mix64(chunks + remaining * 0x9E3779B97F4A7C15)
        return np.diff(
            np.cumsum(chunk_hashes)[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0)
        )

    def shingle_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes, in order and including duplicates, and their per-text offsets.

        Shingles are defined as in ``build_shingle_set``.
        """
        word_counts = np.diff(self.bounds)
        padding = width - 1
        starts = self.bounds[:-1] + padding * np.arange(len(word_counts))
        padded = np.zeros(self.bounds[-1] + padding * len(word_counts), np.uint64)
        padded[arrays.concat_ranges(starts, word_counts)] = self.hashes()
        rolling = padded
        for shift in range(1, width):
            rolling = (
                rolling[:-1] ^ (rolling[:-1] >> 29)
            ) * 0x9E3779B97F4A7C15 + padded[shift:]
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - padding, 1), 0
        )
        return arrays.mix64(
            rolling[arrays.concat_ranges(starts, shingle_counts)]
        ), arrays.sizes_to_bounds(shingle_counts)


def build_shingle_set(
    text: str, width: int, translation_table: bytes = WHITESPACE_TABLE
) -> set[bytes]:
    """Return the distinct ``width``-word shingles. A shorter text has one, or none if it has no words."""
    words = [
        word for word in text.encode().translate(translation_table).split(b" ") if word
    ]
    return set(
        map(b" ".join, zip(*(words[shift:] for shift in range(min(width, len(words))))))
    )
