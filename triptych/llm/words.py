"""The words of a batch of texts as arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20
# An odd multiplier that spreads hashes: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class EncodedWords:
    """The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.

    Work that depends on the word alone is done once per entry of the vocabulary.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """The runs of characters between ASCII white space."""
        return cls.of_lists(split_words(texts))

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> EncodedWords:
        """From one list of words per text."""
        encoded = lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(lists.value_lengths()),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """For every word, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Two rows with the halves of each vocabulary entry's 128-bit hash."""
        entries = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return (
            np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, entries)), "<u8")
            .reshape(-1, 2)
            .T
        )


def split_words(texts: pa.Array) -> pa.ListArray:
    """One list of words per text; a null text has none."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    if is_word.all():
        return parts
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_word)[parts.offsets], parts.values.filter(is_word)
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    columns: Sequence[str] = ("text",),
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``chunk_bytes`` in ``columns``, which bounds a task's arrays."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy().astype(np.int64)
            for name in columns
        )
        chunk_of = lengths_to_offsets(sizes)[:-1] // chunk_bytes
        for start, stop in pairwise([*find_run_starts(chunk_of), batch.num_rows]):
            yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: np.ndarray | pa.Array | list[int]) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(np.asarray(lengths), dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a value differs from the one before it."""
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_new)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after the other, and the offsets of the texts. Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column with the raw bytes of ``values`` between each offset and the next."""
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
