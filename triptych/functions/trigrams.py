"""Vectorized extraction of letter trigrams from batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_URL_PATTERN = r"https?://\S+"
_CODE_POINT_BITS = 21
_CHUNK_BYTES = 1 << 16
_BASIC_PLANE_LETTERS = np.char.isalpha(np.arange(1 << 16, dtype="<u4").view("<U1"))


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, sized so that their trigrams fit in the CPU cache."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    chunk_starts = np.flatnonzero(np.diff(end_offsets // _CHUNK_BYTES, prepend=-1))
    for start, stop in zip(chunk_starts, [*chunk_starts[1:], len(texts)]):
        yield texts[start:stop]


def extract_letter_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array with one trigram per letter outside URLs, in input order, and the trigram count per text.

    A trigram is a lowercased letter and its two neighbours, packed into one integer. Non-letter neighbours are
    treated as spaces.
    """
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts.fill_null("")), _URL_PATTERN, " "
    )
    joined = " " + " ".join(cleaned.to_pylist()) + "  "
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    is_letter = _is_letter(code_points)
    code_points = np.where(is_letter, code_points, ord(" ")).astype(np.int64)
    trigrams = code_points[:-2] << _CODE_POINT_BITS
    trigrams |= code_points[1:-1]
    trigrams <<= _CODE_POINT_BITS
    trigrams |= code_points[2:]
    letter_positions = np.flatnonzero(is_letter[1:-1])
    end_offsets = np.cumsum(pc.utf8_length(cleaned).to_numpy() + 1)
    return trigrams[letter_positions], np.diff(
        np.searchsorted(letter_positions, end_offsets), prepend=0
    )


def _is_letter(code_points: np.ndarray) -> np.ndarray:
    is_letter = _BASIC_PLANE_LETTERS.take(code_points, mode="clip")
    non_bmp_positions = np.flatnonzero(code_points >= len(_BASIC_PLANE_LETTERS))
    is_letter[non_bmp_positions] = np.char.isalpha(
        code_points[non_bmp_positions].view("<U1")
    )
    return is_letter
