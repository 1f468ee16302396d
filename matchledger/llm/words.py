"""Split chunks of text into dictionary-encoded words for vectorised processing with NumPy."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Byte translation tables that map word delimiters to spaces. The first splits on ASCII whitespace.
# The second splits on all non-alphanumeric ASCII characters and lowercases A-Z.
WHITESPACE_TRANSLATION = bytes.maketrans(b"\t\n\v\f\r", b"     ")
PUNCTUATION_TRANSLATION = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()


class TokenizedTexts(NamedTuple):
    """Concatenated texts as ``vocabulary`` indices. Text ``t`` is ``ids[bounds[t]:bounds[t + 1]]``.

    ``starts`` holds the byte offset of each word, counting one separator byte after each text.
    """

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    @property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.lengths) - np.arange(len(self.ids))


def as_bytes(strings: pa.Array) -> list[bytes]:
    """Convert an Arrow array of non-null strings to a list of UTF-8 byte strings."""
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def text_starts(texts: Sequence[bytes]) -> np.ndarray:
    """Return each text's byte offset plus the end offset, counted as in ``TokenizedTexts``."""
    return np.cumsum([0, *(len(text) + 1 for text in texts)])


def split_words(texts: Sequence[bytes], translation_table: bytes) -> TokenizedTexts:
    """Split ``texts`` into dictionary-encoded words without creating a Python object per word."""
    joined = b" ".join([b"", *texts, b""]).translate(translation_table)
    edges = np.flatnonzero(np.diff(np.frombuffer(joined, np.uint8) == ord(" ")))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined.translate(None, b" "))]
    words = pa.Array.from_buffers(pa.binary(), len(starts), buffers).dictionary_encode()
    bounds = np.searchsorted(starts, text_starts(texts))
    return TokenizedTexts(
        words.indices.to_numpy().astype(np.int64), bounds, words.dictionary, starts
    )


def merge_windows(starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows at sorted ``starts`` into [start, end) intervals."""
    gaps = np.flatnonzero(np.diff(starts) > width)
    return (
        np.append(starts[:1], starts[gaps + 1]),
        np.append(starts[gaps], starts[-1:]) + width,
    )
