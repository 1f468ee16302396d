"""Vectorised pre-tokenization of a chunk of texts for a byte-level tokenizer.

The split pattern (``bpe.SPLIT_PATTERN``) starts a pre-token at each boundary between letters,
numbers, whitespace and other characters. The last whitespace character before non-whitespace is its
own pre-token, unless it is a plain space, which attaches to the next one. An apostrophe is grouped
with an English contraction suffix. Applying these rules as array operations is several times faster
than regex matching. Character classes are derived by probing the tokenizer, so they follow its
Unicode version.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from matchledger.llm.words import TokenizedTexts, as_bytes, text_starts

_UNKNOWN, _BARRIER, _SPACE, _LETTER, _NUMBER, _OTHER = range(6)
_CONTRACTION_SUFFIXES = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# This byte never occurs in UTF-8, so it is a safe start-of-text marker.
_HEADER = 0xFF


class PreTokenizer:
    """Byte-level pre-tokenizer that never splits ``added_tokens``."""

    def __init__(self, added_tokens: Iterable[str]):
        self._cut = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        self._ascii_kinds = bytes([*map(self._kind, range(128)), *[_BARRIER] * 128])
        longest_first = map(
            re.escape, sorted(map(str.encode, added_tokens), key=len, reverse=True)
        )
        self._added = re.compile(b"|".join(longest_first) or b"(?!)")

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Split ``texts`` into pre-tokens. Each text starts with a null pre-token with id 0."""
        encoded = as_bytes(texts)
        joined = bytes([_HEADER]).join([b"", *encoded, b"", b""])
        offsets = np.flatnonzero(self._starts(joined)[:-1]).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined)]
        pretokens = pa.Array.from_buffers(
            pa.binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        vocabulary = pa.concat_arrays(
            [pa.nulls(1, pa.binary()), pretokens.dictionary[1:]]
        )
        bounds = np.searchsorted(offsets, text_starts(encoded))
        return TokenizedTexts(
            pretokens.indices.to_numpy(),
            bounds,
            vocabulary.cast(pa.string()),
            offsets[:-1],
        )

    def _starts(self, joined: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that start a pre-token."""
        data = np.frombuffer(joined, np.uint8)
        char_classes = self._kinds_of_bytes(joined)
        is_start = data == _HEADER
        for token in self._added.finditer(joined):
            is_start[token.start()], char_classes[token.start() : token.end()] = (
                True,
                _BARRIER,
            )
        is_start[1:] |= char_classes[1:] != char_classes[:-1]

        last_whitespace = np.flatnonzero(
            (char_classes[:-1] == _SPACE) & (char_classes[1:] > _SPACE)
        )
        is_start[last_whitespace + 1] = data[last_whitespace] != ord(" ")
        while (is_continuation := data[last_whitespace] >> 6 == 0b10).any():
            last_whitespace -= is_continuation
        is_start[last_whitespace] = True

        apostrophes = np.flatnonzero(
            is_start & (data == ord("'")) & (char_classes == _OTHER)
        )
        for suffix in _CONTRACTION_SUFFIXES:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (data[matches + offset] == letter)
                    & (char_classes[matches + offset] == _LETTER)
                ]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return is_start

    def _kinds_of_bytes(self, joined: bytes) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        data = np.frombuffer(joined, np.uint8)
        non_ascii = np.flatnonzero((data >= 0x80) & (data != _HEADER))
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for code_point in np.unique(code_points[self._kinds[code_points] == _UNKNOWN]):
            self._kinds[code_point] = self._kind(code_point)
        char_classes = np.frombuffer(
            bytearray(joined).translate(self._ascii_kinds), np.uint8
        )
        char_classes[non_ascii] = np.repeat(
            self._kinds[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return char_classes

    def _kind(self, code_point: int) -> int:
        probes = {"a": _LETTER, "1": _NUMBER, "!": _OTHER}
        matches = (
            char_class
            for text, char_class in probes.items()
            if len(self._cut(text + chr(code_point))) == 1
        )
        return next(matches, _SPACE)
