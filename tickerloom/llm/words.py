"""Vectorised word tokenisation and hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    expand_groups,
    from_binary_array,
    mix64,
    sizes_to_group_ids,
)

SPACE, PUNCTUATION, SYMBOL, DIGIT, MARK, LETTER, CAPITAL = range(7)

_SENTENCE_PUNCTUATION = ".,;:!?'\"()-"
_NOT_SPACE = bytes(not bytes([code]).isspace() for code in range(256))
_ALPHANUMERIC = bytes(code > 127 or bytes([code]).isalnum() for code in range(256))
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class TextBuffer(NamedTuple):
    """Newline-terminated texts in a single buffer. Nulls are treated as empty strings."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        filled = column.cast(pa.binary()).fill_null(b"")
        data, offsets = from_binary_array(
            pc.binary_join_element_wise(filled, b"", b"\n")
        )
        return cls(data.tobytes(), offsets)

    @classmethod
    def lower_case(cls, column: pa.Array) -> TextBuffer:
        return cls.of(pc.utf8_lower(column))

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def ascii_lower(self) -> TextBuffer:
        return self._replace(data=self.data.lower())

    def runs(self, mask: np.ndarray) -> WordSpans:
        """Return the maximal byte spans where ``mask`` is true. It must be false at line feeds."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return WordSpans(self, starts, ends, np.searchsorted(starts, self.bounds))

    def spaced_words(self) -> WordSpans:
        """Tokenise on ASCII whitespace."""
        return self.runs(np.frombuffer(self.data.translate(_NOT_SPACE), bool))

    def plain_words(self) -> WordSpans:
        """Tokenise into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z."""
        return self.ascii_lower().runs(
            np.frombuffer(self.data.translate(_ALPHANUMERIC), bool)
        )

    def letter_words(self) -> WordSpans:
        """Tokenise into runs of letters and combining marks in any script."""
        return self.runs(self.kinds() >= MARK)

    def character_starts(self) -> np.ndarray:
        """Return a mask of the bytes that start a UTF-8 character."""
        return (self.codes & 0xC0) != 0x80

    def kinds(self) -> np.ndarray:
        """Return the character class of each byte, from ``SPACE`` to ``CAPITAL``."""
        ascii_table = bytes(
            _classify_character(chr(code)) for code in range(128)
        ) + bytes(128)
        char_classes = np.frombuffer(self.data.translate(ascii_table), np.uint8).copy()
        non_ascii_indices = np.flatnonzero(self.codes > 127)
        non_ascii_bytes = self.codes[non_ascii_indices]
        code_points = np.frombuffer(
            non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        distinct, inverse = np.unique(code_points, return_inverse=True)
        distinct_classes = np.array(
            [_classify_character(chr(code_point)) for code_point in distinct.tolist()],
            np.uint8,
        )
        char_classes[non_ascii_indices] = distinct_classes[inverse][
            np.cumsum(non_ascii_bytes >= 0xC0) - 1
        ]
        return char_classes


class WordSpans(NamedTuple):
    """Word byte ranges in ``texts``. Text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    texts: TextBuffer
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return sizes_to_group_ids(self.counts)

    def rows_at(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word in ``word_indices``."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def characters(
        self, start_word: np.ndarray, end_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert half-open word ranges to half-open character ranges relative to each text."""
        continuation_offsets = np.flatnonzero(~self.texts.character_starts())
        byte_offsets = np.stack(
            [
                self.texts.bounds[self.rows_at(start_word)],
                self.starts[start_word],
                self.ends[end_word - 1],
            ]
        )
        text_start, start, stop = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return start - text_start, stop - text_start

    def hashes(self) -> np.ndarray:
        return hash_byte_ranges(self.texts.data, self.starts, self.ends)


def hash_byte_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of all bytes in each range of ``data``, reading 8-byte chunks."""
    chunks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    sizes = ends - starts
    hashes = mix64(chunks[starts] & _LOW_BYTES[np.minimum(sizes, 8)])
    long_ranges = np.flatnonzero(sizes > 8)
    n_tail_chunks = (sizes[long_ranges] - 1) // 8
    range_idx, chunk_idx = expand_groups(n_tail_chunks)
    range_idx = long_ranges[range_idx]
    offsets = 8 * (chunk_idx + 1)
    tails = (
        chunks[starts[range_idx] + offsets]
        & _LOW_BYTES[np.minimum(sizes[range_idx] - offsets, 8)]
    )
    tails = mix64(mix64(tails) + offsets.view(np.uint64) * GOLDEN_GAMMA)
    hashes[long_ranges] += np.add.reduceat(tails, sizes_to_offsets(n_tail_chunks)[:-1])
    return hashes + sizes.astype(np.uint64) * GOLDEN_GAMMA


def hash_ngrams(
    hashes: np.ndarray, word_counts: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, text index and first word index of every word n-gram within each text.

    ``hashes`` holds the word hashes of all texts, and ``word_counts`` the number per text.
    """
    n_windows = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:n_windows].copy()
    for shift in range(1, ngram_size):
        combined *= GOLDEN_GAMMA
        combined += hashes[shift : shift + n_windows]
    row_ids = sizes_to_group_ids(word_counts)
    start_indices = np.flatnonzero(row_ids[:n_windows] == row_ids[ngram_size - 1 :])
    return mix64(combined[start_indices]), row_ids[start_indices], start_indices


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return SPACE
    if category in ("Lu", "Lt"):
        return CAPITAL
    if category[0] == "P" and (
        not character.isascii() or character in _SENTENCE_PUNCTUATION
    ):
        return PUNCTUATION
    return {"L": LETTER, "M": MARK, "N": DIGIT}.get(category[0], SYMBOL)
