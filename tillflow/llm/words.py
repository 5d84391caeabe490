"""Vectorized tokenization and 64-bit hashing of words and word shingles for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# General punctuation, CJK punctuation and the full-width forms of ASCII punctuation.
_WIDE_PUNCTUATION = np.r_[0x2000:0x2040, 0x3000:0x3040, 0xFF01:0xFF10, 0xFF1A:0xFF21]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_group(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element within its group."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


class WordSpans(NamedTuple):
    """Byte spans of the words in ``data``. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def code_points(self, text_index: int, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets from the start of their text."""
        start, end = self.text_starts[text_index : text_index + 2]
        return counts_to_offsets((self.data[start:end] & 0xC0) != 0x80)[
            byte_offsets - start
        ]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte chunks. ``data`` must end with eight bytes of padding."""
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        (windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) + _GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        offsets = counts_to_offsets((lengths[long_spans] - 1) // 8)
        span_indices = long_spans[group_indices(offsets)]
        chunk_indices = positions_in_group(offsets) + 1
        chunks = windows[starts[span_indices] + 8 * chunk_indices]
        chunks &= _LOW_BYTE_MASKS[
            np.minimum(lengths[span_indices] - 8 * chunk_indices, 8)
        ]
        hashes[long_spans] += np.add.reduceat(
            mix64(mix64(chunks) + chunk_indices.astype(np.uint64)), offsets[:-1]
        )
    return hashes + lengths.astype(np.uint64) * _GOLDEN_GAMMA


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """Lowercase ASCII letters and split on ASCII whitespace. Nulls are treated as empty."""
    data, text_starts = _concat_texts(pc.ascii_lower(texts))
    return _runs(data, text_starts, (data != 0x20) & (data - np.uint8(0x09) > 4))


def split_on_delimiters(texts: pa.Array, delimiters: bytes) -> WordSpans:
    """Lowercase ASCII letters and split on spaces and the given ASCII ``delimiters``."""
    data, text_starts = _concat_texts(pc.ascii_lower(texts))
    return _runs(data, text_starts, ~byte_mask(data, b" " + delimiters))


def byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))[data]


def split_alphanumeric(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase runs of letters and digits. Nulls are treated as empty.

    All non-ASCII characters count as letters, except Latin-1 symbols and general or CJK
    punctuation. Chinese and Japanese are written without spaces, so each character is a word.
    """
    data, text_starts = _concat_texts(pc.utf8_lower(texts))
    is_word_byte = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data > 0x7F)
    )
    symbols = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero(data - np.uint8(0xE2) < 14)
    byte1, byte2, byte3 = (
        data[three_byte_starts + i].astype(np.int32) for i in range(3)
    )
    code_points = (byte1 & 0x0F) << 12 | (byte2 & 0x3F) << 6 | byte3 & 0x3F
    cjk_starts = three_byte_starts[(code_points >= 0x3040) & (code_points <= 0x9FFF)]
    separators = np.concatenate(
        [cjk_starts, three_byte_starts[np.isin(code_points, _WIDE_PUNCTUATION)]]
    )
    is_word_byte[
        np.concatenate(
            [symbols, symbols + 1, separators, separators + 1, separators + 2]
        )
    ] = False
    words = _runs(data, text_starts, is_word_byte)
    if not len(cjk_starts):
        return words
    starts = np.union1d(words.starts, cjk_starts)
    ends = np.union1d(words.ends, cjk_starts + 3)
    return WordSpans(
        data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
    )


def _concat_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts, each followed by a space, and return the bytes and start offsets."""
    padded_texts = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    _, offsets, data_buffer = padded_texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(padded_texts) + 1).astype(np.int64)
    data = np.full(offsets[-1] + 8, 0x20, np.uint8)
    data[: offsets[-1]] = np.frombuffer(data_buffer or b"", np.uint8, offsets[-1])
    return data, offsets


def _runs(
    data: np.ndarray, text_starts: np.ndarray, is_word_byte: np.ndarray
) -> WordSpans:
    edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = edges[0::2].copy()
    ends = edges[1::2].copy()
    return WordSpans(
        data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
    )


def split_at_token_boundaries(
    texts: pa.Array, delimiters: bytes = b""
) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts before each space that follows a visible one- or two-byte character.

    A byte-level tokenizer never matches or looks across such a boundary, so identical phrases
    tokenize identically. The same holds before any of the ``delimiters`` that follows a letter from
    a to z. Returns the phrases and the offset of each text's first phrase.
    """
    texts = pa.concat_arrays([texts.cast(pa.string()).fill_null("")])
    _, offsets, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
    data = np.frombuffer(data_buffer, np.uint8, offsets[-1])
    spaces = np.flatnonzero(data[2:] == 0x20) + 2
    prev_byte = data[spaces - 1]
    lead_byte = data[spaces - 2]
    follows_visible = (prev_byte > 0x20) & (prev_byte < 0x7F) | (lead_byte > 0xC2) & (
        lead_byte < 0xE0
    )
    before_delimiters = (
        np.flatnonzero(data[1:] == delimiter) for delimiter in delimiters
    )
    delimiter_splits = [
        pos[data[pos] - np.uint8(ord("a")) < 26] + 1 for pos in before_delimiters
    ]
    splits = np.concatenate(
        [spaces[follows_visible], *delimiter_splits, offsets]
    ).astype(np.int32)
    splits.sort(kind="stable")
    phrases = pa.Array.from_buffers(
        pa.string(), len(splits) - 1, [None, pa.py_buffer(splits), data_buffer]
    )
    return phrases, np.searchsorted(splits, offsets)


def gathered(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Gather the lists at ``indices`` and concatenate them within each group of ``offsets``."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(selected.offsets.take(offsets), selected.values)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values at each position, zero-padding past the end."""
    combined = hashes.copy()
    for shift in range(1, width):
        combined *= _GOLDEN_GAMMA
        combined[:-shift] += hashes[shift:]
    return mix64(combined)


def shingles(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and each text's offsets into them.

    A text with fewer words has a single shingle of all its words. A text with no words has none.
    """
    words = split_on_whitespace(texts)
    word_counts = np.diff(words.offsets)
    # Zero-pad between texts so that a short text's window does not extend into the next text.
    padded = np.zeros(words.offsets[-1] + width * len(word_counts), np.uint64)
    padded[np.arange(words.offsets[-1]) + width * group_indices(words.offsets)] = (
        words.hashes()
    )
    offsets = counts_to_offsets(np.maximum(word_counts - width + 1, word_counts > 0))
    shift = words.offsets[:-1] + width * np.arange(len(word_counts)) - offsets[:-1]
    positions = np.arange(offsets[-1]) + np.repeat(shift, np.diff(offsets))
    return window_hashes(padded, width)[positions], offsets


def shingle_sets(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`shingles`, but with each text's hashes deduplicated and sorted ascending."""
    hashes, offsets = shingles(texts, width)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)


def exact_shingles(text: bytes, width: int = SHINGLE_WORDS) -> set[tuple[bytes, ...]]:
    """Return the unhashed shingles, for comparisons that cannot tolerate hash collisions."""
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))
