"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, re-encoded in
isolation, yields the same two tokens. Each byte prefix therefore has exactly one valid last token,
which depends only on the entries for shorter prefixes. The last-token table can be truncated,
extended or patched, and the encoding of any prefix is recovered by backtracking through it.
"""

import base64
from array import array
from collections.abc import Callable, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tillflow.llm.runtime import make_arrow_udf, with_struct_fields
from tillflow.llm.words import split_at_token_boundaries, gathered, counts_to_offsets

# Pre-tokenizer pattern. Contractions, letters, digits, symbols and whitespace encode separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_pretokenize = regex.compile(SPLIT_PATTERN).findall

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_START_SENTINEL = -1
_NO_MERGE_RANK = 2**31


class _BoundedCache(dict):
    """A memoization cache that is cleared entirely when it reaches its maximum size."""

    def __init__(self, function: Callable, max_size: int = 2**19):
        self._function, self._limit = function, max_size

    def __missing__(self, key):
        if len(self) >= self._limit:
            self.clear()
        value = self[key] = self._function(key)
        return value


class Tokenizer:
    """A byte-level BPE tokenizer in which a token's rank is both its merge order and its id."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._token_array = pa.array(self.tokens, pa.binary())
        # States of the token-matching automaton: one per distinct token prefix.
        self.tails = sorted(
            {token[:end] for token in ranks for end in range(len(token) + 1)}
        )
        self._states = {prefix: state for state, prefix in enumerate(self.tails)}
        self.steps = _BoundedCache(self._step, 2**17)
        self.valid_pairs = _BoundedCache(self._is_valid_pair)
        self._histories = _BoundedCache(self._history)

    @classmethod
    def from_file(cls, path: str) -> "Tokenizer":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def __reduce__(self):
        return Tokenizer, (self.ranks,)

    def _step(self, key: int) -> tuple[int, tuple[tuple[int, int], ...]]:
        """Map ``state << 8 | byte`` to the next state and each (token, length) ending there."""
        tail = self.tails[key >> 8] + bytes([key & 255])
        while tail not in self._states:
            tail = tail[1:]
        suffixes = (tail[start:] for start in range(len(tail)))
        matches = [
            (self.ranks[suffix], len(suffix))
            for suffix in suffixes
            if suffix in self.ranks
        ]
        return self._states[tail], tuple(
            pair for pair in matches if self._histories[pair[0]]
        )

    def _history(self, token: int) -> list[tuple[int, bytes, bytes]]:
        """Return a token's merge history: the rank, first part and last part before each merge.

        Empty if the token is unreachable by merging, in which case it never ends a prefix.
        """
        parts = [bytes([byte]) for byte in self.tokens[token]]
        history = []
        while len(parts) > 1:
            pairs = map(bytes.__add__, parts, parts[1:])
            rank, idx = min(
                (self.ranks.get(pair, _NO_MERGE_RANK), idx)
                for idx, pair in enumerate(pairs)
            )
            if rank == _NO_MERGE_RANK:
                return []
            history.append((rank, parts[0], parts[-1]))
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return [*history, (_NO_MERGE_RANK, parts[0], parts[0])]

    def _is_valid_pair(self, key: int) -> bool:
        """Check that both tokens in ``left << 32 | right`` form before any cross-boundary merge."""
        if key >> 32 == _START_SENTINEL:
            return True
        left_merges = iter(self._histories[key >> 32])
        right_merges = iter(self._histories[key & 0xFFFFFFFF])
        (left_rank, _, left_suffix), (right_rank, right_prefix, _) = next(
            left_merges
        ), next(right_merges)
        while True:
            boundary_rank = self.ranks.get(left_suffix + right_prefix, _NO_MERGE_RANK)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank > right_rank:
                right_rank, right_prefix, _ = next(right_merges)
            elif left_rank < _NO_MERGE_RANK:
                left_rank, _, left_suffix = next(left_merges)
            else:
                return True

    def encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode pieces, processing them in sorted order to reuse work on common prefixes."""
        sort_order = pc.sort_indices(pieces)
        table = PrefixTable(self)
        previous = b""
        ids = array("i")
        offsets = array("i", [0])
        for piece in pieces.take(sort_order).to_numpy(zero_copy_only=False):
            if piece in self.ranks:
                ids.append(self.ranks[piece])
            else:
                prefix_len = 0
                for previous_byte, byte in zip(previous, piece):
                    if previous_byte != byte:
                        break
                    prefix_len += 1
                table.truncate(prefix_len)
                table.append(piece[prefix_len:])
                ids.extend(table.ids())
                previous = piece
            offsets.append(len(ids))
        encoded = pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))
        return encoded.take(pc.sort_indices(sort_order))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids. Duplicates in the batch are split and encoded only once."""
        phrases, text_offsets = split_at_token_boundaries(texts)
        phrases = phrases.dictionary_encode()
        raw_pieces, phrase_offsets = [], array("i", [0])
        for phrase in phrases.dictionary.to_numpy(zero_copy_only=False):
            raw_pieces += _pretokenize(phrase)
            phrase_offsets.append(len(raw_pieces))
        pieces = pa.array(raw_pieces, pa.binary()).dictionary_encode()
        del raw_pieces
        ids_per_piece = self.encode_pieces(pieces.dictionary)
        ids_per_phrase = gathered(
            ids_per_piece, pieces.indices, np.asarray(phrase_offsets)
        )
        return gathered(ids_per_phrase, phrases.indices, text_offsets)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes. Null lists, null ids and unknown ids yield no bytes."""
        flat_ids = ids.flatten().fill_null(_START_SENTINEL).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self.tokens))
        tokens = self._token_array.take(pa.array(flat_ids, mask=is_unknown))
        _, byte_offsets, data = tokens.buffers()
        row_offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        byte_offsets = np.frombuffer(byte_offsets, np.int32, len(tokens) + 1)[
            row_offsets
        ]
        return pa.Array.from_buffers(
            pa.binary(), len(ids), [None, pa.py_buffer(byte_offsets), data]
        )

    def reencode(self, text: str, old_ids: Sequence[int]) -> list[int]:
        """Encode ``text`` incrementally, reusing ``old_ids`` outside the changed pieces."""
        token_lengths = [len(self.tokens[token]) for token in old_ids]
        old_pieces = _pretokenize(
            b"".join(self.tokens[token] for token in old_ids).decode()
        )
        new_pieces = _pretokenize(text)
        prefix_len = len(commonprefix([old_pieces, new_pieces]))
        suffix_len = len(
            commonprefix([old_pieces[prefix_len:][::-1], new_pieces[prefix_len:][::-1]])
        )
        byte_range = [
            len("".join(old_pieces[:end]).encode())
            for end in (prefix_len, len(old_pieces) - suffix_len)
        ]
        start, stop = np.searchsorted(counts_to_offsets(token_lengths), byte_range)
        changed_ids = self.encode_pieces(
            pa.array(new_pieces[prefix_len : len(new_pieces) - suffix_len], pa.binary())
        )
        return [*old_ids[:start], *changed_ids.flatten().to_pylist(), *old_ids[stop:]]


class PrefixTable:
    """Dynamic programming table holding the last token of every prefix of one piece."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._last, self._states = [_START_SENTINEL], [0]

    def append(self, data: bytes) -> None:
        transitions = self._tokenizer.steps
        valid_pairs = self._tokenizer.valid_pairs
        last_tokens, states = self._last, self._states
        for byte in data:
            state, candidates = transitions[states[-1] << 8 | byte]
            for token, length in candidates:
                # Exactly one candidate is valid, so the single-byte fallback needs no check.
                if length == 1 or valid_pairs[last_tokens[-length] << 32 | token]:
                    break
            last_tokens.append(token)
            states.append(state)

    def truncate(self, length: int) -> None:
        del self._last[length + 1 :], self._states[length + 1 :]

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Replace a byte range with ``data`` and return the number of entries computed.

        Entries after the edit are recomputed only until they match the old ones at every
        position where a later token could start.
        """
        old_last_tokens = self._last[stop:]
        old_states = self._states[stop:]
        self.truncate(start)
        self.append(data)
        pos = consecutive_matches = 0
        for pos in range(1, len(old_last_tokens)):
            tail = self._tokenizer.tails[old_states[pos]]
            self.append(tail[-1:])
            consecutive_matches = (
                consecutive_matches + 1 if self._last[-1] == old_last_tokens[pos] else 0
            )
            if self._states[-1] == old_states[pos] and consecutive_matches > len(tail):
                break
        self._last += old_last_tokens[pos + 1 :]
        self._states += old_states[pos + 1 :]
        return len(data) + pos

    def ids(self) -> list[int]:
        tokens = self._tokenizer.tokens
        last_tokens = self._last
        token_ids, end = [], len(last_tokens) - 1
        while end:
            token_ids.append(last_tokens[end])
            end -= len(tokens[last_tokens[end]])
        token_ids.reverse()
        return token_ids


def _make_tokenizer_udf(df: DataFrame, tokenizer: Tokenizer, method, result_type: str):
    """Build an Arrow UDF with a broadcast tokenizer, whose size depends only on the vocabulary."""
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)
    return make_arrow_udf(
        df.sparkSession,
        lambda *columns: method(broadcast_tokenizer.value, *columns),
        result_type,
        None,
    )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids``, the encoding of the full ``text``, without a shuffle.

    Null and empty texts yield no tokens, and special token strings are treated as plain text. Every
    row is encoded, including duplicates. Other columns pass through unless they collide with an
    output column, and empty input yields empty output.
    """
    encode_udf = _make_tokenizer_udf(docs, tokenizer, Tokenizer.encode, "array<int>")
    return docs.withColumn("token_ids", encode_udf("text"))


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``decoded``, the bytes of ``token_ids``. Null and unknown ids yield no bytes."""
    decode_udf = _make_tokenizer_udf(df, tokenizer, Tokenizer.decode, "binary")
    return df.withColumn("decoded", decode_udf("token_ids"))


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single Python UDF call."""

    def encode_and_decode(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, tokenizer.decode(ids)], ["token_ids", "decoded"]
        )

    round_trip_udf = _make_tokenizer_udf(
        docs, tokenizer, encode_and_decode, "token_ids array<int>, decoded binary"
    )
    return with_struct_fields(docs, round_trip_udf("text"), "token_ids", "decoded")


def reencode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Incrementally update ``token_ids`` produced by :func:`encode` to match an edited ``text``."""

    def reencode_batch(
        tokenizer: Tokenizer, texts: pa.Array, ids: pa.Array
    ) -> pa.Array:
        rows = zip(texts, ids)
        new_ids = [
            tokenizer.reencode(text.as_py() or "", old_ids.as_py() or [])
            for text, old_ids in rows
        ]
        return pa.array(new_ids, _TOKEN_IDS_TYPE)

    reencode_udf = _make_tokenizer_udf(docs, tokenizer, reencode_batch, "array<int>")
    return docs.withColumn("token_ids", reencode_udf("text", "token_ids"))
