"""Lossless counting quotient filters (Pandey, Bender, Johnson and Patro, 2017).

An n-gram's word ids are packed into one integer, which is permuted rather than hashed. The leading
bits select the shard, the next bits are the quotient, and the rest are stored as the remainder. The
quotient costs about three bits regardless of its width: one bitmap marks occupied quotients, and
another marks the end of each run of remainders. N-grams never collide and can always be decoded.
Because slots are sorted by key, filters can be merged like sorted lists.

Keys are arrays with one row per 64-bit limb. Filters are built in bulk and have no empty slots.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np

from tillflow.llm.words import mix64

# The multipliers are odd, so they are invertible modulo any power of two.
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class Permutation:
    """A bijection between ``size`` ids of ``id_bits`` each and uniformly distributed keys."""

    size: int
    id_bits: int

    @property
    def widths(self) -> list[int]:
        """The number of bits used in each limb of a key."""
        return [len(positions) * self.id_bits for positions in self._limbs()]

    def keys(self, ids: Sequence[np.ndarray]) -> np.ndarray:
        """Encode n-grams as keys, given one array of ids per n-gram position."""
        keys = np.zeros((len(self.widths), len(ids[0])), np.uint64)
        for limb, positions in zip(keys, self._limbs()):
            for offset, position in enumerate(positions):
                limb |= ids[position].astype(np.uint64) << offset * self.id_bits
        keys[0] = self._stirred(keys[0] ^ self._mark(keys), _HASH_MULTIPLIERS)
        return keys

    def ids(self, keys: np.ndarray) -> np.ndarray:
        """Decode keys into n-grams, one row of ids per key."""
        inverses = [
            pow(multiplier, -1, 2**64) for multiplier in reversed(_HASH_MULTIPLIERS)
        ]
        limbs = (self._stirred(keys[0], inverses) ^ self._mark(keys), *keys[1:])
        columns = [
            limb >> offset * self.id_bits & 2**self.id_bits - 1
            for limb, positions in zip(limbs, self._limbs())
            for offset in range(len(positions))
        ]
        return np.stack(columns, axis=1).astype(np.int64)

    def _limbs(self) -> list[tuple[int, ...]]:
        return list(batched(range(self.size), 64 // self.id_bits))

    def _mark(self, keys: np.ndarray) -> np.ndarray:
        """Hash the limbs after the first, so that they also affect the quotient."""
        hashes = np.zeros(keys.shape[1], np.uint64)
        for limb in keys[1:]:
            hashes = mix64(hashes + limb)
        return hashes >> 64 - self.widths[0]

    def _stirred(self, limb: np.ndarray, multipliers: Sequence[int]) -> np.ndarray:
        """Apply an invertible multiply-xorshift-multiply mix.

        The shift is at least half the width, which makes the xorshift its own inverse.
        """
        width, (first, second) = self.widths[0], multipliers
        limb = limb * first & 2**width - 1
        return (limb ^ limb >> (width + 1) // 2) * second & 2**width - 1


class Counts(NamedTuple):
    """Distinct keys in ascending order, with their occurrence counts."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "Counts":
        return cls._summed(keys, np.ones(keys.shape[1], np.int64), np.argsort(keys[0]))

    @classmethod
    def merged(cls, parts: Sequence["Counts"]) -> "Counts":
        """Merge partial counts. The stable sort detects presorted runs and only has to merge them."""
        keys, counts = (np.concatenate(column, axis=-1) for column in zip(*parts))
        return cls._summed(keys, counts, np.argsort(keys[0], kind="stable"))

    @classmethod
    def _summed(
        cls, keys: np.ndarray, counts: np.ndarray, first_limb_order: np.ndarray
    ) -> "Counts":
        keys = keys.take(first_limb_order, axis=1)
        counts = counts[first_limb_order]
        differs = keys[:, 1:] != keys[:, :-1]
        if (collisions := differs[1:].any(axis=0) & ~differs[0]).any():
            indices = np.flatnonzero(np.isin(keys[0], keys[0, 1:][collisions]))
            sorted_indices = indices[np.lexsort(keys[::-1, indices])]
            keys[:, indices], counts[indices] = (
                keys[:, sorted_indices],
                counts[sorted_indices],
            )
            differs = keys[:, 1:] != keys[:, :-1]
        starts = np.flatnonzero(np.concatenate([[True], differs.any(axis=0)]))[
            : len(counts)
        ]
        return cls(keys.take(starts, axis=1), np.add.reduceat(counts, starts))


class QuotientFilter(NamedTuple):
    """Counts for the keys whose leading ``shard_bits`` bits equal ``shard``.

    Most keys occur once and need no counter; the ``repeated`` bitmap marks the slots that have one.
    """

    shard: int
    shard_bits: int
    quotient_bits: int
    occupieds: bytes
    run_ends: bytes
    remainders: bytes
    repeated: bytes
    counters: bytes

    @classmethod
    def shards_of(
        cls, key_counts: Counts, widths: Sequence[int], shard_bits: int
    ) -> Iterator["QuotientFilter"]:
        """Yield one filter per non-empty shard."""
        shard_ids = key_counts.keys[0] >> widths[0] - shard_bits
        bounds = [*np.flatnonzero(_find_run_starts(shard_ids)).tolist(), len(shard_ids)]
        for start, stop in zip(bounds, bounds[1:]):
            keys = key_counts.keys[:, start:stop]
            counts = key_counts.counts[start:stop]
            quotient_bits = min(len(counts).bit_length(), widths[0] - shard_bits)
            remainder_bits = widths[0] - shard_bits - quotient_bits
            quotients = keys[0] >> remainder_bits & 2**quotient_bits - 1
            occupied = np.zeros(2**quotient_bits, bool)
            occupied[quotients] = True
            remainders = map(
                _pack_low_bytes,
                (keys[0] & 2**remainder_bits - 1, *keys[1:]),
                (remainder_bits, *widths[1:]),
            )
            yield cls(
                *(int(shard_ids[start]), shard_bits, quotient_bits),
                np.packbits(occupied).tobytes(),
                np.packbits(_find_run_starts(quotients[::-1])[::-1]).tobytes(),
                b"".join(remainders),
                np.packbits(counts > 1).tobytes(),
                _pack_counters(counts[counts > 1]),
            )

    def entries(self, widths: Sequence[int]) -> Counts:
        """Decode all keys and counts. The nth run of slots belongs to the nth occupied quotient."""
        run_lengths = np.diff(_find_set_bits(self.run_ends), prepend=-1)
        num_slots = int(run_lengths.sum())
        remainder_bits = widths[0] - self.shard_bits - self.quotient_bits
        buffer = np.frombuffer(self.remainders, np.uint8)
        limbs = np.zeros((len(widths), num_slots, 8), np.uint8)
        for limb, bits in zip(limbs, (remainder_bits, *widths[1:])):
            num_bytes = (bits + 7) // 8
            limb_bytes, buffer = np.split(buffer, [num_slots * num_bytes])
            limb[:, :num_bytes] = limb_bytes.reshape(num_slots, num_bytes)
        keys = limbs.view("<u8")[..., 0]
        high_bits = (
            _find_set_bits(self.occupieds).astype(np.uint64)
            | self.shard << self.quotient_bits
        )
        keys[0] |= (high_bits << remainder_bits).repeat(run_lengths)
        counts = np.ones(num_slots, np.int64)
        repeated_slots = _find_set_bits(self.repeated)
        counts[repeated_slots] = _unpack_counters(
            np.frombuffer(self.counters, np.uint8), len(repeated_slots)
        )
        return Counts(keys, counts)


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    return np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]


def _find_set_bits(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool))


def _pack_low_bytes(values: np.ndarray, bits: int) -> bytes:
    return (
        values.astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, : (bits + 7) // 8]
        .tobytes()
    )


def _pack_counters(counts: np.ndarray) -> bytes:
    """Encode counts as varints, grouped by byte position.

    The low seven bits and a continuation flag of every count come first, followed recursively by
    the remaining bits of the flagged counts.
    """
    if not len(counts):
        return b""
    has_more = counts > 127
    return (counts & 127 | has_more << 7).astype(np.uint8).tobytes() + _pack_counters(
        counts[has_more] >> 7
    )


def _unpack_counters(packed: np.ndarray, num_counters: int) -> np.ndarray:
    counts = (packed[:num_counters] & 127).astype(np.int64)
    has_more = packed[:num_counters] > 127
    if has_more.any():
        counts[has_more] |= _unpack_counters(packed[num_counters:], has_more.sum()) << 7
    return counts
