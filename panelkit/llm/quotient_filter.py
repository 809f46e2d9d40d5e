"""Lossless counting quotient filters for n-grams of word ids.

See Pandey, Bender, Johnson and Patro, "A general-purpose counting filter" (2017). An n-gram's ids
are bit-packed and then permuted. The resulting fingerprint is distributed as uniformly as a hash,
but is invertible. Its leading bits, the quotient, are implied by its position in a filter, and all
other bits are stored as the remainder.

Filters are built in bulk, so they have no empty slots. Their entries are sorted, so any number of
filters can be merged in one pass and range-partitioned at no extra cost.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from panelkit.functions.hashing import MULTIPLIERS, mix64


class FingerprintCodec(NamedTuple):
    """Converts n-grams of ``words`` ids to and from fingerprints.

    A fingerprint is a column of 64-bit limbs. The first limb, the head, depends on all the ids.
    """

    words: int
    id_bits: int

    @property
    def widths(self) -> list[int]:
        """The number of bits used by each limb."""
        per_limb = 64 // self.id_bits
        return [
            self.id_bits * min(per_limb, self.words - i)
            for i in range(0, self.words, per_limb)
        ]

    def fingerprints(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the fingerprints of the n-grams that begin at ``starts`` in ``ids``."""
        limbs = np.zeros((len(self.widths), len(starts)), np.uint64)
        for word, (limb, shift) in enumerate(self._places()):
            limbs[limb] |= ids[word:].take(starts).astype(np.uint64) << shift
        limbs[0] = self._permute(limbs[0] ^ self._trace(limbs[1:]), MULTIPLIERS)
        return limbs

    def ngrams(self, fingerprints: np.ndarray) -> np.ndarray:
        """Decode each fingerprint into a row of word ids."""
        inverses = [pow(multiplier, -1, 2**64) for multiplier in reversed(MULTIPLIERS)]
        head = self._permute(fingerprints[0], inverses) ^ self._trace(fingerprints[1:])
        limbs = [head, *fingerprints[1:]]
        mask = 2**self.id_bits - 1
        return np.column_stack(
            [limbs[limb] >> shift & mask for limb, shift in self._places()]
        )

    def _places(self) -> Iterator[tuple[int, int]]:
        per_limb = 64 // self.id_bits
        return (
            (word // per_limb, word % per_limb * self.id_bits)
            for word in range(self.words)
        )

    def _trace(self, limbs: np.ndarray) -> np.ndarray:
        """Hash the trailing limbs. They are stored unchanged, so decoding can XOR the hash out."""
        tail_hash = np.zeros(limbs.shape[1], np.uint64)
        for limb in limbs:
            tail_hash = mix64(tail_hash ^ limb)
        return tail_hash >> 64 - self.widths[0]

    def _permute(self, heads: np.ndarray, multipliers: Sequence[int]) -> np.ndarray:
        # A half-width xorshift is its own inverse, and odd multipliers have modular inverses.
        half = (self.widths[0] + 1) // 2
        mask = 2 ** self.widths[0] - 1
        for multiplier in multipliers:
            heads = (heads ^ heads >> half) * np.uint64(multiplier) & mask
        return heads ^ heads >> half


class Tally(NamedTuple):
    """Distinct fingerprints in ascending order, with their occurrence counts."""

    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> "Tally":
        """Count the occurrences of each fingerprint. The input need not be sorted."""
        order, starts = _sort_fingerprints(fingerprints, "quicksort")
        return cls(fingerprints[:, order[starts]], np.diff(starts, append=len(order)))

    @classmethod
    def merged(cls, tallies: Sequence["Tally"]) -> "Tally":
        """Merge tallies, summing counts. NumPy's stable sort finds and merges their sorted runs."""
        fingerprints, counts = map(np.hstack, zip(*tallies))
        order, starts = _sort_fingerprints(fingerprints, "stable")
        return cls(
            fingerprints[:, order[starts]], np.add.reduceat(counts[order], starts)
        )

    def filters(self, widths: Sequence[int], bits: int) -> Iterator["QuotientFilter"]:
        """Partition the fingerprints by their leading ``bits`` and yield one filter per prefix."""
        prefixes = (self.fingerprints[0] >> widths[0] - bits).astype(np.int64)
        bounds = np.flatnonzero(np.diff(prefixes, prepend=-1, append=-1))
        for start, stop in pairwise(bounds.tolist()):
            part = Tally(self.fingerprints[:, start:stop], self.counts[start:stop])
            yield QuotientFilter.of(
                part, int(prefixes[start]), [widths[0] - bits, *widths[1:]]
            )


class QuotientFilter(NamedTuple):
    """Stores the counts of the fingerprints that begin with ``prefix``.

    Entries with the same quotient form a run. The ``occupieds`` bitmap marks the quotients that
    have a run, and the ``run_ends`` bitmap marks the last entry of each run, so the n-th run
    belongs to the n-th occupied quotient. Most entries occur once and need no counter. The others
    are marked in ``repeated``, and their counts are stored as varints in ``counters``.
    """

    prefix: int
    size: int
    quotient_bits: int
    remainder_bits: tuple[int, ...]
    occupieds: bytes
    run_ends: bytes
    remainders: tuple[bytes, ...]
    repeated: bytes
    counters: bytes

    @classmethod
    def of(cls, tally: Tally, prefix: int, widths: Sequence[int]) -> "QuotientFilter":
        """Build a filter from a non-empty tally. The limb ``widths`` exclude the prefix bits."""
        (heads, *tail_limbs), counts = tally
        quotient_bits = min((len(counts) - 1).bit_length(), widths[0])
        bits = (widths[0] - quotient_bits, *widths[1:])
        quotients = (heads >> bits[0]).astype(np.int64) & 2**quotient_bits - 1
        occupieds = np.zeros(2**quotient_bits, bool)
        occupieds[quotients] = True
        return cls(
            prefix,
            len(counts),
            quotient_bits,
            bits,
            np.packbits(occupieds).tobytes(),
            np.packbits(np.append(quotients[1:] != quotients[:-1], True)).tobytes(),
            tuple(map(_pack_low_bytes, [heads & 2 ** bits[0] - 1, *tail_limbs], bits)),
            np.packbits(counts > 1).tobytes(),
            _to_varints(counts[counts > 1]),
        )

    def tally(self) -> Tally:
        """Decode the filter into full fingerprints and their counts."""
        occupied, ends, repeated = map(
            _find_set_bits, (self.occupieds, self.run_ends, self.repeated)
        )
        quotients = np.repeat(occupied, np.diff(ends, prepend=-1)).astype(np.uint64)
        limbs = np.zeros((len(self.remainders), self.size), "<u8")
        for limb, packed in zip(
            limbs.view(np.uint8).reshape(-1, self.size, 8), self.remainders
        ):
            width = len(packed) // self.size
            limb[:, :width] = np.frombuffer(packed, np.uint8).reshape(self.size, width)
        limbs[0] |= (
            quotients | self.prefix << self.quotient_bits
        ) << self.remainder_bits[0]
        counts = np.ones(self.size, np.int64)
        counts[repeated] = _from_varints(self.counters)
        return Tally(limbs, counts)


def _sort_fingerprints(
    fingerprints: np.ndarray, kind: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and the sorted position where each distinct fingerprint starts."""
    order = np.argsort(fingerprints[0], kind=kind)
    limbs = fingerprints.take(order, axis=1)
    differs = limbs[:, 1:] != limbs[:, :-1]
    # Head collisions are rare, so only colliding entries are sorted by their remaining limbs.
    if (collisions := ~differs[0] & differs.any(axis=0)).any():
        ties = np.flatnonzero(np.isin(limbs[0], limbs[0, 1:][collisions]))
        sorted_ties = ties[np.lexsort(limbs[::-1, ties])]
        order[ties], limbs[:, ties] = order[sorted_ties], limbs[:, sorted_ties]
        differs = limbs[:, 1:] != limbs[:, :-1]
    return order, np.flatnonzero(np.r_[len(order) > 0, differs.any(axis=0)])


def _find_set_bits(packed: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8)).view(bool))


def _pack_low_bytes(values: np.ndarray, bits: int) -> bytes:
    return (
        values.astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, : (bits + 7) // 8]
        .tobytes()
    )


def _to_varints(counts: np.ndarray) -> bytes:
    """Encode counts as varints: seven bits per byte, lowest first, plus a continuation bit."""
    shifted = counts[:, None] >> np.arange(
        0, int(counts.max(initial=0)).bit_length(), 7
    )
    return (
        (shifted & 127 | (shifted > 127) << 7)[shifted > 0].astype(np.uint8).tobytes()
    )


def _from_varints(encoded: bytes) -> np.ndarray:
    digits = np.frombuffer(encoded, np.uint8).astype(np.int64)
    starts = np.flatnonzero(np.roll(digits < 128, 1))
    positions = np.arange(len(digits)) - np.repeat(
        starts, np.diff(starts, append=len(digits))
    )
    return np.add.reduceat((digits & 127) << 7 * positions, starts)
