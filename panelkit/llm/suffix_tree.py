"""Word-level sparse suffix trees for finding repeated windows.

A window's anchor is the start of its minimizer: the stem (a fixed-length word n-gram) with the
smallest hash (Roberts et al., 2004). The minimizer depends only on the window's words, so identical
windows have their anchors at the same offset, and adjacent windows usually share an anchor. Only
suffixes that start at an anchor, about one in twelve, need to be stored as leaves.

Each leaf stores the words before and after its anchor that its windows cover. Leaves under an
internal node of depth d share a prefix of d words. If their left contexts also match for the rest
of a window, they belong to a maximal repeat at least one window long (Khan, Bloom, Kruglyak and
Singh, 2009). Hashes are only used to select anchors and partition leaves; the trees compare the
actual words.
"""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelkit.functions.hashing import GOLDEN_GAMMA
from panelkit.llm.batches import Ragged, hash_words, split_words

_POSITION_BITS = 32


class Leaves(NamedTuple):
    """Suffix tree leaves, each representing the windows that start in ``[first, stop)``.

    ``first``, ``stop`` and ``anchor`` are positions in the word sequence of a ``Passages``.
    """

    first: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray

    def take(self, selection: np.ndarray) -> "Leaves":
        return Leaves(*(field[selection] for field in self))

    def one_per_window(self) -> "Leaves":
        """Expand to one leaf per window, anchored at the window's first word."""
        starts = _concat_ranges(self.first, self.stop - self.first)
        return Leaves(starts, starts + 1, starts)


class Passages:
    """A batch of texts concatenated into one word sequence. Windows never cross text boundaries."""

    def __init__(self, texts: pa.Array, window: int):
        self.window = window
        self.stem = stem_length(window)
        self._words, (self._codes, self.offsets) = split_words(texts)
        powers = np.cumprod(np.full(len(self._codes), GOLDEN_GAMMA))
        self._sums = np.insert(
            np.cumsum(hash_words(self._words)[self._codes] * powers), 0, 0
        )
        self._inverses = np.cumprod(
            np.full(len(self._codes), pow(int(GOLDEN_GAMMA), -1, 2**64), "u8")
        )

    def hashes(self, starts: np.ndarray, n_words: int | np.ndarray) -> np.ndarray:
        """Compute the polynomial hash of the ``n_words`` words at each start position."""
        return (
            self._sums.take(starts + n_words) - self._sums.take(starts)
        ) * self._inverses[starts]

    def leaves(self) -> Leaves:
        """Return one leaf for each run of consecutive windows that share an anchor."""
        positions = np.arange(len(self._codes) - self.stem + 1)
        # Pack the position into the low bits, so the minimum carries its start and the leftmost wins ties.
        minima = (
            self.hashes(positions, self.stem).view(np.int64)
            >> _POSITION_BITS
            << _POSITION_BITS
            | positions
        )
        covered, n_stems = 1, self.window - self.stem + 1
        while step := min(covered, n_stems - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step

        starts = _concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - self.window + 1, 0)
        )
        anchors = minima[starts] & 2**_POSITION_BITS - 1
        bounds = np.flatnonzero(np.diff(anchors, prepend=-1, append=-1))
        return Leaves(
            starts[bounds[:-1]], starts[bounds[1:] - 1] + 1, anchors[bounds[:-1]]
        )

    def spell(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the text of each word range, with a space after every word so prefixes sort together."""
        text, offsets = self._spaced
        bounds = zip(offsets[starts].tolist(), offsets[stops].tolist())
        return pa.array([text[start:stop] for start, stop in bounds], pa.binary()).view(
            pa.string()
        )

    @cached_property
    def _spaced(self) -> tuple[bytes, np.ndarray]:
        spaced_words = Ragged.of_strings(
            pc.binary_join_element_wise(self._words, "", " ")
        )
        values, offsets = spaced_words.take(self._codes)
        return values.tobytes(), offsets


class SuffixTree(NamedTuple):
    """A word-level suffix tree stored as an enhanced suffix array (Abouelhoda et al., 2004).

    ``branchings`` holds the longest common prefix (LCP) length of each leaf in ``order`` and its
    predecessor. An internal node is a run of leaves whose LCP is at least the node's depth.
    """

    order: np.ndarray
    branchings: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, backwards: bool = False) -> "SuffixTree":
        """Build a tree with one leaf per text, reversing the word order if ``backwards`` is set."""
        _, words = split_words(texts)
        leaf_ids, lengths = words.owners, words.lengths
        depths = np.arange(len(leaf_ids)) - words.offsets[leaf_ids]
        # The last column holds a unique terminator for each leaf.
        paths = np.zeros((len(texts), lengths.max() + 1), np.int32)
        paths[leaf_ids, lengths[leaf_ids] - 1 - depths if backwards else depths] = (
            words.values + 1
        )
        paths[:, -1] = np.arange(len(texts))
        order = np.argsort(paths.view(f"S{paths.strides[0]}").ravel())
        paths = paths[order]
        lcp = np.r_[0, (paths[1:] != paths[:-1]).argmax(axis=1)]
        return cls(order, np.minimum(lcp, lengths[order]), lengths)

    def nodes(self, depth: int) -> np.ndarray:
        """Return the id of each leaf's highest ancestor at ``depth`` or deeper, or -1 if none."""
        is_boundary = np.r_[True, self.branchings[1:] < depth, True]
        node_ids = np.empty(len(self.order), np.int64)
        node_ids[self.order] = np.where(
            is_boundary[:-1] & is_boundary[1:], -1, np.cumsum(is_boundary[:-1])
        )
        return node_ids


def stem_length(window: int) -> int:
    """Return the stem length in words.

    Longer stems produce more leaves; shorter ones produce leaves that are not part of any repeat.
    """
    return window // 3 + 1


def find_repeats(
    suffixes: pa.Array, contexts: pa.Array, window: int
) -> tuple[np.ndarray, ...]:
    """Return the leaf index, start and stop of each run of repeated windows.

    The input must contain complete subtrees, with each leaf given as a suffix and its left context.
    Window positions are relative to the start of the context.
    """
    suffix_tree = SuffixTree.of(suffixes)
    context_tree = SuffixTree.of(contexts, backwards=True)
    is_repeated = np.zeros((len(suffixes), window + 1), bool)
    for depth in range(stem_length(window), window + 1):
        suffix_nodes = suffix_tree.nodes(depth)
        context_nodes = context_tree.nodes(window - depth)
        leaves = np.flatnonzero((suffix_nodes >= 0) & (context_nodes >= 0))
        leaves = leaves[
            flag_duplicates(suffix_nodes[leaves] << 32 | context_nodes[leaves])[1]
        ]
        is_repeated[leaves, context_tree.lengths[leaves] - (window - depth)] = True
    leaves, positions = np.nonzero(np.diff(is_repeated, prepend=False))
    return leaves[::2], positions[::2], positions[1::2]


def flag_duplicates(values: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: first occurrences, and values that occur more than once."""
    codes = pc.dictionary_encode(values).indices.to_numpy()
    return (
        np.diff(np.maximum.accumulate(codes), prepend=-1) > 0,
        np.bincount(codes)[codes] > 1,
    )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
