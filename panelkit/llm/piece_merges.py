"""Vectorized BPE merging over batches of words stored in flat NumPy arrays."""

from collections.abc import Mapping, Sequence

import numpy as np

from panelkit.llm.batches import Ragged

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """Lookup table of BPE merges, ranked by the score of the merged piece."""

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float]):
        self._size = len(scores)
        merges = sorted(
            (ids[text[:split]] * self._size + ids[text[split:]], piece_id)
            for text, piece_id in ids.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        )
        # Append a sentinel larger than any pair key so searchsorted always stays in bounds.
        self._pairs, self._results = np.array(
            [*merges, (self._size**2, 0)], np.int64
        ).T.copy()
        ranks = np.unique(np.negative(scores), return_inverse=True)[1]
        self._ranks = ranks[self._results].astype(np.int32)
        self._characters = np.ones(self._size, np.int64)
        self._characters[list(ids.values())] = [len(text) for text in ids]

    def merge(self, words: Ragged, window: int = 128) -> Ragged:
        """Apply all possible BPE merges to non-empty words of single-character pieces."""
        is_long = words.lengths > 2 * window
        if not is_long.any():
            return self._rounds(words)
        merged_short = self._rounds(words.take(np.flatnonzero(~is_long)))
        merged_long = [
            self._by_windows(word, window)
            for word in words.take(np.flatnonzero(is_long)).rows()
        ]
        lengths = [len(pieces) for pieces in merged_long]
        return merged_short.interleaved(
            Ragged.of_lengths(np.concatenate(merged_long), lengths), is_long
        )

    def _find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each pair's rank and merged id. The id is invalid if the rank is ``_NO_MERGE``."""
        pair_keys = left.astype(np.int64) * self._size + right
        idx = np.searchsorted(self._pairs, pair_keys)
        return (
            np.where(self._pairs[idx] == pair_keys, self._ranks[idx], _NO_MERGE),
            self._results[idx],
        )

    def _rounds(self, words: Ragged) -> Ragged:
        """Merge each word's leftmost best-ranked pair per round, until no merges remain.

        Finished words are removed from the working arrays. ``ranks[i]`` is the rank of the pair
        starting at symbol i, and ``input_idx[i]`` is that symbol's start position in the input.
        """
        symbols = words.values.astype(np.int32)
        lengths = words.lengths
        ranks = np.full(len(symbols), _NO_MERGE, np.int32)
        ranks[:-1] = self._find(symbols[:-1], symbols[1:])[0]
        ranks[words.offsets[1:] - 1] = _NO_MERGE
        input_idx = np.arange(len(symbols))
        output = np.full(len(symbols), -1, np.int32)
        while len(lengths):
            ends = np.cumsum(lengths)
            starts = ends - lengths
            best = np.minimum.reduceat(
                ranks.astype(np.int64) << 32 | np.arange(len(ranks)), starts
            )
            active = best >> 32 != _NO_MERGE
            keep_mask = np.repeat(active, lengths)
            output[input_idx[~keep_mask]] = symbols[~keep_mask]

            idx = best[active] & 0xFFFFFFFF
            symbols[idx], ranks[idx] = (
                self._find(symbols[idx], symbols[idx + 1])[1],
                _NO_MERGE,
            )
            left_pairs = idx[idx > starts[active]] - 1
            right_pairs = idx[idx + 2 < ends[active]]
            ranks[left_pairs] = self._find(
                symbols[left_pairs], symbols[left_pairs + 1]
            )[0]
            ranks[right_pairs] = self._find(
                symbols[right_pairs], symbols[right_pairs + 2]
            )[0]

            keep_mask[idx + 1] = False
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            input_idx = input_idx[keep_idx]
            lengths = lengths[active] - 1
        positions = np.flatnonzero(output >= 0)
        return Ragged(output[positions], np.searchsorted(positions, words.offsets))

    def _by_windows(self, word: np.ndarray, window: int) -> np.ndarray:
        """Merge a long word in overlapping windows to avoid running one round per merge.

        A tokenization is correct if and only if every adjacent pair of pieces is unchanged when
        re-merged from its characters. Validate the window boundaries this way, and retry with
        double the window size on a mismatch.
        """
        pieces, boundaries = self._stitch(word, window)
        ends = np.cumsum(self._characters[pieces])
        pair_idx = np.stack([boundaries - 1, boundaries], axis=1).ravel()
        boundary_chars = Ragged(word, np.concatenate([[0], ends])).take(pair_idx)
        remerged = self._rounds(
            boundary_chars.joined(np.arange(0, len(pair_idx) + 1, 2))
        )
        if np.array_equal(remerged.values, pieces[pair_idx]):
            return pieces
        return self._by_windows(word, 2 * window)

    def _stitch(self, word: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated pieces of all windows and the boundary indices between windows.

        Each window starts where the previous window's last piece ends. Unknown start offsets are
        estimated so that all windows can be merged in one batch.
        """
        cache: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
        while True:
            start, parts, misses = 0, [], {}
            for stop in range(window, len(word) + window, window):
                if start >= min(stop, len(word)):
                    continue
                chunk = word[start : stop + window // 2]
                if (cached := cache.get(chunk.tobytes())) is None:
                    misses[chunk.tobytes()], start = chunk, stop
                else:
                    parts.append(cached[0][: cached[1].searchsorted(stop - start) + 1])
                    start += cached[1][len(parts[-1]) - 1]
            if not misses:
                return (
                    np.concatenate(parts),
                    np.cumsum([len(part) for part in parts])[:-1],
                )
            chunks = list(misses.values())
            merged = self._rounds(
                Ragged.of_lengths(np.concatenate(chunks), list(map(len, chunks)))
            )
            for cache_key, pieces in zip(misses, merged.rows()):
                cache[cache_key] = pieces, np.cumsum(self._characters[pieces])
