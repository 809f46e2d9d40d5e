"""Grammars for ``read_records`` that find the boundaries of CSV records and JSON array elements.

Both inspect only the structural bytes of the input, using vectorized operations.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from panelkit.sources.records import RecordBoundaries

_QUOTE, _COMMA, _BACKSLASH, _RETURN = b'",\\\r'


class CsvRecordGrammar:
    """Split records at each unquoted ``separator``. The state is whether a quoted field is open.

    An even-length run of quotes leaves the state unchanged. An odd-length run closes an open field,
    and opens one only at the start of a field, so the quote in ``5" pipe`` is a literal character.
    Empty lines are skipped. A carriage return before a line feed stays at the end of its record.
    """

    guesses = (False, True)

    def __init__(self, separator: str = "\n"):
        self.separator = separator

    def cut(self, chunk: np.ndarray, state: bool) -> RecordBoundaries:
        run_starts, toggles = self._odd_runs(chunk)
        in_quotes = self._quoted(toggles, state)
        ends = np.flatnonzero(chunk == ord(self.separator))
        ends = ends[~in_quotes[np.searchsorted(run_starts, ends)]]
        starts = np.r_[0, ends + 1][:-1]
        partial_start = ends.max(initial=-1) + 1
        non_empty = ends - (chunk[ends - 1] == _RETURN) > starts
        return RecordBoundaries(
            starts[non_empty],
            ends[non_empty],
            partial_start if in_quotes[-1] else None,
            bool(in_quotes[-1]),
        )

    def advance(self, chunk: np.ndarray, states: Sequence[bool]) -> list[bool]:
        _, toggles = self._odd_runs(chunk)
        return [bool(self._quoted(toggles, state)[-1]) for state in states]

    def follow(self, state: bool, end_states: Sequence[bool]) -> bool:
        return end_states[state]

    def _odd_runs(self, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset of each odd-length quote run, and whether a field could start there."""
        starts, lengths = _runs(chunk, _QUOTE)
        starts = starts[lengths % 2 == 1]
        # Index -1 wraps to the last byte, which is a separator like the byte preceding the chunk.
        return starts, np.isin(chunk[starts - 1], (_COMMA, ord(self.separator)))

    def _quoted(self, toggles: np.ndarray, state: bool) -> np.ndarray:
        """Return the quote state at the start and after each odd-length run.

        The state is the parity of the toggles since the last run that unconditionally closed quotes.
        """
        counts = np.cumsum(np.r_[state, toggles])
        return (counts - np.maximum.accumulate(counts * ~np.r_[True, toggles])) % 2 == 1


class Nesting(NamedTuple):
    """JSON parser state. Depths count open brackets, relative to where reading began.

    ``lowest`` is the minimum depth so far. ``array_depth`` is the minimum depth at which an array
    with the target name began, and ``array_open`` is whether the last such array is still open.
    """

    in_string: bool
    depth: int = 0
    lowest: int = 0
    array_depth: float = np.inf
    array_open: bool = False

    def then(self, delta: "Nesting") -> "Nesting":
        """Combine this state with ``delta``, the state from scanning the next chunk on its own."""
        depth, min_depth, array_depth = (
            self.depth + relative_depth for relative_depth in delta[1:4]
        )
        array_state = array_depth, delta.array_open
        if self.array_depth < array_depth:
            array_state = (
                self.array_depth,
                self.array_open and min_depth > self.array_depth,
            )
        return Nesting(
            delta.in_string, depth, min(self.lowest, min_depth), *array_state
        )

    @property
    def in_array(self) -> bool:
        """Whether the parser is inside the target array of the top-level object."""
        return self.array_open and self.array_depth == 1


class JsonArrayGrammar:
    """Split the array ``name`` in a JSON file's top-level object into one record per element.

    States are tuples of ``Nesting`` fields. The file needs no line breaks, since it is split at
    opening braces. Elements are not parsed, so anything with balanced brackets is accepted.
    """

    separator = "{"
    guesses = (tuple(Nesting(False)), tuple(Nesting(True)))

    def __init__(self, name: str):
        self._opening = re.compile(rb'"%s"\s*:\s*\[' % re.escape(name.encode()))

    def cut(self, chunk: np.ndarray, state: tuple) -> RecordBoundaries:
        start_state = Nesting(*state)
        tokens = self._lay_out(chunk)
        offsets, depths, array_indices, delta = self._structure(
            tokens, start_state.in_string
        )
        depths = depths + start_state.depth
        # The array stays open from its bracket until the depth first drops below the element depth.
        opens_array = np.zeros(len(offsets), bool)
        opens_array[array_indices[depths[array_indices] == 2]] = True
        last_boundary = np.maximum.accumulate(
            np.arange(1, len(offsets) + 1) * (opens_array | (depths < 2))
        )
        in_array = np.r_[start_state.in_array, opens_array][np.r_[0, last_boundary]]
        is_delimiter = in_array[1:] & (depths == 2) & (chunk[offsets] == _COMMA)
        closes_array = in_array[:-1] & ~in_array[1:]

        starts = np.r_[
            np.zeros(int(start_state.in_array), int),
            offsets[opens_array | is_delimiter] + 1,
        ]
        ends = offsets[is_delimiter | closes_array]
        partial_start = starts[-1] if in_array[-1] else None
        starts = starts[: len(ends)]
        keep_mask = np.ones(len(ends), bool)
        for i in np.flatnonzero(closes_array[is_delimiter | closes_array]):
            keep_mask[i] = bool(chunk[starts[i] : ends[i]].tobytes().strip())
        return RecordBoundaries(
            starts[keep_mask],
            ends[keep_mask],
            partial_start,
            tuple(start_state.then(delta)),
        )

    def advance(self, chunk: np.ndarray, states: Sequence[tuple]) -> list[tuple]:
        tokens = self._lay_out(chunk)
        start_states = [Nesting(*state) for state in states]
        return [
            tuple(start.then(self._structure(tokens, start.in_string)[-1]))
            for start in start_states
        ]

    def follow(self, state: tuple, end_states: Sequence[tuple]) -> tuple:
        start_state = Nesting(*state)
        return tuple(start_state.then(Nesting(*end_states[start_state.in_string])))

    def is_whole(self, final_state: tuple) -> bool:
        """Return whether the file had the array and closed every bracket but the appended separator."""
        nesting = Nesting(*final_state)
        return nesting == Nesting(False, depth=1, array_depth=1)

    def _lay_out(self, chunk: np.ndarray) -> tuple:
        """Locate the structural tokens in ``chunk``.

        Return the offsets of brackets and commas, their depth changes, the offsets of unescaped
        quotes, and the offsets of the target arrays' opening brackets.
        """
        starts, lengths = _runs(chunk, _BACKSLASH)
        quotes = np.flatnonzero(chunk == _QUOTE)
        quotes = np.setdiff1d(
            quotes, (starts + lengths)[lengths % 2 == 1], assume_unique=True
        )
        # In ASCII, setting bit 0x20 maps square brackets to braces.
        normalized = chunk | 0x20
        depth_changes = (normalized == ord("{")).view(np.int8) - (
            normalized == ord("}")
        )
        offsets = np.flatnonzero((depth_changes != 0) | (chunk == _COMMA))
        match_spans = np.array(
            [match.span() for match in self._opening.finditer(chunk.data)], int
        )
        match_starts, match_ends = match_spans.reshape(-1, 2).T
        return (
            offsets,
            depth_changes[offsets],
            quotes,
            match_ends[np.isin(match_starts, quotes)] - 1,
        )

    def _structure(self, tokens: tuple, in_string: bool) -> tuple:
        """Return the offsets of brackets and commas outside strings, the depth after each, the
        indices of those that open a target array, and the ``Nesting`` for this chunk on its own.
        """
        offsets, depth_changes, quotes, array_offsets = tokens
        segment_sizes = np.diff(
            np.searchsorted(offsets, quotes), prepend=0, append=len(offsets)
        )
        outside_string = np.repeat(
            np.arange(len(segment_sizes)) % 2 == in_string, segment_sizes
        )
        offsets = offsets[outside_string]
        depths = np.cumsum(depth_changes[outside_string], dtype=int)
        array_indices = np.flatnonzero(np.isin(offsets, array_offsets))

        ends_in_string = in_string != len(quotes) % 2
        delta = Nesting(
            ends_in_string, int(depths[-1:].sum()), int(depths.min(initial=0))
        )
        if len(array_indices):
            last_index = array_indices[
                depths[array_indices] == depths[array_indices].min()
            ][-1]
            still_open = bool(depths[last_index:].min() == depths[last_index])
            delta = delta._replace(
                array_depth=int(depths[last_index]) - 1, array_open=still_open
            )
        return offsets, depths, array_indices, delta


def _runs(chunk: np.ndarray, byte: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each consecutive run of ``byte``."""
    offsets = np.flatnonzero(chunk == byte)
    start_indices = np.flatnonzero(np.diff(offsets, prepend=-2) > 1)
    return offsets[start_indices], np.diff(start_indices, append=len(offsets))
