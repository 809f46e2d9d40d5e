"""A static range asymmetric numeral system (rANS) codec with interleaved lanes.

See Duda, "Asymmetric numeral systems" (2013) and Giesen, "Interleaved entropy coders" (2014).
Symbol i of a block belongs to lane ``i % lanes``, so one NumPy step advances all lanes. The lanes
share one stream of 32-bit words. The block layout is little-endian::

    symbols u64 | lanes u32 | steps per segment u32 | checkpoints | words u32...

Each segment has a checkpoint: its offset in the word stream (u64), the CRC-32 of its symbols (u32)
and the state of each lane (u64). This lets every segment be decoded and verified independently.
"""

import struct
import zlib

import numpy as np

PRECISION = 20
_SLOTS = 1 << PRECISION
# Between symbols, each state is normalized to [2**31, 2**63).
_MIN_STATE = 1 << 31
_HEADER_FORMAT = "<QII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies summing to ``2**PRECISION``, at least 1 per observed symbol."""
    seen = counts > 0
    if not 0 < seen.sum() <= _SLOTS // 2:
        raise ValueError(f"A table needs 1 to {_SLOTS // 2} symbols that occur")
    probabilities = counts / counts.sum()
    frequencies = (
        np.floor(probabilities * (_SLOTS - seen.sum())).astype(np.int64) + seen
    )
    frequencies[counts.argmax()] += _SLOTS - frequencies.sum()
    return frequencies.astype("<u4")


class RansCodec:
    """Encodes and decodes independent blocks using a shared frequency table."""

    def __init__(self, frequencies: np.ndarray):
        if frequencies.sum() != _SLOTS:
            raise ValueError(f"Frequencies must total {_SLOTS}")
        self._frequencies = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self._frequencies) - self._frequencies
        self._symbol_of_slot = np.repeat(
            np.arange(len(frequencies), dtype="<u4"), frequencies
        )

    def encode(
        self, symbols: np.ndarray, max_lanes: int = 1024, steps: int = 512
    ) -> bytes:
        """Encode symbols as a block with a checkpoint every ``steps`` symbols per lane."""
        symbols = symbols.astype("<u4")
        lanes = min(max_lanes, len(symbols) // steps + 1)
        segment_starts = range(0, len(symbols), lanes * steps)
        checkpoints = np.zeros(len(segment_starts), _checkpoint_dtype(lanes))
        states = np.full(lanes, _MIN_STATE, np.uint64)
        streams = [b""] * len(segment_starts)
        # rANS is last-in, first-out, so encode the segments in reverse order.
        for i in reversed(range(len(segment_starts))):
            segment = symbols[
                segment_starts[i] : segment_starts[i] + segment_starts.step
            ]
            streams[i] = self._push(segment, states)
            checkpoints[i] = (0, zlib.crc32(segment), states)
        checkpoints["offset"][1:] = np.cumsum(
            [len(stream) // 4 for stream in streams[:-1]]
        )
        header = struct.pack(_HEADER_FORMAT, len(symbols), lanes, steps)
        return b"".join([header, checkpoints.tobytes(), *streams])

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Decode the symbols in ``[start, stop)``, reading only the segments that contain them."""
        size, lanes, steps = struct.unpack_from(_HEADER_FORMAT, block)
        stop = size if stop is None else min(stop, size)
        segment_size = lanes * steps
        n_segments = -(-size // segment_size)
        checkpoints = np.frombuffer(
            block, _checkpoint_dtype(lanes), n_segments, _HEADER_BYTES
        )
        words = np.frombuffer(block, "<u4", offset=_HEADER_BYTES + checkpoints.nbytes)
        parts = [np.empty(0, "<u4")]
        for pos in range(start - start % segment_size, stop, segment_size):
            offset, checksum, states = checkpoints[pos // segment_size]
            segment = self._pop(
                min(segment_size, size - pos), states.copy(), words[offset:]
            )
            if zlib.crc32(segment) != checksum:
                raise ValueError(f"The segment at symbol {pos} fails its checksum")
            parts.append(segment[max(start - pos, 0) : stop - pos])
        return np.concatenate(parts)

    def _push(self, symbols: np.ndarray, states: np.ndarray) -> bytes:
        frequencies = self._frequencies[symbols]
        starts = self._starts[symbols]
        if not frequencies.all():
            raise ValueError("The table lacks a symbol of this block")
        state_limits = frequencies << (63 - PRECISION)
        complements = _SLOTS - frequencies
        words = []
        for pos in reversed(range(0, len(symbols), len(states))):
            step = slice(pos, pos + len(states))
            state = states[: len(symbols) - pos]
            renorm = (state >= state_limits[step]).nonzero()[0]
            words.append(state[renorm])
            state[renorm] = words[-1] >> 32
            state += state // frequencies[step] * complements[step] + starts[step]
        return np.concatenate(words[::-1]).astype("<u4").tobytes()

    def _pop(self, size: int, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        symbols, words_read = np.empty(size, "<u4"), 0
        for pos in range(0, size, len(states)):
            state = states[: size - pos]
            slots = state & (_SLOTS - 1)
            syms = symbols[pos : pos + len(state)] = self._symbol_of_slot[slots]
            state[:] = (
                (state >> PRECISION) * self._frequencies[syms]
                + slots
                - self._starts[syms]
            )
            renorm = (state < _MIN_STATE).nonzero()[0]
            if words_read + len(renorm) > len(words):
                raise ValueError("The block ends too early")
            state[renorm] = (
                state[renorm] << 32 | words[words_read : words_read + len(renorm)]
            )
            words_read += len(renorm)
        return symbols


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype(
        [("offset", "<u8"), ("checksum", "<u4"), ("states", "<u8", (lanes,))]
    )
