"""Parallel record splitting for files of any size whose records can span multiple lines.

The meaning of a byte in such a file depends on everything before it: it may be inside a quoted
field or nested brackets. A task that reads a single file split does not have that context, so
reading is implemented as a prefix scan:

1. Each task scans its splits once for every candidate start state and reports the resulting end
   states.
2. Chaining those transitions gives the actual start state of every split.
3. Each task counts the records that end in its splits and emits the fragments of records that
   cross a split boundary.
4. Tasks extract and number their complete records. Only the fragments are shuffled, to be merged.

The bytes are read with Spark's text reader, so any file system and codec that Spark supports will
work. A task holds one batch and one record in memory at a time, and spools the records of its
splits to local disk until it has read them all. The driver collects a few numbers per split, which
is less than it needed to plan the splits.
"""

import pickle
import tempfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import Generic, NamedTuple, Protocol, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.storage import reset_size_estimate, materialize

# A longer record would not fit in a row, and usually indicates an unclosed quote.
MAX_RECORD_BYTES = 2**30

_RECORDS_SCHEMA = "source_file string, record_no long, record binary"
_FRAGMENTS_SCHEMA = (
    "source_file string, split long, side int, piece binary, records long"
)
# Fragment row types: the end of an earlier record, the start of a later one, or a record count.
_HEAD, _TAIL, _COUNT = range(3)

State = TypeVar("State")
# The file path and start offset of a split.
_Split = tuple[str, int]


class RecordBoundaries(NamedTuple):
    """Offsets of the records that end in a chunk of text, and the parser state after the chunk.

    A record that began in an earlier chunk starts at 0. ``rest`` is the start offset of the
    trailing incomplete record, if any.
    """

    starts: np.ndarray
    ends: np.ndarray
    rest: int | None
    state: object


class RecordGrammar(Protocol[State]):
    """Rules for finding the record boundaries of a file format.

    A chunk always ends right after a ``separator``, and one is appended to a file that does not end
    with it. ``guesses`` are the candidate start states used to scan a split while its actual state
    is unknown; the first is the initial state of a file.
    """

    separator: str
    guesses: Sequence[State]

    def cut(self, text: np.ndarray, state: State) -> RecordBoundaries:
        """Find the record boundaries in a chunk that starts in ``state``."""

    def advance(self, text: np.ndarray, states: Sequence[State]) -> list[State]:
        """Return the end state of a chunk for each of the given start states."""

    def follow(self, state: State, outcomes: Sequence[State]) -> State:
        """Return a split's end state, given its start ``state`` and each candidate's end state."""


class Records(NamedTuple, Generic[State]):
    """``rows`` has ``source_file``, ``record_no`` (zero-based per file) and the ``record`` bytes.

    ``endings`` maps each non-empty file to its final parser state.
    """

    rows: DataFrame
    endings: Mapping[str, State]


def read_records(
    spark: SparkSession, path: str, grammar: RecordGrammar[State]
) -> Records[State]:
    """Read the records of a file or directory, regardless of how Spark splits the files.

    An incomplete record at the end of a file is also returned as a record.
    """
    lines = _read_lines(spark, path, grammar.separator)
    start_states, end_states = _resolve_split_states(lines, grammar)
    states_bc = spark.sparkContext.broadcast(start_states)

    def extract_fragments(
        split: _Split, texts: Iterable[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        reader = _SplitReader(grammar, states_bc.value[split])
        complete_count = sum(map(len, reader.whole_records(texts)))
        fragments_by_side = {_HEAD: reader.head, _TAIL: reader.tail, _COUNT: b""}
        rows = [
            (*split, side, fragment, complete_count + reader.ends_head)
            for side, fragment in fragments_by_side.items()
            if fragment is not None
        ]
        arrow_types = pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.int64()
        yield _make_record_batch(
            _FRAGMENTS_SCHEMA, *map(pa.array, zip(*rows), arrow_types)
        )

    fragments = materialize(_map_splits(lines, extract_fragments, _FRAGMENTS_SCHEMA))
    offsets_bc = spark.sparkContext.broadcast(_compute_record_offsets(fragments))

    def extract_records(
        split: _Split, texts: Iterable[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        reader = _SplitReader(grammar, states_bc.value[split])
        offset = offsets_bc.value[split]
        for records in reader.whole_records(texts):
            record_nos = offset + reader.ends_head + np.arange(len(records))
            yield _make_record_batch(
                _RECORDS_SCHEMA, pa.repeat(split[0], len(records)), record_nos, records
            )
            offset += len(records)

    def add_record_numbers(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.drop_columns("piece").to_pydict().values()
            record_nos = [
                offsets_bc.value[file, start] + (record_count if side == _TAIL else 0)
                for file, start, side, record_count in zip(*metadata)
            ]
            yield batch.append_column("record_no", pa.array(record_nos, pa.int64()))

    partial_records = fragments.filter(F.col("side") != _COUNT)
    numbered = partial_records.mapInArrow(
        add_record_numbers, f"{_FRAGMENTS_SCHEMA}, record_no long"
    )
    merged = _merge_fragments(numbered, len(grammar.separator))
    return Records(
        _map_splits(lines, extract_records, _RECORDS_SCHEMA).unionByName(merged),
        end_states,
    )


class _SplitReader:
    """Reads one split from its resolved start state.

    ``head`` is the fragment of a record that began in an earlier split, and ``ends_head`` is whether
    that record ends in this split. ``tail`` is the start of a record that continues past the split.
    """

    def __init__(self, grammar: RecordGrammar, state: object):
        self._grammar, self._state = grammar, state
        self.head = None
        self.ends_head = False
        self.tail = None

    def whole_records(self, texts: Iterable[np.ndarray]) -> Iterator[pa.Array]:
        # Empty input leaves a remainder only if the split starts in the middle of a record.
        in_head = self._grammar.cut(np.empty(0, np.uint8), self._state).rest is not None
        state, pending = self._state, []
        for text in texts:
            starts, ends, rest, state = self._grammar.cut(text, state)
            if len(ends) and (in_head or pending):
                first = b"".join([*pending, text[: ends[0]]])
                starts = starts[1:]
                ends = ends[1:]
                if in_head:
                    self.head, self.ends_head = first, True
                else:
                    yield pa.array([first])
                in_head, pending = False, []
            if len(ends):
                yield _slice_ranges(text, starts, ends)
            if rest is not None:
                pending.append(text[rest:].tobytes())
        if in_head:
            self.head = b"".join(pending)
        elif pending:
            self.tail = b"".join(pending)


def _read_lines(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Read each line as bytes, including its separator, with its file path and split offset."""
    lines = spark.read.text(path, lineSep=separator, recursiveFileLookup=True).select(
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start"),
        F.concat("value", F.lit(separator)).cast("binary").alias("line"),
    )
    # Spark sizes splits by the cores available at the time. Every pass must see the same splits.
    return reset_size_estimate(lines)


def _map_splits(lines: DataFrame, read_split: Callable, schema: str) -> DataFrame:
    """Apply ``read_split`` to each split and its consecutive byte chunks."""

    def iter_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[_Split, np.ndarray]]:
        for files, starts, texts in (batch.columns for batch in batches):
            split_changed = pc.or_(
                *(pc.not_equal(col[1:], col[:-1]) for col in (files, starts))
            )
            bounds = [
                0,
                *(pc.indices_nonzero(split_changed).to_numpy() + 1).tolist(),
                len(texts),
            ]
            texts = texts.cast(pa.large_binary())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :]
            data = np.frombuffer(texts.buffers()[2], np.uint8)
            for first, end in pairwise(bounds):
                split = files[first].as_py(), starts[first].as_py()
                yield split, data[offsets[first] : offsets[end]]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split, chunks in groupby(iter_chunks(batches), itemgetter(0)):
            yield from read_split(split, map(itemgetter(1), chunks))

    return lines.mapInArrow(
        lambda batches: _spool_batches(process_partition(batches)), schema
    )


def _spool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spool all batches to a temporary file, and yield them once the input is exhausted.

    A worker's input and output share one socket. If it writes a lot of output while Spark is still
    sending, both buffers fill up, and a TCP connection that then drops a packet can hang forever.
    """
    if (first := next(batches, None)) is None:
        return
    write_options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    with tempfile.TemporaryFile() as spool_file:
        with pa.ipc.new_stream(
            spool_file, first.schema, options=write_options
        ) as writer:
            for batch in chain([first], batches):
                writer.write_batch(batch)
        spool_file.seek(0)
        yield from pa.ipc.open_stream(
            spool_file, options=pa.ipc.IpcReadOptions(use_threads=False)
        )


def _resolve_split_states(
    lines: DataFrame, grammar: RecordGrammar
) -> tuple[dict, dict]:
    """Return the parser state at the start of each split and at the end of each file."""

    def compute_transitions(
        split: _Split, texts: Iterable[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        outcomes = grammar.guesses
        for text in texts:
            outcomes = grammar.advance(text, outcomes)
        yield pa.record_batch({"report": [pickle.dumps((split, outcomes))]})

    transitions = _map_splits(lines, compute_transitions, "report binary").collect()
    start_states, end_states = {}, {}
    for (file, start), outcomes in sorted(
        pickle.loads(row.report) for row in transitions
    ):
        start_states[file, start] = end_states.get(file, grammar.guesses[0])
        end_states[file] = grammar.follow(start_states[file, start], outcomes)
    return start_states, end_states


def _compute_record_offsets(fragments: DataFrame) -> dict[_Split, int]:
    """Return, for each split, the number of the first record that ends in it or after it."""
    sizes = fragments.withColumn("piece", F.octet_length("piece"))
    offsets = {}
    records_seen = Counter()
    record_bytes = 0
    for file, start, side, size, record_count in sorted(sizes.collect()):
        record_bytes = size if side == _TAIL else record_bytes + size
        if record_bytes > MAX_RECORD_BYTES:
            raise ValueError(
                f"A record of {file} has no end by byte {start}; is a quote open?"
            )
        if side == _COUNT:
            offsets[file, start] = records_seen[file]
            records_seen[file] += record_count
    return offsets


def _merge_fragments(fragments: DataFrame, separator_bytes: int) -> DataFrame:
    is_terminated = F.bool_or((F.col("side") == _HEAD) & (F.col("records") > 0))
    sorted_fragments = F.array_sort(F.collect_list(F.struct("split", "piece")))["piece"]
    # Casting to string lets array_join concatenate in one step; neither cast inspects the bytes.
    record = F.array_join(sorted_fragments.cast("array<string>"), "").cast("binary")
    merged = fragments.groupBy("source_file", "record_no").agg(
        record.alias("record"),
        F.when(is_terminated, 0).otherwise(separator_bytes).alias("added"),
    )
    trimmed = F.substring("record", 1, F.octet_length("record") - F.col("added"))
    return merged.select("source_file", "record_no", trimmed.alias("record"))


def _slice_ranges(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    bounds = np.c_[starts, ends].astype(np.int32).ravel()
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(text)]
    with_gaps = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
    return with_gaps.take(np.arange(0, len(with_gaps), 2))


def _make_record_batch(schema: str, *columns) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns), names=[field.split()[0] for field in schema.split(", ")]
    )
