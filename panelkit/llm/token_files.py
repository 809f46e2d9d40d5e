"""Read and write a tokenized corpus as rANS-compressed shard files, sorted by document id.

All blocks are encoded with one frequency table computed over the whole corpus. Each shard stores a
copy, so it is self-contained. A shard consists of the eight ``MAGIC`` bytes followed by a sequence
of little-endian ``length u64 | CRC-32 u32 | body`` frames. The first frame holds the deflated
frequency table. Each remaining frame holds a block of complete documents::

    corpus token offset u64 | document count u32 | (id i64, has id u8, token count u32)... | rANS block

The folder's index has one row per block, so any number of tasks can decode in parallel.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.names import as_column
from panelkit.llm import files, rans
from panelkit.llm.batches import Ragged, slice_by_size
from panelkit.llm.expressions import text_of
from panelkit.llm.tokenizing import TextEncoder, WordEncoder
from panelkit.session import get_shuffle_partitions
from panelkit.storage import qualify_path

MAGIC = b"PKRANS01"

# Frame headers and block headers both start with a u64 followed by a u32.
_FRAME_HEADER_FORMAT = "<QI"
_FRAME_HEADER_BYTES = struct.calcsize(_FRAME_HEADER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("has_id", "?"), ("length", "<u4")])
_INDEX_SCHEMA = "file string, offset long, n_bytes long, start long, n_tokens long, n_documents long"
# At this sample size, document counts vary by about 7% between shards.
_SAMPLED_KEYS_PER_SHARD = 200


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    shards: int | None = None,
    block_tokens: int = 2**20,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write shards to an empty folder and return the index.

    ``shards`` defaults to the number of shuffle partitions; ``by_word`` selects ``WordEncoder``.
    A null or empty text is encoded as just ``end_id``. A text longer than ``block_tokens`` produces
    an oversized block. Null keys sort first, and rows with duplicate keys are all written, ordered
    deterministically by their token ids. Empty input produces an empty index.
    """
    spark = docs.sparkSession
    folder = files.resolve_empty_folder(spark, folder)
    shards = shards or get_shuffle_partitions(spark)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_cls = WordEncoder if by_word else TextEncoder
    id_limit = max(encoder_cls(definition).id_limit, end_id + 1)
    id_type = np.min_scalar_type(id_limit - 1)
    # Python workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    worker_state = spark.sparkContext.broadcast({"definition": definition})

    texts_df = docs.select(
        as_column(key).cast("long").alias("id"), text_of(text).alias("text")
    )
    # Precompute the bounds: a range shuffle would tokenize everything an extra time to sample them.
    bounds = _compute_shard_bounds(texts_df.select("id"), shards)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = worker_state.value
        encoder = state["encoder"] = state.get("encoder") or encoder_cls(
            state["definition"]
        )
        for batch in batches:
            slices = list(slice_by_size(batch, pc.binary_length(batch["text"])))
            for rows, ids in zip(
                slices, encoder.encode([rows["text"] for rows in slices])
            ):
                downcast_ids = Ragged(ids.values.astype(id_type), ids.offsets)
                packed = downcast_ids.ending_in(end_id).to_binary()
                sort_keys = rows["id"].fill_null(np.iinfo(np.int64).min)
                shard_ids = np.searchsorted(bounds, sort_keys).astype(np.int32)
                yield pa.record_batch(
                    {"shard": shard_ids, "id": rows["id"], "ids": packed}
                )

    # Jobs on the same RDD reuse its shuffle files, so counting and encoding need no persisted copy.
    blocks_rdd = (
        texts_df.mapInArrow(tokenize, "shard int, id long, ids binary")
        .repartitionById(shards, F.col("shard"))
        .sortWithinPartitions("id", "ids")
        .rdd.mapPartitions(partial(_blocks, id_type, block_tokens))
    )
    counts_rdd = blocks_rdd.mapPartitionsWithIndex(partial(_count_tokens, id_limit))
    counts, shard_sizes = counts_rdd.treeAggregate(
        (0, {}), _merge_token_counts, _merge_token_counts, depth=3
    )
    if not shard_sizes:
        return files.write_index(spark.createDataFrame([], _INDEX_SCHEMA), folder)
    starts = np.cumsum([0, *(shard_sizes.get(shard, 0) for shard in range(shards))])
    write_shard = partial(_write_shard, folder, rans.scale_counts(counts), starts)
    return files.write_index(
        blocks_rdd.mapPartitionsWithIndex(write_shard).toDF(_INDEX_SCHEMA), folder
    )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (corpus token offset) and ``ids``.

    ``ids`` is an array, or a binary of little-endian unsigned 32-bit integers if ``packed`` is set.
    A corrupt block fails the job.
    """
    folder = qualify_path(spark, folder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codec, block_start, documents, payload in _read_blocks(folder, batches):
            ids = Ragged.of_lengths(
                codec.decode(payload).view("<i4"), documents["length"]
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": block_start + ids.offsets[:-1],
                    "ids": ids.to_binary() if packed else ids.to_lists(),
                }
            )

    schema = f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"
    return _repartition_index(files.read_index(spark, folder)).mapInArrow(
        decode, schema
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at positions ``[start, stop)``, as one ``start``, ``ids`` row per block.

    Decoding begins at the last checkpoint before ``start``.
    """
    folder = qualify_path(spark, folder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codec, block_start, _, payload in _read_blocks(folder, batches):
            ids = codec.decode(
                payload, max(start - block_start, 0), stop - block_start
            ).view("<i4")
            yield pa.record_batch({"start": [max(start, block_start)], "ids": [ids]})

    index_df = files.read_index(spark, folder)
    overlapping_df = index_df.filter(
        (index_df.start < stop) & (index_df.start + index_df.n_tokens > start)
    )
    return _repartition_index(overlapping_df).mapInArrow(
        decode, "start long, ids array<int>"
    )


def _compute_shard_bounds(keys_df: DataFrame, shards: int) -> np.ndarray:
    """Estimate the inclusive upper key bound of every shard except the last.

    The sample size scales with the number of shards, not the number of rows.
    """
    fraction = min(1.0, _SAMPLED_KEYS_PER_SHARD * shards / max(keys_df.count(), 1))
    sample = np.sort(
        keys_df.dropna().sample(fraction, seed=0).toArrow().column(0).to_numpy()
    )
    return (
        sample[(np.arange(1, shards) * len(sample) - 1) // shards]
        if len(sample)
        else sample
    )


def _blocks(
    id_type: np.dtype, block_tokens: int, rows: Iterable[Row]
) -> Iterator[tuple]:
    """Group complete documents into blocks, yielding each block's document entries and token ids."""
    entries, ids = [], bytearray()
    for _, key, packed in rows:
        length = len(packed) // id_type.itemsize
        if entries and len(ids) // id_type.itemsize + length > block_tokens:
            yield np.array(entries, _DOCUMENT_DTYPE), np.frombuffer(ids, id_type)
            entries, ids = [], bytearray()
        entries.append((key or 0, key is not None, length))
        ids += packed
    if entries:
        yield np.array(entries, _DOCUMENT_DTYPE), np.frombuffer(ids, id_type)


def _count_tokens(
    id_limit: int, shard: int, blocks: Iterator[tuple]
) -> Iterator[tuple]:
    counts = sum(np.bincount(ids, minlength=id_limit) for _, ids in blocks)
    if n_tokens := int(np.sum(counts)):
        yield counts, {shard: n_tokens}


def _merge_token_counts(left: tuple, right: tuple) -> tuple:
    return left[0] + right[0], left[1] | right[1]


def _write_shard(
    folder: str,
    frequencies: np.ndarray,
    starts: np.ndarray,
    shard: int,
    blocks: Iterator[tuple],
) -> list[tuple]:
    if (first_block := next(blocks, None)) is None:
        return []
    filename = f"shard-{shard:06d}.rans"
    start = int(starts[shard])
    codec = rans.RansCodec(frequencies)
    index_rows = []
    with files.create_file(folder, filename) as stream:
        offset = stream.write(MAGIC + _encode_frame(zlib.compress(frequencies)))
        for documents, ids in chain([first_block], blocks):
            header = (
                struct.pack(_FRAME_HEADER_FORMAT, start, len(documents))
                + documents.tobytes()
            )
            n_bytes = stream.write(_encode_frame(header + codec.encode(ids)))
            index_rows.append(
                (filename, offset, n_bytes, start, len(ids), len(documents))
            )
            offset, start = offset + n_bytes, start + len(ids)
    return index_rows


def _encode_frame(body: bytes) -> bytes:
    return struct.pack(_FRAME_HEADER_FORMAT, len(body), zlib.crc32(body)) + body


def _read_frame(stream: pa.NativeFile, offset: int, filename: str) -> bytes:
    header = stream.read_at(_FRAME_HEADER_BYTES, offset)
    if len(header) == _FRAME_HEADER_BYTES:
        length, checksum = struct.unpack(_FRAME_HEADER_FORMAT, header)
        body = stream.read_at(min(length, stream.size()), offset + _FRAME_HEADER_BYTES)
        if zlib.crc32(body) == checksum:
            return body
    raise ValueError(f"The frame at byte {offset} of {filename} fails its checksum")


def _repartition_index(index_df: DataFrame) -> DataFrame:
    # Each index row represents about a megabyte of work, so the index size must not determine parallelism.
    return index_df.repartition(get_shuffle_partitions(index_df.sparkSession)).select(
        "file", "offset"
    )


def _read_blocks(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    codec = None
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        filename = entry["file"]
        with files.open_file(f"{folder}/{filename}") as stream:
            if stream.read(len(MAGIC)) != MAGIC:
                raise ValueError(f"{filename} is no token file")
            if codec is None:
                frequency_table = zlib.decompress(
                    _read_frame(stream, len(MAGIC), filename)
                )
                codec = rans.RansCodec(np.frombuffer(frequency_table, "<u4"))
            body = _read_frame(stream, entry["offset"], filename)
        start, n_documents = struct.unpack_from(_FRAME_HEADER_FORMAT, body)
        documents = np.frombuffer(
            body, _DOCUMENT_DTYPE, n_documents, _FRAME_HEADER_BYTES
        )
        yield codec, start, documents, body[_FRAME_HEADER_BYTES + documents.nbytes :]
