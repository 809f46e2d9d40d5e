"""Write pages to WARC archives and read archives back through a chunked record table.

In both directions, payloads are represented as rows of record ID, chunk number and a bounded
number of bytes, so records of any size pass through tasks and shuffles with low memory usage.
"""

import gzip
import io
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from panelkit.functions.names import as_column
from panelkit.llm import files
from panelkit.llm.batches import SLICE_BYTES, slice_by_size
from panelkit.llm.expressions import let, text_of
from panelkit.llm.warc_format import (
    PAGE_FIELD,
    RESPONSE,
    REVISIT,
    REVISIT_PROFILE,
    base32,
    read_records,
    build_record_headers,
    write_record,
)
from panelkit.operators.joins import lookup_join
from panelkit.session import get_shuffle_partitions
from panelkit.storage import materialize, qualify_path

CHUNK_BYTES = 2**16
CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_number": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.string(),
        "chunk_number": pa.int64(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "end_offset": pa.int64(),
        "digest": pa.string(),
    }
)

_ROWS_PER_BATCH = 2000
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    date: datetime | None = None,
    gzip_level: int = 3,
    key_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per page and one archive per partition, and return the archive listing.

    ``folder`` must be unused. The payload is the UTF-8 encoded HTML, or empty if the HTML is null.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest key becomes the response record, and the others become revisit records that refer to
    it and store no payload.

    Null keys sort last, and ties are broken by the smallest record ID. Rows with the same key, URL
    and HTML produce identical records. A null or empty URL is written as ``about:blank``, and
    characters that are invalid in a URI are percent-encoded.
    """
    spark = pages.sparkSession
    folder = files.resolve_empty_folder(spark, folder)
    payloads = pages.select(
        as_column(key_col).cast("long").alias("page_id"),
        text_of(url_col).alias("url"),
        text_of(html_col).cast("binary").alias("payload"),
    )
    # Archives declare SHA-1 digests, but SHA-1 has known collisions, so deduplicate on SHA-256.
    payloads = payloads.withColumn("content", F.sha2("payload", 256))
    payloads = payloads.withColumn("record_id", _record_id("page_id", "url", "content"))
    original_id = F.min(F.struct(F.col("page_id").isNull(), "page_id", "record_id"))[
        "record_id"
    ]
    originals = materialize(
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(original_id.alias("original"), F.count("*").alias("pages"))
        .where(F.col("pages") > 1)
    )
    refers_to = F.nullif(F.col("original"), F.col("record_id"))
    records = lookup_join(payloads, originals.drop("pages"), ["content"]).select(
        "record_id",
        "page_id",
        "url",
        refers_to.alias("refers_to"),
        F.length("payload").alias("payload_bytes"),
        F.sha1("payload").alias("sha1"),
        _split_payload(
            F.when(refers_to.isNull(), F.col("payload")).otherwise(b""), chunk_bytes
        ).alias("cut"),
    )
    chunks = records.select(
        "*",
        F.size("cut").alias("n_chunks"),
        F.posexplode_outer("cut").alias("chunk_number", "data"),
    )
    stamp = (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(_write_archive, folder, stamp, gzip_level)
    schema = "file string, n_records long, n_bytes long"
    files.write_index(chunks.drop("cut").mapInArrow(write_partition, schema), folder)
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``path``, ``n_records`` and ``n_bytes`` for each archive from ``write_archives``."""
    path = F.concat(F.lit(f"{qualify_path(spark, folder)}/"), "file").alias("path")
    return files.read_index(spark, folder).select(path, "n_records", "n_bytes")


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped archives in the ``path`` column into a chunked record table.

    Each row has its record's fields, a ``chunk_number`` and one payload chunk in ``data``.
    ``end_offset`` and ``digest`` are the running length and base32 SHA-1 of the payload, so they
    cover the full payload in the ``is_last`` row. An empty payload produces one empty chunk. A
    corrupt archive fails the job with an error that includes its path.
    """
    paths = archives.select("path").repartition(
        get_shuffle_partitions(archives.sparkSession)
    )
    return paths.mapInArrow(
        partial(_read_archives, chunk_bytes), from_arrow_schema(CHUNK_SCHEMA)
    )


def describe_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record with the ``payload_bytes`` and ``payload_digest`` computed on read.

    Revisit records take these values from the response they refer to, and report its page ID as
    ``original_page_id``. All three are null if that response is not in any of the archives.
    """
    records = materialize(
        chunks.where("is_last").drop("chunk_number", "is_last", "data")
    )
    metadata = F.struct("page_id", "end_offset", "digest")
    responses = materialize(
        records.where(F.col("record_type") == RESPONSE)
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.min(metadata).alias("original"))
    )
    is_revisit = F.col("record_type").eqNullSafe(REVISIT)
    # Spark estimates both sides from the small archive list and would broadcast without the hint.
    # Adaptive query execution handles the skew from heavily duplicated payloads.
    resolved = records.where(is_revisit).join(
        responses.hint("merge"), "refers_to", "left"
    )
    payload = F.when(is_revisit, F.col("original")).otherwise(metadata)
    return resolved.unionByName(
        records.where(~is_revisit), allowMissingColumns=True
    ).select(
        "record_id",
        "record_type",
        "url",
        "page_id",
        payload["end_offset"].alias("payload_bytes"),
        payload["digest"].alias("payload_digest"),
        F.col("original.page_id").alias("original_page_id"),
    )


def _record_id(*columns: str) -> Column:
    """Build a deterministic version 8 UUID from a hash, so task retries produce the same IDs."""
    hex_digest = F.md5(F.to_json(F.struct(*columns)))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _split_payload(payload: Column, chunk_bytes: int) -> Column:
    def split_into_chunks(data: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(chunk_bytes)
        )
        return F.transform(starts, lambda start: F.substring(data, start, chunk_bytes))

    return let(payload, split_into_chunks)


def _write_archive(
    folder: str, stamp: str, gzip_level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts = (
        part
        for batch in batches
        for part in slice_by_size(batch, pc.binary_length(batch["data"]))
    )
    chunks = chain.from_iterable(part.to_pylist() for part in parts)
    if (peeked := next(chunks, None)) is None:
        return
    filename = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
    n_records = 0
    n_bytes = 0
    with files.create_file(folder, filename) as stream:
        for first_chunk in chain([peeked], chunks):
            record_chunks = chain(
                [first_chunk], islice(chunks, first_chunk["n_chunks"] - 1)
            )
            n_bytes += write_record(
                stream,
                _build_page_headers(first_chunk, stamp),
                (c["data"] for c in record_chunks),
                gzip_level,
            )
            n_records += 1
    yield pa.record_batch(
        {"file": [filename], "n_records": [n_records], "n_bytes": [n_bytes]}
    )


def _build_page_headers(record: dict, stamp: str) -> bytes:
    is_revisit = record["refers_to"] is not None
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": stamp,
        "WARC-Target-URI": quote(record["url"], safe=_URI_SAFE_CHARS) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{base32(bytes.fromhex(record['sha1']))}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": record["refers_to"],
        PAGE_FIELD: record["page_id"],
    }
    return build_record_headers(
        fields, record["payload_bytes"], 0 if is_revisit else record["payload_bytes"]
    )


def _read_archives(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(
        batch["path"].drop_null().to_pylist() for batch in batches
    ):
        for row in _read_archive(path, chunk_bytes):
            rows.append(row | {"archive": path})
            buffered_bytes += len(row["data"])
            if buffered_bytes >= SLICE_BYTES or len(rows) == _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)


def _read_archive(path: str, chunk_bytes: int) -> Iterator[dict]:
    with files.open_file(path) as raw:
        is_gzipped = raw.size() > 1 and raw.read_at(2, 0) == b"\x1f\x8b"
        raw.seek(0)
        stream = io.BufferedReader(raw, 2**20)
        try:
            yield from read_records(
                gzip.open(stream) if is_gzipped else stream, chunk_bytes
            )
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            raise ValueError(f"{path} is damaged: {error}") from error
