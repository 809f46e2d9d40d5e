from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from panelkit.llm.pinned import ADDRESS, PinnedTexts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, settings

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(None, "same")] * 3,
    *((7, random_text(n, n)) for n in range(60)),
]


def with_odd_lengths(pinned):
    """Attach the text length to rows where it is odd, passing the lengths through a shuffle first."""
    lengths = pinned.rows.select(ADDRESS, F.length("text").alias("length")).repartition(
        5
    )
    return pinned.beside(lengths.filter("length % 2 = 1"))


def assert_lengths(result):
    expected = [
        (key, text, len(text) if len(text or "") % 2 else None) for key, text in ROWS
    ]
    assert_rows_equal(result.select("row.doc_id", "row.text", "length"), expected)


def test_attaches_results_without_shuffling_file_backed_rows(spark, tmp_path):
    with_clashing_columns(make_documents(spark, ROWS)).repartition(4).write.parquet(
        f"{tmp_path}/docs"
    )
    # Splits this small leave most partitions empty, and later passes would plan different splits.
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        pinned = PinnedTexts(spark.read.parquet(f"{tmp_path}/docs"))
    result = with_odd_lengths(pinned)
    assert_lengths(result)
    assert (
        "Exchange" not in get_physical_plan(result)
        and b"FileScanRDD" in result.rdd.toDebugString()
    )


def test_materializes_rows_with_nondeterministic_order(spark):
    random_key = F.expr("java_method('java.util.UUID', 'randomUUID')")
    docs = (
        make_documents(spark, ROWS)
        .withColumn("lot", random_key)
        .sortWithinPartitions("lot")
    )
    assert_lengths(with_odd_lengths(PinnedTexts(docs)))


def test_preserves_columns_of_any_type(spark):
    schema = "body string, day date, at timestamp_ntz, price decimal(9, 2), tags map<int, binary>"
    row = (
        "abc",
        date(2018, 3, 11),
        datetime(2018, 3, 11, 2, 30),
        Decimal("1.50"),
        {1: b"\xff"},
    )
    docs = spark.createDataFrame([row, (None,) * 5], schema)
    assert_rows_equal(with_odd_lengths(PinnedTexts(docs, "body")).select("row.*"), docs)


def test_empty_input_returns_all_columns(spark):
    result = with_odd_lengths(PinnedTexts(make_documents(spark, [])))
    assert result.columns == [ADDRESS, "row", "text", "length"] and result.isEmpty()


def test_fails_if_file_changes_between_passes(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("one\nfour\n")
    result = with_odd_lengths(PinnedTexts(spark.read.text(str(tmp_path)), "value"))
    (tmp_path / "lines.txt").write_text("four\none\n")
    with pytest.raises(Exception, match="changed while"):
        result.collect()
