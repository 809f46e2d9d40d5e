"""Check that large files parse to the same records regardless of input split boundaries."""

import csv
import gzip
import io
import json
import random
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelkit.plans.counties.shapes import load_collection
from panelkit.sources import records
from panelkit.sources.catalog import load
from panelkit.sources.delimited import CP1252, read_csv, read_csv_inferred, scan_csv
from panelkit.sources.geojson import scan_collections
from panelkit.sources.outputs import Outputs
from panelkit.sources.quoting import CsvRecordGrammar, JsonArrayGrammar
from tests.sources.test_files import EDGE_CASE_STRINGS
from tests.sources.test_geojson import HOLE, EXTERIOR_RING, feature
from tests.support import assert_rows_equal, get_physical_plan, settings

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

JSON_SYNTAX_TEXT = st.lists(st.sampled_from([*'{}[],"\\: é', '"features":['])).map(
    "".join
)
JSON_VALUES = st.recursive(
    st.none() | st.integers() | JSON_SYNTAX_TEXT,
    lambda inner: st.lists(inner)
    | st.dictionaries(st.just("features") | JSON_SYNTAX_TEXT, inner),
    max_leaves=8,
)


def parse_random_splits(grammar, text, rng):
    """Parse random splits using only the preceding state; return the records and final state."""
    splits = [""]
    for line in text.removesuffix(grammar.separator).split(grammar.separator):
        splits[-1] += line + grammar.separator
        splits += [""] * (rng.random() < 0.5)
    parsed = []
    pending = b""
    state = grammar.guesses[0]
    for split in map(str.encode, filter(None, splits)):
        starts, ends, tail_start, end_state = grammar.cut(
            np.frombuffer(split, np.uint8), state
        )
        for start, end in zip(starts, ends):
            parsed = [*parsed, (pending + split[start:end]).decode()]
            pending = b""
        pending += b"" if tail_start is None else split[tail_start:]
        transitions = grammar.advance(np.frombuffer(split, np.uint8), grammar.guesses)
        assert (state := grammar.follow(state, transitions)) == end_state
    return parsed + [pending.decode()] * bool(pending), state


@given(st.text('a,""\n\n', min_size=1), st.randoms())
def test_csv_grammar_matches_sequential_csv_reader(text, rng):
    parsed, _ = parse_random_splits(CsvRecordGrammar(), text, rng)
    expected = csv.reader(io.StringIO(text.removesuffix("\n") + "\n"))
    assert [next(csv.reader([record])) for record in parsed] == list(
        filter(None, expected)
    )


@given(st.lists(JSON_VALUES), JSON_VALUES, st.sampled_from([None, 1]), st.randoms())
def test_json_array_grammar_matches_json_parser(elements, other, indent, rng):
    grammar = JsonArrayGrammar("features")
    members = {'"features': [other], "features": elements}
    text = json.dumps(
        members | {"z": {"features": [other]}}, indent=indent, ensure_ascii=False
    )
    parsed, final_state = parse_random_splits(grammar, text, rng)
    assert list(map(json.loads, parsed)) == elements and grammar.is_whole(final_state)
    truncated = text[: rng.randrange(1, len(text))]
    assert not grammar.is_whole(parse_random_splits(grammar, truncated, rng)[1])


def write_csv(path, rows, line_ending="\n", encoding="utf-8"):
    def quote_field(text):
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text
        )

    lines = (
        ",".join(quote_field(str(value or "")) for value in row) + line_ending
        for row in rows
    )
    path.write_bytes("".join(lines).encode(encoding))
    return str(path)


@pytest.mark.parametrize("split_bytes", [301, 2**20])
def test_record_numbers_follow_file_order_across_partitions(
    spark, tmp_path, split_bytes
):
    # Synthetic field values that resemble records or the header, or span several splits.
    texts = [*EDGE_CASE_STRINGS, None, "x\nid,a,z\n7,8,9\n"]
    texts += ["漢😀\x00\ufeff\uffff\ufffe1" * 9, '"",\n' * 200]
    rows = [
        (str(i), random.Random(i).choice(texts), t) for i, t in enumerate(texts * 2, 1)
    ]
    path = write_csv(tmp_path / "one file.csv", [("id", "a", "z"), *rows])
    with settings(spark, {MAX_PARTITION_BYTES_KEY: str(split_bytes)}):
        scanned_df = scan_csv(spark, path).withColumn(
            "record_file", F.spark_partition_id()
        )
    actual = sorted(scanned_df.collect(), key=lambda row: row.record_no)
    assert [row[1:] for row in actual] == [
        (record_no, *row) for record_no, row in enumerate(rows)
    ]
    assert (len({row[0] for row in actual}) > 4) == (split_bytes < 1000)


def run_passthrough_worker(batches):
    """Run the split worker on batches of lines with a passthrough mapper and return its output."""

    def passthrough(split, chunks):
        return (
            pa.record_batch({"split": [split[1]], "text": [chunk.tobytes()]})
            for chunk in chunks
        )

    stub_df = SimpleNamespace(mapInArrow=lambda func, schema: func(batches))
    return records._map_splits(stub_df, passthrough, "split long, text binary")


def test_worker_consumes_all_input_with_bounded_memory_before_yielding():
    def make_line(seed):
        return random.Random(seed).randbytes(2**20)

    input_batches = (
        pa.record_batch({"file": ["f"], "at": [i // 20], "line": [make_line(i)]})
        for i in range(60)
    )
    output_batches = run_passthrough_worker(input_batches)
    # Arrow imports pandas when it builds its first array; exclude that from the memory measurement.
    pa.array([0])
    arrow_baseline = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        first_batch = next(output_batches)
        used_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - arrow_baseline
        )
    finally:
        tracemalloc.stop()
    assert sum(1 for _ in input_batches) == 0 and used_bytes < 10 * 2**20
    actual = pa.Table.from_batches([first_batch, *output_batches]).to_pylist()
    assert actual == [{"split": i // 20, "text": make_line(i)} for i in range(60)]


def test_worker_yields_nothing_for_empty_input():
    assert list(run_passthrough_worker(iter([]))) == []


@pytest.mark.parametrize(
    "ending, encoding", [("\n", "UTF-8"), ("\r\n", CP1252), ("\r", CP1252)]
)
def test_split_read_matches_unsplit_read(spark, tmp_path, ending, encoding):
    rows = [(text, i, text) for i, text in enumerate(EDGE_CASE_STRINGS * 3, 1)]
    path = write_csv(tmp_path / "t.csv", [("a", "id", "z"), *rows], ending, encoding)
    with open(path, "a", newline="") as file:
        file.write(
            ending.join(["", '5" pipe,97,x', "short,98", 'last,99,"never\nclosed'])
        )
    schema = StructType.fromDDL("z string, id int, a string")
    unsplit_df = read_csv(spark, path, schema, encoding)
    with settings(
        spark,
        {
            MAX_PARTITION_BYTES_KEY: "150",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
        },
    ):
        split_df = read_csv(spark, path, schema, encoding)
        assert_rows_equal(split_df, unsplit_df)
    assert "MapInArrow" in get_physical_plan(
        split_df
    ) and "MapInArrow" not in get_physical_plan(unsplit_df)


def test_types_are_inferred_from_all_splits(spark, tmp_path):
    rows = [("007", i, "two\nlines", i, "NA") for i in range(1, 40)]
    rows += [("NA", 0.5, None, 2**40, "2013-04-14")]
    path = write_csv(tmp_path / "t.csv", [("zip", "x y", "note", "id", "day"), *rows])
    unsplit_df = read_csv_inferred(spark, path, "id", ["zip"])
    with settings(spark, {MAX_PARTITION_BYTES_KEY: "200"}):
        split_df = read_csv_inferred(spark, path, "id", ["zip"])
    assert split_df.dtypes == unsplit_df.dtypes and split_df.dtypes[2] == (
        "x y",
        "double",
    )
    assert_rows_equal(split_df, unsplit_df)


def test_split_read_preserves_hive_partition_values(spark, tmp_path):
    rows = [(i, f"line {i}\nof two") for i in range(1, 30)]
    partition_values = {"01": "01", "02": "02", "__HIVE_DEFAULT_PARTITION__": None}
    for state in partition_values:
        (
            partition_dir := tmp_path / f"state={state}" / "year=2016" / "kind=a b%2Fc"
        ).mkdir(parents=True)
        write_csv(partition_dir / "t.csv", [("id", "note"), *rows])
    expected = [
        (*row, state, 2016, "a b/c")
        for row in rows
        for state in partition_values.values()
    ]
    schema = StructType.fromDDL(
        "id int, note string, state string, year int, kind string"
    )
    assert_rows_equal(read_csv(spark, str(tmp_path), schema), expected)
    with settings(spark, {MAX_PARTITION_BYTES_KEY: "300"}):
        split_df = read_csv(spark, str(tmp_path), schema)
        inferred_df = read_csv_inferred(spark, str(tmp_path), text_columns=["state"])
    assert (
        "MapInArrow" in get_physical_plan(split_df)
        and inferred_df.dtypes == split_df.dtypes
    )
    assert_rows_equal(split_df, expected)
    assert_rows_equal(inferred_df, expected)


@pytest.mark.parametrize(
    "text", [b'a,b\r"1\r",2\r\r3,4', b'a,b\r\n"1\r\n",2\r\n3,4\r\n']
)
def test_line_ending_is_detected_from_header(spark, tmp_path, text):
    (tmp_path / "old export.csv.gz").write_bytes(gzip.compress(text))
    scanned_df = scan_csv(spark, str(tmp_path)).drop("record_file")
    assert_rows_equal(scanned_df, [(0, "1\n", "2"), (1, "3", "4")])


def test_scan_csv_validates_header_and_numbers_records_per_file(spark, tmp_path):
    (tmp_path / "1.csv").write_text("\ufeffa,b\n1,2\n3,4")
    (tmp_path / "2.csv.gz").write_bytes(gzip.compress(b'a,B\n"5\n",6\n'))
    (tmp_path / "3.csv").write_text("a,b\n")
    expected = [(0, "1", "2"), (1, "3", "4"), (0, "5\n", "6")]
    assert_rows_equal(scan_csv(spark, str(tmp_path)).drop("record_file"), expected)
    (tmp_path / "4.csv").write_text("b,a\n")
    with pytest.raises(Exception, match="4.csv lacks the header"):
        scan_csv(spark, str(tmp_path)).collect()


def test_unclosed_quote_exceeding_max_record_size_raises(spark, tmp_path, monkeypatch):
    (tmp_path / "t.csv").write_text('a\n"open\n' + "more\n" * 100)
    monkeypatch.setattr(records, "MAX_RECORD_BYTES", 300)
    with settings(spark, {MAX_PARTITION_BYTES_KEY: "200"}), pytest.raises(
        ValueError, match="quote open"
    ):
        scan_csv(spark, str(tmp_path))


def test_layout_without_line_breaks_uses_native_splitting(spark, tmp_path):
    header = ("fips_code", "area_name", "unemployment_rate_2011")
    write_csv(tmp_path / "county_list.csv", [header, *[("01", "A", 1.5)] * 50])
    (tmp_path / "layout.json").write_text('{"line_breaks": false}')
    with settings(spark, {MAX_PARTITION_BYTES_KEY: "200"}):
        df = load(spark, str(tmp_path), "county_list")
        assert df.rdd.getNumPartitions() > 1 and "MapInArrow" not in get_physical_plan(
            df
        )
        assert_rows_equal(df, [("01", "A", 1.5)] * 50)


def test_single_line_collection_is_read_in_parallel(spark, tmp_path):
    # Synthetic data: a name containing JSON delimiters, and deliberately invalid elements.
    name = '}]},{"features":[\\" é'
    cases = {
        feature(1, properties={"name": name}): (
            "loaded",
            "00000001",
            name,
            [[EXTERIOR_RING]],
        ),
        feature("22", "MultiPolygon", [[HOLE]] * 30): (
            "loaded",
            "00000022",
            None,
            [[HOLE]] * 30,
        ),
        json.dumps(feature()[:30]): ("malformed", None, None, None),
        "null": ("malformed", None, None, None),
        "{id: 3}": ("malformed", None, None, None),
        feature(kind="Point"): ("unusable", None, None, None),
    }
    texts, path = [*cases] * 3, tmp_path / "map.json"
    path.write_text(
        f'{{"bbox": [0, 1], "features": [{" , ".join(texts)}], "crs": [{{}}, 1]}}'
    )
    with settings(spark, {MAX_PARTITION_BYTES_KEY: "257"}):
        df = load_collection(spark, str(path), output_dir=f"{tmp_path}/out")
    assert_rows_equal(
        df.drop("source_file"), [(i, *cases[text]) for i, text in enumerate(texts)]
    )
    assert df.select(F.spark_partition_id()).distinct().count() > 3

    reasons = (
        "not an object",
        "not an object",
        "not complete JSON",
        "not a Polygon or MultiPolygon",
    )
    expected = [
        (str(i), text, reasons[i % 6 - 2]) for i, text in enumerate(texts) if i % 6 > 1
    ]
    rejected_df = Outputs(spark, f"{tmp_path}/out").read("rejected_features")
    assert_rows_equal(rejected_df.select("feature_no", "text", "problem"), expected)


def test_truncated_collection_keeps_complete_features_and_is_reported(spark, tmp_path):
    texts = {
        "cut": '{"features": [{"id": 1}, {"id": [2',
        "empty": '{"features": [ ]}',
        "no": "[1]",
    }
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    elements_df, errors_df = scan_collections(spark, str(tmp_path))
    assert_rows_equal(
        elements_df.drop("source_file"), [(0, '{"id": 1}'), (1, '{"id": [2')]
    )
    assert sorted(row.problem.split()[-1] for row in errors_df.collect()) == [
        "cut",
        "no",
    ]
