import json
from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from panelkit.operators.columns import MissingColumnsError
from panelkit.sources.catalog import SCHEMAS, load
from panelkit.sources.delimited import (
    CP1252,
    UTF8,
    csv_writer,
    read_csv,
    read_csv_inferred,
)
from panelkit.sources.json_lines import (
    read_json_lines,
    scan_json_lines,
    write_json_lines,
)
from panelkit.sources.outputs import Outputs
from tests.support import assert_rows_equal, read_report

# Synthetic strings that a misconfigured CSV dialect would split, trim or unescape.
EDGE_CASE_STRINGS = [
    "007",
    " padded ",
    "\t",
    "NA",
    'say "hi", ok',
    '"',
    "back\\slash\\",
    "#1",
    "é–€",
]
EDGE_CASE_STRINGS += ["two\nlines", "two\r\nlines", "return\ronly", "\n"]


@pytest.mark.parametrize("encoding", [UTF8, CP1252])
def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path, encoding):
    df = spark.createDataFrame(
        [(t, i, t) for i, t in enumerate([*EDGE_CASE_STRINGS, None])],
        "a string, id int, z string",
    )
    csv_writer(df, encoding).save(f"{tmp_path}/t")
    assert_rows_equal(read_csv(spark, f"{tmp_path}/t", df.schema, encoding), df)


def test_csv_writer_encodes_output_as_cp1252(spark, tmp_path):
    df = spark.createDataFrame([("é€Ł\U0001f600\x81",)], "text string").coalesce(1)
    csv_writer(df, CP1252).save(f"{tmp_path}/t")
    [file] = (tmp_path / "t").glob("*.csv")
    assert file.read_bytes() == "text\né€???\n".encode("cp1252")


def test_read_csv_selects_by_name_and_rejects_invalid_values_unless_lenient(
    spark, tmp_path
):
    (tmp_path / "t.csv").write_text(
        'skipped,count,code\nx,12,007\nx,NA,NA\nx,,""\nx,many,1\n'
    )
    path = f"{tmp_path}/t.csv"
    schema = StructType.fromDDL("code string, count int")
    df = read_csv(spark, path, schema, lenient=True, line_breaks=False)
    assert_rows_equal(df, [("007", 12), ("NA", None), (None, None), ("1", None)])
    with pytest.raises(Exception, match="count in .* holds the unreadable cell many"):
        read_csv(spark, path, schema).collect()
    with pytest.raises(MissingColumnsError, match="total"):
        read_csv(spark, path, schema.add("total", "integer"))


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("a int, b int")).collect()


def test_schema_inference_keeps_text_columns_as_strings(spark, tmp_path):
    (tmp_path / "1.csv").write_text(
        "zip,income,id\n00017,0.30000000000000004,1\nNA,NA,2\n"
    )
    (tmp_path / "2.csv").write_text('zip,income,id\n,,3\n"",7,4\n')
    df = read_csv_inferred(spark, str(tmp_path), key="id", text_columns=["zip"])
    assert df.dtypes == [("id", "int"), ("zip", "string"), ("income", "double")]
    expected = [(1, "00017", 0.1 + 0.2), (2, None, None), (3, None, None), (4, None, 7)]
    assert_rows_equal(df, expected, tolerance=0)
    with pytest.raises(MissingColumnsError, match="person"):
        read_csv_inferred(spark, str(tmp_path), key="person")


def test_overwrite_replaces_only_target_table(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    outputs.write("other", spark.range(1))
    outputs.write(
        "by_year",
        spark.createDataFrame([(2008, 1), (2012, 2)], ["year", "x"]),
        ["year"],
    )
    outputs.write(
        "by_year", spark.createDataFrame([(2016, 3)], ["year", "x"]), ["year"]
    )
    assert_rows_equal(read_report(spark, tmp_path, "by_year"), [(3, 2016)])
    assert_rows_equal(read_report(spark, tmp_path, "other"), [(0,)])


def test_failed_write_preserves_table_and_unrelated_files(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    outputs.write("table", spark.range(1))
    (tmp_path / "table" / "notes.txt").write_text("not ours")
    with pytest.raises(Exception, match="broken"):
        outputs.write(
            "table", spark.range(1).selectExpr("int(raise_error('broken')) AS id")
        )
    assert_rows_equal(read_report(spark, tmp_path, "table"), [(0,)])
    assert (tmp_path / "table" / "notes.txt").exists()


def test_json_round_trip_preserves_nested_fields_and_microseconds(spark, tmp_path):
    records = [
        (datetime(2018, 3, 11, 2, 30, 0, 1), ([1.5, None],), text)
        for text in EDGE_CASE_STRINGS
    ]
    schema = "at timestamp_ntz, point struct<coordinates: array<double>>, text string"
    df = spark.createDataFrame([*records, (None, None, None)], schema)
    write_json_lines(df, f"{tmp_path}/feed")
    assert_rows_equal(read_json_lines(spark, f"{tmp_path}/feed", df.schema), df)


@pytest.mark.parametrize(
    "table", ["county_census", "county_returns", "credit_records", "funding_projects"]
)
def test_loads_source_from_csv(spark, tiny_data_dir, tmp_path, table):
    original_df = load(spark, tiny_data_dir, table)
    csv_writer(original_df.select(*reversed(original_df.columns))).save(
        f"{tmp_path}/{table}.csv"
    )
    csv_df = load(spark, str(tmp_path), table)
    assert csv_df.schema == SCHEMAS[table]
    assert_rows_equal(csv_df, original_df, tolerance=0)


def test_load_error_identifies_missing_source_or_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="county_list"):
        load(spark, str(tmp_path), "county_list")
    spark.createDataFrame([("01",)], ["fips_code"]).write.parquet(
        f"{tmp_path}/county_list.parquet"
    )
    with pytest.raises(MissingColumnsError, match="area_name"):
        load(spark, str(tmp_path), "county_list")


def test_every_json_line_is_parsed_or_flagged_invalid(spark, tmp_path):
    # Synthetic lines, most of them deliberately invalid.
    expected_errors = {
        '{"incident_id": 1, "incident_date": "2018-03-11T02:30:00"}': None,
        "{}": None,
        '{"incident_id": 2, "geo_point": {"coordinates": [1, 2]}': "malformed",
        '{"incident_id": 3} {"incident_id": 4}': "malformed",
        '{"incident_id": "five"}': "malformed",
        '[{"incident_id": 6}]': "malformed",
        "null": "malformed",
        '{"incident_id": 7, "incident_date": "2018-02-30T00:00:00"}': "bad_time",
        '{"incident_id": 8, "updated_on": "unknown"}': "bad_time",
    }
    (tmp_path / "incidents.json").write_text("\n\n".join(expected_errors))
    lines_df = scan_json_lines(
        spark, f"{tmp_path}/incidents.json", SCHEMAS["incidents"]
    )
    assert dict(lines_df.select("line", "problem").collect()) == expected_errors
    layout = {"optional_fields": SCHEMAS["incidents"].names[3:]}
    (tmp_path / "layout.json").write_text(json.dumps(layout))
    with pytest.raises(
        Exception, match="incidents.json holds a line that is malformed"
    ):
        load(spark, str(tmp_path), "incidents").filter("incident_id = 1").collect()


def test_load_uses_time_formats_from_layout(spark, tmp_path):
    columns = SCHEMAS["funding_projects"].names
    date_pairs = "4/14/13,3/11/2018 2:30", "1/2/69,2013-05-06"
    lines = ["," * (len(columns) - 2) + pair for pair in date_pairs]
    (tmp_path / "funding_projects.csv").write_text(
        "\n".join([",".join(columns), *lines])
    )
    with pytest.raises(Exception, match="unreadable cell 4/14/13"):
        load(spark, str(tmp_path), "funding_projects").collect()
    (tmp_path / "layout.json").write_text(
        '{"time_formats": ["M/d/yy", "M/d/yyyy H:mm"]}'
    )
    assert load(spark, str(tmp_path), "funding_projects").select(
        *columns[-2:]
    ).collect() == [
        (datetime(2013, 4, 14), datetime(2018, 3, 11, 2, 30)),
        (datetime(1969, 1, 2), datetime(2013, 5, 6)),
    ]


def test_read_returns_only_latest_table_version(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    for rows in ([("01", 2008), ("02", 2012)], [("03", 2012), (None, 2016)]):
        outputs.write(
            "codes", spark.createDataFrame(rows, "code string, year int"), ["year"]
        )
    outputs = Outputs(spark, str(tmp_path))
    assert_rows_equal(
        outputs.read("codes", StructType.fromDDL("code string, year int")), rows
    )
    assert_rows_equal(outputs.read("codes"), [("03", "2012"), (None, "2016")])
