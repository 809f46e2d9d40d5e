"""Ingestion tests on hand-written files. All records are synthetic, many deliberately malformed."""

import gzip
import json
import os
from datetime import datetime

import pytest

from panelkit.operators.columns import MissingColumnsError
from panelkit.plans.incidents.feed import ingest_json, load_deliveries, quarantine_feed
from panelkit.plans.incidents.study import incident_study_run
from panelkit.plans.projects.labels import ingest_dates
from panelkit.sources.catalog import load
from panelkit.sources.drift import require_fields
from panelkit.sources.json_lines import write_json_lines
from panelkit.sources.outputs import Outputs
from panelkit.storage import read_table
from tests.support import assert_rows_equal, create_source_df

MAY_TIMESTAMP = "2018-05-01T10:00:00"


def to_json_lines(*records):
    return "\n".join(r if isinstance(r, str) else json.dumps(r) for r in records)


@pytest.fixture
def areas(spark):
    return create_source_df(
        spark, "community_areas", [{"area_numbe": "1", "community": "NORTH"}]
    )


def test_schema_is_validated_per_delivery(spark, areas, tmp_path, any_size):
    feed_dir = tmp_path / "a feed+"
    output_dir = f"{tmp_path}/out"
    valid_record = {"incident_date": MAY_TIMESTAMP, "ward": "1"}
    for subdir in ("renamed", "month=good/late"):
        (feed_dir / subdir).mkdir(parents=True)
    (feed_dir / "renamed/1.json").write_text(
        to_json_lines({"Incident_Date": MAY_TIMESTAMP, "x": {"ward": "1"}}, "{cut")
    )
    (feed_dir / "month=good/1.json").write_text(
        to_json_lines(valid_record, valid_record, "", {"note": 1}, '{"ward": ')
    )
    (feed_dir / "month=good/late/2.json").write_text('{"note": 1, "note": 2}')
    null_ward_json = to_json_lines({"incident_date": "2016-01-01", "ward": None})
    (feed_dir / "old +1.json.gz").write_bytes(gzip.compress(null_ward_json.encode()))

    report_df = load_deliveries(
        spark, str(feed_dir), areas, list(valid_record), output_dir=output_dir
    )
    expected = [
        ("renamed", "incident_date", "missing", 0, 2, True, 0),
        ("renamed", "ward", "missing", 0, 2, True, 0),
        ("renamed", "Incident_Date", "unknown", 1, 2, True, 0),
        ("renamed", "x", "unknown", 1, 2, True, 0),
        ("good", "incident_date", "present", 2, 5, False, 2),
        ("good", "ward", "present", 2, 5, False, 2),
        ("good", "note", "unknown", 2, 5, False, 2),
        ("old +1", "incident_date", "present", 1, 1, False, 0),
        ("old +1", "ward", "present", 1, 1, False, 0),
    ]
    assert_rows_equal(report_df, expected)
    outputs = Outputs(spark, output_dir)
    stored_df = read_table(spark, f"{output_dir}/incident_reports")
    assert_rows_equal(
        outputs.read("refused_deliveries"), [("renamed", "incident_date,ward")]
    )
    assert_rows_equal(outputs.read("unreadable_lines").select("line"), [('{"ward": ',)])
    assert_rows_equal(stored_df.select("delivery", "ward"), [("good", "1")] * 2)


def test_feed_without_deliveries_returns_empty_report(spark, areas, tmp_path):
    assert load_deliveries(spark, str(tmp_path), areas).isEmpty()


def test_require_fields_accepts_empty_feed_or_field_in_any_record(spark, tmp_path):
    require_fields(spark, str(tmp_path), ["a"])
    (tmp_path / "feed.json").write_text(to_json_lines(*[{"a": 1}] * 3000, {"b": 2}))
    require_fields(spark, str(tmp_path), ["a", "b"])
    with pytest.raises(MissingColumnsError, match="fields c, A$"):
        require_fields(spark, str(tmp_path), ["b", "c", "A"])


def test_feed_with_renamed_field_is_rejected_before_writing(
    spark, areas, tiny_data_dir, tmp_path
):
    input_dir = str(tmp_path)
    feed_path = f"{tmp_path}/incidents.json"
    output_dir = f"{tmp_path}/out"
    incidents_df = load(spark, tiny_data_dir, "incidents")
    write_json_lines(incidents_df.withColumnRenamed("incident_date", "date"), feed_path)
    entry_points = (
        lambda: incident_study_run(spark, input_dir, output_dir),
        lambda: ingest_json(spark, feed_path, areas, output_dir=output_dir),
        lambda: load(spark, input_dir, "incidents"),
    )
    for entry_point in entry_points:
        with pytest.raises(MissingColumnsError, match="fields incident_date$"):
            entry_point()
    assert not os.path.exists(output_dir)

    (tmp_path / "layout.json").write_text('{"optional_fields": ["incident_date"]}')
    null_date_df = load(spark, input_dir, "incidents").filter("incident_date IS NULL")
    assert null_date_df.count() == incidents_df.count()


def test_quarantine_feed_assigns_one_outcome_per_line(spark, tmp_path):
    invalid_lines = {
        '{"incident_id": 2, "incident_date": "2018-02-30"': "malformed",
        '{"incident_id": 3, "incident_date": "2018-02-30"}': "bad_time",
        '{"incident_id": 4, "incident_date": "2018"}': "bad_time",
    }
    valid_record = {"incident_id": 1, "incident_date": MAY_TIMESTAMP}
    (tmp_path / "feed.json").write_text(
        to_json_lines(valid_record, valid_record, *invalid_lines, {"incident_id": 5})
    )
    counts_df = quarantine_feed(
        spark, f"{tmp_path}/feed.json", output_dir=f"{tmp_path}/out"
    )
    expected = [
        ("malformed", 1, None),
        ("bad_time", 2, 2),
        ("no_date", 1, 1),
        ("loaded", 2, 1),
    ]
    assert_rows_equal(counts_df, [*expected, ("out_of_range", 0, 0)])
    rejected_df = Outputs(spark, f"{tmp_path}/out").read("unreadable_lines")
    assert dict(rejected_df.select("line", "problem").collect()) == invalid_lines
    loaded_df = read_table(spark, f"{tmp_path}/out/loaded_incidents")
    assert_rows_equal(
        loaded_df.select("incident_id", "incident_date"),
        [(1, datetime(2018, 5, 1, 10))] * 2,
    )


def test_partial_and_invalid_dates_are_nulled_and_reported(spark, tmp_path):
    invalid_dates = {
        "year": "2013",
        "month": "2013-04",
        "serial": "41378",
        "leap": "2/30/13",
    }
    funded_dates = {
        "slow": "3/4/2013 0:00",
        "quick": "2013-03-03T23:59:59",
        "open": "",
    } | invalid_dates
    csv_lines = (
        f"{project_id},1/2/13,{funded_date}"
        for project_id, funded_date in funded_dates.items()
    )
    (tmp_path / "p.csv").write_text(
        to_json_lines("projectid,date_posted,datefullyfunded", *csv_lines)
    )
    projects_df = ingest_dates(spark, f"{tmp_path}/p.csv", output_dir=f"{tmp_path}/out")
    expected = [
        ("slow", datetime(2013, 3, 4), False, 1),
        ("quick", datetime(2013, 3, 3, 23, 59, 59), False, 0),
        ("open", None, False, 0),
        *((project_id, None, True, 0) for project_id in invalid_dates),
    ]
    assert_rows_equal(
        projects_df.select("projectid", "datefullyfunded", "bad_date", "target"),
        expected,
    )
    report_df = Outputs(spark, f"{tmp_path}/out").read("unreadable_dates")
    assert_rows_equal(
        report_df,
        [
            (project_id, "datefullyfunded", text)
            for project_id, text in invalid_dates.items()
        ],
    )
