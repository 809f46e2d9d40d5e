import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from panelkit.cli import main
from panelkit.sources.catalog import SCHEMAS
from panelkit.sources.layout import Layout
from panelkit.streaming import intake
from panelkit.streaming.feed import read_feed
from panelkit.streaming.incidents import maintain_current_incidents
from panelkit.streaming.intake import Intake
from tests.support import assert_rows_equal

REQUIRED_FIELDS = ("incident_id", "incident_date", "updated_on")
LAYOUT = Layout(
    optional_fields=[n for n in SCHEMAS["incidents"].names if n not in REQUIRED_FIELDS]
)


def line(incident_id, **overrides):
    fields = dict(
        zip(
            REQUIRED_FIELDS, (incident_id, "2018-07-02T15:00:00", "2019-01-01T00:00:00")
        )
    )
    return json.dumps(
        {name: value for name, value in (fields | overrides).items() if value}
    )


@pytest.fixture
def deliver(tmp_path):
    def write_feed_file(name, *lines):
        (file := tmp_path / "feed" / name).parent.mkdir(parents=True, exist_ok=True)
        file.write_text("\n".join(lines))
        return f"{tmp_path}/feed"

    return write_feed_file


def with_source_basename(df):
    return df.withColumn("source_file", F.substring_index("source_file", "/", -1))


def test_files_are_validated_independently_and_corrected_file_is_ingested(
    spark, deliver, tmp_path
):
    ingestor = Intake(spark, "incidents", f"{tmp_path}/gate")
    output_dir = f"{tmp_path}/live"
    assert ingestor.read().isEmpty() and ingestor.read("files").isEmpty()
    # Synthetic bad records: a truncated line, an invalid date and a renamed field.
    deliver("a.json", line(1), line(2)[:-1], line(3, incident_date="2018-02-30"), "")
    deliver("b.json", line(4, incident_date=None, date="2018-07-02"))
    deliver("empty.json")
    feed_dir = deliver("july/c.json", line(5, note="new"), line(6, incident_date=None))
    ingestor.admit(feed_dir, LAYOUT)
    expected_files = [("a.json", 3, None, 2, 1), ("b.json", 1, "incident_date", 0, 0)]
    assert_rows_equal(
        with_source_basename(ingestor.read("files")),
        [*expected_files, ("c.json", 2, None, 0, 2)],
    )
    unknown_df = (
        with_source_basename(ingestor.read("fields"))
        .filter("field_status = 'unknown'")
        .drop("field_status")
    )
    assert_rows_equal(unknown_df, [("b.json", "date", 1, 1), ("c.json", "note", 1, 2)])
    assert_rows_equal(
        ingestor.read("unreadable_lines").select("problem"),
        [("malformed",), ("bad_time",)],
    )

    ingestor.admit(deliver("b-mended.json", line(4)), LAYOUT)
    current_df = maintain_current_incidents(ingestor.feed(), output_dir)
    assert_rows_equal(current_df, ingestor.read())
    assert sorted(row.incident_id for row in current_df.collect()) == [1, 4, 5, 6]


def test_batch_is_ingested_exactly_once_despite_crash_before_or_after_publish(
    spark, deliver, tmp_path, monkeypatch
):
    ingestor = Intake(spark, "incidents", f"{tmp_path}/gate")
    original_reveal = intake.reveal
    feed_dir = deliver("a.json", line(1))
    for published in (False, True):

        def failing_reveal(*args, published=published):
            if published:
                original_reveal(*args)
            raise OSError("crashed before the batch was committed")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(intake, "reveal", failing_reveal)
            ingestor.admit(feed_dir, LAYOUT)
        assert ingestor.read().count() == published
    ingestor.admit(feed_dir, LAYOUT)
    assert ingestor.read().count() == ingestor.read("files").count() == 1


def test_malformed_line_fails_stream_without_intake_validation(
    spark, deliver, tmp_path
):
    stream_df = read_feed(
        spark, "incidents", deliver("a.json", line(1)[:-1]), file_format="json"
    )
    with pytest.raises(StreamingQueryException, match="malformed"):
        maintain_current_incidents(stream_df, f"{tmp_path}/live")


def test_admit_command_enforces_required_fields_from_layout(
    spark, deliver, tmp_path, capsys
):
    optional_fields = [name for name in LAYOUT.optional_fields if name != "ward"]
    (tmp_path / "layout.json").write_text(
        json.dumps({"optional_fields": optional_fields})
    )
    path_args = ["--feed", deliver("a.json", line(1)), "--output", f"{tmp_path}/gate"]
    main(["admit", "incidents", "--data", str(tmp_path), *path_args])
    assert "|ward " in capsys.readouterr().out
