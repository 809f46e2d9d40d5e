"""Check that catalog views expose the current version of each output table to SQL."""

from datetime import datetime

import pytest

from panelkit.plans.study import Study
from panelkit.sources.outputs import Outputs
from panelkit.storage import DATABASE_KEY
from tests.support import assert_rows_equal, settings


@pytest.fixture
def database(spark):
    with settings(spark, {DATABASE_KEY: "reports"}):
        yield


def test_view_returns_latest_version_and_old_versions_are_retained(
    spark, tmp_path, database
):
    schema = "year int, `a code` string, at timestamp_ntz"
    old_rows = [(2008, "01", None), (2012, "02", None)]
    new_rows = [
        (2012, ' "two"\nlines ', datetime(2018, 3, 11, 2, 30, 0, 1)),
        (2016, "007", None),
    ]
    for rows in (old_rows, new_rows):
        Outputs(spark, str(tmp_path)).write(
            "codes", spark.createDataFrame(rows, schema), ["year"]
        )
        assert_rows_equal(spark.sql("SELECT * FROM reports.codes"), rows)
    assert len(list(tmp_path.glob("codes/*/_SUCCESS"))) == 2


def test_view_reflects_schema_change_and_ignores_failed_write(
    spark, tmp_path, database
):
    outputs = Outputs(spark, str(tmp_path))
    outputs.write("numbers", spark.range(2))
    outputs.write("numbers", spark.range(1).selectExpr("'one' AS word", "id"))
    with pytest.raises(Exception, match="broken"):
        outputs.write(
            "numbers", spark.range(1).selectExpr("int(raise_error('broken')) AS id")
        )
    assert_rows_equal(spark.table("reports.numbers"), [("one", 0)])


def test_restarted_study_registers_views_for_reused_tables(spark, tmp_path):
    def run_study(num_rows):
        Study(spark, str(tmp_path), [], num_rows).write(
            "stage", lambda: spark.range(num_rows)
        )

    run_study(3)
    assert not spark.catalog.tableExists("studies.stage")
    with settings(spark, {DATABASE_KEY: "studies"}):
        for num_rows in (3, 3, 2):
            run_study(num_rows)
            assert spark.table("studies.stage").count() == num_rows
