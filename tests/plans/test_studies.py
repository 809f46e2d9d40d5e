import os

import pytest
from panelkit.plans.incidents import sql as incident_sql
from panelkit.plans.incidents.study import incident_study_run
from panelkit.plans.study import Study
from panelkit.sources.catalog import load
from panelkit.sources.json_lines import write_json_lines
from panelkit.storage import read_table
from tests.plans.test_against_sql import STATEMENTS
from tests.support import assert_matches_sql


def test_stage_is_recomputed_only_when_input_or_settings_change(spark, tmp_path):
    build_calls = []

    def run_study(num_rows, setting, partitions=1):
        source_df = spark.range(num_rows, numPartitions=partitions)
        study = Study(spark, str(tmp_path), [source_df], setting)
        study.run(
            {"copy": lambda: build_calls.append((num_rows, setting)) or source_df}
        )
        return study.summary(total="id", absent="other").collect()

    assert (
        run_study(3, "a") == run_study(3, "a", partitions=2) == [("copy", 3, 3, None)]
    )
    assert run_study(0, "a") == run_study(0, "b") == [("copy", 0, 0, None)]
    assert run_study(3, "a") == [("copy", 3, 3, None)]
    assert build_calls == [(3, "a"), (0, "a"), (0, "b"), (3, "a")]


def test_incident_study_writes_all_reports_despite_malformed_input(
    spark, tiny_data_dir, tmp_path
):
    for name in ("community_areas", "block_group_shapes", "block_group_census"):
        os.symlink(f"{tiny_data_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    write_json_lines(
        load(spark, tiny_data_dir, "incidents"), f"{tmp_path}/incidents.json"
    )
    # Add a synthetic truncated JSON line.
    (tmp_path / "incidents.json/late.json").write_text('{"incident_id": 1, "ward"')

    rows = incident_study_run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    stages = {row.stage: row for row in rows}
    assert len(stages) == 13 and stages["incident_ingest"].control_total is None
    assert (
        stages["enrichment_loss_audit"].control_total
        == stages["incident_ingest"].row_count
    )
    for stage in stages:
        statement = STATEMENTS.get(stage, incident_sql.REPORTS)
        assert_matches_sql(
            read_table(spark, f"{tmp_path}/out/{stage}"), statement, tiny_data_dir
        )
    ((source_file, _, problem),) = read_table(
        spark, f"{tmp_path}/out/unreadable_lines"
    ).collect()
    assert source_file.endswith("late.json") and problem == "malformed"
