import pytest

from panelkit.cli import main
from panelkit.plans.jobs import JOBS
from panelkit.sources.catalog import load
from panelkit.sources.json_lines import write_json_lines
from panelkit.storage import current_revision
from panelkit.streaming.jobs import STREAMS


def test_list_prints_all_jobs_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[1] for line in lines] == [*JOBS, *STREAMS]
    assert all(line.endswith(".") for line in lines)


def test_run_applies_parameters_and_writes_output(spark, tiny_data_dir, tmp_path):
    path_args = ["--data", tiny_data_dir, "--output", str(tmp_path)]
    main(
        [
            "run",
            "expanding_folds",
            *path_args,
            "--set",
            "end=2012-12-31",
            "--set",
            "window_months=3",
        ]
    )
    output_df = spark.read.parquet(
        current_revision(spark, f"{tmp_path}/expanding_folds.parquet")
    )
    assert {row.fold for row in output_df.collect()} == {0, 1, 2}


def test_stream_ingests_json_feed_into_live_table(
    spark, tiny_data_dir, tmp_path, capsys
):
    write_json_lines(load(spark, tiny_data_dir, "incidents"), f"{tmp_path}/feed")
    path_args = [
        "--feed",
        f"{tmp_path}/feed",
        "--data",
        tiny_data_dir,
        "--output",
        f"{tmp_path}/live",
    ]
    main(
        [
            "stream",
            "area_yearly_counts",
            *path_args,
            "--format",
            "json",
            "--rows",
            "1000",
        ]
    )
    assert "2018|" in capsys.readouterr().out


def test_run_rejects_unknown_parameter(tiny_data_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run", "busiest_areas", "--data", tiny_data_dir, "--set", "colour=red"])
    assert "takes no colour" in capsys.readouterr().err
