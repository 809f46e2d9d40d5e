import json
import os
from dataclasses import asdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelkit.operators.columns import MissingColumnsError
from panelkit.plans.counties import (
    analysis,
    census,
    panel,
    regions,
    returns,
    sql,
    study,
    survey,
)
from panelkit.plans.counties.shapes import county_polygon_scan
from panelkit.sources.catalog import SCHEMAS, load
from panelkit.sources.delimited import CP1252, csv_writer
from panelkit.sources.layout import PUBLISHED_LAYOUT
from panelkit.storage import current_revision, materialize
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_report,
    create_source_df,
    fetch_sql_records,
)


def least_squares(pdf, response, predictors, factors=()):
    """Fit OLS on an explicit design matrix and return (term, n, coefficient, std_error) rows."""
    pdf = pdf.dropna(subset=[response, *predictors, *factors])
    design = pd.get_dummies(
        pdf[[*predictors, *factors]],
        prefix_sep="=",
        columns=[*factors],
        drop_first=True,
    )
    design = design.assign(intercept=1).astype(float)
    pseudoinverse = np.linalg.pinv(design)
    coefficients = pseudoinverse @ pdf[response]
    variance = np.square(pdf[response] - design @ coefficients).sum() / (
        len(pdf) - len(pseudoinverse)
    )
    std_errors = np.sqrt(variance * np.square(pseudoinverse).sum(axis=1))
    return [
        (term, len(pdf), float(coef), float(se))
        for term, coef, se in zip(design, coefficients, std_errors)
    ]


def estimates(fits_df, group_col):
    return fits_df.select(group_col, "term", "n", "coefficient", "std_error")


def test_national_and_regional_fits_match_reference_ols(spark, data_dir, tmp_path):
    counties = pd.DataFrame(fetch_sql_records(sql.REPORTING_COUNTIES, data_dir))
    predictors = [
        "black_alone_2016",
        "hispanic_2016",
        "median_income_2016",
        "republican_2012",
    ]
    expected_national = [
        (period, *term)
        for period in ("08_12", "12_16")
        for term in least_squares(
            counties, f"polling_loc_pct_change_{period}", predictors, ["clean_region"]
        )
    ]
    assert_rows_equal(
        estimates(analysis.national_ols(spark, data_dir, str(tmp_path)), "period"),
        expected_national,
        1e-7,
    )
    expected_regional = [
        (region, *term)
        for region, region_counties in counties.groupby("clean_region")
        for term in least_squares(
            region_counties, "polling_loc_pct_change_12_16", predictors
        )
    ]
    fits_df = analysis.regional_ols(spark, data_dir, str(tmp_path))
    assert_rows_equal(estimates(fits_df, "clean_region"), expected_regional, 1e-7)
    assert len(list(tmp_path.glob("national_ols/*/period=*"))) == 2
    assert len(list(tmp_path.glob("regional_ols/*/clean_region=*"))) == 4


def test_panel_fits_match_reference_ols(spark, rough_data_dir):
    elections = pd.DataFrame(
        fetch_sql_records(sql.COUNTY_PANEL, rough_data_dir)
    ).dropna(subset=["party"])
    base = ["black_alone", "hispanic", "asian_alone", "median_income", "democrat"]
    expected = [
        (model, *term)
        for model, predictors in {
            "base": base,
            "with_population": [*base, "total_popn"],
        }.items()
        for term in least_squares(
            elections,
            "polling_locations",
            predictors,
            ["clean_region", "election_year"],
        )
    ]
    assert_rows_equal(
        estimates(analysis.panel_fixed_effects(spark, rough_data_dir), "model"),
        expected,
        1e-7,
    )


def test_new_region_does_not_reset_division(spark):
    names = [
        "Early",
        "North\tRegion Region",
        "Lake Division",
        "One",
        "South Region",
        "Two region",
    ]
    codes = ["01", "00", "00", "02", "00", "03"]
    records = [
        {"seq": 10 * i, "geo_name": name, "state_fips": code}
        for i, (name, code) in enumerate(zip(names, codes))
    ]
    flat_df = regions.flatten_outline(
        create_source_df(spark, "region_codes", records[::-1])
    )
    expected = [
        ("01", None, None),
        ("02", "North\tRegion", "Lake"),
        ("03", "South", "Lake"),
    ]
    assert_rows_equal(
        flat_df.select("state_fips", "clean_region", "clean_division"), expected
    )


def test_votes_are_not_summed_across_county_name_variants(spark):
    common_fields = {
        "election_year": 2012,
        "state_abbr": "QA",
        "candidate": "Someone",
        "totalvotes": 100.0,
    }
    votes = [
        ("1001", "Aldar", "democrat", 30),
        ("1001.0", "ALDAR", "democrat", 30),
        ("01001", "Aldar", None, 40),
    ]
    records = [
        common_fields
        | {
            "fips": fips,
            "county_name": name,
            "party": party,
            "candidatevotes": float(count),
        }
        for fips, name, party, count in votes
    ]
    shares_df = returns.vote_shares(create_source_df(spark, "county_returns", records))
    assert_rows_equal(
        returns.select_winners(shares_df), [("00001001", 2012, "independent", 0.4)]
    )


def test_negative_sentinel_zeroes_county_total_unless_skipped(spark):
    common_fields = {"source_file": "2016_Z", "fips_code": "100000100175"}
    responses_df = create_source_df(
        spark,
        "survey_responses",
        [common_fields | {"d2a": value} for value in (" 10", "-999999", "12d")],
    )
    manifest = survey.MANIFEST[-1:]
    for skip_negative, expected in ((False, 0), (True, 10)):
        totals_df = survey.county_totals(
            survey.harmonise(responses_df, manifest), manifest, skip_negative
        )
        assert_rows_equal(
            totals_df.select("fips", "polling_locations"), [("01000001", expected)]
        )


def test_survey_file_totals_match_stacked_table(spark, tiny_data_dir, tmp_path):
    responses_df = load(spark, tiny_data_dir, "survey_responses")
    for file in survey.MANIFEST:
        file_df = responses_df.where(F.col("source_file") == file.name)
        raw_df = file_df.select(
            "remarks", *file.cells.values(), *reversed(survey.JURISDICTION_COLUMNS)
        )
        csv_writer(raw_df, CP1252).save(f"{tmp_path}/survey_files/{file.name}.csv")
    assert_matches_sql(
        survey.survey_county_totals(spark, str(tmp_path)),
        sql.SURVEY_TOTALS,
        tiny_data_dir,
    )


def test_manifest_supports_renamed_columns_and_subset_of_measures(spark, tmp_path):
    (tmp_path / "2020.csv").write_bytes(
        "State,Name,FIPS,Q\nQA,Aldé,0100000100175,4\n".encode("cp1252")
    )
    manifest = [
        survey.SurveyFile(
            "2020", 2020, {"poll_workers": "Q"}, ("FIPS", "Name", "State")
        )
    ]
    survey_df = survey.read_survey_files(spark, str(tmp_path), manifest)
    assert survey_df.first().jurisdiction == "Aldé"
    assert_rows_equal(
        survey.county_totals(survey_df, manifest),
        [("01000001", 2020, 0, 0, 0, 0, 4, 0, 0, 0)],
    )


def test_each_vintage_is_written_with_all_its_counties(spark, data_dir, tmp_path):
    common_row_count = census.county_demographics(
        spark, data_dir, str(tmp_path)
    ).count()
    by_vintage_df = read_report(spark, tmp_path, "demographics_by_vintage")
    wide_df = read_report(spark, tmp_path, "demographics_wide")
    assert (
        by_vintage_df.count()
        == load(spark, data_dir, "county_census").count()
        > common_row_count
    )
    assert (
        3 * wide_df.count() == common_row_count and len(wide_df.columns) == 3 + 3 * 13
    )


def test_polygon_scan_reads_geojson_feature_collection(spark, tmp_path):
    triangle = {"type": "Polygon", "coordinates": [[[0, 0], [2, 0], [0, 3], [0, 0]]]}
    features = [{"id": 1001, "geometry": triangle}, {"id": "1003", "geometry": None}]
    (tmp_path / "county_shapes.geojson").write_text(json.dumps({"features": features}))
    polygons_df = county_polygon_scan(spark, str(tmp_path), str(tmp_path))
    assert_rows_equal(
        polygons_df.select("fips", "max_x", "max_y"), [("00001001", 2, 3)]
    )
    rejected_df = read_report(spark, tmp_path, "unusable_features").select(
        "fips", "problem"
    )
    assert_rows_equal(rejected_df, [(1003, "not a Polygon or MultiPolygon")])


def test_spot_check_samples_seven_source_counties_per_vintage(spark, tiny_data_dir):
    sample_df = census.spot_check_sample(spark, tiny_data_dir)
    assert_rows_equal(
        sample_df.select("vintage", "draw_no"),
        [(v, n + 1) for v in census.VINTAGES for n in range(7)],
    )
    columns = [
        "vintage",
        "state_fips",
        "county_fips",
        "geo_name",
        "b01002_001e",
        "b19013_001e",
    ]
    source_df = load(spark, tiny_data_dir, "county_census").select(*columns)
    assert sample_df.drop("draw_no").exceptAll(source_df).isEmpty()


def test_resumed_study_matches_uninterrupted_run(
    spark, tiny_data_dir, tmp_path, monkeypatch
):
    def fail_after_partial_write(master, county_list):
        master.write.parquet(f"{tmp_path}/county_panel/rev-000001-00000000/unfinished")
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the cluster"
    ):
        patch.setattr(panel, "build_panel", fail_after_partial_write)
        study.county_study_run(spark, tiny_data_dir, str(tmp_path))
    committed_files = set(tmp_path.glob("*/*/*.parquet"))
    counts = dict(study.county_study_run(spark, tiny_data_dir, str(tmp_path)).collect())

    assert committed_files < set(tmp_path.glob("*/*/*.parquet")) and len(counts) == 13
    assert counts == dict(
        study.county_study_run(spark, tiny_data_dir, str(tmp_path)).collect()
    )
    assert len(list(tmp_path.glob("*/*/_SUCCESS"))) == 13
    for stage, query in {
        "county_panel": sql.COUNTY_PANEL,
        "county_map_layers": sql.MAP_LAYERS,
    }.items():
        stage_df = spark.read.parquet(current_revision(spark, f"{tmp_path}/{stage}"))
        assert counts[stage] == stage_df.count()
        assert_matches_sql(stage_df, query, tiny_data_dir)


def test_study_validates_all_sources_before_writing(spark, tiny_data_dir, tmp_path):
    for name in set(SCHEMAS) - {"county_shapes"}:
        os.symlink(f"{tiny_data_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    spark.range(1).write.parquet(f"{tmp_path}/county_shapes.parquet")
    with pytest.raises(MissingColumnsError, match="feature_json"):
        study.county_study_run(spark, str(tmp_path), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_incremental_election_merge_matches_full_rebuild(spark, tmp_path):
    def create_election_df(year, **values_by_fips):
        rows = [
            (fips, year, "West", None, 0, *[float(value)] * len(panel.MEASURES))
            for fips, value in values_by_fips.items()
        ]
        null_changes = [None] * len(panel.CHANGES)
        return spark.createDataFrame(
            [(*row, *null_changes) for row in rows], panel.SCHEMA
        ).select(*panel.OBSERVED_COLUMNS)

    history_df = create_election_df(2008, a=1, b=2, c=3).union(
        create_election_df(2012, a=10, b=-1, c=0)
    )
    stored_panel = panel.StoredPanel(spark, str(tmp_path))
    stored_panel.store(panel.add_changes(history_df))
    original_files = set(tmp_path.glob("*/*/part=2012/*"))
    stored_panel.merge_election(create_election_df(2016, a=0, b=4), 2016)
    stored_panel.merge_election(create_election_df(2016, a=9, c=5, new=1), 2016)

    rebuilt_df = materialize(
        panel.add_changes(
            history_df.union(create_election_df(2016, a=9, b=4, c=5, new=1))
        )
    )
    assert_rows_equal(stored_panel.read(), rebuilt_df)
    assert original_files and set(tmp_path.glob("*/*/part=2012/*")) == original_files
    with pytest.raises(ValueError, match="stale"):
        stored_panel.merge_election(create_election_df(2012, a=1), 2012)


def test_jobs_read_published_headers_and_code_widths(spark, tmp_path):
    (tmp_path / "layout.json").write_text(json.dumps(asdict(PUBLISHED_LAYOUT)))
    (tmp_path / "survey_files").mkdir()
    for file in survey.MANIFEST:
        codes = [
            "0100100000",
            "100112345",
            *["5600100000"] * (file.election_year != 2012),
        ]
        header = [
            *file.cells.values(),
            *PUBLISHED_LAYOUT.survey_headers[str(file.election_year)][::-1],
        ]
        rows = [
            header,
            *(["3"] * len(file.cells) + ["AL", "A COUNTY", code] for code in codes),
        ]
        (tmp_path / f"survey_files/{file.name}.csv").write_text(
            "\n".join(map(",".join, rows))
        )

    totals_df = survey.survey_county_totals(spark, str(tmp_path))
    assert_rows_equal(
        totals_df, [("01001", year, *[6.0] * 8) for year in (2008, 2012, 2016)]
    )
    aligned_df = survey.state_density_alignment(spark, str(tmp_path))
    assert_rows_equal(
        aligned_df.select(
            "state_fips", "counties_2008", "counties_2012", "log_density_2012"
        ),
        [("01", 1, 1, 0.0), ("56", 1, None, None)],
    )


def test_regression_diagnostics_match_numpy(spark, data_dir):
    counties = pd.DataFrame(fetch_sql_records(sql.REPORTING_COUNTIES, data_dir))
    terms = [*analysis.CHANGE_PREDICTORS, "clean_region"]
    counties = counties.dropna(subset=terms).sort_values(
        "fips", key=lambda c: c.str.lstrip("0")
    )
    diagnostics = analysis.regression_diagnostics(spark, data_dir).collect()
    assert len(diagnostics) == 2 + counties["clean_region"].nunique()
    for fit in diagnostics:
        is_national = fit.fit_scope == "national"
        sample = (
            counties
            if is_national
            else counties[counties["clean_region"] == fit.fit_name]
        )
        design = (
            pd.get_dummies(sample[terms], drop_first=True).assign(one=1).to_numpy(float)
        )
        response = sample[
            f"polling_loc_pct_change_{fit.fit_name if is_national else '12_16'}"
        ].values
        resid = response - design @ np.linalg.lstsq(design, response)[0]
        skewness = np.mean(resid**3) / resid.std() ** 3
        kurtosis = np.mean(resid**4) / resid.std() ** 4
        expected = {
            "n": len(resid),
            "skewness": skewness,
            "kurtosis": kurtosis,
            "jarque_bera": len(resid) / 6 * (skewness**2 + (kurtosis - 3) ** 2 / 4),
            "durbin_watson": np.square(np.diff(resid)).sum() / np.square(resid).sum(),
            "condition_number": np.linalg.cond(design),
        }
        assert {name: fit[name] for name in expected} == pytest.approx(expected)
