from collections import defaultdict
from datetime import datetime

from pyspark.sql import functions as F

from panelkit.plans.incidents import enrichment, feed, reports, sql
from panelkit.sources.catalog import load
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    read_report,
    create_source_df,
    fetch_sql_records,
)


def test_ingest_json_filters_by_date_range(spark, tmp_path):
    (tmp_path / "feed.json").write_text(
        '{"incident_id": 1, "incident_date": "2018-03-11T02:30:00", "community_area": "0",'
        ' "geo_point": {"coordinates": [-87.5, 41.5]}}\n'
        '{"incident_id": 2, "incident_date": "2018-03-01T00:00:00.000"}\n'
        '{"incident_id": 3, "incident_date": "2018-04-01T00:00:00"}\n'
        '{"incident_id": 4}\n'
    )
    areas_df = create_source_df(
        spark, "community_areas", [{"area_numbe": "76", "community": "AIRPORT"}]
    )
    incidents_df = feed.ingest_json(
        spark, str(tmp_path), areas_df, "2018-03-01", "2018-04-01"
    )
    assert_rows_equal(
        incidents_df.select("incident_id", "incident_date", "community", "longitude"),
        [
            (1, datetime(2018, 3, 11, 2, 30), "AIRPORT", -87.5),
            (2, datetime(2018, 3, 1), None, None),
        ],
    )


def test_enrichment_outcomes_reconcile_with_row_counts(spark, data_dir, tmp_path):
    enriched_df = enrichment.incident_enrichment(spark, data_dir, str(tmp_path))
    outcomes_df = read_report(spark, tmp_path, "enrichment_outcomes")
    totals = outcomes_df.agg(
        F.count("*"), F.sum("incident_rows"), F.sum("output_rows")
    ).first()
    assert tuple(totals) == (
        4,
        feed.load_reports(spark, data_dir).count(),
        enriched_df.count(),
    )


def test_approx_medians_are_within_rank_tolerance(spark, rough_data_dir):
    group_cols = ("primary_type", "community", "incident_year", "measure")
    groups = defaultdict(list)
    for row in fetch_sql_records(sql.INCIDENT_MEASURES, rough_data_dir):
        if row["primary_type"] is not None and row["community"] is not None:
            groups[tuple(map(row.get, group_cols))] += [row["amount"]] * (
                row["amount"] is not None
            )
    estimates = enrichment.approx_offense_medians(spark, rough_data_dir).collect()
    assert len(estimates) == len(groups)
    for *key, n, estimate in estimates:
        values = sorted(groups[tuple(key)])
        near_median = [
            v for rank, v in enumerate(values, 1) if abs(rank - n / 2) <= 0.01 * n + 1
        ]
        assert n == len(values) and estimate in (near_median or [None])


def test_top_descriptions_can_be_filtered_by_community(spark, tiny_data_dir):
    community = (
        load(spark, tiny_data_dir, "community_areas")
        .filter("area_numbe = '41'")
        .first()
        .community
    )
    all_rows = reports.top_descriptions_by_area(spark, tiny_data_dir).collect()
    expected = [
        row for row in all_rows if row.community == community and row.top_rank <= 2
    ]
    assert len(expected) == 4
    assert_rows_equal(
        reports.top_descriptions_by_area(spark, tiny_data_dir, 2, [community]), expected
    )


def test_report_uses_column_pruning_and_predicate_pushdown(spark, tiny_data_dir):
    plan = get_physical_plan(reports.top_descriptions_by_year(spark, tiny_data_dir))
    assert "ReadSchema: struct<incident_date:timestamp_ntz,description:string>" in plan
    assert "GreaterThanOrEqual(incident_date,2017-01-01T00:00)" in plan
