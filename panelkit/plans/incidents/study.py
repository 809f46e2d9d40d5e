"""End-to-end incident study, from the raw feed to every report, as one restartable job."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.plans.incidents import enrichment, reports
from panelkit.plans.incidents.feed import filter_date_range, ingest
from panelkit.plans.study import Study
from panelkit.sources.catalog import load, load_with_rejects
from panelkit.storage import new_scratch_path


def incident_study_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the thirteen study tables and return their row counts and incident control totals.

    The incident source may be a table or JSON Lines; unparseable lines are written to
    ``unreadable_lines`` with the reason. All sources are validated before any write. Rerun with
    the same ``output_dir`` after a failure or when the sources have changed.
    """
    incidents, rejects = load_with_rejects(spark, data_dir, "incidents")
    areas = load(spark, data_dir, "community_areas")
    shapes = load(spark, data_dir, "block_group_shapes")
    census = load(spark, data_dir, "block_group_census")
    study_dir = output_dir or new_scratch_path(spark, "incident-study")
    study = Study(spark, study_dir, [incidents, rejects, areas, shapes, census])

    study.write("unreadable_lines", lambda: rejects)
    study.run({"incident_ingest": lambda: ingest(incidents, areas)})
    ingested = study.table("incident_ingest")
    study.write(
        "placed_reports", lambda: enrichment.BlockGroups(shapes, census).place(ingested)
    )
    with_block_groups = study.table("placed_reports")
    with_year = filter_date_range(ingested)
    study.run(
        {
            "incident_enrichment": lambda: enrichment.enrich_reports(with_block_groups),
            "enrichment_loss_audit": lambda: enrichment.audit_enrichment_losses(
                with_block_groups
            ),
            "top_descriptions_by_year": lambda: reports.rank_descriptions(with_year),
            "top_descriptions_by_area": lambda: reports.rank_area_descriptions(
                with_year
            ),
            "busiest_areas": lambda: reports.rank_areas(with_year),
            "area_yearly_change": lambda: reports.compare_years(with_year),
            "same_window_change": lambda: reports.compare_windows(ingested),
            "weekly_incident_counts": lambda: reports.count_weekly_reports(ingested),
            # This report needs area codes, which are only available in the raw feed.
            "area_share_gap": lambda: reports.compare_area_shares(
                filter_date_range(incidents)
            ),
            "area_posterior": lambda: reports.compute_area_posteriors(ingested),
        }
    )
    enriched = filter_date_range(study.table("incident_enrichment"))
    study.run(
        {
            "offense_demographic_medians": lambda: enrichment.compute_demographic_medians(
                enriched
            ),
            "offense_mix_by_block_group": lambda: enrichment.compute_offense_shares(
                enriched
            ),
        }
    )
    return study.summary(control_total="incident_rows")
