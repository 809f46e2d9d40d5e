"""Rankings, trends and probabilities of incident reports."""

import calendar
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.dates import TimestampLike
from panelkit.functions.ratios import percent
from panelkit.operators import aggregates
from panelkit.operators.filters import (
    drop_missing,
    keep_matching,
    keep_time_range,
    keep_values,
)
from panelkit.operators.impute import compute_fill_values
from panelkit.operators.ranking import sort_order, top_n_rows
from panelkit.operators.reshape import union_all
from panelkit.plans.incidents import STUDY_YEARS
from panelkit.plans.incidents.feed import STUDY_END, add_community, filter_date_range
from panelkit.sources.catalog import load
from panelkit.storage import materialize

EARLIER, LATER = (f"count_{year}" for year in STUDY_YEARS)

# Default report parameters; each job can override them.
YEARLY_RANKS, LOCAL_RANKS, AREA_RANKS = 15, 5, 40
COMPARISON_WINDOW = ("07-01", "07-26")
WEEKLY_COUNTS_AFTER = "2017-02-01"
AREAS_A, AREAS_B = ("26", "27"), ("3",)


def rank_by_report_count(
    incidents: DataFrame, by: Sequence[str], value_col: str, ranks: int
) -> DataFrame:
    """Return each group's top ``value_col`` values by non-null description count, breaking ties by value."""
    counts = aggregates.group_count(
        incidents, [*by, value_col], "description", "incident_rows"
    )
    order = sort_order(["incident_rows", value_col], descending=["incident_rows"])
    return top_n_rows(counts, order, ranks, by).select(
        *by, "top_rank", value_col, "incident_rows"
    )


def rank_descriptions(incidents: DataFrame, ranks: int = YEARLY_RANKS) -> DataFrame:
    """Return the most frequent descriptions per ``incident_year``."""
    return rank_by_report_count(incidents, ["incident_year"], "description", ranks)


def rank_area_descriptions(incidents: DataFrame, ranks: int = LOCAL_RANKS) -> DataFrame:
    """Return the most frequent descriptions per ``community`` and ``incident_year``."""
    return rank_by_report_count(
        incidents, ["community", "incident_year"], "description", ranks
    )


def rank_areas(incidents: DataFrame, ranks: int = AREA_RANKS) -> DataFrame:
    """Return the communities with the most reports in each ``incident_year``."""
    return rank_by_report_count(incidents, ["incident_year"], "community", ranks)


def compare_years(incidents: DataFrame) -> DataFrame:
    """Compute yearly report counts and year-over-year change per community, plus the median change."""
    counts = aggregates.period_counts(
        incidents, ["community"], "incident_year", STUDY_YEARS, "description"
    )
    difference = F.col(LATER) - F.col(EARLIER)
    changes = materialize(
        counts.withColumns(
            {"diff": difference, "pct_change": percent(difference, EARLIER)}
        )
    )
    medians = compute_fill_values(changes, ["diff", "pct_change"]).first().asDict()
    return changes.withColumns(
        {
            f"median_{name}": F.lit(median).cast("double")
            for name, median in medians.items()
        }
    )


def compare_windows(
    incidents: DataFrame,
    first_day: str = COMPARISON_WINDOW[0],
    last_day: str = COMPARISON_WINDOW[1],
) -> DataFrame:
    """Compare report counts for the same calendar window in the two study years.

    Covers each offense type, aggravated battery alone, and the year-to-date total. Days are given
    as ``MM-DD``; both bounds are inclusive and fall at 00:00 on the given day.
    """
    windows = {
        f"{period}_{year}": (f"{year}-{start}", f"{year}-{last_day}")
        for period, start in {"window": first_day, "to_date": "01-01"}.items()
        for year in STUDY_YEARS
    }
    # Pre-aggregate all windows by offense in a single scan; the comparisons only sum these counts.
    offense_key = F.struct("primary_type", "description")
    incidents = incidents.withColumn("kind", offense_key)
    counts = aggregates.window_counts(incidents, "incident_date", windows, ["kind"])
    offense_counts = materialize(counts.select("kind.*", *windows))
    aggravated = keep_matching(
        keep_values(offense_counts, "primary_type", ["BATTERY"]), "description", "AGG"
    )

    def build_comparison(
        name: str, df: DataFrame, period: str, label: str | None = None
    ) -> DataFrame:
        group_cols = [] if label else ["primary_type"]
        totals = aggregates.group_sum(
            df, group_cols, [f"{period}_{year}" for year in STUDY_YEARS]
        )
        return totals.toDF(*group_cols, EARLIER, LATER).select(
            F.lit(name).alias("comparison"),
            F.lit(label).alias("primary_type") if label else "primary_type",
            EARLIER,
            LATER,
            percent(F.col(LATER) - F.col(EARLIER), EARLIER, decimals=2).alias(
                "pct_change"
            ),
        )

    month = calendar.month_name[int(first_day[:2])].lower()
    comparisons = [
        build_comparison(month, offense_counts, "window").filter(
            F.col(EARLIER) + F.col(LATER) > 0
        ),
        build_comparison(f"{month}_aggravated", aggravated, "window", "BATTERY"),
        build_comparison(
            "year_to_date",
            drop_missing(offense_counts, ["description"]),
            "to_date",
            "ALL",
        ),
    ]
    return union_all(comparisons)


def count_weekly_reports(
    incidents: DataFrame,
    after: TimestampLike = WEEKLY_COUNTS_AFTER,
    before: TimestampLike = STUDY_END,
) -> DataFrame:
    """Count reports with a description per week, between ``after`` and ``before`` (both exclusive)."""
    incidents = keep_time_range(
        incidents, "incident_date", after, before, inclusive="neither"
    )
    return aggregates.weekly_counts(
        incidents, "incident_date", "description", "incident_rows"
    )


def compare_area_shares(
    incidents: DataFrame,
    areas_a: Sequence[str] = AREAS_A,
    areas_b: Sequence[str] = AREAS_B,
) -> DataFrame:
    """Compare two sets of area codes by their share of reports with a description, per offense type."""
    with_description = drop_missing(incidents, ["description"])
    return aggregates.share_gap(
        with_description, ["primary_type"], "community_area", areas_a, areas_b
    )


def compute_area_posteriors(incidents: DataFrame) -> DataFrame:
    """Compute the posterior probability of each community given the offense type."""
    return aggregates.bayes_posterior(
        incidents, "primary_type", "community", "incident_rows"
    )


def top_descriptions_by_year(
    spark: SparkSession, data_dir: str, ranks: int = YEARLY_RANKS
) -> DataFrame:
    """Return the most frequent offense descriptions per year."""
    return rank_descriptions(
        filter_date_range(load(spark, data_dir, "incidents")), ranks
    )


def top_descriptions_by_area(
    spark: SparkSession,
    data_dir: str,
    ranks: int = LOCAL_RANKS,
    communities: Sequence[str] | None = None,
) -> DataFrame:
    """Return the top descriptions per community and year, optionally filtered to ``communities``."""
    incidents = _load_incidents_with_community(spark, data_dir)
    if communities is not None:
        incidents = keep_values(incidents, "community", communities)
    return rank_area_descriptions(incidents, ranks)


def busiest_areas(
    spark: SparkSession, data_dir: str, ranks: int = AREA_RANKS
) -> DataFrame:
    """Return the communities with the most reports in each year."""
    return rank_areas(_load_incidents_with_community(spark, data_dir), ranks)


def area_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's year-over-year change in report count, plus the median change."""
    return compare_years(_load_incidents_with_community(spark, data_dir))


def same_window_change(
    spark: SparkSession,
    data_dir: str,
    first_day: str = COMPARISON_WINDOW[0],
    last_day: str = COMPARISON_WINDOW[1],
) -> DataFrame:
    """Check claims about crime by comparing the same calendar window of the two years."""
    return compare_windows(load(spark, data_dir, "incidents"), first_day, last_day)


def weekly_incident_counts(
    spark: SparkSession,
    data_dir: str,
    after: TimestampLike = WEEKLY_COUNTS_AFTER,
    before: TimestampLike = STUDY_END,
) -> DataFrame:
    """Return a gap-filled weekly time series of report counts, to show seasonality."""
    return count_weekly_reports(load(spark, data_dir, "incidents"), after, before)


def area_share_gap(
    spark: SparkSession,
    data_dir: str,
    areas_a: Sequence[str] = AREAS_A,
    areas_b: Sequence[str] = AREAS_B,
) -> DataFrame:
    """Return the difference in report share between two sets of areas, per offense type."""
    return compare_area_shares(
        filter_date_range(load(spark, data_dir, "incidents")), areas_a, areas_b
    )


def area_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of each community given the offense type, using Bayes' rule."""
    return compute_area_posteriors(_load_incidents_with_community(spark, data_dir))


def _load_incidents_with_community(spark: SparkSession, data_dir: str) -> DataFrame:
    incidents = filter_date_range(load(spark, data_dir, "incidents"))
    projected = incidents.select(
        "community_area", "incident_year", "primary_type", "description"
    )
    return add_community(projected, load(spark, data_dir, "community_areas"))
