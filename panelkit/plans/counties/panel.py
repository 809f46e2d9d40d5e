"""Build the county-by-election panel in full or incrementally, one election at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.cleaning import sentinel_to_null
from panelkit.operators.columns import map_columns
from panelkit.operators.filters import keep_values
from panelkit.operators.impute import fill_nulls
from panelkit.operators.joins import complete_entities
from panelkit.operators.panel import add_differences, add_relative_changes
from panelkit.operators.reshape import wide_to_panel
from panelkit.plans.counties import ELECTIONS, census, returns, survey
from panelkit.plans.counties.master import county_master
from panelkit.sources.catalog import load
from panelkit.sources.outputs import Outputs
from panelkit.sources.versioned import VersionedTable
from panelkit.storage import materialize

KEY = ("fips", "election_year")
MEASURES = (*survey.MEASURES, *survey.RATIOS, *census.MEASURES, *returns.PARTIES)
UNTRACKED_MEASURES = ("absentee_percent", "provisional_percent", *census.SEXES)
TRACKED_MEASURES = tuple(name for name in MEASURES if name not in UNTRACKED_MEASURES)
RELATIVE_CHANGES = tuple(f"{name}_pct_change" for name in TRACKED_MEASURES)
CHANGES = (*RELATIVE_CHANGES, "polling_locations_diff")
OBSERVED_COLUMNS = (*KEY, "clean_region", "party", "voted_republican", *MEASURES)
SCHEMA = (
    "fips string, election_year int, clean_region string, party string, voted_republican int, "
    + ", ".join(f"{name} double" for name in (*MEASURES, *CHANGES))
)

# No census vintage matches the first election, so use the nearest one.
VINTAGE_FOR_ELECTION = {2008: 2010}

# A relative change of exactly -1 is a drop to 0, and 0 means "not reported".
# The panel replaces this sentinel with null.
UNREPORTED = -1.0


def listed_counties(county_list: DataFrame) -> DataFrame:
    """Return the ``fips`` of every county that the panel and the maps must cover."""
    return county_list.select(F.col("fips_code").alias("fips"))


def build_observations(master: DataFrame, county_list: DataFrame) -> DataFrame:
    """Return ``OBSERVED_COLUMNS`` per listed county and election, zero-filling missing numbers."""
    wide_df = complete_entities(listed_counties(county_list), master, ["fips"])
    yearly_cols = ["party", "voted_republican", *MEASURES]
    long_df = wide_to_panel(
        wide_df,
        ["fips", "clean_region"],
        "election_year",
        ELECTIONS,
        yearly_cols,
        VINTAGE_FOR_ELECTION,
    )
    return long_df.select(*OBSERVED_COLUMNS)


def add_changes(observed_df: DataFrame) -> DataFrame:
    """Add the ``CHANGES`` columns, computed against each county's previous election."""
    changes_df = add_relative_changes(
        observed_df, ["fips"], "election_year", TRACKED_MEASURES
    )
    changes_df = add_differences(
        changes_df, ["fips"], "election_year", ["polling_locations"]
    )
    return map_columns(
        changes_df,
        (*MEASURES, *RELATIVE_CHANGES),
        lambda col: sentinel_to_null(col, [UNREPORTED]),
    )


def build_panel(master: DataFrame, county_list: DataFrame) -> DataFrame:
    """Build the full panel for the listed counties."""
    return add_changes(build_observations(master, county_list))


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full panel from the raw sources in ``data_dir``."""
    return build_panel(
        county_master(spark, data_dir), load(spark, data_dir, "county_list")
    )


def county_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per listed county and election, with changes since the previous election."""
    panel_df = materialize(load_panel(spark, data_dir))
    Outputs(spark, output_dir).write("county_panel", panel_df.orderBy(*KEY))
    return panel_df


class StoredPanel:
    """A versioned panel table partitioned by election year."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, SCHEMA, F.col("election_year"))

    def read(self) -> DataFrame:
        """Read all stored rows."""
        return self._table.read()

    def store(self, df: DataFrame) -> None:
        """Upsert fully computed panel rows, keyed by county and election."""
        self._table.upsert(
            self._table.next_version(), df.select(*OBSERVED_COLUMNS, *CHANGES), KEY
        )

    def merge_election(self, batch_df: DataFrame, year: int) -> None:
        """Upsert the latest election's ``OBSERVED_COLUMNS`` along with the derived change columns.

        Reads only the previous election's partition and writes only the partition for ``year``.
        The merge is idempotent, and corrected rows fully replace their earlier versions.
        """
        stored_years = self._table.partitions()
        if any(stored_year > year for stored_year in stored_years):
            raise ValueError(
                f"Merging {year} would leave the changes of later elections stale"
            )
        prior_years = [
            stored_year for stored_year in stored_years if stored_year < year
        ]
        df = self._table.read(prior_years[-1:]).select(*OBSERVED_COLUMNS)
        year_check = F.assert_true(
            F.col("election_year") == year, f"A delivered row is not of {year}"
        )
        df = df.unionByName(
            batch_df.select(*OBSERVED_COLUMNS).filter(year_check.isNull())
        )
        # Missing numbers are stored as 0, so a null measure must have been the UNREPORTED sentinel.
        restored_df = fill_nulls(df, dict.fromkeys(MEASURES, UNREPORTED))
        self.store(keep_values(add_changes(restored_df), "election_year", [year]))
