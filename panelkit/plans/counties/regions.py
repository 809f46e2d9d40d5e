"""Map each state to its region and division by flattening a hierarchy of header and state rows."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.functions.text import extract
from panelkit.operators.columns import alias_columns
from panelkit.operators.filters import exclude_values
from panelkit.operators.running import forward_fill
from panelkit.sources.catalog import load
from panelkit.sources.outputs import Outputs

# The keyword that follows the title in a header row, for each hierarchy level.
HEADER_WORDS = {"clean_region": "Region", "clean_division": "Division"}
HEADER_STATE_CODE = "00"


def flatten_outline(df: DataFrame) -> DataFrame:
    """Forward-fill region and division titles onto the state rows and drop the header rows."""
    titles = {
        level: extract("geo_name", rf"(?s)(.*)\s{w}")
        for level, w in HEADER_WORDS.items()
    }
    parsed_df = df.select("seq", "state_fips", "geo_name", *alias_columns(titles))
    filled_df = forward_fill(parsed_df, list(titles), ["seq"], largest_group=df.count())
    return exclude_values(filled_df, "state_fips", [HEADER_STATE_CODE])


def load_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and flatten the region hierarchy in ``data_dir``."""
    return flatten_outline(load(spark, data_dir, "region_codes"))


def state_regions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the lookup table that maps each state to its region and division."""
    return Outputs(spark, output_dir).deliver(
        "state_regions", load_regions(spark, data_dir)
    )
