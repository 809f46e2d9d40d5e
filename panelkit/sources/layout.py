"""Publisher-specific format settings for the source files in a data directory."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from panelkit.storage import exists

LAYOUT_FILE = "layout.json"


@dataclass(frozen=True)
class Layout:
    """Source format settings: code widths, accepted timestamp formats and file structure.

    ``time_formats`` are Spark datetime patterns such as ``M/d/yy``, accepted besides ISO format.
    ``survey_headers`` maps an election year or a file name to its code, jurisdiction and state
    column headers. ``line_breaks`` sets whether CSV values may span lines. ``optional_fields`` may
    be absent from every line of a JSON source, in which case they read as null.
    """

    county_code_width: int = 8
    jurisdiction_code_width: int = 13
    time_formats: Sequence[str] = ()
    survey_headers: Mapping[str, Sequence[str]] = field(default_factory=dict)
    line_breaks: bool = True
    optional_fields: Sequence[str] = ()

    def required(self, fields: Sequence[str]) -> list[str]:
        """Return the subset of ``fields`` that a JSON source must contain."""
        return [name for name in fields if name not in self.optional_fields]

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Layout":
        """Load the directory's ``layout.json``, or return the defaults if it does not exist.

        Every job reads its sources with these settings.
        """
        path = f"{data_dir}/{LAYOUT_FILE}"
        if not exists(spark, path):
            return cls()
        return cls(**json.loads(spark.read.text(path, wholetext=True).first().value))


DEFAULT_LAYOUT = Layout()

# The layout of the source files as published by the agencies.
PUBLISHED_LAYOUT = Layout(
    county_code_width=5,
    jurisdiction_code_width=10,
    time_formats=("M/d/yy", "M/d/yyyy", "M/d/yy H:mm", "M/d/yyyy H:mm"),
    survey_headers={
        "2008": ("FIPS_CODE", "JurisName", "STATE_"),
        "2012": ("FIPSCode", "Jurisdiction", "State"),
        "2016": ("FIPSCode", "JurisdictionName", "State"),
    },
)
