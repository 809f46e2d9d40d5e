import pytest
from pyspark.sql.types import StringType

from panelkit.operators import columns, filters
from tests.support import assert_rows_equal, get_physical_plan


@pytest.fixture
def places(spark):
    rows = [
        (1, "WI", "DANE COUNTY", 0),
        (2, "VA", "FAIRFAX COUNTY", 5),
        (3, "VA", "Fairfax County", None),
        (4, "VA", None, 2),
        (5, None, None, 0),
    ]
    return spark.createDataFrame(
        rows, "id int, state string, `name (v1.2)` string, `a/b` int"
    )


def ids(df):
    return sorted(row.id for row in df.collect())


def test_selects_columns_by_prefix_and_type(places):
    assert columns.column_names(places, prefix="name") == ["name (v1.2)"]
    assert columns.column_names(places, of_type=StringType, without=["state"]) == [
        "name (v1.2)"
    ]
    assert columns.numeric_columns(places) == ["id", "a/b"]


def test_renames_columns_and_rejects_duplicate_names(places):
    assert (
        columns.rename_columns(places, lambda name: name.replace("/", "_")).columns[-1]
        == "a_b"
    )
    assert columns.suffix_columns(places, 2008, without=["id"]).columns[:2] == [
        "id",
        "state_2008",
    ]
    with pytest.raises(ValueError, match="repeat the columns id"):
        columns.rename_columns(places, {"state": "id"})


def test_drop_duplicate_columns_keeps_first_occurrence(places):
    deduplicated_df = columns.drop_duplicate_columns(
        places.toDF("id", "text", "text", "id")
    )
    assert deduplicated_df.columns == ["id", "text"]
    assert_rows_equal(deduplicated_df, places.select("id", "state"))


def test_require_columns_reports_missing_columns(places):
    with pytest.raises(
        columns.MissingColumnsError, match="places lacks the columns x, y"
    ):
        columns.require_columns(places, ["x", "id", "y"], "places")


def test_exclusion_filters_keep_nulls(places):
    assert ids(filters.exclude_values(places, "state", ["WI"])) == [2, 3, 4, 5]
    assert ids(filters.exclude_zeros(places, ["a/b", "id"])) == [2, 3, 4]
    counties_df = filters.exclude_unless_matching(
        places, "state", "VA", "name (v1.2)", "COUNTY"
    )
    assert ids(counties_df) == [1, 2, 5]


def test_inclusion_filters_drop_nulls(places):
    assert ids(filters.keep_values(places, "state", ["WI", "IL"])) == [1]
    assert ids(filters.keep_matching(places, "name (v1.2)", "F.*X")) == [2]
    assert ids(filters.drop_missing(places)) == [1, 2]
    assert ids(filters.drop_missing(places, ["state"])) == [1, 2, 3, 4]


def test_filters_are_pushed_down_to_parquet_scan(spark, places, tmp_path):
    places.select("id", "state").write.parquet(f"{tmp_path}/places")
    df = spark.read.parquet(f"{tmp_path}/places")
    plan = get_physical_plan(
        filters.exclude_values(filters.drop_missing(df, ["id"]), "state", ["WI"])
    )
    assert (
        "PushedFilters: [IsNotNull(id), Or(IsNull(state),Not(EqualTo(state,WI)))]"
        in plan
    )
