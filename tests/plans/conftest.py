from concurrent.futures import Future, ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from panelkit.plans.jobs import JOBS
from panelkit.sources.catalog import SCHEMAS

# Non-nullable columns for each source that also has nullable columns.
NON_NULL_COLUMNS = {
    "incidents": {"incident_id", "updated_on"},
    "block_group_census": {
        "state_fips",
        "county_fips",
        "tract",
        "block_group",
        "geo_name",
    },
    "survey_responses": {"line_id", "source_file"},
    "county_returns": {"election_year"},
    "county_census": {"vintage", "state_fips", "county_fips", "geo_name"},
    "credit_records": {"person_id", "serious_dlqin2yrs"},
    "funding_projects": {"projectid", "schoolid", "teacher_acctid"},
}
SKEWED_COLUMNS = {
    "incidents": ["community_area", "primary_type", "geo_point"],
    "credit_records": ["revolving_utilization", "monthly_income", "zipcode"],
    "funding_projects": ["total_price", "students_reached", "resource_type"],
}
TABLES_WITH_DUPLICATES = ("incidents", "county_returns")


@pytest.fixture(scope="session")
def rough_data_dir(data_dir, tmp_path_factory):
    """Copy the sample data, injecting nulls, duplicates and skew (one value in a third of rows)."""
    output_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(0)
    for name in SCHEMAS:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        row_indices = np.arange(table.num_rows)
        skewed_indices = np.where(rng.random(table.num_rows) < 1 / 3, 0, row_indices)
        for column_index, field in enumerate(table.schema):
            if field.name not in NON_NULL_COLUMNS.get(name, table.column_names):
                indices = (
                    skewed_indices
                    if field.name in SKEWED_COLUMNS.get(name, ())
                    else row_indices
                )
                indices = pa.array(indices, mask=rng.random(table.num_rows) < 0.01)
                table = table.set_column(
                    column_index, field, pc.take(table[field.name], indices)
                )
        if name in TABLES_WITH_DUPLICATES:
            table = table.take(rng.permutation(np.r_[row_indices, row_indices[::20]]))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_data_dir(tiny_data_dir, tmp_path_factory):
    """Write an empty table with the schema of each source."""
    output_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        schema = pq.read_schema(f"{tiny_data_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def run_selected_jobs(spark):
    """Return a function that runs the jobs of all selected tests using the requesting fixture.

    Jobs run concurrently because one small job leaves most cores idle. A job's exception is
    raised in its own test.
    """

    def run_jobs(request: pytest.FixtureRequest, data_dir: str) -> dict[str, Future]:
        def run_job(job: str):
            result_df = JOBS[job](spark, data_dir)
            return result_df, result_df.collect()

        dependent_tests = [
            item
            for item in request.session.items
            if request.fixturename in item.fixturenames
        ]
        jobs = [item.callspec.params["job"] for item in dependent_tests]
        with ThreadPoolExecutor(4) as pool:
            return {job: pool.submit(run_job, job) for job in jobs}

    return run_jobs
