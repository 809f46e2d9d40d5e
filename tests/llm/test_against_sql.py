"""Compare jobs with reference SQL on sample tables with duplicates, near-duplicates and nulls."""

import pytest
from pyspark.sql import functions as F

from panelkit.llm import jobs, sql
from panelkit.llm.tables import COLUMNS, load
from panelkit.operators.reshape import union_all
from tests.support import assert_matches_sql

# For each table, the column to modify and the SQL expressions for its value in injected rows.
VARIANTS = {
    "documents": ("text", ["upper(text)", "concat(text, ' and three more')", "''"]),
    "pages": ("html", ["html", "concat(html, ' ')", "''"]),
    "embeddings": (
        "embedding",
        [
            "embedding",
            "transform(embedding, (x, i) -> if(i < 6, 0F, x))",
            "transform(embedding, (x, i) -> if(i < 14, 0F, x))",
            "transform(embedding, x -> 0F)",
        ],
    ),
}


@pytest.fixture(scope="module")
def planted_dir(spark, tiny_data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("planted")
    for table, (column, variants) in VARIANTS.items():
        key = COLUMNS[table][0]
        df = load(spark, tiny_data_dir, table)
        variant_dfs = (
            df.filter(F.col(key) % (n + 4) == 0).withColumns(
                {key: F.col(key) - n * 10**6, column: F.expr(variant)}
            )
            for n, variant in enumerate([*variants, "NULL"], 1)
        )
        union_all([df, *variant_dfs]).write.parquet(f"{output_dir}/{table}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "job, statement, planted",
    [
        (jobs.text_near_duplicates, sql.TEXT_NEAR_DUPLICATES, "NOT kept"),
        (jobs.vector_near_duplicates, sql.VECTOR_NEAR_DUPLICATES, "NOT kept"),
        (jobs.page_archives, sql.PAGE_RECORDS, "record_type = 'revisit'"),
    ],
    ids=["texts", "vectors", "pages"],
)
def test_job_matches_reference_sql(spark, planted_dir, job, statement, planted):
    result = job(spark, planted_dir)
    assert_matches_sql(result, statement, planted_dir)
    assert result.filter(planted).count() > 10
