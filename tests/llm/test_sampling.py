import pytest
from pyspark.sql import functions as F

from panelkit.llm.sampling import sample_by_hash


@pytest.mark.parametrize("total, size", [(0, 5), (3, 5), (200_000, 1), (200_000, 500)])
def test_sample_matches_top_rows_of_full_sort(spark, total, size):
    df = spark.range(total, numPartitions=7)
    id_hash = F.xxhash64("id")
    assert sample_by_hash(df, id_hash, size, total).collect() == df.orderBy(
        id_hash
    ).take(size)
