from panelkit.storage import fingerprint

SCHEMA = "a int, `b.c` int, note string, path array<int>"
ROW = (1, None, "", [2, None])


def test_fingerprint_ignores_row_order_and_partitioning(spark):
    rows = [ROW, ROW, (None, None, None, None), (3, 4, "x", [])]
    df, reversed_df = (
        spark.createDataFrame(data, SCHEMA) for data in (rows, rows[::-1])
    )
    assert fingerprint(df) == fingerprint(reversed_df.repartition(2))


def test_fingerprint_depends_on_null_positions_duplicates_and_column_names(spark):
    datasets = [
        [ROW],
        [ROW, ROW],
        [(None, 1, "", [2, None])],
        [(1, None, None, [2, None])],
        [(1, None, "", [None, 2])],
        [],
    ]
    dfs = [spark.createDataFrame(rows, SCHEMA) for rows in datasets]
    dfs.append(dfs[0].withColumnRenamed("a", "z"))
    assert len(set(map(fingerprint, dfs))) == len(dfs)
