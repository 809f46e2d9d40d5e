"""Join results back to their documents without shuffling the text or broadcasting the results.

A join by id either broadcasts all results to every executor or shuffles all the text. Instead, each
row is identified by its address: its partition id and its offset within that partition. Results are
shuffled to the partition in their address, sorted, and zipped with the source rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.expressions import text_of
from panelkit.storage import materialize

ADDRESS = "address"

# ``monotonically_increasing_id`` uses this many low bits for the row offset within a partition.
_ROW_OFFSET_BITS = 33


class PinnedTexts:
    """Documents with stable partitioning and row order across repeated reads.

    ``rows`` contains each document's ``address``, its original columns as the struct ``row``, and
    its ``text``, with nulls replaced by empty strings. Document ids are not used, so they may be
    null, duplicated or missing.

    Deterministic file scans are re-read from the source. Other inputs are checkpointed first,
    because recomputing them after an executor loss could change the row order.
    """

    def __init__(self, docs: DataFrame, text: str = "text"):
        self._spark = docs.sparkSession
        self._text = text_of(F.col("row")[text])
        stable_jdf = (
            docs if _is_deterministic_file_scan(docs) else materialize(docs)
        )._jdf
        # Reuse one RDD for all passes, since Spark recomputes split sizes for each new scan.
        self._source = stable_jdf.javaRDD()
        self._schema = stable_jdf.schema()
        df = self._spark._jsparkSession.createDataFrame(self._source, self._schema)
        df = DataFrame(df, self._spark).select(
            F.monotonically_increasing_id(), F.struct("*")
        )
        self.rows = df.toDF(ADDRESS, "row").withColumn("text", self._text)
        self._roster = materialize(
            self.rows.select(ADDRESS, F.hash("text").alias("text_hash"))
        )

    def beside(self, results: DataFrame) -> DataFrame:
        """Left-join ``rows`` to ``results``, which must have at most one row per ``address``.

        The job fails if a row's text has changed since its address was assigned.
        """
        if self._roster.isEmpty():
            return self.rows.join(results, ADDRESS, "left")
        partition_id = F.shiftright(ADDRESS, _ROW_OFFSET_BITS).cast("int")
        aligned_df = (
            self._roster.join(results.hint("merge"), ADDRESS, "left")
            .repartitionById(self._source.getNumPartitions(), partition_id)
            .sortWithinPartitions(ADDRESS)
        )
        zipped_df = self._zip(aligned_df).select(
            "row", self._text.alias("text"), "found.*"
        )
        text = F.when(F.hash("text") == F.col("text_hash"), F.col("text"))
        text = text.otherwise(
            F.raise_error("The texts changed while they were being read")
        )
        return zipped_df.select(
            ADDRESS, "row", text.alias("text"), *results.drop(ADDRESS).columns
        )

    def _zip(self, aligned_df: DataFrame) -> DataFrame:
        """Zip the source rows with the aligned results.

        Only RDDs support zip; using the Java API avoids serializing rows to Python.
        """
        encoders = self._spark._jvm.org.apache.spark.sql.Encoders
        encoder = encoders.tuple(
            encoders.row(self._schema), encoders.row(aligned_df._jdf.schema())
        )
        pairs = self._source.zip(aligned_df._jdf.javaRDD()).rdd()
        zipped_jdf = self._spark._jsparkSession.createDataset(pairs, encoder).toDF()
        return DataFrame(zipped_jdf, self._spark).toDF("row", "found")


def _is_deterministic_file_scan(df: DataFrame) -> bool:
    """Check whether the plan is a file scan with only deterministic filters and projections."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    is_relation = plan.nodeName() == "LogicalRelation"
    return (
        is_relation and plan.relation().getClass().getSimpleName() == "HadoopFsRelation"
    )
