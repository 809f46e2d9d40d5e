"""Text quality classifier using pooled random-indexing vectors and a small neural network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.names import as_column
from panelkit.llm.batches import map_texts
from panelkit.llm.expressions import unique_column_name
from panelkit.llm.network import MLPClassifier, fit_network
from panelkit.llm.sampling import sample_by_hash
from panelkit.llm.word_vectors import POOLED_SIZE, WordVectors
from panelkit.storage import materialize


@dataclass(frozen=True)
class QualityClassifier:
    """Predicts the calibrated probability that a document is high quality, from its text alone.

    The model is a few megabytes for any corpus and is serialized with the tasks, so scoring needs
    no shuffle. Identical texts get identical scores. Null text, or text without words, scores 0.
    """

    vectors: WordVectors
    network: MLPClassifier

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_examples: int = 20_000,
        key: str = "doc_id",
        text: str = "text",
    ) -> "QualityClassifier":
        """Fit word vectors on all ``docs`` and train the network on a labelled sample.

        The sample has at most ``max_examples`` rows, selected by key hash. Labels other than 0 and
        1, labels with no matching document and keys with conflicting labels are ignored. Unless
        both classes are present, every text with words gets the same score (0.5 with no examples).
        """
        texts_df = docs.select(
            as_column(key).alias("id"), as_column(text).alias("text")
        )
        vectors = WordVectors.fit(texts_df)
        valid_labels_df = materialize(
            labels.select(
                as_column(key).alias("id"), as_column(label).cast("int").alias("label")
            )
            .filter(F.col("label").isin(0, 1))
            .groupBy("id")
            .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
            .filter(F.col("label") == F.col("highest"))
            .join(texts_df, "id", "left_semi")
        )
        sample_df = sample_by_hash(
            valid_labels_df, F.xxhash64("id"), max_examples, valid_labels_df.count()
        )

        def pool_vectors(texts: pa.Array) -> pa.Array:
            return pa.array([row.tobytes() for row in vectors.pool(texts)], pa.binary())

        examples = (
            texts_df.join(F.broadcast(sample_df), "id")
            .select(
                "id", "label", map_texts(pool_vectors, "binary", "text").alias("pooled")
            )
            .groupBy("id", "label")
            .agg(F.min("pooled").alias("pooled"))
            .toArrow()
            .sort_by("id")
        )
        features = np.frombuffer(b"".join(examples["pooled"].to_pylist()), np.float32)
        network = fit_network(
            features.reshape(-1, POOLED_SIZE), examples["label"].to_numpy()
        )
        return cls(vectors, network)

    def score(
        self, docs: DataFrame, text: str = "text", output: str = "score"
    ) -> DataFrame:
        """Add each document's quality score as the ``output`` column."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            pooled = self.vectors.pool(texts)
            # Round off floating-point noise that depends on the other rows in the batch.
            return pa.array(
                self.network.probabilities(pooled).round(9) * pooled.any(axis=1)
            )

        return docs.withColumn(output, map_texts(predict_proba, "double", text))

    def keep_good(
        self, docs: DataFrame, threshold: float, text: str = "text"
    ) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, preserving the input schema."""
        score_col = unique_column_name(docs, "score")
        return (
            self.score(docs, text, score_col)
            .filter(F.col(score_col) >= threshold)
            .drop(score_col)
        )
