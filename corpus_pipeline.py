"""From raw documents to training tokens: filter, deduplicate, redact, mix and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes a session, the previous stage's output, and the data directory. Its result is
written as Parquet and read back by the next stage, so losing an executor recomputes at most part
of one stage. Every stage handles nulls, duplicate rows, extra columns and empty input.
"""

import argparse
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import jobs
from panelkit.llm.minhash import drop_near_duplicates
from panelkit.llm.mixing import (
    mix_sources,
    take_slots,
    compute_temperature_mixture,
    with_positions,
)
from panelkit.llm.pieces import encode_texts
from panelkit.llm.secret_scan import redact_secrets
from panelkit.llm.tables import COLUMNS, load, resolve_tokenizer_path
from panelkit.plans.study import Study
from panelkit.session import build_session
from panelkit.storage import new_scratch_path

DOCUMENT = COLUMNS["documents"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with no words.

    The classifier is trained on the documents and labels in the data directory.
    """
    classifier = jobs.fit_quality_classifier(spark, sf_dir)
    return classifier.keep_good(docs.select(*DOCUMENT), jobs.QUALITY_THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the smallest id.

    Texts with no words never match and are retained. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT), threshold=0.8, shingle_words=5)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for affected rows. Other rows are unchanged."""
    redacted_df = redact_secrets(
        docs.select(*DOCUMENT, F.xxhash64("text").alias("before"))
    )
    n_chars = F.when(F.xxhash64("text") != F.col("before"), F.length("text"))
    return redacted_df.withColumn(
        "n_chars", n_chars.otherwise(F.col("n_chars"))
    ).select(*DOCUMENT)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources by temperature-scaled weights, downsampling the largest sources.

    A null source is treated as a separate source. Rows are returned in mixture order.
    """
    docs = docs.select(*DOCUMENT)
    weights, slots = compute_temperature_mixture(
        docs, block_size=jobs.DOCUMENTS_PER_BLOCK
    )
    mixed_df = mix_sources(docs, weights, jobs.DOCUMENTS_PER_BLOCK)
    return take_slots(mixed_df, slots).select(*DOCUMENT)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text into SentencePiece ids plus an EOS id; null text yields only the EOS id.

    ``decoded_sha256`` is the digest of the text decoded from those ids, for round-trip checks.
    ``position`` is the document's zero-based index in the mixture; train in that order.
    """
    model_path = resolve_tokenizer_path(jobs.PIECE_MODEL)
    docs = with_positions(docs).select("position", *DOCUMENT)
    encoded_df = encode_texts(docs, model_path, with_decoded=True)
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    decoded_sha256 = F.sha2("decoded", 256).alias("decoded_sha256")
    return encoded_df.select(
        "doc_id", "lang", "source", "position", n_tokens, "ids", decoded_sha256
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in a data directory and return the final stage's output.

    Each stage's table is written under ``output_dir``, or the shared directory by default. To
    resume after a failure, rerun with the same ``output_dir``: completed stages are reused unless
    the documents, labels or vocabulary have changed.
    """
    docs = load(spark, sf_dir, "documents")
    # A new scratch directory has no results to reuse, so skip the scan that fingerprints sources.
    sources = [docs, load(spark, sf_dir, "labels")] if output_dir else []
    settings = [name for name, _ in STAGES], Path(
        resolve_tokenizer_path(jobs.PIECE_MODEL)
    ).read_bytes()
    study = Study(
        spark, output_dir or new_scratch_path(spark, "corpus"), sources, settings
    )
    for name, stage in STAGES:
        study.write(name, partial(stage, spark, docs, sf_dir))
        docs = study.table(name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir, arguments.output_dir)
