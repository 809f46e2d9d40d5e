"""Jobs that run each corpus operator on its full input table with production settings.

Each job takes a Spark session and a data directory, and returns either one row per input row or an
aggregate report. For operators that produce text, ids or files, the job returns sizes and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import quality_rules, secret_scan, warc
from panelkit.llm.divergence import compute_source_divergence
from panelkit.llm.embedding_dedup import find_near_duplicate_vectors
from panelkit.llm.expressions import SPACE
from panelkit.llm.minhash import near_duplicates
from panelkit.llm.mixing import mix_sources, compute_temperature_mixture
from panelkit.llm.phrases import mine_collocations
from panelkit.llm.pieces import encode_texts
from panelkit.llm.quality_model import QualityClassifier
from panelkit.llm.substring_dedup import remove_repeats
from panelkit.llm.tables import load, resolve_tokenizer_path
from panelkit.llm.token_files import read_token_files, write_token_files
from panelkit.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from panelkit.storage import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.3
DOCUMENTS_PER_BLOCK = 4
REPORTED_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
INSULT_PATTERN = r"\b(idiot|moron|loser|worthless)\b"
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to compressed token files, then read back and summarize each document."""
    folder = output_dir or new_scratch_path(spark, "token-files")
    docs = load(spark, data_dir, "documents", "doc_id", "text")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(docs, folder, tokenizer_path, end_id=1, by_word=True)
    return read_token_files(spark, folder, packed=True).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in a temperature-scaled mix that downweights the largest sources.

    ``in_mix`` flags the part of the schedule that matches the target weights. The remaining rows
    are surplus documents from the largest sources.
    """
    docs = load(spark, data_dir, "documents", "doc_id", "source")
    weights, num_slots = compute_temperature_mixture(
        docs, block_size=DOCUMENTS_PER_BLOCK
    )
    mixed = mix_sources(docs, weights, DOCUMENTS_PER_BLOCK)
    return mixed.withColumn("in_mix", F.col("slot") < num_slots)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secret spans in each document, with counts and a digest for the three base kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.scan_secrets(
        load(spark, data_dir, "documents", "doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(serialize_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("secrets")).alias("spans"),
    )


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a similarity of at least 0.85."""
    docs = load(spark, data_dir, "documents", "doc_id", "text")
    return near_duplicates(docs, threshold=0.85).drop("row_hash")


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit the quality classifier on the documents, excluding the held-out labels."""
    docs = load(spark, data_dir, "documents", "doc_id", "text")
    return QualityClassifier.fit(
        docs, load(spark, data_dir, "labels").filter(~_is_held_out())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, holding out the labels of 20% of them for evaluation."""
    docs = load(spark, data_dir, "documents", "doc_id", "text")
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    scored = fit_quality_classifier(spark, data_dir).score(docs)
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics and apply quality rules. ``base_failed`` flags short or repetitive texts."""
    docs = load(spark, data_dir, "documents", "doc_id", "text")
    base_failed = quality_rules.TOO_SHORT.rejects(
        F.col
    ) | quality_rules.REPETITIVE.rejects(F.col)
    return quality_rules.apply_rules(docs, report=REPORTED_MEASURES).select(
        "doc_id", *REPORTED_MEASURES, base_failed.alias("base_failed"), "kept"
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, blocklist: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to the blocklist's ``url`` column.

    ``blocklist`` defaults to the URLs of pages matching ``INSULT_PATTERN``. This also blocks all
    other captures of those pages, under any equivalent form of their URLs.
    """
    if blocklist is None:
        blocklist = load(spark, data_dir, "pages").filter(
            F.col("html").rlike(INSULT_PATTERN)
        )
    pages = load(spark, data_dir, "pages", "page_id", "url")
    verdicts = filter_urls(pages, blocklist, URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "listed")


def page_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read back and summarize each record."""
    folder = output_dir or new_scratch_path(spark, "archives")
    archives = warc.write_archives(load(spark, data_dir, "pages"), folder)
    return warc.describe_records(warc.read_chunks(archives)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original_page_id").alias("refers_to"),
    )


def vector_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings linked by a cosine similarity of at least 0.9."""
    return find_near_duplicate_vectors(
        load(spark, data_dir, "embeddings"), threshold=0.9
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to SentencePiece ids and decode them, returning a digest of both."""
    docs = load(spark, data_dir, "documents", "doc_id", "text")
    return encode_texts(
        docs, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir), with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 2,000 collocations per language among phrases occurring at least 100 times."""
    docs = load(spark, data_dir, "documents", "lang", "text")
    return mine_collocations(docs, min_count=100, max_words=5, top=2000)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated passages of 35 words or more and return a digest of the remainder."""
    deduplicated = remove_repeats(
        load(spark, data_dir, "documents", "doc_id", "text"), window=35
    )
    normalized = F.trim(F.regexp_replace("text", rf"{SPACE}{{2,}}|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2(normalized, 256).alias("kept_sha256")
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source in a language, rank the other sources and its 50 most distinctive terms."""
    docs = load(spark, data_dir, "documents", "lang", "source", "text")
    return compute_source_divergence(docs, min_documents=30, smoothing=5, top_terms=50)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
