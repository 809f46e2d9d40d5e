from collections import Counter
from functools import partial
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from panelkit.llm.jobs import DOCUMENTS_PER_BLOCK
from panelkit.llm.secret_scan import scan_secrets
from panelkit.llm.tables import load, resolve_tokenizer_path
from panelkit.storage import current_revision
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    with_clashing_columns,
    words_of,
)
from tests.llm.test_mixing import largest_deviation
from tests.support import assert_rows_equal

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)
REFERENCE_TOKENIZER = SentencePieceProcessor(
    model_file=resolve_tokenizer_path("piece_bpe_32k.model")
)

DUPLICATE_ROW = (20, random_text(2, 80), "en", "web", 1)
# The password is a dummy test value.
ROW_WITH_SECRET = (21, "my password = made-up-value-1 leaked", None, "web", None)
EDGE_CASE_ROWS = [
    *((key, text, None, None, None) for key, text in enumerate(EDGE_CASE_TEXTS)),
    (None, random_text(1, 100_000), "en", "web", 5),
    DUPLICATE_ROW,
    DUPLICATE_ROW,
    ROW_WITH_SECRET,
]


@pytest.fixture
def odd_stage(spark, tiny_data_dir):
    docs = with_clashing_columns(spark.createDataFrame(EDGE_CASE_ROWS, SCHEMA))
    return lambda name: STAGES[name](spark, docs, tiny_data_dir).collect()


def test_each_stage_processes_previous_stage_output(spark, data_dir, tmp_path):
    docs = load(spark, data_dir, "documents")
    skewed_source = F.when(F.col("doc_id") % 3 == 0, "hot").otherwise(F.col("source"))
    docs.withColumn("source", skewed_source).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = load(spark, data_dir, "labels")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    tokens = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    filtered, deduped, redacted, mixed, _ = (
        spark.read.parquet(current_revision(spark, f"{tmp_path}/out/{name}"))
        for name in STAGES
    )
    assert all(
        stage.dtypes == docs.dtypes for stage in (filtered, deduped, redacted, mixed)
    )

    labelled = (df.join(labels, "doc_id") for df in (docs, filtered))
    before, after = (dict(df.groupBy("quality").count().collect()) for df in labelled)
    assert after[1] > 0.98 * before[1] and after.get(0, 0) < 0.05 * before[0]
    assert deduped.count() == deduped.select("text").distinct().count()
    assert (
        0.8 * filtered.count()
        < deduped.count()
        < filtered.select("text").distinct().count()
    )

    ids_with_secrets = scan_secrets(deduped).where("size(secrets) > 0").select("doc_id")
    assert_rows_equal(redacted.exceptAll(deduped).select("doc_id"), ids_with_secrets)
    assert redacted.count() == deduped.count() and not ids_with_secrets.isEmpty()
    assert (
        scan_secrets(redacted)
        .where("size(secrets) > 0 OR n_chars != length(text)")
        .isEmpty()
    )

    assert mixed.exceptAll(redacted).isEmpty()
    assert redacted.exceptAll(mixed).select("source").distinct().collect() == [("hot",)]
    expected = {
        row.doc_id: REFERENCE_TOKENIZER.encode(row.text, add_eos=True)
        for row in mixed.collect()
    }
    assert dict(tokens.select("doc_id", "ids").collect()) == expected

    ordered = tokens.select("position", "source").toPandas().sort_values("position")
    assert ordered["position"].tolist() == list(range(len(expected)))
    is_block_start = ordered.groupby("source").cumcount() % DOCUMENTS_PER_BLOCK == 0
    block_sources = ordered["source"][is_block_start].tolist()
    assert largest_deviation(block_sources, Counter(block_sources)) < 1


def test_classifier_drops_texts_without_words(odd_stage):
    assert all(
        row in EDGE_CASE_ROWS and words_of(row.text)
        for row in odd_stage("quality_classifier")
    )


def test_removes_duplicate_rows(odd_stage):
    assert_rows_equal(odd_stage("near_duplicates"), list(set(EDGE_CASE_ROWS)))


def test_redacts_only_rows_with_secrets(odd_stage):
    redacted_row = (21, "my [REDACTED] leaked", None, "web", 20)
    assert_rows_equal(odd_stage("secret_scan"), [*EDGE_CASE_ROWS[:-1], redacted_row])


def test_mixing_keeps_rows_with_null_source(odd_stage):
    mixed = odd_stage("source_mixing")
    assert_rows_equal(mixed, EDGE_CASE_ROWS)


def test_token_ids_match_reference_tokenizer(odd_stage):
    expected = [
        REFERENCE_TOKENIZER.encode(text or "", add_eos=True)
        for _, text, *_ in EDGE_CASE_ROWS
    ]
    assert [row.ids for row in odd_stage("sentencepiece")] == expected


def test_decoded_text_hashes_match_reference_tokenizer(odd_stage):
    texts = [
        REFERENCE_TOKENIZER.decode(REFERENCE_TOKENIZER.encode(text or ""))
        for _, text, *_ in EDGE_CASE_ROWS
    ]
    expected = [sha256(text.encode()).hexdigest() for text in texts]
    assert [row.decoded_sha256 for row in odd_stage("sentencepiece")] == expected


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(spark, tiny_data_dir, name):
    assert (
        STAGES[name](spark, spark.createDataFrame([], SCHEMA), tiny_data_dir).collect()
        == []
    )


def test_restart_skips_completed_stages_unless_input_changes(
    spark, data_dir, tiny_data_dir, tmp_path, monkeypatch
):
    calls = []

    def run_flaky_stage(name, spark, docs, sf_dir):
        calls.append(name)
        if len(calls) == 2:
            raise OSError("storage is away")
        return docs

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, partial(run_flaky_stage, name)) for name in "ab"],
    )
    with pytest.raises(OSError):
        corpus_pipeline.run(spark, tiny_data_dir, str(tmp_path))
    for input_dir, expected_calls in [
        (tiny_data_dir, "abb"),
        (tiny_data_dir, "abb"),
        (data_dir, "abbab"),
    ]:
        result = corpus_pipeline.run(spark, input_dir, str(tmp_path))
        assert_rows_equal(result, load(spark, input_dir, "documents"))
        assert calls == list(expected_calls)
