import pytest

from panelkit.llm.tables import resolve_tokenizer_path
from panelkit.llm.token_files import read_token_files, write_token_files
from tests.llm.support import make_documents

TOKENIZER_PATH = resolve_tokenizer_path("word_bpe_49k.json")


def test_sampled_bounds_balance_shards_for_keys_beyond_double_precision(
    spark, tmp_path
):
    keys = range(2**62, 2**62 + 3000)
    docs = make_documents(spark, ((key, None) for key in reversed(keys)))
    index = write_token_files(docs, str(tmp_path), TOKENIZER_PATH, end_id=1, shards=5)
    assert [row.n_documents for row in index.collect()] == pytest.approx(
        [600] * 5, rel=0.3
    )
    offsets = read_token_files(spark, str(tmp_path)).select("start", "doc_id")
    assert sorted(offsets.collect()) == list(enumerate(keys))


def test_writes_every_row_when_all_keys_are_null(spark, tmp_path):
    write_token_files(
        make_documents(spark, [(None, "")] * 3), str(tmp_path), TOKENIZER_PATH, end_id=1
    )
    assert read_token_files(spark, str(tmp_path)).collect() == [
        (None, n, [1]) for n in range(3)
    ]
