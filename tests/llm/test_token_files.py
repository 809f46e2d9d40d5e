import unicodedata
import zlib
from itertools import accumulate, chain
from pathlib import Path
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelkit.llm import jobs, rans
from panelkit.llm.tables import load, resolve_tokenizer_path
from panelkit.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from panelkit.llm.tokenizing import WordEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
)

WORDS = resolve_tokenizer_path("word_bpe_49k.json")
BYTES = resolve_tokenizer_path("byte_bpe_50k.json")
REFERENCE_TOKENIZERS = {path: Tokenizer.from_file(path) for path in (WORDS, BYTES)}
WORD_ENCODER = WordEncoder(Path(WORDS).read_text())


def library_ids(text, path=WORDS):
    return REFERENCE_TOKENIZERS[path].encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=50)
@given(
    st.lists(st.integers(0, 40), min_size=1, max_size=300), st.integers(1, 9), st.data()
)
def test_decodes_any_block_range_from_checkpoint(symbols, lanes, data):
    codec = rans.RansCodec(rans.scale_counts(np.bincount(symbols)))
    block = codec.encode(np.array(symbols), max_lanes=lanes, steps=4)
    start = data.draw(st.integers(0, len(symbols)))
    stop = data.draw(st.integers(start, len(symbols)))
    assert codec.decode(block).tolist() == symbols
    assert codec.decode(block, start, stop).tolist() == symbols[start:stop]


def test_encoded_size_is_near_entropy_and_corruption_is_isolated_to_segment():
    symbols = np.random.default_rng(0).zipf(1.3, 300_000) % 50_000
    counts = np.bincount(symbols)
    codec = rans.RansCodec(rans.scale_counts(counts))
    block = bytearray(codec.encode(symbols, max_lanes=64))
    assert len(block) < 1.05 * -np.log2(counts[symbols] / len(symbols)).sum() / 8

    block[len(block) // 2] ^= 0x10
    with pytest.raises(ValueError, match="checksum"):
        codec.decode(bytes(block))
    assert codec.decode(bytes(block), 250_000).tolist() == symbols[250_000:].tolist()


def test_rejects_zero_frequency_symbol():
    with pytest.raises(ValueError, match="lacks"):
        rans.RansCodec(rans.scale_counts(np.array([3, 0, 1]))).encode(np.array([1]))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.text("aAsStİ'.=<1 \n\u00a0\u0301\u0338é"), min_size=1, max_size=5
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    rows = next(WORD_ENCODER.encode([pa.array(texts)])).rows()
    assert [row.tolist() for row in rows] == [library_ids(text) for text in texts]


def test_handles_uppercase_in_added_tokens_and_before_combining_marks():
    marks = [
        chr(codepoint)
        for codepoint in range(0x110000)
        if unicodedata.combining(chr(codepoint))
    ]
    texts = ["a <|ENDOFTEXT|> b", "<|StartOfText|>", "IT'S Dog.", "Kİ ΟΔΟΣ"]
    texts += [
        f"{base}{mark}" for base in [*ascii_uppercase, "aT", "1J"] for mark in marks
    ]
    [encoded] = WORD_ENCODER.encode([pa.array(texts)])
    assert [ids.tolist() for ids in encoded.rows()] == list(map(library_ids, texts))


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        WordEncoder(Path(BYTES).read_text())


@pytest.mark.parametrize("path", [WORDS, BYTES], ids=["by_word", "whole"])
def test_edge_case_rows_round_trip_in_key_order(spark, tmp_path, path):
    rows = [
        (None, "no key"),
        (-(2**63), "least"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, random_text(1, 40_000)),
    ]
    rows += [(51, "twice"), (51, "twice"), (2**62, "near"), (2**62 + 1, "each other")]
    docs = with_clashing_columns(make_documents(spark, reversed(rows)))
    output_dir = f"file://{tmp_path}/token files"
    index = write_token_files(
        docs, output_dir, path, 1, path == WORDS, shards=3, block_tokens=20
    )

    ids = [[*library_ids(text, path), 1] for _, text in rows]
    expected = list(
        zip((key for key, _ in rows), accumulate(map(len, ids), initial=0), ids)
    )
    assert (
        list(map(tuple, read_token_files(spark, output_dir).orderBy("start").collect()))
        == expected
    )
    assert index.select("file").distinct().count() == 3 < index.count()
    chunks = read_token_range(spark, output_dir, 7, 90_000).orderBy("start").collect()
    assert [token for chunk in chunks for token in chunk.ids] == list(chain(*ids))[
        7:90_000
    ]


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    write_token_files(make_documents(spark, []), str(tmp_path), WORDS, 1)
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_rejects_existing_incomplete_and_corrupt_output(spark, tmp_path):
    docs = make_documents(spark, [(1, random_text(1, 100))])
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    write_token_files(docs, str(tmp_path), WORDS, 1, shards=1)
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), WORDS, 1)

    (shard,) = tmp_path.glob("*.rans")
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(Exception, match="fails its checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_job_returns_metadata_for_every_document(spark, data_dir):
    expected, start = [], 0
    for key, text in sorted(
        load(spark, data_dir, "documents", "doc_id", "text").collect()
    ):
        ids = np.array([*library_ids(text), 1], "<u4")
        expected.append((key, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    result = jobs.token_files(spark, data_dir)
    assert {dtype for _, dtype in result.dtypes} == {"bigint"}
    assert sorted(result.collect()) == expected
