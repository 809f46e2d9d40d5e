import hashlib
import random
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from panelkit.llm import jobs
from panelkit.llm.batches import Ragged
from panelkit.llm.piece_file import read_sentencepiece_model
from panelkit.llm.piece_merges import MergeTable
from panelkit.llm.pieces import SentencePieceCodec, decode_ids, encode_texts
from panelkit.llm.tables import load, resolve_tokenizer_path
from tests.llm.support import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
)

MODEL_PATH = resolve_tokenizer_path("piece_bpe_32k.model")
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)
CODEC = SentencePieceCodec(read_sentencepiece_model(MODEL_PATH))


def assert_matches_reference_tokenizer(texts):
    ids = CODEC.encode(pa.array(texts), add_end=True)
    expected = REFERENCE_TOKENIZER.encode(texts, add_eos=True)
    assert [row.tolist() for row in ids.rows()] == expected
    assert CODEC.decode(ids).to_pylist() == REFERENCE_TOKENIZER.decode(expected)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text("the  an\u2581\n=-é𐍈"), min_size=1, max_size=5))
def test_encoding_matches_sentencepiece_for_arbitrary_text(texts):
    assert_matches_reference_tokenizer(texts)


@pytest.mark.parametrize("unit", ["a", " ", "=", "ab", "the", "-= ", "ion"])
def test_encoding_matches_sentencepiece_for_very_long_words(unit):
    letters = "".join(random.Random(unit).choices("etaoin" + unit, k=20_000))
    assert_matches_reference_tokenizer(
        ["short", unit * 200_000, letters, "x" + unit * 1001 + letters]
    )


@settings(deadline=None, max_examples=100)
@given(st.randoms(use_true_random=False), st.text("ab", min_size=1, max_size=120))
def test_windowed_merge_matches_reference_bpe_for_arbitrary_scores(rng, word):
    candidates = [
        "".join(letters) for size in (2, 3, 4) for letters in product("ab", repeat=size)
    ]
    vocab = ["a", "b", *rng.sample(candidates, 15)]
    scores = {piece: rng.randint(0, 5) for piece in vocab}
    pieces = list(word)
    while mergeable := [
        pos for pos, (a, b) in enumerate(pairwise(pieces)) if a + b in scores
    ]:
        pos = max(mergeable, key=lambda pos: scores[pieces[pos] + pieces[pos + 1]])
        pieces[pos : pos + 2] = [pieces[pos] + pieces[pos + 1]]

    table = MergeTable(
        {piece: i for i, piece in enumerate(vocab)}, list(scores.values())
    )
    symbols = Ragged.of_lengths(
        np.array([vocab.index(letter) for letter in word]), [len(word)]
    )
    assert [vocab[i] for i in table.merge(symbols, window=2).values] == pieces


# IDs of special tokens, spaces, and the UTF-8 byte-fallback tokens for two characters.
EDGE_CASE_IDS = [0, 1, 2, 35, 259, 28705, 198, 172, 229, 153, 132]
ANY_ID = st.integers(0, 31_999) | st.sampled_from(EDGE_CASE_IDS)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.lists(ANY_ID, max_size=8), min_size=1, max_size=4))
def test_decoding_matches_sentencepiece_for_arbitrary_ids(rows):
    ids = Ragged.of_lengths(
        np.array(sum(rows, []), np.int32), [len(row) for row in rows]
    )
    assert CODEC.decode(ids).to_pylist() == [
        REFERENCE_TOKENIZER.decode(row) for row in rows
    ]


def test_round_trip_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, random_text(1, 400_000)),
        (20, "twice"),
        (20, "twice"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    result = decode_ids(encode_texts(docs, MODEL_PATH), MODEL_PATH).collect()
    assert [row[:-2] for row in result] == [(*row, *CLASHING_NAMES) for row in rows]
    for row in result:
        assert row.ids == REFERENCE_TOKENIZER.encode(row.text or "", add_eos=True)
        assert row.decoded == REFERENCE_TOKENIZER.decode(row.ids)


def test_decoding_skips_null_ids_and_rejects_out_of_range_ids(spark):
    df = spark.createDataFrame([(None,), ([],), ([None, 264],)], "ids array<long>")
    assert [row.decoded for row in decode_ids(df, MODEL_PATH).collect()] == [
        "",
        "",
        "a",
    ]
    with pytest.raises(ValueError, match="between 0 and 31999"):
        CODEC.decode(Ragged.of_lengths(np.array([32_000]), [1]))


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_texts(make_documents(spark, []), MODEL_PATH, with_decoded=True).collect()
        == []
    )


def test_rejects_non_bpe_model(tmp_path):
    # Append a trainer spec message with model type "unigram", which overrides the original.
    (tmp_path / "other.model").write_bytes(
        Path(MODEL_PATH).read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="is not BPE"):
        read_sentencepiece_model(str(tmp_path / "other.model"))


def test_job_computes_digests_for_every_document(spark, data_dir):
    def compute_digests(key, text):
        ids = REFERENCE_TOKENIZER.encode(text or "", add_eos=True)
        payloads = " ".join(map(str, ids)), REFERENCE_TOKENIZER.decode(ids)
        return (
            key,
            len(ids),
            *(hashlib.sha256(payload.encode()).hexdigest() for payload in payloads),
        )

    docs = load(spark, data_dir, "documents", "doc_id", "text").collect()
    expected = sorted(compute_digests(*row) for row in docs)
    assert sorted(jobs.piece_round_trip(spark, data_dir).collect()) == expected
