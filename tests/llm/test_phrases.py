import random
import re
from collections import Counter, defaultdict
from itertools import starmap

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelkit.llm import jobs, phrases, sql, word_ids
from panelkit.llm.expressions import floor_ratio
from panelkit.llm.phrases import find_frequent_phrases, mine_collocations
from panelkit.llm.quotient_filter import FingerprintCodec, Tally
from panelkit.operators.joins import fits_broadcast
from panelkit.session import BROADCAST_BYTES_KEY
from tests.llm.support import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_rows_equal,
    settings,
)

SCHEMA = "lang string, text string"
KEYS = st.text("ab \x00\n\xff", min_size=1, max_size=2)


def make_corpus():
    rng = random.Random(0)
    tokens = [*"abcdefg", "A", "É", "é", "New York", "new york city", "x y z u v w"]
    tokens += [*".,\n\t!", "b;"]
    texts = (" ".join(rng.choices(tokens, k=rng.randrange(60))) for _ in range(150))
    rows = [(rng.choice(["en", "en", "d e", "und", None]), text) for text in texts]
    return (
        rows
        + [("odd", text) for text in EDGE_CASE_TEXTS] * 4
        + [("long", "la " * 50_000)]
    )


def reference_counts(rows, max_words):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in range(1, max_words + 1):
                counts[lang or "und"].update(
                    zip(*(words[offset:] for offset in range(size)))
                )
    return counts


def reference_collocations(rows, min_count, max_words, top_k, subsumption_pct):
    for lang, freqs in reference_counts(rows, max_words).items():
        n = sum(count for words, count in freqs.items() if len(words) == 1)
        candidates = {
            " ".join(w): w
            for w, count in freqs.items()
            if len(w) > 1 and count >= min_count
        }
        scored = []
        for phrase, words in candidates.items():
            superphrases = (
                w
                for p, w in candidates.items()
                if p != phrase and f" {phrase} " in f" {p} "
            )
            if all(
                100 * freqs[other] < subsumption_pct * freqs[words]
                for other in superphrases
            ):
                splits = [
                    (freqs[words[:k]], freqs[words[k:]]) for k in range(1, len(words))
                ]
                scores = [
                    1000 * freqs[words] * n // (left * right) for left, right in splits
                ]
                scored.append(
                    (phrase, freqs[words], *splits[np.argmin(scores)], n, min(scores))
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1))


@given(
    st.data(), st.integers(1, 7), st.sampled_from([16, 21, 32, 40]), st.integers(0, 6)
)
def test_merged_filters_preserve_ngrams_and_counts(
    data, num_words, id_bits, range_bits
):
    codec = FingerprintCodec(num_words, id_bits)
    ids = st.integers(0, 2) | st.integers(0, 2**id_bits - 1)
    expected, filters = Counter(), []
    for shard in data.draw(st.lists(st.lists(ids, min_size=num_words), min_size=1)):
        starts = np.arange(len(shard) - num_words + 1)
        multiplier = data.draw(st.sampled_from([1, 128, 2**50]))
        fingerprints, counts = Tally.of(codec.fingerprints(np.array(shard), starts))
        filters += Tally(fingerprints, counts * multiplier).filters(
            codec.widths, range_bits
        )
        for start in starts:
            expected[tuple(shard[start : start + num_words])] += multiplier
    fingerprints, counts = Tally.merged([qf.tally() for qf in filters])
    actual = zip(map(tuple, codec.ngrams(fingerprints).tolist()), counts.tolist())
    assert sorted(actual) == sorted(expected.items())


@given(
    st.sets(KEYS, min_size=1), st.lists(st.sets(KEYS, min_size=1)), st.integers(1, 4)
)
def test_shard_id_lookup_matches_dict_lookup_for_each_block(vocab, blocks, batch_rows):
    def pack_keys(block, keys):
        packed = word_ids._pack_by_shard(
            pa.array(sorted(keys)), np.arange(len(keys)), shards=1
        )
        return pa.Table.from_struct_array(packed).append_column(
            "block", pa.array([block], "int64")
        )

    shard = pa.concat_tables(
        [pack_keys(None, vocab), *starmap(pack_keys, enumerate(blocks))]
    )
    result_batches = word_ids._lookup_ids(shard.combine_chunks().to_batches(batch_rows))
    rows = [row for batch in result_batches for row in batch.to_pylist()]
    ids = {key: word_id for word_id, key in enumerate(sorted(vocab))}
    assert {row["block"]: dict(zip(row["places"], row["ids"])) for row in rows} == {
        block: {index: ids[key] for index, key in enumerate(sorted(keys)) if key in ids}
        for block, keys in enumerate(blocks)
    }


def test_ngrams_with_same_fingerprint_prefix_are_counted_separately():
    tally = Tally.of(np.array([[5, 5, 1, 5, 5], [2, 1, 9, 2, 1]], np.uint64))
    assert tally.fingerprints.tolist() == [[1, 5, 5], [9, 1, 2]]
    assert tally.counts.tolist() == [1, 2, 2]


def test_filter_ranges_are_balanced_and_smaller_than_raw_ngrams():
    ids = np.random.default_rng(0).zipf(1.2, 400_000) % 2**16
    codec = FingerprintCodec(2, 16)
    tally = Tally.of(codec.fingerprints(ids, np.arange(len(ids) - 1)))
    filters = list(tally.filters(codec.widths, 4))
    np.testing.assert_allclose(
        [qf.size for qf in filters], len(tally.counts) / 16, rtol=0.05
    )
    fields = (field for qf in filters for field in (*qf, *qf.remainders))
    assert sum(len(field) for field in fields if isinstance(field, bytes)) < 3 * len(
        tally.counts
    )


@pytest.mark.parametrize("shape", [(4, 5, 2000, 100), (3, 3, 7, 40)])
def test_collocations_match_brute_force(spark, shape):
    docs = with_clashing_columns(spark.createDataFrame(make_corpus(), SCHEMA))
    expected = list(reference_collocations(make_corpus(), *shape))
    assert_rows_equal(
        mine_collocations(docs.withColumn("words", F.lit(1)), *shape), expected
    )
    assert {row[0] for row in expected} == {"en", "d e", "und", "odd", "long"}


def test_counts_are_exact_with_no_broadcast_small_buffers_and_tiny_prefilter(
    spark, monkeypatch
):
    for name, value in {
        "_HELD_NGRAMS": 2000,
        "_FAN_OUT_BITS": 2,
        "_MAX_SIEVE_BITS": 64,
    }.items():
        monkeypatch.setattr(phrases, name, value)
    monkeypatch.setattr(word_ids, "_BLOCK_BYTES", 500)
    docs = spark.createDataFrame(make_corpus(), "`a.b` string, body string")
    counts = reference_counts(make_corpus(), 3)
    with settings(spark, LARGE_DATA_CONF):
        actual, _ = find_frequent_phrases(docs, 3, 3, text="body", lang="a.b")
    expected = [
        (lang, *pair)
        for lang in counts
        for pair in counts[lang].items()
        if pair[1] >= 3
    ]
    assert_rows_equal(actual, expected)


def test_counts_are_exact_when_only_most_frequent_words_are_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(word_ids, "_BLOCK_BYTES", 500)
    docs = spark.createDataFrame(make_corpus(), SCHEMA)
    counts = reference_counts(make_corpus(), 2)
    with settings(spark, {BROADCAST_BYTES_KEY: "800"}):
        actual, _ = find_frequent_phrases(docs, 3, 2)
        vocabulary = word_ids.Vocabulary(docs.fillna({"lang": "und", "text": ""}), 3)
        common_words = vocabulary.words.filter(
            F.col("count") >= vocabulary._least_common_count()
        )
        assert (
            fits_broadcast(common_words) and 5 < common_words.count() < vocabulary.size
        )
    expected = [
        (lang, *pair)
        for lang in counts
        for pair in counts[lang].items()
        if pair[1] >= 3
    ]
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", "too rare")]])
def test_returns_no_rows_without_candidates(spark, rows):
    actual = mine_collocations(spark.createDataFrame(rows, SCHEMA))
    assert (
        actual.columns == "lang rank phrase a l r n score".split() and actual.isEmpty()
    )


def test_scores_are_exact_beyond_64_bits(spark):
    numerator = (1000, 3**26, 7**16)
    denominator = (5**18 + 1, 11**12)
    score = floor_ratio(
        *([F.lit(factor) for factor in factors] for factors in (numerator, denominator))
    )
    assert spark.range(1).select(score).first()[0] == 1000 * 3**26 * 7**16 // (
        (5**18 + 1) * 11**12
    )


def test_job_matches_reference_sql(spark, data_dir):
    actual = jobs.phrase_collocations(spark, data_dir)
    assert_matches_sql(actual, sql.PHRASE_COLLOCATIONS, data_dir)
    assert actual.count() > 10
