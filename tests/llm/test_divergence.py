import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelkit.llm import divergence, jobs, sql
from panelkit.llm.batches import Ragged
from panelkit.llm.divergence import compute_source_divergence
from panelkit.llm.sparse_merge import (
    TermWeighting,
    SparseTermCounts,
    compute_l1_distances,
    intersect,
)
from tests.llm.support import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    settings,
)

SCHEMA = "lang string, source string, text string"


def make_corpus():
    rng = random.Random(0)
    terms = [a + b for a in "abcDÉé" for b in ("x", "Y", "'s", "1z", "😀")]
    rows = []
    for _ in range(200):
        source = rng.choice(["hot"] * 4 + ["a", "B", "é", "\U0001f600", "～", "", None])
        vocab = random.Random(str(source)).sample(terms, 12)
        rows.append(
            (rng.choice(["en", "de", None]), source, " ".join(rng.choices(vocab, k=6)))
        )
    rows += [
        ("en", "silent", "123 ..."),
        ("en", "mute", None),
        ("en", "long", "ax " * 50_000),
    ]
    rows += [("rare", "a", "once"), ("rare", "b", "only"), ("alone", "a", "x")]
    return (
        rows + [("odd", str(len(text or "") % 3), text) for text in EDGE_CASE_TEXTS] * 3
    )


def reference_audit(rows, min_documents, top_terms):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in ([cell or "" for cell in row] for row in rows):
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        counts[lang][source].update(terms)
        doc_freqs[lang].update(set(terms))

    for lang, sources in counts.items():
        vocab = [
            term for term, count in doc_freqs[lang].items() if count >= min_documents
        ]

        def compute_weights(freqs):
            total = sum(freqs[term] + 5 for term in vocab)
            return {term: 1 + 10**9 * (freqs[term] + 5) // total for term in vocab}

        overall = compute_weights(sum(sources.values(), Counter()))
        for source, freqs in sources.items():
            p, others = compute_weights(freqs), {
                s: compute_weights(c) for s, c in sources.items() if s != source
            }
            parts = {
                "pair": {
                    s: sum(abs(p[t] - q[t]) for t in vocab) for s, q in others.items()
                },
                "term": {
                    t: p[t] - overall[t]
                    for t in vocab
                    if freqs[t] and p[t] > overall[t]
                },
            }
            for part, values in parts.items():
                ranked = sorted(
                    values.items(), key=lambda pair: (-pair[1], pair[0].encode())
                )
                for rank, pair in enumerate(
                    ranked[: top_terms if part == "term" else None], 1
                ):
                    yield lang, source, part, *pair, rank


@given(st.integers(0, 300), st.integers(0, 3000), st.integers(0, 99))
def test_galloping_intersection_matches_numpy(small_size, large_size, seed):
    rng = np.random.default_rng(seed)
    arrays = [
        np.unique(rng.integers(2000, size=size)) for size in (small_size, large_size)
    ]
    _, *expected = np.intersect1d(*arrays, return_indices=True)
    np.testing.assert_array_equal(intersect(*arrays), expected)
    np.testing.assert_array_equal(intersect(*arrays[::-1]), expected[::-1])


SPARSE_COUNTS = st.dictionaries(
    st.integers(0, 9), st.integers(1, 9) | st.integers(1, 10**15)
)


@given(st.lists(st.tuples(SPARSE_COUNTS, SPARSE_COUNTS), min_size=1))
def test_sparse_l1_distances_match_dense_for_small_and_large_counts(pairs):
    def to_sparse(groups):
        entries = np.array(
            [pair for freqs in groups for pair in sorted(freqs.items())], np.int64
        )
        ids, counts = entries.reshape(-1, 2).T
        totals = np.array([sum(freqs.values()) + 5 * 12 for freqs in groups])
        return SparseTermCounts(
            Ragged.of_lengths(ids, list(map(len, groups))), counts, totals
        )

    def to_dense(freqs):
        counts = [freqs.get(term, 0) + 5 for term in range(12)]
        return np.array([10**9 * count // sum(counts) for count in counts])

    actual = compute_l1_distances(
        *map(to_sparse, zip(*pairs)), np.full(len(pairs), 12), TermWeighting(5, 10**9)
    )
    assert actual.tolist() == [
        np.abs(to_dense(a) - to_dense(b)).sum() for a, b in pairs
    ]


def test_source_divergence_matches_brute_force(spark):
    docs = with_clashing_columns(spark.createDataFrame(make_corpus(), SCHEMA))
    actual = compute_source_divergence(
        docs.withColumn("term", F.lit(1)), min_documents=3, top_terms=4
    )
    assert_rows_equal(actual, expected := list(reference_audit(make_corpus(), 3, 4)))
    assert ("rare", "a", "pair", "b", 0, 1) in expected
    assert not re.search("Cartesian|NestedLoop", get_physical_plan(actual))


def test_divergence_is_independent_of_segment_tile_and_block_sizes(spark, monkeypatch):
    limits = {
        "_SEGMENT_TERMS": 4,
        "_TILE_SOURCES": 3,
        "_MERGED_TERMS": 20,
        "_BLOCK_BYTES": 300,
    }
    for name, value in limits.items():
        monkeypatch.setattr(divergence, name, value)
    docs = spark.createDataFrame(
        make_corpus(), "source string, `a.b` string, body string"
    )
    with settings(spark, LARGE_DATA_CONF):
        actual = compute_source_divergence(
            docs, 3, text="body", lang="source", source="a.b"
        )
        assert_rows_equal(actual, list(reference_audit(make_corpus(), 3, 50)))


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_returns_no_rows_without_terms_or_source_pairs(spark, rows):
    actual = compute_source_divergence(spark.createDataFrame(rows, SCHEMA))
    assert (
        actual.columns == "lang source part item value rank".split()
        and actual.isEmpty()
    )


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        jobs.source_divergence(spark, data_dir), sql.SOURCE_DIVERGENCE, data_dir
    )
