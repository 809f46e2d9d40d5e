import random
from collections import Counter
from itertools import groupby
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelkit.llm import jobs, sql, substring_dedup
from panelkit.llm.substring_dedup import remove_repeats, find_repeated_spans
from panelkit.llm.suffix_tree import Passages, SuffixTree, find_repeats
from tests.llm.support import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
    words_of,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_rows_equal,
    settings,
)


def find_duplicate_window_starts(texts, window):
    """Return, for each text, the start offsets of word n-grams that occur more than once in the corpus."""
    ngrams_per_text = [
        list(zip(*(words_of(text)[offset:] for offset in range(window))))
        for text in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_per_text for ngram in ngrams)
    return [
        [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
        for ngrams in ngrams_per_text
    ]


def reference_removal(rows, window):
    for (key, text), starts in zip(
        rows, find_duplicate_window_starts([text for _, text in rows], window)
    ):
        words, removed = words_of(text), {
            start + offset for start in starts for offset in range(window)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        remaining = [
            word for position, word in enumerate(words) if position not in removed
        ]
        yield key, " ".join(remaining), len(words), len(removed), [
            (run[0], run[-1] + 1) for run in runs
        ]


def assert_removal(result, rows, window):
    actual = result.select("doc_id", "text", "n_words", "n_removed", "spans").collect()
    normalized = [(key, " ".join(words_of(text)), *rest) for key, text, *rest in actual]
    assert_rows_equal(normalized, list(reference_removal(rows, window)))


def test_internal_nodes_group_leaves_by_common_prefix():
    tree = SuffixTree.of(pa.array(["a b c ", "x ", "a b d ", "a bb ", "a b c "]))
    assert [len(set(tree.nodes(depth))) for depth in range(5)] == [1, 2, 2, 2, 1]
    leaves_by_depth = [
        np.flatnonzero(tree.nodes(depth) >= 0).tolist() for depth in range(1, 5)
    ]
    assert leaves_by_depth == [[0, 2, 3, 4], [0, 2, 4], [0, 4], []]


@given(st.lists(st.text("aab", max_size=60), min_size=1), st.integers(1, 12))
def test_find_repeats_returns_exactly_the_duplicate_windows(strings, window):
    texts = [" ".join(letters) for letters in [*strings, "c" * window]]
    passages = Passages(pa.array(texts), window)
    first, stop, anchor = passages.leaves()
    contexts = passages.spell(anchor, stop + window - 1), passages.spell(first, anchor)
    runs = zip(*find_repeats(*contexts, window))
    expected = zip(passages.offsets, find_duplicate_window_starts(texts, window))
    assert [
        first[leaf] + i for leaf, start, end in runs for i in range(start, end)
    ] == [offset + start for offset, starts in expected for start in starts]


def test_removes_all_occurrences_of_duplicate_passages_and_handles_edge_cases(spark):
    passage = random_text(0, 35)
    short_passage = random_text(1, 34)
    texts = [
        f"  Before,\n{passage}\n\nand  after. ",
        f"{random_text(2, 50)} {passage.replace(' ', chr(9))}",
        passage.upper(),
        *(
            f"{random_text(seed, 9)} {short_passage} {random_text(-seed - 9, 9)}"
            for seed in (3, 4)
        ),
        f"{random_text(5, 60)} twice in one text {random_text(5, 60)}",
        f"{random_text(6, 20_000)} {'la ' * 36} {random_text(7, 20)}",
        "li " * 35,
        *EDGE_CASE_TEXTS,
        " ".join(EDGE_CASE_TEXTS[1:]) * 4,
    ]
    rows = [
        *enumerate(texts),
        (None, passage),
        (None, random_text(8, 40)),
        *[(0, random_text(9, 40))] * 2,
    ]
    result = remove_repeats(with_clashing_columns(make_documents(spark, rows)))
    assert_removal(result, rows, 35)
    first_doc = result.filter("doc_id = 0 AND n_removed = 35").first()
    assert first_doc.text == "  Before,\nand  after. "
    assert [first_doc[name] for name in CLASHING_NAMES] == CLASHING_NAMES


@pytest.mark.parametrize("window, group_leaves", [(9, 3), (14, 40)])
def test_matches_brute_force_for_any_group_size(spark, window, group_leaves):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("aaaabbc", k=rng.randrange(80))) for _ in range(60)]
    texts += [
        f"{random_text(seed, 7)} {random_text(0, 20)} {random_text(seed + 99, 7)}"
        for seed in range(1, 31)
    ]
    rows = list(enumerate(texts))
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    ):
        assert_removal(
            remove_repeats(make_documents(spark, rows), window, group_leaves),
            rows,
            window,
        )


def test_extending_skewed_prefixes_bounds_group_size_despite_common_passage(spark):
    texts = [
        f"{random_text(n, 30)} {random_text(0, 60)} {random_text(n + 9999, 30)}"
        for n in range(1, 3000)
    ]
    texts += [
        " ".join(random.Random(seed).choices("abcd", k=300)) for seed in range(300)
    ]
    zeros = np.zeros(len(texts), np.int32)
    table = pa.table({"address": range(len(texts)), "start": zeros, "text": texts})

    def get_max_group_size(skewed_prefixes):
        batches = substring_dedup._route_leaves(
            35, skewed_prefixes, table.to_batches()[0]
        )
        return max(
            Counter(
                np.concatenate([batch["prefix"] for batch in batches]).tolist()
            ).values()
        )

    skewed_prefixes = substring_dedup._find_skewed_prefixes(
        spark.createDataFrame(table), 35, 200
    )
    assert (
        get_max_group_size(skewed_prefixes)
        < 300
        < 1500
        < get_max_group_size(SimpleNamespace(value=zeros[:0]))
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, random_text(0, 99))]])
def test_returns_no_spans_without_duplicates(spark, rows):
    assert_rows_equal(
        find_repeated_spans(make_documents(spark, rows)), [(*row, []) for row in rows]
    )


def test_job_matches_reference_sql(spark, data_dir):
    result = jobs.repeated_passages(spark, data_dir)
    assert_matches_sql(result, sql.REPEATED_PASSAGES, data_dir)
    assert result.filter("n_removed BETWEEN 1 AND n_words - 1").count() > 10
