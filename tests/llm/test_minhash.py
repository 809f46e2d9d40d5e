import random
import string
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from panelkit.llm import components, jobs
from panelkit.llm.components import connected_components
from panelkit.llm.minhash import (
    drop_near_duplicates,
    required_half_bands,
    near_duplicates,
)
from panelkit.llm.tables import load
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    smallest_reachable,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_rows_equal

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(texts, threshold_pct):
    """Compute the expected rows from exact Jaccard similarity, using list indices as keys."""
    shingle_sets = []
    for words in (words_of((text or "").translate(LOWER)) for text in texts):
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    postings = defaultdict(list)
    for key, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            postings[shingle].append(key)
    overlaps = Counter(
        pair for keys in postings.values() for pair in combinations(keys, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = smallest_reachable(len(shingle_sets), edges)
    return [
        (key, len(shingle_sets[key]), root, key == root)
        for key, root in enumerate(roots)
    ]


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_connected_components_of_paths_stars_and_random_edges(spark):
    rng = random.Random(0)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((299, leaf) for leaf in range(200, 300))]
    edges += [(rng.randrange(300, 600), rng.randrange(300, 600)) for _ in range(160)]
    roots = smallest_reachable(600, edges)
    actual = connected_components(spark.createDataFrame(edges, "node long, root long"))
    assert_rows_equal(
        actual, [(node, root) for node, root in enumerate(roots) if node != root]
    )


def test_long_chain_forms_single_component(spark):
    edges = spark.range(30_000).selectExpr("xxhash64(id) node", "xxhash64(id + 1) root")
    sizes = connected_components(edges).groupBy("root").count()
    assert sizes.select("count").collect() == [(30_000,)]


def test_lower_threshold_requires_more_half_bands():
    assert [
        required_half_bands(threshold, 4, 1e-6) for threshold in (1, 0.85, 0.8)
    ] == [1, 20, 28]


def test_handles_edge_case_texts_chains_and_threshold_boundary(spark):
    words = random_text(1, 400).split()
    long_text = random_text(2, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d",
        "A  b\nC d",
        "a b c d e",
        "É",
        "é",
    ]
    # Sharing 17 of 20 shingles exactly meets the 85% threshold; 84 of 100 falls below it.
    texts += [" ".join(words[:24]), " ".join(words[:21])]
    texts += [" ".join(words[50:154]), " ".join(words[50:138])]
    texts += [" ".join(words[start : start + 100]) for start in range(300, 200, -5)]
    texts += [
        long_text,
        apply_random_edits(long_text, 300, 0),
        long_text[: len(long_text) // 2] + random_text(3, 30_000),
    ]
    docs = with_clashing_columns(make_documents(spark, enumerate(texts)))
    assert_rows_equal(
        near_duplicates(docs, 0.85).drop("row_hash"), brute_force(texts, 85)
    )


@pytest.mark.parametrize("block_rows", [8, 1024])
def test_finds_all_duplicates_in_large_loose_cluster(spark, block_rows):
    texts = [random_text(1, 200)]
    for seed in range(120):
        texts.append(
            apply_random_edits(
                random.Random(seed).choice(texts[:10]), seed % 6 + 1, seed
            )
        )
    passage = random_text(2, 100)
    texts = [
        *texts[1:],
        *(f"{passage} {random_text(seed, seed)}" for seed in range(3, 40)),
    ]
    result = near_duplicates(
        make_documents(spark, enumerate(texts)), block_rows=block_rows
    )
    expected = brute_force(texts, 80)
    assert 10 < sum(kept for *_, kept in expected) < 120
    assert_rows_equal(result.drop("row_hash"), expected)


def test_finds_all_duplicates_among_documents_sharing_boilerplate(spark):
    boilerplate = random_text(0, 150)
    texts = [f"{boilerplate} {random_text(seed, 30)}" for seed in range(1, 400)]
    texts += [f"{text} more" for text in texts[::10]]
    result = near_duplicates(
        make_documents(spark, enumerate(texts)), 0.95, block_rows=16
    )
    assert_rows_equal(result.drop("row_hash"), brute_force(texts, 95))


def test_tile_rows_scale_linearly_for_templated_documents(spark, monkeypatch):
    original_map_tiles = components.map_tiles
    tile_rows = Counter()

    def map_tiles_spy(tiles, *args):
        tile_rows[size] += tiles.count()
        return original_map_tiles(tiles, *args)

    monkeypatch.setattr(components, "map_tiles", map_tiles_spy)
    for size in (400, 1600):
        texts = [
            f"{random_text(0, 160)} {random_text(seed, 40)}" for seed in range(1, size)
        ]
        docs = make_documents(spark, enumerate([*texts, f"{texts[7]} more"]))
        duplicates = near_duplicates(docs, 0.85, block_rows=32).filter("NOT kept")
        assert_rows_equal(duplicates.select("doc_id", "component_id"), [(size - 1, 7)])
    assert tile_rows[1600] < 4.4 * tile_rows[400]


def test_drop_near_duplicates_keeps_one_row_per_component(spark, any_size):
    first, second, third = (random_text(seed, 100) for seed in range(3))
    expected = [(1, first), (2, second), (None, third), (3, None), (4, None), (5, "")]
    duplicates = [
        (1, first),
        (None, first),
        (2, first + " more"),
        (9, second.upper()),
        (None, third),
    ]
    docs = with_clashing_columns(make_documents(spark, duplicates + expected))
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_rows_equal(result.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(make_documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, data_dir):
    docs = sorted(load(spark, data_dir, "documents", "doc_id", "text").collect())
    expected = [
        (docs[i].doc_id, num_shingles, docs[root].doc_id, kept)
        for i, num_shingles, root, kept in brute_force([doc.text for doc in docs], 85)
    ]
    assert_rows_equal(jobs.text_near_duplicates(spark, data_dir), expected)
