"""Test the trie-based Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.support import get_data_dir, create_df, rows
from watchfloor.llm.components import label_components
from watchfloor.llm.jaccard import JaccardJoin, drop_near_duplicates
from watchfloor.llm.queries import similar_documents
from watchfloor.llm.set_trie import TokenSet, links_among


def shingles(text, width):
    words = corpus.split_words(corpus.ascii_lower(text))
    return (
        set(corpus.sliding_windows(words, min(width, len(words)))) if words else set()
    )


def find_similar_pairs(sets, threshold):
    def is_similar(left, right):
        scaled_min_overlap = threshold.numerator * (len(left) + len(right))
        scale = threshold.numerator + threshold.denominator
        return 0 < scaled_min_overlap <= scale * min(
            len(left), len(right)
        ) and scaled_min_overlap <= scale * len(left & right)

    return {
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if is_similar(sets[a], sets[b])
    }


def find_connected_components(num_nodes, edges):
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for member in components[b]:
                components[member] = components[a]
    return components


def brute_force(records, width, threshold):
    sets = [shingles(text, width) for _, text in records]
    components = find_connected_components(
        len(sets), find_similar_pairs(sets, Fraction(str(threshold)))
    )
    min_ids = [
        min(
            (records[node][0] for node in component if records[node][0] is not None),
            default=None,
        )
        for component in components
    ]
    expected = [
        (doc_id, len(shingle_set), min_id)
        for (doc_id, _), shingle_set, min_id in zip(records, sets, min_ids)
    ]
    return corpus.sort_nulls_first(expected), len(set(map(id, components)))


def generate_near_duplicates(seed):
    """Generate near-duplicates above and below the threshold, a chain of cumulative edits, and many exact duplicates."""
    rng = random.Random(seed)
    word_lists = []
    for cluster_size in (2, 2, 3, 5, 8, 60):
        original = corpus.random_words(rng, rng.randint(40, 160))
        word_lists += [
            corpus.apply_random_edits(rng, original, rng.randint(0, 6))[
                rng.randint(0, 12) :
            ]
            for _ in range(cluster_size)
        ]
    for _ in range(30):
        word_lists.append(corpus.apply_random_edits(rng, word_lists[-1], 2))
    word_lists += [
        corpus.random_words(rng, rng.randint(1, 30), vocabulary=2) for _ in range(40)
    ]
    texts = [corpus.join_with_random_whitespace(rng, words) for words in word_lists] + [
        " ".join(word_lists[0]).upper()
    ] * 70
    return list(
        zip(rng.sample(range(-500, 500), len(texts)), texts)
    ) + corpus.edge_case_texts(1000)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)),
        min_size=1,
        max_size=14,
    ),
    st.sampled_from([Fraction(1, 3), Fraction(3, 5), Fraction(4, 5), Fraction(1)]),
)
def test_trie_returns_all_similar_pairs_or_spanning_forest(set_specs, threshold):
    full_sets = [
        shared | {(label, i) for i in range(num_unique)}
        for label, (shared, num_unique) in enumerate(set_specs)
    ]
    sets = [
        TokenSet(label, len(full_sets[label]), np.array(sorted(shared)))
        for label, (shared, _) in enumerate(set_specs)
    ]
    expected = find_similar_pairs(full_sets, threshold)
    assert sorted(
        tuple(sorted(edge)) for edge in links_among(sets, threshold, every_link=True)
    ) == sorted(expected)
    spanning_edges = {tuple(sorted(edge)) for edge in links_among(sets, threshold)}
    assert spanning_edges <= expected and len(spanning_edges) < len(sets)
    assert find_connected_components(
        len(sets), spanning_edges
    ) == find_connected_components(len(sets), expected)


@pytest.mark.parametrize(
    ("width", "threshold", "bounds"),
    [
        (4, 0.85, {}),
        (5, 0.8, {"block_bytes": 20_000, "tile_weight": 6_000}),
        (2, 0.5, {}),
    ],
)
def test_components_match_brute_force(spark, width, threshold, bounds):
    records = generate_near_duplicates(width)
    expected, num_components = brute_force(records, width, threshold)
    result = JaccardJoin(
        corpus.create_texts_df(spark, records), width, threshold, **bounds
    ).components()
    assert rows(result, "doc_id", "n_shingles", "component_id") == expected
    kept_rows = rows(result.filter("kept"), "doc_id", "component_id")
    assert len(kept_rows) == num_components and all(
        doc_id == component_id for doc_id, component_id in kept_rows
    )


@pytest.mark.parametrize("seats_kept", ["false", "tile % 3 = 0"])
def test_prefix_tiles_find_pairs_missed_by_sketches(spark, monkeypatch, seats_kept):
    assign_by_sketch = JaccardJoin._seats_by_sketch
    monkeypatch.setattr(
        JaccardJoin,
        "_seats_by_sketch",
        lambda join: assign_by_sketch(join).filter(seats_kept),
    )
    records = generate_near_duplicates(11)
    result = JaccardJoin(
        corpus.create_texts_df(spark, records), 3, 0.75, tile_weight=9_000
    ).components()
    assert (
        rows(result, "doc_id", "n_shingles", "component_id")
        == brute_force(records, 3, 0.75)[0]
    )


def test_star_shaped_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    """Page 0 is the template. Every other page adds enough unique words to match only page 0."""
    template = [f"w{i}" for i in range(90)]
    pages = [
        " ".join(template + [f"own{page}.{n}" for n in range(12 if page else 0)])
        for page in range(3_000)
    ]
    assignment_counts = []
    join_tiles = JaccardJoin._links_in_tiles

    def join_tiles_spy(join, assignments_df):
        assignment_counts.append(assignments_df.count())
        return join_tiles(join, assignments_df)

    monkeypatch.setattr(JaccardJoin, "_links_in_tiles", join_tiles_spy)
    result = JaccardJoin(
        corpus.create_texts_df(spark, list(enumerate(pages))), 4, 0.85
    ).components()
    assert rows(result.groupBy("component_id").count()) == [(0, len(pages))]
    assert sum(assignment_counts) < 2.2 * len(pages)


def test_finds_all_similar_pairs_among_distinct_texts(spark):
    texts = list(dict.fromkeys(text for _, text in generate_near_duplicates(9) if text))
    join = JaccardJoin(
        corpus.create_texts_df(spark, list(enumerate(texts))),
        4,
        0.7,
        tile_weight=12_000,
    )
    doc_id_by_node = dict(rows(join.nodes(), "node", "doc_id"))
    actual = sorted(
        tuple(sorted([doc_id_by_node[a], doc_id_by_node[b]]))
        for a, b in rows(join.links())
    )
    assert actual == sorted(
        find_similar_pairs([shingles(text, 4) for text in texts], Fraction(7, 10))
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(200)]
    records = list(
        enumerate(map(" ".join, [words[:100], words[:85], words[100:], words[116:]]), 1)
    )
    result = JaccardJoin(corpus.create_texts_df(spark, records), 1, 0.85).components()
    assert rows(result, "doc_id", "component_id") == [(1, 1), (2, 1), (3, 3), (4, 4)]


def test_long_documents_match_only_when_threshold_is_met(spark):
    rng = random.Random(6)
    original = corpus.random_words(rng, 120_000)
    records = list(
        enumerate(
            " ".join(corpus.apply_random_edits(rng, original, num_edits))
            for num_edits in (1_500, 0, 9_000)
        )
    )
    actual = rows(
        JaccardJoin(corpus.create_texts_df(spark, records)).components(),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert (actual, 2) == brute_force(records, 5, 0.8)


@pytest.mark.parametrize(("tasks", "links_at_once"), [(1, 1_000), (7, 1)])
def test_components_are_independent_of_edge_partitioning(spark, tasks, links_at_once):
    rng = random.Random(5)
    edges = [tuple(rng.sample(range(200), 2)) for _ in range(130)]
    edges_df = create_df(spark, "a long, b long", edges).repartition(tasks)
    labels = dict(rows(label_components(edges_df, links_at_once), "node", "component"))
    components = find_connected_components(200, edges)
    assert set(labels) == {node for edge in edges for node in edge}
    assert all(
        {other for other in labels if labels[other] == label} == components[node]
        for node, label in labels.items()
    )
    assert all(label in components[node] for node, label in labels.items())


def test_handles_empty_input_and_conflicting_columns(spark):
    assert drop_near_duplicates(corpus.create_texts_df(spark, [])).count() == 0
    docs = corpus.with_conflicting_columns(
        corpus.create_texts_df(spark, corpus.edge_case_texts(0)), "kept", "n_shingles"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    corpus.assert_conflicting_columns_preserved(deduped_df, "kept", "n_shingles")


def test_report_matches_brute_force(spark):
    report = similar_documents(spark, get_data_dir("sf0.01"))
    assert (
        rows(report, "doc_id", "n_shingles", "component_id")
        == brute_force(corpus.load_test_texts(), 4, 0.85)[0]
    )
