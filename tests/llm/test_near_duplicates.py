"""Test the similarity join against a brute-force all-pairs comparison in plain Python."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcast.llm import jobs, metric_join, near_duplicates, voronoi
from starcast.llm.near_duplicates import (
    JoinSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from starcast.llm.pivot_cells import assign_pivot_cells
from starcast.llm.texts import read_corpus
from starcast.session import create_small_df
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    make_df_with_colliding_columns,
    split_words,
)


def make_shingles(text, n_words):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + n_words])
        for i in range(max(1, len(words) - n_words + 1))
        if words
    }


def all_links(sets, threshold_percent):
    pairs = combinations(enumerate(sets), 2)
    overlaps = ((a, b, len(x & y), len(x) + len(y)) for (a, x), (b, y) in pairs if x)
    return {
        (a, b)
        for a, b, n, total in overlaps
        if 100 * n >= threshold_percent * (total - n)
    }


def find_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


def make_near_duplicate_texts():
    texts = [
        "One two",
        "one  TWO",
        "one",
        "É a",
        "é a",
        *(generate_text(seed, 80) for seed in range(20)),
    ]
    for seed in range(4):
        texts += [
            replace_random_words(generate_text(seed, 120), variant, variant % 6)
            for variant in range(25)
        ]
    words = generate_text(50, 400).split()
    return texts + [" ".join(words[i : i + 100]) for i in range(0, 300, 4)]


def make_clustered_sets():
    """Build an overlapping chain, well-separated clusters and a large, partly connected cluster."""
    rng = random.Random(3)
    sets = [set(range(i, i + 60)) for i in range(0, 400, 3)]
    for start, n_sets, max_edits in [
        *((1000 * i, 25, 8) for i in range(1, 9)),
        (20_000, 260, 9),
    ]:
        for _ in range(n_sets):
            toggled = rng.sample(range(start, start + 90), rng.randint(0, max_edits))
            sets.append(set(range(start, start + 60)).symmetric_difference(toggled))
    return sets


def packed(elements):
    return np.array(sorted(elements), np.uint64).tobytes()


@pytest.mark.parametrize(
    "settings", [JoinSettings(3, 90), JoinSettings(region_bytes=30_000)]
)
def test_clusters_match_brute_force(spark, settings):
    rows = make_edge_case_rows(make_near_duplicate_texts())
    sets = [make_shingles(row[1], settings.n_words) for row in rows]
    labels = find_connected_components(len(rows), all_links(sets, settings.percent))

    def get_min_doc_id(label):
        ids = (
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        )
        return min(ids, default=None)

    expected = [
        (row[0], len(shingles), get_min_doc_id(label))
        for row, shingles, label in zip(rows, sets, labels)
    ]
    actual = cluster_near_duplicates(
        make_df_with_colliding_columns(spark, rows), settings
    ).collect()
    assert sort_rows(row[:3] for row in actual) == sort_rows(expected)
    texts = make_near_duplicate_texts()
    assert all(
        row.text_id == texts.index(texts[row[0]])
        for row in actual
        if row[0] in range(1000)
    )


def test_pivot_partitioning_colocates_every_similar_pair(spark):
    texts = list(dict.fromkeys(make_near_duplicate_texts()))
    settings = JoinSettings(3, 90)
    nodes_df, sets_df = near_duplicates._build_texts_and_sets(
        make_documents_df(spark, texts), settings
    )
    ids = dict(nodes_df.select("node", "doc_id").collect())
    sets = [make_shingles(text, 3) for text in texts]
    home_pivots, members = {}, {}
    for cell in assign_pivot_cells(sets_df, settings.percent).collect():
        node_set = sets[ids[cell.node]]
        pivot_set = sets[ids[cell.pivot]]
        if cell.node != cell.pivot:
            assert cell.distance == pytest.approx(
                len(node_set ^ pivot_set) / len(node_set | pivot_set)
            )
        members.setdefault(cell.pivot, set()).add(ids[cell.node])
        if cell.at_home:
            assert home_pivots.setdefault(ids[cell.node], cell.pivot) == cell.pivot
    edges = all_links(sets, settings.percent)
    assert all(
        a in members[home_pivots[b]] or b in members[home_pivots[a]] for a, b in edges
    )
    assert any(home_pivots[a] != home_pivots[b] for a, b in edges)
    assert len(members) > 6 and sum(map(len, members.values())) < 1.3 * len(home_pivots)


def test_sets_with_too_many_unique_shingles_are_assigned_no_cell(spark):
    # All texts share 92 of their 100 shingles, so every pair has a Jaccard similarity of 85%.
    common_prefix = " ".join(f"w{n}" for n in range(94))
    texts = [
        common_prefix + "".join(f" own{i}x{n}" for n in range(8)) for i in range(300)
    ]
    _, sets_df = near_duplicates._build_texts_and_sets(
        make_documents_df(spark, texts), JoinSettings(3, 90)
    )
    assert (
        near_duplicates._filter_candidates(sets_df).count() == 300
        and assign_pivot_cells(sets_df, 90).isEmpty()
    )


def test_sample_corpus_clusters_match_brute_force(spark, medium_tables):
    ids, texts = zip(
        *sorted(read_corpus(spark, medium_tables).select("doc_id", "text").collect())
    )
    sets = [set(map(hash, make_shingles(text, 3))) for text in texts]
    labels = find_connected_components(len(sets), all_links(sets, 90))
    expected = [
        (doc_id, len(shingles), ids[label])
        for doc_id, shingles, label in zip(ids, sets, labels)
    ]
    assert sorted(jobs.close_copy_classes(spark, medium_tables).collect()) == expected


def test_similar_pairs_are_listed_once_and_threshold_is_inclusive(spark):
    texts = list(
        dict.fromkeys(
            ["a b c d e f g h i j", "a b c d e f g h i", *make_near_duplicate_texts()]
        )
    )
    expected = all_links([make_shingles(text, 1) for text in texts], 90)
    actual = find_similar_pairs(
        make_documents_df(spark, texts), JoinSettings(1, 90)
    ).collect()
    assert sorted(row[:2] for row in actual) == sorted(expected)
    assert min(actual) == (0, 1, 0.9)


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text = generate_text(1, 200)
    docs_df = make_df_with_colliding_columns(
        spark,
        make_edge_case_rows(
            [
                text,
                replace_random_words(text, 1, 1),
                text.upper(),
                text,
                generate_text(2, 200),
            ]
        ),
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected_ids = [0, 2, 4, 1000, 1001, 1002, 1003, 1004, 1004, None, -5]
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        zip(expected_ids)
    )


@pytest.mark.parametrize("every_link", [False, True])
def test_recursive_region_join_matches_brute_force(every_link):
    sets = make_clustered_sets()
    region = voronoi.Region(
        list(map(len, sets)), list(map(packed, sets)), 90, every_link
    )
    region.join(np.ones(len(sets), bool))
    if every_link:
        assert {(a, b) for a, b in region.links if a != b} == all_links(sets, 90)
    else:
        assert region.roots.tolist() == find_connected_components(
            len(sets), all_links(sets, 90)
        )


@pytest.mark.parametrize("every_link", [False, True])
def test_oversized_region_is_split_into_bounded_tasks_without_losing_matches(
    spark, monkeypatch, every_link
):
    sets = make_clustered_sets()
    byte_limit = 200_000
    max_region_sizes = []
    original_join = metric_join._joined

    def join_spy(members_df, *args):
        sizes_df = members_df.groupBy("region").agg(
            F.expr(f"sum({metric_join.MEMBER_BYTES_SQL}) AS weight")
        )
        max_region_sizes.append(sizes_df.agg(F.max("weight")).first()[0] or 0)
        return original_join(members_df, *args)

    monkeypatch.setattr(metric_join, "_joined", join_spy)
    rows = [
        (0, node, len(elements), packed(elements)) for node, elements in enumerate(sets)
    ]
    members_df = create_small_df(
        spark, rows, "region bigint, node bigint, size bigint, elements binary"
    )
    edges = {
        row[:2]
        for row in metric_join.metric_join(
            members_df, 90, every_link, byte_limit
        ).collect()
    }
    expected = all_links(sets, 90)
    assert find_connected_components(len(sets), edges) == find_connected_components(
        len(sets), expected
    )
    assert edges == expected if every_link else len(edges) < len(expected)
    assert len(max_region_sizes) > 1 and max(max_region_sizes) < 2.5 * byte_limit
