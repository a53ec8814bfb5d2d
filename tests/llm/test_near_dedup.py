"""Tests for the Jaccard join and connected components against an all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybrook.llm import queries
from tallybrook.llm.dedup import near, tiles
from tallybrook.llm.dedup.components import connected_components
from tallybrook.llm.dedup.shingles import Similarity, compute_sketches
from tallybrook.session import session_settings
from tests.llm.corpus import (
    make_document,
    mutate_text,
    create_documents_df,
    ascii_lower,
    make_documents,
    random_text,
    words_of,
)
from tests.support import assert_rows_equal, create_df


def shingles(text, width):
    words = words_of(ascii_lower(text))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def meets_jaccard_threshold(left, right, percent):
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def reference_clusters(rows, similarity):
    rows = sorted(rows, key=lambda row: (row["doc_id"] is None, row["doc_id"]))
    shingle_sets = [shingles(row["text"], similarity.words) for row in rows]
    roots = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if roots[i] != roots[j] and meets_jaccard_threshold(
            shingle_sets[i], shingle_sets[j], similarity.percent
        ):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    cluster_sizes = Counter(roots)
    return [
        (
            rows[index]["doc_id"],
            len(shingle_sets[index]),
            rows[root]["doc_id"],
            cluster_sizes[root],
            index == root,
        )
        for index, root in enumerate(roots)
    ]


def borderline_texts():
    """Generate clusters near the similarity thresholds, mixed with texts that share boilerplate."""
    rng = random.Random(1)
    boilerplate = random_text(25, "notice")
    texts = [f"{random_text(rng.randint(1, 40), n)} {boilerplate}" for n in range(60)]
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 60))) for _ in range(60)]
    for size in (12, 40, 150, 700):
        words = random_text(size, f"family {size}").split()
        for seed in range(45):
            start = rng.randint(0, size // 12)
            texts.append(
                mutate_text(
                    " ".join(words[start:]), rng.randint(0, 1 + size // 40), seed
                )
            )
    chain_words = random_text(400, "chain").split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 4)]
    rng.shuffle(texts)
    return texts


def test_shingle_counts_and_components_match_reference(spark, corpus):
    corpus_dir, rows = corpus
    assert_rows_equal(
        queries.jaccard_join(spark, corpus_dir),
        reference_clusters(rows, Similarity(3, 90)),
    )


@pytest.mark.parametrize(
    ("similarity", "block_members"),
    [(Similarity(3, 90), 3), (Similarity(5, 80), 1024), (Similarity(1, 50), 8)],
)
def test_clusters_match_reference_regardless_of_tile_size(
    spark, similarity, block_members
):
    rows = make_documents(borderline_texts())
    clusters_df = near.cluster_near_duplicates(
        create_documents_df(spark, rows), similarity, block_members
    )
    assert_rows_equal(clusters_df, reference_clusters(rows, similarity))


@pytest.mark.parametrize(("own_words", "components"), [(1, 1), (80, 1200)])
def test_work_is_linear_when_all_texts_share_a_passage(
    spark, monkeypatch, own_words, components
):
    passage = random_text(200, "shared")
    original_links = near._links
    member_counts = []

    def spy_on_links(members, **kwargs):
        member_counts.append(members.count())
        return original_links(members, **kwargs)

    monkeypatch.setattr(near, "_links", spy_on_links)
    texts = [f"{passage} {random_text(own_words, seed)}" for seed in range(1200)]
    clusters_df = near.cluster_near_duplicates(
        create_documents_df(spark, make_documents(texts)), block_members=16
    )
    assert clusters_df.select("component_id").distinct().count() == components
    assert sum(member_counts) < 20 * len(texts)


def test_threshold_is_inclusive_and_one_row_per_cluster_is_kept(spark):
    words = random_text(14, "ten shingles").split()
    rows = [
        make_document(doc_id, " ".join(words[:count]))
        for doc_id, count in ((3, 14), (2, 12), (1, 10))
    ]
    deduplicated_df = near.drop_near_duplicates(
        create_documents_df(spark, [*rows, *rows, make_document(9, None)])
    )
    assert_rows_equal(
        deduplicated_df, [row.values() for row in (*rows[1:], make_document(9, None))]
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    size=st.integers(1, 300), percent=st.integers(30, 100), seed=st.integers(0, 10**6)
)
def test_pairs_at_threshold_pass_prefix_and_bitmap_filters(size, percent, seed):
    rng = random.Random(seed)
    similarity = Similarity(1, percent)
    max_unshared = size * 100 // percent - size
    n_left_only = rng.randint(0, max_unshared)
    shared = [f"s{seed}-{n}" for n in range(size)]
    # The unshared words are longer, so they fill the prefixes first.
    unshared = [f"unshared{seed}-{n}" for n in range(max_unshared)]
    texts = pa.array(
        [
            " ".join(shared + unshared[:n_left_only]),
            " ".join(shared + unshared[n_left_only:]),
        ]
    )
    sketches = pa.table(
        {**compute_sketches(texts, similarity), "node": [0, 1], "label": [0, 1]}
    )

    left, right = sketches.to_pylist()
    assert len({*left["prefix"]} & {*right["prefix"]}) > max(
        left["spare"], right["spare"]
    )
    assert len(tiles.filter_candidates(sketches, similarity)) == 2
    assert (
        len(tiles.verify_candidates(sketches.append_column("text", texts), similarity))
        == 1
    )


def test_bitmap_filter_prunes_texts_with_half_overlap():
    texts = pa.array(
        [f"{random_text(200, 'shared')} {random_text(200, n)}" for n in range(50)]
    )
    tile = pa.table(
        {**compute_sketches(texts, Similarity()), "node": range(50), "label": range(50)}
    )
    assert len(tiles.filter_candidates(tile, Similarity())) == 0


def test_finds_connected_components_across_partitions(spark):
    path_nodes = random.Random(2).sample(range(100), 100)
    star_edges = [(999, leaf) for leaf in range(200, 260)]
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *star_edges,
        *star_edges,
        (500, 500),
        (-1, 700),
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        roots_df = connected_components(create_df(spark, edges, "a bigint, b bigint"))
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in range(201, 260)
    ]
    assert_rows_equal(roots_df, [*expected, (999, 200), (700, -1)])
