"""Tests of the Hamming join and duplicate grouping against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, rows
from tests.llm.corpora import collect_column_by_id, make_documents_df, prose
from wordkin.llm import (
    hamming_join,
    linking,
    minhash,
    near_duplicates,
    queries,
    statements,
)
from wordkin.llm.minhash import HAMMING_RADIUS, SIGNATURE_LENGTH, SimilarityConfig
from wordkin.runtime.scratch import checkpoint
from wordkin.sources.tables import create_local_dataframe


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}at{position}"
    return " ".join(words)


def brute_force_components(texts: list[str], width: int) -> list[int]:
    tokenized = [text.split() for text in texts]
    shingles = [
        {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and 5 * len(shingles[a] & shingles[b]) >= 4 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def test_signatures_within_hamming_radius_share_an_index_key():
    rng = np.random.default_rng(0)
    original = rng.integers(256, size=(1, SIGNATURE_LENGTH), dtype=np.uint8)
    # In the worst case, mismatches are spread evenly at two per chunk.
    worst_case = np.flatnonzero(np.arange(SIGNATURE_LENGTH) % minhash.CHUNK_LENGTH < 2)
    cases = [
        worst_case[1:],
        *(rng.permutation(SIGNATURE_LENGTH)[:HAMMING_RADIUS] for _ in range(200)),
    ]
    for positions in [*cases, worst_case]:
        mutated = original.copy()
        mutated[0, positions] += 1
        key_matches = minhash.index_keys(original) == minhash.index_keys(mutated)
        assert key_matches.any() == (len(positions) <= HAMMING_RADIUS)
        assert minhash.first_shared_key(original != mutated) == key_matches.argmax()


def test_signature_distance_estimates_similarity():
    texts = [
        " ".join(f"{pair}:{i}" for i in range(n))
        for pair in range(200)
        for n in (100, 80)
    ]
    sketches = minhash.Sketches.of(
        pa.table(minhash.compute_sketches(pa.array(texts), width=1))
    )
    left_indices = np.arange(0, 400, 2)
    distances = sketches.errors(left_indices, left_indices + 1).sum(axis=1)
    assert distances.mean() == pytest.approx(0.2 * SIGNATURE_LENGTH, abs=1.5)
    assert distances.std() == pytest.approx((0.16 * SIGNATURE_LENGTH) ** 0.5, abs=1)
    assert len(sketches.candidates(left_indices, left_indices + 1, 80)) == 200


@pytest.mark.parametrize("tile_size", [4096, 8])
def test_hamming_join_returns_exactly_the_unconnected_pairs_within_radius(
    spark, monkeypatch, tile_size
):
    monkeypatch.setattr(hamming_join, "MAX_TILE_SIZE", tile_size)
    rng = np.random.default_rng(1)
    centers = rng.integers(256, size=(3, SIGNATURE_LENGTH), dtype=np.uint8).repeat(
        30, axis=0
    )
    noise = rng.integers(256, size=centers.shape, dtype=np.uint8)
    signatures = np.where(rng.random(centers.shape) < 0.18, noise, centers)
    parity = bytes(minhash.PARITY_BITS // 8)
    node_rows = [
        (node, 9, signature.tobytes(), parity)
        for node, signature in enumerate(signatures)
    ]
    nodes_df = checkpoint(
        create_local_dataframe(spark, node_rows, f"node long, {minhash.SKETCH_SCHEMA}")
    )
    components_df = create_local_dataframe(
        spark, [(node, 0) for node in range(20)], "node long, component long"
    )

    pairs = combinations(range(90), 2)
    expected_pairs = [
        (a, b)
        for a, b in pairs
        if b >= 20 and (signatures[a] != signatures[b]).sum() <= HAMMING_RADIUS
    ]
    assert 300 < len(expected_pairs) < 900
    assert (
        rows(
            hamming_join.HammingIndex.of(nodes_df, 90).crossing_pairs(components_df, 80)
        )
        == expected_pairs
    )


@pytest.mark.parametrize("width", [2, 5])
def test_duplicate_groups_match_brute_force(spark, width):
    cluster = [
        apply_random_edits(prose(0, 150), seed % (30 // width), seed)
        for seed in range(150)
    ]
    chain = [prose(1, 200)]
    for seed in range(25):
        chain.append(apply_random_edits(chain[-1], 16 // width, seed))
    texts = cluster + chain + [prose(seed) for seed in range(2, 30)]
    random.Random(0).shuffle(texts)
    groups_df = near_duplicates.find_duplicate_groups(
        make_documents_df(spark, texts), SimilarityConfig(width)
    )
    assert collect_column_by_id(groups_df, "component_id") == brute_force_components(
        texts, width
    )


@pytest.mark.parametrize("part_size", [1000, 25])
def test_connected_components_merge_stars_and_chains_across_partitions(
    spark, monkeypatch, part_size
):
    monkeypatch.setattr(linking, "LINKS_PER_PART", part_size)
    chain = random.Random(0).sample(range(100, 160), 60)
    edges = [*((50, leaf) for leaf in range(50)), *pairwise(chain), (200, 201)]
    components_df = linking.find_connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    )
    sizes_df = components_df.groupBy("component").agg(F.count("*"), F.max("node"))
    assert rows(sizes_df) == [(0, 51, 50), (100, 60, 159), (200, 2, 201)]


def test_large_cluster_requires_few_candidate_pairs(spark, monkeypatch):
    original_confirm = near_duplicates._confirm
    candidate_counts = []

    def confirm_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_confirm(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    texts = [
        apply_random_edits(prose(0, 150), 1 + seed % 12, seed) for seed in range(800)
    ]
    near_duplicates.find_duplicate_groups(
        make_documents_df(spark, texts), SimilarityConfig(2)
    )
    assert sum(candidate_counts) < 8 * len(texts)

    # The duplicated original becomes the center of the star graphs, leaving few pairs to verify.
    near_duplicates.find_duplicate_groups(
        make_documents_df(spark, texts + 2 * [prose(0, 150)]), SimilarityConfig(2)
    )
    assert candidate_counts[-1] < len(texts) / 4


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    texts = [
        prose(0, 11),
        prose(0, 9).upper(),
        prose(1, 15),
        prose(1, 12),
        "a",
        "A\n",
        "É",
        "é",
        "",
        "",
    ]
    groups_df = near_duplicates.find_duplicate_groups(
        make_documents_df(spark, texts), SimilarityConfig(2)
    )
    assert collect_column_by_id(groups_df, "n_shingles") == [
        10,
        8,
        14,
        11,
        1,
        1,
        1,
        1,
        0,
        0,
    ]
    assert collect_column_by_id(groups_df, "component_id") == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
    ]


def test_deduplicate_keeps_one_row_per_edge_case_group(odd_docs):
    null_id_copy_df = odd_docs.filter("doc_id = 4").replace(4, None, "doc_id")
    deduplicated_df = near_duplicates.deduplicate(odd_docs.union(null_id_copy_df))
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert rows(deduplicated_df.select("doc_id", "text")) == rows(
        odd_docs.select("doc_id", "text").distinct()
    )


def test_deduplicate_handles_empty_input(no_docs):
    assert near_duplicates.deduplicate(no_docs).collect() == []


def test_query_matches_reference_sql(spark, small_dir):
    groups_df = queries.near_duplicate_groups(spark, small_dir)
    assert_matches_sql(groups_df, statements.NEAR_DUPLICATE_GROUPS_SQL, small_dir)
