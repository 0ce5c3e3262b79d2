"""Tests for SimHash fingerprints, the Gray-order tree and near-duplicate groups against brute force."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tabsmith.llm import queries
from tabsmith.llm.simhash.components import connected_components
from tabsmith.llm.simhash.fingerprints import fingerprint
from tabsmith.llm.simhash.gray_tree import GrayTree, gray_rank
from tabsmith.llm.simhash.groups import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
from tabsmith.llm.simhash.routes import (
    choose_equal_bands,
    mask_first_permutation,
    permute_bits,
    route_masks,
)
from tests.llm.corpora import EDGE_CASE_ROWS, bag


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_edges(hashes, max_distance):
    pairs = combinations(range(len(hashes)), 2)
    return [
        (i, j) for i, j in pairs if (hashes[i] ^ hashes[j]).bit_count() <= max_distance
    ]


def brute_force_components(n_nodes, edges):
    labels = np.arange(n_nodes)
    for edge in edges:
        min_label, max_label = sorted(labels[list(edge)])
        labels[labels == max_label] = min_label
    return labels.tolist()


def make_clustered_hashes(count: int) -> list[int]:
    """Generate chains and clusters of hashes, most within a small Hamming distance of an earlier one."""
    rng, hashes = Random(count), [0, 2**64 - 1]
    while len(hashes) < count:
        flipped_bits = rng.sample(range(64), rng.choice([0, 1, 2, 3, 3, 3, 4, 5, 30]))
        hashes.append(rng.choice(hashes[-20:]) ^ sum(1 << bit for bit in flipped_bits))
    return rng.sample(hashes, count)


@given(st.text("abAÉ \n\x0b\x1c\xa0"))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode(), 3) == plain_fingerprint(text)


def test_bit_counts_do_not_overflow_on_long_text():
    assert fingerprint(b"a " * 140_000, 3) == plain_fingerprint("a a a")


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 2**40 + 5, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ (ranks >> 1)).tolist() == ranks.tolist()


@pytest.mark.parametrize(("count", "distance"), [(1, 3), (2, 0), (700, 3), (700, 40)])
def test_tree_finds_exactly_the_pairs_within_hamming_distance(count, distance):
    tree = GrayTree.of(np.array(make_clustered_hashes(count), np.uint64))
    expected = brute_force_edges(tree.codes.tolist(), distance)
    assert (
        sorted(pair for chunk in tree.links(distance) for pair in zip(*chunk))
        == expected
    )
    if distance <= 3:
        assert tree.leaders(distance).tolist() == brute_force_components(
            count, expected
        )


def test_masks_cover_each_bit_once_per_root_to_leaf_path():
    tree = GrayTree.of(np.array(make_clustered_hashes(100), np.uint64))
    for leaf in range(100):
        assert (
            sum(int(masks[leaf // 4**level]) for level, masks in enumerate(tree.masks))
            == 2**64 - 1
        )


def test_connected_components_of_chain_and_star_graphs(frame):
    chain = Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((499, leaf) for leaf in range(100, 499)),
        (50, 50),
    ]
    expected = {
        node: root
        for node, root in enumerate(brute_force_components(500, edges))
        if node != root
    }
    assert bag(connected_components(frame("one bigint, other bigint", edges))) == bag(
        expected.items()
    )


@given(st.sets(st.integers(0, 63), max_size=6), st.integers(1, 3))
def test_at_least_one_route_mask_excludes_all_differing_bits(flipped_bits, equal_bands):
    diff_mask = sum(1 << bit for bit in flipped_bits)
    assert any(
        mask & diff_mask == 0
        for mask in route_masks(len(flipped_bits), equal_bands).tolist()
    )


def test_equal_band_count_grows_with_corpus_size():
    assert [
        choose_equal_bands(count, 3) for count in (0, 10**6, 10**9, 10**11)
    ] == [1, 1, 2, 3]
    assert choose_equal_bands(10**11, 0) == choose_equal_bands(10**11, 63) == 1


@given(st.integers(0, 2**64 - 1))
def test_permutation_moves_mask_bits_to_front_and_is_invertible(mask):
    permutation = mask_first_permutation(mask)
    permuted = permute_bits(np.array([mask], np.uint64), permutation)
    assert permuted.item() == 2**64 - 2 ** (64 - mask.bit_count())
    assert permute_bits(permuted, np.argsort(permutation)).item() == mask


@pytest.mark.parametrize(("cell_rows", "equal_bands"), [(4, None), (50, 3)])
def test_splitting_cells_preserves_connected_components(frame, cell_rows, equal_bands):
    hashes = make_clustered_hashes(400) + [7] * 200
    signed_hashes = np.array(hashes, np.uint64).view(np.int64).tolist()
    fingerprints_df = frame(
        "doc_id bigint, fingerprint bigint", enumerate(signed_hashes)
    )
    groups_df = group_fingerprints(fingerprints_df, 3, cell_rows, equal_bands)
    component_ids = [row.component_id for row in sorted(groups_df.collect())]
    assert component_ids == brute_force_components(
        len(hashes), brute_force_edges(hashes, 3)
    )


def test_edge_case_rows_are_grouped(odd_docs, no_docs):
    groups_df = near_duplicate_groups(odd_docs).select("doc_id", "component_id")
    singletons = [(doc_id, doc_id) for doc_id in (4, 5, 5, None, 6, -7)]
    assert bag(groups_df) == bag([(1, 1), (2, 1), (3, 1), *singletons])
    assert near_duplicate_groups(no_docs).count() == 0


def test_drop_near_duplicates_keeps_one_row_per_group(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert bag(deduped_df) == bag(EDGE_CASE_ROWS[i] for i in (0, 3, 5, 7, 8, 9))


def test_job_matches_brute_force(spark, tiny_dir):
    texts = (
        pq.read_table(f"{tiny_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    hashes = list(map(plain_fingerprint, texts))
    components = brute_force_components(len(hashes), brute_force_edges(hashes, 3))
    expected = [
        (doc_id, f"{simhash:016x}", components[doc_id])
        for doc_id, simhash in enumerate(hashes)
    ]
    assert sorted(queries.simhash_groups(spark, tiny_dir).collect()) == expected
