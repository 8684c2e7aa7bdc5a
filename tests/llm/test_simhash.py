"""Test SimHash grouping against reference fingerprints and brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from forecourt.llm.simhash import (
    drop_near_duplicates,
    assign_finer_masks,
    link_fingerprints,
    near_duplicate_groups,
    shard_masks,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    create_df,
    prose,
    add_conflicting_columns,
    words,
)
from tests.support import settings


def reference_fingerprint(text):
    tokens = words(text)
    shingles = [tokens[n : n + 3] for n in range(max(len(tokens) - 2, 1)) if tokens]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize("matches", range(1, 9))
def test_fingerprints_with_enough_matching_bytes_share_a_shard(matches):
    for shard_bytes in range(matches):
        masks = [mask % 2**64 for mask in shard_masks(matches, shard_bytes)]
        for positions in combinations(range(8), matches):
            match_mask = sum(0xFF << 8 * position for position in positions)
            assert any(mask & match_mask == mask for mask in masks)


@pytest.mark.parametrize("matches", range(1, 9))
def test_split_shards_cover_every_matching_byte_combination(matches):
    expected = [
        sum(0xFF << 8 * n for n in positions)
        for positions in combinations(range(8), matches)
    ]
    for shard_bytes in range(matches):
        masks = shard_masks(matches, shard_bytes)
        child_masks = assign_finer_masks(masks, matches)
        assert all(
            mask & child == mask
            for mask, children in zip(masks, child_masks)
            for child in children
        )
        assert sorted(
            child % 2**64 for children in child_masks for child in children
        ) == sorted(expected)


def test_shard_splitting_and_tiling_preserve_isolated_pairs(spark):
    """Each pair differs in three bytes and shares the other five with random noise fingerprints."""
    rng, fingerprints = random.Random(0), set()
    for positions in combinations(range(8), 3):
        centre = rng.getrandbits(64)
        noise_masks = (
            sum(rng.getrandbits(8) << 8 * n for n in positions) for _ in range(10)
        )
        xor_masks = (0, sum(1 << 8 * n for n in positions), *noise_masks)
        fingerprints |= {(centre ^ mask) - 2**63 for mask in xor_masks}
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    edges = link_fingerprints(fingerprints_df, 3, block_size=4).collect()
    expected_edges = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 3
    ]
    assert len(expected_edges) >= 56 and groups(fingerprints, edges) == groups(
        fingerprints, expected_edges
    )


@pytest.mark.parametrize(("limit", "block_size"), [(3, 1024), (3, 16), (5, 64), (0, 2)])
def test_connected_components_match_brute_force(spark, limit, block_size):
    rng, fingerprints = random.Random(limit), {0, -1, 7, 15, -(2**63)}
    for size in (300, 40, *[3] * 60):
        centre = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(64), rng.randint(0, limit + 1)) for _ in range(size)
        )
        fingerprints |= {
            (centre ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips
        }
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        edges = link_fingerprints(
            fingerprints_df, limit, block_size=block_size
        ).collect()
    expected_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= limit
    ]
    assert groups(fingerprints, edges) == groups(fingerprints, expected_edges)


@pytest.mark.parametrize("shard_bytes", [3, 4])
def test_assigns_fingerprint_and_min_id_in_connected_component(spark, shard_bytes):
    overlapping_texts = [" ".join(prose(0, 900).split()[n:]) for n in range(0, 120, 3)]
    texts = [
        *EDGE_CASE_TEXTS,
        *overlapping_texts[::-1],
        *(prose(n % 20) for n in range(50)),
        "two words",
    ]
    docs = add_conflicting_columns(
        documents(spark, texts), "row", "fingerprint", "leader"
    )
    fingerprints = [reference_fingerprint(text) for text in texts]
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    component_ids = groups(ids, edges)
    assert (
        max(
            hamming_distance(fingerprints[n], fingerprints[component_ids[n]])
            for n in ids
        )
        > 3
    )
    actual = collect_by_id(near_duplicate_groups(docs, shard_bytes=shard_bytes))
    expected = [(n, f"{fingerprints[n]:016x}", component_ids[n]) for n in ids]
    assert [tuple(actual[n].values()) for n in ids] == expected


def test_keeps_one_row_per_near_duplicate_group(spark):
    a, b, c = prose(1), prose(2), prose(3)
    rows = [
        (5, a),
        (3, a),
        (3, a),
        (None, a),
        (3, b),
        (None, c),
        (None, c),
        (8, None),
        (7, " "),
    ]
    docs = add_conflicting_columns(
        create_df(spark, "documents", rows), "row", "document"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(3, a), (3, b), (None, c), (7, " ")]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )
