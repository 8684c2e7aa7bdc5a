"""Groups near duplicates by SimHash (Charikar, 2002) with a byte-position inverted index.

Fingerprints within Hamming distance d match in at least 8 - d of their eight bytes. The index keeps
a posting list per (position, byte). Probing it counts the matching bytes of each pair; pairs that
reach the minimum become candidates, and their Hamming distance is verified.

A global index would have only 2,048 posting lists and take quadratic time. It is therefore sharded
on several bytes at once, at positions chosen so that every candidate pair shares a shard.

Near duplicates of one text skew a few shards, where each has hundreds of edges. A linear pass
connects most of them, and the exhaustive search then skips pairs that are already connected.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import ExitStack
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import slice_by_budget, concat_ranges
from forecourt.llm.batches import with_batch_columns
from forecourt.operators.components import connected_components, find_component_roots
from forecourt.operators.partitioning import repartition_by_keys
from forecourt.sources.scratch import materialize, staged

HASH_SEED = 42
BYTES = 8
# Maximum number of postings that a task processes at a time.
MAX_POSTINGS = 1 << 20
# Number of consecutive sorted fingerprints compared in the first pass over a skewed shard.
SORTED_RUN_LENGTH = 32


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_bytes: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (16 hex digits) and the minimum id in its component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. Null texts and
    texts without words have fingerprint zero, which is linked like any other. Fingerprints are
    deduplicated before the search. ``component_id`` is null only if every id in the component is.
    ``shard_bytes`` tunes the index (see :func:`link_fingerprints`) and does not affect results.
    """
    grouped = _assign_groups(
        docs, shingle_words, max_distance, shard_bytes, id_column, text_column
    )
    return grouped.select(
        F.col("row.id").alias(id_column),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_bytes: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per group of :func:`near_duplicate_groups`, with all its columns.

    The row with the minimum id is kept, nulls last. Rows with the same id and text are deduplicated.
    """
    grouped = _assign_groups(
        docs, shingle_words, max_distance, shard_bytes, id_column, text_column
    )
    # As a string, the join key has the same type on both sides, so documents are shuffled only once.
    join_key = F.col("row").cast("string").alias("key")
    canonical_keys = materialize(
        grouped.filter(F.col("row") == F.col("leader")).select(join_key).distinct()
    )
    keyed = docs.select(
        _row_key(id_column, text_column), F.struct("*").alias("document")
    )
    deduplicated = keyed.select(join_key, "document").dropDuplicates(["key"])
    return deduplicated.join(canonical_keys, "key").select("document.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed SimHash of a text: the bits set in over half its shingles' XXH64 hashes.

    A text with fewer than ``shingle_words`` words is a single shingle. ASCII letters are lowercased.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.astype(">u8").view(np.uint8))
        .reshape(-1, 64)
        .sum(0, np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "big", signed=True
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    shard_bytes: int = 3,
    block_size: int = 1024,
) -> DataFrame:
    """Return edges that span the near-duplicate components of distinct ``fingerprint`` values.

    A shard with more than ``block_size`` fingerprints is skewed. It is first linked in short sorted
    runs, then split on as many bytes as a linked pair must share, and searched in tiles of two
    blocks each. This spreads the shard across tasks without missing a link. Tiles emit spanning
    trees rather than all matching pairs. Above ten billion fingerprints, use ``shard_bytes=4`` to
    keep the unskewed shards small.
    """
    if not 0 <= max_distance < BYTES:
        raise ValueError(f"max_distance must be from 0 to {BYTES - 1}")
    min_matches = BYTES - max_distance
    masks = shard_masks(min_matches, min(shard_bytes, min_matches - 1))
    masked = fingerprints.select(
        "fingerprint", F.explode(_bigint_array(masks)).alias("mask")
    )
    sharded = masked.withColumn("shard", _shard_key("mask"))
    with staged(
        sharded.groupBy("shard").count().filter(F.col("count") > block_size)
    ) as skewed_shards:
        unskewed_rows = repartition_by_keys(
            sharded.join(skewed_shards, "shard", "anti"), "shard"
        )
        edges = _link_tiles(
            _as_tiles(unskewed_rows.sortWithinPartitions("shard"), "shard"),
            max_distance,
        )
        if skewed_shards.isEmpty():
            return edges

        skewed_rows = sharded.join(skewed_shards, "shard", "semi")
        sort_keys = ("shard", "fingerprint")
        sorted_rows = skewed_rows.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        runs = sorted_rows.withColumn(
            "run", F.floor(F.monotonically_increasing_id() / SORTED_RUN_LENGTH)
        )
        edges = edges.union(_link_tiles(_as_tiles(runs, "run"), max_distance))
        components = materialize(
            connected_components(edges).toDF("fingerprint", "group")
        )

        finer_masks = F.array(
            *map(_bigint_array, assign_finer_masks(masks, min_matches))
        )
        members = (
            skewed_rows.join(components, "fingerprint", "left")
            .withColumn(
                "cut",
                F.explode(
                    F.map_from_arrays(_bigint_array(masks), finer_masks)[F.col("mask")]
                ),
            )
            .select("fingerprint", "mask", "group", _shard_key("cut").alias("shard"))
        )
        with staged(_count_shard_blocks(members, block_size)) as block_counts:
            tiles = repartition_by_keys(
                _block_pair_tiles(members.join(block_counts, "shard")), "tile"
            )
            new_edges = _link_tiles(
                tiles.sortWithinPartitions("tile", "indexed"), max_distance
            )
    return new_edges.union(components.filter(F.col("fingerprint") != F.col("group")))


def shard_masks(min_matches: int, shard_bytes: int) -> list[int]:
    """Return signed masks of ``shard_bytes`` bytes so that any ``min_matches`` bytes contain one."""
    candidates = [
        set(candidate) for candidate in combinations(range(BYTES), shard_bytes)
    ]
    uncovered = [set(matches) for matches in combinations(range(BYTES), min_matches)]
    if 2 * shard_bytes - 1 <= min_matches:
        # One half of the fingerprint must then contain enough matches, so fewer masks are needed.
        candidates = [
            candidate
            for candidate in candidates
            if len({2 * n // BYTES for n in candidate}) <= 1
        ]
    masks = []
    while uncovered:
        best = max(
            candidates,
            key=lambda candidate: sum(candidate <= matches for matches in uncovered),
        )
        uncovered = [matches for matches in uncovered if not best <= matches]
        masks.append(_byte_mask(best))
    return masks


def assign_finer_masks(masks: list[int], min_matches: int) -> list[list[int]]:
    """Assign every mask of ``min_matches`` bytes to the first of ``masks`` that it contains."""
    finer_masks: dict[int, list[int]] = {mask: [] for mask in masks}
    for match_mask in map(_byte_mask, combinations(range(BYTES), min_matches)):
        finer_masks[next(mask for mask in masks if mask & match_mask == mask)].append(
            match_mask
        )
    return list(finer_masks.values())


def _byte_mask(positions: Collection[int]) -> int:
    mask = bytes(0xFF * (position in positions) for position in range(BYTES))
    return int.from_bytes(mask, "little", signed=True)


def _bigint_array(values: list[int]) -> Column:
    return F.lit(values).cast("array<bigint>")


def _shard_key(mask_column: str) -> Column:
    return F.xxhash64(mask_column, F.col("fingerprint").bitwiseAND(F.col(mask_column)))


def _as_tiles(df: DataFrame, tile_column: str) -> DataFrame:
    """Assign rows to tiles by ``tile_column`` so that all pairs within a tile are compared."""
    return df.withColumns(
        {"tile": F.col(tile_column), "indexed": F.lit(True), "probes": F.lit(True)}
    )


def _count_shard_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Count the blocks of each shard that may yield new edges; ``core`` is its largest group."""
    group_size = F.when(F.isnotnull("group"), F.col("count"))
    core_size = F.zeroifnull(F.max(group_size))
    shard_size = F.sum("count")
    return (
        members.groupBy("shard", "group")
        .count()
        .groupBy("shard")
        .agg(
            shard_size.alias("size"),
            F.max_by("group", group_size).alias("core"),
            F.ceil(core_size / block_size).alias("core_blocks"),
            F.ceil((shard_size - core_size) / block_size).alias("loose_blocks"),
        )
        .filter((F.col("size") > 1) & (F.col("loose_blocks") > 0))
    )


def _block_pair_tiles(members: DataFrame) -> DataFrame:
    """Build a tile per block pair of a shard, except core-core pairs. Core blocks come last."""
    loose_blocks = F.col("loose_blocks")
    core_blocks = F.col("core_blocks")
    row_hash = F.xxhash64("fingerprint")
    in_core = F.col("group") == F.col("core")
    other_block = F.col("other")
    block = F.when(in_core, loose_blocks + F.pmod(row_hash, core_blocks)).otherwise(
        F.pmod(row_hash, loose_blocks)
    )
    num_tiles = F.when(in_core, loose_blocks).otherwise(loose_blocks + core_blocks)
    return members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    ).withColumns(
        {
            "tile": F.xxhash64(
                "shard", F.least(block, other_block), F.greatest(block, other_block)
            ),
            "indexed": block >= other_block,
            "probes": block <= other_block,
        }
    )


def _link_tiles(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Find each tile's spanning edges. Input must be sorted by ``tile``, probe-only rows first."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _spanning_edges(batch, max_distance) for batch in _rebatch_by_tile(batches)
        )

    tiles = tiles.select("tile", "indexed", "probes", "fingerprint", "mask")
    return materialize(
        tiles.mapInArrow(link_partition, "a bigint, b bigint").distinct()
    )


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a key that identifies rows and sorts them by id, even with null or duplicate ids."""
    return F.struct(
        F.isnull(id_column).alias("nameless"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("digest"),
    ).alias("row")


def _assign_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    shard_bytes: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each ``row`` key with its ``fingerprint`` and its group's minimum key, ``leader``."""

    def fingerprint_batch(texts: list[bytes]) -> list[list[int]]:
        return [[fingerprint(text, shingle_words) for text in texts]]

    keyed = docs.select(
        _row_key(id_column, text_column), F.col(text_column).alias("text")
    )
    fingerprinted = with_batch_columns(
        keyed, fingerprint_batch, "fingerprint bigint", "text"
    )
    fingerprinted = materialize(fingerprinted.drop("text"))
    with staged(
        fingerprinted.groupBy("fingerprint").agg(F.min("row").alias("first"))
    ) as distinct:
        components = connected_components(
            link_fingerprints(distinct, max_distance, shard_bytes)
        )
        members = distinct.join(
            components.toDF("fingerprint", "group"), "fingerprint", "left"
        )
        with staged(
            members.withColumn("group", F.coalesce("group", "fingerprint"))
        ) as members:
            with staged(
                members.groupBy("group").agg(F.min("first").alias("leader"))
            ) as leaders:
                leader_lookup = materialize(
                    members.join(leaders, "group").select("fingerprint", "leader")
                )
    # Both sides are materialized, so Spark can split the skewed partition of a heavily duplicated text.
    return fingerprinted.join(leader_lookup, "fingerprint")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by tile so that no tile spans multiple batches."""
    pending = []
    for batch in (batch for batch in batches if batch.num_rows):
        batch = pa.concat_batches([*pending, batch])
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        pending = [batch[last_tile_start:]]
        if last_tile_start:
            yield batch[:last_tile_start]
    yield from pending


def _spanning_edges(tiles: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    tile_ids, is_indexed, is_probe, fingerprints, masks = (
        np.array(column) for column in tiles.columns
    )
    num_rows = len(fingerprints)
    row_ids = np.arange(num_rows)
    unmasked = masks.view(np.uint8).reshape(num_rows, BYTES) == 0
    shard_matches = BYTES - unmasked.sum(axis=1)

    # A posting packs (tile, position, byte, row) into one integer. Sorting builds the inverted index.
    list_keys = np.unique(tile_ids, return_inverse=True)[1][
        :, None
    ] * BYTES + np.arange(BYTES)
    list_keys = (
        list_keys * 256 + fingerprints.view(np.uint8).reshape(num_rows, BYTES)
    ) * num_rows
    index = np.sort((list_keys + row_ids[:, None])[unmasked & is_indexed[:, None]])
    starts = np.searchsorted(index, list_keys + row_ids[:, None], "right")
    lengths = (np.searchsorted(index, list_keys + num_rows) - starts) * (
        unmasked & is_probe[:, None]
    )

    roots = row_ids
    posting_counts = lengths.sum(axis=1)
    for chunk in slice_by_budget(posting_counts, MAX_POSTINGS):
        candidates = (
            index[concat_ranges(starts[chunk].ravel(), lengths[chunk].ravel())]
            % num_rows
        )
        pair_keys = (
            np.repeat(row_ids[chunk], posting_counts[chunk]) * num_rows + candidates
        )
        pairs, match_counts = np.unique(pair_keys, return_counts=True)
        match_counts += shard_matches[pairs // num_rows]
        a, b = np.divmod(pairs[match_counts >= BYTES - max_distance], num_rows)
        is_match = (
            np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
            <= max_distance
        )
        roots = find_component_roots(roots[a[is_match]], roots[b[is_match]], num_rows)[
            roots
        ]
    return pa.record_batch(
        {
            "a": fingerprints[roots[roots != row_ids]],
            "b": fingerprints[roots != row_ids],
        }
    )
