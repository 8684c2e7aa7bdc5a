"""Exact radius searches that avoid enumerating all pairs of sites in dense areas.

Sites are grouped into cubic cells, and cells are compared by their bounding boxes, as in dual-tree
algorithms (Gray and Moore, 2000). A cell pair is either out of range, fully in range, small enough
to compare site by site or strip by strip, or split into finer cells and compared again. Dense areas
are thus handled with per-cell aggregates, and distances are computed only near the radius boundary.

A site is a distinct position: a row with ``site``, ``x``, ``y`` and ``z``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.geo import chord_km
from forecourt.operators.components import connected_components
from forecourt.operators.partitioning import prepare_for_skew_join, repartition_by_keys
from forecourt.operators.strips import AXES, aggregate_neighbours
from forecourt.sources.scratch import materialize, make_loop_materializer

# Two cells are compared site by site only if neither holds more sites than this.
SITES_PER_LEAF = 128
# Larger cells are aggregated using sorted strips if neither exceeds this multiple of the leaf size.
LEAVES_PER_BLOCK = 32

# Subdivisions per axis when a cell is split, and the diagonal of a unit cube, rounded up.
_FANOUT = 4
_DIAGONAL = 1.7321
_WHOLE = "whole"
_LEAF = "leaf"
_BLOCK = "block"
_SPLIT = "split"


class _Grid:
    """Hierarchical grid in which sites sharing a level-0 cell are within range of each other."""

    def __init__(
        self, sites: DataFrame, radius_km: float, leaf_size: int, block_size: int = 0
    ) -> None:
        if radius_km <= 0:
            raise ValueError("the radius must be positive")
        self._sites = sites
        self._reach = chord_km(radius_km)
        self._most_sites = {_LEAF: leaf_size, _BLOCK: block_size}

    def cell(self, level: int) -> Column:
        """Return the coordinates of a site's cell at ``level``."""
        return F.struct(
            *(F.floor(F.col(axis) / self._side(level)).alias(axis) for axis in AXES)
        )

    def top_pairs(self) -> DataFrame:
        """Return level-0 cells ``a`` and ``b`` that may be in range, with their ``relation``."""
        cells = self._cells(0)
        probes = cells.select(F.col("box").alias("box_a"))
        for axis in AXES:
            min_index = F.floor(
                (F.col(f"box_a.min_{axis}") - self._reach) / self._side(-1)
            )
            max_index = F.floor(
                (F.col(f"box_a.max_{axis}") + self._reach) / self._side(-1)
            )
            probes = probes.withColumn(
                axis, F.explode(F.sequence(min_index, max_index))
            )
        pairs = probes.select("box_a", F.struct(*AXES).alias("parent")).join(
            cells.withColumnRenamed("box", "box_b"), "parent"
        )
        top_cell_ids = {
            f"top_{side}": F.col(f"box_{side}.cell").cast("string") for side in "ab"
        }
        return self._classify(pairs.withColumns(top_cell_ids), 0)

    def finer_pairs(self, pairs: DataFrame, level: int) -> DataFrame:
        """Split the parent level's unresolved ``pairs`` into classified pairs at ``level``."""
        cells = self._cells(level)
        children = _filter_by_relation(pairs, _SPLIT)
        for side in "ab":
            children = children.join(cells.toDF(side, f"box_{side}"), side)
        return self._classify(children, level)

    def close_sites(
        self,
        pairs: DataFrame,
        level: int,
        df: DataFrame,
        group_cols: Sequence[str] = (),
    ) -> DataFrame:
        """For leaf pairs, match each ``near`` site to the rows of other sites within the radius."""
        squared_distance = _squared_length(
            [F.col(axis) - F.col("near")[axis] for axis in AXES]
        )
        return (
            self._with_members(pairs, _LEAF, level, df, group_cols)
            .withColumn("near", F.explode("near_side"))
            .select("top_a", "top_b", *group_cols, "near", F.inline("far_side"))
            .filter(
                (F.col("site") != F.col("near.site"))
                & (squared_distance <= self._reach**2)
            )
        )

    def block_totals(
        self,
        pairs: DataFrame,
        level: int,
        df: DataFrame,
        group_cols: Sequence[str],
        aggregations: Mapping[str, str],
    ) -> DataFrame:
        """For block pairs, aggregate the ``far_side`` sites in range of each ``near_side`` site."""
        radius = self._reach
        output_cols = ["site", *aggregations]

        def aggregate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in (batch for batch in batches if batch.num_rows):
                block_pairs = zip(
                    map(_to_numpy_arrays, batch["near_side"]),
                    map(_to_numpy_arrays, batch["far_side"]),
                )
                results = [
                    aggregate_neighbours(queries, candidates, radius, aggregations)
                    for queries, candidates in block_pairs
                ]
                row_indices = np.repeat(
                    np.arange(len(results)), [len(result["site"]) for result in results]
                )
                columns = {
                    name: np.hstack([result[name] for result in results])
                    for name in output_cols
                }
                yield pa.record_batch(
                    {name: batch[name].take(row_indices) for name in group_cols}
                    | columns
                )

        blocks = self._with_members(pairs, _BLOCK, level, df, group_cols)
        schema = df.select(
            *group_cols, *(F.col(name).cast("long") for name in output_cols)
        ).schema
        return blocks.select(*group_cols, "near_side", "far_side").mapInArrow(
            aggregate_batches, schema
        )

    def _with_members(
        self,
        pairs: DataFrame,
        relation: str,
        level: int,
        df: DataFrame,
        group_cols: Sequence[str],
    ) -> DataFrame:
        """Filter ``pairs`` to ``relation`` and attach each cell's rows as an array column."""
        # Cells over the size limit never appear in these pairs, so truncating them loses no matches
        # and bounds both the shuffle and the collected arrays.
        row_number = F.row_number().over(
            Window.partitionBy("cell", *group_cols).orderBy("site")
        )
        member = F.struct(*(name for name in df.columns if name not in group_cols))
        members = (
            df.withColumn("cell", self.cell(level))
            .withColumn("place", row_number)
            .filter(F.col("place") <= self._most_sites[relation])
            .groupBy("cell", *group_cols)
            .agg(F.collect_list(member))
        )
        with_far_side = _filter_by_relation(pairs, relation).join(
            members.toDF("b", *group_cols, "far_side"), "b"
        )
        return repartition_by_keys(with_far_side, "a", *group_cols).join(
            members.toDF("a", *group_cols, "near_side"), ["a", *group_cols]
        )

    def _side(self, level: int) -> float:
        return self._reach / _DIAGONAL / _FANOUT**level

    def _cells(self, level: int) -> DataFrame:
        bounds = [
            agg_func(axis).alias(f"{name}_{axis}")
            for axis in AXES
            for name, agg_func in (("min", F.min), ("max", F.max))
        ]
        return (
            self._sites.withColumns(
                {"parent": self.cell(level - 1), "cell": self.cell(level)}
            )
            .groupBy("parent", "cell")
            .agg(F.struct("cell", F.count("*").alias("sites"), *bounds).alias("box"))
            .select("parent", "box")
        )

    def _classify(self, pairs: DataFrame, level: int) -> DataFrame:
        a, b = F.col("box_a"), F.col("box_b")
        min_distances, max_distances = [], []
        for axis in AXES:
            low, high = f"min_{axis}", f"max_{axis}"
            min_distances.append(
                F.greatest(a[low] - b[high], b[low] - a[high], F.lit(0.0))
            )
            max_distances.append(F.greatest(a[high] - b[low], b[high] - a[low]))
        fully_in_range = (a["cell"] != b["cell"]) & (
            _squared_length(max_distances) <= self._reach**2
        )
        relation = F.when(fully_in_range, _WHOLE)
        for name, max_sites in self._most_sites.items():
            relation = relation.when(
                F.greatest(a["sites"], b["sites"]) <= max_sites, name
            )
        return pairs.filter(_squared_length(min_distances) <= self._reach**2).select(
            a["cell"].alias("a"),
            b["cell"].alias("b"),
            "top_a",
            "top_b",
            relation.otherwise(_SPLIT).alias("relation"),
        )


def aggregate_within_radius(
    df: DataFrame,
    radius_km: float,
    group_cols: Sequence[str],
    aggregations: Mapping[str, str],
    leaf_size: int = SITES_PER_LEAF,
) -> DataFrame:
    """For each site and group, aggregate the rows of all other sites within the radius.

    ``df`` must have one row per site and group. ``aggregations`` maps each integer column to
    ``sum`` or ``min``. Sites with no neighbours are omitted.
    """
    sites = df.select("site", *AXES).distinct()
    grid = _Grid(sites, radius_km, leaf_size, LEAVES_PER_BLOCK * leaf_size)
    agg_exprs = [
        F.call_function(func_name, F.col(name)).alias(name)
        for name, func_name in aggregations.items()
    ]
    partial_results = [df.select("site", *group_cols, *aggregations).limit(0)]
    pairs = materialize(grid.top_pairs())
    for level in count():
        relations = _collect_relations(pairs)
        cell = grid.cell(level)
        if _WHOLE in relations:
            cell_aggs = df.groupBy(cell.alias("b"), *group_cols).agg(*agg_exprs)
            neighbour_aggs = (
                _filter_by_relation(pairs, _WHOLE)
                .join(cell_aggs, "b")
                .groupBy("a", *group_cols)
                .agg(*agg_exprs)
            )
            members = df.select(cell.alias("a"), "site", *group_cols)
            partial_results.append(
                members.join(
                    prepare_for_skew_join(neighbour_aggs), ["a", *group_cols]
                ).drop("a")
            )
        if _LEAF in relations:
            neighbours = grid.close_sites(pairs, level, df, group_cols)
            partial_results.append(
                neighbours.select("near.site", *group_cols, *aggregations)
            )
        if _BLOCK in relations:
            partial_results.append(
                grid.block_totals(pairs, level, df, group_cols, aggregations)
            )
        if _SPLIT not in relations:
            break
        pairs = materialize(grid.finer_pairs(pairs, level + 1))
    return (
        reduce(DataFrame.unionByName, partial_results)
        .groupBy("site", *group_cols)
        .agg(*agg_exprs)
    )


def cluster_sites(
    sites: DataFrame, radius_km: float, leaf_size: int = SITES_PER_LEAF
) -> DataFrame:
    """Assign the same ``group`` to all sites connected by hops no longer than the radius.

    Sites in a level-0 cell are already connected, so the graph has one node per cell regardless of
    density, and the search between two cells stops once an edge is found.
    """
    grid = _Grid(sites, radius_km, leaf_size)
    edge_cols = ["top_a", "top_b"]
    materialize_step = make_loop_materializer()
    pairs = materialize_step(grid.top_pairs().filter(F.col("a") < F.col("b")))
    edges = []
    for level in count():
        leaf_edges = grid.close_sites(pairs, level, sites).select(*edge_cols)
        edges.append(
            materialize(
                _filter_by_relation(pairs, _WHOLE)
                .select(*edge_cols)
                .union(leaf_edges)
                .distinct()
            )
        )
        unresolved_pairs = _filter_by_relation(pairs, _SPLIT).join(
            edges[-1], edge_cols, "left_anti"
        )
        if unresolved_pairs.isEmpty():
            break
        pairs = materialize_step(grid.finer_pairs(unresolved_pairs, level + 1))
    components = connected_components(reduce(DataFrame.union, edges))
    return (
        sites.select("site", grid.cell(0).cast("string").alias("node"))
        .join(components, "node", "left")
        .select("site", F.coalesce("component", "node").alias("group"))
    )


def _to_numpy_arrays(members: pa.ListScalar) -> dict[str, np.ndarray]:
    sites = members.values
    return {field.name: sites.field(field.name).to_numpy() for field in sites.type}


def _filter_by_relation(pairs: DataFrame, relation: str) -> DataFrame:
    return pairs.filter(F.col("relation") == relation)


def _collect_relations(pairs: DataFrame) -> set[str]:
    return {row.relation for row in pairs.select("relation").distinct().collect()}


def _squared_length(vector: Sequence[Column]) -> Column:
    return sum(component * component for component in vector)
