"""Check radius searches against brute force on dense clusters, chains, the antimeridian and poles."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.functions.geo import cartesian_coordinates, site_id
from forecourt.operators import proximity
from forecourt.operators.components import connected_components, find_component_roots
from forecourt.operators.proximity import cluster_sites, aggregate_within_radius
from forecourt.operators.strips import aggregate_neighbours
from forecourt.plans import maps, maps_sql
from forecourt.sources.tables import GOLD_STATIONS
from tests.support import (
    assert_results_equal,
    at,
    make_fact,
    create_df,
    run_sql,
    settings,
    make_station,
    to_sorted_tuples,
    write_tables,
)


def scatter(seed, count, lat, lon, spread):
    rng = np.random.default_rng(seed)
    lats = np.clip(lat + rng.uniform(-spread, spread, count), -90, 90)
    lons = (lon + rng.uniform(-spread, spread, count) + 180) % 360 - 180
    return list(zip(lats.round(6), lons.round(6)))


COORDINATES = sorted(
    {
        *scatter(1, 400, 40, -3, 0.04),
        *scatter(2, 150, 40, -3, 0.25),
        *scatter(3, 60, 0, 180, 0.08),
        *scatter(4, 40, 50, 8, 0.002),
        *scatter(5, 40, 50.0205, 8.008, 0.002),
        *scatter(6, 40, 49.9785, 7.988, 0.002),
        *((89.99, lon) for lon in range(-180, 180, 30)),
        *((round(10 + step * 0.0179, 6), 20) for step in range(120)),
    }
)


def create_sites_df(spark, coordinates):
    rows = [make_station(key, lat, lon) for key, (lat, lon) in enumerate(coordinates)]
    sites_df = create_df(spark, GOLD_STATIONS, rows).withColumns(
        {"site": site_id(), **cartesian_coordinates()}
    )
    return sites_df.select(
        "station_key", "site", "x", "y", "z", F.lit(1).alias("stations")
    )


def build_proximity_matrix(radius_km):
    """Return a boolean matrix marking the pairs of COORDINATES within radius_km (haversine)."""
    lat, lon = np.radians(COORDINATES).T
    lon_term = (
        np.cos(lat) * np.cos(lat[:, None]) * np.sin((lon - lon[:, None]) / 2) ** 2
    )
    lat_term = np.sin((lat - lat[:, None]) / 2) ** 2
    return 2 * 6371 * np.arcsin(np.sqrt(lat_term + lon_term)) <= radius_km


def partition(labelled_members):
    groups = {}
    for member, label in labelled_members:
        groups.setdefault(str(label), set()).add(member)
    return sorted(map(sorted, groups.values()))


@pytest.mark.parametrize("leaf_sites", [3, 1000])
def test_radius_aggregation_counts_each_neighbour_once(spark, leaf_sites):
    sites_df = create_sites_df(spark, COORDINATES).withColumn(
        "keys", F.col("station_key")
    )
    totals_df = aggregate_within_radius(
        sites_df, 5, [], {"stations": "sum", "keys": "sum"}, leaf_sites
    )
    actual_df = totals_df.join(sites_df.select("site", "station_key"), "site")
    neighbour_matrix = build_proximity_matrix(5) & ~np.eye(len(COORDINATES), dtype=bool)
    assert to_sorted_tuples(actual_df.select("station_key", "stations", "keys")) == [
        (key, is_neighbour.sum(), np.flatnonzero(is_neighbour).sum())
        for key, is_neighbour in enumerate(neighbour_matrix)
        if is_neighbour.any()
    ]


@pytest.mark.parametrize("leaf_sites", [2, 1000])
def test_clusters_match_transitive_closure_of_proximity(spark, leaf_sites):
    sites_df = create_sites_df(spark, COORDINATES)
    actual_df = sites_df.join(cluster_sites(sites_df, 2, leaf_sites), "site").select(
        "station_key", "group"
    )
    adjacency = build_proximity_matrix(2)
    labels = np.arange(len(COORDINATES))
    while (
        labels != (next_labels := np.where(adjacency, labels, len(labels)).min(axis=1))
    ).any():
        labels = next_labels
    assert partition(actual_df.collect()) == partition(enumerate(labels))


def test_dense_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    row_counts = []
    original_close_sites = proximity._Grid.close_sites

    def close_sites_spy(*args):
        close_sites_df = original_close_sites(*args)
        row_counts.append(close_sites_df.count())
        return close_sites_df

    monkeypatch.setattr(proximity._Grid, "close_sites", close_sites_spy)
    coordinates = sorted(set(scatter(7, 10_000, 40, -3, 0.03)))
    totals_df = aggregate_within_radius(
        create_sites_df(spark, coordinates), 5, [], {"stations": "sum"}
    )
    assert sum(row_counts) < totals_df.agg(F.sum("stations")).first()[0] / 5


@given(st.integers(1, 300), st.integers(0, 12), st.integers(0, 99))
def test_aggregate_neighbours_matches_brute_force(num_sites, radius, seed):
    points = (
        np.random.default_rng(seed)
        .integers(0, [15, 15, 2], (num_sites, 3))
        .astype(float)
    )
    site_ids = np.arange(num_sites)
    sites = {
        "site": site_ids,
        "all": site_ids,
        "least": site_ids,
        **dict(zip("xyz", points.T)),
    }
    actual = aggregate_neighbours(sites, sites, radius, {"all": "sum", "least": "min"})
    neighbour_matrix = (
        ((points - points[:, None]) ** 2).sum(axis=2) <= radius**2
    ) & ~np.eye(num_sites, dtype=bool)
    neighbour_ids = [site_ids[row] for row in neighbour_matrix]
    expected = [
        (site, sum(ids), min(ids)) for site, ids in enumerate(neighbour_ids) if len(ids)
    ]
    assert list(zip(*actual.values())) == expected


def test_colocated_stations_are_neighbours(spark, tmp_path):
    coordinates = (
        [(40, -3)] * 150
        + [(90, lon) for lon in range(150)]
        + scatter(8, 400, 40, -3, 0.004)
    )
    coordinates += [(41, -3), (42, -3), (42, -3), (None, 1), (91, 1)]
    root = write_tables(
        tmp_path,
        gold_stations=[
            make_station(key, *lat_lon) for key, lat_lon in enumerate(coordinates)
        ],
        gold_facts=[
            make_fact(key, at(), 1 + key * 7 % 11 / 10, 1 + key % 5 // 4)
            for key in range(705)
        ],
    )
    expected = run_sql(root, maps_sql.CHEAPEST_NEARBY_STATION)
    assert_results_equal(maps.cheapest_nearby_station(spark, root), expected)


@pytest.mark.parametrize("batch_size", ["3", "10000"])
def test_connected_components_handles_long_chain_star_and_self_loop(spark, batch_size):
    chain_edges = [(node, node + 1) for node in range(999)]
    star_edges = [(2000, leaf) for leaf in range(2001, 2500)]
    edges_df = spark.createDataFrame(
        [*chain_edges, *star_edges, *chain_edges[:5], (5000, 5000)], "a long, b long"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}):
        components = partition(connected_components(edges_df).collect())
    assert components == [list(range(1000)), list(range(2000, 2500)), [5000]]


@given(
    st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1, max_size=25)
)
def test_component_root_is_minimum_node_id(edges):
    src, dst = np.array(edges).T
    adjacency = np.eye(20, dtype=bool)
    adjacency[src, dst] = adjacency[dst, src] = True
    assert list(find_component_roots(src, dst, 20)) == list(
        np.linalg.matrix_power(adjacency, 20).argmax(axis=1)
    )
