"""Tests that petrol and diesel prices are paired in bounded partitions, using synthetic data."""

from pyspark.sql import functions as F

from forecourt.operators.trends import get_daily_fuel_pairs
from forecourt.plans.inputs import GoldTables
from tests.support import (
    at,
    to_price_decimal,
    make_fact,
    settings,
    to_sorted_tuples,
    write_tables,
)


def test_fuel_pairs_are_computed_in_bounded_partitions(spark, tmp_path):
    quotes = [
        (0, 1.3, 1),
        (0, 1.5, 2),
        (3, 1.4, 1),
        (3, 1.7, 2),
        (3, 1.6, 2),
        (6, 1.2, 1),
    ]
    facts = [
        make_fact(key, at(hours), *quote)
        for key in range(400)
        for hours, *quote in quotes
    ]
    gold = GoldTables(spark, write_tables(tmp_path, gold_facts=facts))
    with settings(spark, {"spark.forecourt.rowsPerTask": "120"}):
        pairs_df = get_daily_fuel_pairs(gold.named(gold.facts))
        partition_counts = to_sorted_tuples(
            pairs_df.groupBy(F.spark_partition_id()).agg(F.count("petrol"))
        )
    assert max(count for _, count in partition_counts) <= 40
    assert to_sorted_tuples(pairs_df) == [
        (key, at().date(), to_price_decimal(1.6), to_price_decimal(1.4))
        for key in range(400)
    ]
