"""Test that a refresh avoids recomputation and full-history shuffles, using synthetic data."""

from forecourt.columns import INGESTION_TS
from forecourt.operators.merge import missing_keys
from forecourt.plans import loads
from forecourt.sources.scratch import cached
from forecourt.sources.tables import GOLD_DATETIMES, GOLD_FACTS
from tests.support import (
    at,
    body,
    to_price_decimal,
    make_fact,
    create_df,
    make_station,
    to_sorted_tuples,
    write_tables,
)


def test_new_facts_are_flagged_without_shuffling_history(spark, tmp_path, capsys):
    document = body({"IDEESS": "1", "Precio Gasoleo A": "1,500"})
    root = write_tables(
        tmp_path,
        gold_stations=[make_station(1)],
        gold_facts=[*[make_fact(1, at(-24), None)] * 2, make_fact(1, at(3), 1.4)],
        raw_captures=[("first", at(), 1, document, None)],
        feed_documents=[
            (1, "fix", at(3), None, document),
            (2, "next", at(6), None, document),
        ],
    )
    facts_df = loads.incremental_refresh(spark, root)
    facts_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert to_sorted_tuples(facts_df.select(INGESTION_TS, "price_eur_l", "is_new")) == [
        *[(at(-24), None, False)] * 2,
        (at(), to_price_decimal(1.5), False),
        (at(3), to_price_decimal(1.5), False),
        (at(6), to_price_decimal(1.5), True),
    ]


def test_keys_are_deduplicated_before_join(spark, capsys):
    facts = [make_fact(key, at(hours), 1.4) for key in range(5) for hours in (0, 3)]
    existing_df = create_df(spark, GOLD_DATETIMES, facts[:1] * 2)
    missing_df = missing_keys(
        existing_df, create_df(spark, GOLD_FACTS, facts), INGESTION_TS
    )
    missing_df.explain()
    plan = capsys.readouterr().out
    assert plan.index("Join") < plan.index("Aggregate")
    assert to_sorted_tuples(missing_df) == [(at(3),)]


def test_cache_is_materialized_eagerly_and_only_once(spark):
    rows_computed = spark.sparkContext.accumulator(0)
    numbers_rdd = spark.sparkContext.parallelize(range(4), 1).map(
        lambda n: rows_computed.add(1) or (n,)
    )
    with cached(spark.createDataFrame(numbers_rdd, "n long")) as cached_df:
        assert rows_computed.value == 4
        assert to_sorted_tuples(cached_df) == [(0,), (1,), (2,), (3,)]
    assert rows_computed.value == 4
