"""Rankings and comparisons of provinces, municipalities and brands by station price."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.columns import PRICE
from forecourt.functions.prices import exact_mean, mean_price, to_thousandths
from forecourt.functions.rollups import rollup_level, rollup_sets
from forecourt.operators.ordering import median, with_cumulative_counts, with_rank
from forecourt.operators.partitioning import prepare_for_skew_join

# Key columns for each level; municipality names are not unique across provinces.
LEVELS = {
    "provincia": ("provincia",),
    "municipio": ("provincia", "municipio"),
    "rotulo": ("rotulo",),
}

# Rankings on the territory page, as (ranked level, selected level) pairs.
LINKED_RANKINGS = (
    ("municipio", "provincia"),
    ("rotulo", "provincia"),
    ("rotulo", "municipio"),
    ("provincia", "rotulo"),
    ("municipio", "rotulo"),
)


def rank_provinces(
    prices: DataFrame, within: Sequence[str] = ("product",)
) -> DataFrame:
    """Rank provinces by mean price, cheapest first. There are few, so a plain window suffices."""
    rank_window = Window.partitionBy(*within).orderBy("mean")
    means = _aggregate_mean_prices(prices, [*within, "provincia"])
    return means.withColumn("price_rank", F.rank().over(rank_window)).drop("mean")


def rank_by_mean_price(
    prices: DataFrame, member_cols: Sequence[str], within: Sequence[str] = ("product",)
) -> DataFrame:
    """Rank any number of members by mean price, cheapest first; ties share a rank."""
    means = _aggregate_mean_prices(prices, [*within, *member_cols])
    return with_rank(means, within, "mean", F.floor("mean"), "price_rank").drop("mean")


def rank_levels(current_prices: DataFrame) -> DataFrame:
    """Return the province, municipality and brand rankings in one table, labelled by ``level``."""
    level_structs = [
        F.struct(F.lit(level).alias("level"), *_name_columns(columns))
        for level, columns in LEVELS.items()
    ]
    members = current_prices.select("product", PRICE, F.inline(F.array(*level_structs)))
    return rank_by_mean_price(members, list(LEVELS), within=["product", "level"])


def build_linked_rankings(current_prices: DataFrame) -> DataFrame:
    """Rank the linked levels within every province, municipality and brand."""
    ranking_structs = [
        F.struct(
            F.lit(f"{ranked}_in_{selected}").alias("ranking"),
            F.struct(*_name_columns(LEVELS[selected])).alias("selection"),
            *_name_columns(LEVELS[ranked] + LEVELS[selected]),
        )
        for ranked, selected in LINKED_RANKINGS
    ]
    members = current_prices.select(
        "product", PRICE, F.inline(F.array(*ranking_structs))
    )
    within = ["product", "ranking", "selection"]
    return rank_by_mean_price(members, list(LEVELS), within).drop("selection")


def build_province_rank_history(closing_prices: DataFrame) -> DataFrame:
    """Rank provinces for each day and add the rank change from the previous calendar day."""
    date_window = Window.partitionBy("product", "provincia").orderBy("fecha")
    has_previous_day = F.lag("fecha").over(date_window) == F.date_sub("fecha", 1)
    rank_change = F.col("price_rank") - F.lag("price_rank").over(date_window)
    return rank_provinces(closing_prices, within=["product", "fecha"]).withColumn(
        "rank_change", F.when(has_previous_day, rank_change)
    )


def rollup_by_territory(current_prices: DataFrame) -> DataFrame:
    """Compute price statistics for the country and each region, province and municipality."""
    territory_cols = ["ccaa", "provincia", "municipio"]
    group_cols = ["product", "level", *territory_cols]
    counts = current_prices.groupingSets(
        rollup_sets(["product", PRICE], territory_cols),
        "product",
        PRICE,
        *territory_cols,
    ).agg(rollup_level(territory_cols, territory_cols), F.count("*").alias("count"))
    return (
        with_cumulative_counts(counts, group_cols, PRICE)
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("stations"),
            F.min(PRICE).alias("min_price"),
            F.max(PRICE).alias("max_price"),
            (F.sum(to_thousandths() * F.col("count")) / (F.sum("count") * 1000)).alias(
                "avg_price"
            ),
            median(PRICE).alias("median_price"),
        )
    )


def compute_brand_premiums(current_prices: DataFrame) -> DataFrame:
    """Compare each brand's prices with those of rival brands in the same municipalities.

    Rival totals are the municipality's totals minus the brand's own, which avoids a self-join of
    stations. A station undercuts its rivals if it is cheaper than the lowest price of the
    municipality's second-cheapest brand.
    """
    market_keys = ["product", "provincia", "municipio"]
    brand_window = Window.partitionBy(*market_keys, "rotulo")
    price_counts = (
        current_prices.dropna(subset=["provincia", "municipio", "rotulo"])
        .groupBy(*market_keys, "rotulo", PRICE)
        .agg(F.count("*").alias("offers"))
        .withColumn("amount", to_thousandths() * F.col("offers"))
    )
    brand_min_prices = price_counts.groupBy(*market_keys, "rotulo").agg(
        F.min(PRICE).alias("runner_up")
    )
    brand_rank = F.row_number().over(
        Window.partitionBy(*market_keys).orderBy("runner_up")
    )
    second_cheapest = (
        brand_min_prices.withColumn("place", brand_rank)
        .filter("place = 2")
        .select(*market_keys, "runner_up")
    )
    market_totals = (
        price_counts.groupBy(*market_keys)
        .agg(F.sum("offers").alias("town_offers"), F.sum("amount").alias("town_amount"))
        .join(second_cheapest, market_keys)
    )
    brand_totals = {
        f"own_{name}": F.sum(name).over(brand_window) for name in ("offers", "amount")
    }
    rival_count = F.col("town_offers") - F.col("own_offers")
    rival_mean = (F.col("town_amount") - F.col("own_amount")) / rival_count
    undercut_count = F.when(
        F.col(PRICE) < F.col("runner_up"), F.col("offers")
    ).otherwise(0)
    return (
        price_counts.withColumns(brand_totals)
        .join(prepare_for_skew_join(market_totals), market_keys)
        .groupBy("product", "rotulo")
        .agg(
            F.sum("offers").alias("stations"),
            (F.sum("amount") / (F.sum("offers") * 1000)).alias("avg_price"),
            (F.sum(rival_mean * F.col("offers")) / (F.sum("offers") * 1000)).alias(
                "rival_price"
            ),
            F.sum(undercut_count).alias("undercutting"),
        )
    )


def _aggregate_mean_prices(prices: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return prices.groupBy(*group_cols).agg(
        F.count(PRICE).alias("stations"),
        mean_price().alias("avg_price"),
        exact_mean().alias("mean"),
    )


def _name_columns(used_cols: Sequence[str]) -> list[Column]:
    """Return the province, municipality and brand columns, null unless in ``used_cols``."""
    return [
        (F.col(name) if name in used_cols else F.lit(None).cast("string")).alias(name)
        for name in LEVELS
    ]
