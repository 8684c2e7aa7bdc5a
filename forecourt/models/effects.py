"""Decomposes prices into a product mean, a province effect and a brand effect by ridge regression.

The effects minimise the squared errors plus ``penalty`` times the squared effects. Stations with
the same province and brand are interchangeable, so the fit needs only aggregates per such cell.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.prices import to_thousandths
from forecourt.operators.partitioning import prepare_for_skew_join
from forecourt.sources.scratch import materialize, make_loop_materializer

# The fit has converged when every province's preconditioned residual is below this many euros.
_TOLERANCE = 1e-12
_MAX_ITERATIONS = 1000


def fit_effects(prices: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit one ``effect`` per product, ``factor`` (mean, provincia or rotulo) and ``name``."""
    totals = prices.groupBy("product", "provincia", "rotulo").agg(
        F.count("*").alias("stations"), F.sum(to_thousandths()).alias("amount")
    )
    means = totals.groupBy("product").agg(
        (F.sum("amount") / (F.sum("stations") * 1000)).alias("effect")
    )
    cells = materialize(
        totals.join(F.broadcast(means), "product").select(
            _effect_key("provincia").alias("province"),
            _effect_key("rotulo").alias("brand"),
            "stations",
            (F.col("amount") / 1000 - F.col("effect") * F.col("stations")).alias(
                "excess"
            ),
        )
    )
    province_effects = _solve_province_effects(cells, penalty)
    effects = province_effects.union(
        _solve_brand_effects(cells, province_effects, penalty)
    ).toDF("term", "effect")
    return effects.union(means.select(_effect_key("mean"), "effect")).select(
        "term.*", "effect"
    )


def with_expected_price(prices: DataFrame, effects: DataFrame) -> DataFrame:
    """Add the ``expected_price`` of each row; factor levels unseen in the fit contribute zero."""
    predictions = prices.withColumn("expected_price", F.lit(0.0))
    for factor in ("mean", "provincia", "rotulo"):
        terms = effects.filter(F.col("factor") == factor).select(
            F.struct("product", "factor", "name").alias("term"), "effect"
        )
        total = F.col("expected_price") + F.coalesce("effect", F.lit(0.0))
        predictions = (
            predictions.withColumn("term", _effect_key(factor))
            .join(F.broadcast(terms) if factor == "mean" else terms, "term", "left")
            .select(*prices.columns, total.alias("expected_price"))
        )
    return predictions


def _effect_key(factor: str) -> Column:
    """Build the join key of an effect. Using a struct lets it match even when the name is null."""
    name = F.lit(None).cast("string") if factor == "mean" else F.col(factor)
    return F.struct("product", F.lit(factor).alias("factor"), name.alias("name"))


def _solve_brand_effects(
    cells: DataFrame, province_effects: DataFrame, penalty: float
) -> DataFrame:
    """Solve for the optimal ``effect`` of each brand, holding the province effects fixed."""
    residual_sum = F.sum(F.col("excess") - F.col("stations") * F.col("effect"))
    brand_effect = residual_sum / (F.sum("stations") + float(penalty))
    return (
        cells.join(province_effects, "province")
        .groupBy("brand")
        .agg(brand_effect.alias("effect"))
    )


def _sum_brand_effects_by_province(
    cells: DataFrame, province_effects: DataFrame, penalty: float
) -> DataFrame:
    """Sum the optimal brand effects for ``province_effects`` over the stations of each province."""
    brand_effects = prepare_for_skew_join(
        _solve_brand_effects(cells, province_effects, penalty)
    )
    total = F.sum(F.col("stations") * F.col("effect")).alias("absorbed")
    return cells.join(brand_effects, "brand").groupBy("province").agg(total)


def _solve_province_effects(cells: DataFrame, penalty: float) -> DataFrame:
    """Solve the normal equations, with brands eliminated, by preconditioned conjugate gradients.

    Every vector is a DataFrame, so provinces and brands may both have high cardinality. This variant
    (Chronopoulos and Gear, 1989) needs one materialization and one global aggregate per iteration.
    """
    residual = F.col("residual")
    weight = F.col("weight")
    scaled_residual = residual / weight
    state = cells.groupBy("province").agg(
        (F.sum("stations") + float(penalty)).alias("weight"),
        F.sum("excess").alias("residual"),
        *(F.lit(0.0).alias(name) for name in ("effect", "direction", "image")),
    )
    materialize_state = make_loop_materializer()
    state = state.join(
        _sum_brand_effects_by_province(
            cells, state.select("province", "effect"), penalty
        ),
        "province",
    )
    state = materialize_state(
        state.withColumn("residual", residual - F.col("absorbed")).drop("absorbed")
    )
    zeroed_cells = cells.withColumn("excess", F.lit(0.0))
    previous_norm = alpha = math.inf
    for _ in range(_MAX_ITERATIONS):
        brand_totals = _sum_brand_effects_by_province(
            zeroed_cells,
            state.select("province", scaled_residual.alias("effect")),
            penalty,
        )
        state = materialize_state(state.join(brand_totals, "province"))
        matvec = residual + F.col("absorbed")
        norm, curvature, max_residual = state.agg(
            F.sum(residual * scaled_residual),
            F.sum(matvec * scaled_residual),
            F.max(F.abs(scaled_residual)),
        ).first()
        if (max_residual or 0) < _TOLERANCE:
            return state.select("province", "effect")
        beta = norm / previous_norm
        previous_norm = norm
        alpha = norm / (curvature - beta * norm / alpha)
        direction = scaled_residual + beta * F.col("direction")
        direction_matvec = matvec + beta * F.col("image")
        updates = {
            "effect": F.col("effect") + alpha * direction,
            "residual": residual - alpha * direction_matvec,
        }
        updates |= {"direction": direction, "image": direction_matvec}
        state = state.withColumns(updates).drop("absorbed")
    raise RuntimeError(
        f"the price effects did not converge in {_MAX_ITERATIONS} iterations"
    )
