"""Feature-outcome association and approximate summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def outcome_association(df: DataFrame, features: Sequence[str], outcomes: Sequence[str],
                        by: Sequence[str] = ()) -> DataFrame:
    """(by..., feature, outcome, n, pearson, slope) over rows where both values are non-null.

    Features and outcomes are unpivoted into long form, so all pairs are one grouped
    aggregate; pearson is the population correlation and slope the least-squares slope of
    outcome on feature.  Both are NULL, not an error, when n < 2 or a variance is 0.  A group
    without any such row has n = 0.
    """
    cols = list(by)
    long = df.select(*cols,
                     F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x"))
                                          for f in features])).alias("_f"),
                     *[F.col(o).cast("double").alias(f"_o_{o}") for o in outcomes])
    long = long.select(*cols, "_f.feature", "_f.x",
                       F.explode(F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(f"_o_{o}").alias("y"))
                                            for o in outcomes])).alias("_o"))
    long = long.select(*cols, "feature", "_o.outcome", "x", "_o.y")
    both = F.col("x").isNotNull() & F.col("y").isNotNull() & ~F.isnan("x") & ~F.isnan("y")
    long = long.withColumns({"x": F.when(both, F.col("x")), "y": F.when(both, F.col("y"))})
    agg = long.groupBy(*cols, "feature", "outcome").agg(
        F.count("x").alias("n"), F.covar_pop("x", "y").alias("_cov"),
        F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"))
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return agg.select(*cols, "feature", "outcome", "n",
                      F.when(ok, F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy"))).alias("pearson"),
                      F.when(ok, F.col("_cov") / F.col("_vx")).alias("slope"))


def approx_distinct(df: DataFrame, by: Sequence[str], col: str, rsd: float = 0.01) -> DataFrame:
    """(by..., n_distinct) estimated with HyperLogLog++ at relative standard deviation ``rsd``.

    The sketches merge map-side, so a group holding a large share of the rows costs one
    small sketch per partition.
    """
    return df.groupBy(*by).agg(F.approx_count_distinct(col, rsd).alias("n_distinct"))


def approx_quantiles(df: DataFrame, by: Sequence[str], col: str, qs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """(by..., n, q...) where each quantile is a value present in the group whose rank is
    within n / accuracy of the exact one (Greenwald-Khanna summaries, merged map-side)."""
    agg = df.filter(F.col(col).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(col, list(qs), accuracy).alias("_q"))
    return agg.select(*by, "n", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(qs))])
