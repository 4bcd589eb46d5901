"""Forecast probabilities set right by how often earlier forecasts of that height came true."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calibrated(forecasts: DataFrame) -> DataFrame:
    """``forecasts`` with ``calibration_games`` and ``p_calibrated``, from an isotonic regression on all earlier seasons.

    ``forecasts`` has ``season``, ``p_home_win`` and ``home_win`` and is read once or twice for each season, so it should be frozen. Each season's
    curve never falls, is straight between neighbouring forecasts that it was fitted to, and level outside them. Rows without a
    forecast, and seasons without earlier ones, get null. Only the curve's steps reach the Spark driver, not the games.
    """
    counts = {r["season"]: r["n"] for r in forecasts.groupBy("season").agg(F.count("p_home_win").alias("n")).collect()}
    parts = []
    for season in sorted(counts):
        own, earlier = forecasts.where(F.col("season") == season), sum(n for s, n in counts.items() if s < season)
        value = F.lit(None).cast("double")
        if earlier:
            known = forecasts.where((F.col("season") < season) & F.col("p_home_win").isNotNull())
            curve = IsotonicRegression(featuresCol="_p", labelCol="home_win", predictionCol="_f").fit(known.withColumn("_p", F.col("p_home_win")))
            own = curve.transform(own.withColumn("_p", F.coalesce("p_home_win", F.lit(0.5))))
            value = F.when(F.col("p_home_win").isNotNull(), F.col("_f"))
        parts.append(own.select(*forecasts.columns, F.lit(earlier).cast("long").alias("calibration_games"), value.alias("p_calibrated")))
    if not parts:
        return forecasts.withColumns({"calibration_games": F.lit(0).cast("long"), "p_calibrated": F.lit(None).cast("double")})
    return reduce(DataFrame.unionByName, parts)
