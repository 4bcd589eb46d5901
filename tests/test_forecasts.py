"""Models and forecasts against a plain fit on made-up games, and laws of the jobs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchup_features.operators.forecasts import fit_seasons, forecast, models_from, models_table
from matchup_features.plans import forecasts

INPUTS = ["a", "b", "steady", "never"]


@pytest.fixture(scope="module")
def games():
    """Made-up games of six seasons; the first season's home sides all win, inputs have gaps and strange scales."""
    random, rows = np.random.default_rng(7), []
    for k in range(600):
        season, a, b = 2010 + k // 100, random.normal(45, 4), random.normal(0, 300)
        won = int(season == 2010 or random.random() < 1 / (1 + math.exp(-(a - 45) / 4 - b / 400)))
        rows.append((f"g{k}", season, won, int(40 + a / 9 + random.integers(20)), None if k % 7 == 0 else a, float("nan") if k % 11 == 0 else b, 3.0, None))
    return rows


def plain_forecasts(games, season, penalty=0.005):
    x, y, total, played = (np.array([g[k] for g in games], dtype=float) for k in (slice(4, 8), 2, 3, 1))
    before, now = played < season, played == season
    known = ~np.isnan(x[before])
    center = np.array([x[before][known[:, k], k].mean() if known[:, k].any() else 0 for k in range(4)])
    spread = np.array([x[before][known[:, k], k].std() if known[:, k].any() else 0 for k in range(4)])
    def inputs(rows):
        z = (rows - center) / np.where(spread > 1e-9, spread, np.inf)
        return np.column_stack([np.ones(len(rows)), np.nan_to_num(z)])
    z, keep = inputs(x[before]), np.diag([0, 1, 1, 1, 1]) * 2 * penalty
    n = len(z)
    linear, logistic = np.linalg.pinv(z.T @ z / n + keep) @ z.T @ total[before] / n, np.zeros(5)
    for _ in range(5000):  # plain descent, slow and sure
        logistic -= 2 * (z.T @ (1 / (1 + np.exp(-z @ logistic)) - y[before]) / n + keep @ logistic)
    return {g[0]: (n, p, t) for g, p, t in zip([g for g in games if g[1] == season], 1 / (1 + np.exp(-inputs(x[now]) @ logistic)), inputs(x[now]) @ linear)}


def test_forecasts_equal_a_plain_fit(spark, games):
    table = spark.createDataFrame(games, "game_id string, season int, home_win int, total_points int, a double, b double, steady double, never double").repartition(5)
    models = fit_seasons(table, INPUTS, range(2010, 2016))
    models = models_from(models_table(spark, models))
    found = {r["game_id"]: r for r in forecast(table, INPUTS, models).collect()}
    assert len(found) == 600
    for game in games[:200]:
        r = found[game[0]]
        assert (r["train_games"], r["p_home_win"]) == ((0, None) if game[1] == 2010 else (100, 1.0))
    for season in (2012, 2015):
        for game_id, (n, p, total) in plain_forecasts(games, season).items():
            r = found[game_id]
            assert r["train_games"] == n and abs(r["p_home_win"] - p) < 1e-6 and abs(r["expected_total"] - total) < 1e-6


def test_later_results_change_no_forecast(spark, games):
    ddl = "game_id string, season int, home_win int, total_points int, a double, b double, steady double, never double"
    table = spark.createDataFrame(games, ddl)
    turned = table.withColumns({"home_win": F.when(F.col("season") >= 2013, 1 - F.col("home_win")).otherwise(F.col("home_win")),
                                "total_points": F.when(F.col("season") >= 2013, 0).otherwise(F.col("total_points"))})
    one, two = ({r["game_id"]: r for r in forecast(t, INPUTS, fit_seasons(t, INPUTS, [2013])).collect()} for t in (table, turned))
    assert len(one) == 100 and one == two


def test_scorecard_compares_forecasters_on_the_same_games(spark, sf001):
    rows = forecasts.forecast_scorecard(spark, sf001).collect()
    by_season = {}
    for r in rows:
        by_season.setdefault(r["season"], []).append(r)
        assert 0 <= r["brier_score"] <= 1 and r["log_loss"] >= 0
    for own in by_season.values():
        assert {r["forecaster"] for r in own} == {"model", "elo", "moneyline"}
        assert len({(r["games"], r["home_win_rate"]) for r in own}) == 1


def test_predictions_of_upcoming_games_use_earlier_errors_only(spark, sf001):
    games = forecasts.model_games(spark, sf001)
    results = {r["game_id"]: r["total_points"] for r in games.collect()}
    errors = [(r["season"], results[r["game_id"]] - r["expected_total"]) for r in forecasts.walk_forward_forecasts(spark, sf001).collect()
              if r["expected_total"] is not None]
    found = forecasts.weekly_predictions(spark, sf001).collect()
    assert len(found) == forecasts.upcoming_game_features(spark, sf001).count() > 0
    for r in found:
        own = [e for season, e in errors if season < r["season"]]
        if r["expected_total"] is None or r["total_line"] is None or not own:
            assert r["p_over"] is None
        else:
            assert r["p_over"] == pytest.approx(sum(r["expected_total"] + e > r["total_line"] for e in own) / len(own))
