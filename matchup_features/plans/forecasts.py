"""Forecast jobs over a feed folder: each season's games forecast from earlier seasons, and how good the forecasts are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchup_features.config import FeatureConfig
from matchup_features.functions.columns import nan_to_null
from matchup_features.operators import matchups as M
from matchup_features.operators.betting import error_shares, season_profits
from matchup_features.operators.calibration import calibrated
from matchup_features.operators.forecasts import fit_seasons, forecast, models_from, models_table
from matchup_features.operators.games import latest_deliveries
from matchup_features.operators.upcoming import upcoming_features
from matchup_features.plans import pipeline as PL
from matchup_features.plans.jobs import schedule_feed
from matchup_features.session import freeze, fresh_folder

#: Home-minus-away differences that the models use.
DIFFS = (*(f"diff_{b}_rolling_mean_{n}" for b in M.DIFF_ROLLING_BASES for n in (3, 5)), *(f"diff_{c}" for c in M.DIFF_SCALARS))
#: All model inputs: the differences, the posted total, and how many points both sides scored and allowed lately.
INPUTS = (*DIFFS, "total_line", *(f"{side}_points_{way}_rolling_mean_5" for side in ("home", "away") for way in ("for", "against")))
FORECAST_SEASONS = tuple(range(2011, 2024))


def model_games(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """The base games with the model inputs, results and ``more`` matrix columns, frozen as the models read them often."""
    matrix = PL.feature_matrix(schedule_feed(spark, data_dir), FeatureConfig())
    return freeze(matrix.select("game_id", "season", "home_win", "total_points", *INPUTS, *more))


def _upcoming(spark: SparkSession, data_dir: str) -> DataFrame:
    config = FeatureConfig()
    games = PL.games_table(schedule_feed(spark, data_dir), config)
    return upcoming_features(games, PL.base_games(games, config), config)


def upcoming_game_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-game features of every game still to be played, as the matrix would give them."""
    return _upcoming(spark, data_dir).select("game_id", "season", "week", "gameday", "home_team", "away_team", "spread_line", "total_line",
                                             "home_elo_pre", "away_elo_pre", *DIFFS)


def walk_forward_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-win probability and expected total points of each game of 2011-2023, from models of earlier seasons only."""
    games = model_games(spark, data_dir)
    return forecast(games, INPUTS, fit_seasons(games, INPUTS, FORECAST_SEASONS))


def past_errors(games: DataFrame, found: DataFrame) -> DataFrame:
    """``season`` and ``error`` (total points less the expected ones) of each forecast game, frozen."""
    return freeze(found.where("expected_total is not null").join(games.select("game_id", "total_points"), "game_id")
                  .select("season", (F.col("total_points") - F.col("expected_total")).alias("error")))


def weekly_predictions(spark: SparkSession, data_dir: str, models_folder: str | None = None) -> DataFrame:
    """Home-win probability, expected total and the chance of going over the posted total of every game still to be played.

    The models of all seasons are saved as a table, below ``models_folder`` if given, and the predictions are made from the saved ones.
    """
    games, folder = model_games(spark, data_dir), models_folder or fresh_folder(spark, "models")
    models_table(spark, fit_seasons(games, INPUTS, FeatureConfig().seasons)).write.parquet(folder)
    models = models_from(spark.read.parquet(folder))
    errors = past_errors(games, forecast(games, INPUTS, models))
    coming = freeze(_upcoming(spark, data_dir))
    found = coming.join(forecast(coming, INPUTS, models).drop("season"), "game_id")
    asked = found.select("game_id", "season", (F.col("total_line") - F.col("expected_total")).alias("margin")).where("margin is not null")
    return found.join(error_shares(asked, errors).select("game_id", "p_over"), "game_id", "left").select(
        "game_id", "season", "week", "gameday", "home_team", "away_team", "total_line", "train_games", "p_home_win",
        "home_implied_prob_ml", "expected_total", "p_over")


def alternate_total_lines(spark: SparkSession, data_dir: str, lowest: float = 20.5, lines: int = 60) -> DataFrame:
    """The chance of going over each of ``lines`` totals, one point apart, for every game with an expected total, played or not."""
    games = model_games(spark, data_dir)
    models = fit_seasons(games, INPUTS, FeatureConfig().seasons)
    played = freeze(forecast(games, INPUTS, [m for m in models if m.season in FORECAST_SEASONS]))
    found = played.unionByName(forecast(_upcoming(spark, data_dir), INPUTS, models)).where("expected_total is not null")
    asked = found.select("game_id", "season", "expected_total", F.explode(F.sequence(F.lit(0), F.lit(lines - 1))).alias("_k")) \
        .select("game_id", (F.col("_k") + F.lit(lowest)).alias("line"), "season", "expected_total") \
        .withColumn("margin", F.col("line") - F.col("expected_total"))
    return error_shares(asked, past_errors(games, played)).select("game_id", "line", "season", "expected_total", "errors", "p_over")


def betting_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What betting on the forecasts would have gained per season, on either side to win and on totals over and under the line."""
    games = model_games(spark, data_dir)
    found = freeze(forecast(games, INPUTS, fit_seasons(games, INPUTS, FORECAST_SEASONS)))
    odds = ("home_moneyline", "away_moneyline", "over_odds", "under_odds")
    offered = latest_deliveries(schedule_feed(spark, data_dir), ["game_id", *odds, "updated_at"]).select("game_id", *(nan_to_null(c).alias(c) for c in odds))
    rows = games.select("game_id", "home_win", "total_points", nan_to_null("total_line").alias("total_line")).join(found, "game_id")
    asked = rows.select("game_id", "season", (F.col("total_line") - F.col("expected_total")).alias("margin")).where("margin is not null")
    shares = error_shares(asked, past_errors(games, found)).select("game_id", "p_over", "p_under")
    return season_profits(rows.join(shares, "game_id", "left").join(offered, "game_id"))


def calibrated_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The home-win probabilities of the forecasts, calibrated on the forecasts of earlier seasons."""
    games = model_games(spark, data_dir)
    found = forecast(games, INPUTS, fit_seasons(games, INPUTS, FORECAST_SEASONS))
    return calibrated(freeze(found.join(games.select("game_id", "home_win"), "game_id").select("game_id", "season", "p_home_win", "home_win"))) \
        .select("game_id", "season", "calibration_games", "p_home_win", "p_calibrated")


def forecast_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, how good the home-win probabilities of the model, of Elo and of the moneyline are on the same games.

    The Elo probability counts the home advantage; the bookmaker's margin stays in the moneyline's. Lower scores are better;
    saying 0.5 throughout would score 0.25 and ln 2.
    """
    games, config = model_games(spark, data_dir, "home_elo_pre", "away_elo_pre", "home_implied_prob_ml"), FeatureConfig()
    found = forecast(games, INPUTS, fit_seasons(games, INPUTS, FORECAST_SEASONS)).select("game_id", "p_home_win")
    ahead = F.col("home_elo_pre") + config.elo_home_field_advantage - F.col("away_elo_pre")
    forecasters = {"model": F.col("p_home_win"), "elo": 1 / (1 + F.pow(F.lit(10.0), -ahead / 400)), "moneyline": F.col("home_implied_prob_ml")}
    rows = games.join(found, "game_id").where("p_home_win is not null and home_elo_pre is not null and away_elo_pre is not null "
                                              "and home_implied_prob_ml is not null") \
        .select("season", F.col("home_win").alias("y"), F.inline(F.array(*(F.struct(F.lit(k).alias("forecaster"), p.alias("p")) for k, p in forecasters.items()))))
    held = F.least(F.greatest("p", F.lit(1e-15)), F.lit(1 - 1e-15))
    return rows.groupBy("season", "forecaster").agg(
        F.count(F.lit(1)).alias("games"), F.avg(F.pow(F.col("p") - F.col("y"), 2)).alias("brier_score"),
        F.avg(-F.log(F.when(F.col("y") == 1, held).otherwise(1 - held))).alias("log_loss"),
        F.avg("p").alias("mean_forecast"), F.avg("y").alias("home_win_rate"))
