"""Features of unplayed games equal those that the matrix gives once that one game is added to the completed ones."""

from pyspark.sql import functions as F

from matchup_features.config import FeatureConfig
from matchup_features.operators.upcoming import unplayed_games, upcoming_features
from matchup_features.plans import pipeline as PL
from matchup_features.plans.forecasts import DIFFS
from matchup_features.plans.jobs import schedule_feed
from tests.compare import same

CONFIG = FeatureConfig()
SHOWN = ("game_id", "home_elo_pre", "away_elo_pre", *DIFFS, "home_points_for_rolling_mean_5", "away_points_against_rolling_mean_5")


def matrix_with(games, game_id):
    """The matrix row of an unplayed game that is given a made-up score and added alone."""
    played = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    own = F.col("game_id") == game_id
    scored = games.where(played | own).withColumns({"home_score": F.when(own, 31.0).otherwise(F.col("home_score")), "home_win": F.when(own, 1).otherwise(F.col("home_win")),
                                                    "away_score": F.when(own, 3.0).otherwise(F.col("away_score")),
                                                    "total_points": F.when(own, 34).otherwise(F.col("total_points"))})
    prepared = PL.prepare_base_games(scored, CONFIG)
    return PL.game_features(PL.team_features(prepared.table, CONFIG, profile=prepared.profile), None, CONFIG).where(own).select(*SHOWN).first()


def test_each_game_reads_what_adding_it_alone_would_give(spark, odd_dir):
    games = PL.games_table(schedule_feed(spark, odd_dir), CONFIG)
    found = {r["game_id"]: r for r in upcoming_features(games, PL.base_games(games, CONFIG), CONFIG).select(*SHOWN, "season").collect()}
    assert set(found) == {r[0] for r in unplayed_games(games).select("game_id").collect()} and len(found) > 3
    latest = sorted(found, key=lambda g: (found[g]["season"], g))
    for game_id in (latest[0], latest[len(latest) // 2], latest[-1]):
        expected = matrix_with(games, game_id)
        assert all(same(found[game_id][c], expected[c]) for c in SHOWN), (game_id, found[game_id], expected)


def test_no_unplayed_games_give_no_rows(spark, sf0001):
    games = PL.games_table(schedule_feed(spark, sf0001), CONFIG).where("home_score is not null and away_score is not null")
    assert upcoming_features(games, PL.base_games(games, CONFIG), CONFIG).count() == 0
