"""Checks of the play feed, on made-up plays of one real game of the sample."""

import pytest

from matchup_features.plans import jobs
from matchup_features.session import fresh_folder
from matchup_features.sources.feeds import PLAY_FEED_SCHEMA


def test_play_feed_checks(spark, sf0001):
    root = fresh_folder(spark, "plays")
    spark.read.parquet(f"{sf0001}/schedule_feed.parquet").write.parquet(f"{root}/schedule_feed.parquet")
    games = jobs.base_games(spark, root).collect()
    gid, season, home, away = (games[0][c] for c in ("game_id", "season", "home_team", "away_team"))
    names = ("game_id", "play_id", "season", "posteam", "defteam", "epa")
    cases = [(gid, 1, season, home, away, 0.1), (gid, 1, season, home, away, 0.1), (gid, 2, season + 1, home, "?", float("nan")),
             ("unknown", 3, season, None, away, 0.1)]
    rows = [tuple(dict(zip(names, case)).get(c) for c in PLAY_FEED_SCHEMA.names) for case in cases]
    spark.createDataFrame(rows, PLAY_FEED_SCHEMA).write.parquet(f"{root}/play_feed.parquet")
    found = {(r["check"], r["column"]): r["violations"] for r in jobs.play_feed_quality(spark, root).collect()}
    assert found == {("duplicate_key", "play_id"): 2, ("not_null", "epa"): 1, ("not_null", "posteam"): 1, ("not_null", "defteam"): 0,
                     ("known_game", "game_id"): 1, ("same_season", "season"): 1, ("team_in_game", "posteam"): 0,
                     ("team_in_game", "defteam"): 1, ("has_plays", "game_id"): len(games) - 1}
    with pytest.raises(ValueError):
        jobs.play_feed_quality(spark, root, fail=True)
