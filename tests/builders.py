"""Small hand-made tables for the tests. Teams, games and plays are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

BASE_DDL = (
    "game_id STRING, season INT, week INT, gameday TIMESTAMP_NTZ, game_index BIGINT, home_team STRING, "
    "away_team STRING, home_score DOUBLE, away_score DOUBLE, home_win INT, total_points INT, spread_line DOUBLE, "
    "total_line DOUBLE, home_moneyline DOUBLE, away_moneyline DOUBLE, is_regular_season BOOLEAN, "
    "is_postseason BOOLEAN"
)


def day(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def base_games(spark: SparkSession, rows: list[tuple], season: int = 2021) -> DataFrame:
    """Base games from (game_id, week, day, home, away, home score, away score, spread, total, home ml, away ml)."""
    out = []
    for i, (gid, week, gameday, home, away, hs, as_, spread, total, hml, aml) in enumerate(rows):
        hw = None if hs is None or as_ is None else int(hs > as_)
        tp = None if hs is None or as_ is None else int(hs + as_)
        out.append((gid, season, week, day(gameday), i, home, away, None if hs is None else float(hs),
                    None if as_ is None else float(as_), hw, tp, spread, total, hml, aml, True, False))
    return spark.createDataFrame(out, BASE_DDL)
