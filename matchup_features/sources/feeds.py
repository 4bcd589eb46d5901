"""Readers of the three raw feeds, each with a declared schema.

Reading with a declared schema means no inference pass over the files and a
stable contract for every downstream operator. Season lists become filters
that Catalyst pushes into the Parquet scan (and prunes partitions on, for
feeds laid out by season).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchup_features.config import DEFAULT_SEASONS
from matchup_features.operators.games import REQUIRED_GAME_COLUMNS

SCHEDULE_FEED_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("game_type", T.StringType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("gameday", T.StringType()),
        T.StructField("weekday", T.StringType()),
        T.StructField("gametime", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("away_score", T.DoubleType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("home_score", T.DoubleType()),
        T.StructField("location", T.StringType()),
        T.StructField("result", T.DoubleType()),
        T.StructField("spread_line", T.DoubleType()),
        T.StructField("total_line", T.DoubleType()),
        T.StructField("home_moneyline", T.DoubleType()),
        T.StructField("away_moneyline", T.DoubleType()),
        T.StructField("over_odds", T.DoubleType()),
        T.StructField("under_odds", T.DoubleType()),
        T.StructField("home_spread_odds", T.DoubleType()),
        T.StructField("away_spread_odds", T.DoubleType()),
        T.StructField("league", T.StringType()),
        T.StructField("stadium", T.StringType()),
        T.StructField("catalog_id", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

PLAY_FEED_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("play_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("posteam", T.StringType()),
        T.StructField("defteam", T.StringType()),
        T.StructField("qtr", T.IntegerType()),
        T.StructField("down", T.IntegerType()),
        T.StructField("ydstogo", T.IntegerType()),
        T.StructField("yardline_100", T.IntegerType()),
        T.StructField("play_type", T.StringType()),
        T.StructField("pass", T.DoubleType()),
        T.StructField("rush", T.DoubleType()),
        T.StructField("yards_gained", T.DoubleType()),
        T.StructField("epa", T.DoubleType()),
        T.StructField("success", T.DoubleType()),
        T.StructField("desc", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

TEAM_WEEK_STATS_SCHEMA = T.StructType(
    [
        T.StructField("season", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("team", T.StringType()),
        T.StructField("season_type", T.StringType()),
        T.StructField("opponent_team", T.StringType()),
        T.StructField("completions", T.IntegerType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("passing_yards", T.DoubleType()),
        T.StructField("passing_tds", T.IntegerType()),
        T.StructField("interceptions", T.IntegerType()),
        T.StructField("sacks", T.DoubleType()),
        T.StructField("carries", T.IntegerType()),
        T.StructField("rushing_yards", T.DoubleType()),
        T.StructField("rushing_tds", T.IntegerType()),
        T.StructField("fumbles_lost", T.IntegerType()),
        T.StructField("penalties", T.IntegerType()),
        T.StructField("penalty_yards", T.IntegerType()),
        T.StructField("passing_epa", T.DoubleType()),
        T.StructField("rushing_epa", T.DoubleType()),
    ]
)


def _season_list(seasons: Iterable[int] | None) -> list[int]:
    return list(DEFAULT_SEASONS if seasons is None else seasons)


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    return spark.read.format(fmt).schema(schema).load(path)


def read_schedule_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every delivery of the schedule feed, unchanged.

    A declared schema turns columns that the files lack into nulls. That suits optional
    columns; required ones that Parquet or ORC files lack stay absent instead, so that the
    games fail on them and the schema check reports them. The day may be called ``game_date``.
    """
    schema = SCHEDULE_FEED_SCHEMA
    if fmt in ("parquet", "orc"):
        own = spark.read.format(fmt).load(path).schema
        named = {c.lower() for c in own.names}
        schema = T.StructType([f for f in schema if f.name in named or f.name not in REQUIRED_GAME_COLUMNS]
                              + [f for f in own if f.name == "game_date"])
    return _read(spark, path, schema, fmt)


def read_play_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every play event of the play feed, unchanged."""
    return _read(spark, path, PLAY_FEED_SCHEMA, fmt)


def read_team_week_stats(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every weekly team box score, unchanged."""
    return _read(spark, path, TEAM_WEEK_STATS_SCHEMA, fmt)


def scan_schedules(spark: SparkSession, path: str, seasons: Iterable[int] | None = None, fmt: str = "parquet") -> DataFrame:
    """Schedule deliveries of the listed seasons. An empty list is an error."""
    listed = _season_list(seasons)
    if not listed:
        raise ValueError("seasons must list at least one season")
    return read_schedule_feed(spark, path, fmt).where(F.col("season").isin(listed))


def scan_plays(spark: SparkSession, path: str, seasons: Iterable[int] | None = None, fmt: str = "parquet") -> DataFrame:
    """Play events of the listed seasons (default 2010-2023), repeats included, NaN kept."""
    return read_play_feed(spark, path, fmt).where(F.col("season").isin(_season_list(seasons)))


def scan_team_stats(spark: SparkSession, path: str, seasons: Iterable[int] | None = None, fmt: str = "parquet") -> DataFrame:
    """Weekly team statistics of the listed seasons, unchanged.

    Only ``season`` is required: the schema is read from the files, so any
    extra or missing statistic passes through as delivered.
    """
    df = spark.read.format(fmt).load(path)
    if "season" not in df.columns:
        raise ValueError("team statistics need a season column")
    return df.where(F.col("season").isin(_season_list(seasons)))
