"""Streaming jobs over the feed folder, each run to the end of the available input.

A feed may be one file or a folder of part files. Every run gets its own table and
checkpoint folders below the cluster's checkpoint root, unless it is given the
``root`` of an earlier run: then it resumes where that one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchup_features.plans import jobs as batch
from matchup_features.session import fresh_folder
from matchup_features.sources.feeds import PLAY_FEED_SCHEMA, SCHEDULE_FEED_SCHEMA
from matchup_features.streaming import live
from matchup_features.streaming.sinks import read_feed_stream


def stream_latest_games(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Schedule deliveries read as a stream and upserted into a latest-per-game table."""
    root = root or fresh_folder(spark, "stream_latest_games")
    deliveries = read_feed_stream(spark, f"{data_dir}/schedule_feed.parquet*", SCHEDULE_FEED_SCHEMA)
    live.upsert_latest_games(deliveries, f"{root}/table", f"{root}/checkpoint", f"{root}/quarantine")
    schema = SCHEDULE_FEED_SCHEMA
    table_schema = type(schema)([schema[c] for c in live.GAME_TABLE_COLUMNS])
    return live.read_latest_games(spark, f"{root}/table", table_schema).select(*live.GAME_TABLE_COLUMNS)


def stream_game_play_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Live play counts per game and offense from the play feed read as a stream."""
    root = root or fresh_folder(spark, "stream_game_play_counts")
    plays = read_feed_stream(spark, f"{data_dir}/play_feed.parquet*", PLAY_FEED_SCHEMA)
    live.live_play_counts(plays, f"{root}/table", f"{root}/checkpoint")
    return live.read_play_counts(spark, f"{root}/table").select(
        "game_id", "team", "plays", "last_play_id", "first_ingested_at"
    )


def stream_team_efficiency(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Team efficiency per game maintained from the play feed read as a stream."""
    root = root or fresh_folder(spark, "stream_team_efficiency")
    plays = read_feed_stream(spark, f"{data_dir}/play_feed.parquet*", PLAY_FEED_SCHEMA)
    seasons = batch.base_seasons(spark, data_dir)
    live.live_team_efficiency(plays, seasons, f"{root}/table", f"{root}/checkpoint")
    return live.read_team_efficiency(spark, f"{root}/table")
