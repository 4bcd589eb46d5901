"""Structured Streaming versions of the game and play jobs.

* :func:`upsert_latest_games` - schedule deliveries in any order, merged by
  ``game_id`` into a games table that keeps each game's latest delivery;
* :func:`live_play_counts` - per game and team, distinct plays, last play id
  and first arrival, late plays included;
* :func:`live_team_efficiency` - team efficiency per game, each play counted
  once however often or late it arrives.

Of several deliveries of a play the earliest-ingested one counts, whatever order
they arrive in. The play counts keep one state row per play for that and are
summed when read. The efficiency stream keeps no state: plays go to a table, and
each micro-batch writes the efficiency of the games it touched, with the same code
as the batch job.

Each query keeps durable progress in its checkpoint folder and writes through
the idempotent epoch sink of :mod:`matchup_features.streaming.sinks`, so it can
be stopped and restarted at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from matchup_features.operators.games import latest_deliveries
from matchup_features.operators.plays import team_efficiency
from matchup_features.sources.feeds import PLAY_FEED_SCHEMA
from matchup_features.streaming.sinks import epoch_writer, latest_per_key, read_epoch_table, run_to_end

GAME_TABLE_COLUMNS = ("game_id", "home_score", "away_score", "spread_line", "total_line", "updated_at")


# ---------------------------------------------------------------- latest games


def upsert_latest_games(deliveries: DataFrame, table_path: str, checkpoint: str, quarantine_path: str,
                        columns=GAME_TABLE_COLUMNS, available_now: bool = True) -> StreamingQuery:
    """Merges a stream of schedule deliveries into the games table at ``table_path``.

    Each micro-batch is first reduced to its latest delivery per game; deliveries
    without a ``game_id`` go to ``quarantine_path``. The table keeps, per game,
    the delivery with the greatest ``updated_at`` over all batches
    (:func:`read_latest_games`), so an older delivery arriving later never
    replaces a newer one, and replaying a batch changes nothing.
    """
    cols = list(columns)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        # Two writes read the batch, so it is kept for the second one instead of read again.
        batch.persist()
        try:
            batch.where(F.col("game_id").isNull()).write.mode("overwrite").parquet(
                f"{quarantine_path}/epoch={epoch_id}")
            epoch_writer(table_path, lambda b: latest_deliveries(b, cols))(batch, epoch_id)
        finally:
            batch.unpersist()

    return run_to_end(deliveries, merge, checkpoint, output_mode="append", available_now=available_now)


def read_latest_games(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """The merged games table: per game the latest delivery over every written batch."""
    rows = read_epoch_table(spark, table_path, schema)
    return latest_deliveries(rows.drop("epoch"))


# ---------------------------------------------------------------- play counts


PLAY_COUNT_SCHEMA = T.StructType([
    T.StructField("game_id", T.StringType()), T.StructField("team", T.StringType()),
    T.StructField("play_id", T.LongType()), T.StructField("first_ingested_at", T.TimestampType()),
])


def live_play_counts(plays: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keeps, per (game, offense, play), the play's first arrival.

    The state is one small row per play, so re-sent plays count once, late
    plays still reach their game, and no game's plays are ever gathered into
    one state row. :func:`read_play_counts` turns the rows into counts.
    """
    per_play = (
        plays.where(F.col("posteam").isNotNull())
        .groupBy("game_id", F.col("posteam").alias("team"), "play_id")
        .agg(F.min("ingested_at").alias("first_ingested_at"))
    )
    return run_to_end(per_play, epoch_writer(table_path), checkpoint, "update", available_now)


def read_play_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Per game and team: distinct plays, last play id and first arrival of any of its plays."""
    rows = latest_per_key(read_epoch_table(spark, table_path, PLAY_COUNT_SCHEMA), ["game_id", "team", "play_id"])
    return rows.groupBy("game_id", "team").agg(
        F.count(F.lit(1)).alias("plays"),
        F.max("play_id").alias("last_play_id"),
        F.min("first_ingested_at").alias("first_ingested_at"),
    )


# ---------------------------------------------------------------- team efficiency


# The play fields the efficiency rules read.
EFFICIENCY_PLAY_FIELDS = ("season", "posteam", "defteam", "epa", "play_type", "pass", "rush", "yards_gained",
                          "success")

EFFICIENCY_PLAY_SCHEMA = T.StructType([
    T.StructField("game_id", T.StringType()), T.StructField("play_id", T.LongType()),
    *[T.StructField(c, PLAY_FEED_SCHEMA[c].dataType) for c in EFFICIENCY_PLAY_FIELDS],
    T.StructField("ingested_at", T.TimestampType()),
])

EFFICIENCY_COLUMNS = ("season", "game_id", "team", "plays_off", "off_epa_per_play", "off_success_rate", "plays_def",
                      "def_epa_per_play_allowed", "def_success_rate_allowed")

EFFICIENCY_SCHEMA = T.StructType([
    T.StructField("season", T.IntegerType()), T.StructField("game_id", T.StringType()), T.StructField("team", T.StringType()),
    *[T.StructField(c, T.LongType() if c.startswith("plays_") else T.DoubleType()) for c in EFFICIENCY_COLUMNS[3:]],
])


def live_team_efficiency(plays: DataFrame, seasons: DataFrame, table_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Maintains the efficiency table of the listed seasons from a play stream.

    ``seasons`` (the seasons of the base games, a static table of at most one row
    per year) restricts the plays by a broadcast semi-join. Each micro-batch adds
    its plays to the play table and writes the efficiency of the games that it
    touched, by the batch rules over all their plays so far: re-sent plays count
    once, late plays join their game, and other games aren't computed again.
    """
    kept = plays.join(F.broadcast(seasons.select("season").distinct()), "season", "left_semi")
    columns = EFFICIENCY_PLAY_SCHEMA.fieldNames()

    def merge(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        epoch_writer(f"{table_path}/plays", lambda b: b.select(*columns))(batch, epoch_id)
        # A replayed batch must not see what later ones wrote.
        held = read_epoch_table(spark, f"{table_path}/plays", EFFICIENCY_PLAY_SCHEMA).where(F.col("epoch") <= epoch_id)
        touched = held.where(F.col("epoch") == epoch_id).select("game_id").distinct()
        low, high = touched.agg(F.min("game_id"), F.max("game_id")).first()
        # The range lets the scan skip files of other weeks; the join picks the games.
        own = held.where(F.col("game_id").between(low, high)).join(touched, "game_id", "left_semi")
        # A game left without valid plays gets a row without a team, which replaces what it had.
        epoch_writer(f"{table_path}/games", lambda b: team_efficiency(b).join(touched, "game_id", "right").select(*EFFICIENCY_COLUMNS))(own, epoch_id)

    return run_to_end(kept, merge, checkpoint, "append", available_now, state_provider=None)


def read_team_efficiency(spark: SparkSession, table_path: str) -> DataFrame:
    """The efficiency table: each game's rows as of the last batch that touched it."""
    rows = read_epoch_table(spark, f"{table_path}/games", EFFICIENCY_SCHEMA)
    last = F.max("epoch").over(Window.partitionBy("game_id"))
    return rows.withColumn("_last", last).where("epoch = _last and team is not null").select(*EFFICIENCY_COLUMNS)


__all__ = [
    "live_play_counts",
    "live_team_efficiency",
    "read_latest_games",
    "read_play_counts",
    "read_team_efficiency",
    "upsert_latest_games",
]
