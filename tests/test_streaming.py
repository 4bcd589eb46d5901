"""Streaming jobs end where the batch jobs do, across restarts, late and re-sent rows."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchup_features.operators import games as G
from matchup_features.operators import plays as P
from matchup_features.plans import jobs
from matchup_features.sources.feeds import PLAY_FEED_SCHEMA, SCHEDULE_FEED_SCHEMA
from matchup_features.streaming import live
from matchup_features.streaming.sinks import read_feed_stream
from tests.compare import assert_same_rows, spark_rows


def split_feed(source: str, parts: int, folder: str, reverse: bool = False) -> list[str]:
    """Writes the feed as ``parts`` files (optionally in reverse arrival order) into a staging folder."""
    table = pq.read_table(source)
    if reverse:
        table = table.take(list(range(table.num_rows - 1, -1, -1)))
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def arrive(files, inbox):
    for f in files:
        shutil.copy(f, inbox)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_team_efficiency_survives_a_restart(spark, sf001, scratch):
    staged = os.path.join(scratch, "staged")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(staged), os.makedirs(inbox)
    files = split_feed(f"{sf001}/play_feed.parquet", 4, staged)
    seasons = jobs.base_seasons(spark, sf001)
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")

    arrive(files[:2], inbox)
    stream = read_feed_stream(spark, inbox, PLAY_FEED_SCHEMA, max_files_per_trigger=1)
    live.live_team_efficiency(stream, seasons, table, checkpoint)
    # The query stopped; more files arrive, including the first one again (every play re-sent).
    arrive(files[2:], inbox)
    shutil.copy(files[0], os.path.join(inbox, "resent.parquet"))
    stream = read_feed_stream(spark, inbox, PLAY_FEED_SCHEMA, max_files_per_trigger=1)
    live.live_team_efficiency(stream, seasons, table, checkpoint)

    got = live.read_team_efficiency(spark, table)
    batch = jobs.team_efficiency(spark, sf001).select(*got.columns)
    assert_same_rows(spark_rows(got), spark_rows(batch), got.columns)
    # Each batch computed its own games only.
    plays, games = (spark.read.parquet(f"{table}/{name}").groupBy("epoch").agg(F.array_sort(F.collect_set("game_id"))).collect() for name in ("plays", "games"))
    own = {epoch: set(ids) for epoch, ids in plays}
    assert len(own) == 5 and all(set(ids) <= own[epoch] for epoch, ids in games)


def test_late_first_deliveries_replace_a_play(spark, scratch):
    # Made-up copies of one play, each older than the one before: another offense, then no EPA, which makes the play invalid.
    inbox, table = os.path.join(scratch, "inbox"), os.path.join(scratch, "table")
    seasons = spark.createDataFrame([(2020,)], "season int")
    for at, offense, epa, expected in [("2020-09-03", "A", 0.5, {"A": 1, "B": 0}), ("2020-09-02", "C", 0.5, {"C": 1, "B": 0}), ("2020-09-01", "C", None, {})]:
        row = {"game_id": "g", "play_id": 1, "season": 2020, "posteam": offense, "defteam": "B", "epa": epa, "ingested_at": at}
        spark.range(1).select(*(F.lit(row.get(f.name)).cast(f.dataType).alias(f.name) for f in PLAY_FEED_SCHEMA)).write.mode("append").parquet(inbox)
        live.live_team_efficiency(read_feed_stream(spark, inbox, PLAY_FEED_SCHEMA), seasons, table, os.path.join(scratch, "checkpoint"))
        assert {r["team"]: r["plays_off"] for r in live.read_team_efficiency(spark, table).collect()} == expected


def test_latest_games_ignore_late_older_deliveries(spark, sf001, scratch):
    staged = os.path.join(scratch, "staged")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(staged), os.makedirs(inbox)
    # Newest deliveries first, so older ones arrive after the newer ones.
    table = pq.read_table(f"{sf001}/schedule_feed.parquet").sort_by([("updated_at", "descending")])
    pq.write_table(table, os.path.join(staged, "sorted.parquet"))
    files = split_feed(os.path.join(staged, "sorted.parquet"), 3, staged)
    arrive(files, inbox)
    out = os.path.join(scratch, "games")
    stream = read_feed_stream(spark, inbox, SCHEDULE_FEED_SCHEMA, file_glob="part-*.parquet", max_files_per_trigger=1)
    live.upsert_latest_games(stream, f"{out}/table", f"{out}/checkpoint", f"{out}/quarantine")
    schema = type(SCHEDULE_FEED_SCHEMA)([SCHEDULE_FEED_SCHEMA[c] for c in live.GAME_TABLE_COLUMNS])
    got = live.read_latest_games(spark, f"{out}/table", schema).select(*live.GAME_TABLE_COLUMNS)
    expected = G.latest_deliveries(jobs.schedule_feed(spark, sf001), live.GAME_TABLE_COLUMNS)
    assert_same_rows(spark_rows(got), spark_rows(expected), got.columns)
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantined == jobs.schedule_feed(spark, sf001).where(F.col("game_id").isNull()).count()


def test_play_counts_count_each_play_once(spark, sf001, scratch):
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    files = split_feed(f"{sf001}/play_feed.parquet", 3, inbox)
    shutil.copy(files[1], os.path.join(inbox, "again.parquet"))
    out = os.path.join(scratch, "counts")
    stream = read_feed_stream(spark, inbox, PLAY_FEED_SCHEMA, max_files_per_trigger=2)
    live.live_play_counts(stream, f"{out}/table", f"{out}/checkpoint")
    got = live.read_play_counts(spark, f"{out}/table").select("game_id", "team", "plays", "last_play_id",
                                                              "first_ingested_at")
    feed = jobs.play_feed(spark, sf001).where(F.col("posteam").isNotNull())
    expected = feed.groupBy("game_id", F.col("posteam").alias("team")).agg(
        F.count_distinct("play_id").alias("plays"), F.max("play_id").alias("last_play_id"),
        F.min("ingested_at").alias("first_ingested_at"))
    assert_same_rows(spark_rows(got), spark_rows(expected), got.columns)


def test_clean_plays_are_one_per_play(spark, sf001):
    clean = P.clean_plays(jobs.play_feed(spark, sf001))
    assert clean.count() == clean.select("game_id", "play_id").distinct().count()


def test_streams_agree_with_batch_when_copies_differ(spark, odd_dir):
    # Copies of a play that differ in their values: the earliest delivery counts, in both paths.
    from matchup_features.streaming import jobs as stream_jobs

    got = stream_jobs.stream_team_efficiency(spark, odd_dir)
    batch = jobs.team_efficiency(spark, odd_dir).select(*got.columns)
    assert_same_rows(spark_rows(got), spark_rows(batch), got.columns)

    counts = stream_jobs.stream_game_play_counts(spark, odd_dir)
    feed = jobs.play_feed(spark, odd_dir).where(F.col("posteam").isNotNull())
    expected = feed.groupBy("game_id", F.col("posteam").alias("team")).agg(
        F.count_distinct("play_id").alias("plays"), F.max("play_id").alias("last_play_id"),
        F.min("ingested_at").alias("first_ingested_at"))
    assert_same_rows(spark_rows(counts), spark_rows(expected), counts.columns)


def test_play_counts_survive_a_restart(spark, sf001, scratch):
    staged = os.path.join(scratch, "staged")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(staged), os.makedirs(inbox)
    files = split_feed(f"{sf001}/play_feed.parquet", 4, staged)
    out = os.path.join(scratch, "counts")

    arrive(files[:2], inbox)
    stream = read_feed_stream(spark, inbox, PLAY_FEED_SCHEMA, max_files_per_trigger=1)
    live.live_play_counts(stream, f"{out}/table", f"{out}/checkpoint")
    # After the stop the rest arrives, with the second file sent again.
    arrive(files[2:], inbox)
    shutil.copy(files[1], os.path.join(inbox, "resent.parquet"))
    stream = read_feed_stream(spark, inbox, PLAY_FEED_SCHEMA, max_files_per_trigger=1)
    live.live_play_counts(stream, f"{out}/table", f"{out}/checkpoint")

    got = live.read_play_counts(spark, f"{out}/table").select("game_id", "team", "plays", "last_play_id",
                                                              "first_ingested_at")
    feed = jobs.play_feed(spark, sf001).where(F.col("posteam").isNotNull())
    expected = feed.groupBy("game_id", F.col("posteam").alias("team")).agg(
        F.count_distinct("play_id").alias("plays"), F.max("play_id").alias("last_play_id"),
        F.min("ingested_at").alias("first_ingested_at"))
    assert_same_rows(spark_rows(got), spark_rows(expected), got.columns)
