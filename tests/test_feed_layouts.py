"""Feeds stored as one file or as a folder of part files; quarantine and box score checks on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchup_features.operators import matchups, plays
from matchup_features.plans import jobs
from matchup_features.session import fresh_folder
from matchup_features.streaming import jobs as stream_jobs


@pytest.fixture(scope="module")
def folder_feeds(spark, sf0001):
    root = fresh_folder(spark, "feeds")
    for name in ("schedule_feed", "play_feed"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [stream_jobs.stream_latest_games, stream_jobs.stream_game_play_counts, stream_jobs.stream_team_efficiency])
def test_streams_read_files_and_folders_alike(spark, sf0001, folder_feeds, job):
    keys = [c for c in job(spark, sf0001).columns if c in ("game_id", "team")]
    one, many = (sorted(map(tuple, job(spark, d).select(*keys).collect())) for d in (sf0001, folder_feeds))
    assert one and one == many


def test_a_stream_resumes_from_its_root(spark, folder_feeds):
    root = fresh_folder(spark, "resumed")
    first = stream_jobs.stream_latest_games(spark, folder_feeds, root).count()
    assert first == stream_jobs.stream_latest_games(spark, folder_feeds, root).count() > 0


def test_plays_are_exchanged_once(spark, sf0001):
    feed = jobs.play_feed(spark, sf0001)
    plan = plays.team_efficiency(feed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_results_are_no_pregame_columns():
    assert not matchups.is_pregame_column("target_home_win") and matchups.is_pregame_column("diff_elo")


def test_unidentified_deliveries_count_copies_and_names(spark, sf0001):
    root, at = fresh_folder(spark, "feed"), dt.datetime(2020, 1, 1)
    row = spark.read.parquet(f"{sf0001}/schedule_feed.parquet").limit(1)
    cases = spark.createDataFrame([(None, 1, at), (None, 1, at), ("g1", 1, at), (None, 2, at), ("", 3, at)], "game_id string, catalog_id long, updated_at timestamp")
    row.drop(*cases.columns).crossJoin(cases).write.parquet(f"{root}/schedule_feed.parquet")
    found = jobs.unidentified_deliveries(spark, root).select("catalog_id", "copies", "named_game_ids").collect()
    assert sorted(map(tuple, found)) == [(1, 2, 1), (2, 1, 0)]


def test_box_score_checks(spark, sf0001):
    root = fresh_folder(spark, "boxes")
    feed = spark.read.parquet(f"{sf0001}/team_week_feed.parquet").limit(1)
    cases = spark.createDataFrame([(1, 5, 9, 0), (1, 5, 9, 0), (2, 10, 9, -1), (3, None, 9, 1)], "box_id long, completions int, attempts int, carries int")
    feed.drop(*cases.columns).crossJoin(cases).withColumns({c: F.lit(0) for c in ("sacks", "penalties", "penalty_yards", "interceptions")}) \
        .write.parquet(f"{root}/team_week_feed.parquet")
    found = {(r["check"], r["column"]): r["violations"] for r in jobs.team_week_stats_quality(spark, root).collect()}
    assert len(found) == 12
    assert found["duplicate_key", "box_id"] == 2 and found["non_negative", "carries"] == 1 and found["at_most_attempts", "completions"] == 1
    with pytest.raises(ValueError):
        jobs.team_week_stats_quality(spark, root, fail=True)
