"""Feeds that lack columns, saved stages and side-bet odds, on copies of the smallest sample."""

import pytest

from matchup_features.config import FeatureConfig
from matchup_features.operators.games import SIDE_BET_COLUMNS
from matchup_features.plans import jobs
from matchup_features.plans import pipeline as PL
from matchup_features.session import fresh_folder
from matchup_features.sources import stages
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture
def changed_feed(spark, sf0001):
    def write(change):
        root = fresh_folder(spark, "feed")
        change(spark.read.parquet(f"{sf0001}/schedule_feed.parquet")).write.parquet(f"{root}/schedule_feed.parquet")
        return root
    return write


def test_absent_columns_fail_the_games_and_are_reported(spark, changed_feed):
    root = changed_feed(lambda df: df.drop("gameday", "home_score"))
    with pytest.raises(ValueError, match="gameday"):
        jobs.load_games(spark, root)
    failed = {(r["check"], r["column"]) for r in jobs.check_schema(spark, root).where("not passed").collect()}
    assert failed == {("required_column", "gameday"), ("required_column", "home_score"), ("gameday_type", "gameday")}


def test_the_day_may_be_called_game_date(spark, sf0001, changed_feed):
    root = changed_feed(lambda df: df.withColumnRenamed("gameday", "game_date"))
    got, expected = (jobs.load_games(spark, d) for d in (root, sf0001))
    assert_same_rows(spark_rows(got), spark_rows(expected), expected.columns)
    assert jobs.check_schema(spark, root).where("not passed").isEmpty()


def test_every_stage_is_saved_and_side_bets_are_carried_once(spark, sf0001):
    root = fresh_folder(spark, "saved")
    matrix = PL.feature_matrix(jobs.schedule_feed(spark, sf0001), FeatureConfig(include_side_bets=True), stage_root=root)
    plain = jobs.default_feature_matrix(spark, sf0001)
    assert set(matrix.columns) - set(plain.columns) == set(SIDE_BET_COLUMNS)
    assert_same_rows(spark_rows(matrix.select(*plain.columns)), spark_rows(plain), plain.columns)
    for stage in ("games", "base_games", "team_features", "game_features"):
        assert not stages.read_stage(spark, stages.stage_path(root, stage, 2010, 2023)).isEmpty()
