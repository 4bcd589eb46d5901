"""Play cleaning and per-game efficiency over a few made-up plays."""

import datetime as dt

import pytest

from matchup_features.config import FeatureConfig
from matchup_features.operators import plays as P
from matchup_features.plans import pipeline as PL
from tests.builders import base_games

PLAY_DDL = (
    "game_id STRING, play_id BIGINT, season INT, posteam STRING, defteam STRING, epa DOUBLE, "
    "yards_gained DOUBLE, play_type STRING, success DOUBLE, ingested_at TIMESTAMP"
)
T0 = dt.datetime(2020, 9, 13, 18, 0)


def plays(spark, rows):
    return spark.createDataFrame(
        [(g, i, 2020, o, d, e, y, t, s, T0 + dt.timedelta(minutes=i)) for i, (g, o, d, e, y, t, s) in enumerate(rows)],
        PLAY_DDL,
    )


# LYX passes twice, runs once and punts; all that MTH does is kick a field goal.
KICKS = [
    ("g1", "LYX", "MTH", 1.0, 22.0, "pass", 1.0),
    ("g1", "LYX", "MTH", -0.5, 0.0, "pass", 0.0),
    ("g1", "LYX", "MTH", 0.5, 11.0, "run", 1.0),
    ("g1", "LYX", "MTH", 0.0, None, "punt", None),
    ("g1", "MTH", "LYX", 2.0, None, "field_goal", 1.0),
]


def test_kicks_count_in_every_rate(spark):
    eff = {r["team"]: r for r in P.team_efficiency(plays(spark, KICKS)).collect()}
    lyx, mth = eff["LYX"], eff["MTH"]
    assert (lyx["plays_off"], lyx["off_epa_per_play"], lyx["off_pass_rate"], lyx["off_rush_rate"]) == (4, 0.25, 0.5, 0.25)
    # A play without a success flag counts for the other rates only.
    assert lyx["off_success_rate"] == pytest.approx(2 / 3) and lyx["off_explosive_play_rate"] == 0.5
    assert (lyx["off_pass_epa_per_play"], lyx["off_rush_epa_per_play"]) == (0.25, 0.5)
    # Plays, but none of the kind: 0 and not null.
    assert (mth["plays_off"], mth["off_pass_epa_per_play"], mth["off_rush_epa_per_play"]) == (1, 0.0, 0.0)
    assert (mth["plays_def"], mth["def_epa_per_play_allowed"], lyx["def_epa_per_play_allowed"]) == (4, 0.25, 2.0)


def test_offense_and_defense_tables_equal_the_joint_one(spark):
    df = plays(spark, KICKS)
    joint = {r["team"]: r for r in P.team_efficiency(df).collect()}
    for table in (P.offense_efficiency(P.clean_plays(df)), P.defense_efficiency(P.clean_plays(df))):
        rows = table.collect()
        assert len(rows) == 2 and all(r[c] == joint[r["team"]][c] for r in rows for c in table.columns)


def test_flags_thresholds_and_repeats(spark):
    rows = [
        ("g", "A", "B", 0.1, 14.0, "pass", None),
        ("g", "A", "B", 0.1, 15.0, "pass", None),
        ("g", "A", "B", 0.1, 9.0, "run", None),
        ("g", "A", "B", 0.1, 10.0, "run", None),
        ("g", "A", "B", float("nan"), 30.0, "pass", None),
        ("g", None, "B", 0.1, 30.0, "pass", None),
    ]
    df = plays(spark, rows)
    # The same play re-sent later, and an exact copy: each counts once.
    resent = df.where("play_id = 1").withColumn("ingested_at", df["ingested_at"] + dt.timedelta(hours=5))
    clean = P.clean_plays(df.unionByName(resent).unionByName(df.where("play_id = 0"))).orderBy("play_id").collect()
    assert [r["play_id"] for r in clean] == [0, 1, 2, 3]
    assert [r["is_explosive"] for r in clean] == [False, True, False, True]
    assert [r["success"] for r in clean] == [None] * 4


def test_numeric_flags_truncate(spark):
    rows = [("g", 1, 2020, "A", "B", 0.2, 5.0, None, 0.5, 1.0), ("g", 2, 2020, "A", "B", 0.2, 5.0, None, 1.0, 0.0),
            ("g", 3, 2020, "A", "B", 0.2, 5.0, "run", None, None)]
    df = spark.createDataFrame(rows, "game_id STRING, play_id BIGINT, season INT, posteam STRING, defteam STRING, "
                                     "epa DOUBLE, yards_gained DOUBLE, play_type STRING, pass DOUBLE, rush DOUBLE")
    clean = P.clean_plays(df).orderBy("play_id").collect()
    assert [(r["is_pass"], r["is_rush"]) for r in clean] == [(False, True), (True, False), (False, True)]
    # Without a success column, success is epa > 0.
    assert [r["success"] for r in clean] == [1.0, 1.0, 1.0]


def test_games_without_plays_and_the_epa_mask(spark):
    base = base_games(spark, [
        ("g1", 1, "2020-09-10", "A", "B", 21, 14, -3.0, 45.0, -150.0, 130.0),
        ("g2", 2, "2020-09-17", "A", "B", 24, 17, -6.5, 44.5, -180.0, 160.0),
        ("g3", 3, "2020-09-24", "A", "B", 24, 17, -6.5, 44.5, -180.0, 160.0),
        ("g4", 4, "2020-10-01", "A", "B", 24, 17, -6.5, 44.5, -180.0, 160.0),
    ], season=2020)
    df = plays(spark, [(g, "A", "B", 0.5, 3.0, "run", 1.0) for g in ("g1", "g3", "g4")])
    config = FeatureConfig(rolling_windows=(3,), diff_windows=(3,), pool_cols=(), use_pbp_features=True,
                           normalize_epa_by_season=True)
    teams = PL.team_features(base, config, df)
    a = {r["game_id"]: r for r in teams.where("team = 'A'").collect()}
    assert a["g2"]["plays_off"] is None and a["g2"]["pbp_coverage_flag"] is False
    # Rolling EPA waits for three earlier games; the success rate does not.
    assert a["g3"]["off_epa_per_play_rolling_mean_3"] is None
    assert a["g2"]["off_success_rate_rolling_mean_3"] == 1.0
    assert a["g4"]["off_epa_per_play_rolling_mean_3"] == 0.5
    # A constant season standardises to 0 without dividing by zero.
    assert a["g1"]["off_epa_per_play_z"] == 0.0
    matrix = {r["game_id"]: r for r in PL.game_features(teams, None, config).collect()}
    assert matrix["g2"]["both_teams_have_pbp"] is False and matrix["g2"]["home_pbp_coverage"] is False
    assert matrix["g1"]["both_teams_have_pbp"] is True


def test_partial_efficiency_table_skips_absent_measures(spark):
    # A made-up efficiency table with only some measures: no pass/rush splits and no coverage flag.
    base = base_games(spark, [
        ("g1", 1, "2020-09-10", "BUF", "NE", 21, 14, -3.0, 45.0, -150.0, 130.0),
        ("g2", 2, "2020-09-17", "BUF", "NE", 24, 17, -6.5, 44.5, -180.0, 160.0),
    ], season=2020)
    partial = spark.createDataFrame(
        [(2020, "g1", "BUF", 60, 0.2, 0.5, 0.12, 55, -0.1, 0.45, 0.08),
         (2020, "g1", "NE", 55, -0.1, 0.45, 0.08, 60, 0.2, 0.5, 0.12)],
        "season INT, game_id STRING, team STRING, plays_off BIGINT, off_epa_per_play DOUBLE, off_success_rate DOUBLE, "
        "off_explosive_play_rate DOUBLE, plays_def BIGINT, def_epa_per_play_allowed DOUBLE, "
        "def_success_rate_allowed DOUBLE, def_explosive_play_rate_allowed DOUBLE",
    )
    config = FeatureConfig(rolling_windows=(2,), diff_windows=(2,), pool_cols=(), use_pbp_features=True,
                           min_games_for_rolling_epa=1)
    teams = PL.team_features(base, config, efficiency=partial)
    assert not any("pass_epa" in c or "rush_epa" in c for c in teams.columns)
    buf = {r["game_id"]: r for r in teams.where("team = 'BUF'").collect()}
    assert buf["g1"]["pbp_coverage_flag"] is True and buf["g2"]["pbp_coverage_flag"] is False
    assert buf["g2"]["off_epa_per_play_rolling_mean_2"] == 0.2
    assert buf["g2"]["off_explosive_play_rate_rolling_mean_2"] == 0.12
    matrix = {r["game_id"]: r for r in PL.game_features(teams, None, config).collect()}
    assert matrix["g2"]["diff_off_epa_per_play_rolling_mean_2"] == 0.2 - (-0.1)
    assert matrix["g2"]["both_teams_have_pbp"] is False
