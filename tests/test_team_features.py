"""Hand-computed team and matrix features over tiny made-up seasons."""

import math

import pytest
from pyspark.sql import functions as F

from matchup_features.config import FeatureConfig
from matchup_features.operators import teams as TM
from matchup_features.operators.ratings import elo_ratings
from matchup_features.operators.windows import RollingSpec, rolling_features
from matchup_features.plans import pipeline as PL
from tests.builders import base_games

SMALL = FeatureConfig(rolling_windows=(2,), diff_windows=(2,), pool_cols=())


def by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def series(spark, values, team="A"):
    rows = [(team, 2021, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "team STRING, season INT, game_index BIGINT, x DOUBLE")


@pytest.mark.parametrize("hot", [None, 3])
def test_windows_longer_than_the_history_use_what_there_is(spark, hot):
    df = series(spark, [4.0, -2.0, 1.0, 7.0, 0.0])
    out = rolling_features(df, ["team", "season"], "game_index", [RollingSpec("x", (3,))], hot_group_rows=hot)
    assert [r["x_rolling_mean_3"] for r in out.orderBy("game_index").collect()] == [None, 4.0, 1.0, 1.0, 2.0]


@pytest.mark.parametrize("missing", [None, float("nan")])
@pytest.mark.parametrize("hot", [None, 2])
def test_missing_values_take_a_slot_without_counting(spark, missing, hot):
    df = series(spark, [10.0, missing, 30.0, 40.0, 50.0])
    out = rolling_features(df, ["team", "season"], "game_index", [RollingSpec("x", (2,))], hot_group_rows=hot)
    got = [r["x_rolling_mean_2"] for r in out.orderBy("game_index").collect()]
    assert got == [None, 10.0, 10.0, 30.0, 35.0]
    # The input column is returned as delivered.
    raw = [r["x"] for r in out.orderBy("game_index").collect()]
    assert raw[0] == 10.0 and (raw[1] is None or math.isnan(raw[1]))


def test_all_statistics_and_min_periods(spark):
    df = series(spark, [1.0, 2.0, 4.0, 8.0])
    spec = RollingSpec("x", (3,), ("mean", "sum", "std", "min", "max"), min_periods=2)
    rows = rolling_features(df, ["team", "season"], ["game_index"], [spec]).orderBy("game_index").collect()
    assert [r["x_rolling_sum_3"] for r in rows] == [None, None, 3.0, 7.0]
    assert rows[3]["x_rolling_std_3"] == pytest.approx(math.sqrt(7 / 3))
    assert [r["x_rolling_min_3"] for r in rows] == [None, None, 1.0, 1.0]
    assert [r["x_rolling_max_3"] for r in rows] == [None, None, 2.0, 4.0]


def test_rolling_spec_errors(spark):
    df = series(spark, [1.0])
    with pytest.raises(ValueError):
        rolling_features(df, ["team", "season"], "game_index", [])
    with pytest.raises(ValueError):
        rolling_features(df, ["team", "season"], "game_index", [RollingSpec("nope", (2,))])
    with pytest.raises(ValueError):
        rolling_features(df, ["team", "season"], "game_index", [RollingSpec("x", (2,), ("median",))])
    with pytest.raises(ValueError):
        rolling_features(df, ["team", "season"], "game_index", [RollingSpec("x", (2,), min_periods=3)])


def test_a_new_season_starts_without_history(spark):
    rows = [("FIR", 2020, 5, 3.0), ("FIR", 2021, 6, 8.0), ("FIR", 2020, 7, 5.0), ("ELM", 2021, 8, 1.0), ("FIR", 2021, 9, 2.0)]
    df = spark.createDataFrame(rows, "team STRING, season INT, game_index BIGINT, x DOUBLE")
    out = rolling_features(df, ["team", "season"], "game_index", [RollingSpec("x", (2,))])
    assert {r["game_index"]: r["x_rolling_mean_2"] for r in out.collect()} == {5: None, 6: None, 7: 3.0, 8: None, 9: 8.0}


def test_null_group_keys_get_null_features(spark):
    rows = [("A", 2021, 0, 1.0), (None, 2021, 1, 2.0), (None, 2021, 2, 3.0)]
    df = spark.createDataFrame(rows, "team STRING, season INT, game_index BIGINT, x DOUBLE")
    out = rolling_features(df, ["team", "season"], "game_index", [RollingSpec("x", (2,))])
    assert all(r["x_rolling_mean_2"] is None for r in out.collect())


# A season of three teams; one game has no betting lines.
THREE_TEAMS = [
    ("g1", 1, "2021-09-05", "FIR", "ELM", 31, 28, -2.5, 51.5, -140.0, 120.0),
    ("g2", 1, "2021-09-09", "ASH", "FIR", 6, 9, 1.0, 38.0, 105.0, -125.0),
    ("g3", 2, "2021-09-20", "ELM", "ASH", 17, 3, None, None, None, None),
    ("g4", 3, "2021-10-03", "FIR", "ELM", 13, 20, -4.5, 44.0, -190.0, 165.0),
]


def test_a_season_by_hand(spark):
    teams = PL.team_features(base_games(spark, THREE_TEAMS), SMALL)
    matrix = by(PL.game_features(teams, None, SMALL).collect(), "game_id")
    assert teams.count() == 8 and len(matrix) == 4
    g4 = matrix[("g4",)]
    # Each side's last two games, whether at home or away.
    assert (g4["home_points_for_rolling_mean_2"], g4["away_points_for_rolling_mean_2"]) == (20.0, 22.5)
    assert g4["diff_points_for_rolling_mean_2"] == -2.5 and g4["diff_point_diff_rolling_mean_2"] == -2.5
    assert (g4["home_days_since_last_game"], g4["away_days_since_last_game"]) == (24, 13)
    assert (g4["home_season_win_pct_to_date"], g4["away_season_win_pct_to_date"]) == (1.0, 0.5)
    # A game without a line counts as not covered.
    assert g4["diff_covered_spread_rate_rolling_mean_2"] == 1.0
    assert g4["diff_implied_prob_ml"] == pytest.approx(190 / 290 - 100 / 265)
    # A side's first game has no form, so there is no difference either.
    assert matrix[("g2",)]["away_points_for_rolling_mean_2"] == 31.0 and matrix[("g2",)]["diff_points_for_rolling_mean_2"] is None
    assert matrix[("g3",)]["home_implied_prob_ml"] is None and matrix[("g3",)]["target_total_over"] == 0


def test_elo_only_moves_points_between_teams(spark):
    rounds = [("A", "B"), ("C", "D"), ("A", "C"), ("B", "D"), ("A", "D"), ("B", "C")]
    rows = [(f"g{i}", 1 + i // 2, f"2021-09-{i + 1:02d}", h, a, 20 + i, 21, None, None, None, None) for i, (h, a) in enumerate(rounds)]
    last = [r for r in elo_ratings(base_games(spark, rows)).collect() if r["game_index"] >= 4]
    ratings = [r[c] for r in last for c in ("home_elo_pre", "away_elo_pre")]
    assert sum(ratings) == pytest.approx(6000.0) and all(abs(r - 1500.0) > 0.1 for r in ratings)


def test_elo_first_update(spark):
    base = base_games(spark, [
        ("g1", 1, "2021-09-10", "A", "B", 21, 14, -3.0, 45.0, -150.0, 130.0),
        ("g2", 2, "2021-09-17", "A", "B", 24, 17, -6.5, 44.5, -180.0, 160.0),
    ])
    rated = {r["game_id"]: r for r in elo_ratings(base).collect()}
    assert rated["g1"]["home_elo_pre"] == 1500.0 and rated["g1"]["away_elo_pre"] == 1500.0
    assert rated["g2"]["home_elo_pre"] == pytest.approx(1508.430065, abs=1e-6)
    assert rated["g2"]["away_elo_pre"] == pytest.approx(1491.569935, abs=1e-6)


def test_tie_is_an_away_win(spark):
    base = base_games(spark, [
        ("g1", 1, "2021-09-10", "A", "B", 17, 17, None, None, None, None),
        ("g2", 2, "2021-09-17", "A", "B", 20, 10, 0.0, 30.0, 100.0, 0.0),
    ])
    teams = by(PL.team_features(base, SMALL).collect(), "game_id", "team")
    assert teams[("g1", "A")]["team_win"] == 0 and teams[("g1", "B")]["team_win"] == 1
    assert teams[("g2", "A")]["elo"] < 1500.0 < teams[("g2", "B")]["elo"]
    # A push and a missing line are both "not covered"; moneylines 100 and 0 give 0.5 and 1.0.
    assert teams[("g1", "A")]["covered_spread"] == 0.0
    assert teams[("g2", "A")]["implied_prob_ml"] == 0.5 and teams[("g2", "B")]["implied_prob_ml"] == 1.0
    matrix = by(PL.game_features(PL.team_features(base, SMALL), None, SMALL).collect(), "game_id")
    assert matrix[("g1",)]["target_total_over"] == 0


def test_rest_flags_and_partial_days(spark):
    gaps = [4, 5, 9, 10, 12, 13]
    rows, when = [], 0
    for i, gap in enumerate([0] + gaps):
        when += gap
        rows.append((f"g{i}", i + 1, f"2021-09-{1 + when:02d}" if when < 30 else f"2021-10-{when - 29:02d}",
                     "A", f"X{i}", 10, 3, -1.0, 40.0, -110.0, 100.0))
    base = base_games(spark, rows)
    a = PL.team_features(base, SMALL).where("team = 'A'").orderBy("game_index").collect()
    assert [r["days_since_last_game"] for r in a] == [None] + gaps
    assert [r["is_short_week"] for r in a] == [0.0, 1.0, 0, 0, 0, 0, 0]
    assert [r["is_long_rest"] for r in a] == [0.0, 0, 0, 0, 1.0, 1.0, 1.0]
    assert [r["coming_off_bye"] for r in a] == [0.0, 0, 0, 0, 0, 0, 1.0]
    timed = spark.createDataFrame(
        [("A", 2021, 0, "2021-09-01 00:00:00"), ("A", 2021, 1, "2021-09-05 17:00:00")],
        "team STRING, season INT, game_index BIGINT, t STRING",
    ).select("team", "season", "game_index", F.col("t").cast("timestamp_ntz").alias("gameday"),
             F.lit(1).alias("team_win"))
    out = TM.team_history(timed, [], with_schedule=True).orderBy("game_index").collect()
    assert out[1]["days_since_last_game"] == 4


def test_seasons_reset(spark):
    rows = [("g1", 1, "2020-09-10", "A", "B", 30, 10, -3.0, 45.0, -150.0, 130.0)]
    base = base_games(spark, rows, season=2020).unionByName(
        base_games(spark, [("g2", 1, "2021-09-10", "A", "B", 30, 10, -3.0, 45.0, -150.0, 130.0)], season=2021)
        .withColumn("game_index", F.lit(1).cast("long")))
    a = by(PL.team_features(base, SMALL).collect(), "game_id", "team")[("g2", "A")]
    assert a["elo"] == 1500.0
    assert a["days_since_last_game"] is None
    assert a["points_for_rolling_mean_2"] is None
    assert a["season_win_pct_to_date"] is None


def test_regular_season_only_keeps_postseason_rows_featureless(spark):
    base = base_games(spark, [
        ("g1", 1, "2021-09-10", "A", "B", 21, 14, -3.0, 45.0, -150.0, 130.0),
        ("g2", 19, "2022-01-20", "A", "B", 24, 17, -6.5, 44.5, -180.0, 160.0),
        ("g3", 2, "2021-09-17", "A", "B", 24, 17, -6.5, 44.5, -180.0, 160.0),
    ]).withColumn("is_postseason", F.col("week") >= 19).withColumn("is_regular_season", F.col("week") < 19)
    config = SMALL.with_(include_postseason=False)
    matrix = by(PL.game_features(PL.team_features(base, config), base, config).collect(), "game_id")
    assert len(matrix) == 3
    assert matrix[("g2",)]["home_elo"] is None
    assert matrix[("g3",)]["home_elo"] == pytest.approx(1508.430065, abs=1e-6)


def test_implied_probability_edges(spark):
    from matchup_features.functions.columns import implied_probability

    odds = [(-100.0,), (100.0,), (0.0,), (None,), (-200.0,), (170.0,)]
    df = spark.createDataFrame(odds, "o DOUBLE").select("o", implied_probability("o").alias("p"))
    got = {r["o"]: r["p"] for r in df.collect()}
    assert got[-100.0] == 0.5 and got[100.0] == 0.5 and got[0.0] == 1.0 and got[None] is None
    assert got[-200.0] == pytest.approx(200 / 300) and got[170.0] == pytest.approx(100 / 270)
