"""Loading, base games, checks, splits and stages, on made-up deliveries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchup_features.config import FeatureConfig
from matchup_features.operators import games as G
from matchup_features.operators import quality as Q
from matchup_features.operators import splits as S
from matchup_features.operators.profile import chosen_columns
from matchup_features.plans import pipeline as PL
from matchup_features.session import fresh_folder
from matchup_features.sources import stages
from matchup_features.sources.feeds import SCHEDULE_FEED_SCHEMA
from tests.builders import base_games

T0 = dt.datetime(2023, 9, 1, 12, 0)


def feed(spark, rows):
    """Deliveries from dicts; absent fields are null."""
    names = SCHEDULE_FEED_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEDULE_FEED_SCHEMA)


def delivery(gid, season=2023, week=1, day="2023-10-05", home="H", away="A", hs=27.0, as_=10.0, at=0, **kw):
    row = dict(game_id=gid, season=season, week=week, gameday=day, home_team=home, away_team=away,
               home_score=hs, away_score=as_, updated_at=T0 + dt.timedelta(hours=at), game_type="REG",
               league="L", catalog_id=1, spread_line=-4.0, total_line=47.5, home_moneyline=-210.0,
               away_moneyline=175.0, result=None if hs is None or as_ is None else hs - as_)
    row.update(kw)
    return row


def test_draws_and_shutouts_have_outcomes(spark):
    df = feed(spark, [delivery("shutout", day="2023-11-23", hs=0.0, as_=9.0), delivery("draw", hs=13.0, as_=13.0),
                      delivery("nothing", hs=0.0, as_=0.0, home_moneyline=float("nan"))])
    games = {r["game_id"]: r for r in G.load_games(G.latest_deliveries(df), [2023]).collect()}
    assert {g: (r["home_win"], r["total_points"]) for g, r in games.items()} == {"shutout": (0, 9), "draw": (0, 26), "nothing": (0, 0)}
    assert games["shutout"]["gameday"] == dt.datetime(2023, 11, 23)
    assert games["draw"]["home_moneyline"] == -210.0 and games["nothing"]["home_moneyline"] is None


def test_chronology_check_finds_gaps_and_disorder(spark):
    rows = [(f"g{i}", i, f"2021-09-{i + 1:02d}", "FIR", "ELM", 7, 3, None, None, None, None) for i in range(3)]
    base = base_games(spark, rows)

    def violations(index):
        return {r["check"]: r["violations"] for r in Q.check_chronology(base.withColumn("game_index", index)).collect()}

    assert violations(2 - F.col("game_index")) == {"gap_free": 0, "sorted": 2}
    assert violations(F.least(F.col("game_index"), F.lit(1)))["gap_free"] == 1


def test_matrix_check_finds_lost_rows_and_families(spark):
    base = spark.createDataFrame([("g1",), ("g2",)], "game_id STRING")
    teams = spark.createDataFrame([("g1",), ("g1",), ("g2",)], "game_id STRING")
    matrix = spark.createDataFrame([("g1", 1, 2)], "game_id STRING, home_x INT, away_x INT")
    failed = {(r["check"], r["column"]): r["violations"] for r in Q.check_feature_matrix(base, teams, matrix).collect() if not r["passed"]}
    assert failed == {("team_rows", "game_id"): 1, ("matrix_rows", "game_id"): 1, ("family", "diff_"): 1, ("family", "target_"): 1}


def test_latest_delivery_wins_whatever_the_order(spark):
    rows = [delivery("g1", hs=None, as_=None, at=0), delivery("g1", hs=30.0, as_=3.0, at=5),
            delivery("g1", hs=30.0, as_=3.0, at=5), delivery("g1", hs=1.0, as_=2.0, at=2),
            delivery(None, at=9)]
    latest = G.latest_deliveries(feed(spark, rows)).collect()
    assert len(latest) == 1 and (latest[0]["home_score"], latest[0]["away_score"]) == (30.0, 3.0)
    assert G.null_id_deliveries(feed(spark, rows)).count() == 1


def test_unplayed_and_nan_scores_have_no_outcome(spark):
    df = feed(spark, [delivery("g1", hs=None, as_=None), delivery("g2", hs=float("nan"), as_=3.0)])
    games = G.load_games(G.latest_deliveries(df), [2023]).collect()
    assert all(r["home_win"] is None and r["total_points"] is None for r in games)
    with pytest.raises(ValueError):
        G.load_games(G.latest_deliveries(df), [])


def test_week_rule_flags(spark):
    rows = [delivery("a", season=2020, week=18), delivery("b", season=2021, week=18),
            delivery("c", season=2021, week=19), delivery("d", week=0), delivery("e", week=None)]
    flags = {r["game_id"]: (r["is_regular_season"], r["is_postseason"])
             for r in G.season_flags(G.load_games(G.latest_deliveries(feed(spark, rows)))).collect()}
    assert flags == {"a": (False, True), "b": (True, False), "c": (False, True), "d": (False, False),
                     "e": (False, False)}


def test_game_type_flags(spark):
    rows = [delivery("a", game_type="reg"), delivery("b", game_type="WC"), delivery("c", game_type=" REG"),
            delivery("d", game_type="PRE")]
    games = G.load_games(G.latest_deliveries(feed(spark, rows)), keep_game_type=True)
    flags = {r["game_id"]: (r["is_regular_season"], r["is_postseason"])
             for r in G.season_flags(games, use_game_type=True).collect()}
    assert flags == {"a": (True, False), "b": (False, True), "c": (False, False), "d": (False, False)}


def test_base_games_index_and_errors(spark):
    rows = [delivery(f"g{i}", day=f"2023-09-{10 - i % 3:02d}", week=1 + i % 3, home=f"H{i}") for i in range(9)]
    rows.append(delivery("late", hs=None, as_=None))
    base = PL.base_games(G.load_games(G.latest_deliveries(feed(spark, rows))), FeatureConfig())
    got = sorted((r["game_index"], r["gameday"], r["game_id"]) for r in base.collect())
    assert [g[0] for g in got] == list(range(9))
    assert [g[1:] for g in got] == sorted(g[1:] for g in got)
    report = {r["check"]: r["violations"] for r in Q.check_chronology(base).collect()}
    assert report == {"gap_free": 0, "sorted": 0}
    twice = G.load_games(G.latest_deliveries(feed(spark, rows))).unionByName(
        G.load_games(G.latest_deliveries(feed(spark, rows[:1]))))
    with pytest.raises(Q.DataQualityError, match="2 rows"):
        PL.base_games(twice, FeatureConfig())
    preseason = feed(spark, [delivery("p", week=0)])
    with pytest.raises(ValueError):
        PL.base_games(G.load_games(G.latest_deliveries(preseason)), FeatureConfig())


def test_row_checks_fire_on_planted_errors(spark):
    rows = [
        delivery("ok"),
        delivery("bad_week", week=25),
        delivery("negative", hs=-3.0),
        delivery("fraction", hs=20.5),
        delivery("wrong_result", result=99.0),
        delivery("wide_spread", spread_line=65.0),
        delivery("high_total", total_line=95.0),
        delivery("moneyline", home_moneyline=5000.0, away_moneyline=None),
        delivery("future", day="2024-02-01"),
    ]
    games = G.load_games(G.latest_deliveries(feed(spark, rows)))
    report = {(r["check"], r["column"]): r["violations"] for r in Q.data_quality_report(games).collect()}
    assert report[("week_range", "week")] == 1
    assert report[("non_negative", "home_score")] == 1
    assert report[("integer", "home_score")] == 1
    assert report[("consistent", "result")] == 1
    assert report[("range", "spread_line")] == 1
    assert report[("range", "total_line")] == 1
    assert report[("range", "home_moneyline")] == 1 and report[("range", "away_moneyline")] == 1
    assert report[("future_result", "gameday")] == 1
    assert report[("not_null", "game_id")] == 0
    with pytest.raises(Q.DataQualityError):
        Q.data_quality_report(games, raise_error=True)
    dupes = Q.check_duplicates(feed(spark, rows + [delivery("ok", at=3)])).first()
    assert dupes["violations"] == 2 and dupes["passed"] is False


def test_games_per_week(spark):
    rows = [delivery(f"g{i}", home=f"H{i}") for i in range(21)] + [delivery("x", week=None)]
    games = G.load_games(G.latest_deliveries(feed(spark, rows)))
    assert [(r["week"], r["games"]) for r in Q.check_games_per_week(games).collect()] == [(1, 21)]


def test_splits(spark):
    rows = [delivery(f"g{s}", season=s, day=f"{s}-10-01") for s in range(2018, 2024)]
    base = PL.base_games(G.load_games(G.latest_deliveries(feed(spark, rows))), FeatureConfig())
    parts = S.split_by_season(base, [2018, 2019], [2020, 2021], [2022, 2023])
    assert [parts[k].count() for k in ("train", "validation", "test")] == [2, 2, 2]
    report = Q.check_split_leakage(parts, {"train": [2018, 2019], "validation": [2020, 2021],
                                           "test": [2022, 2023]}).collect()
    assert all(r["passed"] for r in report)
    assert S.split_by_season(base, [2018], None, [2023])["validation"] is None
    with pytest.raises(ValueError):
        S.split_by_season(base, [2018, 2019], [2019])
    with pytest.raises(ValueError):
        S.split_by_season(base.drop("season"), [2018])
    late = S.split_by_season(base, [2018, 2023], [2020], None)
    leak = {r["check"]: r["violations"] for r in
            Q.check_split_leakage(late, {"train": [2018, 2023], "validation": [2020]}).collect()}
    assert leak["time_order"] == 1


def test_stage_round_trip(spark):
    rows = [delivery(f"g{s}", season=s, day=f"{s}-10-01") for s in range(2018, 2021)]
    base = PL.base_games(G.load_games(G.latest_deliveries(feed(spark, rows))), FeatureConfig())
    root = fresh_folder(spark, "stage-test")
    path = stages.write_stage(base, root, "base_games", [2018, 2019, 2020])
    stages.write_stage(base, root, "base_games", [2018, 2019, 2020])
    back = stages.load_base_games(spark, root, 2018, 2020, base.columns)
    assert back.columns == base.columns
    assert sorted(back.collect()) == sorted(base.collect())
    assert path.endswith("base_games_2018_2020")
    with pytest.raises(FileNotFoundError):
        stages.load_base_games(spark, root, 1990, 1991)
    with pytest.raises(ValueError):
        stages.read_stage(spark, path, required=["no_such_column"])


def test_columns_are_chosen_by_name_prefix_or_word():
    present = ["game_id", "diff_elo", "diff_off_epa", "def_epa", "week"]
    assert chosen_columns(present, ["week", "diff_*", "*epa*", "week", "none*"]) == ["week", "diff_elo", "diff_off_epa", "def_epa"]
    with pytest.raises(ValueError):
        chosen_columns(present, ["epa"])
