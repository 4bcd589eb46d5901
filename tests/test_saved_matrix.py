"""A refreshed matrix equals a full rebuild, and the leakage check finds the known leaks and no others."""

from pyspark.sql import functions as F

from matchup_features.config import FeatureConfig
from matchup_features.plans import jobs
from matchup_features.plans import pipeline as PL
from matchup_features.plans.saved_matrix import load_matrix, refresh_matrix, save_matrix
from matchup_features.session import fresh_folder
from tests.compare import assert_same_rows, spark_rows

CUT_OFF = "timestamp'2019-12-15T00:00:00Z'"


def corrections(feed):
    """Made-up deliveries: an old result turned round, another withdrawn, and a game moved to the next season."""
    played = feed.where("home_score is not null and week between 2 and 10 and game_id is not null")
    first = {s: played.where(F.col("season") == s).agg(F.min("game_id")).first()[0] for s in (2012, 2015, 2017)}
    later = {"updated_at": F.lit("2030-01-01T00:00:00Z").cast("timestamp")}
    one = {s: feed.where(F.col("game_id") == g).limit(1) for s, g in first.items()}
    return first, one[2012].withColumns(later | {"home_score": F.lit(3.0), "away_score": F.lit(77.0)}) \
        .unionByName(one[2015].withColumns(later | {"home_score": F.lit(None).cast("double")})) \
        .unionByName(one[2017].withColumns(later | {"season": F.lit(2018)}))


def test_a_refreshed_matrix_equals_a_rebuilt_one(spark, sf001):
    feed, config, folder = jobs.schedule_feed(spark, sf001), FeatureConfig(), fresh_folder(spark, "test")
    ids, wrong = corrections(feed)
    every = feed.unionByName(wrong)
    save_matrix(feed.where(f"updated_at <= {CUT_OFF}"), f"{folder}/0", config)
    later = every.where(f"updated_at > {CUT_OFF}")
    current, changes = refresh_matrix(later.unionByName(later).orderBy(F.rand(1)), f"{folder}/0", f"{folder}/1", config)
    rebuilt = PL.feature_matrix(every, config)
    assert current == f"{folder}/1"
    assert_same_rows(spark_rows(load_matrix(spark, current).select(*rebuilt.columns)), spark_rows(rebuilt), rebuilt.columns)

    found = {r["game_id"]: r for r in changes.collect()}
    old, new = ({r[0] for r in t.select("game_id").collect()} for t in (load_matrix(spark, f"{folder}/0"), rebuilt))
    assert found[ids[2012]]["change"] == "changed" and found[ids[2015]]["change"] == "removed" and found[ids[2017]]["season"] == 2018
    assert {g for g, r in found.items() if r["change"] == "added"} == new - old and {g for g, r in found.items() if r["change"] == "removed"} == old - new
    assert any(r["change"] == "changed" and g not in ids.values() for g, r in found.items())

    again, none = refresh_matrix(later, current, f"{folder}/2", config)
    assert again == current and none.count() == 0


def test_leakage_check_finds_the_known_leaks(spark, sf001):
    found = {r["column"]: r["violations"] for r in jobs.check_feature_leakage(spark, sf001).collect()}
    assert {c: found[c] for c in ("home_team_win", "away_team_win", "home_win", "target_home_win")} == dict.fromkeys(
        ("home_team_win", "away_team_win", "home_win", "target_home_win"), 1)
    for column, violations in found.items():
        if "_z" not in column and ("rolling" in column or "elo" in column or column in ("spread_line", "total_line")
                                   or column.endswith(("moneyline", "to_date", "last_game", "week", "rest"))):
            assert violations == 0, column
    assert any(n for c, n in found.items() if c.endswith("_z")) and "game_id" not in found
