"""The skew-safe paths give the same answers as the simple ones, on the sample feeds."""

import io
import contextlib

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchup_features.config import FeatureConfig
from matchup_features.operators import profile as PR
from matchup_features.operators import teams as TM
from matchup_features.operators.ordering import sorted_positions
from matchup_features.operators.ratings import elo_ratings
from matchup_features.plans import jobs
from matchup_features.plans import pipeline as PL
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def base(spark, sf001):
    return jobs.base(spark, sf001)


def brute_force_elo(games, base_rating=1500.0, k=20.0, hfa=55.0):
    out = {}
    for season in sorted({g["season"] for g in games}):
        ratings = {}
        for g in sorted((g for g in games if g["season"] == season), key=lambda g: g["game_index"]):
            rh, ra = ratings.get(g["home_team"], base_rating), ratings.get(g["away_team"], base_rating)
            out[g["game_id"]] = (rh, ra)
            p = 1.0 / (1.0 + 10.0 ** (-((rh + hfa) - ra) / 400.0))
            d = k * (g["home_win"] - p)
            ratings[g["home_team"]], ratings[g["away_team"]] = rh + d, ra - d
    return out


def test_elo_matches_a_sequential_loop(base):
    expected = brute_force_elo(base.collect())
    for pools in ((), ("league",)):
        got = {r["game_id"]: (r["home_elo_pre"], r["away_elo_pre"]) for r in elo_ratings(base, pool_cols=pools).collect()}
        assert got.keys() == expected.keys()
        for gid, (h, a) in expected.items():
            assert got[gid][0] == pytest.approx(h, abs=1e-9) and got[gid][1] == pytest.approx(a, abs=1e-9)


def test_chunked_windows_equal_plain_windows(spark, base):
    rows = TM.team_games(base)
    specs = TM.form_specs(rows.columns, (3, 5, 8))
    plain = TM.team_history(rows, specs, with_schedule=True, hot_keys=[])
    # Every team-season above 3 rows is processed in chunks of 8 rows with carried context.
    chunked = TM.team_history(rows, specs, with_schedule=True, hot_group_rows=3)
    assert_same_rows(spark_rows(chunked), spark_rows(plain), chunked.columns)


def test_chunked_path_is_used_for_hot_groups(base):
    hot = TM.hot_team_seasons(base, 3)
    assert hot, "the sample has team-seasons with more than three games"
    profile = TM.team_season_profile(base, 3, ("league",))
    assert sorted(profile.hot_keys) == sorted(hot) and profile.pools_closed and profile.distinct_sides


def test_sorted_positions_match_row_number(spark, base):
    keyed = base.select("game_id", "season", "gameday", "game_index")
    got = sorted_positions(keyed, ["season"], ["gameday", "game_id"], "pos", num_partitions=5)
    w = Window.partitionBy("season").orderBy(F.col("gameday").asc_nulls_last(), "game_id")
    expected = keyed.withColumn("pos", (F.row_number().over(w) - 1).cast("long"))
    assert sorted(got.collect()) == sorted(expected.collect())
    index = sorted_positions(keyed.drop("game_index"), [], ["gameday", "season", "game_id"], "i", num_partitions=3)
    assert sorted(r["i"] for r in index.collect()) == list(range(keyed.count()))


def test_exact_quantiles_match_numpy(spark, sf001):
    eff = jobs.team_efficiency(spark, sf001)
    summary = {r["column"]: r for r in PR.feature_summary(eff, ["off_epa_per_play", "def_success_rate_allowed"]).collect()}
    pdf = eff.select("off_epa_per_play", "def_success_rate_allowed").toPandas()
    for col in summary:
        values = pdf[col].dropna().to_numpy()
        assert summary[col]["count"] == len(values)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert summary[col][name] == pytest.approx(np.quantile(values, q), abs=1e-12)
        assert summary[col]["std"] == pytest.approx(np.std(values, ddof=1))


def test_approximate_quartiles_stay_within_rank_error(spark, sf001):
    clean = jobs.clean_plays(spark, sf001)
    approx = {r["season"]: r for r in jobs.feature_summary_approx(spark, sf001).collect()}
    pdf = clean.select("season", "epa").toPandas()
    for season, group in pdf.groupby("season"):
        values = np.sort(group["epa"].to_numpy())
        n = len(values)
        assert approx[season]["count"] == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            lo = np.searchsorted(values, approx[season][name], "left")
            hi = np.searchsorted(values, approx[season][name], "right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_matrix_does_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = spark_rows(jobs.matchup_diffs(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = spark_rows(jobs.matchup_diffs(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(a, b)


def test_history_is_leak_free(spark, base):
    """Changing results from some game on never changes pre-game features of earlier games."""
    config = FeatureConfig(pool_cols=("league",))
    cut = base.agg(F.percentile_approx("game_index", 0.5)).first()[0]
    changed = base.withColumn("home_score", F.when(F.col("game_index") >= cut, F.col("home_score") + 30)
                              .otherwise(F.col("home_score")))
    changed = changed.withColumn("home_win", F.when(F.col("game_index") >= cut, F.lit(1)).otherwise(F.col("home_win")))
    pregame = [c for c in PL.team_features(base, config).columns if "_rolling_" in c] + [
        "elo", "season_win_pct_to_date", "days_since_last_game"]
    key = ["game_id", "team"]
    a = PL.team_features(base, config).where(F.col("game_index") <= cut).select(*key, *pregame)
    b = PL.team_features(changed, config).where(F.col("game_index") <= cut).select(*key, *pregame)
    assert_same_rows(spark_rows(a), spark_rows(b), a.columns)


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_team_windows_share_one_exchange_and_python_only_runs_elo(spark, sf001):
    plan = _plan(jobs.feature_matrix(spark, sf001)).split("\n\n\n")[0]
    assert plan.count("Window (") == 1 or plan.count("Window (") == 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("MapInArrow") == 1
    scan = _plan(jobs.team_efficiency(spark, sf001))
    assert "desc" not in scan.split("ReadSchema")[-1].split("\n")[0]
