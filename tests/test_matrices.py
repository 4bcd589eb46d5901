"""The three matrix configurations over the smallest feed sample."""

from pyspark.sql import functions as F

from matchup_features.plans import jobs


def test_matrix_configurations(spark, sf0001):
    base = jobs.base_games(spark, sf0001)
    games = base.count()
    default = jobs.default_feature_matrix(spark, sf0001)
    plays = jobs.feature_matrix(spark, sf0001)
    zscored = jobs.zscored_feature_matrix(spark, sf0001)
    for matrix in (default, plays, zscored):
        assert matrix.count() == games
        assert matrix.select("game_id").distinct().count() == games
    assert not any("epa" in c for c in default.columns)
    # Without plays each side carries a false coverage flag and no coverage summary.
    assert {"home_pbp_coverage_flag", "away_pbp_coverage_flag"} <= set(default.columns)
    assert "both_teams_have_pbp" not in default.columns
    assert "both_teams_have_pbp" in plays.columns
    assert "home_off_epa_per_play_rolling_mean_3" in plays.columns
    assert not any(c.endswith("_z") or "_z_rolling" in c for c in plays.columns)
    extra = set(zscored.columns) - set(plays.columns)
    for side in ("home", "away"):
        assert f"{side}_off_epa_per_play_z" in extra
        assert f"{side}_def_rush_epa_per_play_allowed_z_rolling_mean_8" in extra
    # Everything the plays matrix has is identical in the z-scored one.
    shared = [c for c in plays.columns]
    assert plays.select(*shared).exceptAll(zscored.select(*shared)).isEmpty()


def test_zscores_are_standardised_per_season(spark, sf0001):
    teams = jobs.season_zscore(spark, sf0001)
    # Game ids start with their season.
    means = teams.groupBy(F.substring("game_id", 1, 4)).agg(F.avg("off_epa_per_play_z").alias("m")).where("m is not null").collect()
    assert len(means) > 1 and all(abs(r["m"]) < 1e-6 for r in means)
