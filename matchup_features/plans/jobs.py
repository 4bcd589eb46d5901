"""Runnable jobs: each takes a session and the folder holding the raw feeds.

The folder holds ``schedule_feed.parquet``, ``play_feed.parquet`` and
``team_week_stats.parquet``. Every job reads whole feeds (or what Spark derives
from them) and returns a DataFrame; nothing is collected except small
validation summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchup_features.config import FeatureConfig
from matchup_features.functions.columns import (
    game_type_flags, implied_probability, literal_rows, nan_to_null, week_rule_flags,
)
from matchup_features.operators import games as G
from matchup_features.operators import matchups as M
from matchup_features.operators import plays as P
from matchup_features.operators import profile as PR
from matchup_features.operators import quality as Q
from matchup_features.operators import splits as S
from matchup_features.operators import teams as TM
from matchup_features.operators.comparison import column_differences
from matchup_features.operators.opponents import opponent_adjusted
from matchup_features.operators.ratings import elo_ratings
from matchup_features.operators.windows import Position, RollingSpec, history_features, rolling_features, specs_to_features
from matchup_features.plans import pipeline as PL
from matchup_features.plans import saved_matrix
from matchup_features.session import freeze, fresh_folder
from matchup_features.sources import feeds, stages

LATEST_DELIVERY_COLUMNS = G.DELIVERY_COLUMNS

TEAM_KEY = ("game_id", "team", "is_home")

TRAIN_SEASONS = tuple(range(2010, 2020))
VALIDATION_SEASONS = (2020, 2021)
TEST_SEASONS = (2022, 2023)


def schedule_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_schedule_feed(spark, f"{data_dir}/schedule_feed.parquet")


def play_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_play_feed(spark, f"{data_dir}/play_feed.parquet")


def team_week_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_team_week_stats(spark, f"{data_dir}/team_week_stats.parquet")


# ---------------------------------------------------------------- games


def latest_game_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivery of each game. :func:`unidentified_deliveries` holds those without a game id."""
    return G.latest_deliveries(schedule_feed(spark, data_dir), LATEST_DELIVERY_COLUMNS)


def unidentified_deliveries(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Deliveries without a game id, each once, written to a quarantine table.

    ``named_game_ids`` counts the ids that other deliveries give the same catalogue
    entry; 0 means that every game job misses the game.
    """
    feed = schedule_feed(spark, data_dir)
    shown = ("season", "week", "gameday", "home_team", "away_team", "home_score", "away_score")
    lost = G.null_id_deliveries(feed).groupBy("catalog_id", "updated_at") \
        .agg(F.count(F.lit(1)).alias("copies"), F.first(F.struct(*shown)).alias("game"))
    named = feed.join(lost.select("catalog_id").distinct(), "catalog_id", "left_semi") \
        .groupBy("catalog_id").agg(F.countDistinct("game_id").alias("named_game_ids"))
    path = quarantine or fresh_folder(spark, "unidentified_deliveries")
    lost.join(named, "catalog_id").select("catalog_id", "updated_at", "copies", "named_game_ids", "game.*") \
        .write.mode("overwrite" if quarantine else "error").parquet(path)
    return spark.read.parquet(path)


def team_week_stats_quality(spark: SparkSession, data_dir: str, fail: bool = False) -> DataFrame:
    """Repeats, negative counts and impossible completions among the deliveries of weekly box scores."""
    feed = spark.read.parquet(f"{data_dir}/team_week_feed.parquet")
    counts = ("completions", "attempts", "passing_tds", "interceptions", "sacks", "carries", "rushing_tds", "fumbles_lost",
              "penalties", "penalty_yards")
    repeats = feed.groupBy("box_id").count().agg(F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).alias("n"))
    rules = {("non_negative", c): F.col(c) < 0 for c in counts} | {("at_most_attempts", "completions"): F.col("completions") > F.col("attempts")}
    found = feed.agg(*(F.count_if(rule).alias(f"r{i}") for i, rule in enumerate(rules.values())))
    rows = [F.struct(F.lit(check).alias("check"), F.lit(column).alias("column"), F.col(f"r{i}").alias("violations"))
            for i, (check, column) in enumerate(rules)]
    report = found.select(F.inline(F.array(*rows))).unionAll(repeats.select(F.lit("duplicate_key"), F.lit("box_id"), "n")) \
        .withColumn("passed", F.col("violations") == 0)
    if fail and (broken := report.where("not passed").collect()):
        raise ValueError(f"box scores break {len(broken)} rules: " + ", ".join(f"{r['check']} {r['column']}" for r in broken))
    return report


def play_feed_quality(spark: SparkSession, data_dir: str, fail: bool = False) -> DataFrame:
    """Plays, repeats included, and games that would silently drop out between the play feed and the game matrix.

    The plays are first counted per game, season and pair of teams, so that only those counts meet the games.
    """
    plays = play_feed(spark, data_dir)
    counts = freeze(plays.groupBy("game_id", "season", "posteam", "defteam").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(nan_to_null("epa").isNull()).alias("no_epa")))
    known = latest_game_deliveries(spark, data_dir).select(
        "game_id", F.col("season").alias("game_season"), "home_team", "away_team", F.lit(True).alias("known"))

    def stranger(side: str):
        team = F.col(side)
        return F.col("known") & team.isNotNull() & ~team.eqNullSafe(F.col("home_team")) & ~team.eqNullSafe(F.col("away_team"))

    rules = {("not_null", "posteam"): F.col("posteam").isNull(), ("not_null", "defteam"): F.col("defteam").isNull(),
             ("known_game", "game_id"): F.col("known").isNull(), ("same_season", "season"): F.col("season") != F.col("game_season"),
             ("team_in_game", "posteam"): stranger("posteam"), ("team_in_game", "defteam"): stranger("defteam")}
    sums = {("not_null", "epa"): F.sum("no_epa")} | {k: F.sum(F.when(rule, F.col("n"))) for k, rule in rules.items()}
    found = counts.join(known, "game_id", "left").agg(*(F.coalesce(v, F.lit(0)).alias(f"r{i}") for i, v in enumerate(sums.values())))
    rows = [F.struct(F.lit(check).alias("check"), F.lit(column).alias("column"), F.col(f"r{i}").alias("violations"))
            for i, (check, column) in enumerate(sums)]
    repeats = plays.groupBy("game_id", "play_id").count().agg(F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).alias("n"))
    usable = counts.where("n > no_epa and posteam is not null and defteam is not null").select("game_id", "season")
    silent = base(spark, data_dir).join(usable, ["game_id", "season"], "left_anti").agg(F.count(F.lit(1)).alias("n"))
    report = found.select(F.inline(F.array(*rows))).unionAll(repeats.select(F.lit("duplicate_key"), F.lit("play_id"), "n")) \
        .unionAll(silent.select(F.lit("has_plays"), F.lit("game_id"), "n")).withColumn("passed", F.col("violations") == 0)
    return Q.raise_on_failure(report, "play feed") if fail else report


def game_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home win and total points of every delivered game, null when unplayed."""
    home_win, total_points = G.game_outcomes()
    return latest_game_deliveries(spark, data_dir).select("game_id", home_win.alias("home_win"),
                                                          total_points.alias("total_points"))


def implied_probability_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implied win probability of each side from its American moneyline, margin included."""
    latest = latest_game_deliveries(spark, data_dir)
    sides = latest.select("game_id", F.inline(F.array(
        F.struct(F.lit("home").alias("side"), nan_to_null("home_moneyline").alias("odds")),
        F.struct(F.lit("away").alias("side"), nan_to_null("away_moneyline").alias("odds")),
    )))
    return sides.select("game_id", "side", "odds", implied_probability("odds").alias("implied_prob"))


def games(spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """The games table: latest deliveries of seasons 2010-2023, parsed, with outcomes."""
    return PL.games_table(schedule_feed(spark, data_dir), config)


def load_games(spark: SparkSession, data_dir: str, stage_root: str | None = None) -> DataFrame:
    """The normalised games table with markets and outcome columns, saved as a stage below ``stage_root`` if given."""
    return stages.saved(games(spark, data_dir), stage_root, "games", FeatureConfig().seasons)


BASE_COLUMNS = (
    "game_id", "season", "week", "gameday", "game_index", "home_team", "away_team", "home_score", "away_score",
    "home_win", "total_points", "spread_line", "total_line", "home_moneyline", "away_moneyline", "league",
    "is_regular_season", "is_postseason",
)


def base(spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()) -> DataFrame:
    return PL.base_games(games(spark, data_dir, config), config)


def prepared(spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()) -> PL.PreparedBase:
    """Base games with their team-season profile, validated and profiled in one job."""
    return PL.prepare_base_games(games(spark, data_dir, config), config)


def _pools_closed(prep: PL.PreparedBase) -> bool | None:
    """Whether no team plays in two pools in a season, when the profile knows (else Elo checks)."""
    return prep.profile.pools_closed if prep.profile is not None else None


def _hot_keys(prep: PL.PreparedBase, config: FeatureConfig = FeatureConfig()) -> list[tuple]:
    if prep.profile is not None:
        return prep.profile.hot_keys
    return TM.hot_team_seasons(prep.table, config.hot_group_rows)


def base_seasons(spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """The seasons present in the base games, as a small static table (one row per season).

    Derived without sorting and indexing the games, so it can sit in a streaming plan too.
    """
    games_df = G.season_flags(G.completed_games(games(spark, data_dir, config)))
    if config.drop_preseason:
        games_df = G.drop_preseason(games_df)
    listed = sorted(r["season"] for r in games_df.select("season").distinct().collect() if r["season"] is not None)
    return literal_rows(spark, [(s,) for s in listed], T.StructType([T.StructField("season", T.IntegerType())]))


def base_games(spark: SparkSession, data_dir: str, stage_root: str | None = None) -> DataFrame:
    """Validated, chronologically indexed completed regular-season and postseason games.

    They are saved as a stage below ``stage_root`` if that is given.
    """
    return stages.saved(base(spark, data_dir).select(*BASE_COLUMNS), stage_root, "base_games", FeatureConfig().seasons)


def season_flags_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season-type flags from the delivered code beside those from the week rule."""
    latest = latest_game_deliveries(spark, data_dir)
    regular, post = game_type_flags("game_type")
    week_regular, week_post = week_rule_flags("week", "season")
    return latest.select("game_id", regular.alias("is_regular_season"), post.alias("is_postseason"),
                         week_regular.alias("week_regular"), week_post.alias("week_postseason"))


def season_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of each week-rule flag value over the games table."""
    flagged = G.season_flags(games(spark, data_dir))
    return PR.flag_value_counts(flagged, ["is_regular_season", "is_postseason"])


def first_games(spark: SparkSession, data_dir: str, n: int = 20,
                columns: Sequence[str] = ("game_index", "game_id", "home_team", "away_team", "home_win")) -> DataFrame:
    """The first ``n`` base games in chronological order; ``columns`` may hold patterns such as ``home_*``."""
    return PR.first_rows(base(spark, data_dir), n, "game_index", columns)


def season_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base games labelled train (2010-2019), validation (2020-2021) or test (2022-2023)."""
    labelled = S.labelled_splits(base(spark, data_dir), TRAIN_SEASONS, VALIDATION_SEASONS, TEST_SEASONS)
    return labelled.select("game_id", "season", "game_index", "split")


def write_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes base games 2010-2023 as a season-partitioned stage and returns it as read back."""
    config = FeatureConfig()
    root = fresh_folder(spark, "stages")
    table = base(spark, data_dir, config).select(*BASE_COLUMNS)
    path = stages.write_stage(table, root, "base_games", config.seasons)
    return stages.read_stage(spark, path, ["game_id", "season", "game_index"])


def load_saved_base_games(spark: SparkSession, stage_root: str, first_season: int = 2010,
                          last_season: int = 2023) -> DataFrame:
    """Loads a base-games stage written below ``stage_root`` back, in base-games column order.

    Fails if the stage folder for the season range is absent or lacks a required
    column; a season-partitioned folder returns ``season`` in its original place.
    """
    loaded = stages.load_base_games(spark, stage_root, first_season, last_season, BASE_COLUMNS)
    return loaded.select("game_id", "season", "week", "gameday", "game_index", "home_team", "away_team",
                         "home_win", "total_points", "is_regular_season", "is_postseason")


# ---------------------------------------------------------------- quality


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema checks of the games table, or of the feed itself where it lacks columns that the games need."""
    feed = schedule_feed(spark, data_dir)
    if not G.missing_columns(feed):
        return Q.check_schema(games(spark, data_dir))
    dated = {"gameday", "game_date"} & set(feed.columns)
    return Q.check_schema(feed.withColumn("gameday", G.gameday_column(feed)) if dated else feed)


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_duplicates(schedule_feed(spark, data_dir), ["game_id"])


def check_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_nulls(schedule_feed(spark, data_dir))


def check_week_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_week_range(games(spark, data_dir))


def check_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_scores(games(spark, data_dir))


def check_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_targets(games(spark, data_dir))


def check_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_markets(games(spark, data_dir))


def check_future_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_future_results(games(spark, data_dir))


def check_games_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_games_per_week(games(spark, data_dir), ["league"]).select("league", "season", "week", "games")


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.data_quality_report(games(spark, data_dir))


def check_chronology(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_chronology(base(spark, data_dir))


def check_split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = S.split_by_season(base(spark, data_dir), TRAIN_SEASONS, VALIDATION_SEASONS, TEST_SEASONS)
    seasons = {"train": TRAIN_SEASONS, "validation": VALIDATION_SEASONS, "test": TEST_SEASONS}
    return Q.check_split_leakage(parts, seasons)


def check_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per game and feature families of the team features and matrix built with plays."""
    config = FeatureConfig(use_pbp_features=True)
    prep = prepared(spark, data_dir, config)
    # Frozen, as both the row counts and the matrix read them.
    team_df = freeze(PL.team_features(prep.table, config, play_feed(spark, data_dir), profile=prep.profile))
    matrix = PL.game_features(team_df, None, config)
    return Q.check_feature_matrix(prep.table, team_df, matrix)


# ---------------------------------------------------------------- team games


def _team_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[tuple]]:
    """Team rows of the base games, and the hot (team, season) keys counted on the games."""
    prep = prepared(spark, data_dir)
    return TM.team_games(prep.table), _hot_keys(prep)


def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two rows per base game, one per side, with the team view and market columns."""
    return _team_rows(spark, data_dir)[0].select(
        "game_id", "season", "game_index", "team", "opponent", "is_home", "points_for", "points_against",
        "point_diff", "team_win", "team_moneyline", "implied_prob_ml", "spread_from_team", "ats_margin",
        "covered_spread", "total_vs_line",
    )


def elo_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-game Elo of both sides of every base game, reset each season."""
    config = FeatureConfig()
    prep = prepared(spark, data_dir, config)
    # Only what the ratings need goes through Python.
    narrow = prep.table.select("game_id", "season", "game_index", "home_team", "away_team", "home_win", *config.pool_cols)
    rated = elo_ratings(narrow, config.elo_base, config.elo_k, config.elo_home_field_advantage,
                        config.pool_cols, pools_closed=_pools_closed(prep))
    return rated.select("game_id", "season", "game_index", "home_elo_pre", "away_elo_pre")


def team_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team row's pre-game Elo, its opponent's, and the difference (no home advantage)."""
    config = FeatureConfig()
    prep = prepared(spark, data_dir, config)
    rated = elo_ratings(prep.table, config.elo_base, config.elo_k, config.elo_home_field_advantage,
                        config.pool_cols, pools_closed=_pools_closed(prep))
    return TM.team_games(rated).select(*TEAM_KEY, "elo", "opponent_elo", "elo_diff")


def _schedule_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, hot = _team_rows(spark, data_dir)
    return TM.team_history(rows, [], with_schedule=True, hot_group_rows=FeatureConfig().hot_group_rows,
                           hot_keys=hot)


def rest_and_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rest days, prior games played and rest flags of each team row."""
    return _schedule_rows(spark, data_dir).select(
        *TEAM_KEY, "days_since_last_game", "games_played_season_to_date", "is_short_week", "is_long_rest",
        "coming_off_bye",
    )


def season_win_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's win rate over its earlier games of the season."""
    return _schedule_rows(spark, data_dir).select(*TEAM_KEY, "season_win_pct_to_date")


def rolling_points_for(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generic rolling statistics: all five stats of points_for over the previous 3 games."""
    spec = RollingSpec("points_for", (3,), ("mean", "sum", "std", "min", "max"), 1)
    rows, hot = _team_rows(spark, data_dir)
    out = rolling_features(rows, TM.TEAM_GROUP, TM.TEAM_ORDER, [spec], FeatureConfig().hot_group_rows, hot)
    return out.select(*TEAM_KEY, *[f.output() for f in spec.features()])


def _form(spark: SparkSession, data_dir: str, windows=(3, 5, 8)) -> tuple[DataFrame, list[str]]:
    rows, hot = _team_rows(spark, data_dir)
    specs = TM.form_specs(rows.columns, windows)
    out = TM.team_history(rows, specs, with_schedule=False, hot_group_rows=FeatureConfig().hot_group_rows,
                          hot_keys=hot)
    return out, TM.form_feature_order(specs, windows)


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling form of each team going into each game over windows 3, 5 and 8."""
    out, names = _form(spark, data_dir)
    return out.select(*TEAM_KEY, *names)


def home_margin_form_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home minus visitor mean point margin over their previous three games."""
    rows, hot = _team_rows(spark, data_dir)
    feature = specs_to_features(rows, [RollingSpec("point_diff", (3,), ("mean",), 1)])
    form = history_features(rows, TM.TEAM_GROUP, TM.TEAM_ORDER, feature, FeatureConfig().hot_group_rows, hot)
    wide = M.home_away_wide(form.select("game_id", "season", "game_index", "home_team", "away_team", "team",
                                        "is_home", "point_diff_rolling_mean_3"))
    return wide.select("game_id", "home_team", "away_team",
                       (F.col("home_point_diff_rolling_mean_3") - F.col("away_point_diff_rolling_mean_3"))
                       .alias("diff_point_diff_rolling_mean_3"))


def regular_season_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elo and 3-game margin form over regular-season games only; postseason rows stay featureless."""
    config = FeatureConfig(include_postseason=False)
    prep = prepared(spark, data_dir, config)
    base_df = prep.table
    regular = elo_ratings(base_df.where("is_regular_season"), config.elo_base, config.elo_k,
                          config.elo_home_field_advantage, config.pool_cols, pools_closed=_pools_closed(prep))
    rows = TM.team_games(regular)
    feature = specs_to_features(rows, [RollingSpec("point_diff", (3,), ("mean",), 1)])
    form = history_features(rows, TM.TEAM_GROUP, TM.TEAM_ORDER, feature, config.hot_group_rows,
                            _hot_keys(prep, config))
    wide = M.home_away_wide(form.select("game_id", "season", "team", "is_home", "elo",
                                        "point_diff_rolling_mean_3"), base_df.select("game_id", "is_postseason"))
    return wide.select("game_id", "is_postseason", F.col("home_elo").alias("home_elo_pre"),
                       F.col("away_elo").alias("away_elo_pre"), "home_point_diff_rolling_mean_3",
                       "away_point_diff_rolling_mean_3")


# ---------------------------------------------------------------- matrix


def _matrix(spark: SparkSession, data_dir: str, config: FeatureConfig) -> DataFrame:
    plays = play_feed(spark, data_dir) if config.use_pbp_features else None
    return PL.feature_matrix(schedule_feed(spark, data_dir), config, plays)


def team_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two rows per base game with every team feature, play efficiency included."""
    config = FeatureConfig(use_pbp_features=True)
    prep = prepared(spark, data_dir, config)
    return PL.team_features(prep.table, config, play_feed(spark, data_dir), profile=prep.profile)


def game_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per base game with home_, away_, diff_, coverage and target columns."""
    return _matrix(spark, data_dir, FeatureConfig(use_pbp_features=True))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship job: feed to base games to team features to the game matrix, plays included."""
    return _matrix(spark, data_dir, FeatureConfig(use_pbp_features=True))


def default_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The game matrix of the default configuration: market, Elo, rest and form, no play features."""
    return _matrix(spark, data_dir, FeatureConfig())


def zscored_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The game matrix with play efficiency, its season z-scores and their rolling means.

    The z-scores use each whole season, so those columns are not leak-free.
    """
    return _matrix(spark, data_dir, FeatureConfig(use_pbp_features=True, normalize_epa_by_season=True))


def refresh_saved_matrix(spark: SparkSession, data_dir: str, cut_off: str = "2019-12-15T00:00:00Z") -> DataFrame:
    """The games whose matrix row changes when a matrix saved at ``cut_off`` gets the deliveries made since."""
    feed, folder = schedule_feed(spark, data_dir), fresh_folder(spark, "saved_matrix")
    at = F.lit(cut_off).cast("timestamp")
    saved_matrix.save_matrix(feed.where(F.col("updated_at") <= at), f"{folder}/first")
    return saved_matrix.refresh_matrix(feed.where(F.col("updated_at") > at), f"{folder}/first", f"{folder}/second")[1]


def check_feature_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the widest matrix change for a game when its own result or later ones are other than they were.

    The later half of the games gets the opposite result and no plays; a column fails if it then differs for any
    game up to the first of these.
    """
    config = FeatureConfig(use_pbp_features=True, normalize_epa_by_season=True)
    prep, plays = prepared(spark, data_dir, config), play_feed(spark, data_dir)
    middle = prep.table.count() // 2
    later, home_won = F.col("game_index") >= middle, F.col("home_win") == 0
    turned = prep.table.withColumns({
        "home_score": F.when(later, home_won.cast("double")).otherwise(F.col("home_score")),
        "away_score": F.when(later, (~home_won).cast("double")).otherwise(F.col("away_score")),
        "home_win": F.when(later, home_won.cast("int")).otherwise(F.col("home_win")),
        "total_points": F.when(later, 1).otherwise(F.col("total_points"))})
    kept = plays.join(turned.where(later).select("game_id"), "game_id", "left_anti")
    one, two = (PL.game_features(PL.team_features(table, config, own, profile=prep.profile), None, config).where(F.col("game_index") <= middle)
                for table, own in ((prep.table, plays), (turned, kept)))
    return column_differences(one, two, "game_id") \
        .select(F.lit("pre_game").alias("check"), "column", "violations", (F.col("violations") == 0).alias("passed"))


def pregame_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The game matrix restricted to columns known before kickoff; labels are in the model targets."""
    return M.pregame_matrix(feature_matrix(spark, data_dir))


def matchup_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-minus-away differences of the main pre-game team features."""
    matrix = _matrix(spark, data_dir, FeatureConfig())
    names = M.diff_columns(matrix.columns, (3, 5))
    ordered = [f"{b}_rolling_mean_{n}" for b in M.DIFF_ROLLING_BASES for n in (3, 5)] + list(M.DIFF_SCALARS)
    return matrix.select("game_id", *[f"diff_{n}" for n in ordered if n in names])


def model_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target columns of the game matrix."""
    base_df = base(spark, data_dir)
    return base_df.select("game_id", *M.model_targets(base_df))


# ---------------------------------------------------------------- plays


def scan_schedules(spark: SparkSession, data_dir: str, seasons=(2020, 2021, 2022, 2023)) -> DataFrame:
    """Every schedule delivery of seasons 2020-2023, as delivered (repeats, NaN and nulls kept)."""
    return feeds.scan_schedules(spark, f"{data_dir}/schedule_feed.parquet", seasons)


def scan_plays(spark: SparkSession, data_dir: str, seasons=tuple(range(2015, 2024))) -> DataFrame:
    """Play events of seasons 2015-2023, repeats included, NaN kept."""
    plays = feeds.scan_plays(spark, f"{data_dir}/play_feed.parquet", seasons)
    return plays.select("game_id", "play_id", "season", "posteam", "defteam", "play_type", "pass", "rush",
                        "yards_gained", "epa", "success", "ingested_at")


def scan_team_stats(spark: SparkSession, data_dir: str, seasons=(2020, 2021, 2022, 2023)) -> DataFrame:
    """Weekly team statistics of seasons 2020-2023, unchanged."""
    stats = feeds.scan_team_stats(spark, f"{data_dir}/team_week_stats.parquet", seasons)
    return stats.select("season", "week", "team", "season_type", "opponent_team", "passing_yards", "rushing_yards")


def clean_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid plays with pass, rush, explosive and success flags."""
    return P.clean_plays(play_feed(spark, data_dir))


def offense_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.offense_efficiency(P.clean_plays(play_feed(spark, data_dir)))


def defense_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.defense_efficiency(P.clean_plays(play_feed(spark, data_dir)))


def plays_for_game_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays of the seasons present in the base games, repeats kept."""
    kept = P.plays_for_game_seasons(play_feed(spark, data_dir), base_seasons(spark, data_dir))
    return kept.select("game_id", "play_id", "season", "ingested_at")


def _efficiency(spark: SparkSession, data_dir: str, base_df: DataFrame | None = None) -> DataFrame:
    base_df = base_df if base_df is not None else base_seasons(spark, data_dir)
    return P.team_efficiency(P.plays_for_game_seasons(play_feed(spark, data_dir), base_df))


def team_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and game, offensive and defensive efficiency for the seasons of the base games."""
    return _efficiency(spark, data_dir)


def opponent_adjusted_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """EPA per play of each side's offense and defense going into each game, adjusted for the opponents faced."""
    games_df = freeze(base(spark, data_dir).select("game_id", "season", "week", "home_team", "away_team", "league"))
    return opponent_adjusted(games_df, P.clean_plays(P.plays_for_game_seasons(play_feed(spark, data_dir), games_df)))


def _attached(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, list[tuple]]:
    """Team rows with efficiency attached, the base games they come from, and the hot team-seasons."""
    prep = prepared(spark, data_dir)
    base_df = prep.table
    rows = TM.team_games(base_df)
    if prep.profile is not None and not prep.profile.distinct_sides:
        raise Q.DataQualityError("a game lists the same team as home and away")
    return P.attach_efficiency(rows, _efficiency(spark, data_dir, base_df), validate=False), base_df, _hot_keys(prep)


def attach_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team rows with their game's efficiency attached (left join, 1:1 by construction)."""
    return _attached(spark, data_dir)[0].select(*TEAM_KEY, "plays_off", "plays_def", "off_epa_per_play",
                                                "def_epa_per_play_allowed", "pbp_coverage_flag")


EFFICIENCY_FORM_BASES = ("off_epa_per_play", "off_success_rate", "def_epa_per_play_allowed",
                         "def_success_rate_allowed")


def _masked_form(rows: DataFrame, hot: list[tuple], specs: list[RollingSpec]) -> DataFrame:
    """Rolling means with the early-season EPA mask, over (team, season) by game_index."""
    threshold = FeatureConfig().hot_group_rows
    features = [Position("games_played_season_to_date"), *specs_to_features(rows, specs)]
    out = history_features(rows, TM.TEAM_GROUP, TM.TEAM_ORDER, features, threshold, hot)
    return P.mask_early_epa(out, FeatureConfig().min_games_for_rolling_epa)


def _efficiency_form(spark: SparkSession, data_dir: str, windows=(3, 5)) -> tuple[DataFrame, list[str], DataFrame]:
    rows, base_df, hot = _attached(spark, data_dir)
    specs = [RollingSpec(c, tuple(windows), ("mean",), 1) for c in EFFICIENCY_FORM_BASES]
    out = _masked_form(rows, hot, specs)
    return out, [f"{c}_rolling_mean_{n}" for n in windows for c in EFFICIENCY_FORM_BASES], base_df


def efficiency_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling play-efficiency means going into each game, EPA masked for the first three games."""
    out, names, _ = _efficiency_form(spark, data_dir)
    return out.select(*TEAM_KEY, *names)


def efficiency_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-minus-away differences of rolling play efficiency."""
    out, names, base_df = _efficiency_form(spark, data_dir)
    wide = M.home_away_wide(out.select("game_id", "season", "team", "is_home", *names), base_df.select("game_id"))
    cols = [f"{b}_rolling_mean_{n}" for b in M.EFFICIENCY_DIFF_BASES for n in (3, 5)]
    return wide.select("game_id", *[(F.col(f"home_{c}") - F.col(f"away_{c}")).alias(f"diff_{c}") for c in cols])


def play_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each side of each base game has play data."""
    rows, base_df, _ = _attached(spark, data_dir)
    wide = M.home_away_wide(rows.select("game_id", "season", "team", "is_home", "pbp_coverage_flag"),
                            base_df.select("game_id"))
    return wide.select("game_id", *M.play_coverage(wide))


def _zscored(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> tuple[DataFrame, list[tuple]]:
    """``columns`` of the team rows and the z-scores of those that have one, with the hot team-seasons."""
    rows, _, hot = _attached(spark, data_dir)
    # Frozen so the season statistics and the rows do not each aggregate the plays. Nothing is pruned later, so only ``columns`` go in.
    return P.season_zscore(freeze(rows.select(*columns))), hot


def season_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season-standardised EPA per play of each team row (uses the whole season: not leak-free)."""
    return _zscored(spark, data_dir, [*TEAM_KEY, "season", *P.ZSCORE_COLUMNS])[0].select(*TEAM_KEY, *[f"{c}_z" for c in P.ZSCORE_COLUMNS])


def zscore_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 3-game means of the season z-scores, masked for the first three games."""
    rows, hot = _zscored(spark, data_dir, [*TEAM_KEY, "season", *TM.TEAM_ORDER, "off_epa_per_play", "def_epa_per_play_allowed"])
    specs = [RollingSpec("off_epa_per_play_z", (3,)), RollingSpec("def_epa_per_play_allowed_z", (3,))]
    out = _masked_form(rows, hot, specs)
    return out.select(*TEAM_KEY, "off_epa_per_play_z_rolling_mean_3", "def_epa_per_play_allowed_z_rolling_mean_3")


def team_week_play_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offensive play counts and EPA sum per team and week over distinct plays."""
    return P.team_week_play_volume(play_feed(spark, data_dir))


def rolling_team_week_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 4-week passing and rushing yards of distinct weekly box scores, with tie-breaks."""
    stats = team_week_stats(spark, data_dir).distinct()
    specs = [RollingSpec("passing_yards", (4,), ("mean", "max"), 2), RollingSpec("rushing_yards", (4,), ("mean",), 2)]
    out = rolling_features(stats, ["team", "season"], ["week", "opponent_team", "passing_yards", "rushing_yards"],
                           specs, FeatureConfig().hot_group_rows)
    return out.select("season", "week", "team", "opponent_team", "passing_yards_rolling_mean_4",
                      "passing_yards_rolling_max_4", "rushing_yards_rolling_mean_4")


# ---------------------------------------------------------------- profiles


SUMMARY_COLUMNS = ("off_epa_per_play", "off_success_rate", "def_epa_per_play_allowed", "def_success_rate_allowed")


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, interpolated quartiles and max of the main efficiency columns."""
    return PR.feature_summary(_efficiency(spark, data_dir), SUMMARY_COLUMNS)


def feature_summary_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary per season over raw and z-scored EPA per play."""
    raw = ("off_epa_per_play", "def_epa_per_play_allowed")
    return PR.feature_summary(_zscored(spark, data_dir, ["season", *raw])[0], [*raw, *(f"{c}_z" for c in raw)], ["season"])


def feature_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: exact play count and approximate EPA quartiles from a fixed-size sketch."""
    return PR.approx_quartiles(P.clean_plays(play_feed(spark, data_dir)), "epa", ["season"])
