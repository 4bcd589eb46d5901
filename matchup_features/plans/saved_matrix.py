"""A saved game matrix that is brought up to date with new deliveries instead of being built anew.

Beside the matrix lies the latest delivery of each game that it was built from. New deliveries are merged into these;
where they change a game, only the league-seasons of such games are computed again, as no feature looks beyond
its season and league. All other rows are taken over, with their place in the overall order of games made current.
A refresh writes a new folder and leaves the old one alone, so that readers are never disturbed and a failed refresh can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchup_features.config import FeatureConfig
from matchup_features.operators import games as G
from matchup_features.operators.comparison import changed_rows
from matchup_features.operators.ratings import pools_are_closed
from matchup_features.plans import pipeline as PL
from matchup_features.session import freeze
from matchup_features.sources.stages import read_stage

_CHANGE = "game_id string, season int, change string"


def _matrix(base: DataFrame, config: FeatureConfig, profile) -> DataFrame:
    return PL.game_features(PL.team_features(base, config, profile=profile), base if not config.include_postseason else None, config)


def _check(config: FeatureConfig) -> None:
    if config.use_pbp_features:
        raise ValueError("a saved matrix holds no play features: new plays wouldn't be noticed")


def save_matrix(feed: DataFrame, folder: str, config: FeatureConfig = FeatureConfig()) -> None:
    """Builds the game matrix of the deliveries in ``feed`` and saves it below ``folder``, which must be new."""
    _check(config)
    latest = G.latest_deliveries(feed)
    latest.write.parquet(f"{folder}/deliveries")
    prepared = PL.prepare_base_games(PL.games_table(feed.sparkSession.read.parquet(f"{folder}/deliveries"), config), config)
    _matrix(prepared.table, config, prepared.profile).write.partitionBy("season").parquet(f"{folder}/matrix")


def load_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The matrix saved below ``folder``."""
    return read_stage(spark, f"{folder}/matrix", required=("game_id", "season", "game_index"))


def refresh_matrix(later: DataFrame, folder: str, new_folder: str, config: FeatureConfig = FeatureConfig()) -> tuple[str, DataFrame]:
    """Brings the matrix saved below ``folder`` up to date with the deliveries ``later``, below ``new_folder``.

    Returns the folder that now holds the matrix, and ``game_id``, ``season`` and ``change`` of each game whose row was added, removed
    or changed; a new ``game_index`` alone is no change. The matrix then equals one built from all deliveries. If none of ``later`` changes a game, the
    old folder stays the current one. Repeated, older and unordered deliveries do no harm. ``config`` must be that of the saved matrix.
    """
    _check(config)
    spark = later.sparkSession
    saved = spark.read.parquet(f"{folder}/deliveries")
    merged = freeze(G.latest_deliveries(saved.unionByName(later.select(*saved.columns))))
    before, now = PL.games_table(saved, config), PL.games_table(merged, config)
    pools = [c for c in config.pool_cols if c in now.columns]
    changed = freeze(changed_rows(before, now, "game_id").select(*(F.struct(*(F.col(side)[c].alias(c) for c in (*pools, "season"))).alias(side) for side in ("old", "new"))))
    if changed.isEmpty():
        return folder, spark.createDataFrame([], _CHANGE)
    if not pools_are_closed(before.unionByName(now), pools):
        pools = []
    keys = [*pools, "season"]
    # A game that changed its season or league concerns both.
    concerned = freeze(changed.select(F.explode(F.array("old", "new")).alias("k")).where("k is not null and k.season is not null")
                       .select(*(F.col(f"k.{c}") for c in keys)).distinct())

    prepared = PL.prepare_base_games(now, config)
    again = _matrix(prepared.table.join(concerned, keys, "left_semi"), config, prepared.profile)
    old = load_matrix(spark, folder).select(*again.columns)
    places = prepared.table.select("game_id", F.col("game_index").alias("_place"))
    same = old.join(concerned, keys, "left_anti").join(places, "game_id").withColumn("game_index", F.col("_place")).select(*again.columns)
    merged.write.parquet(f"{new_folder}/deliveries")
    same.unionByName(again).write.partitionBy("season").parquet(f"{new_folder}/matrix")

    new = load_matrix(spark, new_folder).select(*again.columns)
    found = changed_rows(old.join(concerned, keys, "left_semi"), new.join(concerned, keys, "left_semi"), "game_id", ["game_index"])
    return new_folder, found.select("game_id", F.coalesce(F.col("new")["season"], F.col("old")["season"]).alias("season"), "change")
