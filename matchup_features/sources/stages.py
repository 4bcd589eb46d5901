"""Writing pipeline stages as Parquet folders and reading them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

BASE_REQUIRED_COLUMNS = ("game_id", "gameday", "home_win", "total_points", "game_index")


def stage_path(root: str, stage: str, first_season: int, last_season: int) -> str:
    """``{root}/{stage}_{first}_{last}``: one folder per stage and season range."""
    return f"{root.rstrip('/')}/{stage}_{first_season}_{last_season}"


def write_stage(df: DataFrame, root: str, stage: str, seasons: Sequence[int], partition_by_season: bool = True) -> str:
    """Overwrites the stage folder for the season range of ``seasons``; returns its path.

    Partitioning by season lets later reads of a season range prune folders.
    Overwrite replaces the folder as a whole, so writing twice leaves one copy.
    """
    listed = list(seasons)
    if not listed:
        raise ValueError("seasons must list at least one season")
    path = stage_path(root, stage, min(listed), max(listed))
    writer = df.write.mode("overwrite")
    if partition_by_season and "season" in df.columns:
        writer = writer.partitionBy("season")
    writer.parquet(path)
    return path


def read_stage(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
               required: Sequence[str] = ()) -> DataFrame:
    """Reads a stage folder, checking it exists and has ``required`` columns.

    With ``columns`` the original column order is restored; a season-partitioned
    folder otherwise returns ``season`` last.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException as err:
        raise FileNotFoundError(f"no stage at {path}") from err
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"stage at {path} lacks required columns {missing}")
    if columns:
        return df.select(*[c for c in columns if c in df.columns])
    return df


def saved(df: DataFrame, root: str | None, stage: str, seasons: Sequence[int]) -> DataFrame:
    """``df`` itself, or with a ``root`` its stage, overwritten there and read back."""
    if root is None:
        return df
    return read_stage(df.sparkSession, write_stage(df, root, stage, seasons), df.columns)


def load_base_games(spark: SparkSession, root: str, first_season: int, last_season: int,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """A saved base-games stage for a season range, in base-games column order."""
    df = read_stage(spark, stage_path(root, "base_games", first_season, last_season), columns,
                    BASE_REQUIRED_COLUMNS)
    return df.where(F.col("season").between(first_season, last_season)) if "season" in df.columns else df
