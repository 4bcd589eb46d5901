"""Season-based train / validation / test splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_NAMES = ("train", "validation", "test")


def split_by_season(
    df: DataFrame,
    train_seasons: Sequence[int],
    val_seasons: Sequence[int] | None = None,
    test_seasons: Sequence[int] | None = None,
) -> dict[str, DataFrame | None]:
    """Three lazy filters by season list; an empty or missing list gives ``None``.

    Overlapping lists or a table without ``season`` are errors. Seasons in no
    list are dropped. Time order is not checked here (see ``check_split_leakage``).
    """
    if "season" not in df.columns:
        raise ValueError("splitting needs a season column")
    lists = {"train": list(train_seasons or []), "validation": list(val_seasons or []),
             "test": list(test_seasons or [])}
    seen: dict[int, str] = {}
    for name, seasons in lists.items():
        for s in seasons:
            if s in seen and seen[s] != name:
                raise ValueError(f"season {s} is in both {seen[s]} and {name}")
            seen[s] = name
    return {name: (df.where(F.col("season").isin(seasons)) if seasons else None) for name, seasons in lists.items()}


def labelled_splits(df: DataFrame, train_seasons, val_seasons=None, test_seasons=None) -> DataFrame:
    """One table with a ``split`` column, from one scan (a season-to-split lookup)."""
    parts = split_by_season(df, train_seasons, val_seasons, test_seasons)
    label = None
    lists = {"train": train_seasons or [], "validation": val_seasons or [], "test": test_seasons or []}
    for name in SPLIT_NAMES:
        if parts[name] is None:
            continue
        branch = F.col("season").isin(list(lists[name]))
        label = F.when(branch, F.lit(name)) if label is None else label.when(branch, F.lit(name))
    if label is None:
        return df.select(*df.columns, F.lit(None).cast("string").alias("split")).where(F.lit(False))
    return df.select(*df.columns, label.alias("split")).where(F.col("split").isNotNull())
