"""Pre-game Elo ratings: a sequential fold over each season's games.

Each game reads the two ratings that earlier games of the season wrote, so the
computation is neither a window nor separable by team. Seasons (and pools of
teams that never meet, such as leagues) are independent, so the rows are
hash-partitioned by ``(pool, season)``, sorted by ``game_index`` within each
partition, and streamed through an Arrow fold that keeps only one rating per
team in memory: a large pool-season is never collected into one pandas frame.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def pools_are_closed(games: DataFrame, pool_cols: Sequence[str]) -> bool:
    """True when no team appears in two pools within one season (one small aggregate)."""
    if not pool_cols:
        return True
    pool = F.struct(*pool_cols)
    sides = games.select(
        "season", F.inline(F.array(
            F.struct(F.col("home_team").alias("team"), pool.alias("pool")),
            F.struct(F.col("away_team").alias("team"), pool.alias("pool")),
        ))
    )
    crossing = sides.groupBy("season", "team").agg(F.count_distinct("pool").alias("pools")).where("pools > 1")
    return crossing.isEmpty()


def _elo_fold(base: float, k: float, hfa: float, key_cols: list[str]):
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratings: dict = {}
        current = None
        for batch in batches:
            keys = list(zip(*[batch.column(c).to_pylist() for c in key_cols])) if key_cols else None
            home = batch.column("home_team").to_pylist()
            away = batch.column("away_team").to_pylist()
            wins = batch.column("home_win").to_pylist()
            out_home = [0.0] * batch.num_rows
            out_away = [0.0] * batch.num_rows
            for i in range(batch.num_rows):
                key = keys[i] if keys is not None else None
                if key != current:
                    ratings = {}
                    current = key
                r_home = ratings.get(home[i], base)
                r_away = ratings.get(away[i], base)
                out_home[i] = r_home
                out_away[i] = r_away
                if wins[i] is None:
                    continue
                expected = 1.0 / (1.0 + 10.0 ** (-((r_home + hfa) - r_away) / 400.0))
                change = k * (float(wins[i]) - expected)
                ratings[home[i]] = r_home + change
                ratings[away[i]] = r_away - change
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(out_home, pa.float64()), pa.array(out_away, pa.float64())],
                names=[*batch.schema.names, "home_elo_pre", "away_elo_pre"],
            )

    return fold


def elo_ratings(
    games: DataFrame,
    base: float = 1500.0,
    k: float = 20.0,
    home_field_advantage: float = 55.0,
    pool_cols: Sequence[str] = (),
    check_pools: bool = True,
    pools_closed: bool | None = None,
) -> DataFrame:
    """``games`` plus ``home_elo_pre`` and ``away_elo_pre``, the ratings before each game.

    Within a season every team starts at ``base``; after a game the home rating
    moves by ``k * (home_win - p)`` with ``p = 1 / (1 + 10^(-(home + hfa - away) / 400))``
    and the away rating by the opposite amount. A tie has ``home_win`` 0. There is
    no margin term and no carry-over between seasons. A game without a result gets
    ratings but changes none.

    ``pool_cols`` only adds parallelism. If a team turns out to play in two pools
    in one season the pools are ignored (``check_pools``), so the ratings never
    depend on them; a caller that already knows pass ``pools_closed``.
    """
    pools = [c for c in pool_cols if c in games.columns]
    if pools and check_pools:
        closed = pools_closed if pools_closed is not None else pools_are_closed(games, pools)
        if not closed:
            pools = []
    key_cols = [*pools, "season"]
    ordered = games.repartition(*key_cols).sortWithinPartitions(*key_cols, "game_index")
    schema = T.StructType(
        [*games.schema.fields, T.StructField("home_elo_pre", T.DoubleType()), T.StructField("away_elo_pre", T.DoubleType())]
    )
    fold = _elo_fold(float(base), float(k), float(home_field_advantage), key_cols)
    return ordered.mapInArrow(fold, schema)
