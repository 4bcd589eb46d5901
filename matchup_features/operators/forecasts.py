"""Walk-forward forecasts: every season is forecast by models fitted to all earlier ones.

Both models are convex, and the sums that fit them are small: one matrix of products for each season gives
the linear model of every later season at once, and each Newton step of the logistic ones is one
pass over the games that adds up gradients and curvatures for all seasons together. Only these
sums, whose size depends on the number of inputs and seasons, reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchup_features.functions.columns import nan_to_null

MODEL_DDL = ("season int, train_games long, center array<double>, scale array<double>, win_weights array<double>, "
             "total_weights array<double>, sure_win double")


@dataclass
class SeasonModel:
    """The models of one season. ``scale`` is 0 for inputs that were constant or missing in training.

    Weights start with the intercept. ``sure_win`` is set if all training games ended alike for the home side.
    """

    season: int
    train_games: int
    center: np.ndarray
    scale: np.ndarray
    win_weights: np.ndarray | None = None
    total_weights: np.ndarray | None = None
    sure_win: float | None = None

    def inputs(self, x: np.ndarray) -> np.ndarray:
        """Rows of ``x`` standardised, with a leading 1; what is missing counts as average."""
        z = np.where(self.scale > 0, (x - self.center) / np.where(self.scale > 0, self.scale, 1), 0)
        return np.column_stack([np.ones(len(x)), np.nan_to_num(z, nan=0.0)])


def _matrix(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Numeric columns side by side, nulls as NaN."""
    return np.column_stack([batch[c].cast(pa.float64()).to_numpy(zero_copy_only=False) for c in columns])


def _probability(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * z))


def season_sums(games: DataFrame, terms: Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray]]]) -> dict[int, np.ndarray]:
    """Sums over all games of the vectors that ``terms`` gives for each season, added up in the tasks first."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: dict[int, np.ndarray] = {}
        for batch in batches:
            for season, vector in terms(batch):
                own[season] = own[season] + vector if season in own else vector
        for season, vector in own.items():
            yield pa.RecordBatch.from_pydict({"season": pa.array([season] * len(vector), pa.int32()),
                                              "place": pa.array(range(len(vector)), pa.int32()), "value": vector})

    found: dict[int, dict[int, float]] = {}
    sums = games.mapInArrow(add, "season int, place int, value double").groupBy("season", "place").agg(F.sum("value").alias("value"))
    for season, place, value in sums.collect():
        found.setdefault(season, {})[place] = value
    return {season: np.array([v[k] for k in range(len(v))]) for season, v in found.items()}


def _linear_models(games: DataFrame, inputs: Sequence[str], seasons: Sequence[int], penalty: float) -> list[SeasonModel]:
    """The models of ``seasons`` with all but the weights of the logistic one."""
    n = len(inputs)

    def products(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        x, played = _matrix(batch, inputs), batch["season"].to_numpy()
        known = ~np.isnan(x)
        wide = np.column_stack([np.ones(len(x)), known, np.where(known, x, 0), _matrix(batch, ["total_points", "home_win"])])
        for season in np.unique(played).tolist():
            own = wide[played == season]
            yield season, (own.T @ own).ravel()

    sums = season_sums(games, products)
    ranges = {r["season"]: r for r in games.groupBy("season").agg(
        *(F.array(*(f(nan_to_null(F.col(c).cast("double"))) for c in inputs)).alias(name) for name, f in (("low", F.min), ("high", F.max)))).collect()}
    models, size = [], 2 * n + 3
    for season in seasons:
        earlier = [s for s in sums if s < season]
        if not earlier:
            models.append(SeasonModel(season, 0, np.zeros(n), np.zeros(n)))
            continue
        total = np.sum([sums[s] for s in earlier], axis=0).reshape(size, size)
        games_before, known, values = total[0, 0], slice(1, n + 1), slice(n + 1, 2 * n + 1)
        low = np.nanmin([np.array(ranges[s]["low"], dtype=float) for s in earlier] + [np.full(n, np.inf)], axis=0)
        high = np.nanmax([np.array(ranges[s]["high"], dtype=float) for s in earlier] + [np.full(n, -np.inf)], axis=0)
        counts = np.maximum(total[0, known], 1)
        center = total[0, values] / counts
        scale = np.where(high > low, np.sqrt(np.maximum(np.diag(total)[values] / counts - center ** 2, 0)), 0)
        both, crossed = total[known, known], total[known, values]
        gram = total[values, values] - center[:, None] * crossed - crossed.T * center + np.outer(center, center) * both
        moment = total[values, -2] - center * total[known, -2]
        weights, used = np.zeros(n + 1), scale > 0
        weights[0] = total[0, -2] / games_before
        by = scale[used]
        weights[1:][used] = np.linalg.solve(gram[np.ix_(used, used)] / np.outer(by, by) / games_before + 2 * penalty * np.eye(used.sum()),
                                            moment[used] / by / games_before)
        wins = total[0, -1]
        models.append(SeasonModel(season, int(games_before), center, scale, None, weights,
                                  float(wins > 0) if wins in (0, games_before) else None))
    return models


@dataclass
class _Descent:
    """One logistic model on its way to the minimum."""

    model: SeasonModel
    at: np.ndarray
    before: np.ndarray = field(default_factory=lambda: np.zeros(0))
    loss: float = np.inf
    done: bool = False

    def step(self, sums: np.ndarray, penalty: float) -> None:
        """One Newton step from the summed loss, gradient and curvature; halfway back if the last one went too far."""
        n, games = len(self.at), self.model.train_games
        free = np.append(0.0, np.ones(n - 1))
        loss = sums[0] / games + penalty * (free * self.at ** 2).sum()
        if loss > self.loss + 1e-12:
            self.at = (self.at + self.before) / 2
            return
        slope = sums[1:n + 1] / games + 2 * penalty * free * self.at
        curve = sums[n + 1:].reshape(n, n) / games + 2 * penalty * np.diag(free)
        curve[np.diag_indices(n)] += 1e-12
        self.loss, self.before, self.done = loss, self.at, bool(np.abs(slope).max() < 1e-11)
        if not self.done:
            self.at = self.at - np.linalg.solve(curve, slope)


def fit_seasons(games: DataFrame, inputs: Sequence[str], seasons: Sequence[int], penalty: float = 0.005, most_steps: int = 60) -> list[SeasonModel]:
    """Models for each of ``seasons``, fitted to the ``games`` of all seasons before it.

    ``games`` has ``season``, ``home_win``, ``total_points`` and the ``inputs``; it is read once for each step, so it should be
    frozen. The logistic model minimises the mean log loss of ``home_win``, the linear one half the mean squared error
    of ``total_points``, each plus ``penalty`` times its squared weights without the intercept. Null and NaN inputs count as
    the training average. A season without earlier games gets a model without weights.
    """
    models = _linear_models(games, inputs, seasons, penalty)
    ways = {m.season: _Descent(m, np.zeros(len(inputs) + 1)) for m in models if m.train_games and m.sure_win is None}
    for _ in range(most_steps):
        if not (open_ways := [w for w in ways.values() if not w.done]):
            break
        points = [(w.model, w.at) for w in open_ways]

        def slopes(batch: pa.RecordBatch, points=points) -> Iterator[tuple[int, np.ndarray]]:
            x, won, played = _matrix(batch, inputs), _matrix(batch, ["home_win"])[:, 0], batch["season"].to_numpy()
            for model, at in points:
                own = played < model.season
                if own.any():
                    z, y = model.inputs(x[own]), won[own]
                    odds = z @ at
                    p = _probability(odds)
                    yield model.season, np.concatenate([[(np.logaddexp(0, odds) - y * odds).sum()], z.T @ (p - y), ((z.T * (p * (1 - p))) @ z).ravel()])

        for season, sums in season_sums(games, slopes).items():
            ways[season].step(sums, penalty)
    else:
        if any(not w.done and not np.allclose(w.at, w.before, rtol=0, atol=1e-9) for w in ways.values()):
            raise ArithmeticError(f"the logistic models didn't settle within {most_steps} steps")
    for way in ways.values():
        way.model.win_weights = way.at
    return models


def models_table(spark: SparkSession, models: Sequence[SeasonModel]) -> DataFrame:
    """One row for each season's models, to be saved."""
    rows = [{k: v.tolist() if isinstance(v, np.ndarray) else v for k, v in asdict(m).items()} for m in models]
    return spark.createDataFrame(rows, MODEL_DDL)


def models_from(table: DataFrame) -> list[SeasonModel]:
    """The models of a table made by :func:`models_table`."""
    return [SeasonModel(**{k: np.array(v) if isinstance(v, list) else v for k, v in row.asDict().items()}) for row in table.collect()]


def forecast(games: DataFrame, inputs: Sequence[str], models: Sequence[SeasonModel]) -> DataFrame:
    """``game_id``, ``season``, ``train_games``, ``p_home_win`` and ``expected_total`` of ``games`` whose season has a model.

    Both forecasts are null if there were no training games.
    """
    by_season = {m.season: m for m in models}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, played = _matrix(batch, inputs), batch["season"].to_numpy()
            trained, chance, points = np.zeros(len(x), dtype=np.int64), np.full(len(x), np.nan), np.full(len(x), np.nan)
            for season in np.unique(played).tolist():
                own, model = played == season, by_season[season]
                trained[own] = model.train_games
                if model.train_games:
                    z = model.inputs(x[own])
                    chance[own] = model.sure_win if model.sure_win is not None else _probability(z @ model.win_weights)
                    points[own] = z @ model.total_weights
            yield pa.RecordBatch.from_arrays([batch["game_id"], batch["season"], pa.array(trained), *(pa.array(v, from_pandas=True) for v in (chance, points))],
                                             names=["game_id", "season", "train_games", "p_home_win", "expected_total"])

    return games.where(F.col("season").isin(list(by_season))).select("game_id", "season", *inputs) \
        .mapInArrow(run, "game_id string, season int, train_games long, p_home_win double, expected_total double")
