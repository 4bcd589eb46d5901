"""Chances from past errors, settled bets, calibration and opponent-adjusted ratings against plain computations."""

import numpy as np
import pytest

from matchup_features.operators.betting import error_shares, season_profits
from matchup_features.operators.calibration import calibrated
from matchup_features.operators.opponents import opponent_adjusted
from matchup_features.plans import forecasts, jobs


def test_errors_equal_to_the_margin_are_on_neither_side(spark):
    errors = spark.createDataFrame([(2011, -10.0), (2011, 0.0), (2012, 0.0), (2012, 6.0), (2013, 99.0)], "season int, error double")
    asked = spark.createDataFrame([("a", 2013, 0.0), ("b", 2013, -0.5), ("c", 2011, 0.0), ("d", 2013, 6.0), ("e", 2013, 0.0)], "game_id string, season int, margin double")
    assert {r["game_id"]: (r["errors"], r["p_over"], r["p_under"]) for r in error_shares(asked, errors).collect()} == {
        "a": (4, 0.25, 0.25), "b": (4, 0.75, 0.25), "c": (0, None, None), "d": (4, 0.0, 0.75), "e": (4, 0.25, 0.25)}


def test_shares_equal_a_count_over_all_earlier_errors(spark):
    random = np.random.default_rng(3)
    errors = [(int(s), float(e)) for s, e in zip(random.integers(2010, 2016, 900), np.round(random.normal(0, 9, 900) * 4) / 4)]
    asked = [(k, int(s), float(m)) for k, (s, m) in enumerate(zip(random.integers(2009, 2018, 400), np.round(random.normal(0, 12, 400) * 4) / 4))]
    found = error_shares(spark.createDataFrame(asked, "k int, season int, margin double"), spark.createDataFrame(errors, "season int, error double")).collect()
    assert len(found) == 400
    for r in found:
        own = [e for s, e in errors if s < r["season"]]
        expected = (sum(e > r["margin"] for e in own) / len(own), sum(e < r["margin"] for e in own) / len(own)) if own else (None, None)
        assert (r["errors"], r["p_over"], r["p_under"]) == (len(own), *expected)


def test_alternate_lines_use_earlier_errors_and_never_rise(spark, sf001):
    results = {r["game_id"]: r["total_points"] for r in forecasts.model_games(spark, sf001).collect()}
    played = [r for r in forecasts.walk_forward_forecasts(spark, sf001).collect() if r["expected_total"] is not None]
    errors = [(r["season"], results[r["game_id"]] - r["expected_total"]) for r in played]
    games = {}
    for r in forecasts.alternate_total_lines(spark, sf001).collect():
        games.setdefault(r["game_id"], {})[r["line"]] = r
    assert {r["game_id"] for r in played} < set(games)  # games still to be played come on top
    for lines in games.values():
        assert sorted(lines) == [20.5 + k for k in range(60)]
        chances = [lines[k]["p_over"] for k in sorted(lines)]
        one = lines[44.5]
        own = np.array([e for season, e in errors if season < one["season"]])
        assert one["errors"] == len(own)
        if len(own):
            assert all(a >= b for a, b in zip(chances, chances[1:]))
            assert one["p_over"] == pytest.approx((one["expected_total"] + own > 44.5).mean())
        else:
            assert chances == [None] * 60


def test_bets_are_placed_and_settled_by_their_odds(spark):
    # Made-up games: a home win at long odds, a tie that a bet on the home side loses, a total on its line, and odds or chances that are missing.
    ddl = "season int, home_win int, total_points int, total_line double, p_home_win double, p_over double, p_under double, " \
          "home_moneyline double, away_moneyline double, over_odds double, under_odds double"
    rows = [(2020, 1, 50, 44.5, 0.5, 0.7, 0.3, 150.0, -170.0, -110.0, -110.0), (2020, 0, 40, 40.0, 0.6, 0.8, 0.1, -110.0, 400.0, -110.0, -110.0),
            (2020, 0, 30, 41.0, 0.2, 0.2, 0.8, 200.0, -200.0, None, -125.0), (2021, 1, 30, None, None, None, None, 100.0, 100.0, 100.0, 100.0)]
    found = {(r["season"], r["side"]): (r["bets"], r["won"], r["profit"], r["roi"]) for r in season_profits(spark.createDataFrame(rows, ddl)).collect()}
    assert found == {key: (n, won, pytest.approx(profit), pytest.approx(profit / n)) for key, (n, won, profit) in {
        (2020, "home"): (2, 1, 0.5), (2020, "away"): (2, 2, 4.5), (2020, "over"): (2, 1, 100 / 110), (2020, "under"): (1, 1, 0.8)}.items()}


def plain_calibration(earlier, p):
    """Pools neighbours that fall until none does."""
    points = sorted({x for x, _ in earlier})
    blocks = [[[x], [y for at, y in earlier if at == x]] for x in points]
    k = 0
    while k < len(blocks) - 1:
        if np.mean(blocks[k][1]) >= np.mean(blocks[k + 1][1]):
            blocks[k:k + 2] = [[blocks[k][0] + blocks[k + 1][0], blocks[k][1] + blocks[k + 1][1]]]
            k = max(k - 1, 0)
        else:
            k += 1
    return float(np.interp(p, points, [np.mean(ys) for xs, ys in blocks for _ in xs]))


def test_calibration_equals_pooling_by_hand(spark):
    random, ddl = np.random.default_rng(5), "game_id string, season int, p_home_win double, home_win int"
    rows = [(f"g{k}", 2010 + k // 80, None if k % 13 == 0 or k < 80 else round(float(random.random()), 2), int(random.random() < 0.6)) for k in range(400)]
    found = {r["game_id"]: r for r in calibrated(spark.createDataFrame(rows, ddl)).collect()}
    assert len(found) == 400
    for game_id, season, p, _ in rows:
        earlier = [(x, y) for _, s, x, y in rows if s < season and x is not None]
        assert found[game_id]["calibration_games"] == len(earlier)
        if p is None or not earlier:
            assert found[game_id]["p_calibrated"] is None
        else:
            assert found[game_id]["p_calibrated"] == pytest.approx(plain_calibration(earlier, p), abs=1e-12)
    small = [("a", 1, 0.2, 0), ("b", 1, 0.4, 1), ("c", 1, 0.6, 0), ("d", 2, 0.3, 1), ("e", 2, 0.9, 1)]
    assert {r["game_id"]: r["p_calibrated"] for r in calibrated(spark.createDataFrame(small, ddl)).where("season = 2").collect()} == {"d": pytest.approx(0.25), "e": 0.5}
    assert calibrated(spark.createDataFrame([], ddl)).count() == 0


CLEAN_DDL = "season int, game_id string, posteam string, defteam string, epa double"
GAMES_DDL = "game_id string, season int, week int, home_team string, away_team string, league string"


def plain_ratings(plays, before, penalty=100.0):
    """The ratings from one dense system over all earlier plays."""
    own = [p for p in plays if p[0] < before]
    names = sorted({t for p in own for t in p[1:3]})
    x = np.zeros((len(own), 2 * len(names)))
    for k, (_, off, dfn, _) in enumerate(own):
        x[k, names.index(off)] = x[k, len(names) + names.index(dfn)] = 1
    y = np.array([p[3] for p in own])
    values = np.linalg.solve(x.T @ x + penalty * np.eye(x.shape[1]), x.T @ (y - y.mean()))
    attacked, defended = {p[1] for p in own}, {p[2] for p in own}
    return len(own), {t: (values[k] if t in attacked else None, values[len(names) + k] if t in defended else None) for k, t in enumerate(names)}


@pytest.mark.parametrize("crossing", [False, True])
def test_ratings_equal_one_dense_fit(spark, crossing):
    """Made-up plays of two leagues; with ``crossing`` one team plays in both."""
    random, games, plays = np.random.default_rng(11), [], []
    for week in (1, 2, 4, 5):
        for league in "XY":
            teams = [f"{league}{k}" for k in random.permutation(6)]
            if crossing and league == "Y" and week == 2:
                teams[0] = "X0"
            for k in (0, 2, 4):
                games.append((f"{week}{league}{k}", 2020, week, teams[k], teams[k + 1], league))
                for _ in range(int(random.integers(5, 60)) if week < 5 else 3):
                    off, dfn = (teams[k], teams[k + 1]) if random.random() < 0.9 and week > 1 or k else (teams[k + 1], teams[k])
                    plays.append((week, games[-1][0], off, dfn, float(random.normal(0.1, 1))))
    games += [("undated", 2020, None, "X1", "X2", "X"), ("early", 2021, 1, "X1", "X2", "X")]
    clean = spark.createDataFrame([(2020, g, o, d, e) for _, g, o, d, e in plays] + [(2020, "undated", "X1", "X2", 50.0)], CLEAN_DDL)
    found = opponent_adjusted(spark.createDataFrame(games, GAMES_DDL), clean).collect()
    assert len(found) == 2 * len(games)
    flat = [(w, o, d, e) for w, _, o, d, e in plays]
    for r in found:
        if r["week"] in (None, 1):
            assert (r["plays_before"], r["adj_off_epa"], r["adj_def_epa_allowed"]) == (0, None, None)
            continue
        n, ratings = plain_ratings(flat, r["week"])
        assert r["plays_before"] == n
        for value, expected in zip((r["adj_off_epa"], r["adj_def_epa_allowed"]), ratings.get(r["team"], (None, None))):
            assert value == (None if expected is None else pytest.approx(expected, abs=1e-9))


def test_two_teams_share_what_their_plays_differ_by(spark):
    clean = spark.createDataFrame([(2020, "a", "A", "B", 0.2)] * 100 + [(2020, "a", "B", "A", -0.2)] * 100, CLEAN_DDL)
    games = spark.createDataFrame([("a", 2020, 1, "A", "B", "L"), ("b", 2020, 2, "B", "A", "L")], GAMES_DDL)
    found = {(r["game_id"], r["team"]): r["adj_off_epa"] for r in opponent_adjusted(games, clean).collect()}
    assert found[("b", "A")] == pytest.approx(0.2 / 3) and found[("a", "A")] is None


def test_jobs_cover_every_game(spark, sf001):
    base = jobs.base_games(spark, sf001)
    assert jobs.opponent_adjusted_efficiency(spark, sf001).select("game_id", "is_home").distinct().count() == 2 * base.count()
    found = forecasts.calibrated_forecasts(spark, sf001)
    assert found.count() == forecasts.walk_forward_forecasts(spark, sf001).count()
    assert all(r["won"] <= r["bets"] and r["roi"] == pytest.approx(r["profit"] / r["bets"]) for r in forecasts.betting_backtest(spark, sf001).collect())


def test_missing_errors_plays_and_games_give_defined_results(spark):
    errors, ddl = spark.createDataFrame([], "season int, error double"), "game_id string, season int, margin double"
    found = error_shares(spark.createDataFrame([("a", 2013, 0.0)], ddl), errors).collect()
    assert [tuple(r) for r in found] == [("a", 2013, 0.0, 0, None, None)]
    assert error_shares(spark.createDataFrame([], ddl), errors).count() == 0
    games, clean = spark.createDataFrame([("a", 2020, 1, "A", "B", "L")], GAMES_DDL), spark.createDataFrame([], CLEAN_DDL)
    assert {(r["team"], r["plays_before"], r["adj_off_epa"]) for r in opponent_adjusted(games, clean).collect()} == {("A", 0, None), ("B", 0, None)}
    assert opponent_adjusted(games.limit(0), clean).count() == 0
