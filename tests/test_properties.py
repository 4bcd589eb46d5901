"""Randomised checks of the generic operators against plain Python versions of their rules."""

import math
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from matchup_features.operators.ordering import sorted_positions
from matchup_features.operators.windows import RollingSpec, rolling_features

STATS = ("mean", "sum", "std", "min", "max")

values = st.one_of(st.none(), st.just(float("nan")), st.integers(-50, 50).map(float))
groups = st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.sampled_from([2020, 2021]), values),
                  min_size=1, max_size=30)


def brute_rolling(rows, n, stat, min_periods):
    """Per row: the statistic over the previous n rows of its group (nulls and NaN take a slot, uncounted)."""
    out = {}
    by_group = {}
    for i, (team, season, x) in enumerate(rows):
        by_group.setdefault((team, season), []).append((i, x))
    for (team, _), members in by_group.items():
        for pos, (i, _) in enumerate(members):
            frame = [x for _, x in members[max(0, pos - n):pos]]
            seen = [x for x in frame if x is not None and not math.isnan(x)]
            if team is None or len(seen) < max(min_periods, 2 if stat == "std" else 1):
                out[i] = None
            elif stat == "mean":
                out[i] = sum(seen) / len(seen)
            elif stat == "sum":
                out[i] = float(sum(seen))
            elif stat == "std":
                out[i] = statistics.stdev(seen)
            elif stat == "min":
                out[i] = min(seen)
            else:
                out[i] = max(seen)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=groups, n=st.integers(1, 4), min_periods=st.integers(1, 2), hot=st.sampled_from([None, 3]))
def test_rolling_matches_a_plain_loop(spark, rows, n, min_periods, hot):
    min_periods = min(min_periods, n)
    data = [(team, season, i, x) for i, (team, season, x) in enumerate(rows)]
    df = spark.createDataFrame(data, "team STRING, season INT, idx BIGINT, x DOUBLE")
    spec = RollingSpec("x", (n,), STATS, min_periods)
    out = {r["idx"]: r for r in rolling_features(df, ["team", "season"], "idx", [spec], hot_group_rows=hot).collect()}
    for stat in STATS:
        expected = brute_rolling(rows, n, stat, min_periods)
        for i, want in expected.items():
            got = out[i][f"x_rolling_{stat}_{n}"]
            if want is None:
                assert got is None, (stat, i)
            else:
                assert math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9), (stat, i, got, want)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(0, 5)), min_size=1, max_size=40),
       parts=st.integers(1, 5))
def test_positions_are_gap_free_and_follow_the_order(spark, keys, parts):
    data = [(g, v, i) for i, (g, v) in enumerate(keys)]
    df = spark.createDataFrame(data, "g STRING, v INT, id BIGINT")
    got = {r["id"]: r["pos"] for r in sorted_positions(df, ["g"], ["v", "id"], "pos", num_partitions=parts).collect()}
    for group in {g for g, _, _ in data}:
        members = sorted((v, i) for g, v, i in data if g == group)
        assert [got[i] for _, i in members] == list(range(len(members)))
