"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each statement reads the raw feeds registered as views named ``schedule_feed``,
``play_feed`` and ``team_week_stats`` and returns exactly the columns of the
job of the same name. They are independent restatements of the rules (single
node, window functions without any partitioning tricks) that the tests compare
the Spark jobs with. Elo is a recursive walk through each season carrying a
map of ratings. The wide matrices have no entry: they are checked by hand-computed
values and invariants instead.
"""

from __future__ import annotations


def _nn(c: str) -> str:
    """NaN as NULL."""
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


def _truthy(c: str) -> str:
    return f"coalesce(abs({_nn(c)}) >= 1, false)"


# Latest delivery of each non-null game id.
LATEST_DELIVERIES_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) AS rn
    FROM schedule_feed WHERE game_id IS NOT NULL)
  WHERE rn = 1)"""

# The games table of seasons 2010-2023.
GAMES_CTE = LATEST_DELIVERIES_CTE + f""",
games AS (
  SELECT game_id, season, week, CAST(strptime(gameday, '%Y-%m-%d') AS TIMESTAMP) AS gameday,
         home_team, away_team, {_nn('home_score')} AS home_score, {_nn('away_score')} AS away_score,
         CASE WHEN {_nn('home_score')} IS NOT NULL AND {_nn('away_score')} IS NOT NULL
              THEN CAST({_nn('home_score')} > {_nn('away_score')} AS INTEGER) END AS home_win,
         CASE WHEN {_nn('home_score')} IS NOT NULL AND {_nn('away_score')} IS NOT NULL
              THEN CAST(trunc({_nn('home_score')} + {_nn('away_score')}) AS INTEGER) END AS total_points,
         {_nn('result')} AS result, {_nn('spread_line')} AS spread_line, {_nn('total_line')} AS total_line,
         {_nn('home_moneyline')} AS home_moneyline, {_nn('away_moneyline')} AS away_moneyline, league
  FROM latest WHERE season BETWEEN 2010 AND 2023)"""

_THRESHOLD = "(CASE WHEN season >= 2021 THEN 19 ELSE 18 END)"

# Completed regular-season and postseason games with the chronological index.
BASE_CTE = GAMES_CTE + f""",
flagged AS (
  SELECT *, coalesce(week >= 1 AND week < {_THRESHOLD}, false) AS is_regular_season,
         coalesce(week >= {_THRESHOLD}, false) AS is_postseason
  FROM games WHERE home_score IS NOT NULL AND away_score IS NOT NULL),
base AS (
  SELECT game_id, season, week, gameday,
         row_number() OVER (ORDER BY gameday NULLS LAST, season NULLS LAST, week NULLS LAST, game_id NULLS LAST) - 1
           AS game_index,
         home_team, away_team, home_score, away_score, home_win, total_points, spread_line, total_line,
         home_moneyline, away_moneyline, league, is_regular_season, is_postseason
  FROM flagged WHERE is_regular_season OR is_postseason)"""

_IMPLIED = ("CASE WHEN team_moneyline < 0 THEN -team_moneyline / (-team_moneyline + 100.0) "
            "WHEN team_moneyline IS NOT NULL THEN 100.0 / (team_moneyline + 100.0) END")

# Two rows per base game.
TEAM_GAMES_CTE = BASE_CTE + f""",
sides AS (
  SELECT game_id, season, game_index, gameday, home_team AS team, away_team AS opponent, true AS is_home,
         home_score AS points_for, away_score AS points_against, home_win AS team_win,
         home_moneyline AS team_moneyline, spread_line AS spread_from_team, total_points, total_line
  FROM base
  UNION ALL
  SELECT game_id, season, game_index, gameday, away_team, home_team, false, away_score, home_score,
         1 - home_win, away_moneyline, -spread_line, total_points, total_line
  FROM base),
team_games AS (
  SELECT game_id, season, game_index, gameday, team, opponent, is_home, points_for, points_against,
         points_for - points_against AS point_diff, team_win, team_moneyline, {_IMPLIED} AS implied_prob_ml,
         spread_from_team, points_for - points_against + spread_from_team AS ats_margin,
         CAST(coalesce(points_for - points_against + spread_from_team > 0, false) AS DOUBLE) AS covered_spread,
         total_points - total_line AS total_vs_line
  FROM sides)"""

# Each (game_id, play_id) once, earliest arrival first.
DISTINCT_PLAYS_CTE = """
distinct_plays AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, play_id ORDER BY ingested_at) AS rn FROM play_feed)
  WHERE rn = 1)"""

CLEAN_PLAYS_BODY = f"""
  SELECT game_id, play_id, season, posteam, defteam, {_nn('epa')} AS epa,
         {_truthy('pass')} OR coalesce(play_type = 'pass', false) AS is_pass,
         {_truthy('rush')} OR coalesce(play_type = 'run', false) AS is_rush,
         (({_truthy('pass')} OR coalesce(play_type = 'pass', false))
            AND coalesce({_nn('yards_gained')}, 0) >= 15)
         OR (({_truthy('rush')} OR coalesce(play_type = 'run', false))
            AND coalesce({_nn('yards_gained')}, 0) >= 10) AS is_explosive,
         {_nn('success')} AS success
  FROM distinct_plays
  WHERE {_nn('epa')} IS NOT NULL AND posteam IS NOT NULL AND defteam IS NOT NULL"""

CLEAN_PLAYS_CTE = DISTINCT_PLAYS_CTE + ",\nclean AS (" + CLEAN_PLAYS_BODY + ")"


def _efficiency_cte(source: str) -> str:
    return f""",
roles AS (
  SELECT season, game_id, posteam AS team, true AS off, epa, success, is_pass, is_rush, is_explosive FROM {source}
  UNION ALL
  SELECT season, game_id, defteam, false, epa, success, is_pass, is_rush, is_explosive FROM {source}),
eff_raw AS (
  SELECT season, game_id, team,
         count(*) FILTER (WHERE off) AS plays_off,
         avg(epa) FILTER (WHERE off) AS off_epa_per_play,
         avg(success) FILTER (WHERE off) AS off_success_rate,
         avg(CAST(is_explosive AS DOUBLE)) FILTER (WHERE off) AS off_explosive_play_rate,
         avg(CAST(is_pass AS DOUBLE)) FILTER (WHERE off) AS off_pass_rate,
         avg(CAST(is_rush AS DOUBLE)) FILTER (WHERE off) AS off_rush_rate,
         avg(epa) FILTER (WHERE off AND is_pass) AS op, avg(epa) FILTER (WHERE off AND is_rush) AS orr,
         count(*) FILTER (WHERE NOT off) AS plays_def,
         avg(epa) FILTER (WHERE NOT off) AS def_epa_per_play_allowed,
         avg(success) FILTER (WHERE NOT off) AS def_success_rate_allowed,
         avg(CAST(is_explosive AS DOUBLE)) FILTER (WHERE NOT off) AS def_explosive_play_rate_allowed,
         avg(epa) FILTER (WHERE NOT off AND is_pass) AS dp, avg(epa) FILTER (WHERE NOT off AND is_rush) AS dr
  FROM roles GROUP BY season, game_id, team),
efficiency AS (
  SELECT season, game_id, team, plays_off, off_epa_per_play, off_success_rate, off_explosive_play_rate,
         off_pass_rate, off_rush_rate,
         CASE WHEN plays_off > 0 THEN coalesce(op, 0.0) END AS off_pass_epa_per_play,
         CASE WHEN plays_off > 0 THEN coalesce(orr, 0.0) END AS off_rush_epa_per_play,
         plays_def, def_epa_per_play_allowed, def_success_rate_allowed, def_explosive_play_rate_allowed,
         CASE WHEN plays_def > 0 THEN coalesce(dp, 0.0) END AS def_pass_epa_per_play_allowed,
         CASE WHEN plays_def > 0 THEN coalesce(dr, 0.0) END AS def_rush_epa_per_play_allowed,
         true AS pbp_coverage_flag
  FROM eff_raw)"""


# Team efficiency for the seasons of the base games, attached to the team rows.
ATTACHED_CTE = TEAM_GAMES_CTE + "," + DISTINCT_PLAYS_CTE + f""",
season_plays AS (
  SELECT * FROM distinct_plays WHERE season IN (SELECT DISTINCT season FROM base WHERE season IS NOT NULL)),
clean AS ({CLEAN_PLAYS_BODY.replace('FROM distinct_plays', 'FROM season_plays')})""" + _efficiency_cte("clean") + """,
attached AS (
  SELECT t.*, e.plays_off, e.off_epa_per_play, e.off_success_rate, e.off_explosive_play_rate, e.off_pass_rate,
         e.off_rush_rate, e.off_pass_epa_per_play, e.off_rush_epa_per_play, e.plays_def,
         e.def_epa_per_play_allowed, e.def_success_rate_allowed, e.def_explosive_play_rate_allowed,
         e.def_pass_epa_per_play_allowed, e.def_rush_epa_per_play_allowed,
         coalesce(e.pbp_coverage_flag, false) AS pbp_coverage_flag
  FROM team_games t LEFT JOIN efficiency e USING (season, game_id, team))"""

_ZCOLS = ("off_epa_per_play", "off_pass_epa_per_play", "off_rush_epa_per_play", "def_epa_per_play_allowed",
          "def_pass_epa_per_play_allowed", "def_rush_epa_per_play_allowed")

ZSCORED_CTE = ATTACHED_CTE + """,
zstats AS (SELECT season, """ + ", ".join(
    f"avg({c}) AS m_{i}, stddev_pop({c}) AS s_{i}" for i, c in enumerate(_ZCOLS)) + """ FROM attached GROUP BY season),
zscored AS (SELECT a.*, """ + ", ".join(
    f"(a.{c} - z.m_{i}) / (z.s_{i} + 1e-8) AS {c}_z" for i, c in enumerate(_ZCOLS)) + """
  FROM attached a LEFT JOIN zstats z USING (season))"""


def _window(n: int) -> str:
    return f"(PARTITION BY team, season ORDER BY game_index ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"


def _rolling(col: str, n: int, stat: str = "avg", min_periods: int = 1, name: str | None = None) -> str:
    fn = {"mean": "avg", "sum": "sum", "std": "stddev_samp", "min": "min", "max": "max"}.get(stat, stat)
    out = name or f"{col}_rolling_{stat}_{n}"
    return f"CASE WHEN count({col}) OVER {_window(n)} >= {min_periods} THEN {fn}({col}) OVER {_window(n)} END AS {out}"


_PRIOR = "(PARTITION BY team, season ORDER BY game_index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_ORDERED = "(PARTITION BY team, season ORDER BY game_index)"


def _flags_cte() -> str:
    return """
sched AS (
  SELECT *, date_diff('day', lag(gameday) OVER """ + _ORDERED + """, gameday) AS days_since_last_game,
         row_number() OVER """ + _ORDERED + """ - 1 AS games_played_season_to_date,
         avg(team_win) OVER """ + _PRIOR + """ AS season_win_pct_to_date
  FROM team_games)"""


_FORM_ORDER = [("points_for", "mean", None), ("points_for", "sum", None), ("points_against", "mean", None),
               ("points_against", "sum", None), ("point_diff", "mean", None), ("ats_margin", "mean", None),
               ("total_vs_line", "mean", None), ("team_win", "mean", "team_win_rate"),
               ("covered_spread", "mean", "covered_spread_rate")]


def _form_exprs(windows=(3, 5, 8)) -> list[str]:
    out = []
    for n in windows:
        for col, stat, prefix in _FORM_ORDER:
            out.append(_rolling(col, n, stat, 1, f"{prefix or col}_rolling_{stat}_{n}"))
    return out


_EFF_FORM = ("off_epa_per_play", "off_success_rate", "def_epa_per_play_allowed", "def_success_rate_allowed")


def _masked(col: str, n: int) -> str:
    expr = _rolling(col, n, "mean", 1, "x").rsplit(" AS ", 1)[0]
    if "epa" in col:
        expr = f"CASE WHEN row_number() OVER {_ORDERED} - 1 >= 3 THEN {expr} END"
    return f"{expr} AS {col}_rolling_mean_{n}"


def _report_sql(rules: list[tuple[str, str, str]], source: str) -> str:
    parts = [f"SELECT '{check}' AS \"check\", '{column}' AS \"column\", CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) "
             f"AS violations FROM {source}" for check, column, cond in rules]
    return "SELECT \"check\", \"column\", violations, violations = 0 AS passed FROM (" + " UNION ALL ".join(parts) + ")"


_NULL_RULES = [("not_null", c, f"{c} IS NULL") for c in ("game_id", "season", "week", "gameday", "home_team",
                                                            "away_team")]
_WEEK_RULES = [("week_range", "week", "NOT coalesce(week BETWEEN 0 AND 22, false)")]
_SCORE_RULES = [r for c in ("home_score", "away_score") for r in (
    ("non_negative", c, f"NOT coalesce({c} >= 0, false)"), ("integer", c, f"coalesce({c} - floor({c}) >= 1e-6, false)"))]
_TARGET_RULES = [
    ("consistent", "result", "result IS DISTINCT FROM home_score - away_score"),
    ("consistent", "home_win", "home_win IS DISTINCT FROM (CASE WHEN home_score IS NOT NULL AND away_score IS NOT NULL "
                               "THEN CAST(home_score > away_score AS INTEGER) END)"),
    ("consistent", "total_points", "total_points IS DISTINCT FROM (CASE WHEN home_score IS NOT NULL AND away_score "
                                   "IS NOT NULL THEN CAST(trunc(home_score + away_score) AS INTEGER) END)"),
]
_MARKET_RULES = [
    ("range", "spread_line", "coalesce(abs(spread_line) >= 35, false)"),
    ("range", "total_line", "coalesce(NOT (total_line BETWEEN 20 AND 80), false)"),
    ("range", "home_moneyline", "NOT coalesce(abs(home_moneyline) <= 3000, false)"),
    ("range", "away_moneyline", "NOT coalesce(abs(away_moneyline) <= 3000, false)"),
]
_FUTURE_RULES = [("future_result", "gameday", "home_score IS NOT NULL AND away_score IS NOT NULL AND NOT "
                                              "coalesce(gameday <= TIMESTAMP '2024-01-20 00:00:00', false)")]

_TEAM_KEY = "game_id, team, is_home"


LATEST_GAME_DELIVERIES_SQL = "WITH " + LATEST_DELIVERIES_CTE + """
SELECT game_id, season, game_type, week, gameday, away_team, away_score, home_team, home_score, result,
   spread_line, total_line, home_moneyline, away_moneyline, league, catalog_id, updated_at FROM latest"""
GAME_OUTCOMES_SQL = "WITH " + GAMES_CTE.replace("WHERE season BETWEEN 2010 AND 2023", "") + """
SELECT game_id, home_win, total_points FROM games"""
IMPLIED_PROBABILITY_SQL = "WITH " + GAMES_CTE.replace("WHERE season BETWEEN 2010 AND 2023", "") + """,
sides AS (SELECT game_id, 'home' AS side, home_moneyline AS team_moneyline FROM games
      UNION ALL SELECT game_id, 'away', away_moneyline FROM games)
SELECT game_id, side, team_moneyline AS odds, """ + _IMPLIED + " AS implied_prob FROM sides"
LOAD_GAMES_SQL = "WITH " + GAMES_CTE + "\nSELECT * FROM games"
BASE_GAMES_SQL = "WITH " + BASE_CTE + "\nSELECT * FROM base"
FIRST_GAMES_SQL = "WITH " + BASE_CTE + """
SELECT game_index, game_id, home_team, away_team, home_win FROM base ORDER BY game_index LIMIT 20"""
SEASON_SPLITS_SQL = "WITH " + BASE_CTE + """
SELECT game_id, season, game_index,
   CASE WHEN season BETWEEN 2010 AND 2019 THEN 'train' WHEN season IN (2020, 2021) THEN 'validation'
        ELSE 'test' END AS split
FROM base WHERE season BETWEEN 2010 AND 2023"""
WRITE_STAGE_SQL = "WITH " + BASE_CTE + "\nSELECT game_id, season, game_index FROM base"
MODEL_TARGETS_SQL = "WITH " + BASE_CTE + """
SELECT game_id, home_win AS target_home_win, total_points AS target_total_points,
   CAST(coalesce(total_points > total_line, false) AS INTEGER) AS target_total_over FROM base"""
SEASON_FLAGS_BY_TYPE_SQL = "WITH " + LATEST_DELIVERIES_CTE + f"""
SELECT game_id, coalesce(upper(game_type) = 'REG', false) AS is_regular_season,
   coalesce(upper(game_type) IN ('POST', 'WC', 'DIV', 'CON', 'SB'), false) AS is_postseason,
   coalesce(week >= 1 AND week < {_THRESHOLD}, false) AS week_regular,
   coalesce(week >= {_THRESHOLD}, false) AS week_postseason
FROM latest"""
SEASON_TYPE_COUNTS_SQL = "WITH " + GAMES_CTE + f""",
flags AS (SELECT coalesce(week >= 1 AND week < {_THRESHOLD}, false) AS r, coalesce(week >= {_THRESHOLD}, false) AS p
      FROM games),
vals AS (SELECT 'is_regular_season' AS "column", CAST(r AS VARCHAR) AS value FROM flags
     UNION ALL SELECT 'is_postseason', CAST(p AS VARCHAR) FROM flags)
SELECT "column", value, count(*) AS rows, count(*) / (SELECT count(*) FROM games) AS share
FROM vals GROUP BY "column", value"""
CHECK_DUPLICATES_SQL = """
SELECT 'duplicate_key' AS "check", 'game_id' AS "column", CAST(coalesce(sum(n), 0) AS BIGINT) AS violations,
   coalesce(sum(n), 0) = 0 AS passed
FROM (SELECT game_id, count(*) AS n FROM schedule_feed WHERE game_id IS NOT NULL GROUP BY game_id HAVING count(*) > 1)"""
CHECK_NULLS_SQL = _report_sql(_NULL_RULES, "schedule_feed")
CHECK_WEEK_RANGE_SQL = "WITH " + GAMES_CTE + "\n" + _report_sql(_WEEK_RULES, "games")
CHECK_SCORES_SQL = "WITH " + GAMES_CTE + "\n" + _report_sql(_SCORE_RULES, "games")
CHECK_TARGETS_SQL = "WITH " + GAMES_CTE + "\n" + _report_sql(_TARGET_RULES, "games")
CHECK_MARKETS_SQL = "WITH " + GAMES_CTE + "\n" + _report_sql(_MARKET_RULES, "games")
CHECK_FUTURE_RESULTS_SQL = "WITH " + GAMES_CTE + "\n" + _report_sql(_FUTURE_RULES, "games")
DATA_QUALITY_REPORT_SQL = "WITH " + GAMES_CTE + "\n" + _report_sql(
    _NULL_RULES + _WEEK_RULES + _SCORE_RULES + _TARGET_RULES + _MARKET_RULES + _FUTURE_RULES, "games")
CHECK_GAMES_PER_WEEK_SQL = "WITH " + GAMES_CTE + """
SELECT league, season, week, count(*) AS games FROM games GROUP BY league, season, week HAVING count(*) > 20"""
TEAM_GAMES_SQL = "WITH " + TEAM_GAMES_CTE + """
SELECT game_id, season, game_index, team, opponent, is_home, points_for, points_against, point_diff, team_win,
   team_moneyline, implied_prob_ml, spread_from_team, ats_margin, covered_spread, total_vs_line FROM team_games"""
REST_AND_SCHEDULE_SQL = "WITH " + TEAM_GAMES_CTE + "," + _flags_cte() + f"""
SELECT {_TEAM_KEY}, days_since_last_game, games_played_season_to_date,
   CAST(coalesce(days_since_last_game <= 4, false) AS DOUBLE) AS is_short_week,
   CAST(coalesce(days_since_last_game >= 10, false) AS DOUBLE) AS is_long_rest,
   CAST(coalesce(days_since_last_game >= 13, false) AS DOUBLE) AS coming_off_bye
FROM sched"""
SEASON_WIN_PCT_SQL = "WITH " + TEAM_GAMES_CTE + "," + _flags_cte() + f"""
SELECT {_TEAM_KEY}, season_win_pct_to_date FROM sched"""
ROLLING_FEATURES_SQL = "WITH " + TEAM_GAMES_CTE + f"""
SELECT {_TEAM_KEY}, """ + ", ".join(_rolling("points_for", 3, s) for s in ("mean", "sum", "std", "min", "max")) + """
FROM team_games"""
TEAM_FORM_SQL = "WITH " + TEAM_GAMES_CTE + f"\nSELECT {_TEAM_KEY}, " + ", ".join(_form_exprs()) + " FROM team_games"
HOME_MARGIN_FORM_DIFF_SQL = "WITH " + TEAM_GAMES_CTE + """,
form AS (SELECT game_id, is_home, """ + _rolling("point_diff", 3, "mean") + """ FROM team_games)
SELECT b.game_id, b.home_team, b.away_team,
   h.point_diff_rolling_mean_3 - a.point_diff_rolling_mean_3 AS diff_point_diff_rolling_mean_3
FROM base b JOIN form h ON h.game_id = b.game_id AND h.is_home JOIN form a ON a.game_id = b.game_id AND NOT a.is_home"""
SCAN_SCHEDULES_SQL = """
SELECT * FROM schedule_feed WHERE season BETWEEN 2020 AND 2023"""
SCAN_PLAYS_SQL = """
SELECT game_id, play_id, season, posteam, defteam, play_type, pass, rush, yards_gained, epa, success, ingested_at
FROM play_feed WHERE season BETWEEN 2015 AND 2023"""
SCAN_TEAM_STATS_SQL = """
SELECT season, week, team, season_type, opponent_team, passing_yards, rushing_yards
FROM team_week_stats WHERE season BETWEEN 2020 AND 2023"""
CLEAN_PLAYS_SQL = "WITH " + CLEAN_PLAYS_CTE + "\nSELECT * FROM clean"
OFFENSE_EFFICIENCY_SQL = "WITH " + CLEAN_PLAYS_CTE + """
SELECT season, game_id, posteam AS team, count(*) AS plays_off, avg(epa) AS off_epa_per_play,
   avg(success) AS off_success_rate, avg(CAST(is_explosive AS DOUBLE)) AS off_explosive_play_rate,
   avg(CAST(is_pass AS DOUBLE)) AS off_pass_rate, avg(CAST(is_rush AS DOUBLE)) AS off_rush_rate,
   coalesce(avg(epa) FILTER (WHERE is_pass), 0.0) AS off_pass_epa_per_play,
   coalesce(avg(epa) FILTER (WHERE is_rush), 0.0) AS off_rush_epa_per_play
FROM clean GROUP BY season, game_id, posteam"""
DEFENSE_EFFICIENCY_SQL = "WITH " + CLEAN_PLAYS_CTE + """
SELECT season, game_id, defteam AS team, count(*) AS plays_def, avg(epa) AS def_epa_per_play_allowed,
   avg(success) AS def_success_rate_allowed, avg(CAST(is_explosive AS DOUBLE)) AS def_explosive_play_rate_allowed,
   coalesce(avg(epa) FILTER (WHERE is_pass), 0.0) AS def_pass_epa_per_play_allowed,
   coalesce(avg(epa) FILTER (WHERE is_rush), 0.0) AS def_rush_epa_per_play_allowed
FROM clean GROUP BY season, game_id, defteam"""
PLAYS_FOR_GAME_SEASONS_SQL = "WITH " + BASE_CTE + """
SELECT game_id, play_id, season, ingested_at FROM play_feed
WHERE season IN (SELECT DISTINCT season FROM base WHERE season IS NOT NULL)"""
TEAM_EFFICIENCY_SQL = "WITH " + ATTACHED_CTE + "\nSELECT * FROM efficiency"
ATTACH_EFFICIENCY_SQL = "WITH " + ATTACHED_CTE + f"""
SELECT {_TEAM_KEY}, plays_off, plays_def, off_epa_per_play, def_epa_per_play_allowed, pbp_coverage_flag FROM attached"""
TEAM_WEEK_PLAY_VOLUME_SQL = "WITH " + DISTINCT_PLAYS_CTE + f"""
SELECT season, week, posteam AS team, count(*) AS plays,
   count(*) FILTER (WHERE play_type = 'pass') AS pass_plays, count(*) FILTER (WHERE play_type = 'run') AS rush_plays,
   sum({_nn('epa')}) AS epa_sum
FROM distinct_plays WHERE posteam IS NOT NULL GROUP BY season, week, posteam"""
EFFICIENCY_FORM_SQL = "WITH " + ATTACHED_CTE.replace("FROM team_games t LEFT", "FROM team_games t LEFT") + f"""
SELECT {_TEAM_KEY}, """ + ", ".join(_masked(c, n) for n in (3, 5) for c in _EFF_FORM) + " FROM attached"
EFFICIENCY_DIFFS_SQL = "WITH " + ATTACHED_CTE + """,
form AS (SELECT game_id, is_home, """ + ", ".join(_masked(c, n) for n in (3, 5) for c in _EFF_FORM) + """ FROM attached)
SELECT b.game_id, """ + ", ".join(
    f"h.{c}_rolling_mean_{n} - a.{c}_rolling_mean_{n} AS diff_{c}_rolling_mean_{n}"
    for c in ("off_epa_per_play", "def_epa_per_play_allowed", "off_success_rate", "def_success_rate_allowed")
    for n in (3, 5)) + """
FROM base b JOIN form h ON h.game_id = b.game_id AND h.is_home JOIN form a ON a.game_id = b.game_id AND NOT a.is_home"""
PLAY_COVERAGE_SQL = "WITH " + ATTACHED_CTE + """
SELECT b.game_id, coalesce(h.pbp_coverage_flag, false) AS home_pbp_coverage,
   coalesce(a.pbp_coverage_flag, false) AS away_pbp_coverage,
   coalesce(h.pbp_coverage_flag, false) AND coalesce(a.pbp_coverage_flag, false) AS both_teams_have_pbp
FROM base b LEFT JOIN attached h ON h.game_id = b.game_id AND h.is_home
LEFT JOIN attached a ON a.game_id = b.game_id AND NOT a.is_home"""
SEASON_ZSCORE_SQL = "WITH " + ZSCORED_CTE + f"\nSELECT {_TEAM_KEY}, " + ", ".join(f"{c}_z" for c in _ZCOLS) + " FROM zscored"
ZSCORE_FORM_SQL = "WITH " + ZSCORED_CTE + f"\nSELECT {_TEAM_KEY}, " + ", ".join(
    _masked(c, 3) for c in ("off_epa_per_play_z", "def_epa_per_play_allowed_z")) + " FROM zscored"
FEATURE_SUMMARY_SQL = "WITH " + ATTACHED_CTE + """,
vals AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c} AS value FROM efficiency WHERE {c} IS NOT NULL"
    for c in ("off_epa_per_play", "off_success_rate", "def_epa_per_play_allowed", "def_success_rate_allowed")) + """)
SELECT "column", count(*) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
   quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
   max(value) AS max
FROM vals GROUP BY "column\""""
FEATURE_SUMMARY_BY_SEASON_SQL = "WITH " + ZSCORED_CTE + """,
vals AS (""" + " UNION ALL ".join(
    f"SELECT season, '{c}' AS \"column\", {c} AS value FROM zscored WHERE {c} IS NOT NULL"
    for c in ("off_epa_per_play", "def_epa_per_play_allowed", "off_epa_per_play_z",
              "def_epa_per_play_allowed_z")) + """)
SELECT season, "column", count(*) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
   quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
   max(value) AS max
FROM vals GROUP BY season, "column\""""
ROLLING_TEAM_WEEK_STATS_SQL = """
WITH stats AS (SELECT DISTINCT * FROM team_week_stats)
SELECT season, week, team, opponent_team, """ + ", ".join(
    f"CASE WHEN count({c}) OVER w >= 2 THEN {fn}({c}) OVER w END AS {c}_rolling_{stat}_4"
    for c, fn, stat in (("passing_yards", "avg", "mean"), ("passing_yards", "max", "max"),
                        ("rushing_yards", "avg", "mean"))) + """
FROM stats
WINDOW w AS (PARTITION BY team, season ORDER BY week NULLS LAST, opponent_team NULLS LAST, passing_yards NULLS LAST,
         rushing_yards NULLS LAST ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)"""


def _elo_cte(source: str, name: str) -> str:
    """Pre-game Elo of the games of ``source`` as ``name(game_id, home_elo_pre, away_elo_pre)``.

    A recursive walk through each season in game_index order, carrying a map of
    the season's ratings: base 1500, k 20, home advantage 55, no carry-over.
    """
    expected = "1.0 / (1.0 + pow(10.0, -((h + 55.0) - a) / 400.0))"
    return f""",
{name}_ordered AS (
  SELECT game_id, season, home_team, away_team, home_win,
         row_number() OVER (PARTITION BY season ORDER BY game_index) AS step
  FROM {source}),
{name}_steps AS (
  SELECT season, CAST(0 AS BIGINT) AS step, CAST(NULL AS VARCHAR) AS game_id, CAST(NULL AS DOUBLE) AS home_elo_pre,
         CAST(NULL AS DOUBLE) AS away_elo_pre, CAST(MAP([], []) AS MAP(VARCHAR, DOUBLE)) AS ratings
  FROM (SELECT DISTINCT season FROM {source})
  UNION ALL
  SELECT season, step, game_id, h, a,
         map_concat(ratings, MAP([home_team, away_team],
                                 [h + 20.0 * (home_win - {expected}), a - 20.0 * (home_win - {expected})]))
  FROM (SELECT e.season, o.step, o.game_id, o.home_team, o.away_team, o.home_win, e.ratings,
               coalesce(e.ratings[o.home_team], 1500.0) AS h, coalesce(e.ratings[o.away_team], 1500.0) AS a
        FROM {name}_steps e JOIN {name}_ordered o ON o.season = e.season AND o.step = e.step + 1)),
{name} AS (SELECT game_id, home_elo_pre, away_elo_pre FROM {name}_steps WHERE step > 0)"""


ELO_RATINGS_SQL = "WITH RECURSIVE " + BASE_CTE + _elo_cte("base", "elo") + """
SELECT b.game_id, b.season, b.game_index, e.home_elo_pre, e.away_elo_pre FROM base b JOIN elo e USING (game_id)"""

TEAM_ELO_SQL = "WITH RECURSIVE " + BASE_CTE + _elo_cte("base", "elo") + """
SELECT b.game_id, b.home_team AS team, true AS is_home, e.home_elo_pre AS elo, e.away_elo_pre AS opponent_elo,
       e.home_elo_pre - e.away_elo_pre AS elo_diff
FROM base b JOIN elo e USING (game_id)
UNION ALL
SELECT b.game_id, b.away_team, false, e.away_elo_pre, e.home_elo_pre, e.away_elo_pre - e.home_elo_pre
FROM base b JOIN elo e USING (game_id)"""

_MATCHUP_ROLLING = [("points_for", "points_for"), ("point_diff", "point_diff"), ("ats_margin", "ats_margin"),
                    ("covered_spread", "covered_spread_rate")]
_MATCHUP_SCALARS = ("season_win_pct_to_date", "days_since_last_game", "games_played_season_to_date",
                    "implied_prob_ml", "elo")

MATCHUP_DIFFS_SQL = "WITH RECURSIVE " + TEAM_GAMES_CTE + _elo_cte("base", "elo") + "," + _flags_cte() + """,
feats AS (
  SELECT s.game_id, s.is_home, """ + ", ".join(
    _rolling(col, n, "mean", 1, f"{name}_rolling_mean_{n}") for col, name in _MATCHUP_ROLLING for n in (3, 5)) + """,
         s.season_win_pct_to_date, s.days_since_last_game, s.games_played_season_to_date, s.implied_prob_ml,
         CASE WHEN s.is_home THEN e.home_elo_pre ELSE e.away_elo_pre END AS elo
  FROM sched s JOIN elo e USING (game_id))
SELECT b.game_id, """ + ", ".join(
    [f"CAST(h.{name}_rolling_mean_{n} - a.{name}_rolling_mean_{n} AS DOUBLE) AS diff_{name}_rolling_mean_{n}"
     for _, name in _MATCHUP_ROLLING for n in (3, 5)]
    + [f"CAST(h.{c} - a.{c} AS DOUBLE) AS diff_{c}" for c in _MATCHUP_SCALARS]) + """
FROM base b JOIN feats h ON h.game_id = b.game_id AND h.is_home JOIN feats a ON a.game_id = b.game_id AND NOT a.is_home"""

REGULAR_SEASON_FORM_SQL = "WITH RECURSIVE " + BASE_CTE + """,
regular AS (SELECT * FROM base WHERE is_regular_season)""" + _elo_cte("regular", "elo") + """,
regular_sides AS (
  SELECT game_id, season, game_index, true AS is_home, home_team AS team, home_score - away_score AS point_diff
  FROM regular
  UNION ALL
  SELECT game_id, season, game_index, false, away_team, away_score - home_score FROM regular),
form AS (SELECT game_id, is_home, """ + _rolling("point_diff", 3, "mean") + """ FROM regular_sides)
SELECT b.game_id, b.is_postseason, e.home_elo_pre, e.away_elo_pre,
       h.point_diff_rolling_mean_3 AS home_point_diff_rolling_mean_3,
       a.point_diff_rolling_mean_3 AS away_point_diff_rolling_mean_3
FROM base b LEFT JOIN elo e USING (game_id)
LEFT JOIN form h ON h.game_id = b.game_id AND h.is_home
LEFT JOIN form a ON a.game_id = b.game_id AND NOT a.is_home"""


# The streamed games table ends as the latest delivery of each game.
STREAM_LATEST_GAMES_SQL = "WITH " + LATEST_DELIVERIES_CTE + """
SELECT game_id, home_score, away_score, spread_line, total_line, updated_at FROM latest"""

STREAM_GAME_PLAY_COUNTS_SQL = """
SELECT game_id, posteam AS team, count(DISTINCT play_id) AS plays, max(play_id) AS last_play_id,
       min(ingested_at) AS first_ingested_at
FROM play_feed WHERE posteam IS NOT NULL GROUP BY game_id, posteam"""

# After the whole feed has streamed in, the table equals the batch efficiency.
STREAM_TEAM_EFFICIENCY_SQL = "WITH " + ATTACHED_CTE + """
SELECT season, game_id, team, plays_off, off_epa_per_play, off_success_rate, plays_def, def_epa_per_play_allowed,
       def_success_rate_allowed
FROM efficiency"""

CHECK_SCHEMA_SQL = "WITH " + GAMES_CTE + """
SELECT 'non_empty' AS "check", '' AS "column", CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations,
       count(*) > 0 AS passed
FROM games
UNION ALL
SELECT 'required_column', c, CAST(0 AS BIGINT), true
FROM (VALUES ('game_id'), ('season'), ('week'), ('gameday'), ('home_team'), ('away_team'), ('home_score'),
             ('away_score')) AS t(c)
UNION ALL
SELECT 'gameday_type', 'gameday', CAST(0 AS BIGINT), true"""

CHECK_CHRONOLOGY_SQL = "WITH " + BASE_CTE + """,
ranked AS (
  SELECT game_index,
         row_number() OVER (ORDER BY gameday NULLS LAST, season NULLS LAST, week NULLS LAST, game_id NULLS LAST) AS r
  FROM base),
gap AS (SELECT (SELECT count(*) FROM base)
               - (SELECT count(DISTINCT game_index) FROM base WHERE game_index BETWEEN 0 AND (SELECT count(*) - 1 FROM base))
               AS v),
unsorted AS (SELECT count(*) AS v FROM ranked x JOIN ranked y ON y.game_index = x.game_index + 1 WHERE y.r < x.r)
SELECT 'gap_free' AS "check", 'game_index' AS "column", CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM gap
UNION ALL
SELECT 'sorted', 'game_index', CAST(v AS BIGINT), v = 0 FROM unsorted"""

CHECK_SPLIT_LEAKAGE_SQL = "WITH " + BASE_CTE + """,
listed(split, season) AS (
  SELECT 'train', unnest(range(2010, 2020)) UNION ALL SELECT 'validation', unnest([2020, 2021])
  UNION ALL SELECT 'test', unnest([2022, 2023])),
labelled AS (SELECT l.split, b.game_id, b.gameday FROM base b JOIN listed l USING (season)),
names(split) AS (VALUES ('train'), ('validation'), ('test')),
pairs(a, b) AS (VALUES ('train', 'validation'), ('train', 'test'), ('validation', 'test')),
ordered_pairs(a, b) AS (VALUES ('train', 'validation'), ('validation', 'test')),
spans AS (SELECT split, min(gameday) AS first_day, max(gameday) AS last_day FROM labelled GROUP BY split)
SELECT "check", "column", CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM (
  SELECT 'non_empty' AS "check", n.split AS "column",
         CASE WHEN (SELECT count(*) FROM labelled l WHERE l.split = n.split) = 0 THEN 1 ELSE 0 END AS v
  FROM names n
  UNION ALL
  SELECT 'seasons_present', n.split,
         (SELECT count(*) FROM listed l WHERE l.split = n.split
            AND NOT EXISTS (SELECT 1 FROM base b WHERE b.season = l.season))
  FROM names n
  UNION ALL
  SELECT 'shared_games', p.a || '-' || p.b,
         (SELECT count(*) FROM (SELECT game_id FROM labelled WHERE split = p.a
                                INTERSECT SELECT game_id FROM labelled WHERE split = p.b))
  FROM pairs p
  UNION ALL
  SELECT 'time_order', p.a || '-' || p.b,
         CASE WHEN coalesce((SELECT last_day FROM spans WHERE split = p.a)
                            > (SELECT first_day FROM spans WHERE split = p.b), false) THEN 1 ELSE 0 END
  FROM ordered_pairs p)"""


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL over the raw feeds."""
    return {
        "latest_game_deliveries": LATEST_GAME_DELIVERIES_SQL,
        "game_outcomes": GAME_OUTCOMES_SQL,
        "implied_probability": IMPLIED_PROBABILITY_SQL,
        "load_games": LOAD_GAMES_SQL,
        "base_games": BASE_GAMES_SQL,
        "first_games": FIRST_GAMES_SQL,
        "season_splits": SEASON_SPLITS_SQL,
        "write_stage": WRITE_STAGE_SQL,
        "model_targets": MODEL_TARGETS_SQL,
        "season_flags_by_type": SEASON_FLAGS_BY_TYPE_SQL,
        "season_type_counts": SEASON_TYPE_COUNTS_SQL,
        "check_duplicates": CHECK_DUPLICATES_SQL,
        "check_nulls": CHECK_NULLS_SQL,
        "check_week_range": CHECK_WEEK_RANGE_SQL,
        "check_scores": CHECK_SCORES_SQL,
        "check_targets": CHECK_TARGETS_SQL,
        "check_markets": CHECK_MARKETS_SQL,
        "check_future_results": CHECK_FUTURE_RESULTS_SQL,
        "data_quality_report": DATA_QUALITY_REPORT_SQL,
        "check_games_per_week": CHECK_GAMES_PER_WEEK_SQL,
        "team_games": TEAM_GAMES_SQL,
        "rest_and_schedule": REST_AND_SCHEDULE_SQL,
        "season_win_pct": SEASON_WIN_PCT_SQL,
        "rolling_features": ROLLING_FEATURES_SQL,
        "team_form": TEAM_FORM_SQL,
        "home_margin_form_diff": HOME_MARGIN_FORM_DIFF_SQL,
        "scan_schedules": SCAN_SCHEDULES_SQL,
        "scan_plays": SCAN_PLAYS_SQL,
        "scan_team_stats": SCAN_TEAM_STATS_SQL,
        "clean_plays": CLEAN_PLAYS_SQL,
        "offense_efficiency": OFFENSE_EFFICIENCY_SQL,
        "defense_efficiency": DEFENSE_EFFICIENCY_SQL,
        "plays_for_game_seasons": PLAYS_FOR_GAME_SEASONS_SQL,
        "team_efficiency": TEAM_EFFICIENCY_SQL,
        "attach_efficiency": ATTACH_EFFICIENCY_SQL,
        "team_week_play_volume": TEAM_WEEK_PLAY_VOLUME_SQL,
        "efficiency_form": EFFICIENCY_FORM_SQL,
        "efficiency_diffs": EFFICIENCY_DIFFS_SQL,
        "play_coverage": PLAY_COVERAGE_SQL,
        "season_zscore": SEASON_ZSCORE_SQL,
        "zscore_form": ZSCORE_FORM_SQL,
        "feature_summary": FEATURE_SUMMARY_SQL,
        "feature_summary_by_season": FEATURE_SUMMARY_BY_SEASON_SQL,
        "rolling_team_week_stats": ROLLING_TEAM_WEEK_STATS_SQL,
        "elo_ratings": ELO_RATINGS_SQL,
        "team_elo": TEAM_ELO_SQL,
        "matchup_diffs": MATCHUP_DIFFS_SQL,
        "regular_season_form": REGULAR_SEASON_FORM_SQL,
        "stream_latest_games": STREAM_LATEST_GAMES_SQL,
        "stream_game_play_counts": STREAM_GAME_PLAY_COUNTS_SQL,
        "stream_team_efficiency": STREAM_TEAM_EFFICIENCY_SQL,
        "check_schema": CHECK_SCHEMA_SQL,
        "check_chronology": CHECK_CHRONOLOGY_SQL,
        "check_split_leakage": CHECK_SPLIT_LEAKAGE_SQL,
    }
