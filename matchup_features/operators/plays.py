"""Play-level cleaning and per-team, per-game play efficiency.

Plays are exchanged once, by game, in the few columns that the rules read. Each
task then keeps one delivery of every play and sums its games up, so neither
step needs a further exchange. Hashing by play as well would spread a game over
all tasks, and the sums of each game would cross the network in as many pieces
as it has plays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchup_features.functions.columns import holds, nan_to_null, quoted, truthy_flag

# Per-game efficiency columns that get rolling means in the team features.
ROLLING_EFFICIENCY_COLUMNS = (
    "off_epa_per_play", "off_pass_epa_per_play", "off_rush_epa_per_play", "off_success_rate",
    "off_explosive_play_rate", "def_epa_per_play_allowed", "def_pass_epa_per_play_allowed",
    "def_rush_epa_per_play_allowed", "def_success_rate_allowed", "def_explosive_play_rate_allowed",
)

# EPA-per-play columns that can be standardised per season.
ZSCORE_COLUMNS = (
    "off_epa_per_play", "off_pass_epa_per_play", "off_rush_epa_per_play",
    "def_epa_per_play_allowed", "def_pass_epa_per_play_allowed", "def_rush_epa_per_play_allowed",
)

EFFICIENCY_KEYS = ("season", "game_id", "team")

OFFENSE_COLUMNS = (
    "plays_off", "off_epa_per_play", "off_success_rate", "off_explosive_play_rate", "off_pass_rate",
    "off_rush_rate", "off_pass_epa_per_play", "off_rush_epa_per_play",
)
DEFENSE_COLUMNS = (
    "plays_def", "def_epa_per_play_allowed", "def_success_rate_allowed", "def_explosive_play_rate_allowed",
    "def_pass_epa_per_play_allowed", "def_rush_epa_per_play_allowed",
)

CLEAN_PLAY_COLUMNS = (
    "game_id", "play_id", "season", "posteam", "defteam", "epa", "is_pass", "is_rush", "is_explosive", "success",
)


def plays_for_game_seasons(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Plays whose season is a non-null season of ``games``; not restricted by game.

    The season list is at most one row per calendar year, so broadcasting it
    is always safe; the semi-join keeps repeated plays as they are.
    """
    seasons = games.select("season").where(F.col("season").isNotNull()).distinct()
    return plays.join(F.broadcast(seasons), "season", "left_semi")


def first_arrivals(plays: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each ``(game_id, play_id)`` once: its earliest-ingested delivery.

    Re-sent plays repeat the same values, and copies with equal ``ingested_at``
    are identical, so the choice only matters for malformed feeds.
    """
    others = [c for c in columns if c not in ("game_id", "play_id")]
    order = "ingested_at" if "ingested_at" in plays.columns else None
    keep = list(dict.fromkeys(["game_id", "play_id", *others, *([order] if order else [])]))
    if order is None:
        picked = F.first(F.struct(*others))
    else:
        picked = F.min_by(F.struct(*others), F.col(order))
    # A game's plays stay together, so aggregates per game need no further exchange.
    grouped = plays.select(*keep).repartition("game_id").groupBy("game_id", "play_id").agg(picked.alias("_p"))
    return grouped.select("game_id", "play_id", *[F.col(f"_p.{c}").alias(c) for c in others])


def clean_plays(
    plays: DataFrame, explosive_pass_yards: float = 15.0, explosive_rush_yards: float = 10.0,
    deduplicate: bool = True,
) -> DataFrame:
    """Distinct valid plays with pass, rush, explosive and success flags.

    ``deduplicate=False`` is for input that already holds one row per
    ``(game_id, play_id)``, such as the streamed play table; it saves a shuffle.

    Valid means non-null ``epa`` (NaN is null), ``posteam`` and ``defteam``; kicks
    and penalties stay, so they count in every rate's denominator. A play is a
    pass if its ``pass`` flag truncates to nonzero or ``play_type`` is exactly
    ``pass`` (likewise rush and ``run``); it may be both. ``success`` is the
    delivered flag (null kept), or ``epa > 0`` when the feed has no such column.
    """
    wanted = [c for c in ("season", "posteam", "defteam", "epa", "play_type", "pass", "rush", "yards_gained",
                          "success") if c in plays.columns]
    distinct = first_arrivals(plays, ["game_id", "play_id", *wanted]) if deduplicate else plays
    epa = nan_to_null("epa")
    valid = distinct.where(epa.isNotNull() & F.col("posteam").isNotNull() & F.col("defteam").isNotNull())
    has = set(valid.columns)

    def flag(col: str, play_type: str):
        by_flag = truthy_flag(col) if col in has else F.lit(False)
        by_type = holds(F.col("play_type") == play_type) if "play_type" in has else F.lit(False)
        return by_flag | by_type

    is_pass, is_rush = flag("pass", "pass"), flag("rush", "run")
    yards = F.coalesce(nan_to_null("yards_gained"), F.lit(0.0)) if "yards_gained" in has else F.lit(0.0)
    explosive = (is_pass & (yards >= explosive_pass_yards)) | (is_rush & (yards >= explosive_rush_yards))
    if "success" in has:
        success = nan_to_null(F.col("success").cast("double"))
    else:
        success = (epa > 0).cast("double")
    return valid.select(
        "game_id", "play_id", "season", "posteam", "defteam", epa.alias("epa"),
        is_pass.alias("is_pass"), is_rush.alias("is_rush"), explosive.alias("is_explosive"),
        success.alias("success"),
    )


def _side_aggregates(is_side, prefix: str, allowed: str) -> list:
    def mean(value):
        return F.avg(F.when(is_side, value))

    pass_epa = F.avg(F.when(is_side & F.col("is_pass"), F.col("epa")))
    rush_epa = F.avg(F.when(is_side & F.col("is_rush"), F.col("epa")))
    return [
        F.count_if(is_side).alias(f"plays_{prefix}"),
        mean(F.col("epa")).alias(f"{prefix}_epa_per_play{allowed}"),
        mean(F.col("success")).alias(f"{prefix}_success_rate{allowed}"),
        mean(F.col("is_explosive").cast("double")).alias(f"{prefix}_explosive_play_rate{allowed}"),
        mean(F.col("is_pass").cast("double")).alias(f"_{prefix}_pass_rate"),
        mean(F.col("is_rush").cast("double")).alias(f"_{prefix}_rush_rate"),
        pass_epa.alias(f"_{prefix}_pass_epa"),
        rush_epa.alias(f"_{prefix}_rush_epa"),
    ]


def _subset_mean(count_col: str, mean_col: str):
    # With plays but none of the kind the mean is 0.0; with no plays at all it is null.
    return F.when(F.col(count_col) > 0, F.coalesce(F.col(mean_col), F.lit(0.0)))


def team_efficiency_from_clean(clean: DataFrame) -> DataFrame:
    """Offense and defense efficiency per (season, game_id, team) in one aggregate.

    Each play becomes an offense row for ``posteam`` and a defense row for
    ``defteam``; conditional aggregates then give both sides at once, which
    replaces a full outer join of two aggregates. The defense keeps the
    offense's EPA sign.
    """
    roles = clean.select(
        "season", "game_id", "epa", "success", "is_pass", "is_rush", "is_explosive",
        F.inline(F.array(
            F.struct(F.col("posteam").alias("team"), F.lit(True).alias("_off")),
            F.struct(F.col("defteam").alias("team"), F.lit(False).alias("_off")),
        )),
    )
    off, dfn = F.col("_off"), ~F.col("_off")
    agg = roles.groupBy(*EFFICIENCY_KEYS).agg(*_side_aggregates(off, "off", ""),
                                              *_side_aggregates(dfn, "def", "_allowed"))
    return agg.select(
        *EFFICIENCY_KEYS,
        "plays_off", "off_epa_per_play", "off_success_rate", "off_explosive_play_rate",
        F.col("_off_pass_rate").alias("off_pass_rate"), F.col("_off_rush_rate").alias("off_rush_rate"),
        _subset_mean("plays_off", "_off_pass_epa").alias("off_pass_epa_per_play"),
        _subset_mean("plays_off", "_off_rush_epa").alias("off_rush_epa_per_play"),
        "plays_def", "def_epa_per_play_allowed", "def_success_rate_allowed", "def_explosive_play_rate_allowed",
        _subset_mean("plays_def", "_def_pass_epa").alias("def_pass_epa_per_play_allowed"),
        _subset_mean("plays_def", "_def_rush_epa").alias("def_rush_epa_per_play_allowed"),
        F.lit(True).alias("pbp_coverage_flag"),
    )


def team_efficiency(
    plays: DataFrame, explosive_pass_yards: float = 15.0, explosive_rush_yards: float = 10.0,
    deduplicate: bool = True,
) -> DataFrame:
    """Per team and game: offensive and defensive efficiency from raw plays."""
    return team_efficiency_from_clean(clean_plays(plays, explosive_pass_yards, explosive_rush_yards, deduplicate))


def offense_efficiency(clean: DataFrame) -> DataFrame:
    """Offensive efficiency per (season, game_id, posteam) with at least one play."""
    is_off = F.lit(True)
    agg = clean.groupBy("season", "game_id", F.col("posteam").alias("team")).agg(*_side_aggregates(is_off, "off", ""))
    return agg.select(
        *EFFICIENCY_KEYS, "plays_off", "off_epa_per_play", "off_success_rate", "off_explosive_play_rate",
        F.col("_off_pass_rate").alias("off_pass_rate"), F.col("_off_rush_rate").alias("off_rush_rate"),
        F.coalesce("_off_pass_epa", F.lit(0.0)).alias("off_pass_epa_per_play"),
        F.coalesce("_off_rush_epa", F.lit(0.0)).alias("off_rush_epa_per_play"),
    )


def defense_efficiency(clean: DataFrame) -> DataFrame:
    """What each defense allowed per (season, game_id, defteam) with at least one play."""
    is_def = F.lit(True)
    agg = clean.groupBy("season", "game_id", F.col("defteam").alias("team")).agg(
        *_side_aggregates(is_def, "def", "_allowed")
    )
    return agg.select(
        *EFFICIENCY_KEYS, "plays_def", "def_epa_per_play_allowed", "def_success_rate_allowed",
        "def_explosive_play_rate_allowed",
        F.coalesce("_def_pass_epa", F.lit(0.0)).alias("def_pass_epa_per_play_allowed"),
        F.coalesce("_def_rush_epa", F.lit(0.0)).alias("def_rush_epa_per_play_allowed"),
    )


def attach_efficiency(team_rows: DataFrame, efficiency: DataFrame, validate: bool = True) -> DataFrame:
    """Team rows left-joined to their game's efficiency on (season, game_id, team).

    A team without plays in the game keeps null efficiency and gets
    ``pbp_coverage_flag`` false. With ``validate`` a repeated key on either side
    raises instead of silently multiplying rows.
    """
    if validate:
        from matchup_features.operators.quality import assert_unique

        assert_unique(team_rows, list(EFFICIENCY_KEYS), "team rows")
        assert_unique(efficiency, list(EFFICIENCY_KEYS), "team efficiency")
    if "pbp_coverage_flag" not in efficiency.columns:
        # A partial table without the flag: a matching row means the team has plays.
        efficiency = efficiency.withColumn("pbp_coverage_flag", F.lit(True))
    extra = [c for c in efficiency.columns if c not in EFFICIENCY_KEYS and c not in team_rows.columns]
    joined = team_rows.join(efficiency.select(*EFFICIENCY_KEYS, *extra), list(EFFICIENCY_KEYS), "left")
    ordered = [*team_rows.columns, *[c for c in extra if c != "pbp_coverage_flag"]]
    return joined.select(*ordered, F.coalesce(F.col("pbp_coverage_flag"), F.lit(False)).alias("pbp_coverage_flag"))


def season_zscore(rows: DataFrame, columns: Sequence[str] = ZSCORE_COLUMNS, eps: float = 1e-8) -> DataFrame:
    """Adds ``{col}_z = (x - season mean) / (season population std + eps)``.

    Mean and std use every non-null row of the season, later games included,
    so these columns are not leak-free. Per-season statistics are one row per
    season, so they are broadcast back rather than computed in a window that
    would put a whole season in one task.
    """
    present = [c for c in columns if c in rows.columns]
    if not present:
        return rows
    stats = rows.groupBy("season").agg(
        *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(present)],
        *[F.stddev_pop(c).alias(f"_s{i}") for i, c in enumerate(present)],
    )
    joined = rows.join(F.broadcast(stats), "season", "left")
    z = [((F.col(c) - F.col(f"_m{i}")) / (F.col(f"_s{i}") + F.lit(eps))).alias(f"{c}_z") for i, c in enumerate(present)]
    return joined.select(*rows.columns, *z)


def mask_early_epa(df: DataFrame, min_games: int = 3) -> DataFrame:
    """Nulls rolling EPA columns until the team has ``min_games`` earlier games that season.

    Only names holding both ``epa`` and ``rolling`` are masked: rolling success
    and explosive rates are not. Earlier games count whether or not they had plays.
    """
    ready = f"games_played_season_to_date >= {int(min_games)}"
    return df.selectExpr(*[
        f"CASE WHEN {ready} THEN {quoted(c)} END AS {quoted(c)}" if ("epa" in c and "rolling" in c) else quoted(c)
        for c in df.columns
    ])


def team_week_play_volume(plays: DataFrame) -> DataFrame:
    """Offensive play counts per (season, week, team) over distinct plays.

    The aggregate combines map-side, so a team with a tenth of all plays still
    sends only one partial row per task across the shuffle.
    """
    distinct = first_arrivals(plays, ["game_id", "play_id", "season", "week", "posteam", "play_type", "epa"])
    return (
        distinct.where(F.col("posteam").isNotNull())
        .groupBy("season", "week", F.col("posteam").alias("team"))
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_if(holds(F.col("play_type") == "pass")).alias("pass_plays"),
            F.count_if(holds(F.col("play_type") == "run")).alias("rush_plays"),
            F.sum(nan_to_null("epa")).alias("epa_sum"),
        )
    )
