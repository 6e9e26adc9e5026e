"""Team-game operators: outcomes, two-sided rows, play flags, per-game totals, rates, form.

Plays are reduced to team-games before anything is windowed, so the windows by team only see
two rows per game. Play-level work runs on stored plays hash-partitioned by `game_id`; every
aggregation here groups by a superset of `game_id` and so reuses that single exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.functions import flag, parse_gameday, ratio_or_zero, truncate_to_long
from downfield.operators.windows import DEFAULT_WIDTHS, trailing_means

SCORING_METRICS = ("team_score", "opponent_score", "team_score_differential")

# The twelve per-game efficiency metrics, in feature order.
EFFICIENCY_METRICS = (
    "redzone_td_pct",
    "third_down_conv_pct",
    "turnover_differential",
    "offensive_epa_per_play",
    "defensive_epa_per_play_allowed",
    "net_yards_per_play",
    "penalty_differential",
    "offensive_explosive_play_rate",
    "defensive_explosive_play_rate_allowed",
    "offensive_success_rate",
    "offensive_drive_success_rate",
    "avg_starting_field_position",
)

TEAM_ORDER = ("gameday", "game_id")

# One team can play a large share of all games, so team windows are cut by date.
TEAM_DATES = ("gameday",)


def _total_over() -> F.Column:
    return (F.when(F.col("total") > F.col("total_line"), F.lit(1.0))
             .when(F.col("total") < F.col("total_line"), F.lit(0.0))
             .otherwise(F.lit(0.5)))


def game_outcomes(games: DataFrame) -> DataFrame:
    """Score differential, its absolute value, home win flag and totals outcome per game.

    Ties and unplayed games have home_win 0; an unplayed game or a total equal to the line
    has total_over 0.5.
    """
    diff = F.col("home_score") - F.col("away_score")
    return (games.withColumn("score_differential", diff)
                 .withColumns({
                     "abs_score_differential": F.abs(F.col("score_differential")),
                     "home_win": flag(F.col("score_differential") > 0).cast("int"),
                     "total_over": _total_over(),
                 }))


TEAM_PERSPECTIVE_COLUMNS = (
    "game_id", "season", "week", "gameday", "team", "opponent", "is_home", "team_score",
    "opponent_score", "team_score_differential", "team_win", "team_rest", "total",
    "total_line", "total_over", "team_moneyline", "team_spread_line", "team_spread_odds",
    "opponent_spread_line",
)


def team_perspective(games: DataFrame) -> DataFrame:
    """Two rows per game, one from each side, in one pass over the games.

    The away row swaps teams and scores, negates differential and spread line, and has
    team_win = 1 - home team_win, so ties and unplayed games count as away wins. Each side
    keeps its own rest days and prices; the away row also carries the home spread line.
    """
    g = game_outcomes(games)
    diff = F.col("score_differential")
    home_win = F.col("home_win")
    dbl_null = F.lit(None).cast("double")
    home = F.struct(
        F.col("home_team").alias("team"), F.col("away_team").alias("opponent"),
        F.lit(1).alias("is_home"), F.col("home_score").alias("team_score"),
        F.col("away_score").alias("opponent_score"), diff.alias("team_score_differential"),
        home_win.alias("team_win"), F.col("home_rest").alias("team_rest"),
        F.col("home_moneyline").alias("team_moneyline"),
        F.col("spread_line").alias("team_spread_line"),
        F.col("home_spread_odds").alias("team_spread_odds"),
        dbl_null.alias("opponent_spread_line"))
    away = F.struct(
        F.col("away_team").alias("team"), F.col("home_team").alias("opponent"),
        F.lit(0).alias("is_home"), F.col("away_score").alias("team_score"),
        F.col("home_score").alias("opponent_score"), (-diff).alias("team_score_differential"),
        (F.lit(1) - home_win).alias("team_win"), F.col("away_rest").alias("team_rest"),
        F.col("away_moneyline").alias("team_moneyline"),
        (-F.col("spread_line")).alias("team_spread_line"),
        F.col("away_spread_odds").alias("team_spread_odds"),
        F.col("spread_line").alias("opponent_spread_line"))
    rows = g.select("game_id", "season", "week", parse_gameday("gameday").alias("gameday"),
                    "total", "total_line", "total_over",
                    F.inline(F.array(home, away)))
    return rows.select(*TEAM_PERSPECTIVE_COLUMNS)


def team_scoring_form(team_rows: DataFrame, widths: Sequence[int] = DEFAULT_WIDTHS) -> DataFrame:
    """Trailing points for, against and margin over each team's previous games."""
    return trailing_means(team_rows, ["team"], list(TEAM_ORDER), SCORING_METRICS, widths,
                          split_on=TEAM_DATES)


def play_flags(plays: DataFrame) -> DataFrame:
    """Red-zone, third-down, explosive, turnover and success flags of every play.

    Flags are never NULL: a comparison with a missing value is false. Missing yards gained
    count as 0. Play types are matched exactly.
    """
    yards = F.coalesce(F.col("yards_gained"), F.lit(0.0))
    pass_or_run = F.col("play_type").isin("pass", "run")
    redzone = flag(pass_or_run & (F.col("yardline_100") <= 20))
    third = flag(F.col("down") == 3)
    return plays.withColumns({
        "is_redzone_attempt": redzone,
        "is_redzone_td": redzone & flag(F.col("touchdown") == 1),
        "is_third_down_attempt": third,
        "is_third_down_conversion": third & flag(F.col("first_down") == 1),
        "is_explosive_play": flag(((F.col("play_type") == "run") & (yards >= 10))
                                  | ((F.col("play_type") == "pass") & (yards >= 20))),
        "turnover_committed": flag((F.col("interception") == 1)
                                   | (F.col("fumble_lost") == 1)),
        "is_success": flag(((F.col("down") == 1) & (yards >= 0.4 * F.col("ydstogo")))
                           | ((F.col("down") == 2) & (yards >= 0.6 * F.col("ydstogo")))
                           | (F.col("down").isin(3, 4) & (F.col("first_down") == 1))
                           ).cast("int"),
    })


def offense_by_game(plays: DataFrame) -> DataFrame:
    """Offensive totals per (game_id, team = posteam); every play type counts as a play."""
    p = play_flags(plays).where(F.col("posteam").isNotNull())
    return (p.groupBy("game_id", F.col("posteam").alias("team")).agg(
        F.count_if("is_redzone_attempt").alias("redzone_attempts"),
        F.count_if("is_redzone_td").alias("redzone_tds"),
        F.count_if("is_third_down_attempt").alias("third_down_attempts"),
        F.count_if("is_third_down_conversion").alias("third_down_conversions"),
        F.count_if("turnover_committed").alias("turnovers_committed"),
        F.avg("epa").alias("offensive_epa_per_play"),
        F.sum(truncate_to_long("yards_gained")).alias("total_offensive_yards"),
        F.count(F.lit(1)).alias("total_offensive_plays"),
        F.count_if("is_explosive_play").alias("offensive_explosive_plays"),
        F.count_if(F.col("is_success") == 1).alias("offensive_successes"),
        F.coalesce(F.sum("penalty_yards"), F.lit(0.0)).alias("penalty_yards_committed"),
    ))


def defense_by_game(plays: DataFrame) -> DataFrame:
    """What each defence faced per (game_id, team = defteam)."""
    p = play_flags(plays).where(F.col("defteam").isNotNull())
    return (p.groupBy("game_id", F.col("defteam").alias("team")).agg(
        F.count_if("turnover_committed").alias("turnovers_forced"),
        F.avg("epa").alias("defensive_epa_per_play_allowed"),
        F.sum(truncate_to_long("yards_gained")).alias("total_defensive_yards_allowed"),
        F.count(F.lit(1)).alias("total_defensive_plays_faced"),
        F.count_if("is_explosive_play").alias("explosive_plays_allowed"),
        F.coalesce(F.sum("penalty_yards"), F.lit(0.0)).alias("penalty_yards_forced"),
    ))


def _drive_rows(plays: DataFrame) -> DataFrame:
    """One row per drive (game_id, posteam, drive_id): scored flag and start yard line."""
    scored = flag((F.col("touchdown") == 1) | (F.col("field_goal_result") == "made"))
    # The start is the yard line of the earliest play that has one; min_by skips rows whose
    # ordering value is NULL.
    start_order = F.when(F.col("yardline_100").isNotNull(), F.col("play_id"))
    return (plays.where(F.col("drive_id").isNotNull() & F.col("posteam").isNotNull())
                 .groupBy("game_id", F.col("posteam").alias("team"), "drive_id")
                 .agg(F.max(scored.cast("int")).alias("scored"),
                      F.min_by("yardline_100", start_order).alias("start_yardline")))


def drive_success_rate(plays: DataFrame) -> DataFrame:
    """Share of each team's drives per game that ended with a touchdown or made field goal."""
    return (_drive_rows(plays).groupBy("game_id", "team").agg(
        F.count(F.lit(1)).alias("drives"),
        F.sum("scored").cast("long").alias("scoring_drives"))
        .withColumn("offensive_drive_success_rate",
                    F.col("scoring_drives") / F.col("drives")))


def drive_start_position(plays: DataFrame) -> DataFrame:
    """Average starting yard line (yards to goal) of each team's drives per game."""
    return (_drive_rows(plays).groupBy("game_id", "team")
            .agg(F.avg("start_yardline").alias("avg_starting_field_position")))


def team_play_totals(plays: DataFrame) -> DataFrame:
    """Offensive, defensive and drive totals per (game_id, team) in two aggregations.

    Each play is read once and counted for its offence and its defence. The first aggregation
    reduces plays to (game_id, team, side, drive_id); the second to (game_id, team). Both group
    by a superset of game_id, so on game-partitioned plays neither shuffles.
    """
    p = play_flags(plays)
    scored = flag((F.col("touchdown") == 1) | (F.col("field_goal_result") == "made"))
    start_order = F.when(F.col("yardline_100").isNotNull(), F.col("play_id"))
    sides = p.select(
        "game_id", "drive_id", "play_id", "yardline_100", "epa", "penalty_yards",
        "is_redzone_attempt", "is_redzone_td", "is_third_down_attempt",
        "is_third_down_conversion", "turnover_committed", "is_explosive_play", "is_success",
        truncate_to_long("yards_gained").alias("yards"), scored.cast("int").alias("scored"),
        start_order.alias("start_order"),
        F.inline(F.array(
            F.struct(F.col("posteam").alias("team"), F.lit(True).alias("on_offense")),
            F.struct(F.col("defteam").alias("team"), F.lit(False).alias("on_offense")))),
    ).where(F.col("team").isNotNull())
    per_drive = sides.groupBy("game_id", "team", "on_offense", "drive_id").agg(
        F.count_if("is_redzone_attempt").alias("redzone_attempts"),
        F.count_if("is_redzone_td").alias("redzone_tds"),
        F.count_if("is_third_down_attempt").alias("third_down_attempts"),
        F.count_if("is_third_down_conversion").alias("third_down_conversions"),
        F.count_if("turnover_committed").alias("turnovers"),
        F.sum("epa").alias("epa_sum"),
        F.count("epa").alias("epa_n"),
        F.sum("yards").alias("yards"),
        F.count(F.lit(1)).alias("plays"),
        F.count_if("is_explosive_play").alias("explosive"),
        F.sum("is_success").alias("successes"),
        F.sum("penalty_yards").alias("penalty_yards"),
        F.max("scored").alias("scored"),
        F.min_by("yardline_100", "start_order").alias("start_yardline"),
    )
    off = F.col("on_offense")
    is_drive = off & F.col("drive_id").isNotNull()

    def on(side, c):
        return F.when(side, F.col(c))

    return per_drive.groupBy("game_id", "team").agg(
        F.coalesce(F.sum(on(off, "redzone_attempts")), F.lit(0)).alias("redzone_attempts"),
        F.coalesce(F.sum(on(off, "redzone_tds")), F.lit(0)).alias("redzone_tds"),
        F.coalesce(F.sum(on(off, "third_down_attempts")), F.lit(0)).alias("third_down_attempts"),
        F.coalesce(F.sum(on(off, "third_down_conversions")), F.lit(0)).alias("third_down_conversions"),
        F.coalesce(F.sum(on(off, "turnovers")), F.lit(0)).alias("turnovers_committed"),
        F.coalesce(F.sum(on(~off, "turnovers")), F.lit(0)).alias("turnovers_forced"),
        F.try_divide(F.sum(on(off, "epa_sum")), F.sum(on(off, "epa_n"))).alias("offensive_epa_per_play"),
        F.try_divide(F.sum(on(~off, "epa_sum")), F.sum(on(~off, "epa_n"))).alias("defensive_epa_per_play_allowed"),
        F.coalesce(F.sum(on(off, "yards")), F.lit(0)).alias("total_offensive_yards"),
        F.coalesce(F.sum(on(~off, "yards")), F.lit(0)).alias("total_defensive_yards_allowed"),
        F.coalesce(F.sum(on(off, "plays")), F.lit(0)).alias("total_offensive_plays"),
        F.coalesce(F.sum(on(~off, "plays")), F.lit(0)).alias("total_defensive_plays_faced"),
        F.coalesce(F.sum(on(off, "explosive")), F.lit(0)).alias("offensive_explosive_plays"),
        F.coalesce(F.sum(on(~off, "explosive")), F.lit(0)).alias("explosive_plays_allowed"),
        F.coalesce(F.sum(on(off, "successes")), F.lit(0)).alias("offensive_successes"),
        F.coalesce(F.sum(on(off, "penalty_yards")), F.lit(0.0)).alias("penalty_yards_committed"),
        F.coalesce(F.sum(on(~off, "penalty_yards")), F.lit(0.0)).alias("penalty_yards_forced"),
        F.count(F.when(is_drive, F.lit(1))).alias("drives"),
        F.coalesce(F.sum(F.when(is_drive, F.col("scored"))), F.lit(0)).alias("scoring_drives"),
        F.avg(F.when(is_drive, F.col("start_yardline"))).alias("avg_starting_field_position"),
    )


def team_rates(totals: DataFrame) -> DataFrame:
    """The twelve efficiency metrics from per-(game, team) totals; undefined values are 0."""
    c = F.col
    return totals.select(
        "game_id", "team",
        ratio_or_zero("redzone_tds", "redzone_attempts").alias("redzone_td_pct"),
        ratio_or_zero("third_down_conversions", "third_down_attempts").alias("third_down_conv_pct"),
        F.coalesce((c("turnovers_forced") - c("turnovers_committed")).cast("double"),
                   F.lit(0.0)).alias("turnover_differential"),
        F.coalesce(c("offensive_epa_per_play"), F.lit(0.0)).alias("offensive_epa_per_play"),
        F.coalesce(c("defensive_epa_per_play_allowed"), F.lit(0.0)).alias("defensive_epa_per_play_allowed"),
        ratio_or_zero(c("total_offensive_yards") - c("total_defensive_yards_allowed"),
                      c("total_offensive_plays") + c("total_defensive_plays_faced")).alias("net_yards_per_play"),
        F.coalesce(c("penalty_yards_forced") - c("penalty_yards_committed"),
                   F.lit(0.0)).alias("penalty_differential"),
        ratio_or_zero("offensive_explosive_plays", "total_offensive_plays").alias("offensive_explosive_play_rate"),
        ratio_or_zero("explosive_plays_allowed", "total_defensive_plays_faced").alias("defensive_explosive_play_rate_allowed"),
        ratio_or_zero("offensive_successes", "total_offensive_plays").alias("offensive_success_rate"),
        ratio_or_zero("scoring_drives", "drives").alias("offensive_drive_success_rate"),
        F.coalesce(c("avg_starting_field_position"), F.lit(0.0)).alias("avg_starting_field_position"),
    )


def team_game_efficiency(team_rows: DataFrame, plays: DataFrame) -> DataFrame:
    """Team rows with their twelve efficiency metrics; games without plays get zeros."""
    rates = team_rates(team_play_totals(plays))
    joined = team_rows.join(rates, ["game_id", "team"], "left")
    return joined.withColumns({m: F.coalesce(F.col(m), F.lit(0.0)) for m in EFFICIENCY_METRICS})


def team_efficiency_form(efficiency_rows: DataFrame,
                         widths: Sequence[int] = DEFAULT_WIDTHS) -> DataFrame:
    """Trailing means of the twelve efficiency metrics over each team's previous games."""
    return trailing_means(efficiency_rows, ["team"], list(TEAM_ORDER), EFFICIENCY_METRICS,
                          widths, split_on=TEAM_DATES)


def team_game_features(games: DataFrame, plays: DataFrame | None,
                       widths: Sequence[int] = DEFAULT_WIDTHS) -> DataFrame:
    """The team-game feature table: two-sided game rows, scoring form and, with plays,
    per-game efficiency and efficiency form. All trailing means share one window plan."""
    rows = team_perspective(games)
    metrics = list(SCORING_METRICS)
    if plays is not None:
        rows = team_game_efficiency(rows, plays)
        metrics += list(EFFICIENCY_METRICS)
    return trailing_means(rows, ["team"], list(TEAM_ORDER), metrics, widths,
                          split_on=TEAM_DATES)
