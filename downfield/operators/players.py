"""Player-week operators: fantasy scoring, game lookup, trailing form, pace and coverage.

Player windows partition by player (no player holds a large share of rows). Play-level
aggregates reduce plays before any join, and coverage features stay in long form until one
final pivot whose values come from a small distinct-values job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from downfield.functions import parse_gameday
from downfield.operators.windows import DEFAULT_WIDTHS, trailing_means

# Half-point-per-reception fantasy weights, per statistic.
FANTASY_WEIGHTS = {
    "passing_yards": 0.04,
    "passing_tds": 4.0,
    "interceptions": -1.0,
    "rushing_yards": 0.1,
    "rushing_tds": 6.0,
    "receiving_yards": 0.1,
    "receiving_tds": 6.0,
    "receptions": 0.5,
    "fumbles_lost": -1.0,
}

# Statistics whose missing value means none (zero-filled before use).
COUNTED_STATS = ("passing_yards", "passing_tds", "interceptions", "rushing_yards",
                 "rushing_tds", "receiving_yards", "receiving_tds", "receptions",
                 "fumbles_lost")

# Trailing-form statistics in output order.
FORM_STATS = ("passing_yards", "passing_tds", "interceptions", "sacks", "carries",
              "rushing_yards", "rushing_tds", "receptions", "targets", "receiving_yards",
              "receiving_tds", "fantasy_points_ppr", "fantasy_points_fanduel")

MATCHUP_STATS = ("fantasy_points_ppr", "passing_yards", "rushing_yards", "receiving_yards")

USAGE_STATS = ("target_share", "snap_percentage")

PLAYER_ORDER = ("season", "week")


def ensure_stats(weekly: DataFrame, cols: Sequence[str] = COUNTED_STATS) -> DataFrame:
    """Counted statistics: absent columns become 0, missing values 0."""
    present = set(weekly.columns)
    return weekly.withColumns({
        c: F.coalesce(F.col(c), F.lit(0.0)) if c in present else F.lit(0.0) for c in cols})


def fantasy_points(weekly: DataFrame, weights: dict[str, float] = FANTASY_WEIGHTS,
                   name: str = "fantasy_points_fanduel") -> DataFrame:
    """Weighted sum of the scoring statistics; a missing or absent statistic counts 0."""
    present = set(weekly.columns)
    total = F.lit(0.0)
    for stat, w in weights.items():
        if stat in present:
            total = total + F.lit(w) * F.coalesce(F.col(stat), F.lit(0.0))
    return weekly.withColumn(name, total)


def schedule_by_team(games: DataFrame) -> DataFrame:
    """One row per team per game: season, week, game_id, gameday, team, is_home."""
    return games.select(
        "season", "week", "game_id", parse_gameday("gameday").alias("gameday"),
        F.inline(F.array(F.struct(F.col("home_team").alias("team"), F.lit(1).alias("is_home")),
                         F.struct(F.col("away_team").alias("team"), F.lit(0).alias("is_home")))))


def player_game_lookup(weekly: DataFrame, games: DataFrame) -> DataFrame:
    """Each player-week's games: those of the same season and week where the player's team
    (exact text) played. Unmatched player-weeks keep one row with NULL game columns."""
    sched = schedule_by_team(games)
    w = weekly.alias("w")
    s = sched.alias("s")
    cond = [F.col("w.season") == F.col("s.season"), F.col("w.week") == F.col("s.week"),
            F.col("w.recent_team") == F.col("s.team")]
    return w.join(s, cond, "left").select(
        "w.*", F.col("s.game_id").alias("game_id"), F.col("s.gameday").alias("gameday"),
        F.col("s.is_home").alias("is_home"))


def player_form(weekly: DataFrame, stats: Sequence[str] = FORM_STATS,
                widths: Sequence[int] = DEFAULT_WIDTHS) -> DataFrame:
    """Trailing means of each present statistic over the player's previous weeks played."""
    present = [s for s in stats if s in weekly.columns]
    return trailing_means(weekly, ["player_id"], list(PLAYER_ORDER), present, widths,
                          template="rolling_{metric}_{width}_weeks")


def opponent_points_allowed(weekly: DataFrame) -> DataFrame:
    """Mean PPR points the opponent conceded to the player's position that same week.

    Computed as a grouped aggregate joined back on its keys, so a hot opponent is combined
    map-side instead of landing whole in one window task. NULL keys match nothing.
    """
    keys = ["season", "week", "opponent_team", "position"]
    allowed = (weekly.where(F.col("opponent_team").isNotNull() & F.col("position").isNotNull())
                     .groupBy(*keys).agg(F.avg("fantasy_points_ppr").alias("opp_avg_fantasy_allowed")))
    return weekly.join(allowed, keys, "left")


def player_form_vs_opponent(weekly: DataFrame, stats: Sequence[str] = MATCHUP_STATS,
                            widths: Sequence[int] = DEFAULT_WIDTHS) -> DataFrame:
    """Trailing means over the player's earlier meetings with the same opponent."""
    return trailing_means(weekly, ["player_id", "opponent_team"], list(PLAYER_ORDER), stats,
                          widths, template="rolling_{metric}_vs_opponent_{width}_weeks",
                          null_key_fill=True)


def player_form_by_venue(lookup: DataFrame, stats: Sequence[str] = MATCHUP_STATS,
                         widths: Sequence[int] = DEFAULT_WIDTHS) -> DataFrame:
    """Trailing means over the player's earlier games at the same venue type."""
    return trailing_means(lookup, ["player_id", "is_home"],
                          ["season", "week", "gameday", "game_id"], stats, widths,
                          template="rolling_{metric}_home_{width}_weeks", null_key_fill=True)


def team_fantasy_form(weekly: DataFrame, games: DataFrame,
                      widths: Sequence[int] = DEFAULT_WIDTHS) -> DataFrame:
    """Trailing mean of each team's summed fantasy points over its previous weeks with a game.

    One row per season, week and team with a game. `weekly` has `fantasy_points_fanduel`. A week
    without any player of the team has no points but takes its place among the previous weeks.
    """
    scored = (weekly.groupBy("season", "week", F.col("recent_team").alias("team"))
              .agg(F.sum("fantasy_points_fanduel").alias("fantasy_points")))
    weeks = schedule_by_team(games).select("season", "week", "team").distinct()
    return trailing_means(weeks.join(scored, ["season", "week", "team"], "left"), ["team"],
                          list(PLAYER_ORDER), ["fantasy_points"], widths,
                          template="rolling_{metric}_{width}_weeks")


def player_usage_form(weekly: DataFrame, stats: Sequence[str] = USAGE_STATS,
                      widths: Sequence[int] = DEFAULT_WIDTHS) -> DataFrame:
    """Trailing target share (and snap share when the feed has it), missing as 0."""
    present = [s for s in stats if s in weekly.columns]
    filled = weekly.withColumns({s: F.coalesce(F.col(s), F.lit(0.0)) for s in present})
    return trailing_means(filled, ["player_id"], list(PLAYER_ORDER), present, widths,
                          template="rolling_{metric}_{width}_weeks")


def team_pace(plays: DataFrame) -> DataFrame:
    """Plays run and run-to-pass ratio per offence and season week (passes floored at 1)."""
    agg = (plays.where(F.col("posteam").isNotNull())
                .groupBy("season", "week", F.col("posteam").alias("team"))
                .agg(F.count(F.lit(1)).alias("pace"),
                     F.count_if(F.col("play_type") == "run").alias("run_plays"),
                     F.count_if(F.col("play_type") == "pass").alias("pass_plays")))
    return agg.withColumn("run_pass_ratio",
                          F.col("run_plays") / F.greatest(F.col("pass_plays"), F.lit(1)))


def _covered(plays: DataFrame, who: str | None = None) -> DataFrame:
    cond = F.col("defense_coverage_type").isNotNull() & F.col("defense_man_zone_type").isNotNull()
    if who:
        cond = cond & F.col(who).isNotNull()
    return (plays.where(cond)
                 .withColumnsRenamed({"defense_coverage_type": "coverage",
                                      "defense_man_zone_type": "scheme"}))


def coverage_pairs(plays: DataFrame) -> list[tuple[str, str]]:
    """The (coverage, scheme) pairs that occur; a vocabulary of a few dozen at most."""
    rows = (_covered(plays, "defteam").select("coverage", "scheme").distinct()
            .orderBy("coverage", "scheme").collect())
    return [(r["coverage"], r["scheme"]) for r in rows]


def coverage_shares(plays: DataFrame, pairs: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Per defence-week and (coverage, scheme) pair: plays and share of the week's plays.

    One aggregation counts every pair at once, so pairs a defence never showed get 0 without
    joining the defence-weeks to the pair list. Without any coverage there are no rows.
    """
    if pairs is None:
        pairs = coverage_pairs(plays)
    counted = _covered(plays, "defteam")
    aggs = [F.count_if((F.col("coverage") == c) & (F.col("scheme") == s)).alias(f"p{i}")
            for i, (c, s) in enumerate(pairs)]
    if not pairs:
        return counted.select("season", "week", "defteam", "coverage", "scheme",
                              F.lit(0).cast("long").alias("plays"), F.lit(0.0).alias("share")).limit(0)
    wide = counted.groupBy("season", "week", "defteam").agg(
        F.count(F.lit(1)).alias("total"), *aggs)
    long = wide.select("season", "week", "defteam", "total", F.inline(F.array(*[
        F.struct(F.lit(c).alias("coverage"), F.lit(s).alias("scheme"),
                 F.col(f"p{i}").alias("plays")) for i, (c, s) in enumerate(pairs)])))
    return long.select("season", "week", "defteam", "coverage", "scheme", "plays",
                       (F.col("plays") / F.col("total")).alias("share"))


COVERAGE_KEYS = ("player_id", "season", "week", "coverage", "scheme")

ROLE_METRICS = {
    "receiver": ("receiver_yds_per_target", "receiver_catch_rate", "receiver_targets"),
    "passer": ("passer_yds_per_att", "passer_comp_rate", "passer_attempts",
               "passer_pass_tds", "passer_interceptions"),
    "rusher": ("rusher_yds_per_carry", "rusher_carries", "rusher_rush_tds"),
}


def _zero_sum(c: str):
    return F.coalesce(F.sum(c), F.lit(0.0))


def receiver_vs_coverage(plays: DataFrame) -> DataFrame:
    """Targets, yards per target and catch rate per receiver, week and coverage."""
    return (_covered(plays, "receiver_player_id")
            .groupBy(F.col("receiver_player_id").alias("player_id"), "season", "week",
                     "coverage", "scheme")
            .agg(F.avg("yards_gained").alias("receiver_yds_per_target"),
                 F.avg("complete_pass").alias("receiver_catch_rate"),
                 F.count(F.lit(1)).alias("receiver_targets")))


def passer_vs_coverage(plays: DataFrame) -> DataFrame:
    """Attempts, yards per attempt, completion rate, TDs and interceptions per passer."""
    return (_covered(plays, "passer_player_id")
            .groupBy(F.col("passer_player_id").alias("player_id"), "season", "week",
                     "coverage", "scheme")
            .agg(F.avg("yards_gained").alias("passer_yds_per_att"),
                 F.avg("complete_pass").alias("passer_comp_rate"),
                 F.count(F.lit(1)).alias("passer_attempts"),
                 _zero_sum("pass_touchdown").alias("passer_pass_tds"),
                 _zero_sum("interception").alias("passer_interceptions")))


def rusher_vs_coverage(plays: DataFrame) -> DataFrame:
    """Carries, yards per carry and rushing TDs per rusher, week and coverage."""
    return (_covered(plays, "rusher_player_id")
            .groupBy(F.col("rusher_player_id").alias("player_id"), "season", "week",
                     "coverage", "scheme")
            .agg(F.avg("yards_gained").alias("rusher_yds_per_carry"),
                 F.count(F.lit(1)).alias("rusher_carries"),
                 _zero_sum("rush_touchdown").alias("rusher_rush_tds")))


def role_metrics_long(plays: DataFrame) -> DataFrame:
    """The three role tables stacked in long form: one row per key, role and own metric."""
    parts = []
    for role, df in (("receiver", receiver_vs_coverage(plays)),
                     ("passer", passer_vs_coverage(plays)),
                     ("rusher", rusher_vs_coverage(plays))):
        parts.append(df.select(
            *COVERAGE_KEYS, F.lit(role).alias("role"),
            F.inline(F.array(*[F.struct(F.lit(m).alias("metric"),
                                        F.col(m).cast("double").alias("value"))
                               for m in ROLE_METRICS[role]]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def coverage_history(long: DataFrame) -> DataFrame:
    """Mean of the previous three appearances and season-to-date mean before each week,
    per player, season, role, metric and coverage; NULL when there is no history."""
    w = (Window.partitionBy("player_id", "season", "role", "metric", "coverage", "scheme")
               .orderBy("week"))
    return long.withColumns({
        "last3": F.avg("value").over(w.rowsBetween(-3, -1)),
        "season_to_date": F.avg("value").over(w.rowsBetween(Window.unboundedPreceding, -1)),
    })


def coverage_history_wide(history: DataFrame,
                          grain: Sequence[str] = ("player_id", "season", "week", "role")) -> DataFrame:
    """One row per `grain` with lower-case columns `last3_{metric}_{coverage}_{scheme}` and
    `s2d_...`.

    Rows and columns without any history are absent; other gaps are 0. Metric names carry the
    role, so a grain without it merges a player's roles before the gaps are filled. The column
    list comes from one small distinct-values job over the long table.
    """
    keyed = (history.where(F.col("last3").isNotNull() | F.col("season_to_date").isNotNull())
                    .withColumn("key", F.lower(F.concat_ws("_", "metric", "coverage", "scheme"))))
    present = (keyed.groupBy("key").agg(F.count("last3").alias("n3"),
                                        F.count("season_to_date").alias("ns"))
                    .orderBy("key").collect())
    if not present:
        return keyed.select(*grain).limit(0)
    wide = keyed.groupBy(*grain).pivot("key", [r["key"] for r in present]).agg(
        F.max("last3").alias("last3"), F.max("season_to_date").alias("s2d"))
    columns = [(f"{r['key']}_{name}", f"{name}_{r['key']}") for r in present
               for name, n in (("last3", r["n3"]), ("s2d", r["ns"])) if n]
    return wide.select(*grain, *(F.coalesce(F.col(f"`{c}`"), F.lit(0.0)).alias(n) for c, n in columns))
