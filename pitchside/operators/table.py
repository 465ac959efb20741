"""League tables: standings, rates, splits, projections, movement and as-of tables.

Every measure per club and season comes from one grouped aggregate over the
team rows, keyed by (competition, season, team); Spark combines it map-side
before the shuffle and prunes the measures a query does not select. Positions
are numbered by a window over the table key K on the already aggregated rows,
so each window partition holds one table's clubs, never match-level rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.rules import DEFAULT_RULES, K, Rules
from pitchside.operators.reshape import TEAM_MATCHES_SQL
from pitchside.sources.feed import CURRENT_MATCHES_SQL, FINISHED_MATCHES_SQL

STANDINGS_COLUMNS = [
    "competition", "season", "team", "played", "won", "drawn", "lost",
    "goals_for", "goals_against", "goal_diff", "points", "position",
]


def table_order(*extra: Column) -> list[Column]:
    """Points, goal difference, optional extra keys, then team name (binary order)."""
    return [F.desc("points"), F.desc("goal_diff"), *extra, F.asc("team")]


def rules_order(rules: Rules) -> list[Column]:
    """The table order with the rules' extra tie-break keys."""
    return table_order(*[F.desc(c) for c in rules.tiebreak])


def number_positions(df: DataFrame, order: list[Column], keys=K, name: str = "position") -> DataFrame:
    """Positions 1..n per table with no gaps or shares."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def _slot(seq: Column, played: Column, k: int) -> Column:
    # k-th latest result; the earliest when fewer than k matches were played.
    return F.substring(seq, F.greatest(played - F.lit(k - 1), F.lit(1)).cast("int"), 1)


def _sequence_measures(rules: Rules) -> list[Column]:
    """Form, form share and unbeaten runs from `games`, a club's results in kickoff order.

    `seq` is the results joined into one string; runs are the pieces between
    losses. The form-share slice length is at least 1, since clubs with no
    finished match yet have an empty list.
    """
    seq = F.array_join(F.transform("games", lambda g: g["result"]), "")
    last_n = F.greatest(F.least(F.col("played"), F.lit(rules.form_length)), F.lit(1)).cast("int")
    form = F.substring(seq, -rules.form_length, rules.form_length)
    return [
        seq.alias("seq"),
        form.alias("form"),
        F.reverse(form).alias("form_newest_first"),
        (
            F.aggregate(F.slice("games", -last_n, last_n), F.lit(0).cast("long"), lambda acc, g: acc + g["points"])
            / F.lit(float(rules.form_points_max))
        ).alias("form_share"),
        F.array_max(F.transform(F.split(seq, "L"), lambda x: F.length(x))).cast("long").alias("longest_unbeaten"),
        F.length(F.substring_index(seq, "L", -1)).cast("long").alias("current_unbeaten"),
    ]


def team_summary(
    tm: DataFrame,
    rules: Rules = DEFAULT_RULES,
    focus: str | None = None,
    latest: DataFrame | None = None,
) -> DataFrame:
    """All per-club season measures in one aggregate over team rows.

    Ordered measures (form, runs) come from the club's results sorted by
    (kickoff, match_id) inside the aggregate; the list is one season of one
    club, so it is bounded by the length of a season. With `focus`, the record
    against that club is added; with `latest` (one row per table), the table
    before the latest round is fused in as conditional sums, so the previous
    table costs no second pass over the matches.
    """
    if latest is not None:
        tm = tm.join(latest.select(*K, "latest_matchday"), list(K), "left")
    played = F.count(F.lit(1))
    home = F.col("venue") == "H"
    away = F.col("venue") == "A"
    aggs = [
        played.alias("played"),
        F.count_if(F.col("result") == "W").alias("won"),
        F.count_if(F.col("result") == "D").alias("drawn"),
        F.count_if(F.col("result") == "L").alias("lost"),
        F.sum("goals_for").cast("long").alias("goals_for"),
        F.sum("goals_against").cast("long").alias("goals_against"),
        F.sum("points").cast("long").alias("points"),
        F.count_if(home).alias("home_played"),
        F.coalesce(F.sum(F.when(home, F.col("points"))), F.lit(0)).cast("long").alias("home_points"),
        F.count_if(away).alias("away_played"),
        F.coalesce(F.sum(F.when(away, F.col("points"))), F.lit(0)).cast("long").alias("away_points"),
        F.count_if(F.col("goals_against") == 0).alias("clean_sheets"),
        F.sort_array(F.collect_list(F.struct("kickoff", "match_id", "result", "points"))).alias("games"),
    ]
    if focus is not None:
        vs = F.col("opponent") == F.lit(focus)
        focus_points = (
            F.when(F.col("result") == "L", rules.win_points)
            .when(F.col("result") == "D", rules.draw_points)
            .otherwise(rules.loss_points)
        )
        focus_own = F.concat(
            F.col("goals_against").cast("string"), F.lit("-"), F.col("goals_for").cast("string")
        )
        aggs += [
            F.count_if(vs).alias("meetings"),
            F.sum(F.when(vs, focus_points)).cast("long").alias("focus_points_raw"),
            # Focus at home means this club was away, and vice versa.
            F.min(F.when(vs & away, F.struct("kickoff", "match_id", "score", focus_own.alias("own")))).alias(
                "_fh"
            ),
            F.min(F.when(vs & home, F.struct("kickoff", "match_id", "score", focus_own.alias("own")))).alias(
                "_fa"
            ),
        ]
    if latest is not None:
        before = F.col("matchday").isNull() | F.col("latest_matchday").isNull() | (
            F.col("matchday") != F.col("latest_matchday")
        )
        aggs += [
            F.max("latest_matchday").alias("latest_matchday"),
            F.count_if(before).alias("_prev_played"),
            F.sum(F.when(before, F.col("points"))).cast("long").alias("previous_points"),
            F.sum(F.when(before, F.col("goals_for") - F.col("goals_against"))).cast("long").alias(
                "previous_goal_diff"
            ),
        ]
    s = tm.groupBy(*K, "team").agg(*aggs)
    s = s.select("*", (F.col("goals_for") - F.col("goals_against")).alias("goal_diff"), *_sequence_measures(rules))
    for k in range(1, rules.form_length + 1):
        s = s.withColumn(f"f{k}", _slot(F.col("seq"), F.col("played"), k))
    if focus is not None:
        s = s.select(
            "*",
            F.col("_fh.score").alias("focus_home"),
            F.col("_fh.own").alias("focus_home_own"),
            F.col("_fa.score").alias("focus_away"),
            F.col("_fa.own").alias("focus_away_own"),
        ).drop("_fh", "_fa")
    # Arrays and sequences are dropped before the window over the table key,
    # so a table's window partition holds one small row per club.
    s = number_positions(s.drop("games", "seq"), rules_order(rules))
    if latest is not None:
        has_prev = F.col("_prev_played") > 0
        prev_window = Window.partitionBy(*K, has_prev).orderBy(
            F.desc("previous_points"), F.desc("previous_goal_diff"), F.asc("team")
        )
        s = s.withColumn("previous_position", F.when(has_prev, F.row_number().over(prev_window)))
        s = s.withColumn(
            "movement",
            F.when(F.col("position") < F.col("previous_position"), "▲")
            .when(F.col("position") > F.col("previous_position"), "▼")
            .otherwise("="),
        )
    return s


def standings(tm: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """League table of every competition and season."""
    return team_summary(tm, rules).select(*STANDINGS_COLUMNS)


def per_game_rates(summary: DataFrame) -> DataFrame:
    p = F.col("played")
    return summary.select(
        *K,
        "team",
        "played",
        (F.col("won") / p).alias("win_rate"),
        (F.col("goals_for") / p).alias("goals_for_pg"),
        (F.col("goals_against") / p).alias("goals_against_pg"),
        (F.col("goal_diff") / p).alias("goal_diff_pg"),
        (F.col("points") / p).alias("points_pg"),
    )


def venue_splits(summary: DataFrame) -> DataFrame:
    return summary.select(
        *K,
        "team",
        "home_played",
        "home_points",
        F.try_divide(F.col("home_points"), F.nullif(F.col("home_played"), F.lit(0))).cast("double").alias(
            "home_points_pg"
        ),
        "away_played",
        "away_points",
        F.try_divide(F.col("away_points"), F.nullif(F.col("away_played"), F.lit(0))).cast("double").alias(
            "away_points_pg"
        ),
    )


def clean_sheets(summary: DataFrame) -> DataFrame:
    return summary.select(*K, "team", "clean_sheets")


def roster(matches: DataFrame) -> DataFrame:
    """Every club named on either side of any match of K, with its match count."""
    clubs = matches.select(
        *K, "match_id", F.explode(F.array_distinct(F.array("home_team", "away_team"))).alias("team")
    )
    return clubs.groupBy(*K, "team").agg(F.count(F.lit(1)).alias("matches"))


def roster_sizes(matches: DataFrame) -> DataFrame:
    """Number of distinct clubs per table key."""
    return roster(matches).groupBy(*K).agg(F.count(F.lit(1)).alias("clubs"))


def season_projection(summary: DataFrame, sizes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Maximum reachable and projected points from the club count of each table."""
    s = summary.join(sizes, list(K), "left")
    length = (F.lit(rules.meetings_per_season) * (F.col("clubs") - 1)).cast("int")
    remaining = (length - F.col("played")).cast("long")
    expected = F.col("points") / F.col("played") * remaining + F.col("points")
    return s.select(
        *K,
        "team",
        length.alias("season_length"),
        remaining.alias("remaining"),
        (remaining * rules.win_points + F.col("points")).alias("max_points"),
        expected.alias("expected_points"),
        F.rint(expected).cast("long").alias("expected_rounded"),
    )


def projection_from_summary(summary: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """season_projection from a season_summary, which already carries the club count."""
    length = (F.lit(rules.meetings_per_season) * (F.col("clubs") - 1)).cast("int")
    remaining = (length - F.col("played")).cast("long")
    expected = F.col("points") / F.col("played") * remaining + F.col("points")
    return summary.select(
        *K,
        "team",
        length.alias("season_length"),
        remaining.alias("remaining"),
        (remaining * rules.win_points + F.col("points")).alias("max_points"),
        expected.alias("expected_points"),
        F.rint(expected).cast("long").alias("expected_rounded"),
    )


def latest_matchdays(matches: DataFrame) -> DataFrame:
    """Latest round played per table, with finished and scheduled match counts."""
    fin = (F.col("status") == "FINISHED") & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    return (
        matches.groupBy(*K)
        .agg(
            F.max(F.when(fin, F.col("matchday"))).alias("latest_matchday"),
            F.count_if(fin).alias("finished"),
            F.count_if(F.col("status") == "SCHEDULED").alias("scheduled"),
        )
        .where(F.col("finished") > 0)
    )


def position_movement(tm: DataFrame, latest: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Position before the latest round of each table and the movement marker."""
    return team_summary(tm, rules, latest=latest).select(
        *K,
        "team",
        "position",
        "latest_matchday",
        "previous_points",
        "previous_goal_diff",
        "previous_position",
        "movement",
    )


def _as_of_totals(tm: DataFrame, n: int) -> DataFrame:
    return (
        tm.where(F.col("matchday") <= n)
        .groupBy(*K, "team")
        .agg(
            F.count(F.lit(1)).alias("played"),
            F.count_if(F.col("result") == "W").alias("won"),
            F.count_if(F.col("result") == "D").alias("drawn"),
            F.count_if(F.col("result") == "L").alias("lost"),
            F.sum("goals_for").cast("long").alias("goals_for"),
            F.sum("goals_against").cast("long").alias("goals_against"),
            F.sum("points").cast("long").alias("points"),
        )
    )


def standings_as_of(tm: DataFrame, clubs: DataFrame, n: int) -> DataFrame:
    """Table after matchday n; every roster club appears, zeros before its first match."""
    totals = _as_of_totals(tm, n)
    counts = ["played", "won", "drawn", "lost", "goals_for", "goals_against", "points"]
    t = clubs.select(*K, "team").join(totals, [*K, "team"], "left")
    t = t.select(*K, "team", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
    t = t.withColumn("goal_diff", F.col("goals_for") - F.col("goals_against"))
    t = number_positions(t, table_order(F.desc("goals_for")))
    return t.select(*STANDINGS_COLUMNS)


def standings_every_matchday(tm: DataFrame, clubs: DataFrame, latest: DataFrame) -> DataFrame:
    """The table of every K after each matchday 1..latest, zeros before a club's first match.

    Both sides are hash partitioned by (K, team) once: the grid join and the
    running-total window reuse that partitioning, and only the per-matchday
    ranking shuffles again, by (K, matchday), over one table's clubs.
    """
    part = [*K, "team"]
    per_day = (
        tm.where(F.col("matchday").isNotNull())
        # Matches before the first matchday count from it on.
        .groupBy(*K, "team", F.greatest("matchday", F.lit(1)).alias("matchday"))
        .agg(
            F.count(F.lit(1)).alias("d_played"),
            F.sum("points").cast("long").alias("d_points"),
            F.sum("goals_for").cast("long").alias("d_for"),
            F.sum(F.col("goals_for") - F.col("goals_against")).cast("long").alias("d_diff"),
        )
        .repartition(*part)
    )
    days = (
        clubs.select(*K, "team")
        .join(latest.where(F.col("latest_matchday") >= 1).select(*K, "latest_matchday"), list(K))
        .select(*K, "team", F.explode(F.sequence(F.lit(1), F.col("latest_matchday"))).alias("matchday"))
        .repartition(*part)
    )
    grid = days.join(per_day, [*K, "team", "matchday"], "left")
    running = Window.partitionBy(*part).orderBy("matchday").rowsBetween(Window.unboundedPreceding, 0)
    g = grid.select(
        *K,
        "matchday",
        "team",
        F.sum(F.coalesce("d_played", F.lit(0))).over(running).cast("long").alias("played"),
        F.sum(F.coalesce("d_points", F.lit(0))).over(running).cast("long").alias("points"),
        F.sum(F.coalesce("d_for", F.lit(0))).over(running).cast("long").alias("goals_for"),
        F.sum(F.coalesce("d_diff", F.lit(0))).over(running).cast("long").alias("goal_diff"),
    )
    return number_positions(g, table_order(F.desc("goals_for")), keys=(*K, "matchday")).select(
        *K, "matchday", "team", "played", "points", "goals_for", "goal_diff", "position"
    )


def title_clinch(
    table: DataFrame, every_day: DataFrame, sizes: DataFrame, finished_counts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Matchday after which each complete season's champion could not be caught."""
    complete = (
        sizes.join(finished_counts, list(K))
        .where(F.col("finished") == F.col("clubs") * (F.col("clubs") - 1))
        .select(*K, "clubs")
    )
    top = (
        table.where(F.col("position") <= 2)
        .groupBy(*K)
        .agg(
            F.max(F.when(F.col("position") == 1, F.col("team"))).alias("champion"),
            F.max(F.when(F.col("position") == 1, F.col("points"))).alias("champion_points"),
            F.max(F.when(F.col("position") == 2, F.col("points"))).alias("runner_up_points"),
        )
        .join(complete, list(K))
    )
    season_length = F.lit(rules.meetings_per_season) * (F.col("clubs") - 1)
    reach = F.col("points") + F.lit(rules.win_points) * (season_length - F.col("played"))
    per_day = (
        every_day.join(top.select(*K, "champion", "clubs"), list(K))
        .groupBy(*K, "matchday")
        .agg(
            F.max(F.when(F.col("team") == F.col("champion"), F.col("points"))).alias("cp"),
            F.max(F.when(F.col("team") != F.col("champion"), reach)).alias("others"),
        )
        .where(F.col("cp") > F.coalesce(F.col("others"), F.lit(-1)))
        .groupBy(*K)
        .agg(F.min("matchday").alias("clinch_matchday"))
    )
    return top.join(per_day, list(K), "left").select(
        *K,
        "champion",
        "champion_points",
        (F.col("champion_points") - F.col("runner_up_points")).alias("margin"),
        "clinch_matchday",
    )


def points_gaps(table: DataFrame) -> DataFrame:
    w = Window.partitionBy(*K).orderBy("position")
    return table.select(
        *K,
        "team",
        "position",
        "points",
        (F.first("points").over(w) - F.col("points")).alias("gap_to_leader"),
        (F.lag("points").over(w) - F.col("points")).alias("gap_to_above"),
    )


def all_time_table(table: DataFrame) -> DataFrame:
    """All-time table per competition, summed from the season tables."""
    sums = ["played", "won", "drawn", "lost", "goals_for", "goals_against", "points"]
    t = table.groupBy("competition", "team").agg(
        F.count(F.lit(1)).alias("seasons"), *[F.sum(c).cast("long").alias(c) for c in sums]
    )
    t = t.withColumn("goal_diff", F.col("goals_for") - F.col("goals_against"))
    t = number_positions(t, table_order(), keys=("competition",))
    return t.select(
        "competition", "team", "seasons", "played", "won", "drawn", "lost",
        "goals_for", "goals_against", "goal_diff", "points", "position",
    )


def season_over_season(table: DataFrame) -> DataFrame:
    prev = table.select(
        "competition",
        (F.col("season") + 1).alias("season"),
        "team",
        F.col("points").alias("prev_points"),
        F.col("position").alias("prev_position"),
    )
    return table.join(prev, ["competition", "season", "team"], "left").select(
        *K,
        "team",
        "points",
        "position",
        "prev_points",
        "prev_position",
        (F.col("points") - F.col("prev_points")).alias("points_change"),
        (F.col("prev_position") - F.col("position")).alias("position_change"),
    )


# Reference SQL (DuckDB) of the table jobs over the landed tables.

_TOTALS = """
  count(*) AS played,
  sum(CASE WHEN result = 'W' THEN 1 ELSE 0 END) AS won,
  sum(CASE WHEN result = 'D' THEN 1 ELSE 0 END) AS drawn,
  sum(CASE WHEN result = 'L' THEN 1 ELSE 0 END) AS lost,
  sum(goals_for) AS goals_for, sum(goals_against) AS goals_against,
  sum(goals_for) - sum(goals_against) AS goal_diff, sum(points) AS points"""

STANDINGS_SQL = f"""
WITH tm AS ({TEAM_MATCHES_SQL}),
t AS (SELECT competition, season, team, {_TOTALS} FROM tm GROUP BY ALL)
SELECT competition, season, team, played, won, drawn, lost, goals_for, goals_against, goal_diff,
       points,
       row_number() OVER (PARTITION BY competition, season
                          ORDER BY points DESC, goal_diff DESC, team) AS position
FROM t
"""

PER_GAME_RATES_SQL = f"""
SELECT competition, season, team, played, won / played AS win_rate,
       goals_for / played AS goals_for_pg, goals_against / played AS goals_against_pg,
       goal_diff / played AS goal_diff_pg, points / played AS points_pg
FROM ({STANDINGS_SQL}) s
"""

VENUE_SPLITS_SQL = f"""
WITH tm AS ({TEAM_MATCHES_SQL})
SELECT competition, season, team,
       sum(CASE WHEN venue = 'H' THEN 1 ELSE 0 END) AS home_played,
       coalesce(sum(CASE WHEN venue = 'H' THEN points END), 0) AS home_points,
       avg(CASE WHEN venue = 'H' THEN points END) AS home_points_pg,
       sum(CASE WHEN venue = 'A' THEN 1 ELSE 0 END) AS away_played,
       coalesce(sum(CASE WHEN venue = 'A' THEN points END), 0) AS away_points,
       avg(CASE WHEN venue = 'A' THEN points END) AS away_points_pg
FROM tm GROUP BY ALL
"""

CLEAN_SHEETS_SQL = f"""
WITH tm AS ({TEAM_MATCHES_SQL})
SELECT competition, season, team, sum(CASE WHEN goals_against = 0 THEN 1 ELSE 0 END) AS clean_sheets
FROM tm GROUP BY ALL
"""

ROSTER_SQL = f"""
WITH c AS ({CURRENT_MATCHES_SQL})
SELECT competition, season, team, count(DISTINCT match_id) AS matches FROM (
  SELECT competition, season, match_id, home_team AS team FROM c
  UNION ALL SELECT competition, season, match_id, away_team FROM c) x
GROUP BY ALL
"""

SEASON_PROJECTION_SQL = f"""
WITH s AS ({STANDINGS_SQL}),
n AS (SELECT competition, season, count(*) AS clubs FROM ({ROSTER_SQL}) r GROUP BY ALL),
p AS (SELECT s.*, 2 * (n.clubs - 1) AS season_length FROM s JOIN n USING (competition, season))
SELECT competition, season, team, season_length, season_length - played AS remaining,
       (season_length - played) * 3 + points AS max_points,
       points / played * (season_length - played) + points AS expected_points,
       CAST(round_even(points / played * (season_length - played) + points, 0) AS BIGINT)
         AS expected_rounded
FROM p
"""

LATEST_MATCHDAY_SQL = f"""
WITH c AS ({CURRENT_MATCHES_SQL}),
a AS (
  SELECT competition, season,
         max(CASE WHEN status = 'FINISHED' AND home_goals IS NOT NULL AND away_goals IS NOT NULL
                  THEN matchday END) AS latest_matchday,
         sum(CASE WHEN status = 'FINISHED' AND home_goals IS NOT NULL AND away_goals IS NOT NULL
                  THEN 1 ELSE 0 END) AS finished,
         sum(CASE WHEN status = 'SCHEDULED' THEN 1 ELSE 0 END) AS scheduled
  FROM c GROUP BY ALL)
SELECT * FROM a WHERE finished > 0
"""

RECENT_FORM_SQL = f"""
WITH tm AS ({TEAM_MATCHES_SQL}),
q AS (SELECT competition, season, team,
             string_agg(result, '' ORDER BY kickoff, match_id) AS seq FROM tm GROUP BY ALL)
SELECT competition, season, team, right(seq, 5) AS form, reverse(right(seq, 5)) AS form_newest_first
FROM q
"""

FORM_SLOTS_SQL = f"""
WITH tm AS ({TEAM_MATCHES_SQL}),
o AS (SELECT *, row_number() OVER (PARTITION BY competition, season, team
                                   ORDER BY kickoff DESC, match_id DESC) AS back,
             count(*) OVER (PARTITION BY competition, season, team) AS n FROM tm)
SELECT competition, season, team,
       max(CASE WHEN back = least(5, n) THEN result END) AS f5,
       max(CASE WHEN back = least(4, n) THEN result END) AS f4,
       max(CASE WHEN back = least(3, n) THEN result END) AS f3,
       max(CASE WHEN back = least(2, n) THEN result END) AS f2,
       max(CASE WHEN back = 1 THEN result END) AS f1,
       sum(CASE WHEN back <= 5 THEN points ELSE 0 END) / 15.0 AS form_share
FROM o GROUP BY ALL
"""

UNBEATEN_RUNS_SQL = f"""
WITH tm AS ({TEAM_MATCHES_SQL}),
o AS (SELECT *, sum(CASE WHEN result = 'L' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY competition, season, team ORDER BY kickoff, match_id
                        ROWS UNBOUNDED PRECEDING) AS block,
             sum(CASE WHEN result = 'L' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY competition, season, team) AS losses FROM tm),
b AS (SELECT competition, season, team, block, losses,
             sum(CASE WHEN result <> 'L' THEN 1 ELSE 0 END) AS len FROM o GROUP BY ALL)
SELECT competition, season, team, max(len) AS longest_unbeaten,
       max(CASE WHEN block = losses THEN len END) AS current_unbeaten
FROM b GROUP BY ALL
"""

POSITION_MOVEMENT_SQL = f"""
WITH tm AS ({TEAM_MATCHES_SQL}),
l AS (SELECT competition, season, latest_matchday FROM ({LATEST_MATCHDAY_SQL}) x),
cur AS ({STANDINGS_SQL}),
prev AS (
  SELECT competition, season, team, sum(points) AS previous_points,
         sum(goals_for) - sum(goals_against) AS previous_goal_diff
  FROM tm JOIN l USING (competition, season)
  WHERE matchday IS NULL OR latest_matchday IS NULL OR matchday <> latest_matchday
  GROUP BY ALL),
pr AS (SELECT *, row_number() OVER (PARTITION BY competition, season
               ORDER BY previous_points DESC, previous_goal_diff DESC, team)
               AS previous_position FROM prev)
SELECT cur.competition, cur.season, cur.team, cur.position, l.latest_matchday,
       pr.previous_points, pr.previous_goal_diff, pr.previous_position,
       CASE WHEN cur.position < pr.previous_position THEN '▲'
            WHEN cur.position > pr.previous_position THEN '▼' ELSE '=' END AS movement
FROM cur JOIN l USING (competition, season)
LEFT JOIN pr ON pr.competition = cur.competition AND pr.season = cur.season AND pr.team = cur.team
"""

STANDINGS_AS_OF_SQL = f"""
WITH tm AS ({TEAM_MATCHES_SQL}),
r AS (SELECT competition, season, team FROM ({ROSTER_SQL}) x),
t AS (SELECT competition, season, team, {_TOTALS} FROM tm WHERE matchday <= 10 GROUP BY ALL),
z AS (SELECT r.competition, r.season, r.team,
             coalesce(played, 0) AS played, coalesce(won, 0) AS won, coalesce(drawn, 0) AS drawn,
             coalesce(lost, 0) AS lost, coalesce(goals_for, 0) AS goals_for,
             coalesce(goals_against, 0) AS goals_against, coalesce(goal_diff, 0) AS goal_diff,
             coalesce(points, 0) AS points
      FROM r LEFT JOIN t USING (competition, season, team))
SELECT *, row_number() OVER (PARTITION BY competition, season
          ORDER BY points DESC, goal_diff DESC, goals_for DESC, team) AS position
FROM z
"""

STANDINGS_EVERY_MATCHDAY_SQL = f"""
WITH tm AS ({TEAM_MATCHES_SQL}),
r AS (SELECT competition, season, team FROM ({ROSTER_SQL}) x),
l AS (SELECT competition, season, latest_matchday FROM ({LATEST_MATCHDAY_SQL}) x
      WHERE latest_matchday IS NOT NULL),
g AS (SELECT r.competition, r.season, r.team, d.matchday
      FROM r JOIN l USING (competition, season),
           LATERAL (SELECT unnest(range(1, l.latest_matchday + 1)) AS matchday) d),
c AS (SELECT g.competition, g.season, g.matchday, g.team,
             (SELECT count(*) FROM tm WHERE tm.competition = g.competition AND tm.season = g.season
                AND tm.team = g.team AND tm.matchday <= g.matchday) AS played,
             (SELECT coalesce(sum(points), 0) FROM tm WHERE tm.competition = g.competition
                AND tm.season = g.season AND tm.team = g.team AND tm.matchday <= g.matchday) AS points,
             (SELECT coalesce(sum(goals_for), 0) FROM tm WHERE tm.competition = g.competition
                AND tm.season = g.season AND tm.team = g.team AND tm.matchday <= g.matchday) AS goals_for,
             (SELECT coalesce(sum(goals_for - goals_against), 0) FROM tm
               WHERE tm.competition = g.competition AND tm.season = g.season AND tm.team = g.team
                 AND tm.matchday <= g.matchday) AS goal_diff
      FROM g)
SELECT *, row_number() OVER (PARTITION BY competition, season, matchday
          ORDER BY points DESC, goal_diff DESC, goals_for DESC, team) AS position
FROM c
"""

POINTS_GAPS_SQL = f"""
WITH s AS ({STANDINGS_SQL})
SELECT competition, season, team, position, points,
       first_value(points) OVER w - points AS gap_to_leader,
       lag(points) OVER w - points AS gap_to_above
FROM s WINDOW w AS (PARTITION BY competition, season ORDER BY position)
"""

ALL_TIME_TABLE_SQL = f"""
WITH tm AS ({TEAM_MATCHES_SQL}),
t AS (SELECT competition, team, count(DISTINCT season) AS seasons, {_TOTALS} FROM tm GROUP BY ALL)
SELECT competition, team, seasons, played, won, drawn, lost, goals_for, goals_against, goal_diff,
       points,
       row_number() OVER (PARTITION BY competition
                          ORDER BY points DESC, goal_diff DESC, team) AS position
FROM t
"""

SEASON_OVER_SEASON_SQL = f"""
WITH s AS ({STANDINGS_SQL})
SELECT s.competition, s.season, s.team, s.points, s.position, p.points AS prev_points,
       p.position AS prev_position, s.points - p.points AS points_change,
       p.position - s.position AS position_change
FROM s LEFT JOIN s p ON p.competition = s.competition AND p.season = s.season - 1 AND p.team = s.team
"""

DISTINCT_CLUBS_SQL = ROSTER_SQL


def season_summary(
    matches: DataFrame, rules: Rules = DEFAULT_RULES, focus: str | None = None
) -> DataFrame:
    """Every per-club measure of the report in one pass over the current matches.

    All matches (any status) are unpivoted once; one grouped aggregate keyed by
    (K, team) computes the finished-match measures conditionally, keeps the
    club's results in kickoff order, and takes the next scheduled fixture. The
    table-level values (latest round, club count) and the previous-round table
    then come from windows over K on the aggregated rows, which hold one
    table's clubs each, so the matches are read and shuffled once.
    Rows are the clubs with at least one finished match.
    """
    fin = (F.col("status") == "FINISHED") & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    sides = F.array(
        F.struct(
            F.lit("H").alias("venue"),
            F.col("home_team").alias("team"),
            F.col("away_team").alias("opponent"),
            F.col("home_goals").alias("goals_for"),
            F.col("away_goals").alias("goals_against"),
        ),
        F.struct(
            F.lit("A").alias("venue"),
            F.col("away_team").alias("team"),
            F.col("home_team").alias("opponent"),
            F.col("away_goals").alias("goals_for"),
            F.col("home_goals").alias("goals_against"),
        ),
    )
    rows = matches.select(
        *K, "match_id", "matchday", "kickoff", "status", fin.alias("fin"),
        F.concat(F.col("home_goals").cast("string"), F.lit("-"), F.col("away_goals").cast("string")).alias("score"),
        F.inline(sides),
    )
    result = F.when(F.col("goals_for") > F.col("goals_against"), "W").when(
        F.col("goals_for") == F.col("goals_against"), "D"
    ).otherwise("L")
    rows = rows.withColumn("result", F.when(F.col("fin"), result)).withColumn(
        "points",
        F.when(F.col("result") == "W", rules.win_points)
        .when(F.col("result") == "D", rules.draw_points)
        .when(F.col("result") == "L", rules.loss_points),
    )
    f = F.col("fin")
    home = f & (F.col("venue") == "H")
    away = f & (F.col("venue") == "A")
    aggs = [
        F.count_if(f).alias("played"),
        F.count_if(F.col("result") == "W").alias("won"),
        F.count_if(F.col("result") == "D").alias("drawn"),
        F.count_if(F.col("result") == "L").alias("lost"),
        F.sum(F.when(f, F.col("goals_for"))).cast("long").alias("goals_for"),
        F.sum(F.when(f, F.col("goals_against"))).cast("long").alias("goals_against"),
        F.sum("points").cast("long").alias("points"),
        F.count_if(home).alias("home_played"),
        F.coalesce(F.sum(F.when(home, F.col("points"))), F.lit(0)).cast("long").alias("home_points"),
        F.count_if(away).alias("away_played"),
        F.coalesce(F.sum(F.when(away, F.col("points"))), F.lit(0)).cast("long").alias("away_points"),
        F.count_if(f & (F.col("goals_against") == 0)).alias("clean_sheets"),
        F.max(F.when(f, F.col("matchday"))).alias("_club_latest"),
        F.sort_array(
            F.collect_list(
                F.when(
                    f,
                    F.struct(
                        "kickoff", "match_id", "result", "points", "matchday",
                        (F.col("goals_for") - F.col("goals_against")).alias("gd"),
                    ),
                )
            )
        ).alias("games"),
        F.min(
            F.when(
                F.col("status") == "SCHEDULED",
                F.struct(F.col("kickoff").isNull(), "kickoff", "match_id", "opponent", "venue"),
            )
        ).alias("_next"),
    ]
    if focus is not None:
        vs = f & (F.col("opponent") == F.lit(focus))
        focus_points = (
            F.when(F.col("result") == "L", rules.win_points)
            .when(F.col("result") == "D", rules.draw_points)
            .otherwise(rules.loss_points)
        )
        own = F.concat(F.col("goals_against").cast("string"), F.lit("-"), F.col("goals_for").cast("string"))
        aggs += [
            F.count_if(vs).alias("meetings"),
            F.sum(F.when(vs, focus_points)).cast("long").alias("focus_points_raw"),
            F.min(F.when(vs & (F.col("venue") == "A"), F.struct("kickoff", "match_id", "score", own.alias("own")))).alias("_fh"),
            F.min(F.when(vs & (F.col("venue") == "H"), F.struct("kickoff", "match_id", "score", own.alias("own")))).alias("_fa"),
        ]
    s = rows.groupBy(*K, "team").agg(*aggs)
    in_last = F.filter("games", lambda g: g["matchday"] == F.col("_club_latest"))
    # Arrays are reduced to scalars here, before any window over the table key,
    # so a table's window partition holds one small row per club.
    s = s.select(
        "*",
        (F.col("goals_for") - F.col("goals_against")).alias("goal_diff"),
        *_sequence_measures(rules),
        F.size(in_last).alias("_last_n"),
        F.aggregate(in_last, F.lit(0).cast("long"), lambda acc, g: acc + g["points"]).alias("_last_pts"),
        F.aggregate(in_last, F.lit(0).cast("long"), lambda acc, g: acc + g["gd"]).alias("_last_gd"),
        F.col("_next.match_id").alias("next_match_id"),
        F.concat(F.col("_next.opponent"), F.lit(" ("), F.col("_next.venue"), F.lit(")")).alias("next_label"),
    ).drop("games", "_next")
    per_table = Window.partitionBy(*K)
    s = s.withColumn("clubs", F.count(F.lit(1)).over(per_table)).withColumn(
        "latest_matchday", F.max("_club_latest").over(per_table)
    )
    s = s.where(F.col("played") > 0)
    # The previous table leaves out the club's matches of the table's latest round.
    in_latest = F.col("latest_matchday").isNotNull() & (F.col("_club_latest") == F.col("latest_matchday"))
    prev_played = F.col("played") - F.when(in_latest, F.col("_last_n")).otherwise(0)
    has_prev = F.col("_prev_played") > 0
    s = (
        s.withColumn("_prev_played", prev_played)
        .withColumn(
            "previous_points",
            F.when(has_prev, F.col("points") - F.when(in_latest, F.col("_last_pts")).otherwise(0)),
        )
        .withColumn(
            "previous_goal_diff",
            F.when(has_prev, F.col("goal_diff") - F.when(in_latest, F.col("_last_gd")).otherwise(0)),
        )
    )
    for k in range(1, rules.form_length + 1):
        s = s.withColumn(f"f{k}", _slot(F.col("seq"), F.col("played"), k))
    if focus is not None:
        s = s.select(
            "*",
            F.col("_fh.score").alias("focus_home"),
            F.col("_fh.own").alias("focus_home_own"),
            F.col("_fa.score").alias("focus_away"),
            F.col("_fa.own").alias("focus_away_own"),
        ).drop("_fh", "_fa")
    s = number_positions(s, rules_order(rules))
    prev_window = Window.partitionBy(*K, has_prev).orderBy(
        F.desc("previous_points"), F.desc("previous_goal_diff"), F.asc("team")
    )
    s = s.withColumn("previous_position", F.when(has_prev, F.row_number().over(prev_window)))
    return s.withColumn(
        "movement",
        F.when(F.col("position") < F.col("previous_position"), "▲")
        .when(F.col("position") > F.col("previous_position"), "▼")
        .otherwise("="),
    )


def form_table(tm: DataFrame, last: int = 6, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The table over each club's last `last` finished matches of the season.

    The per-club top-n filter plans as a window group limit, so each task keeps
    only a club's newest matches before the shuffle.
    """
    newest = Window.partitionBy(*K, "team").orderBy(F.desc("kickoff"), F.desc("match_id"))
    recent = tm.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") <= last)
    t = recent.groupBy(*K, "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("result") == "W").alias("won"),
        F.count_if(F.col("result") == "D").alias("drawn"),
        F.count_if(F.col("result") == "L").alias("lost"),
        F.sum("goals_for").cast("long").alias("goals_for"),
        F.sum("goals_against").cast("long").alias("goals_against"),
        F.sum("points").cast("long").alias("points"),
    )
    t = t.withColumn("goal_diff", F.col("goals_for") - F.col("goals_against"))
    return number_positions(t, table_order()).select(*STANDINGS_COLUMNS)


FORM_TABLE_SQL = f"""
WITH tm AS ({TEAM_MATCHES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY competition, season, team
                                   ORDER BY kickoff DESC, match_id DESC) AS n FROM tm),
t AS (SELECT competition, season, team, {_TOTALS} FROM r WHERE n <= 6 GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY competition, season
          ORDER BY points DESC, goal_diff DESC, team) AS position
FROM t
"""
