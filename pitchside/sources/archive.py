"""The results archive: one CSV file per season and division.

Files of different eras carry different column sets, so every line is mapped
to columns by its own file's header, never by position. Competition is the
file's division code and season comes from the four-digit code in its path
('9394/E0.csv' is season 1993 of E0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.results import winner_from_goals
from pitchside.functions.text import strip_space
from pitchside.functions.timeparse import day_first_date, season_code, season_of_date, two_digit_year
from pitchside.session import checkpoint_dir
from pitchside.sources.tables import ARCHIVE_COLUMNS, RESULT_FILES

# Names of the four top division codes of the archive's home country.
DIVISION_NAMES = {
    "E0": "Premier League",
    "E1": "Championship",
    "E2": "League One",
    "E3": "League Two",
}

# Lower-case output names of the archive columns ('AS' is a reserved word).
LOWER_NAMES = {c: c.lower() for c in ARCHIVE_COLUMNS} | {
    "Date": "date_text",
    "HomeTeam": "home_team",
    "AwayTeam": "away_team",
    "AS": "as_shots",
}

# Quoted parts may hold line breaks and commas; a quote that never closes ends with its line.
_CSV_RECORD = r'((?:[^"\r\n]++|"[^"]*+"|"[^\r\n]*+)*+)(?:\r\n|\n|\r|$)'
_CSV_FIELD = r',((?:"[^"]*+")++(?=,|$)|[^,]*+)'


def _csv_fields(record: Column) -> Column:
    """A record's fields as written, without the quotes around them; empty ones are null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_CSV_FIELD))

    def value(field: Column) -> Column:
        quoted = field.rlike('(?s)^".*"$') & (F.length(field) > 1)
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(quoted, inner).otherwise(field), F.lit(""))

    return F.transform(raw, value)


def read_archive_csv(spark: SparkSession, paths: list[str] | str, blank_lines: bool = False) -> DataFrame:
    """Read archive CSV files into the result_files line shape.

    Each file is read whole (a season file is a few hundred lines) and split into
    numbered lines, the header being line 1; line breaks in a quoted field don't count.
    Every line's fields are matched to the names in its own file's header, so files with
    different column sets never shift values. Text stays as it is written, white space
    included. `source_file` is the path's last two components ('9394/E0.csv').
    """
    raw = spark.read.text(paths, wholetext=True).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+)$", 1).alias("source_file"),
        # A byte-order mark would hide the first column's name.
        F.regexp_replace("value", "^\ufeff", "").alias("value"),
    )
    records = raw.select("source_file", F.regexp_extract_all("value", F.lit(_CSV_RECORD)).alias("records"))
    # The pattern also matches at the very end, behind the last line.
    body = F.slice("records", F.lit(2), F.greatest(F.size("records") - 2, F.lit(0)))
    names = F.transform(_csv_fields(F.get("records", F.lit(0))), lambda name: F.trim(name))
    lines = records.select("source_file", names.alias("names"), F.posexplode(body).alias("at", "text"))
    if not blank_lines:
        lines = lines.filter("text != ''")
    fields = lines.select("source_file", (F.col("at") + 2).alias("line_no"), "names", _csv_fields(F.col("text")).alias("vals"))
    cols = []
    for field in RESULT_FILES.fields[2:]:
        pos = F.array_position("names", F.lit(field.name))
        value = F.get("vals", (pos - 1).cast("int"))
        cols.append(F.when(pos > 0, value).try_cast(field.dataType).alias(field.name))
    return fields.select("source_file", "line_no", *cols)


def _has_value() -> F.Column:
    return F.greatest(*[F.col(c).isNotNull() for c in ARCHIVE_COLUMNS])


def nonblank(lines: DataFrame) -> DataFrame:
    """Lines with any value besides source_file and line_no."""
    return lines.where(_has_value())


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with repeated copies collapsed (copies share file and line)."""
    return nonblank(lines).dropDuplicates(["source_file", "line_no"])


def path_competition(source_file: str = "source_file"):
    return F.regexp_extract(F.col(source_file), r"([^/]+)\.csv$", 1)


def path_season(source_file: str = "source_file"):
    return two_digit_year(F.regexp_extract(F.col(source_file), r"(?:^|/)(\d{2})\d{2}/[^/]+$", 1))


def results_csv_scan(lines: DataFrame) -> DataFrame:
    """Non-blank lines with the 24 archive columns typed and the date parsed."""
    out = [F.col("source_file"), F.col("line_no")]
    for c in ARCHIVE_COLUMNS:
        out.append(F.col(c).alias(LOWER_NAMES[c]))
        if c == "Date":
            out.append(day_first_date("Date").alias("match_date"))
    return nonblank(lines).select(*out)


def archive_union(lines: DataFrame) -> DataFrame:
    """All archive lines by name, with competition and season from the path."""
    return distinct_lines(lines).select(
        "source_file",
        "line_no",
        path_competition().alias("competition"),
        path_season().alias("season"),
        F.col("Div").alias("div"),
        day_first_date("Date").alias("match_date"),
        F.col("Time").alias("time"),
        strip_space("HomeTeam").alias("home_team"),
        strip_space("AwayTeam").alias("away_team"),
        F.col("FTHG").alias("fthg"),
        F.col("FTAG").alias("ftag"),
        F.col("Referee").alias("referee"),
    )


def archive_selection(
    lines: DataFrame,
    first_season: int = 1993,
    last_season: int = 2022,
    divisions: tuple[str, ...] = ("E0", "E1", "E2", "E3"),
) -> DataFrame:
    """Archive files of a season range times a set of division codes, with their non-blank lines.

    A file with only blank lines is listed with 0.
    """
    files = lines.groupBy("source_file").agg(F.count_if(_has_value()).alias("lines"))
    shaped = files.select(
        "source_file",
        path_season().alias("season"),
        path_competition().alias("division"),
        "lines",
        F.col("source_file").rlike(r"^\d{4}/[^/]+\.csv$").alias("_ok"),
    )
    return shaped.where(
        F.col("_ok")
        & F.col("division").isin(list(divisions))
        & F.col("season").between(first_season, last_season)
    ).drop("_ok")


def mixed_dates(lines: DataFrame) -> DataFrame:
    return (
        lines.dropDuplicates(["source_file", "line_no"])
        .select("source_file", "line_no", F.col("Date").alias("date_text"), day_first_date("Date").alias("match_date"))
    )


def season_labels(lines: DataFrame, start_month: int = 8) -> DataFrame:
    d = mixed_dates(lines).where(F.col("match_date").isNotNull())
    season = season_of_date("match_date", start_month)
    return d.select(
        "source_file",
        "line_no",
        "match_date",
        season.alias("season"),
        season_code(season).alias("season_code"),
        F.substring_index("source_file", "/", 1).alias("path_code"),
    )


def division_label(div, labels: dict[str, str] | None = None):
    """Whole-value lookup of a division code's name; other codes pass through."""
    mapping = labels if labels is not None else DIVISION_NAMES
    pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
    d = F.col(div) if isinstance(div, str) else div
    return F.coalesce(F.try_element_at(F.create_map(*pairs), d), d)


def division_labels(lines: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    counts = lines.where(F.col("Div").isNotNull()).groupBy(F.col("Div").alias("div")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    return counts.select("div", division_label("div", labels).alias("label"), "lines")


def chrono_order() -> list:
    """Date, time, division and home club (nulls last), then file and line."""
    return [
        F.asc_nulls_last("match_date"),
        F.asc_nulls_last("time"),
        F.asc_nulls_last("div"),
        F.asc_nulls_last("home_team"),
        F.asc("source_file"),
        F.asc("line_no"),
    ]


def dense_order_ids(df: DataFrame, order: list, name: str) -> DataFrame:
    """A gapless zero-based id in a total order, computed without a single-task window.

    A global sort range-partitions the rows; each row's place within its sorted
    partition plus the count of rows in all earlier partitions gives its id.
    The sorted rows are checkpointed to the shared checkpoint folder first, so
    the partition layout the offsets describe cannot change on recomputation
    after a lost executor. Only one count per partition meets in a small
    broadcast table.
    """
    checkpoint_dir(df.sparkSession)
    placed = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = sizes.select(
        "_pid",
        "_first",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    return (
        placed.join(offsets, "_pid")
        .withColumn(name, F.coalesce(F.col("_before"), F.lit(0)) + F.col("_mid") - F.col("_first"))
        .drop("_pid", "_mid", "_first", "_before")
    )


def chronological_ids(lines: DataFrame) -> DataFrame:
    """A dense zero-based match id over all archive lines in chronological order."""
    u = archive_union(lines).select("source_file", "line_no", "match_date", "time", "div", "home_team")
    return dense_order_ids(u, chrono_order(), "match_id").select(
        "source_file", "line_no", "match_date", "time", "div", "home_team", "match_id"
    )


def first_last_rows(ids: DataFrame, n: int = 5) -> DataFrame:
    """First and last n matches of the archive in chronological order."""
    total = ids.select(F.count(F.lit(1))).scalar()
    cols = ["match_id", "source_file", "line_no", "match_date", "time", "div", "home_team"]
    head = ids.where(F.col("match_id") < n).select(F.lit("head").alias("end"), *cols)
    tail = ids.where(F.col("match_id") >= total - n).select(F.lit("tail").alias("end"), *cols)
    return head.unionByName(tail)


def _kickoff_of(match_date, time):
    day = F.date_format(match_date, "yyyy-MM-dd")
    fmt = F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")
    at_time = F.try_to_timestamp(F.concat(day, F.lit("T"), F.trim(time), F.lit(":00Z")), fmt)
    midnight = F.try_to_timestamp(F.concat(day, F.lit("T00:00:00Z")), fmt)
    return F.coalesce(at_time, midnight)


def archive_ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The archive as canonical matches, and the lines set aside with a reason."""
    u = archive_union(lines)
    ids = chronological_ids(lines).select("source_file", "line_no", "match_id")
    reason = (
        F.when(F.col("match_date").isNull(), "no valid date")
        .when(F.col("home_team").isNull() | (F.col("home_team") == ""), "no home team")
        .when(F.col("away_team").isNull() | (F.col("away_team") == ""), "no away team")
        .when(F.col("home_team") == F.col("away_team"), "same club on both sides")
    )
    checked = u.withColumn("reason", reason)
    quarantine = checked.where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "competition", "season", "reason"
    )
    good = checked.where(F.col("reason").isNull()).join(ids, ["source_file", "line_no"])
    has_goals = F.col("fthg").isNotNull() & F.col("ftag").isNotNull()
    matches = good.select(
        "competition",
        "season",
        "match_id",
        _kickoff_of(F.col("match_date"), F.col("time")).alias("kickoff"),
        F.when(has_goals, "FINISHED").otherwise("ABANDONED").alias("status"),
        "home_team",
        "away_team",
        F.col("fthg").alias("home_goals"),
        F.col("ftag").alias("away_goals"),
        winner_from_goals("fthg", "ftag").alias("winner"),
    )
    return matches, quarantine


# Reference SQL (DuckDB) of the archive jobs over the result_files table.

DATE_SQL_EXPR = """CASE
  WHEN regexp_matches(Date, '^\\d{1,2}/\\d{1,2}/\\d{4}$')
    THEN CAST(try_strptime(Date, '%d/%m/%Y') AS DATE)
  WHEN regexp_matches(Date, '^\\d{1,2}/\\d{1,2}/\\d{2}$')
    THEN CAST(try_strptime(regexp_extract(Date, '^(\\d{1,2}/\\d{1,2}/)', 1)
         || CAST(CASE WHEN CAST(right(Date, 2) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END
                 + CAST(right(Date, 2) AS INTEGER) AS VARCHAR), '%d/%m/%Y') AS DATE)
END"""

NONBLANK_SQL = """
SELECT * FROM result_files
WHERE coalesce(Div, Date, Time, HomeTeam, AwayTeam, FTR, HTR, Referee) IS NOT NULL
   OR coalesce(FTHG, FTAG, HTHG, HTAG, HS, "AS", HST, AST, HF, AF, HC, AC, HY, AY, HR, AR) IS NOT NULL
"""

DISTINCT_LINES_SQL = f"SELECT DISTINCT * FROM ({NONBLANK_SQL}) n"

PATH_SEASON_SQL_EXPR = """CASE WHEN CAST(substr(regexp_extract(source_file, '(\\d{4})/[^/]+$', 1), 1, 2) AS INTEGER) >= 69
  THEN 1900 ELSE 2000 END + CAST(substr(regexp_extract(source_file, '(\\d{4})/[^/]+$', 1), 1, 2) AS INTEGER)"""

PATH_COMPETITION_SQL_EXPR = "regexp_extract(source_file, '([^/]+)\\.csv$', 1)"

RESULTS_CSV_SCAN_SQL = f"""
SELECT source_file, line_no, Div AS div, Date AS date_text, {DATE_SQL_EXPR} AS match_date,
       Time AS time, HomeTeam AS home_team, AwayTeam AS away_team, FTHG AS fthg, FTAG AS ftag,
       FTR AS ftr, HTHG AS hthg, HTAG AS htag, HTR AS htr, Referee AS referee, HS AS hs,
       "AS" AS as_shots, HST AS hst, AST AS ast, HF AS hf, AF AS af, HC AS hc, AC AS ac,
       HY AS hy, AY AS ay, HR AS hr, AR AS ar
FROM ({NONBLANK_SQL}) n
"""

ARCHIVE_UNION_SQL = f"""
SELECT source_file, line_no, {PATH_COMPETITION_SQL_EXPR} AS competition,
       {PATH_SEASON_SQL_EXPR} AS season, Div AS div, {DATE_SQL_EXPR} AS match_date, Time AS time,
       trim(HomeTeam) AS home_team, trim(AwayTeam) AS away_team, FTHG AS fthg, FTAG AS ftag,
       Referee AS referee
FROM ({DISTINCT_LINES_SQL}) d
"""

ARCHIVE_SELECTION_SQL = f"""
SELECT source_file, {PATH_SEASON_SQL_EXPR} AS season, {PATH_COMPETITION_SQL_EXPR} AS division,
       count(*) AS lines
FROM ({NONBLANK_SQL}) n
WHERE regexp_matches(source_file, '^\\d{{4}}/[^/]+\\.csv$')
GROUP BY ALL
HAVING division IN ('E0', 'E1', 'E2', 'E3') AND season BETWEEN 1993 AND 2022
"""

MIXED_DATES_SQL = f"""
SELECT DISTINCT source_file, line_no, Date AS date_text, {DATE_SQL_EXPR} AS match_date
FROM result_files
"""

SEASON_LABELS_SQL = f"""
WITH d AS (SELECT * FROM ({MIXED_DATES_SQL}) x WHERE match_date IS NOT NULL),
s AS (SELECT *, CASE WHEN month(match_date) >= 8 THEN year(match_date)
                     ELSE year(match_date) - 1 END AS season FROM d)
SELECT source_file, line_no, match_date, season,
       lpad(CAST(season % 100 AS VARCHAR), 2, '0') || lpad(CAST((season + 1) % 100 AS VARCHAR), 2, '0')
         AS season_code,
       split_part(source_file, '/', 1) AS path_code
FROM s
"""

DIVISION_LABELS_SQL = """
SELECT Div AS div,
       CASE Div WHEN 'E0' THEN 'Premier League' WHEN 'E1' THEN 'Championship'
                WHEN 'E2' THEN 'League One' WHEN 'E3' THEN 'League Two' ELSE Div END AS label,
       count(*) AS lines
FROM result_files WHERE Div IS NOT NULL GROUP BY ALL
"""

CHRONOLOGICAL_IDS_SQL = f"""
SELECT source_file, line_no, match_date, time, div, home_team,
       row_number() OVER (ORDER BY match_date NULLS LAST, time NULLS LAST, div NULLS LAST,
                          home_team NULLS LAST, source_file, line_no) - 1 AS match_id
FROM ({ARCHIVE_UNION_SQL}) u
"""

FIRST_LAST_ROWS_SQL = f"""
WITH c AS ({CHRONOLOGICAL_IDS_SQL}), n AS (SELECT count(*) AS total FROM c)
SELECT 'head' AS "end", c.* FROM c WHERE match_id < 5
UNION ALL
SELECT 'tail', c.* FROM c, n WHERE match_id >= total - 5
"""

ARCHIVE_INGEST_SQL = f"""
WITH u AS ({ARCHIVE_UNION_SQL}), ids AS ({CHRONOLOGICAL_IDS_SQL})
SELECT u.competition, u.season, ids.match_id,
       u.match_date + coalesce(
         CAST(try_strptime(trim(u.time), '%H:%M') AS TIME), TIME '00:00:00') AS kickoff,
       CASE WHEN fthg IS NOT NULL AND ftag IS NOT NULL THEN 'FINISHED' ELSE 'ABANDONED' END AS status,
       u.home_team, u.away_team, fthg AS home_goals, ftag AS away_goals,
       CASE WHEN fthg > ftag THEN 'HOME_TEAM' WHEN fthg < ftag THEN 'AWAY_TEAM'
            WHEN fthg = ftag THEN 'DRAW' END AS winner
FROM u JOIN ids USING (source_file, line_no)
WHERE u.match_date IS NOT NULL AND u.home_team IS NOT NULL AND u.home_team <> ''
  AND u.away_team IS NOT NULL AND u.away_team <> '' AND u.home_team <> u.away_team
"""
