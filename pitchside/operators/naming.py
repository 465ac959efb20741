"""Short display names for clubs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.text import strip_space


def alias_suggestions(feed: DataFrame) -> DataFrame:
    """For every club name of a competition, the fewest of its words that tell it from all others there.

    A name's rarest words come first, by the number of names in the whole feed that
    have them. A name whose words all stand in another one too is suggested whole.
    """
    sides = F.explode(F.array(strip_space("home_team.short_name"), strip_space("away_team.short_name")))
    names = feed.select("competition", sides.alias("name")).filter("name != ''").distinct()
    split = names.withColumn("words", F.array_distinct(F.split("name", r"[\s\p{Z}]+")))
    spread = split.select("competition", "name", "words", F.posexplode("words").alias("place", "word"))
    names_with = spread.groupBy("word").agg(F.count_distinct("name").alias("names"))
    order = F.sort_array(F.collect_list(F.struct("names", "place", "word")))
    ranked = spread.join(names_with, "word").groupBy("competition", "name", "words").agg(order.alias("ranked"))
    ranked = ranked.select("competition", "name", "words", F.transform("ranked", lambda w: w["word"]).alias("ranked"))

    # Only names with its rarest word can be taken for a name; each shares some words from the front.
    others = spread.select("competition", F.col("word").alias("rarest"), F.col("name").alias("other"), F.col("words").alias("other_words"))
    compared = ranked.withColumn("rarest", F.col("ranked")[0]).join(others, ["competition", "rarest"])
    missing = F.array_position(F.transform("ranked", lambda w: F.array_contains("other_words", w)), False)
    words = F.when(F.col("name") == F.col("other"), 1).when(missing == 0, F.size("ranked") + 1).otherwise(missing)
    needed = compared.groupBy("competition", "name", "words", "ranked").agg(F.max(words).cast("int").alias("needed"))
    chosen = F.slice("ranked", F.lit(1), F.col("needed"))
    short = F.array_join(F.filter("words", lambda w: F.array_contains(chosen, w)), " ")
    return needed.select("competition", "name", F.when(F.col("needed") > F.size("ranked"), F.col("name")).otherwise(short).alias("suggestion"))


# Reference SQL (DuckDB): tries every number of words for every name.
ALIAS_SUGGESTIONS_SQL = """
WITH n AS (
  SELECT DISTINCT competition, name FROM (
    SELECT competition, trim(home_team.short_name) AS name FROM match_feed
    UNION ALL SELECT competition, trim(away_team.short_name) FROM match_feed) x WHERE name <> ''),
p AS (SELECT competition, name, string_split_regex(name, '\\s+') AS parts FROM n),
w AS (SELECT competition, name, word, min(place) AS place FROM (
        SELECT competition, name, unnest(parts) AS word, generate_subscripts(parts, 1) AS place FROM p) GROUP BY ALL),
f AS (SELECT word, count(DISTINCT name) AS names FROM w GROUP BY ALL),
r AS (SELECT competition, name, word, place,
             row_number() OVER (PARTITION BY competition, name ORDER BY names, place) AS rank FROM w JOIN f USING (word)),
k AS (SELECT a.competition, a.name, a.rank AS words,
             (SELECT count(*) FROM n o WHERE o.competition = a.competition AND o.name <> a.name AND NOT EXISTS (
                SELECT 1 FROM r b WHERE b.competition = a.competition AND b.name = a.name AND b.rank <= a.rank
                AND NOT EXISTS (SELECT 1 FROM w c WHERE c.competition = o.competition AND c.name = o.name AND c.word = b.word))) AS others
      FROM r a),
least AS (SELECT competition, name, min(words) FILTER (others = 0) AS words FROM k GROUP BY ALL)
SELECT l.competition, l.name,
       CASE WHEN l.words IS NULL THEN l.name
            ELSE (SELECT string_agg(r.word, ' ' ORDER BY r.place) FROM r
                  WHERE r.competition = l.competition AND r.name = l.name AND r.rank <= l.words) END AS suggestion
FROM least l
"""
