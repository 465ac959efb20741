"""pitchside: league tables and match analytics for football results on Spark.

Every job is a lazy DataFrame-to-DataFrame transformation built from Spark SQL
functions, keyed by the table key K = (competition, season), so one Spark job
computes the tables of any number of competitions and seasons at once.
"""

from pitchside.rules import Rules, DEFAULT_RULES

__all__ = ["Rules", "DEFAULT_RULES"]
