"""Text column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (any Unicode space, not only ' ')."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def scoreline(first: Column | str, second: Column | str) -> Column:
    """'a-b'; null when either side is null (concat propagates nulls)."""
    a = F.col(first) if isinstance(first, str) else first
    b = F.col(second) if isinstance(second, str) else second
    return F.concat(a.cast("string"), F.lit("-"), b.cast("string"))


def html_escape(c: Column | str) -> Column:
    """Escape & < > " for use inside HTML text or a double-quoted attribute."""
    x = F.col(c) if isinstance(c, str) else c
    x = F.replace(x, F.lit("&"), F.lit("&amp;"))
    x = F.replace(x, F.lit("<"), F.lit("&lt;"))
    x = F.replace(x, F.lit(">"), F.lit("&gt;"))
    return F.replace(x, F.lit('"'), F.lit("&quot;"))


def crest_tag(url: Column | str) -> Column:
    """A 30-pixel crest image tag for a URL, or '-' when the URL is null."""
    u = F.col(url) if isinstance(url, str) else url
    tag = F.concat(F.lit('<img src="'), html_escape(u), F.lit('" height="30" alt="logo">'))
    return F.when(u.isNotNull(), tag).otherwise(F.lit("-"))
