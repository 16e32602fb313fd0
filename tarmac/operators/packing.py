"""Text columns that travel as one.

In a shuffle every column of a row takes room of its own, which for short texts
is more than the text. Rows with many of them take about half the room if these
are joined into one text on the way. Every text comes back as it was, null too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The unit separator parts the texts. A record separator stands for null, and with a digit for either of the two.
BETWEEN, MARK = "\x1f", "\x1e"


def _written(name: str) -> Column:
    text = F.replace(F.replace(F.col(name), F.lit(MARK), F.lit(f"{MARK}1")), F.lit(BETWEEN), F.lit(f"{MARK}2"))
    return F.coalesce(text, F.lit(MARK))


def joined_texts(texts: list[str]) -> Column:
    """The text columns ``texts`` joined into one text."""
    return F.concat_ws(BETWEEN, *[_written(c) for c in texts])


def _plain(text: Column) -> Column:
    plain = F.replace(F.replace(text, F.lit(f"{MARK}2"), F.lit(BETWEEN)), F.lit(f"{MARK}1"), F.lit(MARK))
    return F.when(text != MARK, plain)


def unpack_texts(df: DataFrame, texts: list[str], columns: list[str], packed: str = "_texts") -> DataFrame:
    """The given ``columns`` of rows whose column ``packed`` holds the joined ``texts``."""
    parts = df.withColumn(packed, F.split(packed, BETWEEN, -1))
    return parts.select(*[_plain(F.get(packed, F.lit(texts.index(c)))).alias(c) if c in texts else c for c in columns])


def pack_texts(df: DataFrame, texts: list[str], out: str = "_texts") -> DataFrame:
    """Replace the text columns ``texts`` by one column ``out``."""
    return df.select(*[c for c in df.columns if c not in texts], joined_texts(texts).alias(out))
