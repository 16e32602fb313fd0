"""Type the birth dates of passenger files that don't say how they write dates.

A single date such as 05-04-1990 doesn't tell day from month, but a whole
file does as soon as one of its dates fits only one format. So every file is
read once, counting for each format the dates that don't fit it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Name, shape and pattern of the formats that files may use.
DATE_FORMATS = {
    "year_first": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
    "day_first": (r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z", "dd-MM-yyyy"),
    "month_first": (r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z", "MM-dd-yyyy"),
}


def _read(text: Column, name: str) -> Column:
    shape, pattern = DATE_FORMATS[name]
    return F.when(text.rlike(shape), F.try_to_date(text, pattern))


def infer_birth_dates(records: DataFrame) -> DataFrame:
    """``feed_file``, ``line_no``, the file's ``date_format`` and ``dob`` as a date, from dates as text.

    A file's format is the only one that all its dates fit; it is 'ambiguous' if several do and 'none' if none
    does, and its dates are then null. Missing dates ('' or null) fit every format and stay null.
    """
    given = F.nullif(F.col("dob"), F.lit(""))
    misfits = [F.count_if(given.isNotNull() & _read(given, name).isNull()).alias(name) for name in DATE_FORMATS]
    fitting = F.filter(F.array(*[F.when(F.col(name) == 0, F.lit(name)) for name in DATE_FORMATS]), lambda name: name.isNotNull())
    found = F.when(F.size("fitting") == 1, F.get("fitting", F.lit(0))).when(F.size("fitting") > 1, "ambiguous").otherwise("none")
    files = records.groupBy("feed_file").agg(*misfits).select("feed_file", fitting.alias("fitting")).select("feed_file", found.alias("date_format"))
    dates = F.coalesce(*[F.when(F.col("date_format") == name, _read(given, name)) for name in DATE_FORMATS])
    return records.join(files, "feed_file").select("feed_file", "line_no", "date_format", dates.alias("dob"))
