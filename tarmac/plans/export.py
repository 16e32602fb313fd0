"""Headerless CSV export of the flight dimension for a bulk loader."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.config import scratch_path
from tarmac.plans.dimensions import flight_dimension
from tarmac.plans.layers import FeedLayers, high_water_mark, timestamp_literal

# CSV dialect of the export: comma separated, '"' quotes with doubled inner
# quotes, spaces kept, null as an empty unquoted field.
CSV_WRITE_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}

CSV_READ_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}


def _double_text(c: Column) -> Column:
    """Shortest round-trip decimal text of a double ('2.5', '13.0'), null kept.

    Spark prints very large and very small doubles with an exponent ('1.25E-5');
    their digits are moved to where they belong ('0.0000125').
    """
    text = c.cast("string")
    parts = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    group = lambda k: F.regexp_extract(text, parts, k)
    digits = F.regexp_replace(F.concat(group(2), group(3)), "0+$", "")
    # Digits before the point; only rows with an exponent get here.
    whole = F.when(text.rlike(parts), group(4).cast("int") + 1).otherwise(1)
    padded = F.rpad(digits, F.greatest(F.length(digits), whole + 1), "0")
    large = F.concat(F.substring(padded, F.lit(1), whole), F.lit("."), F.substring(padded, whole + 1, F.length(padded)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -whole), digits)
    return F.when(text.rlike(parts), F.concat(group(1), F.when(whole > 0, large).otherwise(small))).otherwise(text)


def csv_lines(df: DataFrame) -> DataFrame:
    """One CSV line per row, fields in column order."""
    fields = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DoubleType):
            fields.append(_double_text(F.col(f.name)).alias(f.name))
        else:
            fields.append(F.col(f.name))
    return df.select(F.to_csv(F.struct(*fields), CSV_WRITE_OPTIONS).alias("line"))


def export_dim_flight_csv(spark: SparkSession, tables_dir: str, export_dir: str | None = None,
                          load_time: datetime | str | None = None) -> DataFrame:
    """Write the flight dimension as headerless CSV files and return the lines written."""
    layers = FeedLayers(spark, tables_dir)
    if load_time is None:
        load_time = high_water_mark(layers.flight_feed).replace(microsecond=0)
    dim = flight_dimension(layers.flights, layers.delays, timestamp_literal(load_time))
    lines = csv_lines(dim)
    lines.write.mode("overwrite").text(export_dir or scratch_path(spark, "dim_flight_csv"))
    return lines


def read_exported_dim_flight(spark: SparkSession, export_dir: str, schema: T.StructType) -> DataFrame:
    """Read exported flight-dimension lines back with the dimension's types."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(export_dir)
