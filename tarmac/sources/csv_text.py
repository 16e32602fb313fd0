"""Splitting CSV record text into fields with built-in expressions.

A record is comma-separated; a field that starts with a double quote runs to
its closing quote, may hold commas and line breaks, and ``""`` inside it
stands for one quote. Other fields are kept exactly, spaces and inner quotes
included. A record is split once, into an array that gives both its fields
and their number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The inside of a quoted field. Possessive, so that long fields take no backtracking.
QUOTED = r'[^"]*+(?:""[^"]*+)*+'

# One field with the comma before it. A quote that is never closed takes the rest of the record.
FIELD = rf',(?:"{QUOTED}(?:"[^,]*+|\z)|[^,]*+)'

# Inside and rest of a quoted field; text after its closing quote belongs to it.
PARTS = rf'^,"({QUOTED})"?+(.*+)\z'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def record_fields(record: Column | str) -> Column:
    """The fields of one CSV record as an array of text; an empty record has none."""

    def text(field: Column) -> Column:
        inside = F.replace(F.regexp_extract(field, f"(?s){PARTS}", 1), F.lit('""'), F.lit('"'))
        return F.when(field.startswith(',"'), F.concat(inside, F.regexp_extract(field, f"(?s){PARTS}", 2))).otherwise(F.substr(field, F.lit(2)))

    record = _col(record)
    fields = F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), F.lit(0)), text)
    # Without any quote, every comma parts two fields, which takes a fraction of the time.
    plain = F.when(~record.contains('"'), F.split(record, ",", -1))
    return F.when(record == "", F.array().cast("array<string>")).otherwise(F.coalesce(plain, fields))


def ends_inside_quotes(text: Column | str) -> Column:
    """True if the text, read from the start of a record, breaks off inside a quoted field."""
    closing = F.regexp_extract_all(_col(text), F.lit(rf'(?:^|,)"{QUOTED}("?+)'), F.lit(1))
    return F.coalesce(F.try_element_at(closing, F.lit(-1)) == "", F.lit(False))
