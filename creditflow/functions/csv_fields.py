"""Splitting one CSV line held in a string column into its fields.

Feed tables deliver each physical line of a file as a row. A line is
comma-separated; a field that starts with a double quote may hold commas up to
its closing quote, and a doubled quote inside it stands for one quote. Quotes
anywhere else are ordinary characters. Possessive patterns take every
character once, so the split is linear in the line's length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"((?:[^"]++|"")*+)"?+'


def unquote_field(field: Column) -> Column:
    """Remove a leading quoted part's quotes and undouble its inner quotes;
    an empty field becomes null."""
    inner = F.replace(F.regexp_extract(field, f"^{_QUOTED}", 1), F.lit('""'), F.lit('"'))
    rest = F.regexp_replace(field, f"^{_QUOTED}", "")
    value = F.when(field.startswith('"'), F.concat(inner, rest)).otherwise(field)
    return F.when(value != "", value)


def csv_fields(line: Column) -> Column:
    """ARRAY<STRING> of the line's fields, quotes removed, empty fields null.

    The array keeps one element per field, so its size is the field count.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_QUOTED}[^,]*+|[^,]*+)"), F.lit(1))
    return F.transform(raw, unquote_field)
