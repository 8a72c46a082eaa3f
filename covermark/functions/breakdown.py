"""Reading the JSON premium breakdown of a policy version.

A breakdown looks like
``{"endorsements": [{"type": "earthquake", "value": 30.0, "calc_index": 2}], "currency": "USD"}``.
Fields are read as text first so that numbers and quoted numbers both survive,
then cast with ``try_cast``: malformed JSON, a missing or non-array
``endorsements`` value, and non-numeric values all become NULL instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BREAKDOWN_SCHEMA = (
    "struct<endorsements: array<struct<type: string, value: string, calc_index: string>>>"
)


def whole_document(text: Column, schema: str) -> Column:
    """The JSON document ``text`` read as ``schema``; NULL when it is malformed.

    Spark's parser stops at the end of the first document and accepts whatever
    follows. As the only element of an array, the document has to be all there is.
    """
    read = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{schema}>")
    return F.when(F.size(read) == 1, read[0])


def parse_endorsements(text: Column) -> Column:
    """The ``endorsements`` array of a breakdown, or NULL when it cannot be read."""
    return whole_document(text, BREAKDOWN_SCHEMA).getField("endorsements")


def line_value(raw: Column) -> Column:
    """A line's value as money: a number or numeric text, else NULL."""
    return F.trim(raw).try_cast("decimal(38,6)")


def line_calc_index(raw: Column) -> Column:
    """A line's calculation index as an integer, NULL when absent or not an integer."""
    return F.trim(raw).try_cast("int")
