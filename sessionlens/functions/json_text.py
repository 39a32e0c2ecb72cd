"""Strict reading of JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(text: Column) -> Column:
    """The JSON object that a text holds, as a variant; null for anything else, also for text after the object.

    The parser stops at the end of the first value, so the text is read as the
    only element of an array.  As the text could close that array itself, it is
    also read as the first of two elements.
    """

    def elements(after: str) -> Column:
        return F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(after))), "$", "array<variant>")

    alone = elements("]")
    value = F.get(alone, F.lit(0))
    whole = (F.size(alone) == 1) & (F.size(elements(",0]")) == 2)
    return F.when(whole & F.schema_of_variant(value).startswith("OBJECT"), value)
