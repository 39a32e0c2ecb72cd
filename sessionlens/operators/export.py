"""Session profiles as ``key=value`` text lines, and back.

The line format joins ten fields with ``|`` in a fixed order:

    sessionid=S|searchKeywords=k1,k2|clickCategoryIds=3,17|visitLength=N|
    stepLength=N|startTime=yyyy-MM-dd HH:mm:ss|age=N|professional=P|city=C|sex=X

Values are not escaped, so the export is lossy when a value holds ``|``,
``=`` or (inside a list) a comma; null values print as ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.functions import parse_action_time, utc_text

# Field names of an exported line, in their fixed order.
LINE_FIELDS = [
    "sessionid",
    "searchKeywords",
    "clickCategoryIds",
    "visitLength",
    "stepLength",
    "startTime",
    "age",
    "professional",
    "city",
    "sex",
]


def render_sessions(enriched: DataFrame) -> DataFrame:
    """One ``line`` per enriched session profile."""
    template = "|".join(f"{name}=%s" for name in LINE_FIELDS)
    values = [
        F.col("session_id"),
        F.array_join("search_keywords", ","),
        F.array_join(F.col("click_category_ids").cast("array<string>"), ","),
        F.col("visit_length").cast("string"),
        F.col("step_length").cast("string"),
        utc_text(F.col("start_time")),
        F.col("age").cast("string"),
        F.col("professional"),
        F.col("city"),
        F.col("sex"),
    ]
    return enriched.select(F.format_string(template, *values).alias("line"))


def write_session_lines(lines: DataFrame, path: str) -> None:
    """Write rendered lines as a text folder (one file per partition)."""
    lines.write.mode("overwrite").text(path)


def _segments(text: Column) -> Column:
    """The ``|``-separated segments of a line as (key, value) pairs.

    A segment counts only when it splits on ``=`` (trailing ``=`` ignored)
    into exactly a key and a non-empty value; otherwise its value is ``""``.
    Each segment is parsed once, and fields are then picked by plain key
    equality.
    """
    return F.transform(
        F.split(text, r"\|"),
        lambda s: F.struct(
            F.substring_index(s, "=", 1).alias("k"),
            F.regexp_extract(s, "^[^=]*=([^=]+)=*$", 1).alias("v"),
        ),
    )


def _hit(pairs: Column, key: str) -> Column:
    """Value of the first valid segment for ``key``, or null."""
    return F.get(F.filter(pairs, lambda p: (p["k"] == key) & (p["v"] != "")), 0)["v"]


def _field(pairs: Column, key: str) -> Column:
    """A field's value; a missing field or the text ``null`` reads as null."""
    value = _hit(pairs, key)
    return F.when(value != "null", value)


def _integer(text: Column, type_name: str) -> Column:
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast(type_name))


def unpack_sessions(lines: DataFrame) -> DataFrame:
    """Typed session rows from exported lines.

    Lines are trimmed; blank lines and lines without a session id are dropped.
    Lists split on commas with empty tokens dropped (absent gives an empty
    list; one non-integer category id makes the id list null); numbers and
    the start time must parse, else they are null.
    """
    text = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    with_segments = lines.select(_segments(text).alias("_s"))

    def f(key: str) -> Column:
        return _field(F.col("_s"), key)

    def tokens(key: str) -> Column:
        present = _hit(F.col("_s"), key).isNotNull()
        toks = F.filter(F.split(f(key), ","), lambda t: t != "")
        return F.when(present, toks).otherwise(F.array().cast("array<string>"))

    keywords = tokens("searchKeywords")
    cat_tokens = tokens("clickCategoryIds")
    all_ints = F.forall(cat_tokens, lambda t: t.rlike(r"^-?[0-9]+$") & t.try_cast("bigint").isNotNull())
    categories = F.when(all_ints, F.transform(cat_tokens, lambda t: t.cast("bigint")))
    out = with_segments.select(
        f("sessionid").alias("session_id"),
        keywords.alias("search_keywords"),
        categories.alias("click_category_ids"),
        _integer(f("visitLength"), "bigint").alias("visit_length"),
        _integer(f("stepLength"), "bigint").alias("step_length"),
        parse_action_time(f("startTime")).alias("start_time"),
        _integer(f("age"), "int").alias("age"),
        f("professional").alias("professional"),
        f("city").alias("city"),
        f("sex").alias("sex"),
    )
    return out.where(F.col("session_id").isNotNull())
