"""Stored analysis tasks: lookup, parameter decoding and validation.

A task's ``task_param`` is a JSON object whose nine keys each hold an array of
strings; only element 0 is read, and list parameters are comma-separated
inside it (``{"cities": ["a,b"]}``).  Decoding runs over the whole task table
as one Spark job, using Spark's VARIANT type to check each value's JSON type
per row, so one malformed task never blocks the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sessionlens.functions.json_text import json_object
from sessionlens.functions.lists import split_tokens
from sessionlens.operators.criteria import Criteria, integer_text, real_date_text

# The nine parameter keys of a task, and the decoded column each one feeds.
PARAM_KEYS = {
    "startDate": "start_date",
    "endDate": "end_date",
    "startAge": "start_age",
    "endAge": "end_age",
    "professionals": "professionals",
    "cities": "cities",
    "sex": "sex",
    "keywords": "keywords",
    "categoryIds": "category_ids",
}
TEXT_PARAMS = ("start_date", "end_date", "start_age", "end_age", "sex")
LIST_PARAMS = ("professionals", "cities", "keywords", "category_ids")
DECODED_COLUMNS = ["task_id", "valid", *PARAM_KEYS.values()]


class TaskNotFound(LookupError):
    """No stored task has the requested id."""


def _param_node(v: Column, key: str) -> Column:
    return F.variant_get(v, f"$.{key}", "variant")


def _raw_params(tasks: DataFrame) -> DataFrame:
    """Per task row: parsed JSON object flag, and per key its type check, element 0 and length.

    Built in stages (parse once, extract each key's node once, then derive
    values) so each JSON text is parsed a single time per row.
    """
    parsed = tasks.select("task_id", "task_param", json_object(F.col("task_param")).alias("_v"))
    nodes = parsed.select(
        "task_id",
        F.col("_v").isNotNull().alias("is_object"),
        *[_param_node(F.col("_v"), key).alias(f"_{name}") for key, name in PARAM_KEYS.items()],
    )
    typed = nodes.select(
        "task_id",
        "is_object",
        *[F.col(f"_{name}").alias(f"{name}__node") for name in PARAM_KEYS.values()],
        *[F.schema_of_variant(f"_{name}").alias(f"{name}__kind") for name in PARAM_KEYS.values()],
        *[F.try_variant_get(F.col(f"_{name}"), "$", "array<string>").alias(f"{name}__arr") for name in PARAM_KEYS.values()],
    )
    cols = [F.col("task_id"), F.col("is_object")]
    for name in PARAM_KEYS.values():
        kind, arr = F.col(f"{name}__kind"), F.col(f"{name}__arr")
        all_given = ~F.exists(arr, lambda x: x.isNull())
        string_array = ((kind == "ARRAY<STRING>") & all_given) | ((kind == "ARRAY<VOID>") & (F.size(arr) == 0))
        cols += [
            F.col(f"{name}__node").isNotNull().alias(f"{name}__present"),
            (F.col(f"{name}__node").isNull() | string_array).alias(f"{name}__ok"),
            F.get(arr, 0).alias(f"{name}__first"),
            F.size(arr).alias(f"{name}__len"),
        ]
    return typed.select(*cols)


def _decode(raw: DataFrame) -> DataFrame:
    valid = F.col("is_object")
    for name in PARAM_KEYS.values():
        valid = valid & F.col(f"{name}__ok")
    out = [F.col("task_id"), F.coalesce(valid, F.lit(False)).alias("valid")]
    for name in PARAM_KEYS.values():
        first = F.nullif(F.col(f"{name}__first"), F.lit(""))
        value = split_tokens(first) if name in LIST_PARAMS else first
        out.append(F.when(valid, value).alias(name))
    return raw.select(*out)


def decode_task_params(tasks: DataFrame) -> DataFrame:
    """Decode every task row's parameters into typed criteria columns.

    ``valid`` is false when ``task_param`` is null, not a JSON object, or a
    known key holds anything but an array of strings; the other columns are
    then null.  Otherwise each parameter is element 0 of its array (a missing
    key, ``[]`` or ``[""]`` gives null); list parameters are split on commas
    with empty tokens dropped, so ``[","]`` gives an empty list.
    """
    return _decode(_raw_params(tasks))


def lookup_task(tasks: DataFrame, task_id: int) -> DataFrame:
    """Every task row with this id; raises TaskNotFound if there is none.

    Only the task table is read, so an unknown id fails before any action
    data is scanned.
    """
    rows = tasks.where(F.col("task_id") == F.lit(task_id))
    if not rows.limit(1).count():
        raise TaskNotFound(f"no task with id {task_id}")
    return rows


def load_criteria(tasks: DataFrame, task_id: int) -> Criteria:
    """Fetch one task and return its decoded criteria (the only driver collect).

    Raises TaskNotFound for an unknown id and ValueError for unreadable
    parameters, a missing or malformed date, or a non-integer age pair.
    """
    found = tasks.where(F.col("task_id") == F.lit(task_id))
    row = decode_task_params(found).orderBy(F.col("valid").desc()).first()
    if row is None:
        raise TaskNotFound(f"no task with id {task_id}")
    crit = _criteria_from_row(row, f"task {task_id}")
    from sessionlens.operators.criteria import check_date

    check_date(crit.start_date, "startDate")
    check_date(crit.end_date, "endDate")
    crit.age_active()
    return crit


def criteria_from_json(spark, params: str) -> Criteria:
    """Decode one parameter object in stored-task form (ValueError if unreadable).

    Dates are not required here; the age pair is validated.
    """
    one = spark.range(1).select(F.lit(0).cast("bigint").alias("task_id"), F.lit(params).cast("string").alias("task_param"))
    row = decode_task_params(one).first()
    crit = _criteria_from_row(row, "parameter object")
    crit.age_active()
    return crit


def _criteria_from_row(row, what: str) -> Criteria:
    if not row["valid"]:
        raise ValueError(f"{what} has unreadable parameters")

    def joined(v):
        return None if v is None else ",".join(v) if v else ","

    return Criteria(
        start_date=row["start_date"],
        end_date=row["end_date"],
        start_age=row["start_age"],
        end_age=row["end_age"],
        professionals=joined(row["professionals"]),
        cities=joined(row["cities"]),
        sex=row["sex"],
        keywords=joined(row["keywords"]),
        category_ids=joined(row["category_ids"]),
    )


def runnable_tasks(tasks: DataFrame) -> DataFrame:
    """Decoded tasks that can run, plus a ``reason`` column for those that cannot.

    A task runs when its id is on no other row, its parameters decode, both
    dates are real dates and any age pair is integers.  The table is tiny, but
    nothing here collects it: the result joins back into Spark plans.
    """
    decoded = decode_task_params(tasks)
    copies = F.count(F.lit(1)).over(Window.partitionBy("task_id"))
    both_ages = F.col("start_age").isNotNull() & F.col("end_age").isNotNull()
    reason = (
        F.when(F.col("_copies") > 1, F.lit("repeated_id"))
        .when(~F.col("valid"), F.lit("invalid_params"))
        .when(F.col("start_date").isNull() | F.col("end_date").isNull(), F.lit("missing_date"))
        .when(~real_date_text(F.col("start_date")) | ~real_date_text(F.col("end_date")), F.lit("bad_date"))
        .when(both_ages & ~(integer_text(F.col("start_age")) & integer_text(F.col("end_age"))), F.lit("bad_age"))
    )
    return decoded.withColumn("_copies", copies).withColumn("reason", reason).drop("_copies")


def task_param_validation(tasks: DataFrame) -> DataFrame:
    """Every problem that would make a task fail, select nothing or ignore a setting.

    One row per distinct (task_id, problem).  Checks that need decoded values
    are skipped for tasks whose JSON is unreadable (invalid_json) or whose
    values are not string arrays (not_array).
    """
    raw = _raw_params(tasks)
    v = F.col
    keys_ok = [v(f"{name}__ok") for name in PARAM_KEYS.values()]
    all_ok = keys_ok[0]
    for k in keys_ok[1:]:
        all_ok = all_ok & k
    readable = v("is_object") & all_ok

    def first(name: str):
        return F.nullif(v(f"{name}__first"), F.lit(""))

    sd, ed, sa, ea = first("start_date"), first("end_date"), first("start_age"), first("end_age")
    dates_real = real_date_text(sd) & real_date_text(ed)
    ages_int = integer_text(sa) & integer_text(ea)
    cat_tokens = split_tokens(first("category_ids"))
    extra = None
    for name in PARAM_KEYS.values():
        cond = F.coalesce(v(f"{name}__len"), F.lit(0)) > 1
        extra = cond if extra is None else (extra | cond)
    empty_list = None
    for name in LIST_PARAMS:
        cond = first(name).isNotNull() & (F.size(split_tokens(first(name))) == 0)
        empty_list = cond if empty_list is None else (empty_list | cond)
    checks = [
        ("invalid_json", ~v("is_object")),
        ("not_array", v("is_object") & ~all_ok),
        ("missing_date", readable & (sd.isNull() | ed.isNull())),
        ("bad_date", readable & ((sd.isNotNull() & ~real_date_text(sd)) | (ed.isNotNull() & ~real_date_text(ed)))),
        ("end_before_start", readable & dates_real & (F.to_date(ed) < F.to_date(sd))),
        ("bad_age", readable & sa.isNotNull() & ea.isNotNull() & ~ages_int),
        ("reversed_age", readable & sa.isNotNull() & ea.isNotNull() & ages_int & (sa.cast("int") > ea.cast("int"))),
        ("single_age_bound", readable & (sa.isNull() != ea.isNull())),
        ("empty_list", readable & empty_list),
        ("extra_elements", readable & extra),
        (
            "bad_category_id",
            readable & F.exists(F.coalesce(cat_tokens, F.array().cast("array<string>")), lambda t: ~t.rlike("^(0|[1-9][0-9]*)$")),
        ),
        ("repeated_id", v("_copies") > 1),
    ]
    problems = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull(),
    )
    copies = F.count(F.lit(1)).over(Window.partitionBy("task_id"))
    return (
        raw.withColumn("_copies", copies)
        .select("task_id", F.explode(problems).alias("problem"))
        .distinct()
    )
