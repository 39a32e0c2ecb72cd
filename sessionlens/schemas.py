"""Declared schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

# The raw action log: one search, click, order or payment per row.
ACTIONS = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("action_time", T.StringType()),
        T.StructField("search_keyword", T.StringType()),
        T.StructField("click_category_id", T.LongType()),
        T.StructField("click_product_id", T.LongType()),
        T.StructField("order_category_ids", T.StringType()),
        T.StructField("order_product_ids", T.StringType()),
        T.StructField("pay_category_ids", T.StringType()),
        T.StructField("pay_product_ids", T.StringType()),
        T.StructField("city_id", T.LongType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("professional", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("sex", T.StringType()),
    ]
)

# User profiles with the time they were saved, as text.
PROFILE_VERSIONS = T.StructType([*USERS.fields, T.StructField("updated_at", T.StringType())])

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("extend_info", T.StringType()),
    ]
)

TASKS = T.StructType(
    [
        T.StructField("task_id", T.LongType()),
        T.StructField("task_name", T.StringType()),
        T.StructField("create_time", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("finish_time", T.StringType()),
        T.StructField("task_type", T.StringType()),
        T.StructField("task_status", T.StringType()),
        T.StructField("task_param", T.StringType()),
    ]
)

SESSION_RECORDS = T.StructType([T.StructField("line", T.StringType())])

# Column order of a session profile, with and without the owner's profile.
PROFILE_COLUMNS = [
    "session_id",
    "user_id",
    "search_keywords",
    "click_category_ids",
    "visit_length",
    "step_length",
    "start_time",
]
USER_COLUMNS = ["age", "professional", "city", "sex"]
ENRICHED_COLUMNS = PROFILE_COLUMNS + USER_COLUMNS

ACTION_COLUMNS = [f.name for f in ACTIONS.fields]
USER_TABLE_COLUMNS = [f.name for f in USERS.fields]

# An enriched session profile: the profile plus the owner's profile fields.
ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("search_keywords", T.ArrayType(T.StringType())),
        T.StructField("click_category_ids", T.ArrayType(T.LongType())),
        T.StructField("visit_length", T.LongType()),
        T.StructField("step_length", T.LongType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("professional", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("sex", T.StringType()),
    ]
)

# A session profile on its own, without the owner's profile fields.
PROFILE_SCHEMA = T.StructType([f for f in ENRICHED_SCHEMA.fields if f.name in PROFILE_COLUMNS])
