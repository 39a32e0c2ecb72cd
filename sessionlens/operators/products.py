"""Category and product reports over clicks, orders and payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sessionlens.functions.json_text import json_object
from sessionlens.functions import id_list, parse_action_time
from sessionlens.operators.bots import bot_sessions, without_bots


def _tagged(ids: Column, tag: str) -> Column:
    return F.transform(ids, lambda x: F.struct(x.alias("id"), F.lit(tag).alias("tag")))


def category_action_counts(actions: DataFrame) -> DataFrame:
    """Clicks, orders and payments per category id, in one scan and one shuffle.

    Each row contributes its clicked category and the parsed ids of its order
    and payment lists as tagged items; one aggregation counts them.
    """
    click = F.when(
        F.col("click_category_id").isNotNull(),
        F.array(F.struct(F.col("click_category_id").alias("id"), F.lit("c").alias("tag"))),
    ).otherwise(F.array().cast("array<struct<id:bigint,tag:string>>"))
    items = F.concat(
        click,
        _tagged(F.coalesce(id_list("order_category_ids"), F.array().cast("array<bigint>")), "o"),
        _tagged(F.coalesce(id_list("pay_category_ids"), F.array().cast("array<bigint>")), "p"),
    )
    return (
        actions.select(F.inline(items))
        .groupBy(F.col("id").alias("category_id"))
        .agg(
            F.count_if(F.col("tag") == "c").alias("click_count"),
            F.count_if(F.col("tag") == "o").alias("order_count"),
            F.count_if(F.col("tag") == "p").alias("pay_count"),
        )
    )


def order_to_pay_conversion(actions: DataFrame) -> DataFrame:
    """Per product: rows ordering it, rows paying for it, and their ratio."""
    items = F.concat(
        _tagged(F.coalesce(id_list("order_product_ids"), F.array().cast("array<bigint>")), "o"),
        _tagged(F.coalesce(id_list("pay_product_ids"), F.array().cast("array<bigint>")), "p"),
    )
    counts = (
        actions.select(F.inline(items))
        .groupBy(F.col("id").alias("product_id"))
        .agg(
            F.count_if(F.col("tag") == "o").alias("order_count"),
            F.count_if(F.col("tag") == "p").alias("pay_count"),
        )
    )
    ratio = F.when(F.col("order_count") > 0, F.try_divide(F.col("pay_count"), F.col("order_count")))
    return counts.select("product_id", "order_count", "pay_count", ratio.cast("double").alias("pay_ratio"))


def product_pair_co_orders(actions: DataFrame) -> DataFrame:
    """Order rows holding both products of a pair (product_a < product_b).

    The pairs of one row come from its own parsed id set, so the work per row
    is bounded by that list's length.
    """
    ids = F.sort_array(id_list("order_product_ids"))
    pairs = F.flatten(
        F.transform(
            ids,
            lambda a, i: F.transform(
                F.filter(ids, lambda b, j: j > i),
                lambda b: F.struct(a.alias("product_a"), b.alias("product_b")),
            ),
        )
    )
    return (
        actions.where(F.col("order_product_ids").isNotNull())
        .select(F.inline(pairs))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def product_status(extend_info: Column) -> Column:
    """The 0/1 ``product_status`` held in the JSON extra-info text, else null.

    Accepts the number or the string form; any other value, a non-object,
    non-JSON text or null gives null.
    """
    v = json_object(extend_info)
    node = F.variant_get(v, "$.product_status", "variant")
    kind = F.schema_of_variant(node)
    as_text = F.try_variant_get(node, "$", "string")
    numeric = kind.rlike("^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL.*|DOUBLE|FLOAT)$")
    num_val = F.try_variant_get(node, "$", "double")
    status = (
        F.when(numeric & num_val.isin(0, 1), num_val.cast("int"))
        .when((kind == "STRING") & as_text.isin("0", "1"), as_text.cast("int"))
    )
    return status


def decode_products(products: DataFrame) -> DataFrame:
    """The catalog with its status decoded from ``extend_info``."""
    return products.select("product_id", "product_name", product_status(F.col("extend_info")).alias("product_status"))


def product_click_counts(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Clicks and clicking sessions per product, with catalog name and status.

    Products missing from the catalog are kept with null name and status.
    """
    clicks = (
        actions.where(F.col("click_product_id").isNotNull())
        .groupBy(F.col("click_product_id").alias("product_id"))
        .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("session_id").alias("sessions"))
    )
    return clicks.join(decode_products(products), "product_id", "left").select(
        "product_id", "clicks", "sessions", "product_name", "product_status"
    )


def products_never_clicked(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Catalog products that no action row clicked (an anti join).

    The clicked ids are deduplicated first, with map-side partial
    aggregation, so a heavily clicked product crosses the shuffle once per task.
    """
    clicked = (
        actions.where(F.col("click_product_id").isNotNull())
        .select(F.col("click_product_id").alias("product_id"))
        .distinct()
    )
    return products.join(clicked, "product_id", "left_anti").select("product_id", "product_name")


def related_products(actions: DataFrame, k: int = 10) -> DataFrame:
    """For every clicked product the ``k`` products clicked in most of the same sessions, without automated sessions.

    Each pair of a session is counted once and used in both directions.  A hot
    product is spread over its pairs, and each task passes on at most ``k``
    candidates of a product.
    """
    clicks = without_bots(
        actions.where(F.col("session_id").isNotNull() & F.col("click_product_id").isNotNull()).select("session_id", F.col("click_product_id").alias("a")).distinct(),
        bot_sessions(actions),
    )
    pairs = clicks.join(clicks.withColumnRenamed("a", "b"), "session_id").where(F.col("a") < F.col("b"))
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("sessions"))

    def towards(product: str, related: str) -> Column:
        return F.struct(F.col(product).alias("product_id"), F.col(related).alias("related_product_id"), "sessions")

    both = counts.select(F.inline(F.array(towards("a", "b"), towards("b", "a"))))
    best = Window.partitionBy("product_id").orderBy(F.col("sessions").desc(), "related_product_id")
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("product_id", "rank", "related_product_id", "sessions")


def unpaid_orders(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Products that a user ordered and has not paid for since, with the time of the latest order.

    One row per (user, product) is enough to decide: its latest order and its
    latest payment.
    """
    kept = actions.select(
        "user_id", parse_action_time("action_time").alias("at"), id_list("order_product_ids").alias("ordered"), id_list("pay_product_ids").alias("paid")
    ).where(F.col("user_id").isNotNull() & F.col("at").isNotNull())
    items = kept.select("user_id", "at", F.explode("ordered").alias("product_id"), F.lit(True).alias("order")).union(
        kept.select("user_id", "at", F.explode("paid"), F.lit(False))
    )
    latest = items.groupBy("user_id", "product_id").agg(
        F.max(F.when(F.col("order"), F.col("at"))).alias("ordered_at"), F.max(F.when(~F.col("order"), F.col("at"))).alias("paid_at")
    )
    unpaid = latest.where(F.col("ordered_at").isNotNull() & (F.col("paid_at").isNull() | (F.col("paid_at") < F.col("ordered_at"))))
    return unpaid.join(products.select("product_id", "product_name"), "product_id", "left").select("user_id", "product_id", "product_name", "ordered_at")
