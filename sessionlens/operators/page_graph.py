"""How important each page is to visitors who keep following the moves of all visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.operators.paths import page_transitions, visited_pages
from sessionlens.runtime import materialize

# The largest relative error of an importance.
TOLERANCE = 5e-4


def page_importance(actions: DataFrame, damping: float = 0.85) -> DataFrame:
    """Importance per page from repeated steps over the graph of page moves; all importances add up to 1.

    A visitor follows a move with probability ``damping`` and else, or where no
    move leads on, goes to any page.  The change of the last step bounds the
    distance to the solution; the steps end when that is a small part of the
    least importance, however many they are.
    """
    moves = materialize(page_transitions(actions), "page_moves")
    out = moves.groupBy("from_page").agg(F.sum("moves").alias("all_moves"))
    links = materialize(moves.join(out, "from_page").select("from_page", "to_page", (F.col("moves") / F.col("all_moves")).alias("part")), "page_links")
    ends = ~F.coalesce("leads_on", F.lit(False))
    pages = visited_pages(actions).join(out.select(F.col("from_page").alias("page_id"), F.lit(True).alias("leads_on")), "page_id", "left")
    pages = materialize(pages.select("page_id", ends.alias("ends")), "pages")
    n, ended = pages.agg(F.count(F.lit(1)), F.count_if("ends")).first()
    ranks, stopped = pages.select("page_id", "ends", F.lit(1.0 / max(n, 1)).alias("importance")), ended / max(n, 1)
    while n:
        anywhere = (1 - damping + damping * stopped) / n
        followed = ranks.join(links, ranks["page_id"] == links["from_page"]).groupBy(F.col("to_page").alias("page_id")).agg(F.sum(F.col("importance") * F.col("part")).alias("followed"))
        importance = anywhere + damping * F.coalesce("followed", F.lit(0.0))
        before = ranks.withColumnRenamed("importance", "before")
        ranks = materialize(before.join(followed, "page_id", "left").select("page_id", "ends", "before", importance.alias("importance")), "page_ranks")
        change, least, stopped = ranks.agg(
            F.sum(F.abs(F.col("importance") - F.col("before"))), F.min("importance"), F.coalesce(F.sum(F.when(F.col("ends"), F.col("importance"))), F.lit(0.0))
        ).first()
        ranks = ranks.drop("before")
        if change * damping / (1 - damping) <= TOLERANCE * least:
            break
    return ranks.select("page_id", "importance")
