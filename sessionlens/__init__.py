"""sessionlens: session analytics for e-commerce click logs on Apache Spark.

Every operation is a DataFrame transformation built from Spark's own
expressions, so Catalyst can prune columns, push filters into the Parquet scan
and pick join strategies, and the same code runs on a laptop or a cluster.
"""

__all__ = ["schemas", "runtime"]
