"""Card-fraud analytics on Spark.

Raw history files become bronze, silver and gold tables; bus events are
validated by a Structured Streaming job into a stream table and a
dead-letter table; history and live rows meet in one view; Spark ML
models carry their own feature transform from training to scoring.
Every public function takes and returns DataFrames (or paths) so the
same code runs on a laptop and on a cluster.
"""

__all__ = ["schemas"]
