"""tarmac: incremental warehouse pipelines on Apache Spark.

Raw CSV feeds land in an append-only bronze layer, are typed, checked and
reduced to the current row per key in silver, and are loaded into a gold star
schema (dimensions with stable surrogate keys, a fact with key lookups).
Every step is a DataFrame or Structured Streaming operator, so Catalyst and
AQE plan the work and it scales with the cluster.
"""

from tarmac.session import build_session, run_folder

__all__ = ["build_session", "run_folder"]
