"""tidewater: batch and streaming ETL jobs for an online shop and a heart-rate service, on stock PySpark.

Every transform takes and returns DataFrames and leaves planning to Catalyst.
Jobs that persist tables write them under the shared folder named by the
session's ``spark.checkpoint.dir``.
"""

__all__ = ["session", "tables"]
