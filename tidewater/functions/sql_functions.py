"""Persistent SQL functions with SQL bodies; Catalyst inlines them like any expression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHOUT = "CREATE OR REPLACE FUNCTION shout(text STRING) RETURNS STRING RETURN concat(upper(text), '!!!')"

# Size letters that end item ids, as the catalogue uses them.
SIZE_LABEL = """
CREATE OR REPLACE FUNCTION size_label(item_id STRING) RETURNS STRING RETURN
  CASE
    WHEN item_id IS NULL THEN NULL
    WHEN right(item_id, 1) = 'K' THEN 'king'
    WHEN right(item_id, 1) = 'Q' THEN 'queen'
    WHEN right(item_id, 1) = 'T' THEN 'twin'
    WHEN right(item_id, 1) = 'S' THEN 'standard'
    ELSE 'other'
  END
"""


# A draw for each row it is called on: true with probability 0.75.
IN_EXPERIMENT = "CREATE OR REPLACE FUNCTION in_experiment() RETURNS BOOLEAN NOT DETERMINISTIC RETURN rand() < 0.75"


def register_sampling_functions(spark: SparkSession) -> None:
    spark.sql(IN_EXPERIMENT)


def register_product_functions(spark: SparkSession) -> None:
    spark.sql(SHOUT)
    spark.sql(SIZE_LABEL)


def describe(spark: SparkSession, name: str) -> DataFrame:
    """The catalog's description of a function, body included."""
    return spark.sql(f"DESCRIBE FUNCTION EXTENDED {name}")
