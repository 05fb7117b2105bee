"""What can still be read from click messages that are too damaged to parse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Ends each landed record. Unlike a line feed, it cannot occur in JSON text unescaped.
RECORD_SEPARATOR = "\x1e"
TEXT_FIELDS = ["device", "event_name", "traffic_source", "user_id"]


def whole_value(text: Column, name: str) -> Column:
    """The value of a field in broken JSON text, as spelled, if the text still holds it whole; else NULL.

    A value is whole if a string has its closing quote or a whole number is
    followed by a comma or closing brace. Only the first field of that name
    counts: the atomic group keeps the search from going on to the next one.
    """
    pattern = rf'(?s)\A(?>.*?"{name}"\s*+:\s*+)(?:"((?:[^"\\]++|\\.)*+)"|(-?[0-9]++)\s*+[,}}])'
    part = lambda group: F.get(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), 0)
    # The group that did not take part comes back empty, so a number is looked up first.
    return F.coalesce(F.nullif(part(2), F.lit("")), part(1))


def salvage(spark: SparkSession, landing_dir: str, separator: str = RECORD_SEPARATOR) -> DataFrame:
    """One row per landed record: its coordinates and the event fields that are still whole.

    A record is topic, partition, offset and the message's text, parted by tabs.
    """
    records = spark.read.option("lineSep", separator).text(landing_dir)
    parts = F.split("value", "\t", 4)
    message = records.select(parts[0].alias("topic"), parts[1].cast("int").alias("partition"),
                             parts[2].cast("long").alias("offset"), parts[3].alias("text"))
    found = {name: whole_value(F.col("text"), name) for name in TEXT_FIELDS}
    found["event_timestamp"] = whole_value(F.col("text"), "event_timestamp").try_cast("long")
    return message.select("topic", "partition", "offset", *[found[name].alias(name) for name in sorted(found)])
