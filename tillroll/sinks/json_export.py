"""Report rows as JSON records, one UTF-8 record per line.

Nulls are kept as JSON null (never omitted), NaN and infinities become null,
and timestamps are written ``yyyy-MM-ddTHH:mm:ss``. Each report goes to its
own ``report=<name>`` folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, TimestampNTZType, TimestampType

from tillroll.functions.money import finite_or_null

_JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss",
                 "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss"}


def json_safe(df: DataFrame) -> DataFrame:
    """Replace non-finite floating values with null and timestamps with ISO text."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = finite_or_null(c)
        elif isinstance(field.dataType, (TimestampType, TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
        cols.append(c.alias(field.name))
    return df.select(*cols)


def json_records(df: DataFrame) -> DataFrame:
    """One ``record`` column of JSON object text per row."""
    safe = json_safe(df)
    return safe.select(F.to_json(F.struct(*safe.columns), _JSON_OPTIONS).alias("record"))


def export_json(reports: dict[str, DataFrame], path: str) -> None:
    """Write each report's records under ``path/report=<name>/``."""
    parts = [json_records(df).select(F.lit(name).alias("report"), "record") for name, df in reports.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out.write.mode("overwrite").partitionBy("report").text(path)


def read_exported(spark: SparkSession, path: str) -> DataFrame:
    """The exported records as (report, record)."""
    return spark.read.schema("value string, report string").text(path) \
        .select("report", F.col("value").alias("record"))
