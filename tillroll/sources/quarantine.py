"""The quarantine file: a CSV of rejected lines with header ``row,error,data``.

Fields that hold commas, quotes or newlines are quoted with doubled quotes,
so the reader parses records that span lines (``multiLine``). A file holding
only the header, or nothing at all, reads as zero rows; a missing file is
reported as missing, which is different from empty.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

QUARANTINE_SCHEMA = "row bigint, error string, data string"

# Text comes back as it was: outer blanks stay, an empty text isn't null, and
# only a bare newline ends a record, so a quoted CRLF isn't shortened.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "nullValue": "\\N",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Replace the quarantine at ``path``; the header is written even with no rows."""
    (rejects.select(F.col("row").cast("long"), "error", "data")
     .write.mode("overwrite").options(**CSV_OPTIONS).csv(path))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of the quarantine at ``path`` with a fixed schema, or None if missing."""
    reader = spark.read.schema(QUARANTINE_SCHEMA).options(**CSV_OPTIONS).option("multiLine", "true")
    try:
        df = reader.csv(path)
        df.limit(0).collect()
        return df
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
