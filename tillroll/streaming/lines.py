"""Structured Streaming over invoice lines as files land.

``stream_load_lines`` validates each micro-batch and appends its facts,
rejects and first-seen dimension rows. Exactly-once comes from idempotent
writes: every output of batch ``e`` goes to its own ``epoch=e`` partition
folder, overwritten if the batch is replayed after a failure, and each batch
leaves the next free transaction number to the one after it, so a batch never
reads the facts or rejects of earlier ones. A restart with the same checkpoint resumes
after the last committed batch; a replayed batch rewrites the same rows.

``stream_monthly_revenue`` and ``stream_error_counts`` are running
aggregates. No watermark is set: a line arriving months late must still
update its own month, and the state holds one row per month or per error
text, which stays small.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import money as M
from tillroll.operators import star, validation
from tillroll.operators.reports import month_of
from tillroll.plans.load import _ts_literal, load_time, stage_lines
from tillroll.session import work_area
from tillroll.sinks.warehouse import CUSTOMER_SCHEMA, FACT_SCHEMA, PRODUCT_SCHEMA, conform
from tillroll.sources.quarantine import QUARANTINE_SCHEMA, read_quarantine, write_quarantine


def line_stream(spark: SparkSession, source_dir: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Parquet files of invoice lines under ``source_dir`` as a stream, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


class StreamLoad:
    """Output folders of a streaming load under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _before(self, name: str, schema: str, epoch: int) -> DataFrame:
        try:
            df = self.spark.read.schema(schema + ", epoch bigint").parquet(self.path(name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema + ", epoch bigint")
        return df.where(F.col("epoch") < epoch)

    def read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def _write(self, df: DataFrame, name: str, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(name)}/epoch={epoch}")

    def next_id(self, epoch: int) -> int:
        """The transaction number with which a batch begins, as the batch before it left it."""
        if epoch == 0:
            return 0
        return self.spark.read.schema("next_id bigint").parquet(f"{self.path('_ledger')}/epoch={epoch - 1}").first()["next_id"]

    def process(self, batch: DataFrame, epoch: int) -> None:
        """Load one micro-batch; safe to run again for the same epoch."""
        with work_area(self.spark, "stream-batch") as work:
            staged = stage_lines(self.spark, batch, f"{work}/lines")
            write_quarantine(validation.quarantine_records(staged), f"{self.path('quarantine')}/epoch={epoch}")

            valid = validation.valid_lines(staged)
            run_ts = _ts_literal(load_time())
            for name, key, attribute, schema in (
                    ("dim_customers", "customer_id", "country", CUSTOMER_SCHEMA),
                    ("dim_products", "stock_code", "description", PRODUCT_SCHEMA)):
                seen = self._before(name, schema, epoch).select(key).distinct()
                added = (star.first_attribute(valid, key, attribute).join(seen, key, "left_anti")
                         .withColumn("created_at", run_ts))
                self._write(added.select(*conform(schema)), name, epoch)

            first_id, rows = self.next_id(epoch), valid.count()
            fact = star.fact_transactions(valid, first_id, rows=rows, work=work)
            self._write(fact.select(*conform(FACT_SCHEMA)), "fact_transactions", epoch)
            self._write(self.spark.createDataFrame([(first_id + rows,)], "next_id bigint"), "_ledger", epoch)

    def fact(self) -> DataFrame:
        return self.read("fact_transactions", FACT_SCHEMA).select(*conform(FACT_SCHEMA))

    def quarantine(self) -> DataFrame:
        """The rejected lines of all batches; none before the first batch."""
        stored = read_quarantine(self.spark, self.path("quarantine"))
        return (self.spark.createDataFrame([], QUARANTINE_SCHEMA) if stored is None
                else stored.select("row", "error", "data"))


def stream_load_lines(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Start the streaming load; returns the running query."""
    load = StreamLoad(stream.sparkSession, root)
    writer = (stream.writeStream.foreachBatch(lambda df, epoch: load.process(df, epoch))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _complete_to_table(aggregate: DataFrame, wanted: Column, table_path: str, checkpoint: str, available_now: bool):
    """Publish the wanted groups after every batch.

    The filter belongs here: on the stream itself Catalyst would push it below
    the line rules and repeat every rule in it.
    """
    def publish(df, epoch):
        df.where(wanted).write.mode("overwrite").parquet(table_path)

    writer = (aggregate.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def monthly_revenue_totals(stream: DataFrame) -> DataFrame:
    """Running revenue and line count per invoice month of the valid lines; rejected lines have no month."""
    valid = validation.is_valid()
    return (validation.validate_lines(stream)
            .groupBy(F.when(valid, month_of(F.col("invoice_ts"))).alias("month"))
            .agg(F.sum(F.when(valid, M.to_cents(F.col("line_total")))).cast(M.MONEY_SUM_TYPE).alias("revenue"),
                 F.count(F.lit(1)).alias("lines")))


def error_counts(stream: DataFrame) -> DataFrame:
    """Running count of lines per exact error text, which is empty for valid lines."""
    return validation.validate_lines(stream).groupBy("error").agg(F.count(F.lit(1)).alias("rows"))


def stream_monthly_revenue(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    return _complete_to_table(monthly_revenue_totals(stream), F.col("month").isNotNull(), table_path, checkpoint, available_now)


def stream_error_counts(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    return _complete_to_table(error_counts(stream), ~validation.is_valid(), table_path, checkpoint, available_now)
