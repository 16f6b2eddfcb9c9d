"""Batch loads of raw invoice lines into a warehouse.

Every load validates the input once and writes the result as a staging
Parquet table in the shared work folder. That cuts lineage: the quarantine,
both dimensions, the id numbering and the fact all read the staged table
instead of re-running the rules, and a lost executor re-reads staged files
instead of recomputing upstream work. What a load stages goes when it ends.

Write order follows the warehouse's foreign keys: quarantine first (so a
failed load can be diagnosed), then dimensions, then the fact. Parquet has
no multi-table transaction, so a reload is not atomic across tables; the
restartable load records per-step progress so that a stopped run can finish.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import reports, star, validation
from tillroll.session import stored, work_area
from tillroll.sinks.warehouse import SCHEMAS, TABLES, Warehouse

STAGED_COLUMNS = ("src_order", "error", "line_total", "raw") + tuple(
    dict.fromkeys(validation.TYPED_COLUMNS.values()))


def load_time() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _ts_literal(ts: dt.datetime) -> Column:
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def stage_lines(spark: SparkSession, lines: DataFrame, stage_path: str,
                rules: Sequence[validation.FieldRule] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Validate every line once and write the result, with the columns in ``keep``, to ``stage_path``.

    Besides cutting lineage, the written table is an optimization boundary:
    a filter on ``error`` over the live rule expressions would be pushed
    below them and inline every rule once per reference.
    """
    validated = validation.validate_lines(lines, rules)
    # Raw values are only needed for the quarantine payload of rejected lines.
    columns = [F.when(~validation.is_valid(), F.col("raw")).alias("raw") if c == "raw" else F.col(c)
               for c in STAGED_COLUMNS]
    validated.select(*keep, *columns).write.mode("overwrite").parquet(stage_path)
    return spark.read.parquet(stage_path)


def build_dimensions(valid: DataFrame, run_ts: dt.datetime) -> tuple[DataFrame, DataFrame]:
    ts = _ts_literal(run_ts)
    return star.dim_customers(valid, ts), star.dim_products(valid, ts)


def _counts(warehouse: Warehouse) -> dict[str, int]:
    return {name: warehouse.count(name) for name in TABLES}


def _rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def run_etl(spark: SparkSession, lines: DataFrame, warehouse: Warehouse,
            rules: Sequence[validation.FieldRule] = (), run_ts: dt.datetime | None = None,
            truncate_first: bool = False) -> DataFrame:
    """Full load: quarantine rejects, then replace both dimensions and the fact.

    Required input columns are checked before anything is written. With no
    valid line, only the quarantine is written and the tables stay as they
    were. Returns one row per output with the rows it now holds.
    """
    validation.prepare_raw(lines)
    with work_area(spark, "load") as work:
        staged = stage_lines(spark, lines, f"{work}/lines", rules)
        written = write_load(staged, warehouse, run_ts or load_time(), work, truncate_first)
    return _outputs(spark, written)


def write_load(staged: DataFrame, warehouse: Warehouse, run_ts: dt.datetime, work: str, truncate_first: bool = False) -> dict[str, int]:
    """Replace the quarantine and, if a line is valid, the tables with those of staged lines; count what each holds."""
    # One pass over the staged table counts both outputs.
    totals = staged.agg(F.count_if(validation.is_valid()).alias("valid"),
                        F.count_if(~validation.is_valid()).alias("rejected")).collect()[0]
    return write_judged(staged, staged, totals["valid"], totals["rejected"], warehouse, run_ts, work, truncate_first)


def write_judged(accepted: DataFrame, rejected: DataFrame, n_accepted: int, n_rejected: int, warehouse: Warehouse,
                 run_ts: dt.datetime, work: str, truncate_first: bool = False) -> dict[str, int]:
    """As ``write_load``, for the valid lines of one staged frame and the rejected lines of another, with their numbers."""
    warehouse.write_quarantine(validation.quarantine_records(rejected))
    if n_accepted == 0:
        return {"quarantine": n_rejected, **{name: 0 for name in TABLES}}
    if truncate_first:
        for name in TABLES:
            warehouse.write(name, warehouse.spark.createDataFrame([], SCHEMAS[name]), "overwrite")
    valid = validation.valid_lines(accepted)
    customers, products = build_dimensions(valid, run_ts)
    warehouse.write("dim_customers", customers, "overwrite")
    warehouse.write("dim_products", products, "overwrite")
    warehouse.write("fact_transactions", star.fact_transactions(valid, rows=n_accepted, work=work), "overwrite")
    return {"quarantine": n_rejected, **_counts(warehouse)}


def _outputs(spark: SparkSession, written: dict[str, int]) -> DataFrame:
    order = ("dim_customers", "dim_products", "fact_transactions", "quarantine")
    return _rows(spark, [(n, int(written[n])) for n in order], "output_name string, rows_written bigint")


def full_refresh(spark: SparkSession, lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the three tables with a new load; refuse when nothing is valid."""
    before = _counts(warehouse)
    result = {r.output_name: r.rows_written for r in
              run_etl(spark, lines, warehouse, truncate_first=True).collect()}
    loaded = result["fact_transactions"] > 0
    after = {name: (result[name] if loaded else before[name]) for name in TABLES}
    return _rows(spark, [(n, before[n], after[n]) for n in TABLES],
                 "table_name string, rows_before bigint, rows_after bigint")


def append_table(spark: SparkSession, lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append a newly built load (ids from TXN_0) to the tables, dimensions first."""
    warehouse.create()
    before = _counts(warehouse)
    appended = {}
    with work_area(spark, "append") as work:
        valid = validation.valid_lines(stage_lines(spark, lines, f"{work}/lines"))
        customers, products = build_dimensions(valid, load_time())
        new = {"dim_customers": customers, "dim_products": products, "fact_transactions": star.fact_transactions(valid, work=work)}
        for name in TABLES:
            warehouse.write(name, new[name], "append")
            appended[name] = warehouse.count(name) - before[name]
    return _rows(spark, [(n, before[n], appended[n], before[n] + appended[n]) for n in TABLES],
                 "table_name string, rows_before bigint, rows_appended bigint, rows_after bigint")


# A finished load has one row with its number and the transaction number that follows it, and one for each of its files.
LEDGER, LEDGER_SCHEMA = "_loaded_files", "file_name string, load int, next_id long"


def _ledger(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The files and numbers of all finished loads."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(warehouse.path(LEDGER))
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_SCHEMA)


def next_transaction_number(fact: DataFrame) -> int:
    """One more than the largest n among TXN_n ids (0 when there are none)."""
    n = F.regexp_extract("transaction_id", r"^TXN_([0-9]+)$", 1).try_cast("decimal(38,0)")
    top = fact.agg(F.max(n).alias("m")).collect()[0]["m"]
    return 0 if top is None else int(top) + 1


def new_dimension_rows(valid: DataFrame, stored: DataFrame, key: str, attribute: str,
                       run_ts: dt.datetime) -> DataFrame:
    """First-seen keys of the valid lines that no stored row holds exactly."""
    stored_keys = stored.select(key).where(F.col(key).isNotNull()).distinct()
    firsts = star.first_attribute(valid, key, attribute)
    return (firsts.join(stored_keys, key, "left_anti")
            .withColumn("created_at", _ts_literal(run_ts)))


def finish_load(lines: DataFrame, warehouse: Warehouse, number: int, next_id: int) -> None:
    """Record a load, its files and the next free transaction number in the ledger, in one write."""
    spark = lines.sparkSession
    done = spark.createDataFrame([(None, number, next_id)], LEDGER_SCHEMA)
    if "file_name" in lines.columns:
        done = done.unionByName(lines.select("file_name", F.lit(number).alias("load")).distinct(), allowMissingColumns=True)
    done.write.mode("append").parquet(warehouse.path(LEDGER))


def incremental_load(spark: SparkSession, lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add unseen keys and append facts with continuing ids; quarantine the rejects.

    Lines of a file this warehouse already loaded are skipped, so running the
    job again on the same delivery adds nothing.

    A load is finished once its number is in the ledger. One that stopped
    before leaves its number free: the next load takes it, drops what the
    stopped one had written to the fact table, and writes its own rows there.
    The ledger also keeps the next transaction number, so stored ids are read
    only by the first load into a warehouse that was filled otherwise.
    """
    warehouse.create()
    ledger = _ledger(spark, warehouse)
    last = ledger.agg(F.max("load").alias("load"), F.max("next_id").alias("next_id")).first()
    number = (last["load"] or 0) + 1
    warehouse.write_load("fact_transactions", spark.createDataFrame([], SCHEMAS["fact_transactions"]), number)
    before = _counts(warehouse)
    if "file_name" in lines.columns:
        lines = lines.join(ledger.select("file_name").distinct(), "file_name", "left_anti")
    first_id = last["next_id"]
    if first_id is None:
        first_id = next_transaction_number(warehouse.read("fact_transactions"))
    with work_area(spark, "incremental") as work:
        staged = stage_lines(spark, lines, f"{work}/lines")
        warehouse.write_quarantine(validation.quarantine_records(staged))
        valid = validation.valid_lines(staged)
        run_ts = load_time()
        # Both key sets are computed before anything is appended.
        customers = stored(new_dimension_rows(valid, warehouse.read("dim_customers"), "customer_id", "country", run_ts),
                           f"{work}/customers")
        products = stored(new_dimension_rows(valid, warehouse.read("dim_products"), "stock_code", "description", run_ts),
                          f"{work}/products")
        warehouse.write("dim_customers", customers, "append")
        warehouse.write("dim_products", products, "append")
        warehouse.write_load("fact_transactions", star.fact_transactions(valid, first_id, work=work), number)
        after = _counts(warehouse)
        finish_load(lines, warehouse, number, first_id + after["fact_transactions"] - before["fact_transactions"])
        quarantined = staged.where(~validation.is_valid()).count()
    rows = [(n, before[n], after[n] - before[n], after[n]) for n in TABLES]
    rows.append(("quarantine", 0, quarantined, quarantined))
    return _rows(spark, rows, "table_name string, rows_before bigint, rows_added bigint, rows_after bigint")


def metrics_from_raw(spark: SparkSession, lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Run a full load, then report the nine KPIs of that load's outputs."""
    run_etl(spark, lines, warehouse).collect()
    fact, rejected = warehouse.read("fact_transactions"), warehouse.read_quarantine()
    return reports.kpis(fact, reports.row_count(warehouse.read("dim_customers")),
                        reports.row_count(warehouse.read("dim_products")),
                        None if rejected is None else reports.row_count(rejected))


# Restartable load: per-step progress markers in a durable folder.

class Progress:
    """Durable progress of one load: its load time and the finished steps."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _read(self, name: str, schema: str):
        try:
            return self.spark.read.schema(schema).json(f"{self.folder}/{name}").collect()
        except AnalysisException:
            return []

    def run_ts(self) -> dt.datetime:
        """The load time of this load, fixed by its first run."""
        rows = self._read("run", "run_ts string")
        if rows:
            return dt.datetime.fromisoformat(rows[0].run_ts)
        ts = load_time()
        self.spark.createDataFrame([(ts.isoformat(),)], "run_ts string").coalesce(1) \
            .write.mode("overwrite").json(f"{self.folder}/run")
        return ts

    def done(self, step: str) -> bool:
        return bool(self._read(f"step={step}", "step string"))

    def mark(self, step: str) -> None:
        self.spark.createDataFrame([(step,)], "step string").coalesce(1) \
            .write.mode("overwrite").json(f"{self.folder}/step={step}")


def restartable_load(spark: SparkSession, lines: DataFrame, warehouse: Warehouse, progress_dir: str,
                     on_step: Callable[[str], None] | None = None) -> DataFrame:
    """A full load that can be stopped at any point and started again.

    Each step overwrites its output wholly and then records a marker, so a
    restart skips finished steps and redoes an interrupted one; the final
    tables equal those of one uninterrupted run. The load time and the staged
    lines are kept in ``progress_dir``, so every line keeps its id and every
    dimension row its load time. ``on_step`` is called before each step.
    """
    validation.prepare_raw(lines)
    progress = Progress(spark, progress_dir)
    run_ts = progress.run_ts()
    stage_path = f"{progress_dir.rstrip('/')}/staged_lines"

    def step(name, action):
        if progress.done(name):
            return
        if on_step:
            on_step(name)
        action()
        progress.mark(name)

    step("stage", lambda: stage_lines(spark, lines, stage_path))
    staged = spark.read.parquet(stage_path)
    valid = validation.valid_lines(staged)
    step("quarantine", lambda: warehouse.write_quarantine(validation.quarantine_records(staged)))
    has_valid = valid.limit(1).count() > 0
    if has_valid:
        customers, products = build_dimensions(valid, run_ts)
        step("dim_customers", lambda: warehouse.write("dim_customers", customers, "overwrite"))
        step("dim_products", lambda: warehouse.write("dim_products", products, "overwrite"))
        step("fact_transactions",
             lambda: warehouse.write("fact_transactions", star.fact_transactions(valid), "overwrite"))
    written = {name: (warehouse.count(name) if has_valid else 0) for name in TABLES}
    written["quarantine"] = warehouse.read_quarantine().count()
    return _outputs(spark, written)
