"""Whole loads on made-up lines: every line lands once, reloads repeat, restarts finish."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lines import EXPECTED_ERRORS, SCHEMA, edge_lines
from tillroll.plans import load
from tillroll.session import work_root
from tillroll.sinks.warehouse import SCHEMAS, Warehouse
from tillroll.sources.quarantine import read_quarantine
from tillroll.streaming import lines as streams

VALID = sorted(k for k, v in EXPECTED_ERRORS.items() if v == "")


def table_rows(warehouse, name, drop=("created_at",)):
    df = warehouse.read(name)
    return sorted(map(tuple, df.drop(*[c for c in drop if c in df.columns]).collect()), key=repr)


def counts(result):
    return {r[0]: r[1] for r in result.collect()}


def test_run_etl_puts_every_line_in_one_output(spark, scratch_dir):
    warehouse = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    written = counts(load.run_etl(spark, edge_lines(spark), warehouse))
    assert written == {"dim_customers": 3, "dim_products": 4, "fact_transactions": len(VALID),
                       "quarantine": len(EXPECTED_ERRORS) - len(VALID)}
    rejected = {r.row for r in warehouse.read_quarantine().collect()}
    assert rejected.isdisjoint(VALID) and rejected | set(VALID) == set(EXPECTED_ERRORS)
    ids = sorted(int(r.transaction_id[4:]) for r in warehouse.read("fact_transactions").collect())
    assert ids == list(range(len(VALID)))
    first = table_rows(warehouse, "fact_transactions")
    load.run_etl(spark, edge_lines(spark), warehouse)
    assert table_rows(warehouse, "fact_transactions") == first      # reload repeats exactly
    assert table_rows(warehouse, "dim_customers") != []
    shared = work_root(spark)
    assert not [f for f in (os.listdir(shared) if os.path.isdir(shared) else []) if f.startswith("load-")]   # nothing staged is left


def test_missing_required_column_fails_before_any_write(spark, scratch_dir):
    warehouse = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    with pytest.raises(ValueError, match="Quantity"):
        load.run_etl(spark, edge_lines(spark).drop("Quantity"), warehouse)
    assert warehouse.read_quarantine() is None


def test_missing_description_column_reads_as_null(spark, scratch_dir):
    warehouse = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    load.run_etl(spark, edge_lines(spark).drop("Description"), warehouse)
    assert {r.description for r in warehouse.read("dim_products").collect()} == {None}


def test_full_refresh_refuses_an_empty_valid_set(spark, scratch_dir):
    warehouse = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    load.run_etl(spark, edge_lines(spark), warehouse)
    before = table_rows(warehouse, "fact_transactions")
    rejects_only = edge_lines(spark).where(F.col("src_order").isin(1, 7, 8, 9))
    result = {r.table_name: (r.rows_before, r.rows_after)
              for r in load.full_refresh(spark, rejects_only, warehouse).collect()}
    assert result["fact_transactions"] == (len(VALID), len(VALID))
    assert table_rows(warehouse, "fact_transactions") == before
    assert warehouse.read_quarantine().count() == 4                  # the quarantine is still written


def test_incremental_load_continues_ids_and_skips_loaded_files(spark, scratch_dir):
    warehouse = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    lines = edge_lines(spark)
    first = lines.where(F.col("file_name") == "a.csv")
    out = {r.table_name: r for r in load.incremental_load(spark, first, warehouse).collect()}
    assert out["fact_transactions"].rows_added == 4
    again = {r.table_name: r for r in load.incremental_load(spark, lines, warehouse).collect()}
    assert again["fact_transactions"].rows_added == len(VALID) - 4     # a.csv is skipped
    ids = sorted(int(r.transaction_id[4:]) for r in warehouse.read("fact_transactions").collect())
    assert ids == list(range(len(VALID)))
    keys = [r.customer_id for r in warehouse.read("dim_customers").collect()]
    assert sorted(keys) == sorted(set(keys))
    assert again["quarantine"].rows_before == 0


def test_incremental_load_stopped_after_the_facts_doubles_nothing(spark, scratch_dir, monkeypatch):
    warehouse = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    lines = edge_lines(spark)
    load.incremental_load(spark, lines.where(F.col("file_name") == "a.csv"), warehouse)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(load, "finish_load", stop)
        load.incremental_load(spark, lines, warehouse)
    assert warehouse.count("fact_transactions") == len(VALID)
    again = {r.table_name: r for r in load.incremental_load(spark, lines, warehouse).collect()}
    assert again["fact_transactions"].rows_added == len(VALID) - 4
    ids = sorted(int(r.transaction_id[4:]) for r in warehouse.read("fact_transactions").collect())
    assert ids == list(range(len(VALID)))
    keys = [r.customer_id for r in warehouse.read("dim_customers").collect()]
    assert sorted(keys) == sorted(set(keys))


def test_stream_totals_publish_only_their_own_lines(spark, scratch_dir):
    source = os.path.join(scratch_dir, "source")
    edge_lines(spark).repartition(3, "src_order").write.parquet(source)
    for start, name in ((streams.stream_monthly_revenue, "months"), (streams.stream_error_counts, "errors")):
        out = os.path.join(scratch_dir, name)
        for _ in range(2):                                             # a restart changes nothing
            start(streams.line_stream(spark, source, SCHEMA), out, out + "_cp").awaitTermination()
    months = spark.read.parquet(os.path.join(scratch_dir, "months")).collect()
    assert sum(r.lines for r in months) == len(VALID) and all(r.month for r in months)
    errors = spark.read.parquet(os.path.join(scratch_dir, "errors")).collect()
    assert sum(r.rows for r in errors) == len(EXPECTED_ERRORS) - len(VALID) and all(r.error for r in errors)


def test_restart_after_stop_matches_one_run(spark, scratch_dir):
    one_run = Warehouse(spark, os.path.join(scratch_dir, "one_run"))
    load.restartable_load(spark, edge_lines(spark), one_run, os.path.join(scratch_dir, "p1"))
    for stop_before in ("quarantine", "dim_products", "fact_transactions"):
        warehouse = Warehouse(spark, os.path.join(scratch_dir, f"stopped_{stop_before}"))
        progress = os.path.join(scratch_dir, f"p_{stop_before}")

        def stop(step, at=stop_before):
            if step == at:
                raise RuntimeError("stopped")

        with pytest.raises(RuntimeError):
            load.restartable_load(spark, edge_lines(spark), warehouse, progress, on_step=stop)
        result = counts(load.restartable_load(spark, edge_lines(spark), warehouse, progress))
        assert result["fact_transactions"] == len(VALID)
        for name in ("dim_customers", "dim_products", "fact_transactions"):
            assert table_rows(warehouse, name) == table_rows(one_run, name)


@pytest.fixture
def landed_lines(spark, scratch_dir):
    """The edge lines as three files, which a stream takes one by one in their order."""
    source = os.path.join(scratch_dir, "source")
    for i, (lo, hi) in enumerate(((0, 5), (5, 9), (9, 17))):
        path = os.path.join(source, f"batch={i}")
        edge_lines(spark).where((F.col("src_order") >= lo) & (F.col("src_order") < hi)).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_700_000_000 + i, 1_700_000_000 + i))
    return lambda: (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1)
                    .option("recursiveFileLookup", "true").parquet(source))


def stream_tables(spark, root):
    load_ = streams.StreamLoad(spark, root)
    dims = [sorted(tuple(r)[:2] for r in load_.read(name, SCHEMAS[name]).collect()) for name in ("dim_customers", "dim_products")]
    return sorted(map(tuple, load_.fact().collect()), key=repr), dims, sorted(map(tuple, load_.quarantine().collect()))


def test_streaming_load_equals_one_batch_load(spark, scratch_dir, landed_lines):
    root = os.path.join(scratch_dir, "stream")
    streams.stream_load_lines(landed_lines(), root, os.path.join(root, "_cp")).awaitTermination()
    batch = Warehouse(spark, os.path.join(scratch_dir, "batch"))
    load.run_etl(spark, edge_lines(spark), batch)
    fact, dims, rejects = stream_tables(spark, root)
    assert fact == table_rows(batch, "fact_transactions")
    assert dims == [sorted(tuple(r)[:2] for r in batch.read(name).collect()) for name in ("dim_customers", "dim_products")]
    assert rejects == sorted(map(tuple, batch.read_quarantine().collect())) and len(rejects) == len(EXPECTED_ERRORS) - len(VALID)


@pytest.mark.parametrize("stopped_at", ["dim_products", "fact_transactions", "_ledger"])
def test_a_stream_stopped_inside_a_batch_replays_it_whole(spark, scratch_dir, landed_lines, monkeypatch, stopped_at):
    root, once = os.path.join(scratch_dir, "stopped"), os.path.join(scratch_dir, "once")
    write = streams.StreamLoad._write

    def stop(self, df, name, epoch):
        if name == stopped_at and epoch == 1:
            raise RuntimeError("stopped")
        write(self, df, name, epoch)

    with monkeypatch.context() as patched:
        patched.setattr(streams.StreamLoad, "_write", stop)
        with pytest.raises(Exception, match="stopped"):
            streams.stream_load_lines(landed_lines(), root, os.path.join(root, "_cp")).awaitTermination()
    streams.stream_load_lines(landed_lines(), root, os.path.join(root, "_cp")).awaitTermination()
    streams.stream_load_lines(landed_lines(), once, os.path.join(once, "_cp")).awaitTermination()
    assert stream_tables(spark, root) == stream_tables(spark, once)
