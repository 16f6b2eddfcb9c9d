"""Returned units traced to sales, compared with taking them from a queue one return at a time."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

from conftest import data_root
from tillroll.operators import returns, running
from tillroll.plans import jobs, load
from tillroll.sources import tables

STAGED = ("src_order long, customer_id string, stock_code string, invoice_ts timestamp_ntz, quantity_num double, error string")


def queue_matches(rows):
    """Walk through each customer's product in order of time, as a clerk would."""
    groups = defaultdict(list)
    for r in rows:
        back = r.error == "Quantity:not_positive" and -2**31 < r.quantity_num < 0
        if r.customer_id != "GUEST_USER" and (r.error == "" or back):
            groups[r.customer_id, r.stock_code].append((r.invoice_ts, back, r.src_order, abs(int(r.quantity_num))))
    found = []
    for lines in groups.values():
        left = []
        for _, back, order, units in sorted(lines):
            if not back:
                left.append([order, units])
                continue
            while units and left:
                taken = min(units, left[0][1])
                found.append((order, left[0][0], taken))
                units -= taken
                left[0][1] -= taken
                if not left[0][1]:
                    left.pop(0)
            if units:
                found.append((order, None, units))
    return sorted(found, key=repr)


def matched(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def made_up_lines(spark, count, seed):
    """Lines made up for the test: few customers and products, many equal times."""
    dice = random.Random(seed)
    rows = []
    for i in range(count):
        units = dice.choice([1, 1, 2, 5, 40, -1, -2, -7, -60, 0])
        error = "" if units > 0 else "Quantity:not_positive" + dice.choice(["", "", "", ";Country:missing"])
        rows.append((i, dice.choice(["7", "7", "7", "8", "GUEST_USER"]), dice.choice("AAB"),
                     dt.datetime(2022, 1, 1) + dt.timedelta(days=dice.randrange(count // 3)), float(units), error))
    rows.append((count, "7", "A", dt.datetime(2030, 1, 1), -3e9, "Quantity:not_positive"))
    return spark.createDataFrame(rows, STAGED)


def test_returns_take_the_oldest_units_left(spark, scratch_dir, monkeypatch):
    # Small ranges, so that one product's lines are spread over many.
    monkeypatch.setattr(running, "partition_count", lambda rows: 9)
    for seed in range(3):
        staged = made_up_lines(spark, 300, seed)
        assert matched(returns.match_returns(staged, f"{scratch_dir}/{seed}")) == queue_matches(staged.collect())


def test_no_lines_match_nothing(spark, scratch_dir):
    assert matched(returns.match_returns(spark.createDataFrame([], STAGED), scratch_dir)) == []


def test_stored_lines_match_as_by_queue(spark, scratch_dir):
    for folder in ("sf0.001", "odd"):
        tables_dir = os.path.join(data_root(), folder)
        staged = load.stage_lines(spark, tables.load(spark, tables_dir, tables.INVOICE_LINES), f"{scratch_dir}/{folder}", keep=["quantity_num"])
        found = matched(jobs.match_returns(spark, tables_dir))
        assert found and found == queue_matches(staged.collect())
