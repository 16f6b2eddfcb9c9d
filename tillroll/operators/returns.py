"""Returned goods, traced to the sales that they reverse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.cleaning import GUEST_CUSTOMER
from tillroll.operators.deliveries import RETURNED
from tillroll.operators.running import cut_ranges, totals_before
from tillroll.operators.validation import is_valid
from tillroll.session import stored

KEY = ["customer_id", "stock_code"]
LARGEST_RETURN = 2**31 - 1


def _sales_and_returns(staged: DataFrame) -> DataFrame:
    """The sales and returns of every named customer's product that was returned at least once."""
    returned = (F.col("error") == RETURNED) & F.col("quantity_num").between(-LARGEST_RETURN, -1)
    lines = staged.where((F.col("customer_id") != GUEST_CUSTOMER) & (is_valid() | returned)).select(
        *KEY, F.col("invoice_ts").alias("time"), (~is_valid()).alias("is_return"), "src_order",
        F.abs("quantity_num").try_cast("long").alias("units"))
    return lines.join(lines.where("is_return").select(*KEY).distinct(), KEY, "left_semi")


def match_returns(staged: DataFrame, work: str) -> DataFrame:
    """The sale lines that each return line takes its units from: ``return_order``, ``sale_order``, ``units``.

    A return takes units from the same customer's oldest sales of the product
    that have some left and aren't later than the return. Returns take their
    turn by time. Units that no sale covers have a null ``sale_order``.

    Sold units are laid end to end on a line, oldest first. Each return then
    takes the next stretch of that line, as far as sales up to its time reach.
    So a return's place follows from running totals, and the sales and returns
    that share a stretch are neighbours on the line: no return is compared
    with all sales. ``staged`` comes from ``tillroll.plans.load.stage_lines``
    with ``quantity_num`` kept; intermediate tables are stored under ``work``.
    """
    in_time = [*KEY, "time", "is_return", "src_order"]
    lines = cut_ranges(stored(_sales_and_returns(staged), f"{work}/lines"), in_time, f"{work}/by_time")
    none = F.lit(0).cast("long")
    counted = totals_before(lines, KEY, in_time, {
        "sold": ("sum", F.when(~F.col("is_return"), F.col("units"))),
        "returned": ("sum", F.when(F.col("is_return"), F.col("units")))})
    counted = stored(counted.withColumns({"sold": F.coalesce("sold", none), "returned": F.coalesce("returned", none)}),
                     f"{work}/counted")
    # By how many units the sales so far fell short of the returns so far, at worst.
    short = totals_before(counted, KEY, in_time, {
        "short": ("min", F.when(F.col("is_return"), F.col("sold") - F.col("returned") - F.col("units")))})
    taken = F.col("returned") + F.least(none, F.coalesce("short", none))
    start = F.when(F.col("is_return"), taken).otherwise(F.col("sold"))
    end = F.when(F.col("is_return"), F.least(start + F.col("units"), F.col("sold"))).otherwise(start + F.col("units"))
    stretches = stored(short.select(*KEY, "is_return", "src_order", "units", start.alias("start"), end.alias("end")),
                       f"{work}/stretches")

    on_line = [*KEY, "start", "is_return"]
    placed = cut_ranges(stretches.where("end > start"), on_line, f"{work}/by_place")
    # Stretches of one kind don't overlap, so the latest one is that with the greatest end.
    this = F.struct("end", "src_order")
    sale, back = F.when(~F.col("is_return"), this), F.when(F.col("is_return"), this)
    met = totals_before(placed, KEY, on_line, {"sale": ("max", sale), "back": ("max", back)}).select(
        "start", F.coalesce(sale, "sale").alias("sale"), F.coalesce(back, "back").alias("back")).where("sale IS NOT NULL AND back IS NOT NULL")
    shared = met.select(F.col("back.src_order").alias("return_order"), F.col("sale.src_order").alias("sale_order"),
                        (F.least("sale.end", "back.end") - F.col("start")).alias("units")).where("units > 0")
    uncovered = stretches.where("is_return").select(
        F.col("src_order").alias("return_order"), F.lit(None).cast("long").alias("sale_order"),
        (F.col("units") - (F.col("end") - F.col("start"))).alias("units")).where("units > 0")
    return shared.unionByName(uncovered)
