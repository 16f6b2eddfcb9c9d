"""Customers over time: where they were, what each month's new ones are worth, and how they buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import MONEY_SUM_TYPE
from tillroll.operators.running import cut_ranges, totals_before
from tillroll.session import materialize, stored


def customer_history(valid: DataFrame) -> DataFrame:
    """The periods in which each customer's country stayed the same, ignoring case.

    Lines count in order of invoice time, then ``src_order``, so a late line
    takes its place in the past. A period lasts until the next one begins.

    A customer's lines are compared within each month, and months through one
    summary row each. So no task gets all lines of a large customer.
    """
    lines = valid.where("country <> ''").select(
        "customer_id", "country", "src_order", F.col("invoice_date").alias("valid_from"),
        F.date_trunc("month", "invoice_date").alias("month"), F.lower("country").alias("place"))
    key = ["customer_id", "month"]
    in_month, months = Window.partitionBy(*key).orderBy("valid_from", "src_order"), Window.partitionBy("customer_id").orderBy("month")
    runs = materialize(lines.withColumn("before", F.lag("place").over(in_month))
                       .where("before IS NULL OR before <> place"))
    last = (runs.groupBy(*key).agg(F.max_by("place", F.struct("valid_from", "src_order")).alias("last"))
            .select(*key, F.lag("last").over(months).alias("month_before")))
    periods = materialize(runs.join(last, key)
                          .where("before IS NOT NULL OR month_before IS NULL OR month_before <> place"))
    earlier = months.rowsBetween(Window.unboundedPreceding, -1)
    totals = (periods.groupBy(*key).agg(F.count(F.lit(1)).alias("periods"), F.min("valid_from").alias("first"))
              .select(*key, F.coalesce(F.sum("periods").over(earlier), F.lit(0)).alias("periods_before"),
                      F.lead("first").over(months).alias("next_month_from")))
    return periods.join(totals, key).select(
        "customer_id", (F.col("periods_before") + F.row_number().over(in_month)).alias("period"), "country",
        "valid_from", F.coalesce(F.lead("valid_from").over(in_month), "next_month_from").alias("valid_to"))


def cohort_value(fact: DataFrame) -> DataFrame:
    """For customers first seen in one month: how many buy in each later month, and their revenue so far.

    Rows are summed by customer and month first, so a large customer is
    combined before the shuffle.
    """
    number = F.year("transaction_date") * 12 + F.month("transaction_date") - 1
    spent = (fact.where("customer_id IS NOT NULL").groupBy("customer_id", number.alias("month"))
             .agg(F.sum("total_amount").alias("revenue")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    months = (spent.withColumn("cohort", first).groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast(MONEY_SUM_TYPE).alias("revenue")))
    so_far = Window.partitionBy("cohort").orderBy("months_since").rowsBetween(Window.unboundedPreceding, 0)
    cohort = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1)
    return months.select(cohort.alias("cohort_month"), "months_since", "customers", "revenue",
                         F.sum("revenue").over(so_far).cast(MONEY_SUM_TYPE).alias("revenue_to_date"))


def _worse(customers: DataFrame, measure: str, better: str, work: str) -> DataFrame:
    """For each value of a measure, the number of customers whose value is worse."""
    values = customers.groupBy(measure).agg(F.count("*").alias("holders"))
    # Fewer days are better, so they are counted from the largest number down.
    ranked = stored(values.withColumn("rank", F.col(measure) if better == "more" else -F.col(measure)), f"{work}/{measure}")
    ranged = cut_ranges(ranked, ["rank"], f"{work}/{measure}_ranges")
    return totals_before(ranged, [], ["rank"], {"worse": ("sum", F.col("holders"))}).select(measure, "worse")


def customer_segments(fact: DataFrame, work: str) -> DataFrame:
    """Each customer's recency, number of invoices and spending, scored from 1 to 5 among all customers.

    A score is 1 plus the whole part of 5 times the share of customers that do
    strictly worse, so equal values share a score. Values are ranked once each
    and in ranges, never all customers in one task.
    """
    known = fact.where("customer_id IS NOT NULL")
    # Invoices are made distinct first, so that a large customer is combined in many tasks.
    invoices = (known.groupBy("customer_id", "invoice_no")
                .agg(F.max("transaction_date").alias("last"), F.sum("total_amount").alias("spent")))
    totals = stored(invoices.groupBy("customer_id").agg(
        F.max("last").alias("last"), F.count("invoice_no").alias("invoices"),
        F.sum("spent").cast(MONEY_SUM_TYPE).alias("spent")), f"{work}/totals")
    newest = totals.agg(F.max("last").alias("last"), F.count("*").alias("customers")).collect()[0]
    scored = stored(totals.select("customer_id", F.date_diff(F.lit(newest["last"]), "last").alias("recency_days"), "invoices", "spent"),
                    f"{work}/measures")
    scores = {"recency_days": ("recency_score", "fewer"), "invoices": ("frequency_score", "more"), "spent": ("spend_score", "more")}
    for measure, (score, better) in scores.items():
        place = F.call_function("div", F.coalesce("worse", F.lit(0)) * 5, F.lit(newest["customers"]))
        scored = (scored.join(_worse(scored.select(measure), measure, better, work), measure)
                  .withColumn(score, (place + 1).cast("int")).drop("worse"))
    return scored.select("customer_id", "recency_days", "invoices", "spent", *[score for score, _ in scores.values()])
