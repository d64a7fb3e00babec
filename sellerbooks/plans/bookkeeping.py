"""Entries for the bookkeeping system: settlements by month and account, and what changed after a month was closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerbooks.functions.money import BUCKETS
from sellerbooks.functions.timecols import local_time, midnight, year_month
from sellerbooks.operators import settlement as stl

CLEARING = "clearing"
ENTRY = ["group_id", "month", "account"]


def settlement_journal(groups: DataFrame, events: DataFrame, adjustments: DataFrame, fees: DataFrame,
                       ads: DataFrame, zone: str = "UTC") -> DataFrame:
    """Balanced entries of each settlement group, per month and account.

    A ledger line's money goes to one account per event type and bucket, marketplace expenses to one per
    type; ``clearing`` takes the other side, so that the entries of a group's month sum to zero.  Lines
    without a posted time belong to the month in which their group started.  ``held`` marks groups in a
    foreign currency, which must not be posted yet.
    """
    pulls = stl.current_pulls(groups)
    started = pulls.select("group_id", "group_start")
    lines = stl.ledger_lines(groups, events, adjustments).join(started, "group_id")
    posted = local_time(F.coalesce("posted_date", "group_start"), zone)
    by_type = lines.groupBy("group_id", year_month(posted).alias("month"), F.coalesce("event_type", F.lit("")).alias("kind"))
    sales = (by_type.agg(*[F.sum(b).alias(b) for b in BUCKETS])
             .unpivot(["group_id", "month", "kind"], BUCKETS, "bucket", "amount")
             .select("group_id", "month", F.concat_ws(":", "kind", "bucket").alias("account"), "amount"))
    expenses = stl.settlement_expense_events(groups, adjustments, fees, ads, zone).select(
        F.col("feg_id").alias("group_id"), year_month("expense_dt").alias("month"),
        F.concat(F.lit("expense:"), F.coalesce("type", F.lit(""))).alias("account"), F.col("total").alias("amount"))
    both_sides = F.array(F.struct("account", "amount"),
                         F.struct(F.lit(CLEARING).alias("account"), (-F.col("amount")).alias("amount")))
    entries = (sales.unionByName(expenses).select("group_id", "month", F.inline(both_sides))
               .groupBy(*ENTRY).agg(F.sum("amount").cast(T.DecimalType(38, 2)).alias("amount")))
    is_clearing, moved = F.col("account") == CLEARING, F.col("amount") != 0
    used = F.max(~is_clearing & moved).over(Window.partitionBy("group_id", "month"))
    held = stl.groups_with_foreign_currency(events, pulls).withColumn("held", F.lit(True))
    return (entries.withColumn("used", used).filter(F.col("used") & (is_clearing | moved))
            .join(pulls.select("group_id", "source_name", "currency_code"), "group_id").join(held, "group_id", "left")
            .select(*ENTRY, "source_name", "currency_code", "amount", F.coalesce("held", F.lit(False)).alias("held")))


def closed_month_changes(groups: DataFrame, events: DataFrame, adjustments: DataFrame, zone: str = "UTC",
                         close_days: int = 21) -> DataFrame:
    """Per account and month, the settled total when the month's books closed and the one of today.

    A month closes ``close_days`` days after the next one began.  Then as now, each group counts with its
    newest pull.  A pull was in force at closing if it was there and its group's next pull wasn't, so the
    lines of all pulls are summed once per month and each sum is compared with two points in time.
    """
    newer = F.lead("pulled_at").over(Window.partitionBy("group_id").orderBy("pulled_at", "pull_id"))
    headers = (groups.select("group_id", "pull_id", "pulled_at", F.col("original_total.currency").alias("currency_code"), "group_start")
               .dropDuplicates(["group_id", "pull_id"]).withColumn("replaced_at", newer))
    lines = [stl.current_event_lines(events, headers),
             stl.adjustment_lines(stl.adjustments_of_current_pulls(adjustments, headers))]
    first_day = F.trunc(local_time("posted_date", zone), "month").alias("first_day")
    per_pull = [part.filter("posted_date is not null").groupBy("group_id", "pull_id", first_day).agg(F.sum("total").alias("total"))
                for part in lines]
    closing = midnight(F.date_add(F.add_months("first_day", 1), close_days))
    was_there = local_time("pulled_at", zone) < closing
    was_replaced = F.coalesce(local_time("replaced_at", zone) < closing, F.lit(False))
    is_current, at_closing = F.col("replaced_at").isNull(), was_there & ~was_replaced
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("total"))), F.lit(0))
    by_group = (per_pull[0].unionByName(per_pull[1]).join(headers, ["group_id", "pull_id"])
                .filter(is_current | at_closing).groupBy("group_id", "first_day")
                .agg(total(at_closing).alias("closed"), total(is_current).alias("current")))
    accounts = stl.current_pulls(groups).select("group_id", "source_name")
    money = lambda column: F.sum(column).cast(T.DecimalType(33, 2))
    return (by_group.join(accounts, "group_id").groupBy("source_name", year_month("first_day").alias("month"))
            .agg(money("closed").alias("closed_total"), money("current").alias("current_total"),
                 F.count_if(F.col("closed") != F.col("current")).alias("changed_groups"))
            .select("source_name", "month", "closed_total", "current_total",
                    (F.col("current_total") - F.col("closed_total")).cast(T.DecimalType(34, 2)).alias("change"), "changed_groups"))
