"""Forecasts, refund scores, segments and text export on small inputs built here."""

from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal as Dec

from pyspark.sql import functions as F

from sellerbooks.functions import formatting as fmt
from sellerbooks.plans import export


def reads_kept_rows(result) -> bool:
    """Whether scoring reads what training has derived already."""
    return "InMemoryTableScan" in result._jdf.queryExecution().executedPlan().toString()


def test_value_formatting(spark):
    df = spark.createDataFrame([(1234567, Dec("2.345"), Dec("-1234.5"), 0.1234, "<a & b>", None)],
                               "n long, d decimal(13,3), m decimal(13,2), p double, t string, z string")
    r = df.select(fmt.grouped_integer("n").alias("n"), fmt.fixed_decimal("d", 2).alias("d"), fmt.usd("m").alias("m"),
                  fmt.percent("p").alias("p"), fmt.html_cell(F.col("t")).alias("t"),
                  fmt.with_default(F.col("z"), "n/a").alias("z"),
                  fmt.fixed_width(F.lit("ab"), 5).alias("w")).first()
    assert (r.n, r.d, r.m, r.p, r.t, r.z, r.w) == (
        "1,234,567", "2.35", "-$1,234.50", "12.3%", "<td>&lt;a &amp; b&gt;</td>", "n/a", "   ab")


def test_export_puts_the_header_first_and_keeps_row_order(spark):
    df = spark.createDataFrame([(2, "b", Dec("5.00")), (1, "a", None)], "k int, name string, amount decimal(13,2)")
    lines = [r.line for r in export.export_report(df, {"amount": "usd"}, order_by=["k"], null_text="-").collect()]
    assert lines[0].split() == ["k", "name", "amount"]
    assert lines[1].split() == ["1", "a", "-"] and lines[2].split() == ["2", "b", "$5.00"]
    html = [r.line for r in export.export_report(df, layout="html", order_by=["k"]).collect()]
    assert html[0].startswith("<tr><th>k</th>") and html[1].startswith("<tr><td>1</td><td>a</td>")
