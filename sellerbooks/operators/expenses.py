"""Expense load: hand-entered expenses validated and appended to the expense table.

Entries apply in order of ``entered_at``, then ``entry_id``.  Rejected: a
missing account or amount, a date-time not written exactly as
``YYYY-MM-DD HH:MM:SS`` (or not a real one), and a salary below -4000.00.  An
entry repeating the (date-time, type, description) of an earlier accepted
entry is skipped whatever its amount.  "First accepted wins" is a
``min_by`` aggregate per key, so repeated keys are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(13, 2)
SALARY_FLOOR = -4000  # salaries below this are entry mistakes
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"

# Expense types counted as overhead (SG&A) in the P&L and tax reports.
SGA_TYPES = ("salary", "rent")


def type_is(col: Column | str, *names: str) -> Column:
    """Type comparison that ignores case and trailing blanks."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c)).isin(*[n.lower() for n in names])


def parse_expense_datetime(col: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` as local ``timestamp_ntz``; null unless exact and real."""
    c = F.col(col) if isinstance(col, str) else col
    parts = F.regexp_extract_all(c, F.lit(r"([0-9]+)"), 1)

    def num(i: int) -> Column:
        return F.get(parts, i).cast("int")

    made = F.try_make_timestamp_ntz(num(0), num(1), num(2), num(3), num(4), num(5).cast("decimal(8,6)"))
    return F.when(c.rlike(DATETIME_PATTERN), made)


def classify_expense_entries(entries: DataFrame) -> DataFrame:
    """Every entry with its parsed date-time, ``status`` and rejection ``reason``."""
    ts = parse_expense_datetime("expense_datetime")
    reason = (F.when(F.col("source_name").isNull(), "missing source_name")
              .when(F.col("total").isNull(), "missing total")
              .when(ts.isNull(), "expense_datetime is not YYYY-MM-DD HH:MM:SS")
              .when(type_is("type", "salary") & (F.col("total") < F.lit(SALARY_FLOOR)),
                    "salary below -4000.00"))
    return entries.select("*", ts.alias("parsed_datetime"), reason.alias("reason"))


def expense_rejects(entries: DataFrame) -> DataFrame:
    return classify_expense_entries(entries).filter(F.col("reason").isNotNull())


def append_expenses(current: DataFrame | None, entries: DataFrame) -> DataFrame:
    """Accepted new expense rows: first accepted entry per (date-time, type, description).

    ``current`` holds stored expenses (``expense_datetime, type, description``);
    entries repeating one of them are skipped too.
    """
    ok = classify_expense_entries(entries).filter(F.col("reason").isNull())
    key = [F.col("expense_datetime"), F.col("type"), F.col("description")]
    # Grouping treats nulls as equal, as the repeat rule requires.
    first = F.min_by(F.struct("entry_id", "source_name", "parsed_datetime", "type", "description", "total"),
                     F.struct("entered_at", "entry_id"))
    grouped = (ok.groupBy(*key).agg(first.alias("e"))
               .select(F.col("e.entry_id").alias("entry_id"), F.col("e.source_name").alias("source_name"),
                       F.col("e.parsed_datetime").alias("expense_datetime"),
                       F.col("e.type").alias("type"), F.col("e.description").alias("description"),
                       F.col("e.total").alias("total")))
    if current is not None:
        cur = current.select(F.col("expense_datetime").alias("_d"), F.col("type").alias("_t"),
                             F.col("description").alias("_s"))
        cond = (F.col("expense_datetime").eqNullSafe(F.col("_d")) & F.col("type").eqNullSafe(F.col("_t"))
                & F.col("description").eqNullSafe(F.col("_s")))
        grouped = grouped.join(cur, cond, "left_anti")
    return grouped


def expense_load(entries: DataFrame) -> DataFrame:
    """The expense table after loading all entries into an empty one."""
    return append_expenses(None, entries)
