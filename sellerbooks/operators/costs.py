"""Unit-cost history: uploaded cost files to effective-dated cost versions, and the cost join.

Cost versions form a type-2 slowly changing dimension: ``(sku, cost,
start_date, end_date)`` with a null ``end_date`` for the version in force.

Applying a cost change for a SKU on date ``d`` (its own date, else the file's
load date): if the SKU has an open version, versions starting on or after
``d`` are deleted, versions still running on ``d`` end on ``d - 1`` and an open
version starts on ``d``; a SKU's first change starts on 1970-01-01 instead.

Applied in file order, this has a closed form used here instead of a
sequential replay: change ``k`` keeps a version iff every later change of the
SKU is dated after its start, and that version ends the day before the
earliest later change.  That is a ``min`` over the following rows of a window
per SKU.  Cost files are one bounded catalog, so a SKU's window holds at most
one row per uploaded file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerbooks.functions.timecols import midnight
from sellerbooks.operators.catalog import file_load_date

COST = T.DecimalType(13, 2)
EPOCH = "1970-01-01"


def parse_cost_lines(lines: DataFrame) -> DataFrame:
    """Classify cost-file lines: ``sku,cost[,start_date]``.

    Returns every line with ``sku``, ``cost``, ``start_date``, ``status``
    (``valid``, ``header``, ``rejected``) and a ``reason`` for rejected lines.
    """
    text = F.regexp_replace(F.col("line"), r"\r$", "")
    text = F.regexp_replace(text, r",+$", "")
    fields = F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, ",", -1))
    n = F.size(fields)
    sku, cost_text, date_text = F.get(fields, 0), F.get(fields, 1), F.get(fields, 2)
    cost_ok = cost_text.rlike(r"^[0-9]+(\.[0-9]{1,2})?$")
    date_ok = date_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(
        date_text, "yyyy-MM-dd").isNotNull()
    is_header = F.coalesce(F.lower(sku) == F.lit("sku"), F.lit(False))
    reason = (F.when(~n.isin(2, 3), F.format_string("expected 2 or 3 fields, found %d", n))
              .when(~cost_ok, "cost is not a decimal amount")
              .when((n == 3) & ~date_ok, "start date is not YYYY-MM-DD"))
    status = F.when(is_header, "header").when(reason.isNull(), "valid").otherwise("rejected")
    return lines.select(
        "file_name", "line_no", "line", sku.alias("sku"),
        F.when(cost_ok, cost_text.try_cast(COST)).alias("cost"),
        F.when(date_ok, F.try_to_date(date_text, "yyyy-MM-dd")).alias("start_date"),
        status.alias("status"),
        F.when(~is_header, reason).alias("reason"),
    )


def cost_changes(lines: DataFrame, catalog_skus: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid cost changes (last valid line per SKU in each file) and rejected lines.

    SKUs missing from the catalog are rejected.
    """
    parsed = parse_cost_lines(lines)
    known = catalog_skus.select("sku").distinct().withColumn("_known", F.lit(True))
    checked = parsed.join(known, "sku", "left")
    reason = F.coalesce(
        F.col("reason"),
        F.when((F.col("status") == "valid") & F.col("_known").isNull(), "SKU is not in the catalog"))
    checked = checked.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNotNull(), "rejected").otherwise(F.col("status")))
    rejects = checked.filter(F.col("status") == "rejected").select("file_name", "line_no", "line", "reason")
    valid = checked.filter(F.col("status") == "valid")
    last = F.max_by(F.struct("cost", "start_date"), F.col("line_no"))
    changes = (valid.groupBy("sku", "file_name").agg(last.alias("c"))
               .select("sku", "file_name", "c.cost",
                       F.coalesce(F.col("c.start_date"), file_load_date()).alias("change_date")))
    return changes, rejects


def versions_from_changes(changes: DataFrame) -> DataFrame:
    """Cost versions left after applying each SKU's changes in file order."""
    w = Window.partitionBy("sku").orderBy("file_name")
    later = w.rowsBetween(1, Window.unboundedFollowing)
    seq = changes.select(
        "sku", "cost", "change_date",
        F.row_number().over(w).alias("k"),
        F.min("change_date").over(later).alias("next_change"),
    )
    start = F.when(F.col("k") == 1, F.to_date(F.lit(EPOCH))).otherwise(F.col("change_date"))
    seq = seq.withColumn("start_date", start)
    kept = seq.filter(F.col("next_change").isNull() | (F.col("next_change") > F.col("start_date")))
    return kept.select("sku", "cost", "start_date",
                       F.date_sub("next_change", 1).alias("end_date"))


def sku_cost_versions(cost_lines: DataFrame, catalog_skus: DataFrame) -> DataFrame:
    """Final cost versions ``sku, cost, start_date, end_date`` from the uploaded cost files."""
    changes, _ = cost_changes(cost_lines, catalog_skus)
    return versions_from_changes(changes)


def apply_cost_changes(costs: DataFrame, changes: DataFrame, skus: DataFrame,
                       as_of_date) -> tuple[DataFrame, DataFrame]:
    """Apply one batch of changes ``(sku, cost, start_date?)`` to a stored cost table.

    ``as_of_date`` stands for today when a change has no date.  Unknown SKUs
    are returned as rejects.
    """
    known = changes.join(skus.select("sku"), "sku", "left_semi")
    rejects = changes.join(skus.select("sku"), "sku", "left_anti")
    d = F.coalesce(F.col("start_date"), F.lit(as_of_date).cast("date"))
    incoming = known.select("sku", "cost", d.alias("d"))
    has_open = costs.filter(F.col("end_date").isNull()).select("sku").distinct().withColumn("_open", F.lit(True))
    incoming = incoming.join(has_open, "sku", "left")
    upd = incoming.filter(F.col("_open")).select("sku", "d")
    stored = costs.join(upd, "sku", "left")
    stored = stored.filter(F.col("d").isNull() | (F.col("start_date") < F.col("d")))
    new_end = F.when(F.col("d").isNotNull() & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("d"))),
                     F.date_sub("d", 1)).otherwise(F.col("end_date"))
    stored = stored.select("sku", "cost", "start_date", new_end.alias("end_date"))
    added = incoming.select(
        "sku", "cost",
        F.when(F.col("_open"), F.col("d")).otherwise(F.to_date(F.lit(EPOCH))).alias("start_date"),
        F.lit(None).cast("date").alias("end_date"))
    return stored.unionByName(added), rejects


def join_effective_cost(facts: DataFrame, costs: DataFrame, ts: str = "order_datetime",
                        how: str = "inner", boundary: str = "strict") -> DataFrame:
    """Attach the cost version in force at ``facts[ts]`` (same SKU).

    ``strict``: the version's start date, read as midnight, is before ``ts``
    and its end date is null or, read as midnight, after ``ts``; a sale on a
    version's last day therefore matches no version.  ``inclusive``: the date
    of ``ts`` lies between the start and end dates.  Versions never overlap,
    so a fact matches at most one version.  ``how`` is ``inner``, ``left`` or
    ``left_anti``.
    """
    c = costs.select(F.col("sku").alias("_c_sku"), F.col("cost"),
                     F.col("start_date").alias("_c_start"), F.col("end_date").alias("_c_end"))
    t = F.col(ts)
    if boundary == "strict":
        in_force = (midnight("_c_start") < t) & (F.col("_c_end").isNull() | (midnight("_c_end") > t))
    elif boundary == "inclusive":
        d = F.to_date(t)
        in_force = (d >= F.col("_c_start")) & (F.col("_c_end").isNull() | (d <= F.col("_c_end")))
    else:
        raise ValueError(f"boundary must be 'strict' or 'inclusive', not {boundary!r}")
    cond = (F.col("sku") == F.col("_c_sku")) & in_force
    joined = facts.join(c, cond, how)
    if how == "left_anti":
        return joined
    return joined.drop("_c_sku", "_c_start", "_c_end")
