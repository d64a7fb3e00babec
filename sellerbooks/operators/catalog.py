"""Catalog load: uploaded SKU catalog files to the SKU, case-pack and vendor tables.

Catalog files are quoted CSV whose titles may hold unescaped inch marks
(``"Frame 6" wide"``), so a generic CSV reader leaves stray quotes.  Each line
is instead normalised with column expressions and split on the three
characters ``","`` that only occur between fields.

Files apply in file-name order and lines in line order; the last valid line
of a SKU wins.  "Last wins" is an aggregate (``max_by`` on the arrival key),
so a SKU repeated in many files never funnels through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerbooks.functions.timecols import midnight

UNKNOWN = "Unknown"

CATALOG_FIELDS = ["sku", "vendor_name", "title", "description", "vendor_sku", "pack_size"]


def file_load_date(file_name_col: str = "file_name"):
    """The ``YYYY-MM-DD`` date written in an uploaded file's name."""
    return F.try_to_date(F.regexp_extract(F.col(file_name_col), r"(\d{4}-\d{2}-\d{2})", 1),
                         "yyyy-MM-dd")


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Split catalog text lines into fields and classify them.

    Returns every line with ``fields`` (array), ``status`` (``valid``,
    ``header`` or ``rejected``) and a ``reason`` for rejected lines.
    """
    text = F.regexp_replace(F.col("line"), r"\r$", "")
    text = F.regexp_replace(text, r",+$", "")
    text = F.regexp_replace(text, r'^"', "")
    text = F.regexp_replace(text, r'"$', "")
    # An empty field written as ",," becomes ,"", so every boundary reads ",".
    text = F.regexp_replace(text, r",(?=,)", ',""')
    fields = F.split(text, '","', -1)
    n = F.size(fields)
    is_header = F.lower(fields[0]) == F.lit("sku")
    status = (F.when(is_header, "header")
              .when(n.isin(4, 6), "valid")
              .otherwise("rejected"))
    reason = F.when(status == "rejected", F.format_string("expected 4 or 6 fields, found %d", n))
    return lines.select("file_name", "line_no", "line", fields.alias("fields"),
                        status.alias("status"), reason.alias("reason"))


def catalog_rejects(lines: DataFrame) -> DataFrame:
    """Rejected catalog lines with file name, line number and reason."""
    parsed = parse_catalog_lines(lines)
    return parsed.filter(F.col("status") == "rejected").select("file_name", "line_no", "line", "reason")


def valid_catalog_rows(lines: DataFrame) -> DataFrame:
    """Valid catalog lines as typed rows, with their arrival key."""
    parsed = parse_catalog_lines(lines).filter(F.col("status") == "valid")
    f = F.col("fields")
    return parsed.select(
        "file_name", "line_no", F.size(f).alias("field_count"),
        *[F.get(f, i).alias(name) for i, name in enumerate(CATALOG_FIELDS)])


def sku_catalog(lines: DataFrame, fail_on_reject: bool = False) -> DataFrame:
    """One row per SKU from its last valid catalog line: vendor, title, description.

    With ``fail_on_reject`` the load stops when any line is rejected.
    """
    if fail_on_reject:
        bad = catalog_rejects(lines).limit(1).collect()
        if bad:
            r = bad[0]
            raise ValueError(f"rejected catalog line {r.file_name}:{r.line_no}: {r.reason}")
    rows = valid_catalog_rows(lines)
    last = F.max_by(F.struct("vendor_name", "title", "description"), F.struct("file_name", "line_no"))
    return rows.groupBy("sku").agg(last.alias("v")).select("sku", "v.vendor_name", "v.title", "v.description")


def case_pack_rows(lines: DataFrame) -> DataFrame:
    """Six-field catalog lines with a whole-number pack size, and those rejected for it."""
    rows = valid_catalog_rows(lines).filter(F.col("field_count") == 6)
    pack = F.when(F.col("pack_size").rlike(r"^[0-9]+$"), F.col("pack_size").try_cast(T.LongType()))
    return rows.select("file_name", "line_no", "sku", "vendor_sku", pack.alias("pack_size"),
                       F.when(pack.isNull(), "pack size is not a whole number").alias("reason"))


def case_packs(lines: DataFrame) -> DataFrame:
    """Each SKU's vendor SKU and case pack size from its last six-field line."""
    rows = case_pack_rows(lines).filter(F.col("reason").isNull())
    last = F.max_by(F.struct("vendor_sku", "pack_size"), F.struct("file_name", "line_no"))
    return rows.groupBy("sku").agg(last.alias("v")).select("sku", "v.vendor_sku", "v.pack_size")


def ensure_skus(skus: DataFrame, mentioned: DataFrame) -> DataFrame:
    """Add a placeholder row (vendor, title, description ``Unknown``) for each mentioned SKU the table lacks.

    ``mentioned`` has a ``sku`` column; nulls are ignored.  Text is compared exactly.
    """
    seen = mentioned.select("sku").filter(F.col("sku").isNotNull()).distinct()
    missing = seen.join(skus.select("sku"), "sku", "left_anti")
    placeholders = missing.select(
        "sku", F.lit(UNKNOWN).alias("vendor_name"), F.lit(UNKNOWN).alias("title"),
        F.lit(UNKNOWN).alias("description"))
    return skus.select("sku", "vendor_name", "title", "description").unionByName(placeholders)


def vendor_list(skus: DataFrame) -> DataFrame:
    """Every vendor named by the SKU table plus the placeholder vendor ``Unknown``; no descriptions."""
    named = skus.select("vendor_name").filter(F.col("vendor_name").isNotNull())
    seed = skus.sparkSession.createDataFrame([(UNKNOWN,)], "vendor_name string")
    return (named.unionByName(seed).distinct()
            .select("vendor_name", F.lit(None).cast("string").alias("description")))


def sku_audit_stamps(lines: DataFrame, user: str = "loader") -> DataFrame:
    """Creation and latest-change stamps of each SKU as the catalog files are applied.

    A file's load time is midnight of the date in its name.  A valid line
    changes a SKU when its vendor, title or description differs from the line
    applied before it.  The window is per SKU and holds one row per valid line
    of that SKU, bounded by the number of uploaded files.
    """
    from pyspark.sql import Window

    rows = valid_catalog_rows(lines).withColumn("load_time", midnight(file_load_date()))
    w = Window.partitionBy("sku").orderBy("file_name", "line_no")
    values = F.struct("vendor_name", "title", "description")
    prev = F.lag(values).over(w)
    marked = rows.withColumn("changed", prev.isNotNull() & ~values.eqNullSafe(prev))
    first = F.min_by("load_time", F.struct("file_name", "line_no"))
    last_change = F.max_by("load_time", F.when(F.col("changed"), F.struct("file_name", "line_no")))
    out = marked.groupBy("sku").agg(first.alias("created"), last_change.alias("changed_at"))
    return out.select(
        "sku", F.lit(user).alias("creation_user"), F.col("created").alias("creation_date"),
        F.lit(user).alias("latest_user"),
        F.coalesce("changed_at", "created").alias("latest_update"))
