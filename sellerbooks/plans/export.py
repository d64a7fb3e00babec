"""Export any report as formatted text lines (fixed-width columns or an HTML table).

Each report row becomes one text line built from column expressions, so the
export runs where the report runs; lines are ordered by the report's sort
columns with a distributed sort, and a header line sorts first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerbooks.functions import formatting as fmt


def export_report(report: DataFrame, formats: dict[str, str] | None = None, layout: str = "fixed",
                  widths: dict[str, int] | None = None, order_by: list[str] | None = None,
                  zone: str = "UTC", null_text: str = "") -> DataFrame:
    """Render ``report`` as ``(section, line)`` rows: section 0 is the header, 1 the body.

    ``formats`` maps columns to ``integer``, ``decimal``, ``percent``, ``usd``
    or ``text`` (default: by type); timestamps are shown in ``zone``.  With the
    ``fixed`` layout each cell is padded to its width (default: the wider of
    the column name and 14); with ``html`` each line is a table row.
    """
    formats = dict(formats or {})
    widths = dict(widths or {})
    cells, heads = [], []
    for field in report.schema.fields:
        name, dtype = field.name, field.dataType.typeName()
        kind = formats.get(name) or (
            "integer" if dtype in ("long", "integer", "short", "byte") else
            "decimal" if dtype in ("decimal", "double", "float") else
            "timestamp" if dtype.startswith("timestamp") else "text")
        if kind == "timestamp":
            text = fmt.zoned_date(F.col(name), zone) if dtype == "timestamp" else F.date_format(name, "yyyy-MM-dd HH:mm:ss")
        else:
            text = fmt.FORMATTERS[kind](F.col(name))
        text = fmt.with_default(text, null_text)
        if layout == "html":
            cells.append(fmt.html_cell(text))
            heads.append(fmt.html_cell(F.lit(name), header=True))
        else:
            width = widths.get(name, max(len(name), 14))
            align = "left" if kind == "text" else "right"
            cells.append(fmt.fixed_width(text, width, align))
            heads.append(fmt.fixed_width(F.lit(name), width, align))
    if layout == "html":
        body_line = F.concat(F.lit("<tr>"), *cells, F.lit("</tr>"))
        head_line = F.concat(F.lit("<tr>"), *heads, F.lit("</tr>"))
    else:
        body_line = F.concat_ws(" ", *cells)
        head_line = F.concat_ws(" ", *heads)
    keys = order_by or []
    body = report.select(F.lit(1).alias("section"), *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                         body_line.alias("line"))
    head = report.sparkSession.range(1).select(
        F.lit(0).alias("section"),
        *[F.lit(None).cast(report.schema[k].dataType).alias(f"_k{i}") for i, k in enumerate(keys)],
        head_line.alias("line"))
    ordered = head.unionByName(body).orderBy("section", *[f"_k{i}" for i in range(len(keys))])
    return ordered.select("section", "line")


def write_text(lines: DataFrame, path: str) -> None:
    """Write the exported lines, in order, as text files."""
    lines.select("line").write.mode("errorifexists").text(path)
