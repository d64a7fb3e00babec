"""Text formatting of report values, as column expressions.

Grouped integers, fixed decimals, percents and dollar amounts round half away
from zero (``round``) before ``format_number`` adds the grouping, because
``format_number`` alone rounds half to even.  Dates are shown in a chosen
zone, nulls as a chosen default, and cells padded to a fixed width or wrapped
as HTML table cells.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grouped_integer(c: Column | str) -> Column:
    """``1234567`` as ``1,234,567``."""
    return F.format_number(F.round(_col(c), 0), 0)


def fixed_decimal(c: Column | str, places: int = 2) -> Column:
    """A number rounded half away from zero to ``places`` decimals, with grouping."""
    return F.format_number(F.round(_col(c), places), places)


def percent(c: Column | str, places: int = 1) -> Column:
    """A ratio as a percent: ``0.1234`` as ``12.3%``."""
    return F.concat(F.format_number(F.round(_col(c) * 100, places), places), F.lit("%"))


def usd(c: Column | str) -> Column:
    """Dollars with cents and grouping; negatives as ``-$1,234.50``."""
    v = _col(c)
    body = F.concat(F.lit("$"), F.format_number(F.round(F.abs(v), 2), 2))
    return F.when(v < 0, F.concat(F.lit("-"), body)).otherwise(body)


def zoned_date(c: Column | str, zone: str = "UTC", pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """An instant shown as wall-clock time in ``zone``."""
    return F.date_format(F.convert_timezone(None, F.lit(zone), _col(c)), pattern)


def with_default(text: Column, default: str = "") -> Column:
    return F.coalesce(text, F.lit(default))


def fixed_width(text: Column, width: int, align: str = "right") -> Column:
    """Pad text to ``width`` characters; longer text stays whole."""
    width = F.greatest(F.length(text), F.lit(width))
    return F.lpad(text, width, " ") if align == "right" else F.rpad(text, width, " ")


def html_escape(text: Column) -> Column:
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    return F.replace(out, F.lit('"'), F.lit("&quot;"))


def html_cell(text: Column, header: bool = False) -> Column:
    tag = "th" if header else "td"
    return F.concat(F.lit(f"<{tag}>"), html_escape(text), F.lit(f"</{tag}>"))


FORMATTERS = {
    "integer": grouped_integer,
    "decimal": fixed_decimal,
    "percent": percent,
    "usd": usd,
    "text": lambda c: _col(c).cast("string"),
}
