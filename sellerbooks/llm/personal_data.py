"""Find and mask personal data with SQL expressions alone.

Patterns propose spans. Checksums confirm them: Luhn for card numbers, mod 97 for bank account
numbers. For weaker patterns, words near the span decide: they raise its score above the limit.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerbooks.llm.documents import COLUMNS, read_documents

#: Spans with a lower score are dropped.
LEAST_SCORE = 0.5
#: Characters before and after a span in which context words count.
NEAR = 40
#: What a context word adds to the score.
CONTEXT = 0.4

#: Characters of a bank account number, without spaces, by the country code it starts with.
ACCOUNT_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO FK GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA MG ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def account_pattern() -> str:
    """Country code and check digits of an account number whose whole length follows, which is group 1.

    Only these four characters are taken, so that a code ahead of a number doesn't hide the number.
    """
    by_length = (
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in ACCOUNT_LENGTHS.items()
    )
    return rf"(?<![A-Za-z0-9])(?=({'|'.join(by_length)})(?![A-Za-z0-9]))[A-Z]{{2}}[0-9]{{2}}"


class Kind(NamedTuple):
    """A kind of personal data.

    ``hint`` is a cheap pattern that every text with a match contains. Patterns never give back
    what they have matched, so that long runs of digits or letters take linear time. The span is the
    pattern's ``group``, which starts where the match does and may go on behind it. ``context`` is looked
    for in the text ahead of a span, and ``behind`` in the text after it.
    """

    name: str
    hint: str
    pattern: str
    score: float
    context: str | None = None
    group: int = 0
    behind: str | None = None


#: Words that tell a social security number from other numbers of its shape.
SOCIAL_SECURITY = r"(?i)\b(?:ssn|social security)\b"

KINDS = [
    Kind("email", "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 1.0),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 1.0),
    Kind("card", r"[0-9][ -]?[0-9]", r"(?<![0-9])[0-9](?:[ -]?[0-9])++", 1.0),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", 1.0),
    Kind("iban", r"[A-Z]{2}[0-9]{2}", account_pattern(), 0.9, group=1),
    Kind(
        "ssn",
        r"[0-9]-[0-9]{2}-[0-9]",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        0.3,
        SOCIAL_SECURITY,
        behind=SOCIAL_SECURITY,
    ),
    Kind(
        "secret",
        r"[=:]",
        r"(?<![A-Za-z0-9])[A-Za-z0-9_/+]{12,}+(?![A-Za-z0-9])",
        0.3,
        r"(?i)(?:password|passwd|secret|token|api[ _-]?key)['\"]? ?[=:] ?['\"]?$",
    ),
]


#: Every text with a match of any kind has one of these; most texts have none.
HINT = "[0-9@]"


def no_spans() -> Column:
    return F.array().cast("array<struct<order:int,start:int,end:int,kind:string,score:double>>")


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the digits pass the Luhn check: every second one from the right counts double."""
    from_right = F.transform(F.split(F.reverse(number), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    total = F.aggregate(from_right, F.lit(0), lambda sum_, d: sum_ + F.when(d > 9, d - 9).otherwise(d))
    return total % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an international bank account number has a valid checksum."""
    compact = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4)), "")
    value = lambda c: F.when(c < "A", c.cast("int")).otherwise(F.ascii(c) - 55)
    shifted = lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97
    return F.aggregate(moved, F.lit(0), lambda rest, c: shifted(rest, value(c))) == 1


def confirmed(kind: str, match: Column) -> Column:
    """Whether a proposed span passes the checks of its kind."""
    number = digits(match)
    if kind == "ip":
        part = "0*(?:[0-9]|[1-9][0-9]|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(number).between(13, 19) & luhn(number)
    if kind == "phone":
        return F.length(number).between(9, 15)
    if kind == "iban":
        return mod97(match)
    if kind == "secret":
        return match.rlike("[0-9]") & match.rlike("[A-Za-z]")
    return F.lit(True)


def proposed(text: Column, kind: Kind) -> Column:
    """All matches of the kind's pattern with their places in code points.

    Splitting by the pattern gives the text between the matches, whose lengths, with those of the
    matches, add up to the places.
    """
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group))
    between = F.split(text, kind.pattern, -1)
    start = F.struct(F.array().cast("array<struct<start:int,end:int,match:string>>").alias("spans"), F.lit(0).alias("at"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["match"].alias("match"))
        taken = begin + 4 if kind.group else end
        return F.struct(F.concat(done["spans"], F.array(span)).alias("spans"), taken.alias("at"))

    pairs = F.zip_with(matches, F.slice(between, F.lit(1), F.size(matches)), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    return F.aggregate(pairs, start, step, lambda done: done["spans"])


def spans_of(text: Column, kind: Kind, order: int) -> Column:
    """Confirmed spans of one kind with their score, in the order of the text."""

    def scored(span: Column) -> Column:
        score = F.lit(kind.score)
        if kind.context:
            first = F.greatest(span["start"] - NEAR, F.lit(0))
            ahead = F.substring(text, first + 1, span["start"] - first)
            near = ahead.rlike(kind.context)
            if kind.behind:
                near = near | F.substring(text, span["end"] + 1, F.lit(NEAR)).rlike(kind.behind)
            score = score + F.when(near, CONTEXT).otherwise(0.0)
        return F.struct(
            F.lit(order).alias("order"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            F.lit(kind.name).alias("kind"),
            score.cast("double").alias("score"),
        )

    kept = F.filter(proposed(text, kind), lambda span: confirmed(kind.name, span["match"]))
    found = F.filter(F.transform(kept, scored), lambda span: span["score"] >= LEAST_SCORE)
    return F.when(text.rlike(kind.hint), found).otherwise(no_spans())


def with_personal_data(documents: DataFrame) -> DataFrame:
    """All documents with ``found``: spans of personal data, by kind in the order of ``KINDS``, then place.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive), ``score`` and ``order``, the
    number of its kind. Spans of one kind don't overlap; those of different kinds may. Null and empty
    texts have none. Repeated rows are searched each.
    """
    text = F.coalesce("text", F.lit(""))
    found = F.concat(*[spans_of(text, kind, order) for order, kind in enumerate(KINDS)])
    return documents.select(*COLUMNS, F.when(text.rlike(HINT), found).otherwise(no_spans()).alias("found"))


def masked_documents(documents: DataFrame) -> DataFrame:
    """All documents with every found span replaced by its kind, as in ``<email>``; null texts stay null.

    Where spans overlap, one mask covers them all and names the first. ``n_chars`` follows the text.
    """
    text = F.col("text")
    by_place = F.array_sort(
        F.transform("found", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    )
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        longer = F.concat(done["text"], gap, F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(
            F.when(span["start"] >= done["at"], longer).otherwise(done["text"]).alias("text"),
            F.greatest(done["at"], span["end"]).alias("at"),
        )

    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
    return (
        with_personal_data(documents)
        .withColumn("text", F.when(F.size("found") > 0, F.aggregate(by_place, start, step, rest)).otherwise(text))
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*COLUMNS)
    )


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, with commas between them."""
    named = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(named, ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every text of ``documents``: counts, all spans, and a digest of the first four kinds."""
    found = F.col("found")
    base = KINDS[:4]
    named = lambda kind: lambda span: span["kind"] == kind
    counts = [
        F.size(F.filter(found, named(kind.name))).cast("long").alias(f"n_{kind.name}")
        for kind in base
    ]
    return with_personal_data(read_documents(spark, folder)).select(
        "doc_id",
        *counts,
        F.sha2(joined(F.filter(found, lambda s: s["order"] < len(base))), 256).alias("base_sha256"),
        joined(found).alias("spans"),
    )
