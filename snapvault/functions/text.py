"""String helpers used inside jobs: LIKE patterns, path escapes and byte sizes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def like_regex(pattern: str) -> str:
    """Translate a SQL LIKE pattern ('%' any run, '_' one character, no escape) to a Java regex.

    Every other character is matched literally, case-sensitively, newlines included.
    """
    out = ["(?s)^"]
    for ch in pattern:
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch.isascii() and ch.isalnum():
            out.append(ch)
        else:
            out.append("\\x{%x}" % ord(ch))
    out.append("\\z")
    return "".join(out)


def like(col: Column, pattern: str) -> Column:
    """Case-sensitive LIKE without an escape character; null input never matches."""
    return F.coalesce(col.rlike(like_regex(pattern)), F.lit(False))


def percent_decode(col: Column) -> Column:
    """Decode byte-wise percent escapes as UTF-8; a literal '+' stays '+'.

    Text that is not a valid escape sequence is kept as it is.
    """
    protected = F.replace(col, F.lit("+"), F.lit("%2B"))
    return F.coalesce(F.try_url_decode(protected), col)


def percent_escape(text: str) -> str:
    """Escape every byte but ASCII letters, digits and '_' as %XX (upper-case hex)."""
    parts = []
    for b in text.encode("utf-8"):
        c = chr(b)
        if b < 128 and (c.isalnum() or c == "_"):
            parts.append(c)
        else:
            parts.append("%%%02X" % b)
    return "".join(parts)


# Binary unit suffixes for size reports, smallest first.
BYTE_UNITS = ["KiB", "MiB", "GiB", "TiB"]


def bytes_text(size: Column) -> Column:
    """'N B' below 1024, else size / 1024^k with one decimal (half to even) and a binary unit.

    Tenths are rounded once, in whole numbers.
    """
    s = size.cast("decimal(38,0)")
    tenfold = (size.cast("decimal(20,0)") * 10).cast("decimal(38,0)")
    expr = F.concat(size.cast("string"), F.lit(" B"))
    for k, unit in enumerate(BYTE_UNITS, start=1):
        rest = (tenfold % F.lit(1024 ** k)).cast("long")
        tenths = ((tenfold - rest) / F.lit(1024 ** k)).cast("long")
        up = (2 * rest > 1024 ** k) | ((2 * rest == 1024 ** k) & (tenths % 2 == 1))
        scaled = (tenths + up.cast("long")).cast("decimal(20,0)") / 10
        expr = F.when(
            s >= F.lit(1024 ** k),
            F.concat(scaled.cast("decimal(38,1)").cast("string"), F.lit(" " + unit)),
        ).otherwise(expr)
    return F.when(size.isNotNull(), expr)
