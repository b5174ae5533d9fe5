"""Display text for money, percentages and multiples.

``format_number`` rounds the exact binary value half-even (0.125 gives 0.12),
which is how the figures are meant to read; its thousands commas are removed
where the display has none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NA = "N/A"


def _plain(v: Column, decimals: int) -> Column:
    return F.regexp_replace(F.format_number(v, decimals), ",", "")


def money(c: Column) -> Column:
    """'$1.23 B', '$4.56 M' or '$7,890'; a minus sign goes before '$'; NULL is 'N/A'."""
    a = F.abs(c)
    sign = F.when(c < 0, F.lit("-")).otherwise(F.lit(""))
    body = (
        F.when(a >= 1e9, F.concat(_plain(a / 1e9, 2), F.lit(" B")))
        .when(a >= 1e6, F.concat(_plain(a / 1e6, 2), F.lit(" M")))
        .otherwise(F.format_number(a, 0))
    )
    return F.when(c.isNull(), F.lit(NA)).otherwise(F.concat(sign, F.lit("$"), body))


def percent(c: Column, decimals: int = 1) -> Column:
    """'12.3%'; NULL is 'N/A'."""
    return F.when(c.isNull(), F.lit(NA)).otherwise(F.concat(_plain(c, decimals), F.lit("%")))


def signed_percent(c: Column, decimals: int = 2) -> Column:
    """'+1.25%' or '-0.50%'; zero has a plus sign; NULL is 'N/A'."""
    return F.when(c >= 0, F.concat(F.lit("+"), percent(F.abs(c), decimals))).otherwise(percent(c, decimals))


def multiple(c: Column, decimals: int = 2) -> Column:
    """'1.50x'; NULL is 'N/A'."""
    return F.when(c.isNull(), F.lit(NA)).otherwise(F.concat(_plain(c, decimals), F.lit("x")))


def compact(c: Column) -> Column:
    """Short money text for matrix cells: B with 2 decimals, M with 1, K with 0."""
    a = F.abs(c)
    sign = F.when(c < 0, F.lit("-")).otherwise(F.lit(""))
    body = (
        F.when(a >= 1e9, F.concat(_plain(a / 1e9, 2), F.lit("B")))
        .when(a >= 1e6, F.concat(_plain(a / 1e6, 1), F.lit("M")))
        .when(a >= 1e3, F.concat(_plain(a / 1e3, 0), F.lit("K")))
        .otherwise(_plain(a, 0))
    )
    return F.when(c.isNull(), F.lit(NA)).otherwise(F.concat(sign, F.lit("$"), body))
