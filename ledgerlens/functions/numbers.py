"""Exact integers beyond the range of decimals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Digits in each of the three parts that 78 digits are split into.
PART_DIGITS = 26


def uint256_text(digits: Column) -> Column:
    """The decimal digits of an unsigned 256-bit integer given as 64 hexadecimal digits.

    The number is a sum of eight 32-bit words times powers of 2^32. Each power is split into three
    parts of 26 decimal digits. A part's sum of products stays below 10^37, so it is exact as a decimal,
    and what exceeds 26 digits is carried to the next part.
    """
    words = [F.conv(F.substring(digits, 57 - 8 * i, 8), 16, 10).cast("decimal(10,0)") for i in range(8)]
    unit, carry, parts = F.lit(str(10**PART_DIGITS)).cast("decimal(27,0)"), F.lit(0).cast("decimal(38,0)"), []
    for k in range(3):
        factors = [(1 << 32 * i) // 10 ** (PART_DIGITS * k) % 10**PART_DIGITS for i in range(8)]
        products = [word * F.lit(str(x)).cast("decimal(26,0)") for word, x in zip(words, factors, strict=True) if x]
        total = reduce(lambda a, b: (a + b).cast("decimal(38,0)"), products, carry)
        rest = (total % unit).cast("decimal(26,0)")
        parts.insert(0, F.lpad(rest.cast("string"), PART_DIGITS, "0"))
        # The division has no remainder, so that it can't be rounded.
        carry = ((total - rest).cast("decimal(38,0)") / unit).cast("decimal(38,0)")
    return F.regexp_replace(F.concat(*parts), "^0+(?=.)", "")
