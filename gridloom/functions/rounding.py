"""Rounding to significant digits, as the land network writes its ratios.

A value is rounded in its shortest decimal form (the text a float prints
as), half to even: 0.125 -> 0.12, 0.135 -> 0.14, 6.65 -> 6.6, 1250 -> 1200.
Rounding the binary double instead would turn 6.65 into 6.7.

The expression stays on the JVM: the double is printed, its significant
digits are moved into a fixed-point mantissa in [1, 10), which ``bround``
rounds with a constant scale, and the exponent is re-attached before the
text is parsed back into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_sig(x, digits: int = 2) -> Column:
    """Round to ``digits`` significant digits of the shortest decimal form, half to even."""
    x = F.col(x) if isinstance(x, str) else x
    text = F.abs(x).cast("string")  # shortest form, e.g. '1.234', '1.0E-5', '1250.0'
    mantissa = F.regexp_extract(text, r"^([0-9.]+)", 1)
    exp = F.coalesce(F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    int_part = F.split(mantissa, r"\.").getItem(0)
    frac_part = F.coalesce(F.split(mantissa, r"\.").getItem(1), F.lit(""))
    all_digits = F.concat(int_part, frac_part)
    significant = F.regexp_replace(all_digits, r"^0+", "")
    leading_zeros = F.length(all_digits) - F.length(significant)
    exponent = F.length(int_part) - leading_zeros - 1 + exp
    normalised = F.concat(
        F.substring(significant, 1, 1), F.lit("."),
        F.coalesce(F.substring(significant, 2, 40), F.lit("")), F.lit("0"),
    ).cast("decimal(38,36)")
    rounded = F.bround(normalised, digits - 1)
    magnitude = F.concat(rounded.cast("string"), F.lit("E"), exponent.cast("string")).cast("double")
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(F.length(significant) == 0, F.lit(0.0))
        .when(x < 0, -magnitude)
        .otherwise(magnitude)
    )
