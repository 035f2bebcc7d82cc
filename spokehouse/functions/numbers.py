"""Exact decimal arithmetic for money and percentages.

Summing doubles depends on the order in which partitions finish, so a half cent can round either way.
Prices are therefore summed as decimals and cast back to double only after rounding. No single decimal type has enough
precision for both the largest sum and the smallest fraction, so an *amount* is a struct of whole and fractional parts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

AMOUNT_TYPE = "struct<whole decimal(34, 0), fraction decimal(38, 24)>"

_TOTAL_TYPE = "decimal(38, 12)"


def amount(column: str) -> str:
    """Return SQL converting a parsed double to an amount with its source value. Doubles >= 1 have at most 16 decimals."""
    decimal_expr = f"cast({column} AS decimal(38, 18))"
    fraction_type = "decimal(28, 24)"
    fraction = f"if(abs({column}) < 1, cast({column} AS {fraction_type}), cast({decimal_expr} % 1 AS {fraction_type}))"
    return f"named_struct('whole', cast({decimal_expr} DIV 1 AS decimal(24, 0)), 'fraction', {fraction})"


def sum_amounts(amount_expr: str) -> Column:
    """Aggregate amounts into an exact sum. Both struct fields are null if there are no amounts."""
    return expr(
        f"cast(struct(sum({amount_expr}.whole), sum({amount_expr}.fraction)) AS {AMOUNT_TYPE})"
    )


def round_money(total: str) -> Column:
    """Round an amount to two decimal places, with ties away from zero."""
    return round_total(_truncate_to_thousandths(total))


def divide_money(total: str, count: str) -> Column:
    """Divide an amount by a count and round like ``round_money``. Return null if the count is zero."""
    return rounded_ratio(_truncate_to_thousandths(total), count)


def _truncate_to_thousandths(total: str) -> str:
    """Return SQL truncating an amount toward zero at three decimal places, which does not affect rounding to two."""
    floor = f"cast(floor({total}.fraction, 3) AS decimal(17, 3))"
    return f"({total}.whole + {floor} + if({total}.whole + {floor} < 0 AND {total}.fraction != {floor}, 0.001, 0))"


def round_total(total: str) -> Column:
    """Round an exact total to two decimal places, with ties away from zero."""
    return expr(f"double(round({total}, 2))")


def rounded_ratio(total: str, count: str) -> Column:
    """Divide an exact total by a count and round to two decimal places. Return null if the count is zero.

    Decimal division also rounds, which could push the quotient up to a tie. Subtracting the remainder first
    truncates the quotient to three decimal places, which makes the division exact and avoids double rounding.
    """
    dividend = f"cast({total} AS {_TOTAL_TYPE})"
    divisor = f"nullif({count}, 0)"
    return round_total(f"({dividend} - {dividend} % ({divisor} * 0.001)) / {divisor}")


def percentage(numerator: str, denominator: str) -> Column:
    """Return the ratio of two counts as a percentage with two decimal places, or null if the denominator is zero."""
    return rounded_ratio(f"100 * ({numerator})", denominator)


def price_aggregates(column: str = "price") -> list[Column]:
    """Return the ``price_sum`` and ``price_count`` aggregates used to derive revenue and mean price."""
    return [
        sum_amounts(amount(column)).alias("price_sum"),
        F.count(column).alias("price_count"),
    ]
