"""Money arithmetic on decimals: casts, half-away-from-zero rounding, sides."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwerk.schemas import ASSET, LIABILITY, MONEY, ROUBLE_CODES


def money(col: Column | str) -> Column:
    """Cast to the warehouse money type, decimal(23,8)."""
    return F.col(col).cast(MONEY) if isinstance(col, str) else col.cast(MONEY)


def convert(amount: Column, rate: Column, scale: int = 8) -> Column:
    """amount (as decimal(23,8)) times a decimal(14,8) rate, rounded half away from zero.

    The product of (23,8) and (14,8) is exact in decimal(38,16), so only the
    final rounding loses digits.
    """
    return F.round(money(amount) * rate, scale)


def round2(col: Column) -> Column:
    """Round to kopecks, half away from zero (Spark's decimal HALF_UP)."""
    return money(F.round(col, 2))


def side_sign(char_type: Column) -> Column:
    """+1 for an asset account, -1 for a liability account, null otherwise."""
    return (F.when(char_type == F.lit(ASSET), F.lit(1))
            .when(char_type == F.lit(LIABILITY), F.lit(-1)))


def valid_side(char_type: Column) -> Column:
    return char_type.isin(ASSET, LIABILITY)


def is_rub(currency_code: Column) -> Column:
    """Rouble accounts: codes 810 and 643; every other code is foreign."""
    return F.coalesce(currency_code.isin(*ROUBLE_CODES), F.lit(False))


def ledger_prefix(account_number: Column) -> Column:
    """The five-character ledger account at the start of an account number."""
    return F.substring(account_number, 1, 5)


def ledger_number(account_number: Column) -> Column:
    """The ledger prefix read as an integer; a non-numeric prefix fails the job."""
    prefix = ledger_prefix(account_number)
    return (F.when(prefix.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(prefix).cast("int"))
            .otherwise(F.raise_error(F.concat(F.lit("ledger prefix is not a whole number: "),
                                              F.coalesce(prefix, F.lit("NULL"))))))


def valid_on(day: Column, start: Column, end: Column) -> Column:
    """Inclusive validity test; a null end means the interval is open."""
    return (start <= day) & (end.isNull() | (day <= end))
