"""Parse ISO 8601 video durations into seconds and format seconds as human-readable labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from clipledger.functions.values import as_column, floor_divide, or_default

_AMOUNT = r"([0-9]++)(?:\.([0-9]++))?"
_IGNORED_AMOUNT = r"[0-9]+(?:\.[0-9]+)?"

_FULL_DURATION = (
    rf"\AP(?:{_IGNORED_AMOUNT}Y)?(?:{_IGNORED_AMOUNT}M)?(?:{_AMOUNT}W)?(?:{_AMOUNT}D)?"
    rf"(?:T(?:{_AMOUNT}H)?(?:{_AMOUNT}M)?(?:{_AMOUNT}S)?)?\z"
)
_CLOCK_DURATION = r"\APT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?"

_WEEK = 604_800
_DAY = 86_400
_HOUR = 3600
_MINUTE = 60
_SECOND = 1

# Fractions are multiplied in chunks of this many digits to avoid 64-bit overflow.
_DIGITS = 12


def _sum_whole_seconds(
    text: Column | str, pattern: str, units: Mapping[int, int]
) -> Column:
    """Sum the pattern's capture groups, each multiplied by its unit in seconds."""
    # Prepend a zero so that a missing unit parses as 0; a failed cast is many times slower.
    return sum(
        F.concat(F.lit("0"), F.regexp_extract(text, pattern, group)).try_cast(
            "decimal(19,0)"
        )
        * unit
        for group, unit in units.items()
    )


def _sum_fractional_seconds(
    text: Column | str, pattern: str, units: Mapping[int, int]
) -> Column:
    """Sum fractional groups like ``_sum_whole_seconds`` and round down, using long multiplication over all digits."""

    def sum_fractions(fractions: Column) -> Column:
        def propagate_carry(carry: Column, pos: Column) -> Column:
            chunks = [
                F.substr(fractions[index], pos * _DIGITS + 1, F.lit(_DIGITS))
                for index in range(len(units))
            ]
            products = [
                F.rpad(chunk, _DIGITS, "0").cast("long") * unit
                for chunk, unit in zip(chunks, units.values())
            ]
            return floor_divide(carry + sum(products), 10**_DIGITS)

        last_pos = F.floor(
            F.array_max(F.transform(fractions, lambda digits: F.length(digits)))
            / _DIGITS
        )
        return F.aggregate(
            F.sequence(last_pos, F.lit(0)), F.lit(0).cast("long"), propagate_carry
        )

    # Bind the groups to a lambda variable so they are extracted only once.
    return F.transform(
        F.array(F.array(*[F.regexp_extract(text, pattern, group) for group in units])),
        sum_fractions,
    )[0]


def full_seconds(text: Column | str) -> Column:
    """Parse an ISO 8601 duration into whole seconds, including weeks, days and fractional components.

    Years and months have no fixed length and are ignored. Null or malformed input returns 0.
    """
    units = {1: _WEEK, 3: _DAY, 5: _HOUR, 7: _MINUTE, 9: _SECOND}
    fraction_sum = _sum_fractional_seconds(
        text, _FULL_DURATION, {group + 1: unit for group, unit in units.items()}
    )
    carry_seconds = F.when(as_column(text).contains("."), fraction_sum).otherwise(0)
    return or_default(
        (_sum_whole_seconds(text, _FULL_DURATION, units) + carry_seconds).try_cast(
            "long"
        ),
        0,
    )


def clock_seconds(text: Column | str) -> Column:
    """Parse a duration into seconds with the legacy rule: only a leading ``PT`` with integer H, M and S.

    Trailing text is ignored, and a duration with a day component returns 0.
    """
    return or_default(
        _sum_whole_seconds(
            text, _CLOCK_DURATION, {1: _HOUR, 2: _MINUTE, 3: _SECOND}
        ).try_cast("long"),
        0,
    )


def duration_label(seconds: Column | str) -> Column:
    """Format a duration in the largest unit it reaches, e.g. ``13.72 minutes``. Null input returns null."""
    value = as_column(seconds).cast("double")

    def format_amount(amount: Column, unit: str) -> Column:
        # format_number rounds half to even on the exact binary value; format_string does not.
        return F.concat(
            F.call_function("format_number", amount, F.lit("0.00")), F.lit(f" {unit}")
        )

    return (
        F.when(value >= _HOUR, format_amount(value / _HOUR, "hours"))
        .when(value >= _MINUTE, format_amount(value / _MINUTE, "minutes"))
        .when(value >= _SECOND, format_amount(value, "seconds"))
        .otherwise(format_amount(value * 1000, "milliseconds"))
    )
