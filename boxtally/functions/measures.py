"""Playing-time parsing and the arithmetic used for published averages.

Rounded averages are summed in integer units: seconds, millionths of a percentage, or plain counts.
Integer sums are exact in any order, so a mean that falls on a rounding tie is deterministic
regardless of how Spark partitions the rows.
"""

from boxtally.functions.conversions import INTEGER_PATTERN, finite, has_form
from boxtally.functions.expression import SqlFunction
from boxtally.schema import PERCENTAGE_COLUMNS

UNIT_SCALES = {"minutes_pg": 60} | dict.fromkeys(PERCENTAGE_COLUMNS, 1_000_000)
# Percentages can be any finite double. Scaling their units by this power of two prevents sums from
# overflowing without losing precision.
OVERFLOW_GUARD_SCALE = f"{2.0**-90!r}D"
# Doubles at or above this magnitude have no fractional part to round.
DOUBLE_INTEGER_THRESHOLD = f"{2.0**52!r}D"


@SqlFunction
def seconds_played(minutes: str = "minutes") -> str:
    """Parse an ``M:S`` playing time (two integers) into seconds, or null if it is malformed."""
    minutes_part, seconds_part = (
        f"try_cast(substring_index({minutes}, ':', {index}) AS bigint)"
        for index in (1, -1)
    )
    well_formed = has_form.sql(minutes, f"{INTEGER_PATTERN}:{INTEGER_PATTERN}")
    return f"IF({well_formed}, {minutes_part} * 60D + {seconds_part}, NULL)"


@SqlFunction
def malformed_minutes(minutes: str = "minutes") -> str:
    """Return whether a playing time is non-empty but cannot be parsed."""
    return f"coalesce({minutes}, '') != '' AND {seconds_played.sql(minutes)} IS NULL"


@SqlFunction
def decimal_minutes(minutes: str = "minutes", strict: bool = False) -> str:
    """Convert ``34:30`` to 34.5. Malformed input returns null, or fails the job if ``strict``."""
    value = f"{seconds_played.sql(minutes)} / 60"
    if not strict:
        return value
    error_expr = f"raise_error(concat('Malformed minutes: ', {minutes}))"
    return f"IF({malformed_minutes.sql(minutes)}, {error_expr}, {value})"


@SqlFunction
def played(minutes: str = "minutes") -> str:
    """Return whether the player spent any time on court."""
    return f"coalesce({seconds_played.sql(minutes)}, 0) > 0"


@SqlFunction
def round2(number: str) -> str:
    """Round to two decimal places as NumPy does: scale the double, then round half to even.

    Spark's ``round`` and ``bround`` use the decimal representation and differ on values like 0.575.
    Adding zero turns negative zero into zero.
    """
    return f"rint(double({number}) * 100) / 100 + 0D"


@SqlFunction
def measure_value(measure: str) -> str:
    """Return a stat line's value for a measure, or null if missing, malformed or non-finite."""
    if measure == "minutes_pg":
        return decimal_minutes.sql()
    return finite.sql(measure) if measure in PERCENTAGE_COLUMNS else measure


@SqlFunction
def scaled_down(measure: str) -> str:
    """Scale a ``measure_value`` so it can be summed without overflow; ``scaled_back`` inverts it."""
    value = measure_value.sql(measure)
    return (
        f"{value} * {OVERFLOW_GUARD_SCALE}" if measure in PERCENTAGE_COLUMNS else value
    )


@SqlFunction
def scaled_back(measure: str, mean: str) -> str:
    """Restore a mean of ``scaled_down`` values to the measure's original scale, without rounding."""
    return f"{mean} / {OVERFLOW_GUARD_SCALE}" if measure in PERCENTAGE_COLUMNS else mean


@SqlFunction
def measure_units(measure: str) -> str:
    """Convert a stat line's measure to fixed-point units for exact summation."""
    if measure == "minutes_pg":
        return seconds_played.sql()
    if measure in PERCENTAGE_COLUMNS:
        rounded_units = (
            f"rint({measure} * {UNIT_SCALES[measure]}) * {OVERFLOW_GUARD_SCALE}"
        )
        large_value_units = (
            f"{finite.sql(measure)} * {OVERFLOW_GUARD_SCALE} * {UNIT_SCALES[measure]}"
        )
        return f"IF(abs({measure}) < {DOUBLE_INTEGER_THRESHOLD}, {rounded_units}, {large_value_units})"
    return measure


@SqlFunction
def rounded_mean(measure: str, total: str, count: str) -> str:
    """Return the rounded mean from a ``total`` in measure units, or null if ``count`` is zero."""
    mean = f"try_divide({total}, {count} * {UNIT_SCALES.get(measure, 1)}D)"
    if measure not in PERCENTAGE_COLUMNS:
        return round2.sql(mean)
    mean = scaled_back.sql(measure, mean)
    return f"IF(abs({mean}) < {DOUBLE_INTEGER_THRESHOLD}, {round2.sql(mean)}, {mean})"
