"""Date and basketball season functions."""

from datetime import date, datetime

from boxtally.functions.expression import SqlFunction

SEASON_START_MONTH = 10


@SqlFunction
def season_year(day: str = "game_date", start_month: int = SEASON_START_MONTH) -> str:
    """Return the start year of the date's season, which is cheaper to group by than the label."""
    return f"year({day}) - int(month({day}) < {start_month})"


@SqlFunction
def season_label(year: str) -> str:
    """Format a season's start year as a label, such as ``2025-26`` or ``1999-00``."""
    return f"concat(string({year}), '-', lpad(string(pmod({year} + 1, 100)), 2, '0'))"


@SqlFunction
def season_of(day: str = "game_date", start_month: int = SEASON_START_MONTH) -> str:
    """Return the season label for a date."""
    return season_label.sql(season_year.sql(day, start_month))


@SqlFunction
def month_of(day: str = "game_date") -> str:
    """Return the date's year and month, such as ``2025-10``."""
    return f"substring_index(string({day}), '-', 2)"


@SqlFunction
def day_after(day: str) -> str:
    """Return the date after ``day``, used as the start date of the next load."""
    return f"date_add({day}, 1)"


@SqlFunction
def wall_time(moment: datetime) -> str:
    """Return ``moment`` as a wall-clock TIMESTAMP_NTZ literal, regardless of session time zone."""
    return f"TIMESTAMP_NTZ '{moment.replace(tzinfo=None).isoformat(' ')}'"


def season_for_date(day: date) -> str:
    """Return the season label for a Python date, such as a run date. Mirrors ``season_of``."""
    year = day.year - (day.month < SEASON_START_MONTH)
    return f"{year}-{(year + 1) % 100:02d}"
