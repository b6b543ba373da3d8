"""Home/away SQL expressions for stat lines. An unknown side is treated as away."""

from boxtally.functions.expression import SqlFunction


@SqlFunction
def at_home() -> str:
    """Check whether the stat line's team is the home team. Never returns null."""
    return "coalesce(team_id = home_team_id, false)"


@SqlFunction
def home_away() -> str:
    """Label the stat line as ``Home`` or ``Away``."""
    return f"IF({at_home.sql()}, 'Home', 'Away')"


@SqlFunction
def opponent_id() -> str:
    """Return the opposing team's ID."""
    return f"IF({at_home.sql()}, away_team_id, home_team_id)"
