"""Helpers for defining column functions as Spark SQL strings.

A stat line has 37 columns and most steps transform all of them. Building that many expressions from
``Column`` objects takes thousands of JVM calls, whereas a SQL string is parsed in a single call.
"""

from collections.abc import Callable
from functools import update_wrapper

from pyspark.sql import Column
from pyspark.sql import functions as F


class SqlFunction:
    """Decorator for a function that builds a SQL expression from SQL strings (usually column names).

    Calling the decorated function returns a ``Column``; its ``sql`` method returns the SQL string
    for use in a larger expression. Arguments are interpolated as raw SQL, so put user-supplied
    values in ``lit`` columns to avoid SQL injection.
    """

    def __init__(self, build_sql: Callable[..., str]) -> None:
        self._build = build_sql
        update_wrapper(self, build_sql)

    def sql(self, *args: object, **kwargs: object) -> str:
        return f"({self._build(*args, **kwargs)})"

    def __call__(self, *args: object, **kwargs: object) -> Column:
        return F.expr(self.sql(*args, **kwargs))


def aliased_columns(**expressions: str) -> list[Column]:
    """Return a column for each SQL expression, aliased to its keyword name."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in expressions.items()]
