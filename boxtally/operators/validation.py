"""Table constraints, validated before writing because Parquet does not enforce them.

Each validated row has a ``faults`` array with one ``(rule, column_name, value)`` entry per
violation. The rules are ``too_long``, ``bad_value``, ``unknown_column``, ``repeated_key`` and
``stored_key``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxtally.distributed.groups import filter_by_keys, look_up
from boxtally.functions.conversions import to_day, to_type
from boxtally.functions.expression import SqlFunction, aliased_columns
from boxtally.operators.cleaning import filter_valid_games, filter_valid_players
from boxtally.schema import STAT_LINE_TYPES, TEXT, TEXT_LIMITS, struct

VIOLATION_SCHEMA = struct(rule=TEXT, column_name=TEXT, value=TEXT)


@SqlFunction
def row_faults(converted: Mapping[str, str], unknown: str) -> str:
    """Build the array of row-level violations for a row of string columns.

    ``converted`` maps each column to the SQL that casts it to its target type. ``unknown`` is the
    SQL for the array of unexpected column names.
    """
    checks = {}
    for name, cast_sql in converted.items():
        checks[f"{name} IS NOT NULL AND {cast_sql} IS NULL"] = _violation_sql(
            "bad_value", f"'{name}'", name
        )
        if name in TEXT_LIMITS:
            checks[f"length({cast_sql}) > {TEXT_LIMITS[name]}"] = _violation_sql(
                "too_long", f"'{name}'", name
            )
    unknown_names = f"array_distinct(coalesce({unknown}, array()))"
    unknown_violations = f"transform({unknown_names}, name -> {_violation_sql('unknown_column', 'name')})"
    return f"concat({_violations_array_sql(checks)}, {unknown_violations})"


def validate_staged_rows(staged: DataFrame) -> DataFrame:
    """Filter staged rows to stat lines and add row-level ``faults``, leaving values unchanged."""
    cast_exprs = {
        name: to_type.sql(name, data_type)
        for name, data_type in STAT_LINE_TYPES.items()
    }
    unknown_names = "transform(extras.name, name -> lower(coalesce(name, '')))"
    return filter_valid_games(filter_valid_players(staged)).withColumn(
        "faults", row_faults(cast_exprs, unknown_names)
    )


def validate_keys(
    rows: DataFrame, stored: DataFrame | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Append violations for keys already in ``stored`` or duplicated in a ``within`` group."""
    key_cols = ["game_id", "_person"]
    keyed = rows.withColumn("_person", F.expr("try_cast(person_id AS bigint)"))
    key_counts = keyed.groupBy(*within, *key_cols).agg(
        *aliased_columns(uses="count(*)")
    )
    checks = {"uses > 1": _violation_sql("repeated_key")}
    if stored is not None:
        existing_keys = stored.selectExpr(
            "game_id", "person_id AS _person", "true AS taken"
        )
        key_counts = key_counts.join(
            filter_by_keys(existing_keys, keyed, key_cols), key_cols, "left"
        )
        checks["taken"] = _violation_sql("stored_key")
    key_violations = key_counts.filter(" OR ".join(checks)).selectExpr(
        *within, *key_cols, f"{_violations_array_sql(checks)} AS _key_faults"
    )
    return (
        look_up(keyed, key_violations, [*within, *key_cols])
        .withColumn("faults", F.expr("concat(faults, coalesce(_key_faults, array()))"))
        .drop("_person", "_key_faults")
    )


def get_invalid_rows(validated: DataFrame) -> DataFrame:
    """Return the validated rows that have at least one violation."""
    return validated.filter("size(faults) > 0")


def get_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the validated rows with no violations, cast from strings to the target types."""
    # The string formats are already validated, so plain casts are sufficient.
    cast_exprs = {
        name: f"try_cast(trim({name}) AS {data_type.simpleString()})"
        for name, data_type in STAT_LINE_TYPES.items()
        if data_type != TEXT
    } | {"game_date": to_day.sql("game_date")}
    valid_rows = validated.filter("size(faults) = 0").drop("faults", "extras")
    return valid_rows.selectExpr(
        *(f"{cast_exprs.get(name, name)} AS {name}" for name in valid_rows.columns)
    )


def find_load_violations(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one row per staged line, violated rule and affected column."""
    validated = validate_keys(validate_staged_rows(staged), stored, within=["batch_id"])
    return validated.selectExpr("line_id", "batch_id", "inline(faults)")


def classify_batches(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify each batch as accepted, rejected or empty. Any violation rejects the whole batch."""
    validated = validate_keys(validate_staged_rows(staged), stored, within=["batch_id"])
    batch_counts = validated.groupBy("batch_id").agg(
        *aliased_columns(kept="count(*)", violating="count_if(size(faults) > 0)")
    )
    status_sql = "IF(kept = 0, 'empty', IF(violating > 0, 'rejected', 'accepted'))"
    return (
        staged.groupBy("batch_id")
        .agg(*aliased_columns(delivered="count(*)"))
        .join(batch_counts, "batch_id", "left")
        .fillna(0, ["kept", "violating"])
        .withColumn("verdict", F.expr(status_sql))
    )


def _violation_sql(rule: str, column: str = "''", value: str = "string(NULL)") -> str:
    return f"named_struct('rule', '{rule}', 'column_name', {column}, 'value', {value})"


def _violations_array_sql(checks: dict[str, str]) -> str:
    violations = ", ".join(
        f"IF({condition}, {violation}, NULL)" for condition, violation in checks.items()
    )
    # A long chain of ORs would compile to one method that is too large for the JIT compiler.
    has_violation = f"array_contains(array({', '.join(checks)}), true)"
    return f"IF({has_violation}, array_compact(array({violations})), array())"
