"""Array functions that are not built into Spark."""

from boxtally.functions.expression import SqlFunction


@SqlFunction
def count_up_to(ordered: str, value: str, descending: bool = False) -> str:
    """Count the elements of a sorted array that precede or equal ``value``, using binary search."""
    comparison_op = ">=" if descending else "<="
    bits = f"sequence(int(log2(greatest(size({ordered}), 1) + 0.5D)), 0, -1)"
    candidate_count = "found + shiftleft(1, bit)"
    step = f"IF(get({ordered}, {candidate_count} - 1) {comparison_op} {value}, {candidate_count}, found)"
    return f"aggregate({bits}, 0, (found, bit) -> {step})"


@SqlFunction
def array_mean(numbers: str) -> str:
    """Return the mean of the non-null elements, or null if there are none."""
    non_null = f"array_compact({numbers})"
    return f"try_divide(aggregate({non_null}, 0D, (total, x) -> total + x), size({non_null}))"


@SqlFunction
def substrings(text: str, length: str) -> str:
    """Return all character n-grams of the given length, or just the text if it is shorter."""
    starts = f"sequence(1, greatest(length({text}) - {length} + 1, 1))"
    return f"transform({starts}, start -> substring({text}, start, {length}))"
