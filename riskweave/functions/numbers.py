"""SQL expressions for bin lookup and for arithmetic that is safe on empty or constant data."""

_MAX_UNROLLED_CUTS = 63


def ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields 0 when the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def sum_or_zero(value: str) -> str:
    """Return SQL for the sum of the non-null values, or 0 if there are none."""
    return f"coalesce(sum({value}), 0)"


def is_finite(value: str) -> str:
    """Return SQL that checks a number is neither infinite nor NaN. Null input yields null."""
    return f"abs({value}) < double('Infinity')"


def spread(value: str) -> dict[str, str]:
    """Return aggregates for the mean, sample standard deviation, min and max, ignoring nulls.

    Constant data gets a deviation of exactly 0, avoiding rounding error from merging partial sums.
    """
    x = f"double({value})"
    return {
        "mean": f"avg({x})",
        "std": f"if(count({x}) > 1 AND min({x}) = max({x}), 0D, stddev_samp({x}))",
        "min_value": f"min({x})",
        "max_value": f"max({x})",
    }


def round_to_six_decimals(value: str) -> str:
    """Build a faster ``round(value, 6)``. Only near-ties and large values use the decimal path."""
    millionths = f"rint({value} * 1e6)"
    use_fast_path = f"abs({value}) < 1e7 AND abs({value} * 1e6 - {millionths}) < 0.49D"
    return f"if({use_fast_path}, {millionths} / 1e6 + 0D, round({value}, 6))"


def bin_index(value: str, splits: str, max_splits: int) -> str:
    """Return SQL for the zero-based bin index: the number of ascending ``splits`` below ``value``.

    Short lists use an unrolled binary search, which stays within whole-stage codegen.
    """
    if max_splits > _MAX_UNROLLED_CUTS:
        return f"size(filter({splits}, cut -> cut < {value}))"

    def build_search(low: int, high: int) -> str:
        if low == high:
            return str(low)
        middle = (low + high) // 2
        upper_expr = build_search(middle + 1, high)
        lower_expr = build_search(low, middle)
        return f"if({value} > get({splits}, {middle}), {upper_expr}, {lower_expr})"

    return build_search(0, max_splits)
