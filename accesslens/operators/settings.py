"""Validation of configured report runs.

A run may start only when its settings are complete and sensible; an invalid
run is an error, never a silent success with empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TOP_N = 2147483647


def top_n_value(top_n: str = "top_n") -> Column:
    """The integer in a top_n text made only of ASCII digits, else null.

    Leading zeros are allowed; a sign, a fraction, a word or white space is not.
    """
    text = F.col(top_n)
    significant = F.regexp_replace(text, "^0+", "")
    digits_only = text.rlike(r"^[0-9]+\z")
    fits = F.length(significant) <= 10
    value = F.when(significant == "", F.lit(0)).otherwise(significant.try_cast("bigint"))
    return F.when(digits_only & fits & (value <= MAX_TOP_N), value)


def run_is_valid() -> Column:
    """True exactly when a settings row describes a run that may start."""
    n = top_n_value()
    checks = (
        n.isNotNull()
        & (n >= 1)
        & F.col("write_corrupt").isNotNull()
        & F.col("exclude_codes").isNotNull()
        & F.col("input_path").isNotNull()
        & (F.col("input_path") != "")
        & F.col("output_dir").isNotNull()
        & (F.col("output_dir") != "")
    )
    return F.coalesce(checks, F.lit(False))


def validate_report_settings(settings: DataFrame) -> DataFrame:
    """run_name and valid for every configured run."""
    return settings.select("run_name", run_is_valid().alias("valid"))


def valid_runs(settings: DataFrame) -> DataFrame:
    """The valid runs with their integer N: run_name, n, write_corrupt, exclude_codes,
    input_path, output_dir."""
    return settings.where(run_is_valid()).select(
        "run_name",
        top_n_value().cast("int").alias("n"),
        "write_corrupt",
        "exclude_codes",
        "input_path",
        "output_dir",
    )


def require_valid_parameters(n, input_path, output_dir, exclude_codes, write_corrupt_lines) -> None:
    """Reject a report run before any data is read."""
    if isinstance(n, bool) or not isinstance(n, int) or not 1 <= n <= MAX_TOP_N:
        raise ValueError(f"top N must be an integer from 1 to {MAX_TOP_N}, got {n!r}")
    if not input_path:
        raise ValueError("the input path of a report run must not be empty")
    if not output_dir:
        raise ValueError("the output folder of a report run must not be empty")
    if exclude_codes is None or write_corrupt_lines is None:
        raise ValueError("a report run must say which codes it leaves out and whether it writes corrupt lines")
