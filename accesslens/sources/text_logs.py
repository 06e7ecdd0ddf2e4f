"""Read access-log text files, plain or gzip-compressed.

One row per line, in a single ``value STRING`` column given explicitly (no
schema inference). Folders are read recursively, so a tree of per-server
folders works, and globs and lists of paths are accepted. Plain files are
split into blocks and read in parallel; a gzip file cannot be split and is
read by one task, so many moderate files parallelize better than one big one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "value STRING"


def read_log_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Lines of the log files at ``paths`` (files, folders, globs or a list of them).

    ``partitions`` spreads the lines over that many tasks before parsing, which
    helps when the input is a few large gzip files.
    """
    if isinstance(paths, str):
        paths = [paths]
    paths = list(paths)
    if not paths or any(not p for p in paths):
        raise ValueError("log input paths must be non-empty")
    lines = (
        spark.read.schema(LINE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .text(paths)
    )
    if partitions:
        lines = lines.repartition(partitions)
    return lines
