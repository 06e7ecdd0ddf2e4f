"""The report job: log files in, CSV reports out.

``run_report_job`` reads a folder of plain and gzip log files and writes

- ``top_visitors/``: the top N hosts per day (every request counts),
- ``top_urls/``: the top N endpoints per day without the excluded codes,
- ``corrupt_lines/`` (optional): lines of fewer than 9 tokens, rendered.

Lines of 11 or more tokens and malformed lines reach no output but are
counted; the job returns the number of lines per class.

``run_configured_reports`` runs the same reports for every valid row of a
settings table, each with its own N and excluded codes.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions import lines as L
from accesslens.operators import parse
from accesslens.operators.ranking import exclude_response_codes, request_counts, top_n
from accesslens.operators.settings import require_valid_parameters, valid_runs, validate_report_settings
from accesslens.plans import reports
from accesslens.session import stored
from accesslens.sinks.csv_reports import read_csv_output, write_corrupt, write_report
from accesslens.sources.text_logs import read_log_lines

log = logging.getLogger(__name__)

VISITORS_SCHEMA = "host STRING, date STRING, count BIGINT, dense_rank INT"
URLS_SCHEMA = "endpoint STRING, date STRING, count BIGINT, dense_rank INT"
CORRUPT_SCHEMA = "value STRING"


def _class_count_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    rows = [(c, int(counts.get(c, 0))) for c in L.LINE_CLASSES]
    return spark.createDataFrame(rows, "line_class STRING, lines BIGINT")


def run_report_job(
    spark: SparkSession,
    input_path: str | Sequence[str],
    output_dir: str,
    n: int = reports.DEFAULT_TOP_N,
    exclude_codes: Sequence[str] = reports.DEFAULT_EXCLUDED_CODES,
    write_corrupt_lines: bool = True,
    single_file: bool = True,
    chronological: bool = False,
) -> DataFrame:
    """Write the reports for the logs at ``input_path``; return lines per class.

    Parameters are checked before anything is read: N must be a positive
    integer, both paths non-empty and no setting missing, else ``ValueError``.
    The log is read once for both reports and the class counts, and once more
    for corrupt lines if they are written. Only counts are stored in between, so
    no parsed log has to fit on the executors.
    """
    input_path = input_path if isinstance(input_path, str) or input_path is None else list(input_path)
    require_valid_parameters(n, input_path, output_dir, exclude_codes, write_corrupt_lines)
    lines = read_log_lines(spark, input_path)
    # A line counts for its class; a request also for its host, and for its endpoint unless its code is left out.
    counted = lambda of, key, date: F.struct(F.lit(of).alias("of"), F.col(key).alias("key"), date.alias("date"))
    is_request = F.col("line_class").isin(*L.REQUEST_CLASSES)
    counts_for = F.array(
        counted("class", "line_class", F.lit(None).cast("string")),
        F.when(is_request, counted("host", "host", F.col("date"))),
        F.when(is_request & ~F.col("responseCode").isin(*map(str, exclude_codes)), counted("endpoint", "endpoint", F.col("date"))),
    )
    counted_lines = parse.classify(lines).select(F.explode(F.array_compact(counts_for)).alias("c")).select("c.*")
    counts = stored(request_counts(counted_lines, "of", "key", "date"), "report-counts")
    for report, key in (("top_visitors", "host"), ("top_urls", "endpoint")):
        own = counts.where(F.col("of") == key).select(F.col("key").alias(key), "date", "count")
        ranked = top_n(own, n, counts_are_stored=True)
        write_report(ranked, os.path.join(output_dir, report), key, single_file, chronological)
    if write_corrupt_lines:
        write_corrupt(corrupt_line_table(lines), os.path.join(output_dir, "corrupt_lines"), single_file)
    classes = counts.where("of = 'class'").collect()
    return _class_count_frame(spark, {r["key"]: r["count"] for r in classes})


def read_report_outputs(
    spark: SparkSession, output_dir: str, with_corrupt: bool = False
) -> dict[str, DataFrame]:
    """The CSV outputs of a report job, read back with their schemas.

    The CSV reader gives null for an empty quoted field; report keys and
    rendered lines are never null, so nulls are read as empty strings.
    """
    out = {
        "top_visitors": read_csv_output(spark, os.path.join(output_dir, "top_visitors"), VISITORS_SCHEMA),
        "top_urls": read_csv_output(spark, os.path.join(output_dir, "top_urls"), URLS_SCHEMA),
    }
    if with_corrupt:
        out["corrupt_lines"] = read_csv_output(
            spark, os.path.join(output_dir, "corrupt_lines"), CORRUPT_SCHEMA
        )
    return {k: v.fillna("") for k, v in out.items()}


def run_configured_reports(
    spark: SparkSession,
    lines: DataFrame,
    settings: DataFrame,
    output_root: str,
    single_file: bool = False,
) -> DataFrame:
    """Run the visitor and URL reports for every valid settings row.

    Every run reads all of ``lines`` and writes to a folder of its own, named
    after the run, in its ``output_dir`` below ``output_root``: runs that share
    an output folder keep their reports apart. Counts are computed once and shared: host
    counts per day, and endpoint counts per day and response code, from which
    each run drops its own excluded codes. Invalid runs are logged as errors
    and skipped. Returns the rows written, read back: run_name, report
    ('visitors' or 'urls'), key, date, count, dense_rank.
    """
    checked = validate_report_settings(settings).collect()
    for row in checked:
        if not row["valid"]:
            log.error("report run %r has invalid settings and is skipped", row["run_name"])
    runs = valid_runs(settings).collect()
    if not runs:
        return spark.createDataFrame(
            [], "run_name STRING, report STRING, key STRING, date STRING, count BIGINT, dense_rank INT"
        )

    reqs = reports.request_table(lines, "host", "date", "endpoint", "responseCode")
    host_counts = stored(request_counts(reqs, "host", "date"), "host-counts")
    code_counts = stored(request_counts(reqs, "endpoint", "date", "responseCode"), "code-counts")
    corrupt = None
    outputs = []
    for run in runs:
        out_dir = os.path.join(output_root, run["output_dir"].strip("/"), run["run_name"])
        visitors = top_n(host_counts, run["n"], counts_are_stored=True)
        url_counts = (
            exclude_response_codes(code_counts, run["exclude_codes"])
            .groupBy("endpoint", "date")
            .agg(F.sum("count").cast("bigint").alias("count"))
        )
        urls = top_n(url_counts, run["n"])
        write_report(visitors, os.path.join(out_dir, "top_visitors"), "host", single_file)
        write_report(urls, os.path.join(out_dir, "top_urls"), "endpoint", single_file)
        if run["write_corrupt"]:
            if corrupt is None:
                corrupt = stored(corrupt_line_table(lines).select("value"), "corrupt-lines")
            write_corrupt(corrupt, os.path.join(out_dir, "corrupt_lines"), single_file)
        outputs.append((run["run_name"], out_dir))

    frames = []
    for run_name, out_dir in outputs:
        written = read_report_outputs(spark, out_dir)
        for report, frame, key in (
            ("visitors", written["top_visitors"], "host"),
            ("urls", written["top_urls"], "endpoint"),
        ):
            frames.append(
                frame.select(
                    F.lit(run_name).alias("run_name"),
                    F.lit(report).alias("report"),
                    F.col(key).alias("key"),
                    "date",
                    "count",
                    "dense_rank",
                )
            )
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def corrupt_line_table(lines: DataFrame) -> DataFrame:
    """Corrupt lines rendered as '<token count> - <tokens>', one row per line.

    Keeps ``line_id`` when the input has it (each delivered line once).
    """
    if "line_id" in lines.columns:
        one = lines.select("line_id", "value").distinct()
        return parse.corrupt_lines(one).select("line_id", "value")
    return parse.corrupt_lines(lines.select("value"))
