"""The report job end to end: log files in, CSV folders out."""

from __future__ import annotations

import glob
import gzip
import os

import pytest

from accesslens.plans import report_job, reports
from accesslens.sources.text_logs import read_log_lines

STAMP = "[{day}:10:00:00 -0400]"


def _line(host, day, endpoint, code, protocol=True):
    request = f"GET {endpoint} HTTP/1.0" if protocol else f"GET {endpoint}"
    return f'{host} - - {STAMP.format(day=day)} "{request}" {code} 100'


LINES_A = [
    _line("a.example", "31/Jul/1995", "/x", "200"),
    _line("a.example", "31/Jul/1995", "/x", "304"),
    _line("b.example", "31/Jul/1995", "/y,z", "200", protocol=False),
    _line("a.example", "01/Aug/1995", '/q"uote', "400"),
    "short line",
    "   ",
    "",
]
LINES_B = [
    _line("c.example", "01/Aug/1995", "/x", "200"),
    _line("c.example", "01/Aug/1995", "/x", "200"),
    _line("a.example", "01/Aug/1995", "/x", "200") + ' "-" "agent"',
    'h - - [01/Aug/1995 -0400] "GET /a HTTP/1.0" 200 5',
]


def _write_logs(root):
    os.makedirs(os.path.join(root, "web1"))
    os.makedirs(os.path.join(root, "web2"))
    with open(os.path.join(root, "web1", "access.log"), "w") as f:
        f.write("\n".join(LINES_A) + "\n")
    with gzip.open(os.path.join(root, "web2", "access.log.gz"), "wt") as f:
        f.write("\n".join(LINES_B))
    return root


def _csv_lines(folder):
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    assert len(parts) == 1, parts
    with open(parts[0]) as f:
        return f.read().splitlines()


def test_reads_plain_and_gzip_from_folders_globs_and_lists(spark, scratch):
    root = _write_logs(os.path.join(scratch, "logs"))
    expected = sorted(LINES_A + LINES_B)
    assert sorted(r["value"] for r in read_log_lines(spark, root).collect()) == expected
    globbed = read_log_lines(spark, os.path.join(root, "web*"))
    assert sorted(r["value"] for r in globbed.collect()) == expected
    listed = read_log_lines(spark, [os.path.join(root, "web1"), os.path.join(root, "web2")])
    assert sorted(r["value"] for r in listed.collect()) == expected
    assert read_log_lines(spark, root).schema.simpleString() == "struct<value:string>"


def test_job_writes_reports_and_counts_classes(spark, scratch):
    root = _write_logs(os.path.join(scratch, "logs"))
    out = os.path.join(scratch, "out")
    counts = report_job.run_report_job(spark, root, out, n=10)
    assert {r["line_class"]: r["lines"] for r in counts.collect()} == {
        "corrupt": 3,
        "overlong": 1,
        "malformed": 1,
        "with_protocol": 5,
        "without_protocol": 1,
    }
    visitors = _csv_lines(os.path.join(out, "top_visitors"))
    assert visitors[0] == "host,date,count,dense_rank"
    # Day text sorts as text: 01/Aug before 31/Jul; ties broken by host.
    assert visitors[1:] == [
        "c.example,01/Aug/1995,2,1",
        "a.example,01/Aug/1995,1,2",
        "a.example,31/Jul/1995,2,1",
        "b.example,31/Jul/1995,1,2",
    ]
    urls = _csv_lines(os.path.join(out, "top_urls"))
    assert urls == [
        "endpoint,date,count,dense_rank",
        "/x,01/Aug/1995,2,1",
        "/x,31/Jul/1995,1,1",
        '"/y,z",31/Jul/1995,1,1',
    ]
    corrupt = _csv_lines(os.path.join(out, "corrupt_lines"))
    assert corrupt[0] == "value"
    assert sorted(corrupt[1:]) == sorted(["2 - short line", "0 - ", "1 - "])
    back = report_job.read_report_outputs(spark, out, with_corrupt=True)
    assert sorted(r["value"] for r in back["corrupt_lines"].collect()) == sorted(
        ["2 - short line", "0 - ", "1 - "]
    )


def test_job_overwrites_and_skips_corrupt_when_disabled(spark, scratch):
    root = _write_logs(os.path.join(scratch, "logs"))
    out = os.path.join(scratch, "out")
    report_job.run_report_job(spark, root, out, n=1)
    report_job.run_report_job(spark, root, out, n=1, write_corrupt_lines=False, exclude_codes=())
    urls = _csv_lines(os.path.join(out, "top_urls"))
    assert "/x,31/Jul/1995,2,1" in urls


def test_job_rejects_bad_parameters_before_reading(spark, scratch):
    for n in (0, -3, 1.5):
        with pytest.raises(ValueError):
            report_job.run_report_job(spark, os.path.join(scratch, "missing"), scratch, n=n)
    with pytest.raises(ValueError):
        report_job.run_report_job(spark, "", scratch)


def test_chronological_order_option(spark, scratch):
    root = _write_logs(os.path.join(scratch, "logs"))
    out = os.path.join(scratch, "out")
    report_job.run_report_job(spark, root, out, chronological=True)
    visitors = _csv_lines(os.path.join(out, "top_visitors"))
    assert visitors[1].split(",")[1] == "31/Jul/1995"


def test_empty_input_gives_empty_reports(spark, scratch):
    root = os.path.join(scratch, "empty")
    os.makedirs(root)
    open(os.path.join(root, "access.log"), "w").close()
    out = os.path.join(scratch, "out")
    counts = report_job.run_report_job(spark, root, out)
    assert sum(r["lines"] for r in counts.collect()) == 0
    assert _csv_lines(os.path.join(out, "top_visitors")) in ([], ["host,date,count,dense_rank"])


def test_report_rows_match_library_reports(spark, scratch):
    root = _write_logs(os.path.join(scratch, "logs"))
    out = os.path.join(scratch, "out")
    report_job.run_report_job(spark, root, out, n=1)
    back = report_job.read_report_outputs(spark, out)
    lines = read_log_lines(spark, root)
    assert sorted(back["top_visitors"].collect()) == sorted(reports.top_visitors(lines, 1).collect())
    assert sorted(back["top_urls"].collect()) == sorted(reports.top_urls(lines, 1).collect())


def test_runs_sharing_an_output_folder_keep_their_own_rows(spark, scratch):
    line = '%s - - [02/Mar/2026:13:32:20 +0100] "GET /a HTTP/1.0" 200 5'  # made up for this test
    lines = spark.createDataFrame([(i, line % h) for i, h in enumerate("aab")], "line_id BIGINT, value STRING")
    settings = spark.createDataFrame(
        [("one", "1", False, [], "in", "out"), ("two", "2", False, [], "in", "out")],
        "run_name STRING, top_n STRING, write_corrupt BOOLEAN, exclude_codes ARRAY<STRING>, input_path STRING, output_dir STRING",
    )
    rows = report_job.run_configured_reports(spark, lines, settings, scratch).where("report = 'visitors'").collect()
    assert sorted((r["run_name"], r["key"], r["count"]) for r in rows) == [("one", "a", 2), ("two", "a", 2), ("two", "b", 1)]


@pytest.mark.parametrize("setting", [{"output_dir": ""}, {"exclude_codes": None}, {"write_corrupt_lines": None}, {"input_path": ""}, {"n": 0}])
def test_missing_settings_are_errors_before_reading(spark, scratch, setting):
    with pytest.raises(ValueError):
        report_job.run_report_job(spark, **({"input_path": os.path.join(scratch, "none"), "output_dir": scratch} | setting))
