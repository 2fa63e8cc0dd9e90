"""The command line writes the reports and tables each job promises."""

import glob
import os

from tarmac import cli


def _lines(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_mean_job_writes_sorted_report_and_keyed_table(spark, sf001, scratch):
    flights = os.path.join(sf001, "flight_records.parquet")
    report, table = os.path.join(scratch, "rep"), os.path.join(scratch, "tab")
    cli.BATCH_JOBS["route-carrier-arrival-delay"](spark, cli.parser().parse_args(
        ["route-carrier-arrival-delay", "--input", flights, "--output", report, "--table", table]))
    lines = _lines(report)
    keys = [tuple(line.split("\t")[0].split(",")) for line in lines]
    assert keys == sorted(keys) and len(keys) == spark.read.parquet(table).count()
    assert all(len(line.split("\t")) == 2 for line in lines)


def test_traffic_report_is_tab_separated(spark, sf001, scratch):
    flights = os.path.join(sf001, "flight_records.parquet")
    out = os.path.join(scratch, "traffic")
    cli.BATCH_JOBS["airport-traffic"](spark, cli.parser().parse_args(
        ["airport-traffic", "--input", flights, "--output", out]))
    pairs = [line.split("\t") for line in _lines(out)]
    total = sum(int(n) for _, n in pairs)
    from tarmac.operators.traffic import airport_visits
    assert total == airport_visits(spark.read.parquet(flights)).count()


def test_archive_ingest_partitions_by_year_and_lists_skipped(spark, odd, scratch):
    out = os.path.join(scratch, "flights")
    cli.BATCH_JOBS["archive-ingest"](spark, cli.parser().parse_args(
        ["archive-ingest", "--input", os.path.join(odd, "archive_files.parquet"), "--output", out]))
    assert sorted(n for n in os.listdir(out) if n.startswith("year=")) == [
        "year=2007", "year=2008", "year=2009"]
    skipped = _lines(out + "_skipped")
    assert skipped and all(s.startswith("/data/ontime/") for s in skipped)


def test_stream_job_runs_once_from_the_command_line(spark, odd, scratch):
    args = cli.parser().parse_args([
        "stream-top-airports", "--input", os.path.join(odd, "feed_lines.parquet"),
        "--output", os.path.join(scratch, "top"), "--checkpoint", os.path.join(scratch, "ck"),
        "--report", os.path.join(scratch, "report"), "--once"])
    cli._stream(cli.STREAM_JOBS["stream-top-airports"])(spark, args)
    from tarmac.streaming.tables import SnapshotTable
    assert SnapshotTable(os.path.join(scratch, "top")).current(spark).count() == 10
