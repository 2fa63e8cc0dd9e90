"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io
import re

import pytest

from tarmac.plans import  refresh, reports


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_scans_read_only_used_columns_and_push_filters(spark, sf001):
    text = plan_text(reports.route_carrier_arrival_delay(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == [
        "arr_delay", "carrier", "dest", "origin"]
    assert "PushedFilters: [IsNotNull(origin), Not(EqualTo(origin,))" in text


def test_refresh_reads_the_flight_table_once(spark, sf001, scratch):
    from tarmac.sources.tables import flight_records
    partials = refresh.delay_partials(flight_records(spark, sf001))
    tree = plan_text(partials).split("\n\n")[0]
    assert tree.count("Scan parquet") == 1
