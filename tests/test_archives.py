"""Archive jobs against an independent standard-library reading of the zips."""

import csv
import datetime
import io
import math
import os
import re
import zipfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import types as T

from tarmac.plans import archives as plans
from tarmac.sources import archives
from tests.conftest import data_root

HEADERS = ["FlightDate", "CRSDepTime", "UniqueCarrier", "FlightNum", "Origin", "Dest",
           "DepDelay", "ArrDelay"]


def _parse_date(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return datetime.date.fromisoformat(s)
    except ValueError:
        return None


def _parse_int(s):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -2**31 <= v < 2**31 else None


def _parse_num(s):
    if s is None or not re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def _text(s):
    return None if s in (None, "") else s


def brute_rows(files, headers=HEADERS):
    """(path, {header: text}) for every data row of every readable zip."""
    for path, content in files:
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                entries = [(i.filename, zf.read(i)) for i in zf.infolist()]
        except Exception:
            continue
        for name, data in entries:
            if not name.endswith(".csv"):
                continue
            rows = [r for r in csv.reader(io.StringIO(data.decode("utf-8"), newline="")) if r]
            header, body = rows[0], rows[1:]
            for r in body:
                yield path, {h: (r[header.index(h)] if h in header and header.index(h) < len(r)
                                 else None) for h in headers}


def _year(path):
    return _parse_int(path.rsplit("/", 2)[-2])


def _files(folder):
    path = os.path.join(data_root(), folder, "archive_files.parquet")
    return duckdb.sql(f"SELECT path, content FROM '{path}'").fetchall()


def _typed(path, f):
    d = _parse_date(f["FlightDate"])
    return (_year(path), path, d, d.isoweekday() if d else None, _parse_int(f["CRSDepTime"]),
            _text(f["UniqueCarrier"]), _text(f["FlightNum"]), _text(f["Origin"]), _text(f["Dest"]),
            _parse_num(f["DepDelay"]), _parse_num(f["ArrDelay"]))


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_ingest_matches_brute_force(spark, folder):
    want = Counter(_typed(p, f) for p, f in brute_rows(_files(folder)))
    got = _rows(plans.archive_ingest(spark, os.path.join(data_root(), folder)))
    assert got == want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_routes_and_legs_match_brute_force(spark, folder):
    d = os.path.join(data_root(), folder)
    rows = list(brute_rows(_files(folder)))
    assert _rows(plans.routes_extract(spark, d)) == Counter(
        (_text(f["Origin"]), _text(f["Dest"])) for _, f in rows)
    in_2008 = [(p, f) for p, f in rows if _year(p) == 2008]
    assert _rows(plans.legs_extract(spark, d)) == Counter(
        (_parse_date(f["FlightDate"]), _parse_int(f["CRSDepTime"]), _text(f["UniqueCarrier"]),
         _text(f["FlightNum"]), _text(f["Origin"]), _text(f["Dest"]), _parse_num(f["ArrDelay"]))
        for _, f in in_2008)
    leg_headers = ["FlightDate", "CRSDepTime", "UniqueCarrier", "FlightNum", "Origin", "Dest",
                   "ArrDelay"]
    assert _rows(plans.legs_publish(spark, d)) == Counter(
        (",".join(f[h] or "" for h in leg_headers),) for _, f in in_2008)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_traffic_by_year_matches_brute_force(spark, folder):
    want = Counter()
    for p, f in brute_rows(_files(folder)):
        for code in (f["Origin"], f["Dest"]):
            if code:
                want[(_year(p), code)] += 1
    got = {(r.year, r.airport): r.n_flights for r in
           plans.airport_traffic_by_year(spark, os.path.join(data_root(), folder)).collect()}
    assert got == dict(want)


def _zip(entries):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in entries:
            zf.writestr(name, text)
    return buf.getvalue()


def _odd_archives():
    # Made-up archive files for the test: reordered headers, a quoted comma,
    # a junk entry, a damaged zip, a file that is no zip, and a short row.
    a = ("Year,FlightDate,UniqueCarrier,FlightNum,Origin,OriginCityName,Dest,CRSDepTime,"
         "DepDelay,ArrDelay\r\n"
         "2008,2008-02-28,AA,0412,ORD,\"Chicago, IL\",DEN,0720,-3.00,NaN\r\n"
         "2008,2008-02-29,AA,12,ORD,\"Chicago, IL\",DEN,1200,,\r\n")
    b = ("Dest,Origin,ArrDelay,FlightDate,CRSDepTime,UniqueCarrier,FlightNum\r\n"
         "SFO,DEN,5.00,2008-03-01,1530,UA,7\r\n"
         "LAX,DEN\r\n")
    good = _zip([("a.csv", a), ("notes.html", "<p>x</p>")])
    other = _zip([("b.csv", b)])
    damaged = good[: len(good) // 2]
    return [
        ("/data/ontime/2008/a.zip", good),
        ("/data/ontime/2007/b.zip", other),
        ("/data/ontime/2008/damaged.zip", damaged),
        ("/data/ontime/2008/upload.log", b"upload log\n"),
    ]


def test_odd_archives(spark):
    schema = T.StructType([T.StructField("path", T.StringType()),
                           T.StructField("content", T.BinaryType())])
    files = spark.createDataFrame(_odd_archives(), schema)
    rows = sorted(plans.ingest(files).collect(), key=lambda r: (r.source, r.flight_date or datetime.date.min))
    assert [(r.year, r.flight_date, r.crs_dep_time, r.flight_num, r.dep_delay, r.arr_delay)
            for r in rows if r.source.endswith("a.zip")] == [
        (2008, datetime.date(2008, 2, 28), 720, "0412", -3.0, None),
        (2008, datetime.date(2008, 2, 29), 1200, "12", None, None)]
    b_rows = [r for r in rows if r.source.endswith("b.zip")]
    assert len(b_rows) == 2 and {r.dep_delay for r in b_rows} == {None}
    assert {(r.origin, r.dest) for r in b_rows} == {("DEN", "SFO"), ("DEN", "LAX")}
    inv = {r.path: r for r in archives.archive_inventory(files).collect()}
    assert inv["/data/ontime/2008/a.zip"].readable
    assert (inv["/data/ontime/2008/a.zip"].csv_entries, inv["/data/ontime/2008/a.zip"].other_entries,
            inv["/data/ontime/2008/a.zip"].data_rows) == (1, 1, 2)
    assert inv["/data/ontime/2007/b.zip"].missing_columns == ["DepDelay"]
    assert not inv["/data/ontime/2008/damaged.zip"].readable
    assert not inv["/data/ontime/2008/upload.log"].readable
    assert inv["/data/ontime/2008/upload.log"].data_rows == 0
    only_2007 = archives.in_years(files, [2007])
    assert plans.ingest(only_2007).count() == 2


def test_inventory_counts_match_ingest(spark):
    d = os.path.join(data_root(), "odd")
    inv = plans.archive_inventory(spark, d)
    per_file = {r.path: r.data_rows for r in inv.collect()}
    ingested = Counter(r.source for r in plans.archive_ingest(spark, d).collect())
    assert {p: n for p, n in per_file.items() if n} == dict(ingested)


def test_folder_tree_reads_only_chosen_years(spark, scratch):
    root = os.path.join(scratch, "ontime")
    # Made-up monthly archives in year folders, plus junk beside them.
    for year, rows in [(2007, 2), (2008, 3), (2009, 1)]:
        os.makedirs(os.path.join(root, str(year)))
        body = "FlightDate,Origin,Dest,ArrDelay\r\n" + "".join(
            f"{year}-01-0{i + 1},AAA,BBB,{i}.00\r\n" for i in range(rows))
        with open(os.path.join(root, str(year), f"ontime_{year}_01.zip"), "wb") as fh:
            fh.write(_zip([(f"ontime_{year}_01.csv", body)]))
    with open(os.path.join(root, "2008", "notes.log"), "wb") as fh:
        fh.write(b"not a zip")
    all_years = plans.ingest(plans.load_archive_files(spark, root))
    assert Counter(r.year for r in all_years.collect()) == {2007: 2, 2008: 3, 2009: 1}
    only_2008 = plans.ingest(plans.load_archive_files(spark, root, [2008]))
    assert {r.year for r in only_2008.collect()} == {2008} and only_2008.count() == 3
    listed = {r.path.rsplit("/", 2)[-2] for r in
              plans.load_archive_files(spark, root, [2008]).select("path").collect()}
    assert listed == {"2008"}
    raw = archives.read_zipped_csv(spark, root, ["Origin", "ArrDelay"], years=[2007, 2009])
    assert raw.columns == ["path", "Origin", "ArrDelay"] and raw.count() == 3


def test_entry_with_bytes_that_are_not_utf8(spark):
    # Made-up archive whose last row carries a Latin-1 byte.
    body = ("FlightDate,Origin,Dest,ArrDelay\r\n" + "2008-01-01,AAA,BBB,1.00\r\n" * 3).encode()
    body += "2008-01-02,Z\xfcR,BBB,2.00\r\n".encode("latin-1")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("m.csv", body)
    schema = T.StructType([T.StructField("path", T.StringType()),
                           T.StructField("content", T.BinaryType())])
    files = spark.createDataFrame([("/data/ontime/2008/m.zip", buf.getvalue())], schema)
    rows = plans.ingest(files).collect()
    assert len(rows) == 4 and sorted(r.arr_delay for r in rows) == [1.0, 1.0, 1.0, 2.0]


def _one_file(spark, body):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("m.csv", body)
    return spark.createDataFrame([("/data/ontime/2008/m.zip", bytearray(buf.getvalue())),
                                  ("/data/ontime/2008/n.zip", bytearray(b"no archive"))],
                                 "path string, content binary")


def test_byte_order_mark_does_not_hide_the_first_header(spark):
    # Made-up archive as some spreadsheet programs write it.
    files = _one_file(spark, "\ufeffOrigin,Dest\r\nAAA,BBB\r\n".encode())
    assert [(r.Origin, r.Dest) for r in archives.archive_rows(files, ["Origin", "Dest"]).collect()] == [("AAA", "BBB")]
    assert [r.path for r in archives.unreadable_files(files).collect()] == ["/data/ontime/2008/n.zip"]


def test_short_row_and_bad_byte_in_one_entry(spark):
    # Made-up archive with a row that ends early and a Latin-1 byte.
    files = _one_file(spark, b"Origin,Dest,ArrDelay\nAAA,BBB\nZ\xfcR,BBB,2.00\nCCC,DDD,3.00\n")
    rows = archives.archive_rows(files, ["Origin", "ArrDelay"]).collect()
    assert {(r.Origin, r.ArrDelay) for r in rows} == {("AAA", None), ("Z\ufffdR", "2.00"), ("CCC", "3.00")}


def test_cancelled_flights_are_not_missing_delays(spark):
    # Made-up archive: a cancelled, a diverted, a delayed flight and one without a delay.
    files = _one_file(spark, b"Cancelled,FlightDate,UniqueCarrier,ArrDelay,Diverted\n1.00,2008-01-05,XX,,0.00\n"
                             b"0.00,2008-01-06,XX,,1.00\n0.00,2008-01-07,XX,5.00,\n,2008-01-31,XX,,\n1,bad,XX,,\n")
    rows = plans.cancellations(files).collect()
    assert [tuple(r)[2:] for r in rows] == [(4, 1, 1, 1, 0.25)]


def test_knock_on_pairs_each_aircrafts_next_flight(spark):
    # Made-up day of one aircraft: A-B late, B-C, C-B on time, B-A; the last row is a repeat.
    files = _one_file(spark, b"FlightDate,TailNum,CRSDepTime,Origin,Dest,DepDelay,ArrDelay\n"
                             b"2008-01-05,N1,0600,A,B,0,30\n2008-01-05,N1,0800,B,C,20,0\n"
                             b"2008-01-05,N1,1000,C,B,4,0\n2008-01-05,N1,1200,B,A,1,9\n2008-01-05,N1,1200,B,A,1,9\n")
    assert {tuple(r) for r in plans.knock_on(files).collect()} == {("B", 2, 1, 20.0, 1.0), ("C", 1, 0, None, 4.0)}


def test_inventory_lists_missing_headers_alphabetically(spark):
    # Made-up archive whose entry lacks most of the headers the jobs read.
    data = _zip([("m.csv", "Origin,FlightDate,Extra\r\nAAA,2008-01-01,x\r\n")])
    schema = T.StructType([T.StructField("path", T.StringType()),
                           T.StructField("content", T.BinaryType())])
    files = spark.createDataFrame([("/data/ontime/misc/m.zip", data)], schema)
    (r,) = archives.archive_inventory(files).collect()
    assert r.year is None and r.readable and r.data_rows == 1
    assert r.missing_columns == sorted(["ArrDelay", "CRSDepTime", "DepDelay", "Dest", "FlightNum",
                                        "UniqueCarrier"])
