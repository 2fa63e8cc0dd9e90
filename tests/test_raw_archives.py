"""The raw archive table, and archives with malformed entries beside good ones."""

import csv
import io
import zipfile

from tarmac.operators.timetable import HEADERS
from tarmac.plans import archives as plans
from tarmac.plans import streams
from tarmac.schema import RAW_HEADERS
from tarmac.sources import archives
from tarmac.streaming.jobs import StreamOutput
from tests.test_archives import _files


def plain_rows(files):
    """All rows by the standard library alone."""
    out = []
    for path, content in files:
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                entries = [(i.filename, zf.read(i).decode()) for i in zf.infolist()]
        except Exception:
            continue
        for entry, (name, text) in enumerate(entries, 1):
            if name.endswith(".csv"):
                for n, row in enumerate(csv.DictReader(io.StringIO(text, newline="")), 1):
                    out.append((path, entry, n, *[row.get(h) or None for h in RAW_HEADERS]))
    return sorted(out, key=repr)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_raw_table_holds_every_field(spark, sf01):
    files = _files("sf0.01")
    assert rows_of(streams.raw_archive_table(spark, sf01)) == plain_rows(files)
    only = [f for f in files if "/2009/" in f[0]]
    assert rows_of(streams.raw_archive_table(spark, sf01, [2009])) == plain_rows(only) != []


def make_zip(path, **entries):
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w") as zf:
        for name, text in entries.items():
            zf.writestr(f"{name}.csv", text)


def test_a_malformed_entry_stops_nothing(spark, tmp_path):
    """Made-up entries: a quote that is never closed, and a short row with one very long field."""
    header = ",".join(HEADERS) + "\r\n"
    good = "2008-01-01,0700,0800,AA,1,AAA,BBB,1.00,2.00\r\n"
    long = "x" * 300_000
    make_zip(tmp_path / "2008" / "a.zip", good=header + good * 5)
    make_zip(tmp_path / "2008" / "b.zip", unclosed=header + good + '2008-01-02,"0700,' + good * 9000)
    make_zip(tmp_path / "2008" / "c.zip", short=header + good + f"2008-01-03,{long}\r\n" + good)
    make_zip(tmp_path / "2008" / "d.zip", both=header + good + "2008-01-04\r\n" + good * 70_000 + '"' + good * 9000)
    files = archives.list_archive_files(spark, str(tmp_path))
    counts = {r.source[-5]: r["count"] for r in plans.ingest(files).groupBy("source").count().collect()}
    assert counts == {"a": 5, "b": 2, "c": 3, "d": 70_003}
    inventory = {r.path[-5]: (r.readable, r.data_rows) for r in archives.archive_inventory(files).collect()}
    assert inventory == {name: (True, n) for name, n in counts.items()}
