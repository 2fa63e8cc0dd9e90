"""Monthly on-time archives: zip files holding CSV entries with a header row.

Archives arrive as files under ``<root>/<year>/<name>.zip``.  They are read
either straight from storage (``list_archive_files``, Spark's binaryFile
source) or from a table with the same (path, modified, length, content)
columns.  A zip is not splittable, so the unit of parallel work is the file:
each task unzips its files and parses their CSV entries with pyarrow's
C++ reader as a stream, handing record batches back to Spark, so a task's
memory holds one compressed file and a few megabytes of its text.  Python
touches bytes only; the text fields it returns are typed and validated by
JVM expressions (``typed_flights``), so the same strict rules apply to
archives and messages.

Reading rules:

* only entries whose name ends in ``.csv`` are read; other entries are
  skipped;
* a file that does not open as a zip, or any of whose entries cannot be read
  to the end (truncated or damaged), yields no rows and is reported by
  ``archive_inventory``;
* fields are found by header name, whatever their order; RFC 4180 quoting
  is honoured (quoted commas and line breaks); an empty field is the empty
  string and a header the entry lacks gives null.
"""

from __future__ import annotations

import codecs
import csv
import io
import zipfile

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.columns import iso_weekday
from tarmac.functions.parsing import empty_to_null, parse_date, parse_int, parse_number
from tarmac.schema import ARCHIVE_HEADERS

ALL_HEADERS = list(ARCHIVE_HEADERS)


def list_archive_files(spark: SparkSession, root: str, years: list[int] | None = None) -> DataFrame:
    """Archive files straight from storage: (path, modified, length, content).

    With ``years``, only the folders ``<root>/<year>/`` are listed, so other
    years are never opened.
    """
    reader = spark.read.format("binaryFile")
    if years:
        paths = [f"{root.rstrip('/')}/{y}/*" for y in years]
        return reader.load(paths).withColumnRenamed("modificationTime", "modified")
    return (reader.option("recursiveFileLookup", "true").load(root)
            .withColumnRenamed("modificationTime", "modified"))


def read_zipped_csv(spark: SparkSession, root: str, columns: list[str] | None = None,
                    years: list[int] | None = None) -> DataFrame:
    """Raw text of the named header fields of every CSV entry in the zips
    under ``root`` (only the ``<root>/<year>/`` folders of ``years`` when
    given): (path, <column>...)."""
    return archive_rows(list_archive_files(spark, root, years), columns)


def archive_year(path: str | Column = "path") -> Column:
    """The integer name of the folder holding the file; null if not a number."""
    p = F.col(path) if isinstance(path, str) else path
    return parse_int(F.regexp_extract(p, r"([^/]*)/[^/]*$", 1))


def in_years(files: DataFrame, years: list[int] | None) -> DataFrame:
    """Keep the files whose year folder is one of ``years`` (all when None)."""
    if not years:
        return files
    return files.where(archive_year("path").isin([int(y) for y in years]))


def spread_files(files: DataFrame, tasks: int) -> DataFrame:
    """Deal the archives out to ``tasks`` tasks, for tables with many of them in few row groups."""
    return files.repartition(tasks, "path")


# --- executor-side unzip ------------------------------------------------------

READ_BLOCK = 1 << 22
csv.field_size_limit((1 << 31) - 1)  # a quote that is never closed makes one field of the rest


def open_archive(content: bytes) -> zipfile.ZipFile | None:
    """The zip, once every entry has been read to its end and matched its
    CRC (streamed in blocks, nothing kept); None when it is not readable."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        for info in zf.infolist():
            with zf.open(info) as fh:
                while fh.read(READ_BLOCK):
                    pass
        return zf
    except Exception:
        return None


class _Utf8(io.RawIOBase):
    """A binary stream as valid UTF-8: no byte-order mark, and bad bytes replaced."""

    def __init__(self, fh):
        self._fh = fh
        self._decoder = codecs.getincrementaldecoder("utf-8-sig")("replace")
        self._left = b""

    def readable(self) -> bool:
        return True

    def readinto(self, out) -> int:
        while not self._left:
            block = self._fh.read(READ_BLOCK)
            self._left = self._decoder.decode(block, final=not block).encode()
            if not block:
                break
        n = min(len(out), len(self._left))
        out[:n], self._left = self._left[:n], self._left[n:]
        return n


def _text(fh) -> io.TextIOWrapper:
    return io.TextIOWrapper(fh, encoding="utf-8-sig", errors="replace", newline="")


def csv_header(zf: zipfile.ZipFile, name: str) -> list[str]:
    """Column names from the first record of a CSV entry."""
    with zf.open(name) as fh:
        return next(csv.reader(_text(fh)), [])


def _by_position(rows, header: list[str], headers: list[str]) -> pd.DataFrame:
    pos = {h: header.index(h) for h in headers if h in header}
    return pd.DataFrame({h: [(r[pos[h]] if h in pos and pos[h] < len(r) else None) for r in rows]
                         for h in headers}, index=range(len(rows)))


def _stdlib_rows(zf: zipfile.ZipFile, name: str, header: list[str], headers: list[str],
                 chunk_rows: int, skip: int = 0):
    """Standard-library reading of an entry, in chunks, without its first ``skip`` rows of full width."""
    with zf.open(name) as fh:
        reader = csv.reader(_text(fh))
        next(reader, None)
        chunk = []
        for row in reader:
            if not row:
                continue
            if skip and len(row) == len(header):
                skip -= 1
                continue
            chunk.append(row)
            if len(chunk) >= chunk_rows:
                yield _by_position(chunk, header, headers)
                chunk = []
        if chunk:
            yield _by_position(chunk, header, headers)


def csv_rows(zf: zipfile.ZipFile, name: str, headers: list[str], chunk_rows: int = 65536):
    """Yield pandas batches of the named header fields, as text, for every
    data row of one CSV entry (a header the entry lacks gives null).

    The entry is decompressed and parsed as a stream (pyarrow's CSV reader,
    a few megabytes at a time), so memory does not grow with the entry.
    Rows whose field count differs from the header are read by position
    with the standard library.  Should pyarrow stop on the entry (for
    instance on a record longer than its block), the standard library reads
    the rest of it, starting after the rows already produced.  Bytes that are
    not UTF-8 are replaced.  A quote that is never closed takes the rest of the
    entry into its field.
    """
    import pyarrow as pa
    import pyarrow.csv as pacsv

    header = csv_header(zf, name)
    if not header:
        return
    present = [h for h in headers if h in header]
    wanted = present or header[:1]
    stash: list[str] = []

    def keep_invalid(row):
        stash.append(row.text)
        return "skip"

    emitted = 0
    try:
        with zf.open(name) as fh:
            reader = pacsv.open_csv(
                io.BufferedReader(_Utf8(fh), READ_BLOCK), read_options=pacsv.ReadOptions(block_size=READ_BLOCK),
                parse_options=pacsv.ParseOptions(newlines_in_values=True,
                                                 invalid_row_handler=keep_invalid),
                convert_options=pacsv.ConvertOptions(
                    column_types={h: pa.string() for h in header}, include_columns=wanted,
                    strings_can_be_null=False, quoted_strings_can_be_null=False))
            for batch in reader:
                pdf = batch.to_pandas()
                yield pd.DataFrame({h: (pdf[h] if h in present else None) for h in headers},
                                   index=range(len(pdf)))
                emitted += len(pdf)
    except Exception:
        # Rows of another width were only put aside so far.
        yield from _stdlib_rows(zf, name, header, headers, chunk_rows, skip=emitted)
        return
    if stash:
        rows = list(csv.reader(io.StringIO("\n".join(stash), newline="")))
        yield _by_position(rows, header, headers)


def _unzip_rows(headers: list[str]):
    def run(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                zf = open_archive(content)
                if zf is None:
                    continue
                for info in zf.infolist():
                    if not info.filename.endswith(".csv"):
                        continue
                    for rows in csv_rows(zf, info.filename, headers):
                        rows.insert(0, "path", path)
                        yield rows
    return run


def archive_rows(files: DataFrame, headers: list[str] | None = None) -> DataFrame:
    """Raw text of the named header fields for every data row of every CSV
    entry in every readable archive: (path, <header>...)."""
    headers = list(headers or ALL_HEADERS)
    schema = T.StructType([T.StructField("path", T.StringType())]
                          + [T.StructField(h, T.StringType()) for h in headers])
    return files.select("path", "content").mapInPandas(_unzip_rows(headers), schema)


def _number_rows(headers: list[str]):
    def run(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                zf = open_archive(content)
                if zf is None:
                    yield pd.DataFrame({"path": [path]})
                    continue
                for entry_no, info in enumerate(zf.infolist(), 1):
                    if not info.filename.endswith(".csv"):
                        continue
                    header, first = csv_header(zf, info.filename), 1
                    for rows in _stdlib_rows(zf, info.filename, header, headers, 16384):
                        rows = rows.astype(object).where(rows != "", None)
                        rows.insert(0, "row_no", range(first, first + len(rows)))
                        rows.insert(0, "entry_no", entry_no)
                        rows.insert(0, "path", path)
                        first += len(rows)
                        yield rows
    return run


def numbered_rows(files: DataFrame, headers: list[str]) -> DataFrame:
    """Every data row as text, with the places of its entry and of itself in there, from 1.

    Empty fields are null.  A file that can't be read gives one row with its path only.
    The standard library reads the entries, as it keeps uneven rows in their order.
    """
    fields = [T.StructField("path", T.StringType()), T.StructField("entry_no", T.IntegerType()),
              T.StructField("row_no", T.LongType()), *[T.StructField(h, T.StringType()) for h in headers]]
    make = _number_rows(headers)

    def run(batches):
        for rows in make(batches):
            yield rows.reindex(columns=[f.name for f in fields]).astype({h: object for h in headers})

    return files.select("path", "content").mapInPandas(run, T.StructType(fields))


def _inventory(headers: list[str]):
    def run(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                zf = open_archive(content)
                if zf is None:
                    out.append((path, False, 0, 0, 0, []))
                    continue
                n_csv = n_other = n_rows = 0
                missing: set[str] = set()
                for info in zf.infolist():
                    if not info.filename.endswith(".csv"):
                        n_other += 1
                        continue
                    n_csv += 1
                    header = csv_header(zf, info.filename)
                    missing.update(h for h in headers if h not in header)
                    n_rows += sum(len(b) for b in csv_rows(zf, info.filename, headers[:1]))
                out.append((path, True, n_csv, n_other, n_rows, sorted(missing)))
            yield pd.DataFrame(out, columns=["path", "readable", "csv_entries", "other_entries",
                                             "data_rows", "missing_columns"])
    return run


def archive_inventory(files: DataFrame, headers: list[str] | None = None) -> DataFrame:
    """Per file: readable, entry counts, data rows and missing header names."""
    headers = list(headers or ALL_HEADERS)
    schema = T.StructType([
        T.StructField("path", T.StringType()), T.StructField("readable", T.BooleanType()),
        T.StructField("csv_entries", T.IntegerType()), T.StructField("other_entries", T.IntegerType()),
        T.StructField("data_rows", T.LongType()),
        T.StructField("missing_columns", T.ArrayType(T.StringType()))])
    stats = files.select("path", "content").mapInPandas(_inventory(headers), schema)
    return stats.select("path", archive_year("path").alias("year"), "readable", "csv_entries",
                        "other_entries", "data_rows", "missing_columns")


# --- typed views ----------------------------------------------------------------

def typed_flights(raw: DataFrame) -> DataFrame:
    """Typed flight columns from raw archive text (see ``archive_rows``)."""
    flight_date = parse_date("FlightDate")
    return raw.select(
        archive_year("path").alias("year"),
        F.col("path").alias("source"),
        flight_date.alias("flight_date"),
        iso_weekday(flight_date).cast("int").alias("day_of_week"),
        parse_int("CRSDepTime").alias("crs_dep_time"),
        empty_to_null("UniqueCarrier").alias("carrier"),
        empty_to_null("FlightNum").alias("flight_num"),
        empty_to_null("Origin").alias("origin"),
        empty_to_null("Dest").alias("dest"),
        parse_number("DepDelay").alias("dep_delay"),
        parse_number("ArrDelay").alias("arr_delay"),
    )


def typed_legs(raw: DataFrame) -> DataFrame:
    """The seven leg fields, typed, from raw archive text."""
    return raw.select(
        parse_date("FlightDate").alias("flight_date"),
        parse_int("CRSDepTime").alias("crs_dep_time"),
        empty_to_null("UniqueCarrier").alias("carrier"),
        empty_to_null("FlightNum").alias("flight_num"),
        empty_to_null("Origin").alias("origin"),
        empty_to_null("Dest").alias("dest"),
        parse_number("ArrDelay").alias("arr_delay"),
    )


def unreadable_files(files: DataFrame) -> DataFrame:
    """Paths of the files skipped as unreadable."""
    def run(batches):
        for pdf in batches:
            yield pdf.loc[[open_archive(content) is None for content in pdf["content"]], ["path"]]
    return files.select("path", "content").mapInPandas(run, "path string")
