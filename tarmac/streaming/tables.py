"""Tables that streaming jobs keep current.

``ChangeLogTable`` is a keyed table maintained by upserts.  Each micro-batch
writes the rows whose key it changed into its own folder
``changes/batch_id=N``; writing that folder again for the same batch id (a
replay after a restart) replaces it, so a batch is never applied twice.  The
current row of a key is its row from the highest batch id.  ``compact``
folds everything up to a batch into ``base/upto=N``, so readers scan one
compacted base plus the few completed change folders after it; older
folders are neither checked nor read.

``SnapshotTable`` holds results that are recomputed whole on each trigger
(a top ten, the seven weekdays): each trigger writes ``batch_id=N`` and the
current table is the highest committed batch.  ``AppendTable`` keeps the rows
of all batches.

Batch ids start again at 0 when a job starts from an empty checkpoint, so each
checkpoint writes a ``generation=G`` of its own below the table's folder.
Readers see the newest generation that has a complete batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sinks.storage import exists, list_names, read_marker, remove_own, write_marker
from tarmac.sinks.text import report_lines


def _committed_ids(spark: SparkSession, folder: str, prefix: str, after: int = -1) -> list[int]:
    """Ids of the ``<prefix><id>`` folders above ``after`` whose write completed."""
    ids = []
    for name in list_names(spark, folder):
        if not name.startswith(prefix) or not name[len(prefix):].isdigit():
            continue
        i = int(name[len(prefix):])
        if i > after and exists(spark, f"{folder}/{name}/_SUCCESS"):
            ids.append(i)
    return sorted(ids)


def claim_generation(spark: SparkSession, checkpoint: str, roots: list[str]) -> int:
    """The generation that the job with this checkpoint writes below ``roots``.

    The checkpoint folder remembers it; an empty one gets the next free number.
    """
    marker = f"{checkpoint.rstrip('/')}/generation"
    known = read_marker(spark, marker)
    if known is None:
        used = [int(name.split("=")[1]) for root in roots for name in list_names(spark, root)
                if name.startswith("generation=")]
        known = str(max(used, default=-1) + 1)
        write_marker(spark, marker, known)
    return int(known)


class _Generations:
    """Base of tables whose files lie in one folder per generation."""

    def __init__(self, root: str, generation: int | None = None):
        self.top = root.rstrip("/")
        self.generation = generation

    batches = ""  # folder of the batches below a generation

    def folder(self, spark: SparkSession) -> str | None:
        """The generation written to, or else the newest with a complete batch."""
        if self.generation is not None:
            return f"{self.top}/generation={self.generation}"
        found = sorted((int(n.split("=")[1]) for n in list_names(spark, self.top)
                        if n.startswith("generation=")), reverse=True)
        for g in found:
            folder = f"{self.top}/generation={g}"
            ids = sorted((int(n.split("=")[1]) for n in list_names(spark, f"{folder}{self.batches}")
                          if n.startswith("batch_id=")), reverse=True)
            if any(exists(spark, f"{folder}{self.batches}/batch_id={i}/_SUCCESS") for i in ids):
                return folder
        return None


class ChangeLogTable(_Generations):
    """A keyed Parquet table kept current by per-batch upserts."""

    batches = "/changes"

    def __init__(self, root: str, keys: list[str], generation: int | None = None):
        super().__init__(root, generation)
        self.keys = list(keys)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Record ``rows`` (one per changed key) as the changes of ``batch_id``."""
        (rows.write.mode("overwrite")
         .parquet(f"{self.folder(rows.sparkSession)}/changes/batch_id={int(batch_id)}"))

    def _base(self, spark: SparkSession, root: str) -> tuple[DataFrame | None, int]:
        ids = _committed_ids(spark, f"{root}/base", "upto=")
        if not ids:
            return None, -1
        upto = ids[-1]
        base = spark.read.parquet(f"{root}/base/upto={upto}")
        return base.withColumn("batch_id", F.lit(upto).cast("long")), upto

    def current(self, spark: SparkSession, wanted: DataFrame | None = None) -> DataFrame | None:
        """The current row of every key, or None before the first batch.

        With ``wanted``, a table of keys, only their changes are compared.
        Only change folders with a success marker are read, so a batch
        still being written (or rewritten on replay) is never half-seen.
        """
        root = self.folder(spark)
        if root is None:
            return None
        base, upto = self._base(spark, root)
        parts = [] if base is None else [base]
        changes_dir = f"{root}/changes"
        ids = _committed_ids(spark, changes_dir, "batch_id=", after=upto)
        if ids:
            changes = (spark.read.option("basePath", changes_dir)
                       .parquet(*[f"{changes_dir}/batch_id={i}" for i in ids]))
            parts.append(changes.withColumn("batch_id", F.col("batch_id").cast("long")))
        if not parts:
            return None
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        if wanted is not None:
            rows = rows.join(wanted, self.keys, "left_semi")
        values = [c for c in rows.columns if c not in self.keys and c != "batch_id"]
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
        return latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Fold every change up to ``upto`` into a new base.

        A base that is complete stays as it is: a batch replayed after a stop
        would otherwise overwrite the files that it reads.
        """
        root = self.folder(spark)
        current = self.current(spark)
        if current is None or int(upto) in _committed_ids(spark, f"{root}/base", "upto="):
            return
        (current.repartitionByRange(*self.keys).sortWithinPartitions(*self.keys)
         .write.mode("overwrite").parquet(f"{root}/base/upto={int(upto)}"))


class SnapshotTable(_Generations):
    """A table replaced whole on every trigger; readers see the last commit."""

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.folder(rows.sparkSession)}/batch_id={int(batch_id)}")

    def current(self, spark: SparkSession) -> DataFrame | None:
        root = self.folder(spark)
        ids = _committed_ids(spark, root, "batch_id=") if root else []
        return spark.read.parquet(f"{root}/batch_id={ids[-1]}") if ids else None


class CarriedTable(SnapshotTable):
    """What a job keeps from one batch to the next, such as hours that are still open.

    Each batch reads what the batch before it left, also when it is replayed.  Only
    the last two versions are needed, so the job removes the older ones it wrote.
    """

    def __init__(self, root: str, generation: int | None = None):
        super().__init__(root, generation)
        self._written: list[str] = []

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        root = self.folder(spark)
        ids = [i for i in _committed_ids(spark, root, "batch_id=") if i < batch_id]
        return spark.read.parquet(f"{root}/batch_id={ids[-1]}") if ids else None

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        super().replace(rows, batch_id)
        self._written.append(f"{self.folder(rows.sparkSession)}/batch_id={int(batch_id)}")
        while len(self._written) > 2:
            remove_own(rows.sparkSession, self._written.pop(0))


class AppendTable(_Generations):
    """A table that each batch adds rows to; a replayed batch replaces its own.

    Every ``PACK_EVERY`` batches are packed into one folder ``packed/upto=N``, so
    that readers check and open few folders, however long the job has run.  Rows are
    packed once.
    """

    PACK_EVERY = 50

    def append(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        rows.write.mode("overwrite").parquet(f"{self.folder(spark)}/batch_id={int(batch_id)}")
        if batch_id and batch_id % self.PACK_EVERY == 0:
            self.pack(spark, batch_id)

    def pack(self, spark: SparkSession, upto: int) -> None:
        """Pack the batches up to ``upto`` that aren't packed yet; done once for each number."""
        root = self.folder(spark)
        packed = _committed_ids(spark, f"{root}/packed", "upto=")
        if upto in packed:
            return
        ids = [i for i in _committed_ids(spark, root, "batch_id=", after=max(packed, default=-1)) if i <= upto]
        rows = spark.read.parquet(*[f"{root}/batch_id={i}" for i in ids])
        rows.write.mode("overwrite").parquet(
            f"{root}/packed/upto={int(upto)}")

    def current(self, spark: SparkSession) -> DataFrame | None:
        return self._rows(spark, None)

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The rows of the batches before ``batch_id``, also when that batch is replayed."""
        return self._rows(spark, batch_id)

    def _rows(self, spark: SparkSession, end: int | None) -> DataFrame | None:
        root = self.folder(spark)
        if root is None:
            return None
        packed = [i for i in _committed_ids(spark, f"{root}/packed", "upto=") if end is None or i < end]
        ids = [i for i in _committed_ids(spark, root, "batch_id=", after=max(packed, default=-1)) if end is None or i < end]
        paths = [f"{root}/packed/upto={i}" for i in packed] + [f"{root}/batch_id={i}" for i in ids]
        return spark.read.parquet(*paths) if paths else None


class SnapshotReport(_Generations):
    """A ``key<TAB>value`` text report rewritten on each trigger.

    Each refresh is a new folder ``batch_id=N`` of part files in key order; the
    previous folder written by this same process is removed once the new one is
    complete, so a reader always finds a whole report.
    """

    def __init__(self, root: str, keys: list[str], value: str, label: str | None = None,
                 generation: int | None = None):
        super().__init__(root, generation)
        self.keys = keys
        self.value = value
        self.label = label
        self._written: list[str] = []

    def refresh(self, spark: SparkSession, rows: DataFrame, batch_id: int) -> None:
        path = f"{self.folder(spark)}/batch_id={int(batch_id)}"
        lines = report_lines(rows, self.keys, self.value, self.label)
        if self.label:  # reports with a label, such as seven weekdays, are short lists
            lines = lines.coalesce(1)
        lines.write.mode("overwrite").text(path)
        for old in self._written:
            if old != path:
                remove_own(spark, old)
        self._written = [path]

    def current_path(self, spark: SparkSession) -> str | None:
        root = self.folder(spark)
        ids = _committed_ids(spark, root, "batch_id=") if root else []
        return f"{root}/batch_id={ids[-1]}" if ids else None
