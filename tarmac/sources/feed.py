"""Topic messages: one comma-separated flight record per message.

A message carries (msg_id, topic, ts, line).  The topic names the positional
layout of the line (see ``tarmac.schema.LAYOUTS``).  A message may be
delivered more than once; copies share their msg_id and are identical, so
every reader counts each msg_id once.

Decoding is all JVM-side: the line is split on every comma (empty fields
kept), each layout position is read with ``get`` (null past the end) and
parsed with the strict rules of ``tarmac.functions.parsing``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.parsing import field_bad, parse_field, split_fields
from tarmac.schema import FEED_SCHEMA, FLIGHT_FIELDS, LAYOUTS
from tarmac.sinks.storage import is_file

FIELDS_COL = "_fields"


MAX_PARTITIONS = 1 << 16  # of one Kafka topic


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per msg_id (copies of a message are identical rows).

    Because copies are identical, anything computed from a message alone
    (its topic, decoded fields, bad-line flag) is identical too, so the jobs
    below filter and decode first, inside the scan stage, and de-duplicate
    only the narrow rows that remain: the shuffle carries typed fields or a
    few bad lines instead of every raw line.
    """
    return messages.dropDuplicates(["msg_id"])


def _field_text(topic: str, name: str) -> Column | None:
    layout = LAYOUTS[topic]
    if name not in layout:
        return None
    return F.get(F.col(FIELDS_COL), layout.index(name))


def _by_topic(values: dict[str, Column], default: Column) -> Column:
    """CASE topic WHEN t THEN values[t] ... ELSE default END."""
    expr = None
    for topic, value in values.items():
        cond = F.col("topic") == F.lit(topic)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return default if expr is None else expr.otherwise(default)


def decoded_columns() -> list[Column]:
    """Typed flight fields of a message, by its topic's layout."""
    cols = []
    for name, dtype in FLIGHT_FIELDS:
        per_topic = {}
        for topic in LAYOUTS:
            text = _field_text(topic, name)
            if text is not None:
                per_topic[topic] = parse_field(name, text)
        cols.append(_by_topic(per_topic, F.lit(None).cast(dtype)).alias(name))
    return cols


def bad_line() -> Column:
    """True when the line does not decode cleanly under its topic's layout.

    Bad means: an unknown topic, fewer fields than the layout, or a
    non-empty layout field that fails to parse.  Empty fields and extra
    trailing fields do not make a line bad.
    """
    n = F.size(F.col(FIELDS_COL))
    per_topic = {}
    for topic, layout in LAYOUTS.items():
        checks = [n < F.lit(len(layout))]
        checks += [field_bad(name, _field_text(topic, name)) for name in layout]
        per_topic[topic] = reduce(lambda a, b: a | b, checks)
    return _by_topic(per_topic, F.lit(True))


def with_fields(messages: DataFrame) -> DataFrame:
    return messages.withColumn(FIELDS_COL, split_fields("line"))


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode already distinct messages: keep columns, flight fields, n_fields, bad."""
    keep = keep if keep is not None else ["msg_id", "topic"]
    m = with_fields(messages)
    return m.select(*keep, *decoded_columns(),
                    F.size(F.col(FIELDS_COL)).cast("int").alias("n_fields"),
                    bad_line().alias("bad"))


def decode_flight_lines(messages: DataFrame) -> DataFrame:
    """One typed row per distinct message; bad fields become null."""
    out = decode_messages(messages).drop("bad")
    return distinct_messages(out)


def quarantine_bad_lines(messages: DataFrame) -> DataFrame:
    """Distinct messages whose line is bad, with the raw line and field count."""
    m = with_fields(messages)
    bad = m.where(bad_line()).select("msg_id", "topic", "line",
                                     F.size(F.col(FIELDS_COL)).cast("int").alias("n_fields"))
    return distinct_messages(bad)


def route_endpoints(messages: DataFrame, distinct: bool = False) -> DataFrame:
    """(origin, dest) text of route messages, verbatim; empty fields as null.

    With ``distinct``, each msg_id counts once (de-duplicated after the
    fields are cut out of the line).
    """
    routes = messages.where(F.col("topic") == "routes")
    f = split_fields("line")
    ends = routes.select(
        "msg_id",
        F.when(F.get(f, 0) != "", F.get(f, 0)).alias("origin"),
        F.when(F.get(f, 1) != "", F.get(f, 1)).alias("dest"))
    if distinct:
        ends = distinct_messages(ends)
    return ends.select("origin", "dest")


def read_flight_lines(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Headerless comma-separated flight lines in one layout, typed.

    Every line gives one row with the layout's fields (others null),
    n_fields and the bad-line flag, decoded by the same rules as messages.
    """
    lines = spark.read.text(path).select(F.lit(layout).alias("topic"), F.col("value").alias("line"))
    cols = [n for n, _ in FLIGHT_FIELDS if n in LAYOUTS[layout]]
    decoded = decode_messages(lines, keep=[])
    return decoded.select(*cols, "n_fields", "bad")


def kafka_messages(records: DataFrame, id_in_key: bool = False) -> DataFrame:
    """Kafka records as messages (msg_id, topic, ts, line).

    Records are told apart by where they stand in the topic: partition and offset
    make up a negative id.  Keys usually only choose the partition.  With
    ``id_in_key``, a numeric key is the publisher's message id instead, so that a
    message published twice counts once.
    """
    place = -(F.col("offset") * MAX_PARTITIONS + F.col("partition") + 1)
    named = F.when(F.lit(id_in_key), F.col("key").cast("string").try_cast("long"))
    return records.select(F.coalesce(named, place).alias("msg_id"),
                          F.col("topic"), F.col("timestamp").alias("ts"),
                          F.col("value").cast("string").alias("line"))


def read_text_stream(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Each line of the text files in a watched folder as a message of ``topic``.

    Text lines carry no id, so equal lines are different messages.
    """
    return spark.readStream.text(folder).select(F.lit(topic).alias("topic"), F.col("value").alias("line"))


def read_feed_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                     options: dict[str, str] | None = None, id_in_key: bool = False) -> DataFrame:
    """Messages as an unbounded stream of (msg_id, topic, ts, line).

    ``fmt="parquet"`` (or ``"json"``) watches a folder of message files; a
    single file is read by watching its folder with a name filter.
    ``fmt="kafka"`` subscribes to topics from the earliest offset: the value
    is the line; see ``kafka_messages``.  The Kafka connector
    is not bundled with Spark; its package must be on the classpath.
    """
    options = dict(options or {})
    if fmt == "kafka":
        options.setdefault("startingOffsets", "earliest")
        raw = spark.readStream.format("kafka").options(**options).load()
        return kafka_messages(raw, id_in_key)
    reader = spark.readStream.schema(FEED_SCHEMA).options(**options)
    path = source.rstrip("/")
    if is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.format(fmt).load(path)
