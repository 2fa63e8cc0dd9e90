"""Command line: ``python -m tarmac <job> --input IN --output OUT [options]``.

Inputs are Parquet tables (a file or folder) unless a job says otherwise;
archives may also be a folder tree ``<root>/<year>/<file>.zip``.  Streaming
jobs watch a folder of message files (or a Kafka topic with ``--kafka``) and
refresh every 10 seconds until stopped; ``--once`` processes what is there
and exits.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import all_present, day_name
from tarmac.operators import delays, ranking, traffic
from tarmac.operators import itineraries as itin
from tarmac.operators import legs as leg_ops
from tarmac.operators import model as delay_model
from tarmac.plans import archives as archive_plans
from tarmac.plans import incremental, refresh
from tarmac.schema import BEST_LEG_KEY, MEAN_DELAY_ANALYSES
from tarmac.session import build_session
from tarmac.sinks.storage import materialize
from tarmac.sinks.tables import write_keyed_table
from tarmac.sinks.text import delay_lines, publish_flights, write_flights, write_lines, write_report
from tarmac.sources import archives, feed
from tarmac.streaming import jobs, watches


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _archives(spark: SparkSession, path: str, years) -> DataFrame:
    return archive_plans.load_archive_files(spark, path, years)


# --- batch jobs -------------------------------------------------------------------

def run_archive_ingest(spark, a):
    files = _archives(spark, a.input, a.years)
    flights = archive_plans.ingest(files)
    flights.write.mode("overwrite").partitionBy("year").parquet(a.output)
    skipped = archives.unreadable_files(files)
    skipped.write.mode("overwrite").text(a.skipped or a.output.rstrip("/") + "_skipped")


def run_routes_extract(spark, a):
    routes = archive_plans.routes(_archives(spark, a.input, a.years))
    write_flights(routes, a.output, "routes")


def run_legs_extract(spark, a):
    files = _archives(spark, a.input, [a.year])
    legs = archives.typed_legs(archives.archive_rows(files, archive_plans.LEG_HEADERS))
    write_flights(legs, a.output, "legs")


def run_legs_publish(spark, a):
    values = archive_plans.leg_messages(_archives(spark, a.input, [a.year]))
    if a.kafka:
        (values.write.format("kafka").option("kafka.bootstrap.servers", a.kafka)
         .option("topic", a.topic).option("kafka.acks", "all").save())
    else:
        values.write.mode("append").text(a.output)


def run_write_flights(spark, a):
    write_flights(_read(spark, a.input), a.output, a.layout)


def run_publish_flights(spark, a):
    if a.kafka:
        publish_flights(_read(spark, a.input), a.layout, "kafka",
                        {"kafka.bootstrap.servers": a.kafka, "topic": a.topic})
    else:
        publish_flights(_read(spark, a.input), a.layout, "text", path=a.output)


def run_delay_lines_extract(spark, a):
    write_lines(delay_lines(_read(spark, a.input)), a.output)


def run_decode_lines(spark, a):
    decoded = feed.decode_messages(_read(spark, a.input), keep=["msg_id", "topic", "ts", "line"])
    decoded = feed.distinct_messages(decoded)
    decoded.where(~F.col("bad")).drop("bad", "line").write.mode("overwrite").parquet(a.output)
    (decoded.where(F.col("bad")).select("msg_id", "topic", "line", "n_fields")
     .write.mode("overwrite").parquet(a.quarantine or a.output.rstrip("/") + "_quarantine"))


def run_airport_traffic(spark, a):
    write_report(traffic.airport_traffic(_read(spark, a.input)), a.output, ["airport"], "n_flights")


def run_traffic_from_routes(spark, a):
    routes = feed.route_endpoints(_read(spark, a.input), distinct=True)
    write_report(traffic.airport_traffic(routes), a.output, ["airport"], "n_flights")


def run_airport_popularity(spark, a):
    ranked = traffic.airport_popularity(_read(spark, a.input))
    ranked.orderBy("rank").select(
        F.concat_ws("\t", "airport", F.col("n_flights").cast("string")).alias("line")
    ).coalesce(1).write.mode("overwrite").text(a.output)


def _mean_job(name):
    keys, measure = next((k, m) for n, k, m in MEAN_DELAY_ANALYSES if n == name)

    def run(spark, a):
        obs = Observation(f"{name}_rejected")
        flights = _read(spark, a.input).observe(
            obs, F.count_if(~all_present(keys + [measure])).alias("n_rejected"))
        means = delays.mean_delay(flights, keys, measure)
        if name == "weekday_arrival_delay":
            lines = means.orderBy("day_of_week").select(F.concat(
                day_name("day_of_week"), F.lit("\t"), F.col("avg_delay").cast("string")).alias("l"))
            lines.write.mode("overwrite").text(a.output)
        else:
            if a.table:
                write_keyed_table(means, a.table, keys)
                means = spark.read.parquet(a.table)
            write_report(means, a.output, keys, "avg_delay")
        print(f"{name}: {obs.get['n_rejected']} rejected rows", file=sys.stderr)
    return run


def run_best_legs(spark, a):
    best = leg_ops.best_legs(_read(spark, a.input))
    table = a.table or a.output.rstrip("/") + "_table"
    write_keyed_table(best, table, BEST_LEG_KEY)
    stored = spark.read.parquet(table)
    text = stored.select(*BEST_LEG_KEY, F.concat_ws(
        ",", F.format_string("%04d", "crs_dep_time"), "carrier", "flight_num",
        F.col("arr_delay").cast("string")).alias("leg"))
    write_report(text, a.output, BEST_LEG_KEY, "leg")


def run_itinerary_lookup(spark, a):
    requests = _read(spark, a.requests)
    best = itin.best_legs_for_requests(_read(spark, a.input), requests)
    itin.find_itineraries(best, requests).write.mode("overwrite").parquet(a.output)


def run_archive_to_itineraries(spark, a):
    files = _archives(spark, a.input, [a.year])
    table = a.table or a.output.rstrip("/") + "_best_legs"
    write_keyed_table(archive_plans.archive_best_legs(files), table, BEST_LEG_KEY)
    answers = itin.find_itineraries(spark.read.parquet(table), _read(spark, a.requests))
    answers.select(*archive_plans.ARCHIVE_ITINERARY_COLUMNS).write.mode("overwrite").parquet(a.output)


def run_live_itinerary_lookup(spark, a):
    from tarmac.streaming.tables import ChangeLogTable
    requests = _read(spark, a.requests)
    best = ChangeLogTable(a.input, BEST_LEG_KEY).current(spark, itin.needed_leg_keys(requests))
    if best is None:
        raise SystemExit(f"the best-leg stream has not written to {a.input} yet")
    answers = itin.find_itineraries(materialize(spark, best, "live-legs"), requests)
    answers.write.mode("overwrite").parquet(a.output)


def run_rank(spark, a):
    fn = {"origin-carriers": ranking.rank_origin_carriers,
          "origin-destinations": ranking.rank_origin_destinations,
          "route-carriers": ranking.rank_route_carriers}[a.by]
    fn(_read(spark, a.input), a.k).write.mode("overwrite").parquet(a.output)


def run_delay_tables_refresh(spark, a):
    refresh.refresh_delay_tables(spark, _read(spark, a.input), a.output).show(truncate=False)


def run_merge(kind):
    def run(spark, a):
        make = incremental.best_leg_merge if kind == "best_legs" else incremental.route_mean_merge
        n = make(a.output).run(spark, _read(spark, a.input), a.days_per_commit, until=a.until)
        print(f"{n} commits", file=sys.stderr)
    return run


def run_arrival_delay_model(spark, a):
    rows = delay_model.model_rows(_read(spark, a.input))
    train_rows, test_rows = delay_model.split_by_date(rows, a.last_training_day)
    fitted = delay_model.train(train_rows)
    fitted.write().overwrite().save(a.model)
    delay_model.score(fitted, test_rows).write.mode("overwrite").parquet(a.output)


def plan_jobs() -> dict:
    """Every job function ``(spark, data_dir) -> DataFrame`` in ``tarmac.plans``."""
    import inspect

    from tarmac.plans import analytics, comparison, feed as feed_plans, incremental as inc, itineraries
    from tarmac.plans import refresh as ref, reports, streams, timetable
    found = {}
    for module in (reports, itineraries, feed_plans, archive_plans, streams, analytics, inc, ref,
                   comparison, timetable):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "data_dir"]):
                found[name] = fn
    return found


def run_query(spark, a):
    jobs_by_name = plan_jobs()
    if a.name not in jobs_by_name:
        raise SystemExit(f"unknown job {a.name!r}; one of: {', '.join(sorted(jobs_by_name))}")
    jobs_by_name[a.name](spark, a.input).write.mode("overwrite").parquet(a.output)


# --- streaming jobs ------------------------------------------------------------------

STREAM_JOBS = {
    "stream-top-airports": jobs.start_top_airports,
    "stream-airport-traffic": jobs.start_airport_traffic,
    "stream-weekday-arrival-delay": jobs.start_weekday_arrival_delay,
    "stream-origin-carrier-departure-delay": jobs.start_origin_carrier_departure_delay,
    "stream-route-departure-delay": jobs.start_route_departure_delay,
    "stream-route-carrier-arrival-delay": jobs.start_route_carrier_arrival_delay,
    "stream-best-legs": jobs.start_best_legs,
    "stream-ingest": jobs.start_ingest,
    "stream-line-rejects": jobs.start_line_rejects,
    "stream-best-leg-changes": jobs.start_best_leg_changes,
    "stream-hourly-traffic": watches.start_hourly_traffic,
    "stream-silent-routes": watches.start_silent_routes,
    "stream-feed-bursts": watches.start_feed_bursts,
    "stream-matched-messages": watches.start_matched_messages,
}


def _stream(start):
    def run(spark, a):
        if a.kafka:
            messages = feed.read_feed_stream(spark, a.input, "kafka", {
                "kafka.bootstrap.servers": a.kafka, "subscribe": a.topic}, a.id_in_key)
        else:
            messages = feed.read_feed_stream(spark, a.input)
        out = jobs.StreamOutput(table=a.output, checkpoint=a.checkpoint, report=a.report,
                                extra={"quarantine": a.quarantine or a.output.rstrip("/") + "_quarantine",
                                       **{name: f"{a.output.rstrip('/')}_{name}" for name in ("late", "open", "watched")}})
        trigger = {"availableNow": True} if a.once else None
        query = start(spark, messages, out, trigger=trigger)
        query.awaitTermination()
    return run


BATCH_JOBS = {
    "archive-ingest": run_archive_ingest,
    "routes-extract": run_routes_extract,
    "legs-extract": run_legs_extract,
    "legs-publish": run_legs_publish,
    "delay-lines-extract": run_delay_lines_extract,
    "write-flights": run_write_flights,
    "publish-flights": run_publish_flights,
    "decode-lines": run_decode_lines,
    "airport-traffic": run_airport_traffic,
    "airport-traffic-from-routes": run_traffic_from_routes,
    "airport-popularity": run_airport_popularity,
    "best-legs": run_best_legs,
    "itinerary-lookup": run_itinerary_lookup,
    "archive-to-itineraries": run_archive_to_itineraries,
    "live-itinerary-lookup": run_live_itinerary_lookup,
    "rank": run_rank,
    "delay-tables-refresh": run_delay_tables_refresh,
    "best-legs-merge": run_merge("best_legs"),
    "route-means-merge": run_merge("route_means"),
    "arrival-delay-model": run_arrival_delay_model,
    "query": run_query,
}
for _name, _keys, _measure in MEAN_DELAY_ANALYSES:
    BATCH_JOBS[_name.replace("_", "-")] = _mean_job(_name)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m tarmac", description=__doc__.splitlines()[0])
    p.add_argument("job", choices=sorted(list(BATCH_JOBS) + list(STREAM_JOBS)))
    p.add_argument("--input", required=True, help="input table, archive root or message folder")
    p.add_argument("--output", required=True, help="output location")
    p.add_argument("--requests", help="trip-request table")
    p.add_argument("--name", help="job to run with 'query' (a function of tarmac.plans)")
    p.add_argument("--table", help="where to store the keyed table")
    p.add_argument("--skipped", help="where to list unreadable archives")
    p.add_argument("--quarantine", help="where to write messages that do not decode")
    p.add_argument("--report", help="folder of the refreshed text report (streams)")
    p.add_argument("--checkpoint", help="streaming checkpoint folder")
    p.add_argument("--years", type=int, nargs="*", help="archive year folders to read")
    p.add_argument("--year", type=int, default=2008, help="archive year of the legs")
    p.add_argument("--layout", default="extract", choices=["routes", "legs", "delays", "extract"],
                   help="line layout for write-flights and publish-flights")
    p.add_argument("--by", default="origin-carriers",
                   choices=["origin-carriers", "origin-destinations", "route-carriers"])
    p.add_argument("--k", type=int, default=None)
    p.add_argument("--days-per-commit", type=int, default=1)
    p.add_argument("--until", help="first load day (yyyy-MM-dd) not yet complete; merges stop before it")
    p.add_argument("--model", help="where to save the trained model")
    p.add_argument("--last-training-day", default="2008-09-30")
    p.add_argument("--kafka", help="Kafka bootstrap servers (streams and legs-publish)")
    p.add_argument("--topic", default="legs", help="Kafka topic")
    p.add_argument("--id-in-key", action="store_true", help="Kafka keys are message ids; equal ones count once")
    p.add_argument("--once", action="store_true", help="process available messages and stop")
    p.add_argument("--master", help="Spark master (default: from spark-submit)")
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = build_session(f"tarmac {args.job}", master=args.master)
    if args.job in STREAM_JOBS:
        if not args.checkpoint:
            raise SystemExit("--checkpoint is required for streaming jobs")
        _stream(STREAM_JOBS[args.job])(spark, args)
    else:
        BATCH_JOBS[args.job](spark, args)
    return 0


__all__ = ["main", "parser"]
