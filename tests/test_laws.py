"""Laws that tie the jobs' outputs together, checked on the dirty tables."""

import os

from pyspark.sql import functions as F

from tarmac.operators.traffic import airport_visits
from tarmac.plans import analytics, reports


def _one(df):
    return df.first()[0]


def test_traffic_laws(spark, odd):
    flights = spark.read.parquet(os.path.join(odd, "flight_records.parquet"))
    traffic = reports.airport_traffic(spark, odd)
    assert _one(traffic.agg(F.sum("n_flights"))) == airport_visits(flights).count()
    profile = reports.airport_delay_profile(spark, odd)
    joined = profile.join(traffic, "airport", "full")
    assert joined.where(F.col("n_departures") + F.col("n_arrivals") != F.col("n_flights")).count() == 0
    assert joined.where(F.col("n_flights").isNull() | F.col("n_departures").isNull()).count() == 0
    daily = reports.daily_airport_traffic(spark, odd).groupBy("airport").agg(
        F.sum("n_flights").alias("d"))
    dated_counts = (airport_visits(flights.where(F.col("flight_date").isNotNull()))
                    .groupBy("airport").count())
    assert daily.join(dated_counts, "airport", "full").where(
        F.col("d").isNull() | F.col("count").isNull() | (F.col("d") != F.col("count"))).count() == 0


def test_share_and_count_laws(spark, odd):
    shares = reports.carrier_route_share(spark, odd).groupBy("origin", "dest").agg(
        F.sum("share").alias("s"))
    assert shares.where(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0
    pop = reports.airport_popularity(spark, odd)
    assert abs(_one(pop.agg(F.sum("share"))) - 1.0) < 1e-9
    assert [r.rank for r in pop.orderBy("rank").collect()] == list(range(1, pop.count() + 1))
    total = spark.read.parquet(os.path.join(odd, "flight_records.parquet")).count()
    for r in reports.rejected_counts(spark, odd).collect():
        assert r.n_rejected + r.n_used == total
    audit = analytics.repeated_record_audit(spark, odd)
    assert _one(audit.agg(F.sum("n_rows"))) == total


def test_hop_laws(spark, odd):
    hops = analytics.min_hops_between_airports(spark, odd)
    flights = spark.read.parquet(os.path.join(odd, "flight_records.parquet"))
    edges = (flights.where((F.col("origin") != "") & (F.col("dest") != "")
                           & (F.col("origin") != F.col("dest")))
             .select("origin", "dest").distinct())
    ones = hops.where("hops = 1").select("origin", "dest")
    assert ones.exceptAll(edges).count() == 0 and edges.exceptAll(ones).count() == 0
    a, b = hops.alias("a"), hops.alias("b")
    via = (a.join(b, F.col("a.dest") == F.col("b.origin"))
           .where(F.col("a.origin") != F.col("b.dest"))
           .select(F.col("a.origin").alias("origin"), F.col("b.dest").alias("dest"),
                   (F.col("a.hops") + F.col("b.hops")).alias("bound")))
    broken = via.join(hops, ["origin", "dest"]).where(F.col("hops") > F.col("bound"))
    assert broken.count() == 0
