"""How trips follow one another: waits for the next passenger, shared rides, busy spells, taxis needed, travel times.

Each question compares trips in time at one place. Where counts are enough, trips are first reduced
to counts for each place and instant, which also takes care of busy zones and repeated records. Windows
then run over one place and day; what crosses midnight is carried by a small table of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.functions import timeparts
from fareflow.plans.trips import CLEAN_TRIPS_SQL, IDENTITY, load_trips
from fareflow.session import ensure_checkpoint_dir

SHARE_MINUTES = 5
SPELL_GAP_MINUTES = 30
#: Chains of routes are shorter than this; their length is kept in the low digits of their time.
MOST_ROUTES = 1 << 16


def _event(place: str, at: str, **values: Column | int | bool) -> Column:
    named = [(v if isinstance(v, Column) else F.lit(v)).alias(k) for k, v in values.items()]
    return F.struct(F.col(place).alias("place"), F.col(at).alias("at"), *named)


def _minutes(n: float) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(n * 60))


def next_pickup_waits(trips: DataFrame) -> DataFrame:
    """For each trip the next pickup where it ended, at or after its dropoff, and the minutes until then.

    Trips that end at or before their pickup are left out on both sides. Both values are NULL
    where no pickup follows, however long one looks ahead.
    """
    rides = trips.where("dropoff_datetime > pickup_datetime")
    both = F.array(_event("pickup_location_id", "pickup_datetime", pickup=True), _event("dropoff_location_id", "dropoff_datetime", pickup=False))
    events = rides.select(*IDENTITY, F.explode(both).alias("e")).select(
        *[F.when(~F.col("e.pickup"), F.col(c)).alias(c) for c in IDENTITY], "e.*", timeparts.calendar_date("e.at").alias("day"))
    picked_up = F.when(F.col("pickup"), F.col("at"))
    # Both windows run from the latest instant back: a minimum over the rows so far is carried from row to
    # row, while one over the rows still to come would be taken anew for each.
    later_days = Window.partitionBy("place").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("place", "day").agg(F.min(picked_up).alias("first")).select("place", "day", F.min("first").over(later_days).alias("later"))
    # Of equal instants pickups come first, so that they count for the dropoffs.
    from_here = Window.partitionBy("place", "day").orderBy(F.desc("at"), F.desc("pickup")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dropoffs = events.withColumn("same_day", F.min(picked_up).over(from_here)).where("not pickup").join(days, ["place", "day"])
    found = dropoffs.withColumn("next_pickup", F.coalesce("same_day", "later"))
    return found.select(*IDENTITY, "next_pickup", timeparts.minutes_between("at", "next_pickup").alias("wait_minutes"))


def run_next_pickup_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    return next_pickup_waits(load_trips(spark, data_dir))


NEXT_PICKUP_WAITS_SQL = CLEAN_TRIPS_SQL + """
, rides AS (SELECT * FROM trips WHERE dropoff_datetime > pickup_datetime)
, pickups AS (SELECT DISTINCT pickup_location_id AS place, pickup_datetime AS next_pickup FROM rides)
SELECT source_file, source_row, next_pickup,
       CAST(epoch_us(next_pickup) - epoch_us(dropoff_datetime) AS DOUBLE) / 1000000.0 / 60.0 AS wait_minutes
FROM rides ASOF LEFT JOIN pickups ON dropoff_location_id = place AND dropoff_datetime <= next_pickup
"""


def shareable_trips(trips: DataFrame, minutes: float = SHARE_MINUTES) -> DataFrame:
    """For each trip the number of others on its route picked up at most so many minutes apart; copies of a record are one trip.

    Trips are counted up to the end of the time around each pickup and up to just before its start.
    Both counts grow from row to row, so a busy route takes no more time or memory for each trip than others.
    """
    route = ["pickup_location_id", "dropoff_location_id"]
    records = trips.select(*IDENTITY, *route, F.col("pickup_datetime").alias("at")).distinct().dropna(subset=[*route, "at"])
    near_midnight = F.array_distinct(F.transform(F.array(F.col("at"), F.col("at") - _minutes(minutes), F.col("at") + _minutes(minutes)), timeparts.calendar_date))
    # Trips near midnight also count for the day next to theirs.
    by_day = records.withColumn("day", F.explode(near_midnight))
    seconds = int(minutes * 60)

    def count_up_to(end: str) -> Column:
        return F.expr(f"COUNT(*) OVER (PARTITION BY {', '.join(route)}, day ORDER BY at RANGE BETWEEN UNBOUNDED PRECEDING AND {end})")
    # Times are whole microseconds, so one more than the span leaves out only trips further away.
    around = count_up_to(f"INTERVAL '{seconds}' SECOND FOLLOWING") - count_up_to(f"INTERVAL '{seconds}.000001' SECOND PRECEDING")
    return by_day.withColumn("around", around).where(F.col("day") == timeparts.calendar_date("at")).select(*IDENTITY, (F.col("around") - 1).alias("num_partners"))


def run_shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return shareable_trips(load_trips(spark, data_dir))


SHAREABLE_TRIPS_SQL = CLEAN_TRIPS_SQL + """
, records AS (SELECT DISTINCT source_file, source_row, pickup_location_id AS p, dropoff_location_id AS d, pickup_datetime AS moment FROM trips)
SELECT a.source_file, a.source_row, COUNT(*) - 1 AS num_partners
FROM records a JOIN records b ON a.p = b.p AND a.d = b.d
  AND b.moment BETWEEN a.moment - INTERVAL 5 MINUTE AND a.moment + INTERVAL 5 MINUTE
GROUP BY 1, 2
"""


def _joined_spells(spells: DataFrame, keys: list[str], gap: Column) -> DataFrame:
    """Neighbouring (first, last, n) rows of each key whose pause is at most the gap, put together."""
    order = Window.partitionBy(*keys).orderBy("first")
    fresh = F.coalesce(F.col("first") > F.lag("last").over(order) + gap, F.lit(True)).cast("int")
    return (spells.withColumn("fresh", fresh).withColumn("spell", F.sum("fresh").over(order)).groupBy(*keys, "spell")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")).drop("spell"))


def zone_busy_spells(trips: DataFrame, gap_minutes: float = SPELL_GAP_MINUTES) -> DataFrame:
    """Spells in which each pickup at a location came at most the gap after the one before, and the quiet minutes after each.

    Spells are found within days first; the few that a location has in a day are then joined over midnights.
    """
    gap = _minutes(gap_minutes)
    at = F.col("pickup_datetime")
    instants = trips.groupBy("pickup_location_id", at.alias("first")).agg(F.count("*").alias("n")).select(
        "pickup_location_id", timeparts.calendar_date("first").alias("day"), "first", F.col("first").alias("last"), "n")
    spells = _joined_spells(_joined_spells(instants, ["pickup_location_id", "day"], gap).drop("day"), ["pickup_location_id"], gap)
    following = F.lead("first").over(Window.partitionBy("pickup_location_id").orderBy("first"))
    return spells.select("pickup_location_id", F.col("first").alias("spell_start"), F.col("last").alias("spell_end"), F.col("n").alias("num_trips"),
                         timeparts.minutes_between("last", following).alias("quiet_minutes"))


def run_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_busy_spells(load_trips(spark, data_dir))


ZONE_BUSY_SPELLS_SQL = CLEAN_TRIPS_SQL + """
, paused AS (
  SELECT pickup_location_id, pickup_datetime AS moment,
         COALESCE(moment > LAG(moment) OVER (PARTITION BY pickup_location_id ORDER BY moment) + INTERVAL 30 MINUTE, TRUE) AS fresh
  FROM trips
), numbered AS (
  SELECT *, SUM(CAST(fresh AS INTEGER)) OVER (PARTITION BY pickup_location_id ORDER BY moment) AS spell FROM paused
), spells AS (
  SELECT pickup_location_id, MIN(moment) AS spell_start, MAX(moment) AS spell_end, COUNT(*) AS num_trips FROM numbered GROUP BY pickup_location_id, spell
)
SELECT *, CAST(epoch_us(LEAD(spell_start) OVER (PARTITION BY pickup_location_id ORDER BY spell_start)) - epoch_us(spell_end) AS DOUBLE)
          / 1000000.0 / 60.0 AS quiet_minutes
FROM spells
"""


def taxis_needed_per_zone(trips: DataFrame) -> DataFrame:
    """Per date and location the fewest taxis that must stand there at midnight, and how many stand there at the end.

    A trip takes a taxi where it starts and leaves it where it ends, each on its own date; a taxi
    can serve a pickup at the instant it is left. Copies of a record are one trip.
    """
    rides = trips.where("dropoff_datetime > pickup_datetime").select(
        *IDENTITY, "pickup_location_id", "dropoff_location_id", "pickup_datetime", "dropoff_datetime").distinct()
    events = F.array(_event("pickup_location_id", "pickup_datetime", change=-1), _event("dropoff_location_id", "dropoff_datetime", change=1))
    changes = (rides.select(F.explode(events).alias("e")).groupBy("e.place", "e.at").agg(F.sum("e.change").alias("change"))
               .withColumn("trip_date", timeparts.calendar_date("at")))
    standing = F.sum("change").over(Window.partitionBy("trip_date", "place").orderBy("at"))
    needed = F.greatest(F.lit(0).cast("long"), -F.min("standing"))
    return changes.withColumn("standing", standing).groupBy("trip_date", F.col("place").alias("location_id")).agg(
        needed.alias("taxis_needed"), (needed + F.sum("change")).alias("taxis_left"))


def run_taxis_needed_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxis_needed_per_zone(load_trips(spark, data_dir))


TAXIS_NEEDED_PER_ZONE_SQL = CLEAN_TRIPS_SQL + """
, rides AS (
  SELECT DISTINCT source_file, source_row, pickup_location_id, dropoff_location_id, pickup_datetime, dropoff_datetime
  FROM trips WHERE dropoff_datetime > pickup_datetime
), changes AS (
  SELECT pickup_location_id AS location_id, pickup_datetime AS moment, -1 AS change FROM rides
  UNION ALL SELECT dropoff_location_id, dropoff_datetime, 1 FROM rides
), standing AS (
  SELECT *, CAST(moment AS DATE) AS trip_date,
         SUM(change) OVER (PARTITION BY location_id, CAST(moment AS DATE) ORDER BY moment) AS standing
  FROM changes
)
SELECT trip_date, location_id, CAST(GREATEST(0, -MIN(standing)) AS BIGINT) AS taxis_needed,
       CAST(GREATEST(0, -MIN(standing)) + SUM(change) AS BIGINT) AS taxis_left
FROM standing GROUP BY 1, 2
"""


def route_times(trips: DataFrame) -> DataFrame:
    """(start, end, micros): for each pair of different locations the shortest duration that half of its trips don't exceed."""
    route = ["start", "end"]
    micros = (timeparts.seconds_between("pickup_datetime", "dropoff_datetime") * 1_000_000).cast("long")
    counts = (trips.where("dropoff_datetime > pickup_datetime and pickup_location_id <> dropoff_location_id")
              .groupBy(F.col("pickup_location_id").alias("start"), F.col("dropoff_location_id").alias("end"), micros.alias("micros"))
              .agg(F.count("*").alias("n")))
    upto, every = F.sum("n").over(Window.partitionBy(*route).orderBy("micros")), F.sum("n").over(Window.partitionBy(*route))
    return counts.withColumn("half", 2 * upto >= every).where("half").groupBy(*route).agg(F.min("micros").alias("micros"))


def zone_travel_times(trips: DataFrame) -> DataFrame:
    """Least travel time between all locations that chains of routes connect, with the fewest routes that reach it.

    Each turn joins the best chains so far end to end, which doubles their length, until none gets
    better. The table of chains has at most one row for each pair of locations, however many trips there are.
    """
    ensure_checkpoint_dir(trips.sparkSession)
    direct = route_times(trips).checkpoint()
    # Time and number of routes in one number: the smallest is the fastest chain, and the shortest of these.
    best, mark = direct.select("start", "end", (F.col("micros") * MOST_ROUTES + 1).alias("cost")), None
    while True:
        second = best.select(F.col("start").alias("end"), F.col("end").alias("far"), F.col("cost").alias("more"))
        chained = best.join(second, "end").where("start <> far").select("start", F.col("far").alias("end"), (F.col("cost") + F.col("more")).alias("cost"))
        best = best.unionByName(chained).groupBy("start", "end").agg(F.min("cost").alias("cost")).checkpoint()
        seen = best.agg(F.count("*"), F.sum(F.col("cost").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen

    def minutes(micros: Column) -> Column:
        return micros.cast("double") / 1_000_000.0 / 60.0
    return best.join(direct, ["start", "end"], "left").select(
        F.col("start").alias("from_location_id"), F.col("end").alias("to_location_id"),
        minutes(F.expr(f"cost div {MOST_ROUTES}")).alias("travel_minutes"), (F.col("cost") % MOST_ROUTES).cast("int").alias("num_routes"),
        minutes(F.col("micros")).alias("direct_minutes"))


def run_zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_travel_times(load_trips(spark, data_dir))
