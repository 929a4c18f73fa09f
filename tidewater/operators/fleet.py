"""What a fleet needs to know ahead: trips under way at the same time, and pickups to expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.cleaning import drop_duplicate_rows
from tidewater.operators.lookup import lookup_join

WEEK_HOURS = 7 * 24
#: So many trips weigh as much as the expectation from a zone's size and the week's usual course.
PRIOR_TRIPS = 10


def peak_trips_in_progress(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """The most trips under way at one moment per date and pickup borough, and when that was first reached.

    A trip counts from pickup until just before dropoff, on every date it touches; repeated
    rows count once. Starts and ends are summed up per moment before they are put in order,
    so a busy day is at most as long as it has seconds.
    """
    boroughs = zones.select(F.col("zone_id").alias("pickup_zone_id"), "borough")
    ridden = lookup_join(drop_duplicate_rows(trips.where("dropoff_at > pickup_at")), boroughs, "pickup_zone_id")
    last_date = F.expr("cast(dropoff_at - interval '0.000001' second as date)")
    days = ridden.select("borough", "pickup_at", "dropoff_at", F.explode(F.sequence(F.col("pickup_at").cast("date"), last_date)).alias("service_date"))
    midnight, next_midnight = (F.date_add("service_date", n).cast("timestamp_ntz") for n in (0, 1))
    changes = F.array(
        F.struct(F.greatest("pickup_at", midnight).alias("moment"), F.lit(1).alias("change")),
        F.struct(F.when(F.col("dropoff_at") < next_midnight, F.col("dropoff_at")).alias("moment"), F.lit(-1).alias("change")),
    )
    moments = days.select("service_date", "borough", F.inline(changes)).where("moment is not null").groupBy(
        "service_date", "borough", "moment").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("service_date", "borough").orderBy("moment")
    under_way = moments.withColumn("trips", F.sum("change").over(so_far))
    peak = under_way.groupBy("service_date", "borough").agg(F.min(F.struct((-F.col("trips")).alias("less"), "moment")).alias("peak"))
    return peak.select("service_date", "borough", (-F.col("peak.less")).alias("peak_trips"), F.col("peak.moment").alias("peak_at"))


def zone_demand_forecast(trips: DataFrame, zones: DataFrame, start: dt.date, weeks: int = 3) -> DataFrame:
    """Pickups to expect in every zone and hour of the week from ``start``, learnt from the weeks before.

    A zone's trips in the same hour of earlier weeks are few, so they are weighed against
    what the zone's size and the whole city's course of the week suggest. Also returns
    ``actual_trips`` and ``week_before``, the trips seven days earlier. Trips are counted in
    one pass, after which there is one row per zone and hour of the week.
    """
    day = F.date_diff(F.col("pickup_at").cast("date"), F.lit(start))
    hour = (F.pmod(day, F.lit(7)) * 24 + F.hour("pickup_at")).cast("int")
    counted = trips.where((day >= -7 * weeks) & (day < 7)).groupBy(F.col("pickup_zone_id").alias("zone_id"), hour.alias("hour")).agg(
        F.count_if(day >= 0).alias("actual_trips"), F.count_if(day < 0).alias("earlier"), F.count_if(day.between(-7, -1)).alias("week_before"))
    hours = zones.select("zone_id", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))).alias("hour"))
    rows = hours.join(counted, ["zone_id", "hour"], "left").fillna(0)
    of_zone, of_hour = (F.sum("earlier").over(Window.partitionBy(key)) for key in ("zone_id", "hour"))
    rows = rows.withColumns({"of_zone": of_zone, "of_hour": of_hour})
    # Every zone has each hour once, so the hours' sums of one zone add up to all trips.
    share = F.coalesce(F.try_divide("of_hour", F.sum("of_hour").over(Window.partitionBy("zone_id"))), F.lit(0.0))
    expected = F.col("of_zone") * share
    return rows.select(
        "zone_id", (F.lit(start).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))).alias("hour_start"), "actual_trips",
        (expected * (F.col("earlier") + PRIOR_TRIPS) / (expected + PRIOR_TRIPS) / weeks).alias("forecast_trips"), "week_before",
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Mean squared error of the forecast and of simply repeating the week before, in one row."""
    return forecast.agg(*[
        F.avg(F.pow(F.col("actual_trips") - F.col(guess), F.lit(2))).alias(name)
        for guess, name in (("forecast_trips", "forecast_error"), ("week_before", "repeated_week_error"))
    ])
