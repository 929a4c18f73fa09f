"""Fixed schemas of the raw inputs, used wherever a file must not be type-inferred."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TRIPS = T.StructType([
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("pickup_at", T.TimestampNTZType()),
    T.StructField("dropoff_at", T.TimestampNTZType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("pickup_zone_id", T.LongType()),
    T.StructField("dropoff_zone_id", T.LongType()),
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
])

RAW_TRIP_COLUMNS = [f.name for f in RAW_TRIPS.fields]

TAXI_ZONES = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("zone_name", T.StringType()),
    T.StructField("borough", T.StringType()),
    T.StructField("service_zone", T.StringType()),
    T.StructField("demand_tier", T.StringType()),
])

# One message of a keyed topic, as a Kafka source delivers it.
TOPIC_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

SHOP_CUSTOMERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
])

SHOP_ORDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("status", T.StringType()),
])

SHOP_PAYMENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("amount", T.IntegerType()),
])

# A landed trip event: the six message fields plus the landing time.
TRIP_EVENT_FIELDS = ["trip_id", "status", "zone", "passenger_count", "amount", "pickup_datetime"]

TRIP_EVENT = T.StructType([
    T.StructField("trip_id", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
])

SCHEMAS = {
    "taxi_trips_raw": RAW_TRIPS,
    "taxi_zones": TAXI_ZONES,
    "trip_messages": TOPIC_MESSAGES,
    "trip_arrivals_1": TOPIC_MESSAGES,
    "trip_arrivals_2": TOPIC_MESSAGES,
    "trip_arrivals_3": TOPIC_MESSAGES,
    "trip_arrivals_4": TOPIC_MESSAGES,
    "shop_customers": SHOP_CUSTOMERS,
    "shop_orders": SHOP_ORDERS,
    "shop_payments": SHOP_PAYMENTS,
}
