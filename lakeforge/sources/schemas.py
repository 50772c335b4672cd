"""Declared schemas of the landing feeds, as DDL text, so no job relies on inference."""

from __future__ import annotations

from pyspark.sql.types import StructType

RACING_SCHEMAS = {
    "circuits": "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
    "lat DOUBLE, lng DOUBLE, alt INT, url STRING",
    "constructors": "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
    "drivers": "driverId BIGINT, driverRef STRING, number INT, code STRING, "
    "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING",
    "races": "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, time STRING, url STRING",
    "results": "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, grid INT, "
    "position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, time STRING, "
    "milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, fastestLapSpeed STRING, "
    "statusId INT, file_date DATE",
    "qualifying": "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
    "position INT, q1 STRING, q2 STRING, q3 STRING, file_date DATE",
    "pit_stops": "raceId BIGINT, driverId BIGINT, stop INT, lap INT, time STRING, duration STRING, "
    "milliseconds INT, file_date DATE",
    "lap_times": "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT, "
    "file_date DATE",
}

SHOP_SCHEMAS = {
    "web_events": "device STRING, "
    "ecommerce STRUCT<purchase_revenue_in_usd: DOUBLE, total_item_quantity: BIGINT, unique_items: BIGINT>, "
    "event_name STRING, event_previous_timestamp BIGINT, event_timestamp BIGINT, "
    "geo STRUCT<city: STRING, state: STRING>, "
    "items ARRAY<STRUCT<coupon: STRING, item_id: STRING, item_name: STRING, item_revenue_in_usd: DOUBLE, "
    "price_in_usd: DOUBLE, quantity: BIGINT>>, "
    "traffic_source STRING, user_first_touch_timestamp BIGINT, user_id STRING",
    "customer_feed": "customer_id STRING, operation STRING, timestamp STRING, name STRING, email STRING, "
    "address STRING, city STRING, state STRING, zip_code STRING",
    "order_feed": "customer_id BIGINT, notifications STRING, order_id BIGINT, order_timestamp BIGINT",
    "order_status": "order_id BIGINT, order_status STRING, status_timestamp BIGINT",
}


SHARED_SCHEMAS = {
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING",
    "customer": "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING",
}


def schema_of(name: str) -> StructType:
    ddl = RACING_SCHEMAS.get(name) or SHOP_SCHEMAS.get(name) or SHARED_SCHEMAS[name]
    return StructType.fromDDL(ddl)
