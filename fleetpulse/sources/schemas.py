"""Declared schemas of the report's ten input tables.

Every input is read with its schema rather than inferred, so a changed upstream
type fails at the scan instead of silently changing a result.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()

ACTIVITY = T.StructType(
    [
        T.StructField("driver_id", _L),
        T.StructField("driver_car_id", _L),
        T.StructField("company_id", _L),
        T.StructField("created_date_local", T.DateType()),
        T.StructField("has_order", _L),
        T.StructField("waiting_orders", _L),
        T.StructField("gmv_eur", T.DecimalType(18, 2)),
        T.StructField("finished_rides", _L),
        T.StructField("accepted_orders_tries", _L),
        T.StructField("client_cancelled_after_accepted_tries", _L),
        T.StructField("client_cancelled_after_arrived_tries", _L),
        T.StructField("client_cancelled_after_pickup_tries", _L),
        T.StructField("client_noshows_tries", _L),
        T.StructField("payment_booking_fails_tries", _L),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

ACTIVITY_HOURLY = T.StructType(
    [
        T.StructField("driver_id", _L),
        T.StructField("driver_car_id", _L),
        T.StructField("company_id", _L),
        T.StructField("created_hour_local", T.TimestampNTZType()),
        T.StructField("has_order", _L),
        T.StructField("waiting_orders", _L),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

CAR = T.StructType(
    [
        T.StructField("id", _L),
        T.StructField("reg_number", _S),
        T.StructField("company_id", _L),
    ]
)

DRIVER = T.StructType(
    [
        T.StructField("target_id", _L),
        T.StructField("company_id", _L),
        T.StructField("first_name", _S),
        T.StructField("last_name", _S),
        T.StructField("display_name", _S),
    ]
)

CAMPAIGN = T.StructType([T.StructField("id", _L), T.StructField("name", _S)])

ENROLLMENT = T.StructType(
    [
        T.StructField("id", _L),
        T.StructField("campaign_id", _L),
        T.StructField("target_id", _L),
        T.StructField("target_type", _S),
        T.StructField("start", T.TimestampNTZType()),
    ]
)

CALCULATION = T.StructType(
    [
        T.StructField("id", _L),
        T.StructField("period_enrollment_id", _L),
        T.StructField("condition_id", _L),
        T.StructField("bonus_id", _L),
        T.StructField("calculation_state", _S),
        T.StructField("calculated_at", T.TimestampType()),
    ]
)

BONUS_CONDITION = T.StructType([T.StructField("id", _L), T.StructField("bonus", _S)])

BONUS = T.StructType(
    [
        T.StructField("id", _L),
        T.StructField("state", _S),
        T.StructField("earning", _S),
    ]
)

ROSTER_RAW = T.StructType(
    [
        T.StructField("line_no", _L),
        T.StructField("raw_name", _S),
        T.StructField("raw_id", _S),
        T.StructField("raw_group", _S),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "activity": ACTIVITY,
    "activity_hourly": ACTIVITY_HOURLY,
    "car": CAR,
    "driver": DRIVER,
    "campaign": CAMPAIGN,
    "enrollment": ENROLLMENT,
    "calculation": CALCULATION,
    "bonus_condition": BONUS_CONDITION,
    "bonus": BONUS,
    "roster_raw": ROSTER_RAW,
}
