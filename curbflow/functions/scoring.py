"""Lookup tables and rules behind the congestion impact score and the fine estimate."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbflow.functions.timeparse import PEAK_HOURS

# Congestion weight of each vehicle class; classes not listed weigh DEFAULT_VEHICLE_WEIGHT.
VEHICLE_WEIGHTS = {
    "TANKER": 3.0,
    "BUS": 2.5,
    "TRUCK": 2.5,
    "LGV": 2.0,
    "HGV": 2.0,
    "MINI TRUCK": 2.0,
    "MAXI-CAB": 1.8,
    "PASSENGER AUTO": 1.5,
    "GOODS AUTO": 1.5,
    "AUTO": 1.5,
    "CAR": 1.0,
    "MOPED": 0.6,
    "SCOOTER": 0.5,
    "MOTOR CYCLE": 0.5,
    "CYCLE": 0.3,
}
DEFAULT_VEHICLE_WEIGHT = 1.0

# Scheduled fine in rupees per offence key; a ticket carries the largest matched fine, at least DEFAULT.
FINE_SCHEDULE = {
    "NO PARKING": 500,
    "WRONG PARKING": 500,
    "PARKING NEAR ROAD CROSSING": 1000,
    "PARKING IN A MAIN ROAD": 750,
    "PARKING NEAR JUNCTION": 1000,
    "PARKING ON FOOTPATH": 500,
    "DEFAULT": 500,
}


def vehicle_weight(vehicle: Column, weights: dict[str, float] | None = None,
                   default: float = DEFAULT_VEHICLE_WEIGHT) -> Column:
    """Exact lookup of a normalised vehicle class in the weight table."""
    table = weights or VEHICLE_WEIGHTS
    lookup = F.create_map(*chain.from_iterable((F.lit(k), F.lit(float(v))) for k, v in table.items()))
    return F.coalesce(F.try_element_at(lookup, vehicle), F.lit(float(default)))


def proximity_score(near_junction: Column, near_crossing: Column, main_road: Column) -> Column:
    """First match: junction and crossing 1.0; junction 0.8; crossing 0.6; main road 0.5; else 0.3."""
    return (
        F.when((near_junction == 1) & (near_crossing == 1), F.lit(1.0))
        .when(near_junction == 1, F.lit(0.8))
        .when(near_crossing == 1, F.lit(0.6))
        .when(main_road == 1, F.lit(0.5))
        .otherwise(F.lit(0.3))
    )


def time_multiplier(hour: Column, weekend: Column) -> Column:
    """Peak hours 1.5; 6-7 and 21 1.2; 22-5 0.6; other or null hours 1.0; times 0.85 at weekends."""
    base = (
        F.when(hour.isNull(), F.lit(1.0))
        .when(hour.isin(*PEAK_HOURS), F.lit(1.5))
        .when(hour.isin(6, 7, 21), F.lit(1.2))
        .when((hour < 6) | (hour >= 22), F.lit(0.6))
        .otherwise(F.lit(1.0))
    )
    return base * F.when(F.coalesce(weekend, F.lit(0)) == 1, F.lit(0.85)).otherwise(F.lit(1.0))


def fine_amount(offences: Column, schedule: dict[str, int] | None = None) -> Column:
    """Largest scheduled fine whose key is a substring of any upper-cased, stripped offence; at least DEFAULT."""
    table = schedule or FINE_SCHEDULE
    default = int(table.get("DEFAULT", 500))
    keys = F.transform(offences, lambda x: F.regexp_replace(F.upper(x), r"^\s+|\s+$", ""))
    def contains(key: str):
        return lambda x: x.contains(key)

    matched = [
        F.when(F.exists(keys, contains(k)), F.lit(int(v))).otherwise(F.lit(default))
        for k, v in table.items()
    ]
    return F.greatest(F.lit(default), *matched).cast("long")
