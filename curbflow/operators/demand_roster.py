"""Patrol shifts planned from the tickets to be expected.

A shift's forecast is the median of the same weekday's tickets in the weeks before. The median keeps
single dates with several times the usual volume from raising the forecast of the weeks after them.
A junction's forecast, by which a shift's junctions are chosen, is the mean of its daily tickets in
that shift, half of it taken from the same weekday alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.operators.planning import SHIFTS

WEEKS = 8  # of history
OFFICERS = 61  # of one week; each shift has at least one
LEAST_FORECAST = 0.1


def shift_of(hour: Column) -> Column:
    """Index of the shift in SHIFTS that covers a local hour."""
    return F.when(hour.between(6, 13), 0).when(hour.between(14, 21), 1).otherwise(2)


def assign_officers(shifts: DataFrame, officers: int = OFFICERS) -> DataFrame:
    """Add officer_count: one for each shift of a week, the others in proportion to predicted_tickets by largest remainder."""
    week = Window.partitionBy("week")
    spare = officers - F.count(F.lit(1)).over(week)
    shifts = shifts.withColumn("_quota", spare * F.col("predicted_tickets") / F.sum("predicted_tickets").over(week)).withColumn("_spare", spare)
    remainder = F.row_number().over(week.orderBy((F.col("_quota") - F.floor("_quota")).desc(), "date", "shift"))
    left = F.col("_spare") - F.sum(F.floor("_quota")).over(week)
    return shifts.withColumn("officer_count", (1 + F.floor("_quota") + F.when(remainder <= left, 1).otherwise(0)).cast("int")).drop("_quota", "_spare")


def demand_roster(tickets: DataFrame) -> DataFrame:
    """Two weeks of shifts for ``tickets`` (junction_name, date, hour): the last one, as it would have been planned, and the next.

    Each week is planned from earlier dates only, so the last one shows how good the forecast is.
    The planned shifts and their past dates are a few thousand rows, whatever the number of tickets.
    """
    counts = tickets.groupBy("junction_name", "date", shift_of(F.col("hour")).alias("shift")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    totals = counts.groupBy("date", "shift").agg(F.sum("n").alias("tickets"))
    bounds = counts.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("last is not null")
    planned = (bounds.withColumn("week", F.explode(F.array(F.date_sub("last", 6), F.date_add("last", 1))))
               .withColumn("date", F.explode(F.sequence("week", F.date_add("week", 6))))
               .withColumn("shift", F.explode(F.sequence(F.lit(0), F.lit(len(SHIFTS) - 1)))))
    history = (planned.withColumn("past", F.explode(F.sequence(F.date_sub("week", 7 * WEEKS), F.date_sub("week", 1)))).where("past >= first")
               .withColumn("same_weekday", F.weekday("past") == F.weekday("date")).select("date", "shift", "past", "same_weekday"))

    past = totals.select(F.col("date").alias("past"), "shift", "tickets")
    forecast = (history.where("same_weekday").join(past, ["past", "shift"], "left").groupBy("date", "shift")
                .agg(F.median(F.coalesce("tickets", F.lit(0))).alias("predicted_tickets")))
    weight = F.when(F.col("same_weekday"), F.lit(8.0)).otherwise(1.0)  # seven times as many days are averaged as there are of one weekday
    demand = (counts.withColumnRenamed("date", "past").join(history, ["past", "shift"]).groupBy("date", "shift", "junction_name")
              .agg(F.sum(F.col("n") * weight).alias("demand")))
    best = F.row_number().over(Window.partitionBy("date", "shift").orderBy(F.col("demand").desc(), "junction_name"))
    covered = F.element_at(F.array(*[F.lit(s[4]) for s in SHIFTS]), F.col("shift") + 1)
    zones = (demand.withColumn("place", best).where(F.col("place") <= max(s[4] for s in SHIFTS)).where(F.col("place") <= covered)
             .groupBy("date", "shift").agg(F.sort_array(F.collect_list(F.struct("place", "junction_name")))["junction_name"].alias("zones_assigned")))

    shifts = planned.join(forecast, ["date", "shift"], "left").withColumn(
        "predicted_tickets", F.greatest(F.coalesce("predicted_tickets", F.lit(0.0)), F.lit(LEAST_FORECAST)))
    return (assign_officers(shifts).join(totals, ["date", "shift"], "left").join(zones, ["date", "shift"], "left")
            .select("date", F.element_at(F.array(*[F.lit(s[0]) for s in SHIFTS]), F.col("shift") + 1).alias("shift"),
                    F.when(F.col("date") <= F.col("last"), F.coalesce("tickets", F.lit(0))).alias("tickets"), "predicted_tickets", "officer_count",
                    F.coalesce("zones_assigned", F.array().cast("array<string>")).alias("zones_assigned")))
