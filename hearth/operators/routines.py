"""Routines of a home: what people switch by hand soon after a sensor changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.states import is_missing, utc_date
from hearth.operators.feed import listed_events


def extract_routines(events: DataFrame, attributed: DataFrame, catalog: DataFrame, within_seconds: int = 60) -> DataFrame:
    """How often, and how reliably, each sensor change is followed by a manual switch of each device.

    ``attributed`` has the actuator changes with ``automatic``. An action follows
    a trigger of its home if it comes later by more than 0 and at most
    ``within_seconds``. Times are cut into spans of that length, so that a
    trigger meets the actions of its own span and of the next one only.
    """
    moved = F.col("old_state").isNotNull() & (F.col("old_state") != F.col("new_state")) & ~is_missing(F.col("new_state"))
    sensors = listed_events(events, catalog).where(~F.col("is_actuator") & ~F.col("is_numeric") & moved)
    span = within_seconds * 1_000_000
    triggers = sensors.select(
        "home_id", F.col("entity_id").alias("sensor"), F.col("new_state").alias("sensor_state"), "event_id", "t",
        F.floor(F.unix_micros("t") / span).alias("span"),
    )
    actions = attributed.where(~F.col("automatic") & F.col("new_state").isin("on", "off")).select(
        "home_id", F.col("entity_id").alias("actuator"), F.col("new_state").alias("actuator_state"),
        F.unix_micros("ts").alias("at"),
    )
    near = actions.withColumn("span", F.explode(F.array(F.floor(F.col("at") / span), F.floor(F.col("at") / span) - 1)))
    delay = F.col("at") - F.unix_micros("t")
    routine = ["home_id", "sensor", "sensor_state", "actuator", "actuator_state"]
    followed = triggers.join(near, ["home_id", "span"]).where((delay > 0) & (delay <= span)).groupBy(*routine).agg(
        F.count_distinct("event_id").alias("followed"), F.count_distinct(utc_date(F.col("t"))).alias("days")
    )
    totals = triggers.groupBy("home_id", "sensor", "sensor_state").agg(F.count("*").alias("triggers"))
    return followed.join(totals, ["home_id", "sensor", "sensor_state"]).select(
        *routine, "triggers", "followed", "days", (F.col("followed") / F.col("triggers")).alias("confidence")
    )
