"""Times in which devices were out of service."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.states import is_missing

ENTITY = ["home_id", "entity_id"]
OUTAGE = (
    "state_id long, home_id long, entity_id string, started_at timestamp, ended_at timestamp, reports long, devices_out long"
)


def device_outages(history: DataFrame) -> DataFrame:
    """Each longest run of a device's reports without a usable state, with the time of the report after it.

    ``history``: ``state_id, home_id, entity_id, state, ts``. The run of a row is
    told by how many usable reports came before it.
    """
    order = Window.partitionBy(*ENTITY).orderBy("ts", "state_id")
    missing = is_missing(F.col("state"))
    rows = history.select(
        *ENTITY, "state_id", "ts", missing.alias("missing"), F.lead("ts").over(order).alias("next"),
        F.count_if(~missing).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
    )
    first, last = F.min(F.struct("ts", "state_id")), F.max(F.struct("ts", "state_id", "next"))
    runs = rows.where("missing").groupBy(*ENTITY, "run").agg(first.alias("first"), last.alias("last"), F.count("*").alias("reports"))
    return runs.select(
        "first.state_id", *ENTITY, F.col("first.ts").alias("started_at"), F.col("last.next").alias("ended_at"), "reports"
    )


def with_devices_out(outages: DataFrame) -> DataFrame:
    """Add how many devices of the home had an outage that shares an instant with each one, itself included.

    The outages of a home are compared device by device with two sorted lookups, so no pairs are formed.
    """

    def count(home: pd.DataFrame) -> pd.DataFrame:
        start = home["started_at"].to_numpy("datetime64[us]").astype(np.int64)
        end = home["ended_at"].to_numpy("datetime64[us]").astype(np.int64)
        end = np.where(home["ended_at"].isna(), np.iinfo(np.int64).max, end)
        out = np.zeros(len(home), np.int64)
        for rows in home.groupby("entity_id").indices.values():
            begun = np.searchsorted(np.sort(start[rows]), end, "right")
            out += begun > np.searchsorted(np.sort(end[rows]), start, "left")
        return home.assign(devices_out=out)[[f.split()[0] for f in OUTAGE.split(", ")]]

    return outages.groupBy("home_id").applyInPandas(count, OUTAGE)
