"""Veto rules: canonical contexts, the distinct rule set and verdicts.

A rule says: in this context (the states of the home's categorical sensors)
this actuator should be in this state. A prediction that disagrees with a
stored rule is vetoed; a context stored with both states is ambiguous.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RULE_KEY = ["home_id", "entity_id", "context_key", "state"]

# Context keys that never take part in a rule: calendar one-hots, last-state
# features and switches.
IGNORED_PREFIXES = ("hour_", "weekday_", "last_state_", "switch")

_CONTEXT_MAP = T.MapType(T.StringType(), T.StringType())


def canonical_context(context_map: Column, actuator: Column) -> Column:
    """Compact JSON of a context map: ignored keys and the actuator's own dropped, keys sorted."""

    def keep(k, _v):
        cond = k != actuator
        for p in IGNORED_PREFIXES:
            cond = cond & ~k.startswith(p)
        return cond

    kept = F.map_filter(context_map, keep)
    ordered = F.map_from_entries(F.array_sort(F.map_entries(kept)))
    return F.when(context_map.isNotNull(), F.to_json(ordered))


def rule_context(rules: DataFrame) -> DataFrame:
    """Give every stored rule (repeats included) a canonical ``context_key``."""
    parsed = F.from_json(F.col("context"), _CONTEXT_MAP)
    return rules.select(
        "home_id",
        "entity_id",
        "state",
        "learned_at",
        canonical_context(parsed, F.col("entity_id")).alias("context_key"),
    )


def merge_rules(keyed: DataFrame) -> DataFrame:
    """Distinct rules with the first time each was learned and how often it was stored."""
    return keyed.where(F.col("context_key").isNotNull()).groupBy(*RULE_KEY).agg(
        F.min("learned_at").alias("learned_at"), F.count(F.lit(1)).alias("copies")
    )


def verify_rules(merged: DataFrame) -> DataFrame:
    """Verdict per (actuator context, prediction): allow, veto or ambiguous."""
    sets = merged.groupBy("home_id", "entity_id", "context_key").agg(
        F.min("state").alias("_lo"), F.max("state").alias("_hi")
    )
    rows = sets.withColumn("prediction", F.explode(F.array(F.lit(0), F.lit(1)).cast("array<tinyint>")))
    outcome = (
        F.when(F.col("_lo") != F.col("_hi"), F.lit("ambiguous"))
        .when(F.col("_lo") == F.col("prediction"), F.lit("allow"))
        .otherwise(F.lit("veto"))
    )
    return rows.select("home_id", "entity_id", "context_key", "prediction", outcome.alias("outcome"))
