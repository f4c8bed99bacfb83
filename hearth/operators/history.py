"""From recorder tables to a clean per-entity history.

An *entity* is ``(home_id, entity_id)``: metadata ids that share an entity id
within a home are one entity. A device is *listed* when its id appears, exactly
as written, in its own home's ``actuators`` or ``sensors`` configuration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.states import (
    binary_label,
    decimal_value,
    epoch_to_timestamp,
    int8_wrapped,
    is_numeric_id,
    normalized_state,
    utc_hour_from_epoch,
    utc_weekday_from_epoch,
)

ENTITY = ["home_id", "entity_id"]


# ---------------------------------------------------------------- catalog

def device_catalog(home_options: DataFrame) -> DataFrame:
    """One row per distinct listed (home_id, entity_id, role) with its numeric flag.

    Ids are kept exactly as written; an id listed twice counts once and an id
    in both lists gives two rows.
    """
    acts = home_options.select(
        "home_id", F.explode("actuators").alias("entity_id"), F.lit("actuator").alias("role")
    )
    sens = home_options.select(
        "home_id", F.explode("sensors").alias("entity_id"), F.lit("sensor").alias("role")
    )
    return (
        acts.unionByName(sens)
        .where(F.col("entity_id").isNotNull())
        .distinct()
        .withColumn(
            "is_numeric", (F.col("role") == "sensor") & is_numeric_id(F.col("entity_id"))
        )
    )


def listed_devices(catalog: DataFrame) -> DataFrame:
    """One row per listed (home_id, entity_id): is it an actuator, is it numeric."""
    return catalog.groupBy(*ENTITY).agg(
        F.bool_or(F.col("role") == "actuator").alias("is_actuator"),
        F.bool_or("is_numeric").alias("is_numeric"),
    )


# ---------------------------------------------------------------- joins

def name_entities(states: DataFrame, states_meta: DataFrame) -> DataFrame:
    """All state rows unchanged, with ``entity_id`` where the recorder knows the name, else NULL."""
    names = states_meta.select("metadata_id", "entity_id").dropDuplicates(["metadata_id"])
    return states.join(names, "metadata_id", "left").select(
        "state_id", "home_id", "metadata_id", "entity_id", "state", "last_updated_ts", "old_state_id"
    )


def resolve_entities(states: DataFrame, states_meta: DataFrame) -> DataFrame:
    """Attach entity ids to state rows by metadata id (inner join)."""
    meta = states_meta.select("metadata_id", "entity_id")
    return states.join(meta, "metadata_id", "inner").select(
        "state_id", "home_id", "metadata_id", "entity_id", "state", "last_updated_ts", "old_state_id"
    )


def listed_rows(states: DataFrame, states_meta: DataFrame, catalog: DataFrame) -> DataFrame:
    """State rows of listed devices with ``is_actuator`` and ``is_numeric``.

    Names are first cut to ids listed somewhere, so the large state scan joins
    two small dimensions: names by metadata id, then the listing by
    (home of the state row, entity id).
    """
    listed = listed_devices(catalog)
    names = states_meta.join(listed.select("entity_id").distinct(), "entity_id", "left_semi")
    return states.join(names.select("metadata_id", "entity_id"), "metadata_id", "inner").join(
        listed, ENTITY, "inner"
    )


def select_devices(states: DataFrame, states_meta: DataFrame, catalog: DataFrame) -> DataFrame:
    """Project the history columns and keep rows of devices listed for their own home."""
    return listed_rows(states, states_meta, catalog).select(
        "state_id",
        "home_id",
        "entity_id",
        F.when(F.col("is_actuator"), F.lit("actuator")).otherwise(F.lit("sensor")).alias("role"),
        "state",
        "last_updated_ts",
        "old_state_id",
    )


def is_available(state_col) -> "F.Column":
    return state_col.isNotNull() & (state_col != F.lit("unavailable"))


def drop_unavailable(states: DataFrame) -> DataFrame:
    """Remove rows whose state is NULL or exactly 'unavailable'."""
    return states.where(is_available(F.col("state")))


def _usable(df: DataFrame) -> "F.Column":
    return (
        is_available(F.col("state"))
        & F.col("last_updated_ts").isNotNull()
        & F.col("old_state_id").isNotNull()
    )


def qualifying_entities(resolved: DataFrame) -> DataFrame:
    """Entities with at least one available, timestamped row linked to a previous state.

    A grouped flag with map-side partial aggregation, so a hot entity never
    lands whole in one task.
    """
    return (
        resolved.where(_usable(resolved))
        .groupBy(*ENTITY)
        .agg(F.count(F.lit(1)).alias("_usable_rows"))
        .select(*ENTITY)
    )


def active_entities(states: DataFrame, states_meta: DataFrame) -> DataFrame:
    """All rows of entities that have at least one usable row."""
    resolved = resolve_entities(states, states_meta)
    return resolved.join(qualifying_entities(resolved), ENTITY, "left_semi").select(
        "state_id", "home_id", "entity_id", "state", "last_updated_ts", "old_state_id"
    )


def reconcile_devices(states: DataFrame, states_meta: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report listed devices without usable history, and whether each home can train.

    ``has_history`` needs an available row of the entity and the entity to
    qualify; ``home_ok`` needs one actuator and one sensor with history.
    """
    resolved = resolve_entities(states, states_meta)
    flags = (
        resolved.groupBy(*ENTITY)
        .agg(
            F.bool_or(is_available(F.col("state"))).alias("_any_available"),
            F.bool_or(_usable(resolved)).alias("_qualifies"),
        )
        .where(F.col("_any_available") & F.col("_qualifies"))
        .select(*ENTITY, F.lit(True).alias("_hist"))
    )
    devices = catalog.select("home_id", "entity_id", "role").join(flags, ENTITY, "left")
    devices = devices.withColumn("has_history", F.coalesce(F.col("_hist"), F.lit(False)))
    home = Window.partitionBy("home_id")
    ok = F.bool_or((F.col("role") == "actuator") & F.col("has_history")).over(home) & F.bool_or(
        (F.col("role") == "sensor") & F.col("has_history")
    ).over(home)
    return devices.select("home_id", "entity_id", "role", "has_history", ok.alias("home_ok"))


# ---------------------------------------------------------------- windows

def _time_order(desc: bool = False):
    ts = F.col("last_updated_ts")
    sid = F.col("state_id")
    if desc:
        return [ts.desc_nulls_last(), sid.desc()]
    return [ts.asc_nulls_last(), sid.asc()]


def cap_history(resolved: DataFrame, n: int | None = 150, keep: str = "oldest") -> DataFrame:
    """Keep the first ``n`` rows of each entity by time (oldest, or newest with ``keep``).

    Rows rank by ``last_updated_ts`` (NULLs last), ties by ``state_id``. The
    rank filter plans as a window group limit, which trims each entity to ``n``
    rows on the map side before the shuffle, so a hot entity stays cheap.
    ``n=None`` keeps every row (rank is still given).
    """
    if keep not in ("oldest", "newest"):
        raise ValueError("keep must be 'oldest' or 'newest'")
    w = Window.partitionBy(*ENTITY).orderBy(*_time_order(desc=keep == "newest"))
    ranked = resolved.withColumn("rank", F.row_number().over(w))
    if n is not None:
        ranked = ranked.where(F.col("rank") <= n)
    return ranked


def load_history(
    states: DataFrame,
    states_meta: DataFrame,
    catalog: DataFrame,
    n: int | None = 150,
    keep: str = "oldest",
) -> DataFrame:
    """Configured device history: available rows of active entities, first ``n`` per entity.

    Columns: home_id, state_id, entity_id, state, ts, old_state_id. The cap
    and the entity qualification commute, so the cap runs first and the
    qualification (a map-side-combined flag per entity) filters capped rows.
    """
    rows = drop_unavailable(listed_rows(states, states_meta, catalog)).select(
        "state_id", "home_id", "entity_id", "state", "last_updated_ts", "old_state_id"
    )
    capped = cap_history(rows, n=n, keep=keep)
    active = capped.join(qualifying_entities(rows), ENTITY, "left_semi")
    return active.select(
        "home_id",
        "state_id",
        "entity_id",
        "state",
        epoch_to_timestamp(F.col("last_updated_ts")).alias("ts"),
        "old_state_id",
    )


def order_history(history: DataFrame, limit: int | None = None) -> DataFrame:
    """History ordered by home, entity, newest first, with a 1-based ``position``.

    Without a limit, positions come from per-entity row numbers plus the row
    counts of the entities before it (a small per-entity table), so no global
    single-task window is needed. With a limit the top rows are taken with a
    distributed top-k and numbered.
    """
    cols = ["home_id", "state_id", "entity_id", "state", "ts"]
    order = [
        F.col("home_id").asc(),
        F.col("entity_id").asc(),
        F.col("ts").desc_nulls_last(),
        F.col("state_id").desc(),
    ]
    if limit is not None:
        top = history.select(*cols).orderBy(*order).limit(limit)
        pos = F.row_number().over(Window.orderBy(*order)).cast("long")
        return top.select(pos.alias("position"), *cols)
    within = F.row_number().over(
        Window.partitionBy(*ENTITY).orderBy(F.col("ts").desc_nulls_last(), F.col("state_id").desc())
    )
    numbered = history.select(*cols).withColumn("_within", within.cast("long"))
    sizes = history.groupBy(*ENTITY).agg(F.count(F.lit(1)).alias("_n"))
    in_home = sizes.withColumn(
        "_entity_off",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy("home_id").orderBy("entity_id").rowsBetween(
                    Window.unboundedPreceding, -1
                )
            ),
            F.lit(0),
        ),
    )
    homes = sizes.groupBy("home_id").agg(F.sum("_n").alias("_hn"))
    homes = homes.withColumn(
        "_home_off",
        F.coalesce(
            F.sum("_hn").over(Window.orderBy("home_id").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    offsets = in_home.join(homes, "home_id").select(
        *ENTITY, (F.col("_home_off") + F.col("_entity_off")).alias("_off")
    )
    return numbered.join(offsets, ENTITY).select(
        (F.col("_off") + F.col("_within")).cast("long").alias("position"), *cols
    )


# ---------------------------------------------------------------- per-row

def normalize_states(rows: DataFrame) -> DataFrame:
    """Add ``state_norm``: missing markers become '0' (numeric sensors) or 'off'.

    ``rows`` needs ``state`` and ``is_numeric``.
    """
    return rows.withColumn("state_norm", normalized_state(F.col("state"), F.col("is_numeric")))


def with_device_flags(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach ``is_actuator`` and ``is_numeric`` of the listed device to history rows."""
    return history.join(listed_devices(catalog), ENTITY, "inner")


def binarize_label(rows: DataFrame, state_col: str = "state") -> DataFrame:
    """Add ``label``: 1 for exactly 'on', else 0."""
    return rows.withColumn("label", binary_label(F.col(state_col)))


def calendar_features(states: DataFrame, tz: str = "UTC") -> DataFrame:
    """Hour of day and weekday (Monday 0) of each row's ``last_updated_ts`` in ``tz``."""
    secs = F.col("last_updated_ts")
    if tz.upper() == "UTC":
        hour, weekday = utc_hour_from_epoch(secs), utc_weekday_from_epoch(secs)
    else:
        local = F.from_utc_timestamp(F.timestamp_micros(F.floor(secs * 1_000_000).cast("long")), tz)
        hour, weekday = F.hour(local), F.weekday(local)
    return states.select("state_id", hour.cast("int").alias("hour"), weekday.cast("int").alias("weekday"))


def compact_types(numeric_rows: DataFrame, state_col: str = "state_norm") -> DataFrame:
    """Numeric readings as double, and as the signed 8-bit wrap of integer text."""
    text = F.col(state_col)
    return numeric_rows.select(
        "state_id", decimal_value(text).alias("value"), int8_wrapped(text).alias("wrapped")
    )


def validate_features(rows: DataFrame, state_col: str = "state_norm") -> DataFrame:
    """Per-home input checks: NULL states, empty ids, numeric readings that are not numbers.

    ``rows`` needs ``home_id``, ``entity_id``, ``is_numeric`` and the normalised state.
    """
    text = F.col(state_col)
    bad_numeric = F.col("is_numeric") & decimal_value(text).isNull()
    out = rows.groupBy("home_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(text.isNull()).alias("null_states"),
        F.count_if(F.trim(F.col("entity_id")) == "").alias("empty_ids"),
        F.count_if(bad_numeric).alias("bad_numeric"),
    )
    ok = (F.col("null_states") == 0) & (F.col("empty_ids") == 0) & (F.col("bad_numeric") == 0)
    return out.withColumn("ok", ok)


def require_valid(checks: DataFrame) -> DataFrame:
    """Return the checks of :func:`validate_features` if all homes pass; else raise an error with the first that fail."""
    failed = checks.where(~F.col("ok")).orderBy("home_id").limit(5).collect()
    if failed:
        raise ValueError(f"the training inputs of these homes are not valid: {[r.asDict() for r in failed]}")
    return checks
