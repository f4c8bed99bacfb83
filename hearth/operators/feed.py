"""Controller logic over the live feed and the command log, in batch form.

Feed events are replay-free and ordered per home by event time ``t`` (the
ISO time converted to UTC, or the arrival time when unparsable), ties by
``event_id``. Guards (flap limits, manual-override blocks), attribution of
changes, rule learning and command decisions are windows and as-of lookups
over that order; their streaming forms live in :mod:`hearth.streaming`.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.states import is_missing, parse_iso_instant
from hearth.operators.asof import asof_latest
from hearth.operators.history import listed_devices
from hearth.operators.rules import canonical_context

ENTITY = ["home_id", "entity_id"]
MICROS = 1_000_000

# Guard parameters: a fourth command within 30 s blocks for 30 minutes; a
# manual change blocks for 30 minutes after a command in the last 90 s, else
# for 15 minutes; a correction within 20 s of the previous change is a rule.
FLAP_MAX_COMMANDS = 3
FLAP_WINDOW_SECONDS = 30
FLAP_BLOCK_SECONDS = 1800
MANUAL_RECENT_SECONDS = 90
MANUAL_BLOCK_AFTER_COMMAND_SECONDS = 1800
MANUAL_BLOCK_SECONDS = 900
RULE_WINDOW_SECONDS = 20


def _micros(col: str) -> Column:
    return F.unix_micros(F.col(col))


def _plus_seconds(col: str, seconds: int) -> Column:
    return F.timestamp_micros(_micros(col) + F.lit(seconds * MICROS))


def feed_events(state_feed: DataFrame) -> DataFrame:
    """Replay-free feed with event time ``t`` (UTC) and the parsed ``ts`` (NULL if unparsable)."""
    events = state_feed.dropDuplicates(["event_id"])
    ts = parse_iso_instant(F.col("last_updated"))
    return events.withColumn("ts", ts).withColumn("t", F.coalesce(F.col("ts"), F.col("received_ts")))


def listed_events(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Feed events of listed devices, with ``is_actuator`` and ``is_numeric``."""
    return events.join(listed_devices(catalog), ENTITY, "inner")


def actuator_changes(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """State changes of listed actuators: old and new state present and different."""
    rows = listed_events(events, catalog).where(F.col("is_actuator"))
    return rows.where(
        F.col("old_state").isNotNull()
        & F.col("new_state").isNotNull()
        & (F.col("old_state") != F.col("new_state"))
    )


# ---------------------------------------------------------------- guards

def flap_guard(
    commands: DataFrame,
    max_commands: int = FLAP_MAX_COMMANDS,
    window_seconds: int = FLAP_WINDOW_SECONDS,
    block_seconds: int = FLAP_BLOCK_SECONDS,
) -> DataFrame:
    """Count each command's recent commands (inclusive window); past the limit, block.

    A range window over issued time counts commands up to this one; commands
    tied in time but later by id are subtracted, so the count follows
    ``(issued_ts, command_id)`` order exactly.
    """
    t = _micros("issued_ts")
    rows = commands.withColumn("_t", t)
    w = Window.partitionBy(*ENTITY).orderBy("_t").rangeBetween(-window_seconds * MICROS, 0)
    ties = Window.partitionBy(*ENTITY, "_t")
    later_ties = F.count(F.lit(1)).over(ties) - F.row_number().over(ties.orderBy("command_id"))
    recent = (F.count(F.lit(1)).over(w) - later_ties).cast("int")
    out = rows.withColumn("recent", recent).withColumn("blocks", F.col("recent") > max_commands)
    return out.select(
        "command_id",
        *ENTITY,
        "issued_ts",
        "recent",
        "blocks",
        F.when(F.col("blocks"), _plus_seconds("issued_ts", block_seconds)).alias("blocked_until"),
    )


def attribute_changes(changes: DataFrame, commands: DataFrame) -> DataFrame:
    """Mark each change automatic when a command arrived since the previous change.

    Commands and changes of one actuator are merged in time order (a command
    at the same instant as a change comes first); a change is automatic when
    the running command count grew since the previous change, so each
    command is consumed by at most one change.
    """
    ch = changes.select(
        *ENTITY, "event_id", F.col("t").alias("_time"), "new_state", F.lit(1).alias("_kind")
    )
    cm = commands.select(*ENTITY, F.col("issued_ts").alias("_time"), F.lit(0).alias("_kind"))
    merged = ch.unionByName(cm, allowMissingColumns=True)
    w = Window.partitionBy(*ENTITY).orderBy("_time", "_kind", "event_id")
    cum = F.sum(1 - F.col("_kind")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    counted = merged.withColumn("_cum", cum).where(F.col("_kind") == 1)
    prev = F.coalesce(F.lag("_cum").over(w), F.lit(0))
    return counted.select(
        "event_id",
        *ENTITY,
        F.col("_time").alias("ts"),
        "new_state",
        ((F.col("_cum") - prev) > 0).alias("automatic"),
    )


def manual_override(
    attributed: DataFrame,
    commands: DataFrame,
    recent_seconds: int = MANUAL_RECENT_SECONDS,
    long_block: int = MANUAL_BLOCK_AFTER_COMMAND_SECONDS,
    short_block: int = MANUAL_BLOCK_SECONDS,
) -> DataFrame:
    """Block after each manual change: long if a command came within the window, else short."""
    manual = attributed.where(~F.col("automatic")).select(
        "event_id", *ENTITY, F.col("ts").alias("_time"), F.lit(1).alias("_kind")
    )
    cm = commands.select(*ENTITY, F.col("issued_ts").alias("_time"), F.lit(0).alias("_kind"))
    merged = manual.unionByName(cm, allowMissingColumns=True).withColumn("_t", _micros("_time"))
    w = Window.partitionBy(*ENTITY).orderBy("_t").rangeBetween(-recent_seconds * MICROS, 0)
    recent = F.sum(1 - F.col("_kind")).over(w) > 0
    out = merged.withColumn("recent_command", recent).where(F.col("_kind") == 1)
    until = F.when(
        F.col("recent_command"), _plus_seconds("_time", long_block)
    ).otherwise(_plus_seconds("_time", short_block))
    return out.select(
        "event_id", *ENTITY, F.col("_time").alias("ts"), "recent_command", until.alias("blocked_until")
    )


def block_events(flaps: DataFrame, manual: DataFrame) -> DataFrame:
    """Every block set on an actuator: when it was set and until when it holds."""
    f = flaps.where(F.col("blocks")).select(*ENTITY, F.col("issued_ts").alias("set_at"), "blocked_until")
    m = manual.select(*ENTITY, F.col("ts").alias("set_at"), "blocked_until")
    return f.unionByName(m)


def deadline_before(probes: DataFrame, blocks: DataFrame, time_col: str) -> DataFrame:
    """Attach ``deadline``: the block with the latest set time strictly before ``time_col``.

    Blocks set at the same time resolve to the later deadline.
    """
    b = blocks.select(*ENTITY, "set_at", "blocked_until")
    p = probes.withColumn("_probe_t", F.col(time_col)).withColumn("_probe_tie", F.lit(None).cast("timestamp"))
    vals = b.withColumnRenamed("set_at", "_probe_t").withColumn("_probe_tie", F.col("blocked_until"))
    out = asof_latest(
        vals,
        p,
        ENTITY,
        "_probe_t",
        "_probe_tie",
        F.col("blocked_until"),
        include_equal=False,
        out_col="deadline",
    )
    return out.drop("_probe_t", "_probe_tie")


def apply_blocks(commands: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per recorded command, the deadline in force and whether it was blocked."""
    rows = deadline_before(commands.select("command_id", *ENTITY, "issued_ts"), blocks, "issued_ts")
    blocked = F.coalesce(F.col("issued_ts") < F.col("deadline"), F.lit(False))
    return rows.select("command_id", *ENTITY, "issued_ts", "deadline", blocked.alias("blocked"))


def guard_blocks(events: DataFrame, commands: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Attributed changes and all block events from the feed and the command log."""
    attributed = attribute_changes(actuator_changes(events, catalog), commands)
    manual = manual_override(attributed, commands)
    return attributed, block_events(flap_guard(commands), manual)


# ---------------------------------------------------------------- contexts and rules

def home_contexts(probes: DataFrame, events: DataFrame, catalog: DataFrame, include_equal: bool) -> DataFrame:
    """Canonical rule context at each probe event: states of the home's categorical sensors.

    ``probes``: ``event_id, home_id, t, entity_id`` (the actuator the context
    is for). Each listed non-numeric sensor contributes its latest feed state
    before the probe (``include_equal`` lets the probe event itself count);
    missing markers read 'off'; sensors with no earlier event are left out.
    """
    sensors = catalog.where((F.col("role") == "sensor") & ~F.col("is_numeric")).select(
        "home_id", F.col("entity_id").alias("sensor")
    ).distinct()
    cells = probes.select(
        F.col("event_id").alias("probe_id"), "home_id", F.col("t").alias("probe_t"),
        F.col("entity_id").alias("for_entity"),
    ).join(sensors, "home_id")
    cells = cells.withColumnRenamed("sensor", "entity_id").withColumn("_t", F.col("probe_t")).withColumn(
        "_k", F.col("probe_id")
    )
    vals = events.select(*ENTITY, F.col("t").alias("_t"), F.col("event_id").alias("_k"), "new_state")
    state = F.when(is_missing(F.col("new_state")), F.lit("off")).otherwise(F.col("new_state"))
    found = asof_latest(vals, cells, ENTITY, "_t", "_k", state, include_equal=include_equal, out_col="_state")
    present = found.where(F.col("_state").isNotNull())
    grouped = present.groupBy("probe_id", "for_entity").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("entity_id"), F.col("_state")))).alias("_ctx")
    )
    out = probes.select("event_id", "entity_id").join(
        grouped.withColumnRenamed("probe_id", "event_id").drop("for_entity"), "event_id", "left"
    )
    empty = F.create_map().cast("map<string,string>")
    return out.select(
        "event_id", canonical_context(F.coalesce(F.col("_ctx"), empty), F.col("entity_id")).alias("context")
    )


def learn_rules(
    events: DataFrame,
    commands: DataFrame,
    catalog: DataFrame,
    window_seconds: int = RULE_WINDOW_SECONDS,
) -> DataFrame:
    """Rules learned from quick corrections of unblocked actuators in a quiet home."""
    listed = listed_events(events, catalog)
    w = Window.partitionBy(*ENTITY).orderBy("t", "event_id")
    home_t = Window.partitionBy("home_id", "t")
    own_t = Window.partitionBy("home_id", "t", "entity_id")
    others_at_t = F.count(F.lit(1)).over(home_t) - F.count(F.lit(1)).over(own_t)
    all_events = events.select(*ENTITY, "event_id", "t").withColumn("_others", others_at_t)
    gap = _micros("t") - F.unix_micros(F.lag("t").over(w))
    acts = (
        listed.where(F.col("is_actuator"))
        .join(all_events.select("event_id", "_others"), "event_id")
        .withColumn("_gap", gap)
    )
    quick = acts.where(
        F.col("old_state").isNotNull()
        & F.col("new_state").isNotNull()
        & (F.col("old_state") != F.col("new_state"))
        & (F.col("_gap") < window_seconds * MICROS)
        & (F.col("_others") == 0)
    )
    _, blocks = guard_blocks(events, commands, catalog)
    free = deadline_before(quick, blocks, "t").where(
        F.col("deadline").isNull() | (F.col("t") >= F.col("deadline"))
    )
    ctx = home_contexts(free.select("event_id", "home_id", "t", "entity_id"), events, catalog, include_equal=False)
    return free.join(ctx, "event_id").select(
        "event_id",
        *ENTITY,
        F.col("t").alias("ts"),
        "context",
        F.when(F.col("new_state") == "on", F.lit(1)).otherwise(F.lit(0)).cast("tinyint").alias("state"),
    )


# ---------------------------------------------------------------- decisions

# Stand-in predictor: a room's occupancy sensor drives that room's ceiling light.
OCCUPANCY_PATTERN = r"^binary_sensor\.(.+)_motion_occupancy$"


def standin_predictions(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """At each occupancy event ('on' or 'off'), predict the same room's ceiling light."""
    sensors = listed_events(events, catalog).where(
        F.col("entity_id").rlike(OCCUPANCY_PATTERN) & F.col("new_state").isin("on", "off")
    )
    room = F.regexp_extract(F.col("entity_id"), OCCUPANCY_PATTERN, 1)
    rows = sensors.select(
        "event_id",
        "home_id",
        F.concat(F.lit("light."), room, F.lit("_ceiling")).alias("actuator"),
        "t",
        F.when(F.col("new_state") == "on", F.lit(1)).otherwise(F.lit(0)).cast("tinyint").alias("prediction"),
    )
    lights = listed_devices(catalog).where(F.col("is_actuator")).select(
        "home_id", F.col("entity_id").alias("actuator")
    )
    return rows.join(lights, ["home_id", "actuator"], "left_semi")


def decide_commands(
    predictions: DataFrame,
    events: DataFrame,
    verdicts: DataFrame,
    blocks: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """Rule check, current-state check and block check, in that order, per prediction.

    ``predictions``: ``event_id, home_id, actuator, t, prediction``.
    """
    p = predictions.withColumn("entity_id", F.col("actuator"))
    vals = events.select(*ENTITY, F.col("t").alias("_t"), F.col("event_id").alias("_k"), "new_state")
    probes = p.withColumn("_t", F.col("t")).withColumn("_k", F.col("event_id"))
    with_current = asof_latest(
        vals, probes, ENTITY, "_t", "_k", F.col("new_state"), include_equal=False, out_col="current"
    ).drop("_t", "_k")
    ctx = home_contexts(p.select("event_id", "home_id", "t", "entity_id"), events, catalog, include_equal=True)
    rows = with_current.join(ctx, "event_id")
    v = verdicts.select(
        "home_id", F.col("entity_id").alias("actuator"), F.col("context_key").alias("context"),
        "prediction", F.col("outcome").alias("verdict"),
    )
    rows = rows.join(v, ["home_id", "actuator", "context", "prediction"], "left")
    rows = deadline_before(rows, blocks, "t")
    pred, cur = F.col("prediction"), F.col("current")
    outcome = (
        F.when(F.col("verdict") == "veto", F.lit("vetoed"))
        .when(F.col("verdict") == "ambiguous", F.lit("ambiguous"))
        .when(((pred == 1) & (cur == "on")) | ((pred == 0) & (cur == "off")), F.lit("no_change"))
        .when(F.col("deadline") > F.col("t"), F.lit("blocked"))
        .otherwise(F.lit("commanded"))
    )
    out = rows.withColumn("outcome", outcome)
    command = F.when(F.col("outcome") == "commanded", F.when(pred == 1, F.lit("turn_on")).otherwise(F.lit("turn_off")))
    return out.select(
        "event_id", "home_id", "actuator", F.col("t").alias("ts"), "prediction", "outcome", command.alias("command")
    )


def decision_log(decisions: DataFrame, attributed: DataFrame) -> DataFrame:
    """One row per controller outcome: the decisions plus every manual change."""
    manual = attributed.where(~F.col("automatic")).select(
        "event_id",
        "home_id",
        F.col("entity_id").alias("actuator"),
        "ts",
        F.lit(None).cast("tinyint").alias("prediction"),
        F.lit("manual").alias("outcome"),
        F.lit(None).cast("string").alias("command"),
    )
    return decisions.unionByName(manual)


def last_predictions(board: DataFrame, predictions: DataFrame) -> DataFrame:
    """Each leaderboard row with its actuator's latest prediction and its time."""
    latest = predictions.groupBy("home_id", "actuator").agg(
        F.max(F.struct("t", "event_id", "prediction")).alias("_last")
    )
    return board.join(latest, ["home_id", "actuator"], "left").select(
        "home_id",
        "actuator",
        "classifier_name",
        "best_optimizer",
        F.col("_last.prediction").alias("last_prediction"),
        F.col("_last.t").alias("last_prediction_ts"),
    )


TRACKED = (
    "event_id long, home_id long, entity_id string, ts timestamp, prev_state string, home_state map<string,string>"
)


def track_states(events: DataFrame, of: DataFrame | None = None) -> DataFrame:
    """Each event (or those ``of`` some entities) with the entity's previous state and the home's current state map.

    ``home_state`` maps every entity of the home with an event up to and
    including this one (in ``(t, event_id)`` order) to its latest new state;
    a NULL state stays a NULL value. A home's events are taken day by day, each
    day with the states it began with, so only events and those are exchanged.
    """
    day = F.floor(_micros("t") / F.lit(86_400 * MICROS)).alias("day")
    rows = events.select("event_id", *ENTITY, "t", "new_state", day)
    closing = rows.groupBy(*ENTITY, "day").agg(F.max(F.struct("t", "event_id", "new_state")).alias("last"))
    days = rows.select("home_id", "day").distinct().join(closing.select(*ENTITY).distinct(), "home_id")
    known = days.withColumn("closes", F.lit(0)).unionByName(closing.withColumn("closes", F.lit(1)), allowMissingColumns=True)
    w = Window.partitionBy(*ENTITY).orderBy("day", "closes").rowsBetween(Window.unboundedPreceding, 0)
    begun = known.withColumn("last", F.last("last", ignorenulls=True).over(w)).where("closes = 0 and last is not null")
    if of is None:
        rows = rows.withColumn("wanted", F.lit(True))
    else:
        wanted = of.select(*ENTITY).distinct().withColumn("wanted", F.lit(True))
        rows = rows.join(wanted, ENTITY, "left").fillna(False, ["wanted"])
    rows = rows.unionByName(begun.select(*ENTITY, "day", "last.*", F.lit(False).alias("wanted")))
    return rows.groupBy("home_id", "day").applyInArrow(_states_of_day, TRACKED)


def _states_of_day(rows: pa.Table) -> pa.Table:
    """The wanted events of a home's day; its first rows are the latest events of the days before."""
    rows = rows.sort_by([("t", "ascending"), ("event_id", "ascending")])
    latest, before, ends, names, states = {}, [], [0], [], []
    for entity, state, wanted in zip(*(rows[c].to_pylist() for c in ("entity_id", "new_state", "wanted")), strict=True):
        previous = latest.get(entity)
        if entity is not None:
            latest[entity] = state
        if wanted:
            before.append(previous)
            names += latest
            states += latest.values()
            ends.append(len(names))
    home_states = pa.MapArray.from_arrays(*(pa.array(v, t) for v, t in ((ends, pa.int32()), (names, pa.string()), (states, pa.string()))))
    found = rows.filter(rows["wanted"]).select(["event_id", *ENTITY, "t"]).rename_columns(["event_id", *ENTITY, "ts"])
    return found.append_column("prev_state", pa.array(before, pa.string())).append_column("home_state", home_states)
