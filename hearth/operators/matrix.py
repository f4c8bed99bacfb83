"""Point-in-time device states: the state matrix and the as-of join.

The reference shape is a dense events-by-devices matrix filled forward. Here
each (probe row, entity of the same home) cell is produced directly: the
probe rows are expanded over the home's entity list (the output size, never
pairs of data rows), unioned with the entity's own rows, and one window per
entity ordered by ``state_id`` carries the latest state forward. One sort per
entity, no dense matrix, no physical range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ENTITY = ["home_id", "entity_id"]


def home_entities(values: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct entities of each home's history (map-side combined)."""
    cols = [*ENTITY, *extra]
    return values.select(*cols).distinct()


def asof_cells(
    values: DataFrame,
    probes: DataFrame,
    *,
    include_equal: bool = True,
    backfill: bool = True,
    exclude_own: bool = False,
    entity_cols: tuple[str, ...] = (),
) -> DataFrame:
    """For every probe row and every entity of its home, the entity's state as of the probe.

    ``values``: ``home_id, entity_id, state_id, state`` (one row per report).
    ``probes``: ``home_id, state_id, probe_entity`` plus any payload columns.
    The source is the entity's row with the greatest ``state_id`` at or below
    (``include_equal``) or strictly below the probe's. With ``backfill`` a
    probe before the entity's first report takes that first report. Result:
    the probe columns plus ``entity_id``, ``src_state_id``, ``state`` and any
    ``entity_cols`` carried from ``values``.
    """
    entities = home_entities(values, entity_cols)
    cells = probes.join(entities, "home_id", "inner")
    if exclude_own:
        cells = cells.where(F.col("entity_id") != F.col("probe_entity"))
    probe_kind, value_kind = (1, 0) if include_equal else (0, 1)
    tagged_probes = cells.withColumn("_kind", F.lit(probe_kind)).withColumn(
        "_pos", F.col("state_id")
    )
    tagged_values = values.select(
        *ENTITY,
        F.col("state_id").alias("_pos"),
        F.lit(value_kind).alias("_kind"),
        F.struct(F.col("state_id").alias("sid"), F.col("state").alias("st")).alias("_src"),
    )
    merged = tagged_probes.unionByName(tagged_values, allowMissingColumns=True)
    w = Window.partitionBy(*ENTITY).orderBy("_pos", "_kind")
    carried = F.last("_src", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    if backfill:
        first = F.first("_src", ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        carried = F.coalesce(carried, first)
    out = (
        merged.withColumn("_got", carried)
        .where(F.col("_kind") == probe_kind)
        .withColumn("src_state_id", F.col("_got.sid"))
        .withColumn("state", F.col("_got.st"))
    )
    return out.drop("_got", "_src", "_kind", "_pos")


def pivot_states(history_norm: DataFrame) -> DataFrame:
    """One cell per (history row, entity of the same home), filled only for the reporter.

    ``history_norm``: ``home_id, state_id, entity_id, state_norm``.
    """
    entities = home_entities(history_norm).withColumnRenamed("entity_id", "cell_entity")
    rows = history_norm.select("home_id", "state_id", "entity_id", "state_norm")
    return rows.join(entities, "home_id").select(
        "state_id",
        "home_id",
        F.col("cell_entity").alias("entity_id"),
        F.when(F.col("cell_entity") == F.col("entity_id"), F.col("state_norm")).alias("state"),
    )


def fill_states(history_norm: DataFrame, backfill: bool = True) -> DataFrame:
    """The filled state matrix: every entity's latest state at each history row.

    Ordering is by ``state_id`` only. With ``backfill`` cells before an
    entity's first report take that first report.
    """
    values = history_norm.select("home_id", "entity_id", "state_id", F.col("state_norm").alias("state"))
    probes = history_norm.select("home_id", "state_id", F.col("entity_id").alias("probe_entity"))
    cells = asof_cells(values, probes, include_equal=True, backfill=backfill)
    return cells.select(
        "state_id", "home_id", "entity_id", "state", F.col("src_state_id").alias("source_state_id")
    )


def states_as_of(history_norm: DataFrame) -> DataFrame:
    """For each actuator row, every other entity's latest earlier state (no look-ahead).

    ``history_norm`` needs ``is_actuator``. Cells of entities with no earlier
    row hold NULLs.
    """
    values = history_norm.select("home_id", "entity_id", "state_id", F.col("state_norm").alias("state"))
    probes = history_norm.where(F.col("is_actuator")).select(
        "home_id", "state_id", F.col("entity_id").alias("probe_entity")
    )
    cells = asof_cells(values, probes, include_equal=False, backfill=False, exclude_own=True)
    return cells.select(
        "state_id",
        "home_id",
        F.col("probe_entity").alias("actuator"),
        "entity_id",
        "state",
        F.col("src_state_id").alias("source_state_id"),
    )
