"""Sampling of a corpus to target shares of source, language and kind of text.

Token weights are kept per cell, a combination of those columns. Iterative
proportional fitting scales them to the target share of each column in turn
until all hold; what a cell then weighs against what it has gives the
probability at which its documents are sampled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 5
TOLERANCE = 1e-4
#: Up to so many cells go to every task; beyond, Spark chooses the join.
SENT_CELLS = 100_000


def text_kind(text: str = "text") -> Column:
    """What a text looks like: a table, marked-up noise, shouting or prose."""
    return (
        F.when(F.contains(F.col(text), F.lit(" | ")), "table")
        .when(F.col(text).rlike(r"[%$&#*]{3}"), "markup")
        .when(F.contains(F.col(text), F.lit("!!")), "shouting")
        .otherwise("prose")
    )


def tempered(cells: DataFrame, column: str, power: float) -> DataFrame:
    """Target shares of ``column``: its natural shares raised to ``power`` (under 1: flatter)."""
    own = cells.groupBy(column).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("target"))
    total = own.agg(F.sum("target").alias("total"))
    return own.join(F.broadcast(total)).select(column, (F.col("target") / F.col("total")).alias("target"))


def target_shares(cells: DataFrame, column: str, power: float, wanted: dict | None = None) -> DataFrame:
    """Target shares of ``column``: those ``wanted`` by value; other values divide the rest by their tempered shares."""
    own = tempered(cells, column, power)
    if not wanted:
        return own
    if min(wanted.values()) < 0 or not 0 < sum(wanted.values()) < 1 + 1e-9:
        raise ValueError(f"target shares of {column} must not be negative and add up to more than 0 and at most 1")
    named = F.coalesce(*[F.when(F.col(column).eqNullSafe(F.lit(v)), F.lit(float(s))) for v, s in wanted.items()])
    own = own.withColumn("named", named)
    totals = own.agg(
        F.coalesce(F.sum("named"), F.lit(0.0)).alias("taken"),
        F.sum(F.when(F.col("named").isNull(), F.col("target"))).alias("others"),
    )
    rest = F.col("target") / F.col("others") * F.greatest(1 - F.col("taken"), F.lit(0.0))
    # Without other values, those named divide everything.
    target = F.when(F.col("others").isNull(), F.try_divide("named", "taken")).otherwise(F.coalesce("named", rest))
    return own.join(F.broadcast(totals)).select(column, F.coalesce(target, F.lit(0.0)).alias("target"))


def rake(
    cells: DataFrame, columns: list[str], power: float, most_rounds: int = 50, targets: dict[str, dict] | None = None
) -> DataFrame:
    """Add ``weight``, each cell's share of the tokens once every column holds its target shares."""
    for column in columns:
        shares = target_shares(cells, column, power, (targets or {}).get(column)).withColumnsRenamed({column: "value", "target": f"target_{column}"})
        cells = cells.join(shares, F.col(column).eqNullSafe(F.col("value"))).drop("value")
    cells = cells.withColumn("weight", F.col("tokens").cast("double")).checkpoint()
    for _ in range(0, most_rounds, ROUNDS):
        for column in columns * ROUNDS:
            scale = F.try_divide(F.col(f"target_{column}"), F.sum("weight").over(Window.partitionBy(column)))
            cells = cells.withColumn("weight", F.col("weight") * F.coalesce(scale, F.lit(0.0)))
        cells = cells.checkpoint()
        gaps = [
            cells.groupBy(c).agg(F.abs(F.sum("weight") - F.first(f"target_{c}")).alias("gap")).select("gap") for c in columns
        ]
        if (reduce(DataFrame.union, gaps).agg(F.max("gap")).first()[0] or 0) < TOLERANCE:
            break
    return cells.drop(*[f"target_{c}" for c in columns])


def probabilities(cells: DataFrame, kept: float) -> DataFrame:
    """Add ``probability`` so that the sample holds a share ``kept`` of all tokens.

    A cell's probability is in proportion to its weight per token. Cells that
    would go beyond 1 are taken whole, and the others share what is left.
    """
    by_ratio = Window.orderBy(F.desc("ratio"), F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranked = cells.withColumn("ratio", F.col("weight") / F.col("tokens")).select(
        "*",
        (kept * F.sum("tokens").over(everything) - F.coalesce(F.sum("tokens").over(by_ratio), F.lit(0))).alias("left"),
        (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_ratio), F.lit(0))).alias("open"),
    )
    # In falling order of ratio, the first cell that fits sets the scale for all after it.
    wanted = F.col("ratio") > 0
    scale = F.when(wanted & (F.col("ratio") * F.col("left") <= F.col("open")), F.col("left") / F.col("open"))
    scaled = ranked.withColumn("scale", F.max(scale).over(everything))
    share = F.least(F.lit(1.0), F.coalesce(F.col("ratio") * F.col("scale"), F.lit(1.0)))
    return scaled.withColumn("probability", F.when(wanted, share).otherwise(0.0))


def mix(
    docs: DataFrame,
    columns: list[str],
    power: float = 0.7,
    kept: float = 0.8,
    seed: int = 9,
    targets: dict[str, dict] | None = None,
) -> DataFrame:
    """Decide for every row whether the mixture takes it.

    ``columns`` name the columns whose token shares are flattened by ``power``;
    ``kept`` is the share of all tokens to keep. ``targets`` sets token shares of
    the sample by column and value, such as ``{"source": {"wiki": 0.4}}``. A cell
    with too few tokens for its share is taken whole; a smaller ``kept`` then
    meets the shares. Adds ``n_tokens`` (a quarter of
    the UTF-8 bytes, at least 1), ``probability`` and ``sampled``. Nulls in the
    columns are a value of their own; a null text counts as empty. Equal rows
    are decided alike. Columns of those names are replaced.
    """
    tokens = F.greatest(F.lit(1), F.ceil(F.octet_length(F.coalesce("text", F.lit(""))) / 4)).cast("long")
    docs = docs.drop("probability", "sampled").withColumn("n_tokens", tokens)
    cells = docs.groupBy(*columns).agg(F.sum("n_tokens").alias("tokens")).checkpoint()
    cell = "cell"
    while cell in docs.columns:
        cell += "_"
    chosen = probabilities(rake(cells, columns, power, targets=targets), kept).select(
        F.struct(*columns).alias(cell), "probability"
    ).checkpoint()
    if chosen.count() <= SENT_CELLS:
        chosen = F.broadcast(chosen)
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) / float(1 << 52)
    return (
        docs.join(chosen, F.struct(*columns).eqNullSafe(F.col(cell)))
        .drop(cell)
        .withColumn("sampled", draw < F.col("probability"))
    )
