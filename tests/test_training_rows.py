"""Training rows against a plain loop over made-up reports."""

import random

from pyspark.sql import functions as F

from hearth.operators import training as TR


def test_rows_hold_the_latest_reports(spark):
    rng = random.Random(3)
    reports = []
    for i in range(300):
        entity = rng.choice(["light.a", "light.b", "sensor.lux", "person.c"])
        state = str(rng.randint(0, 9)) if entity == "sensor.lux" else rng.choice(["on", "off", "home"])
        reports.append((rng.randint(1, 3), i, entity, state, i * 977))
    columns = "home_id long, state_id long, entity_id string, state_norm string, second long"
    prepared = spark.createDataFrame(reports, columns).select(
        "*", F.timestamp_seconds("second").alias("ts"), (F.col("entity_id") == "sensor.lux").alias("is_numeric"),
        F.col("entity_id").startswith("light").alias("is_actuator"),
    )
    rows = TR.training_rows(prepared)
    wanted, seen = {}, set()
    for home, at, actuator, _, _ in reports:
        if actuator.startswith("light"):
            wanted[at] = {}
            for entity in {r[2] for r in reports if r[0] == home}:
                own = [r for r in reports if r[0] == home and r[2] == entity]
                state = max([r for r in own if r[1] <= at] or own[:1], key=lambda r: r[1])[3]
                numeric = entity == "sensor.lux"
                wanted[at][entity if numeric else f"{entity}_{state}"] = float(state) if numeric else 1.0
                seen.add((home, entity, None if numeric else state))
    assert {r.state_id: r.features for r in rows.collect()} == wanted
    known = TR.fit_vocabulary(rows).where("feature not in ('hour', 'weekday')").collect()
    assert {(r.home_id, r.feature, r.category) for r in known} == seen and len(known) == len(seen)
