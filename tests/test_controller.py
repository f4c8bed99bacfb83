"""The controller's rules on hand-built logs of one made-up home (times in seconds from t0)."""

from pyspark.sql import functions as F

from hearth.functions.states import parse_iso_instant
from hearth.operators import feed as FD
from hearth.operators import rules as R
from hearth.operators.routines import extract_routines
from tests.test_guards import at, commands, seconds

LIGHT, MOTION, LUX = "light.hall_ceiling", "binary_sensor.hall_motion_occupancy", "sensor.hall_lux"


def catalog(spark):
    rows = [(1, LIGHT, "actuator", False), (1, MOTION, "sensor", False), (1, LUX, "sensor", True)]
    return spark.createDataFrame(rows, "home_id long, entity_id string, role string, is_numeric boolean")


def events(spark, *rows):
    """(seconds, entity, old, new) per event."""
    full = [(i, 1, e, old, new, at(s), at(s)) for i, (s, e, old, new) in enumerate(rows)]
    return spark.createDataFrame(
        full, "event_id long, home_id long, entity_id string, old_state string, new_state string, ts timestamp, t timestamp"
    )


def test_a_correction_within_twenty_seconds_is_a_rule(spark):
    for gap, learned in ((19, 1), (20, 0)):
        log = events(spark, (0, MOTION, "off", "on"), (10, LIGHT, "off", "on"), (10 + gap, LIGHT, "on", "off"))
        # the command makes the first change automatic, so it sets no block
        rules = FD.learn_rules(log, commands(spark, [9], LIGHT), catalog(spark)).collect()
        assert len(rules) == learned
        if learned:
            assert (rules[0].state, rules[0].context, seconds(rules[0].ts)) == (0, f'{{"{MOTION}":"on"}}', 29)


def test_an_event_elsewhere_at_the_same_time_teaches_nothing(spark):
    log = events(spark, (10, LIGHT, "off", "on"), (15, LIGHT, "on", "off"), (15, MOTION, "off", "on"))
    assert FD.learn_rules(log, commands(spark, [9], LIGHT), catalog(spark)).count() == 0


def decide(spark, stored=(), current="off", blocked=False):
    log = events(spark, (0, LIGHT, None, current), (50, MOTION, "off", "on"))
    verdicts = R.verify_rules(spark.createDataFrame(
        [(1, LIGHT, f'{{"{MOTION}":"on"}}', state) for state in stored],
        "home_id long, entity_id string, context_key string, state tinyint",
    ))
    blocks = spark.createDataFrame(
        [(1, LIGHT, at(10), at(60))] if blocked else [],
        "home_id long, entity_id string, set_at timestamp, blocked_until timestamp",
    )
    return FD.decide_commands(FD.standin_predictions(log, catalog(spark)), log, verdicts, blocks, catalog(spark))


def test_every_outcome_of_a_decision(spark):
    cases = [
        ({}, "commanded"), ({"stored": (0,)}, "vetoed"), ({"stored": (0, 1)}, "ambiguous"),
        ({"current": "on"}, "no_change"), ({"blocked": True}, "blocked"),
        ({"stored": (0,), "current": "on", "blocked": True}, "vetoed"),
    ]
    for case, outcome in cases:
        row = decide(spark, **case).first()
        assert (row.outcome, row.command) == (outcome, "turn_on" if outcome == "commanded" else None)


def test_log_and_last_prediction(spark):
    manual = spark.createDataFrame(
        [(7, 1, LIGHT, at(70), "off", False), (8, 1, LIGHT, at(80), "on", True)],
        "event_id long, home_id long, entity_id string, ts timestamp, new_state string, automatic boolean",
    )
    log = FD.decision_log(decide(spark), manual).orderBy("ts").collect()
    assert [(r.event_id, r.outcome) for r in log] == [(1, "commanded"), (7, "manual")]
    board = spark.createDataFrame(
        [(1, LIGHT, "LogisticRegression", 1.0), (1, "light.none", "LogisticRegression", 1.0)],
        "home_id long, actuator string, classifier_name string, best_optimizer double",
    )
    seen = spark.createDataFrame(
        [(1, 1, LIGHT, at(1), 1), (3, 1, LIGHT, at(5), 0), (2, 1, LIGHT, at(5), 1)],
        "event_id long, home_id long, actuator string, t timestamp, prediction tinyint",
    )
    last = {r.actuator: (r.last_prediction, seconds(r.last_prediction_ts)) for r in FD.last_predictions(board, seen).collect()}
    assert last == {LIGHT: (0, 5), "light.none": (None, None)}


def test_merged_rules_keep_the_first_time_and_the_copies(spark):
    rows = [(1, LIGHT, '{"a":"on"}', 1, at(9)), (1, LIGHT, '{ "a": "on" }', 1, at(3)), (1, LIGHT, '{"a":"on"}', 0, at(5))]
    rules = spark.createDataFrame(rows, "home_id long, entity_id string, context string, state tinyint, learned_at timestamp")
    merged = {r.state: (r.copies, seconds(r.learned_at)) for r in R.merge_rules(R.rule_context(rules)).collect()}
    assert merged == {1: (2, 3), 0: (1, 5)}


def test_event_times_with_offsets(spark):
    texts = {
        "2024-03-04T05:45:19.5+05:30": "2024-03-04 00:15:19.5", "2024-03-03T16:00:00-08:00": "2024-03-04 00:00:00",
        "2024-03-04T00:00:00Z": "2024-03-04 00:00:00", "2024-03-04T00:00:00": None, "2024-02-30T00:00:00Z": None, "soon": None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = rows.select("text", parse_iso_instant(F.col("text")).cast("string").alias("ts")).collect()
    assert {r.text: r.ts for r in found} == texts


def test_routines(spark):
    log = events(
        spark, (0, MOTION, "off", "on"), (100, MOTION, "on", "off"), (200, MOTION, "off", "on"), (205, LUX, "1", "9"),
        (400, MOTION, "off", "unknown"),
    )
    rows = [(1, LIGHT, at(60), "on", False), (1, LIGHT, at(261), "on", False), (1, LIGHT, at(110), "off", True)]
    switched = spark.createDataFrame(rows, "home_id long, entity_id string, ts timestamp, new_state string, automatic boolean")
    found = extract_routines(log, switched, catalog(spark)).collect()
    assert [(r.sensor_state, r.actuator_state, r.triggers, r.followed, r.days, r.confidence) for r in found] == [("on", "on", 2, 1, 1, 0.5)]
