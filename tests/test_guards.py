"""Guard, attribution and rule rules on small hand-built logs (times in seconds from t0)."""

import datetime as dt

from hearth.operators import feed as FD
from hearth.operators import rules as R

T0 = dt.datetime(2024, 3, 4, 12, 0, 0)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def commands(spark, times, entity="light.a"):
    return spark.createDataFrame(
        [(i + 1, 1, entity, "turn_on", at(s)) for i, s in enumerate(times)],
        "command_id long, home_id long, entity_id string, service string, issued_ts timestamp",
    )


def changes(spark, times, entity="light.a"):
    # made-up state changes of one light, alternating on and off
    rows = [(100 + i, 1, entity, "off" if i % 2 else "on", at(s)) for i, s in enumerate(times)]
    return spark.createDataFrame(rows, "event_id long, home_id long, entity_id string, new_state string, t timestamp")


def seconds(ts):
    return (ts - T0).total_seconds() if ts is not None else None


def test_fourth_command_within_window_blocks(spark):
    got = FD.flap_guard(commands(spark, [0, 10, 20, 30])).orderBy("command_id").collect()
    assert [r.recent for r in got] == [1, 2, 3, 4]
    assert [r.blocks for r in got] == [False, False, False, True]
    assert seconds(got[-1].blocked_until) == 1830
    spread = FD.flap_guard(commands(spark, [0, 11, 22, 33])).collect()
    assert not any(r.blocks for r in spread)


def test_tied_commands_count_in_id_order(spark):
    got = FD.flap_guard(commands(spark, [5, 5, 5, 5])).orderBy("command_id").collect()
    assert [r.recent for r in got] == [1, 2, 3, 4]


def test_pending_command_makes_next_change_automatic_once(spark):
    attributed = FD.attribute_changes(changes(spark, [1, 90]), commands(spark, [0]))
    got = {r.event_id: r.automatic for r in attributed.collect()}
    assert got == {100: True, 101: False}


def test_manual_block_length_depends_on_recent_command(spark):
    cmd = commands(spark, [0])
    for change_at, until in ((90, 1890), (91, 991)):
        attributed = FD.attribute_changes(changes(spark, [1, change_at]), cmd)
        manual = FD.manual_override(attributed, cmd).collect()
        assert len(manual) == 1 and seconds(manual[0].blocked_until) == until


def test_latest_block_wins_even_when_shorter(spark):
    blocks = spark.createDataFrame(
        [(1, "light.a", at(30), at(1830)), (1, "light.a", at(200), at(1100))],
        "home_id long, entity_id string, set_at timestamp, blocked_until timestamp",
    )
    got = FD.apply_blocks(commands(spark, [100, 300, 1099, 1100]), blocks).orderBy("command_id").collect()
    assert [seconds(r.deadline) for r in got] == [1830, 1100, 1100, 1100]
    assert [r.blocked for r in got] == [True, True, True, False]


def test_deadline_is_exclusive_and_set_time_strict(spark):
    blocks = spark.createDataFrame(
        [(1, "light.a", at(30), at(1830))],
        "home_id long, entity_id string, set_at timestamp, blocked_until timestamp",
    )
    got = FD.apply_blocks(commands(spark, [30, 1829, 1830]), blocks).orderBy("command_id").collect()
    assert [r.blocked for r in got] == [False, True, False]


def test_context_key_ignores_order_spacing_and_escapes(spark):
    # made-up stored rules: one context written three ways, plus an invalid one
    texts = [
        '{"weather.home": "sunny", "binary_sensor.x": "Caf\\u00e9"}',
        '{"binary_sensor.x":"Café","weather.home":"sunny","hour_3":"1","light.a":"on"}',
        '{ "binary_sensor.x" : "Café" , "weather.home" : "sunny" }',
        "not json",
    ]
    rules = spark.createDataFrame(
        [(1, "light.a", t, 1, T0) for t in texts],
        "home_id long, entity_id string, context string, state tinyint, learned_at timestamp",
    )
    keys = [r.context_key for r in R.rule_context(rules).collect()]
    assert keys[0] == keys[1] == keys[2] == '{"binary_sensor.x":"Café","weather.home":"sunny"}'
    assert keys[3] is None


def test_verdicts(spark):
    merged = spark.createDataFrame(
        [(1, "light.a", "k1", 1), (1, "light.a", "k2", 0), (1, "light.a", "k2", 1)],
        "home_id long, entity_id string, context_key string, state tinyint",
    )
    got = {(r.context_key, r.prediction): r.outcome for r in R.verify_rules(merged).collect()}
    assert got == {
        ("k1", 0): "veto", ("k1", 1): "allow", ("k2", 0): "ambiguous", ("k2", 1): "ambiguous",
    }
