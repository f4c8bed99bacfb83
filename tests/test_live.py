"""States of a home at its live events, over days; all events are made up."""

import pyarrow as pa

from hearth.operators import feed as FD
from tests.test_guards import at

DAY = 86_400


def test_states_are_carried_over_days(spark):
    reports = [
        (1, 1, "light.a", "on", 10), (2, 1, "sensor.b", "5", 20), (3, 1, "sensor.b", None, DAY + 5),
        (4, 1, "light.a", "off", 3 * DAY), (5, 1, "sensor.b", "7", 3 * DAY), (6, 2, "sensor.b", "9", 3 * DAY),
    ]
    events = spark.createDataFrame(
        [(*r[:4], at(r[4])) for r in reports], "event_id long, home_id long, entity_id string, new_state string, t timestamp"
    )
    found = {r.event_id: (r.prev_state, r.home_state) for r in FD.track_states(events).collect()}
    assert found == {
        1: (None, {"light.a": "on"}), 2: (None, {"light.a": "on", "sensor.b": "5"}), 3: ("5", {"light.a": "on", "sensor.b": None}),
        4: ("on", {"light.a": "off", "sensor.b": None}), 5: (None, {"light.a": "off", "sensor.b": "7"}), 6: (None, {"sensor.b": "9"}),
    }
    sensors = spark.createDataFrame([(1, "sensor.b")] * 2, "home_id long, entity_id string")
    assert {r.event_id: (r.prev_state, r.home_state) for r in FD.track_states(events, of=sensors).collect()} == {
        k: found[k] for k in (2, 3, 5)
    }


def test_a_day_needs_its_events_and_one_row_per_known_device():
    day = pa.table({
        "event_id": [7, 3, 8], "home_id": [1, 1, 1], "entity_id": ["light.a", "sensor.b", "light.a"], "t": [90, 10, 95],
        "new_state": ["on", "5", "off"], "wanted": [True, False, True],
    })
    found = FD._states_of_day(day)
    assert found["event_id"].to_pylist() == [7, 8] and found["prev_state"].to_pylist() == [None, "on"]
    assert [dict(m) for m in found["home_state"].to_pylist()] == [{"sensor.b": "5", "light.a": "on"}, {"sensor.b": "5", "light.a": "off"}]
