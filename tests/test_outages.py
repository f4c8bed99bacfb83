"""Outages against looking at every pair of them, and champions judged by hand-built changes."""

import random

from hearth.operators import outages as O
from tests.test_guards import at, seconds


def test_outages_equal_a_plain_loop(spark):
    rng = random.Random(5)
    rows = [(i, h, f"d{rng.randrange(6)}", rng.choice(["on", "5", "", None, "unknown", "unavailable"]), at(rng.randrange(4000)))
            for h in (1, 2) for i in range(h * 1000, h * 1000 + 300)]
    rows += [(5000, 1, "dead", "unavailable", at(1)), (5001, 1, "fine", "on", at(1))]
    wanted = []
    for home, device in {(r[1], r[2]) for r in rows}:
        own, run = sorted((r for r in rows if r[1:3] == (home, device)), key=lambda r: (r[4], r[0])), []
        for row in [*own, None]:
            if row and row[3] not in ("on", "5"):
                run.append(row)
            elif run:
                wanted.append([run[0][0], home, device, seconds(run[0][4]), row and seconds(row[4]), len(run)])
                run = []
    for one in wanted:
        end = float("inf") if one[4] is None else one[4]
        one.append(len({o[2] for o in wanted if o[1] == one[1] and o[3] <= end and (o[4] is None or o[4] >= one[3])}))
    table = spark.createDataFrame(rows, "state_id long, home_id long, entity_id string, state string, ts timestamp")
    found = O.with_devices_out(O.device_outages(table)).collect()
    assert sorted([r[0], r[1], r[2], seconds(r[3]), seconds(r[4]), r[5], r[6]] for r in found) == sorted(wanted)
