"""Groups with far higher flag rates, against a comparison of all groups in plain Python."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from civicqa.operators.flag_sources import ATTRIBUTES, flag_sources
from civicqa.operators.flags import RULES
from civicqa.plans.pipeline import build_layers
from tests.rows import raw_frame


def test_segments_equal_those_of_a_full_comparison(spark):
    rng = random.Random(6)
    rows = []
    for i in range(1500):
        row = {"unique_key": str(i), "agency": rng.choice("AB"), "complaint_type": rng.choice(["Noise", "Heat", None]), "location_type": rng.choice(["Street", None, ""]),
               "city": rng.choice(["North", "South"]), "open_data_channel_type": rng.choice(["PHONE", "ONLINE"])}
        if rng.random() < (0.8 if (row["agency"], row["city"]) == ("A", "North") and row["complaint_type"] is None else 0.05):
            row["latitude"] = None
        if rng.random() < (0.5 if row["location_type"] is None and row["open_data_channel_type"] == "PHONE" else 0.01):
            row["incident_address"] = " "
        rows.append(row)
    flagged = build_layers(raw_frame(spark, rows)).flagged
    given = flagged.select(*ATTRIBUTES, *[r.column().alias(r.label) for r in RULES]).collect()
    total, hit = Counter(), Counter()
    for r in given:
        for n in range(6):
            for used in combinations(ATTRIBUTES, n):
                key = (used, tuple(r[a] for a in used))
                total[key] += 1
                hit.update((key, rule.label) for rule in RULES if r[rule.label])
    expected = {}
    for (key, label), n in hit.items():
        used, values = key
        wider = [(used[:i] + used[i + 1:], values[:i] + values[i + 1:]) for i in range(len(used))]
        if n >= 5 and used and all(n * total[w] >= 2 * hit[w, label] * total[key] for w in wider):
            own = dict(zip(used, values, strict=True))
            lift = min(n / total[key] / (hit[w, label] / total[w]) for w in wider)
            expected[(label, ",".join(used), *(own.get(a) for a in ATTRIBUTES), total[key], n)] = pytest.approx(lift)
    found = flag_sources(flagged).collect()
    assert {tuple(r)[:-1]: r["lift"] for r in found} == expected and len(found) == len(expected) > 3
    assert flag_sources(flagged.where("false")).collect() == []
