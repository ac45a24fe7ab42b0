import math
import os
import random

import pytest

from comparing import assert_same_rows, duck
from inplay.operators.drift import distribution_distances
from inplay.plans import monitoring, monitoring_sql


def plain_distance(a, b, numbers):
    a, b = ([v for v in side if v is not None and v == v] for side in (a, b))
    if not a or not b:
        return None
    if numbers:
        return max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in {*a, *b})
    return sum(abs(a.count(x) / len(a) - b.count(x) / len(b)) for x in {*a, *b}) / 2


def test_distances_equal_plain_ones(spark):
    pick = random.Random(5)
    kinds = "tied double, wide double, same double, apart double, gone double, kind string"

    def rows(n, shift):
        return [(pick.choice([1.0, 1.0, 1.0, 2.0 + shift, None, math.nan]), pick.gauss(shift, 1), float(i % 3), i + 1e6 * shift,
                 None if shift else 1.0, pick.choice(["a", "A", " a", "", None])) for i in range(n)]

    old, new = rows(900, 0), rows(300, 1)
    names = [c.split()[0] for c in kinds.split(", ")]
    found = distribution_distances(spark.createDataFrame(old, kinds), spark.createDataFrame(new, kinds), names[:-1], names[-1:])
    found = {r.feature: r for r in found.collect()}
    assert list(found) and set(found) == set(names)
    for i, name in enumerate(names):
        a, b = [r[i] for r in old], [r[i] for r in new]
        assert found[name].distance == pytest.approx(plain_distance(a, b, name != "kind"))
        assert found[name].old_missing_share == sum(v is None or v != v for v in a) / len(a)
    assert found["same"].distance == 0 and found["apart"].distance == 1
    none = spark.createDataFrame([], kinds)
    assert {(r.old_missing_share, r.new_missing_share, r.distance)
            for r in distribution_distances(none, none, names[:-1], names[-1:]).collect()} == {(None, None, None)}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_drift_reports_equal_sql(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    assert_same_rows(monitoring.serving_drift_report(spark, folder), duck(folder), monitoring_sql.SERVING_DRIFT_SQL)
    assert_same_rows(monitoring.season_drift_report(spark, folder), duck(folder), monitoring_sql.SEASON_DRIFT_SQL)
