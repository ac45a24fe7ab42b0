import datetime as dt

from comparing import rows_of
from inplay.plans import monitoring


def test_accuracy_counts_the_latest_usable_play(spark):
    def at(month, day=1):
        return dt.datetime(2025, month, day)
    # Made-up requests: a corrected play, a blank correction, a tie, none at all, and one recorded months later.
    requests = spark.createDataFrame([(1, "api", at(3, 31)), (2, "api", at(3)), (3, "api", at(3)), (4, "api", at(3)),
                                      (5, "web", at(4))], "request_id long, channel string, requested_at timestamp")
    outcomes = spark.createDataFrame(
        [(10, 1, at(4), "Single"), (11, 1, at(4, 2), "Double"), (12, 2, at(4), "Field Out"), (13, 2, at(5), "  "),
         (14, 3, at(4), "Single"), (15, 3, at(4), "Home Run"), (16, 5, at(12), "Sac Bunt"), (17, 99, at(4), "Single")],
        "outcome_id long, request_id long, recorded_at timestamp, result string")
    scored = "request_id long, predicted_class string"
    predicted = spark.createDataFrame([(i, "Extra-Base Hit") for i in range(1, 6)], scored)
    ruled = spark.createDataFrame([(1, "Out"), (2, "Out"), (3, "Home Run"), (4, "Out"), (5, None)], scored)
    found = monitoring.accuracy_by_month(requests, predicted, ruled, monitoring.observed_classes(outcomes))
    assert rows_of(found.collect()) == rows_of([
        ("api", dt.date(2025, 3, 1), 4, 3, 1, 1 / 3, 2 / 3), ("web", dt.date(2025, 4, 1), 1, 1, 0, 0.0, 0.0)])
    none = monitoring.accuracy_by_month(requests, predicted, ruled, monitoring.observed_classes(outcomes.limit(0)))
    assert {(r.observed, r.accuracy, r.rule_accuracy) for r in none.collect()} == {(0, None, None)}
