from inplay.plans import raw, requests, runs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_preparation_is_one_narrow_native_stage(spark, sf01):
    plan = _plan(raw.prepare_features(spark, sf01))
    assert "Exchange" not in plan
    assert "Python" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_request_scan_reads_only_needed_columns(spark, sf01):
    plan = _plan(requests.pitch_category(spark, sf01))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "pitch_type" in schema and "request_id" in schema
    assert "bat_speed" not in schema and "received_at" not in schema


def test_run_lookup_pushes_filters_into_the_scan(spark, sf01):
    plan = _plan(runs.best_model(spark, sf01))
    assert "PushedFilters" in plan and "stage" in plan[plan.index("PushedFilters"):]


def test_outcome_statistics_aggregate_partially_before_the_shuffle(spark, sf01):
    plan = _plan(raw.outcome_feature_stats(spark, sf01))
    assert plan.count("HashAggregate") + plan.count("ObjectHashAggregate") + plan.count("SortAggregate") >= 2
