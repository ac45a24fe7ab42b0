import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from comparing import duck, rows_of
from inplay.operators import models, sampling
from inplay.plans import models as model_jobs
from inplay.plans import raw_sql, streams
from inplay.streaming import jobs


def test_class_quotas_reproduce_published_split():
    # Four classes with the published holdout margins scaled back to the full table.
    counts = {"Extra-Base Hit": 6465, "Home Run": 6830, "Out": 12055, "Single": 15075}
    quotas = sampling.class_quotas(counts)
    assert sum(quotas.values()) == 8085
    assert sum(counts.values()) - sum(quotas.values()) == 32340


def test_split_is_exact_and_ignores_partitioning(spark):
    rows = [Row(v=i % 37, c="a" if i % 3 else "b") for i in range(2000)]
    # Made-up rows: many exact copies, so the boundary bucket holds repeated keys.
    rows += [Row(v=999, c="a")] * 700
    df = spark.createDataFrame(rows)
    a_train, a_test, info = sampling.stratified_split(df, "c")
    b_train, b_test, _ = sampling.stratified_split(df.repartition(7), "c")
    assert a_test.count() == sum(v["test_rows"] for v in info.values())
    for c, v in info.items():
        assert a_test.filter(F.col("c") == c).count() == v["test_rows"]
    assert rows_of(a_test.drop(sampling.KEY).collect()) == rows_of(b_test.drop(sampling.KEY).collect())
    assert a_train.count() + a_test.count() == df.count()


def test_fixed_sample_is_bounded_and_stable(spark):
    df = spark.createDataFrame([Row(v=i % 10) for i in range(500)])
    a = sampling.fixed_size_sample(df, 100).collect()
    b = sampling.fixed_size_sample(df.repartition(5), 100).collect()
    assert len(a) == 100 and rows_of(a) == rows_of(b)
    assert len(sampling.fixed_size_sample(df, 1000).collect()) == 500


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    bundle, split = model_jobs.fitted_family(spark, sf001, "catboost", {"n_estimators": 5, "max_depth": 3})
    return bundle, split


def test_probabilities_sum_to_one_and_store_round_trips(spark, fitted, tmp_path):
    bundle, split = fitted
    scored = bundle.score(split.test).select("probabilities", "prediction").collect()
    for r in scored:
        assert abs(sum(r["probabilities"]) - 1.0) < 1e-9
        assert r["prediction"] == r["probabilities"].index(max(r["probabilities"]))
    bundle.save(str(tmp_path / "bundle"))
    loaded = models.ModelBundle.load(spark, str(tmp_path / "bundle"))
    again = loaded.score(split.test).select("probabilities", "prediction").collect()
    assert [r["probabilities"] for r in scored] == [r["probabilities"] for r in again]
    assert loaded.labels == bundle.labels


def test_stream_class_counts_equal_batch_and_survive_restart(spark, sf001):
    first = streams.stream_class_distribution(spark, sf001).collect()
    second = streams.stream_class_distribution(spark, sf001).collect()
    want = duck(sf001).sql(raw_sql.CLASS_DISTRIBUTION_SQL).fetchall()
    assert rows_of(first) == rows_of(want) == rows_of(second)


def test_stream_pages_keep_latest_fetch_rows(spark, sf001):
    out = streams.stream_prepare_pages(spark, sf001)
    keys = out.select("season", "page_no", "row_no")
    assert keys.count() == keys.distinct().count()
    again = streams.stream_prepare_pages(spark, sf001)
    assert rows_of(out.collect()) == rows_of(again.collect())


def test_stream_of_unusable_pages_keeps_all_columns(spark, sf001, tmp_path):
    stored = spark.read.parquet(f"{sf001}/search_pages.parquet")
    # Made up for the test: every fetch failed.
    stored.withColumn("html", F.lit("503 Service Unavailable")).write.parquet(str(tmp_path / "search_pages.parquet"))
    found = jobs.prepare_pages_stream(spark, str(tmp_path), str(tmp_path / "state"), str(tmp_path / "checkpoint"))
    assert found.count() == 0 and found.dtypes == streams.stream_prepare_pages(spark, sf001).dtypes


def test_bundle_saves_from_a_worker_thread(spark, fitted, tmp_path):
    from concurrent.futures import ThreadPoolExecutor
    bundle, _ = fitted
    with ThreadPoolExecutor(max_workers=1) as pool:
        pool.submit(bundle.save, str(tmp_path / "threaded")).result()
    assert models.ModelBundle.load(spark, str(tmp_path / "threaded")).labels == bundle.labels
