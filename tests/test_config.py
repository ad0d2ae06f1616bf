from lakehold.plans.ingest import Lake


def test_python_batches_are_bounded(spark, tmp_path):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    try:
        for given, kept in (("10000", "500"), ("0", "500"), ("7", "7")):
            spark.conf.set(key, given)
            Lake(spark, str(tmp_path))
            assert spark.conf.get(key) == kept
    finally:
        spark.conf.set(key, before)
