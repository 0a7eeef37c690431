"""Tasks hold a bounded share of large tables, however the files are cut."""
from tillsight.operators import repeats


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_number_of_tasks(spark):
    cores = spark.sparkContext.defaultParallelism
    assert [repeats.tasks_for(spark.range(n), 20_000) for n in (0, 1, 5_001, 10**6)] == [1, 1, min(2, cores), max(50, cores)]
