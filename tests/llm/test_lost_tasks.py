"""Test retries of tasks that fail after emitting partial output."""

import pytest
from pyspark import TaskContext

from stakewatch.llm import queries


@pytest.mark.parametrize(
    "query",
    [queries.shuffled_shards, queries.source_divergence, queries.benchmark_matches],
)
def test_task_retry_produces_same_result(
    spark, sample_dir, tmp_path, monkeypatch, query
):
    expected = sorted(query(spark, sample_dir).collect())
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow
    failure_marker = str(tmp_path / "deaths")

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            for batch in func(batches):
                yield batch
                if TaskContext.get().attemptNumber() == 0:
                    open(failure_marker, "a").close()
                    raise RuntimeError("this failure is made up for the test")

        return map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
    assert sorted(query(spark, sample_dir).collect()) == expected
    assert (tmp_path / "deaths").exists()
