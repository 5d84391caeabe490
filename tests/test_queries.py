"""Test every query against its reference SQL on dirty and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.compare import assert_matches_sql
from tests.datasets import write_empty_dataset, write_dirty_dataset
from tillflow.queries import catalogue, sql
from tillflow.session import materialize

QUERIES = catalogue()

_FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def assert_no_forbidden_operators(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in _FORBIDDEN_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def checked_writes():
    """Check plans at write time, since a query that writes its result returns only a scan."""
    original_parquet = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_no_forbidden_operators(writer._df)
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


def check(spark, name: str, folder: str, is_empty: bool) -> None:
    result = QUERIES[name](spark, folder)
    assert_no_forbidden_operators(result)
    if name in sql.names():
        assert_matches_sql(result, folder, sql.statement(name))
    else:
        assert (result.toArrow().num_rows == 0) == is_empty


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir, tmp_path_factory, checked_writes):
    """Yield futures for the selected checks, run concurrently as each leaves most cores idle."""
    dataset_dirs = {
        "spoiled": write_dirty_dataset(
            f"{data_dir}/sf0.01", tmp_path_factory.mktemp("spoiled")
        ),
        "empty": write_empty_dataset(
            f"{data_dir}/sf0.001", tmp_path_factory.mktemp("empty")
        ),
    }
    selected_cases = (
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if getattr(item, "function", None) is test_query
    )
    pool = ThreadPoolExecutor(5)
    yield {
        (name, dataset): pool.submit(
            check, spark, name, dataset_dirs[dataset], dataset == "empty"
        )
        for name, dataset in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["spoiled", "empty"])
def test_query(outcomes, name, tables):
    outcomes[name, tables].result()


def test_forbidden_operator_is_detected_before_write(spark, checked_writes):
    with pytest.raises(AssertionError):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
