"""Recovery drill that injects a mid-write failure into a refresh to test restarts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from ludomart.functions import quoted
from ludomart.marts.catalog import MARTS
from ludomart.plans.refresh import Run, take_snapshot
from ludomart.plans.runs import RetryPolicy, exclusive_run
from ludomart.scope import Scope
from ludomart.sources.table import Warehouse

_INJECTED_FAILURE_MESSAGE = "stopped by the recovery drill"


def refresh_and_fail_at(
    mart_name: str, log: DataFrame, warehouse: Warehouse, scope: Scope
) -> None:
    """Refresh the marts listed before ``mart_name``, then fail the last task that writes that mart."""
    mart_index = [mart.name for mart in MARTS].index(mart_name)
    target_mart = MARTS[mart_index]

    def build_with_failure(*args, **kwargs) -> DataFrame:
        df = target_mart.build(*args, **kwargs)
        failing_df = warehouse.spark.range(1).selectExpr(
            f"raise_error({quoted(_INJECTED_FAILURE_MESSAGE)}) AS {df.columns[0]}"
        )
        return df.unionByName(failing_df, allowMissingColumns=True)

    try:
        with exclusive_run(warehouse) as run_number:
            take_snapshot(log, warehouse, scope)
            run = Run(warehouse, run_number, RetryPolicy(retries=0))
            run.catch_up(MARTS[:mart_index])
            run.catch_up([replace(target_mart, build=build_with_failure)])
    except PySparkException as error:
        if _INJECTED_FAILURE_MESSAGE not in str(error):
            raise
