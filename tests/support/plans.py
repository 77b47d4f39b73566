"""Test helpers for inspecting Spark physical plans and execution metrics."""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def get_last_write_plan(spark: SparkSession, table: str) -> str:
    """Return the physical plan of the latest write to a warehouse table, including operators Spark adds for writing."""
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(index).physicalPlanDescription()
        for index in reversed(range(executions.size()))
    )
    return next(
        plan for plan in plans if re.search(rf"Arguments: \S*/{table}/_write=", plan)
    )


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total number of rows read by its scans."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(group_id)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage).inputRecords()
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    )


def get_shuffle_partitionings(df: DataFrame) -> list[str]:
    """Return the partitioning of each shuffle in the plan, last first, excluding those that populate a cached table."""
    plan = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("InMemoryRelation")[0]
    )
    return re.findall(r"\bExchange (\w+(?:\(.*\))?)", re.sub(r"#\d+L?", "", plan))
