"""Inspect executed Spark plans and their metrics, including jobs triggered while a query is being built."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@contextmanager
def executed_nodes(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the description of every plan node executed in the block."""
    nodes = []
    spark.range(1).collect()
    first_execution_id = _get_last_execution_id(spark) + 1
    yield nodes
    for execution_id in range(first_execution_id, _get_last_execution_id(spark) + 1):
        nodes += [
            node.desc()
            for node in _items(
                _get_status_store(spark).planGraph(execution_id).allNodes()
            )
        ]


def count_matching_nodes(nodes: list[str], pattern: str) -> int:
    return sum(bool(re.search(pattern, node)) for node in nodes)


def rows_scanned(spark: SparkSession) -> int:
    """Return the number of rows read by Parquet scans in the last execution."""
    store = _get_status_store(spark)
    execution_id = _get_last_execution_id(spark)
    metric_values = {
        pair._1(): pair._2()
        for pair in _items(store.executionMetrics(execution_id).toList())
    }
    scans = [
        node
        for node in _items(store.planGraph(execution_id).allNodes())
        if node.name().startswith("Scan parquet")
    ]
    metrics = [
        metric
        for scan in scans
        for metric in _items(scan.metrics())
        if metric.name() == "number of output rows"
    ]
    return sum(
        int(metric_values[metric.accumulatorId()].replace(",", ""))
        for metric in metrics
    )


def rows_shuffled(spark: SparkSession) -> int:
    """Return the number of shuffle records written in the last execution."""
    store = _get_status_store(spark)
    execution_id = _get_last_execution_id(spark)
    metric_values = {
        pair._1(): pair._2()
        for pair in _items(store.executionMetrics(execution_id).toList())
    }
    shuffles = [
        node
        for node in _items(store.planGraph(execution_id).allNodes())
        if node.name() == "Exchange"
    ]
    metrics = [
        metric
        for node in shuffles
        for metric in _items(node.metrics())
        if metric.name() == "shuffle records written"
    ]
    return sum(
        int(metric_values[metric.accumulatorId()].replace(",", ""))
        for metric in metrics
    )


def _get_status_store(spark: SparkSession) -> JavaObject:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return spark._jsparkSession.sharedState().statusStore()


def _get_last_execution_id(spark: SparkSession) -> int:
    return _get_status_store(spark).executionsList().last().executionId()


def _items(scala_seq: JavaObject) -> list[JavaObject]:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]
