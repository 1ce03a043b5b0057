"""Helpers for inspecting physical plans and their execution metrics."""

import contextlib
import io
from collections.abc import Iterator

from pyspark.sql import DataFrame


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def collect_operator_metrics(df: DataFrame, name_prefix: str) -> list[dict[str, int]]:
    """Run the query and return the metrics of each operator whose name starts with `name_prefix`."""
    as_java = df.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def iter_metrics(node) -> Iterator[dict[str, int]]:
        name = node.nodeName()
        if name.startswith(name_prefix):
            yield {
                key: metric.value() for key, metric in as_java(node.metrics()).items()
            }
        if name == "AdaptiveSparkPlan":
            children = [node.executedPlan()]
        else:
            children = (
                [node.plan()]
                if name.endswith("QueryStage")
                else as_java(node.children())
            )
        for child in children:
            yield from iter_metrics(child)

    df.collect()
    return list(iter_metrics(df._jdf.queryExecution().executedPlan()))


def collect_scan_metrics(df: DataFrame) -> list[dict[str, int]]:
    """Run the query and return the metrics of each Parquet scan."""
    return collect_operator_metrics(df, "Scan parquet")
