"""Helpers to capture a code block's plans and metrics from the Spark event log, and to simulate shuffle loss."""

from __future__ import annotations

import json
import re
import threading
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path


@dataclass
class ExecutionMetrics:
    """The final plan of each action, plus input and shuffle write row counts per stage.

    ``largest_task`` is the maximum number of shuffle rows read by a single task.
    """

    plans: dict[int, dict] = field(default_factory=dict)
    scanned: Counter[int] = field(default_factory=Counter)
    shuffled: Counter[int] = field(default_factory=Counter)
    largest_task: int = 0

    def nodes(self) -> list[dict]:
        """Return the nodes of all recorded plans."""
        return [node for plan in self.plans.values() for node in _walk_plan(plan)]

    def undistributed(self) -> list[str]:
        """Return nodes that run Python, compare all row pairs, or shuffle to one partition with no aggregate or limit."""

        def is_unreduced_single_partition(node: dict) -> bool:
            is_single_partition = node["simpleString"].startswith(
                "Exchange SinglePartition"
            )
            return is_single_partition and not any(
                re.search("Aggregate|Limit", subnode["nodeName"])
                for subnode in _walk_plan(node)
            )

        expensive_pattern = re.compile(
            "Python|Pandas|Arrow|CartesianProduct|NestedLoopJoin"
        )
        return [
            node["simpleString"]
            for node in self.nodes()
            if expensive_pattern.search(node["nodeName"])
            or is_unreduced_single_partition(node)
        ]


@contextmanager
def record_executions(spark, folder: Path) -> Iterator[ExecutionMetrics]:
    """Yield an :class:`ExecutionMetrics` that is populated when the ``with`` block exits."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = ExecutionMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_bytes().splitlines()):
        if "sparkPlanInfo" in event:
            metrics.plans[event["executionId"]] = event["sparkPlanInfo"]
        elif task_metrics := event.get("Task Metrics"):
            metrics.scanned[event["Stage ID"]] += task_metrics["Input Metrics"][
                "Records Read"
            ]
            metrics.shuffled[event["Stage ID"]] += task_metrics[
                "Shuffle Write Metrics"
            ]["Shuffle Records Written"]
            shuffle_records_read = task_metrics["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            metrics.largest_task = max(metrics.largest_task, shuffle_records_read)


@contextmanager
def simulate_shuffle_loss(spark) -> Iterator[set[int]]:
    """Simulate executor loss by unregistering all shuffle output, and yield the IDs of the affected jobs.

    The failure is injected once per job to stay within Spark's stage retry limit.
    """
    output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    affected_job_ids = set()
    stop_event = threading.Event()

    def inject_failures() -> None:
        while not stop_event.wait(0.01):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                affected_job_ids.update(new_job_ids)
                output_tracker.removeOutputsOnExecutor("driver")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
        future.result()


def _walk_plan(node: dict) -> Iterator[dict]:
    yield node
    for child in node["children"]:
        yield from _walk_plan(child)
