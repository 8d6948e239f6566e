"""Spark execution metrics for a block of test code, read from a dedicated event log."""

import json
import tempfile
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path


@dataclass
class ExecutionMetrics:
    events: list[dict] = field(default_factory=list)

    def _total(self, group: str, metric: str) -> int:
        return sum(
            event["Task Metrics"][group][metric]
            for event in self.events
            if "Task Metrics" in event
        )

    @property
    def rows_read(self) -> int:
        return self._total("Input Metrics", "Records Read")

    @property
    def rows_written(self) -> int:
        return self._total("Output Metrics", "Records Written")

    @property
    def bytes_shuffled(self) -> int:
        return self._total("Shuffle Write Metrics", "Shuffle Bytes Written")

    @property
    def rows_shuffled(self) -> int:
        return self._total("Shuffle Write Metrics", "Shuffle Records Written")

    @property
    def most_rows_shuffled_to_a_task(self) -> int:
        tasks = (
            event["Task Metrics"] for event in self.events if "Task Metrics" in event
        )
        return max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)

    @property
    def plans(self) -> str:
        return "\n".join(
            event.get("physicalPlanDescription", "") for event in self.events
        )

    @property
    def sources_of_single_partitions(self) -> set[str]:
        """Names of the operators whose entire output was shuffled to a single partition."""
        operators = set()
        stack = [
            (event["sparkPlanInfo"], False)
            for event in self.events
            if "sparkPlanInfo" in event
        ]
        while stack:
            node, feeds_single_partition = stack.pop()
            if not node["nodeName"].startswith(("WholeStageCodegen", "InputAdapter")):
                operators |= {node["nodeName"]} if feeds_single_partition else set()
                feeds_single_partition = node["simpleString"].startswith(
                    "Exchange SinglePartition"
                )
            stack += [(child, feeds_single_partition) for child in node["children"]]
        return operators


@contextmanager
def recording(spark):
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = ExecutionMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "events").open(encoding="utf-8") as log_file:
            metrics.events += map(json.loads, log_file)
