"""Capture Spark job metrics and query plans for a block of code from the session's event log."""

import json
import time
import uuid
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

EXCLUDED_EVENTS = (
    "SparkListenerTaskStart",
    "SparkListenerTaskEnd",
    "SparkListenerStageSubmitted",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


@dataclass
class JobMetrics:
    """The job count, the number of rows read, shuffled and written, and the physical plan of every query.

    `bytes_moved` is the total number of bytes shuffled, spilled and written.
    """

    n_jobs: int = 0
    rows_read: int = 0
    shuffled_rows: int = 0
    rows_written: int = 0
    bytes_moved: int = 0
    plans: list[str] = field(default_factory=list)

    def note(self, event):
        event_type = event["Event"].rpartition("SparkListener")[2]
        self.n_jobs += event_type == "JobStart"
        if event_type == "SQLExecutionStart":
            self.plans.append(event["physicalPlanDescription"])
        if event_type == "StageCompleted":
            stage_metrics = {
                metric["Name"]: metric["Value"]
                for metric in event["Stage Info"]["Accumulables"]
            }
            self.rows_read += stage_metrics.get("internal.metrics.input.recordsRead", 0)
            self.shuffled_rows += stage_metrics.get(
                "internal.metrics.shuffle.write.recordsWritten", 0
            )
            self.rows_written += stage_metrics.get(
                "internal.metrics.output.recordsWritten", 0
            )
            for name in (
                "shuffle.write.bytesWritten",
                "diskBytesSpilled",
                "output.bytesWritten",
            ):
                self.bytes_moved += stage_metrics.get(f"internal.metrics.{name}", 0)


@contextmanager
def recorded_work(spark):
    """Yield a `JobMetrics` that is populated when the block exits."""
    (path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("[!.]*")
    metrics = JobMetrics()
    with path.open("rb") as log_file:
        log_file.seek(0, 2)
        list(_read_flushed_lines(spark, log_file))
        yield metrics
        for line in _read_flushed_lines(spark, log_file):
            metrics.note(json.loads(line))


def _read_flushed_lines(spark, log_file):
    """Run a marker job and yield log lines up to its start event, since events are written asynchronously."""
    marker, line = uuid.uuid4().hex, b""
    spark.sparkContext.setJobDescription(marker)
    spark.range(1, numPartitions=1).collect()
    spark.sparkContext.setJobDescription(None)
    deadline = time.monotonic() + 300
    while time.monotonic() < deadline:
        line += log_file.readline()
        if not line.endswith(b"\n"):
            time.sleep(0.02)
        elif marker.encode() in line and b"SparkListenerJobStart" in line:
            return
        else:
            yield line
            line = b""
    raise TimeoutError("the event log did not catch up")
