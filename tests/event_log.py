"""Collect task metrics for a block of code from the Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class Task(NamedTuple):
    stage: int
    rows_from_files: int
    rows_from_shuffle: int


@contextmanager
def logged_tasks(spark: SparkSession, folder: Path) -> Iterator[list[Task]]:
    """Log Spark events to ``folder`` and yield a list that is filled with task metrics on exit."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    log_name = f"events-{uuid4().hex}"
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    tasks: list[Task] = []
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / log_name).read_text(encoding="utf-8").split("\n"):
        if line.startswith('{"Event":"SparkListenerTaskEnd"'):
            event = json.loads(line)
            if metrics := event.get("Task Metrics"):
                input_metrics = metrics["Input Metrics"]
                shuffle_metrics = metrics["Shuffle Read Metrics"]
                records_read = (
                    input_metrics["Records Read"],
                    shuffle_metrics["Total Records Read"],
                )
                tasks.append(Task(event["Stage ID"], *records_read))
