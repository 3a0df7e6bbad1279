"""The daily run: publish a set of reports, log each outcome, and resume after an interruption."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitbook.concurrency import map_concurrently
from unitbook.period import Period, resolve_run_date
from unitbook.plans.calendar import reporting_period
from unitbook.reports.catalogue import REPORTS, Report
from unitbook.sources.registry import Registry
from unitbook.storage.files import Folder
from unitbook.storage.snapshots import replace_table

logger = logging.getLogger(__name__)

OUTCOME_WRITTEN = "written"
OUTCOME_FAILED = "failed"

_LOG_COLUMNS = {
    "report": "string",
    "period_start": "date",
    "period_end": "date",
    "outcome": "string",
    "rows_written": "bigint",
    "error": "string",
}


def run_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    names: Iterable[str] = REPORTS,
    run_date: date | None = None,
    periods: Mapping[str, Period] | None = None,
    *,
    refresh: bool = False,
) -> DataFrame:
    """Publish reports to ``<output_dir>/<run date>/<name>`` and return their run log entries.

    ``periods`` overrides the default month-to-date period per report. A failed report is logged
    with its error and does not block the others. A rerun skips reports that were already
    written for the same period, unless ``refresh`` is set.
    """
    names, periods = list(dict.fromkeys(names)), periods or {}
    unknown = sorted({*names, *periods} - REPORTS.keys())
    if unknown or not names:
        raise ValueError(
            f"Name one or more of the reports {list(REPORTS)}; unknown: {unknown}"
        )
    run_date = resolve_run_date(run_date)
    registry = Registry.from_parquet(spark, data_dir)
    run = _ReportRun(registry, f"{output_dir}/{run_date}", run_date, refresh)
    map_concurrently(
        spark, lambda name: run.produce(REPORTS[name], periods.get(name)), names
    )
    return run.read_log(names)


@dataclass(frozen=True)
class _ReportRun:
    """Publishes reports for one run date, writing each report's log entry after its output."""

    registry: Registry
    folder: str
    run_date: date
    refresh: bool

    def produce(self, report: Report, period: Period | None) -> None:
        entry = {"report": report.name}
        path = f"{self.folder}/{report.name}"
        try:
            period = period or reporting_period(self.registry, self.run_date)
            entry["period_start"] = None if report.is_as_of else period.start
            entry["period_end"] = period.end
            entry["outcome"] = OUTCOME_WRITTEN
            if not self.refresh and self._exists(path) and self._is_logged(entry):
                return
            # Invalidate the old log entry first, so a crash cannot leave it describing new output.
            Folder(
                self.registry.spark, self._log_path(report.name)
            ).recovered().supersede()
            report_df = report.publish(self.registry, path, self.run_date, period)
            entry["rows_written"] = report_df.count()
        except Exception as error:
            logger.exception("Report %s failed", report.name)
            entry |= {"outcome": OUTCOME_FAILED, "error": str(error)}
        self._write_log(entry)

    def read_log(self, names: Iterable[str]) -> DataFrame:
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _LOG_COLUMNS.items()
        )
        return self.registry.spark.read.schema(schema).parquet(
            *map(self._log_path, names)
        )

    def _is_logged(self, entry: dict) -> bool:
        name = entry["report"]
        if not self._exists(self._log_path(name)):
            return False
        return entry.items() <= self.read_log([name]).first().asDict().items()

    def _write_log(self, entry: dict) -> None:
        values = [
            F.lit(entry.get(name)).cast(data_type).alias(name)
            for name, data_type in _LOG_COLUMNS.items()
        ]
        entry_df = self.registry.spark.range(1, numPartitions=1).select(*values)
        replace_table(entry_df, self._log_path(entry["report"]))

    def _log_path(self, name: str) -> str:
        return f"{self.folder}/run_log/{name}"

    def _exists(self, path: str) -> bool:
        return Folder(self.registry.spark, path).recovered().exists()
