"""Loading a data folder's tables once per job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sensorlake.functions.rules import SensorRules
from sensorlake.operators import ingest
from sensorlake.session import configure
from sensorlake.sources.lake import read_curated
from sensorlake.sources.log import LogSource
from sensorlake.sources.tables import read_rules, read_table, table_path


@dataclass
class Inputs:
    spark: SparkSession
    data_dir: str

    def __post_init__(self) -> None:
        configure(self.spark)
        self._rules: SensorRules | None = None

    @property
    def log_source(self) -> LogSource:
        return LogSource(path=table_path(self.data_dir, "sensor_log"))

    def log(self) -> DataFrame:
        return self.log_source.read(self.spark)

    def rules(self) -> SensorRules:
        if self._rules is None:
            self._rules = read_rules(self.spark, self.data_dir)
        return self._rules

    def rules_table(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "sensor_rules")

    def submissions(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "submissions")

    def outbox(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "outbox_readings")

    def curated(self, zone: str | None = None, *, missing_ok: bool = False) -> DataFrame:
        """The stored curated zone at ``zone``, else curated readings derived from the log.

        A missing zone raises ``ZoneNotFoundError``, or has no readings when ``missing_ok``.
        """
        if zone is not None:
            return read_curated(self.spark, zone, missing_ok=missing_ok)
        return ingest.curate(self.log(), self.rules())
