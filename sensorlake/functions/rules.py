"""Per-sensor validation rules compiled into Column expressions.

A rule names a sensor type, its one accepted unit, the physically plausible
range (both ends included) and optional anomaly thresholds (strict).  The rule
table is configuration, not data: it holds one row per sensor type and does not
grow with the readings.  It is read once and becomes constant maps from sensor type
to unit, range and thresholds.  Validation therefore needs no join, and its generated
code is the same for three sensor types and for thousands, on batch and streaming plans.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.errors import InvalidParameterError
from sensorlake.schemas import RULES_SCHEMA


@dataclass(frozen=True)
class SensorRule:
    sensor_type: str
    unit: str
    plausible_min: float
    plausible_max: float
    anomaly_below: float | None = None
    anomaly_above: float | None = None


# The default fleet configuration: sensor type, unit, plausible range (inclusive)
# and anomaly thresholds (strictly below / strictly above).
DEFAULT_RULES = (
    SensorRule("temperature", "C", -40.0, 85.0, None, 35.0),
    SensorRule("humidity", "%", 0.0, 100.0, None, 90.0),
    SensorRule("pressure", "hPa", 870.0, 1100.0, 990.0, 1030.0),
)


class SensorRules:
    """An ordered set of sensor rules with Column builders."""

    def __init__(self, rules: tuple[SensorRule, ...] | list[SensorRule] = DEFAULT_RULES):
        rules = tuple(rules)
        names = [r.sensor_type for r in rules]
        if len(set(names)) != len(names):
            raise InvalidParameterError("sensor types in the rule set must be unique")
        self.rules = rules

    @classmethod
    def from_dataframe(cls, rules_df: DataFrame) -> "SensorRules":
        """Read a rule table (``sensor_rules`` layout), one row per sensor type."""
        rows = rules_df.select(*RULES_SCHEMA.fieldNames()).collect()
        return cls(
            [
                SensorRule(
                    r["sensor_type"],
                    r["unit"],
                    float(r["plausible_min"]),
                    float(r["plausible_max"]),
                    None if r["anomaly_below"] is None else float(r["anomaly_below"]),
                    None if r["anomaly_above"] is None else float(r["anomaly_above"]),
                )
                for r in rows
            ]
        )

    @property
    def sensor_types(self) -> tuple[str, ...]:
        return tuple(r.sensor_type for r in self.rules)

    def to_dataframe(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [
                (r.sensor_type, r.unit, r.plausible_min, r.plausible_max, r.anomaly_below, r.anomaly_above)
                for r in self.rules
            ],
            RULES_SCHEMA,
        )

    def require(self, sensor_type: str) -> str:
        """Check a sensor-type parameter against the configured types (exact match)."""
        if sensor_type not in self.sensor_types:
            raise InvalidParameterError(
                f"unknown sensor type {sensor_type!r}; configured: {', '.join(self.sensor_types)}"
            )
        return sensor_type

    # -- Column builders -------------------------------------------------

    def _attribute(self, sensor: Column, attribute: str, data_type: str) -> Column:
        """The attribute of the sensor's rule, null when it has none."""
        if not self.rules:
            return F.lit(None).cast(data_type)
        entries = [(F.lit(r.sensor_type), F.lit(getattr(r, attribute)).cast(data_type)) for r in self.rules]
        return F.try_element_at(F.create_map(*chain.from_iterable(entries)), sensor)

    def is_configured(self, sensor: Column) -> Column:
        """Exact, case-sensitive membership in the configured sensor types."""
        if not self.rules:
            return F.lit(False)
        return F.coalesce(sensor.isin(*self.sensor_types), F.lit(False))

    def unit_of(self, sensor: Column) -> Column:
        return self._attribute(sensor, "unit", "string")

    def plausible_min(self, sensor: Column) -> Column:
        return self._attribute(sensor, "plausible_min", "double")

    def plausible_max(self, sensor: Column) -> Column:
        return self._attribute(sensor, "plausible_max", "double")

    def is_plausible(self, sensor: Column, value: Column) -> Column:
        """Value within the sensor's plausible range, both ends included; NaN is not."""
        return F.coalesce(
            ~F.isnan(value) & value.between(self.plausible_min(sensor), self.plausible_max(sensor)),
            F.lit(False),
        )

    def has_unit(self, sensor: Column, unit: Column) -> Column:
        """Unit equal, byte for byte, to the sensor's configured unit."""
        return F.coalesce(unit == self.unit_of(sensor), F.lit(False))

    def is_anomalous(self, sensor: Column, value: Column) -> Column:
        """Strictly below ``anomaly_below`` or strictly above ``anomaly_above``; a
        missing threshold never fires."""
        below = F.coalesce(value < self._attribute(sensor, "anomaly_below", "double"), F.lit(False))
        above = F.coalesce(value > self._attribute(sensor, "anomaly_above", "double"), F.lit(False))
        return below | above
