"""Typed errors raised by sensorlake jobs and lookups."""


class SensorLakeError(Exception):
    """Base class of every error the library raises on purpose."""


class InvalidParameterError(SensorLakeError, ValueError):
    """A lookup or job parameter is out of its allowed range or unknown."""


class ZoneNotFoundError(SensorLakeError, FileNotFoundError):
    """A lake zone that a job reads does not exist (nothing was written yet)."""
