"""Tunable settings of the telemetry jobs.

Every value here is a default that callers may override; none is baked into
an operator.  Durations are Spark interval strings so they can be handed
straight to ``F.window`` and ``withWatermark``.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class WindowSpec:
    """Event-time window: length, slide and the lateness the stream tolerates."""

    length: str = "5 minutes"
    slide: str = "1 minute"
    watermark: str = "10 minutes"

    @property
    def tumbling(self) -> bool:
        return self.length == self.slide


HOURLY = WindowSpec(length="1 hour", slide="1 hour")


@dataclass(frozen=True)
class Thresholds:
    """Alert thresholds; comparisons are strict (a value at the limit does not alert)."""

    low_battery: float = 20.0
    critical_battery: float = 15.0
    high_reading: float = 30.0


@dataclass(frozen=True)
class PhysicalRange:
    low: float
    high: float


# Physical range of each device type, used to clamp readings.
PHYSICAL_RANGES: dict[str, PhysicalRange] = {
    "Temperature": PhysicalRange(-50.0, 60.0),
    "Humidity": PhysicalRange(0.0, 100.0),
}

# Noise level (one standard deviation) of each device type's signal.
NOISE_SIGMA: dict[str, float] = {"Temperature": 0.5, "Humidity": 1.0}

# Battery cost of one reading, in percent.
BATTERY_COST_PER_READING = 0.5

# Topic of each device type.
TOPIC_OF_TYPE: dict[str, str] = {"Temperature": "temperature", "Humidity": "humidity"}

# Status names a device may report, after normalisation.
STATUS_NAMES = ("ON", "OFF", "MAINTENANCE", "ERROR")


@dataclass(frozen=True)
class Triggers:
    """Processing-time triggers of the streaming job."""

    raw_archive: str = "2 seconds"
    metrics: str = "1 minute"


@dataclass(frozen=True)
class StreamSettings:
    window: WindowSpec = field(default_factory=WindowSpec)
    thresholds: Thresholds = field(default_factory=Thresholds)
    triggers: Triggers = field(default_factory=Triggers)
    topics: tuple[str, ...] = ("temperature", "humidity")
