"""Plant configuration: domain constants, valid ranges and KPI targets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

# Machine states.
RUNNING = "Running"
IDLE = "Idle"
PLANNED_DOWNTIME = "Planned Downtime"
UNPLANNED_DOWNTIME = "Unplanned Downtime"
MAINTENANCE_MODE = "Maintenance Mode"
MACHINE_STATES = (RUNNING, IDLE, PLANNED_DOWNTIME, UNPLANNED_DOWNTIME, MAINTENANCE_MODE)

# Work-order types.
CORRECTIVE = "Corrective"
PREVENTIVE = "Preventive"
EMERGENCY = "Emergency"
MAINTENANCE_TYPES = (CORRECTIVE, PREVENTIVE, EMERGENCY)

# Valid operating range of each measurement (inclusive).
SENSOR_RANGES = {
    "temperature_c": (0.0, 200.0),
    "pressure_bar": (0.0, 15.0),
    "vibration_mm_s": (0.0, 30.0),
    "power_kw": (0.0, 400.0),
    "throughput_units_hr": (0.0, 200.0),
}
TEMPERATURE = "temperature_c"
VIBRATION = "vibration_mm_s"
THROUGHPUT = "throughput_units_hr"

# Weight of each data-quality dimension in the composite score.
SCORE_WEIGHTS = {
    "completeness": 0.25,
    "validity": 0.25,
    "consistency": 0.20,
    "uniqueness": 0.15,
    "freshness": 0.15,
}

# Score below which a dimension is reported as an issue.
SCORE_THRESHOLDS = {
    "completeness": 95.0,
    "validity": 95.0,
    "consistency": 97.0,
    "uniqueness": 99.0,
    "freshness": 98.0,
}


@dataclass(frozen=True)
class PlantConfig:
    """Plant-specific settings, accepted by every plan and job."""

    sensor_ranges: Mapping[str, Sequence[float]] = field(
        default_factory=SENSOR_RANGES.copy
    )
    machine_states: Sequence[str] = MACHINE_STATES
    maintenance_types: Sequence[str] = MAINTENANCE_TYPES

    day_shift_start: int = 6
    evening_shift_start: int = 14
    night_shift_start: int = 22

    ideal_throughput: float = 95.0
    baseline_quality: float = 0.948
    yield_range: Sequence[float] = (0.0, 1.0)
    attainment_range: Sequence[float] = (0.0, 150.0)

    score_weights: Mapping[str, float] = field(default_factory=SCORE_WEIGHTS.copy)
    score_thresholds: Mapping[str, float] = field(default_factory=SCORE_THRESHOLDS.copy)
    fallback_threshold: float = 95.0
    fence_multiplier: float = 1.5

    oee_target: float = 0.85
    attainment_target: float = 95.0
    score_target: float = 90.0

    def __post_init__(self) -> None:
        if any(start_hour > end_hour for _, start_hour, end_hour in self.shifts):
            raise ValueError(
                "the day, evening and night shifts must start in that order, from 0 to 24"
            )
        ranges = [*self.sensor_ranges.values(), self.yield_range, self.attainment_range]
        if any(low > high for low, high in ranges):
            raise ValueError(
                "a range must be given as its lowest and then its highest value"
            )
        if self.ideal_throughput <= 0:
            raise ValueError("ideal_throughput must be positive")

    @property
    def measurements(self) -> list[str]:
        return list(self.sensor_ranges)

    @property
    def downtime_states(self) -> list[str]:
        return [state for state in self.machine_states if state != RUNNING]

    @property
    def shifts(self) -> list[tuple[str, int, int]]:
        """Shift intervals of a calendar day, as (shift, start hour, exclusive end hour)."""
        return [
            ("Night", 0, self.day_shift_start),
            ("Day", self.day_shift_start, self.evening_shift_start),
            ("Evening", self.evening_shift_start, self.night_shift_start),
            ("Night", self.night_shift_start, 24),
        ]

    def threshold(self, dimension: str) -> float:
        return float(self.score_thresholds.get(dimension, self.fallback_threshold))

    def only(self, *measurements: str) -> PlantConfig:
        """Return a copy of the config restricted to the given measurements."""
        return replace(
            self, sensor_ranges={m: self.sensor_ranges[m] for m in measurements}
        )


DEFAULT_CONFIG = PlantConfig()
