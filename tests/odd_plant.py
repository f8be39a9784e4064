"""Synthetic test data for a small plant with deliberately corrupted feeds.

Timestamps lie on a coarse grid to make ties and exact boundaries common, and span the North American
spring daylight saving transition. One skewed line has a third of the rows and a burst of duplicate timestamps.
"""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from plantspark.config import MACHINE_STATES, SENSOR_RANGES
from plantspark.sources import feeds
from tests.tables import make_arrow_table

START = datetime(2026, 3, 7, 20)
LINES = ["hot", "hot", "hot", "hot", "A", "A", "A", "a", "A ", "no meter", "Öl", None]
STATES = [*MACHINE_STATES, *["Running"] * 5, "Unplanned Downtime", "running", None]
NOTES = [
    'belt slipped, "again"',
    "line one\nline two\r\n",
    " padded ",
    "",
    "NA",
    "C:\\temp\\",
    "軸受",
]


class EdgeCasePlantGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)

    def pick(self, *options: object):
        return self.random.choice(options)

    def spoiled(self, value: object, *edge_values: object):
        """Return the value, occasionally replacing it with null or one of `edge_values`."""
        return self.pick(None, *edge_values) if self.random.random() < 0.07 else value

    def time(self, hours: int = 54) -> datetime:
        grid_offset = timedelta(minutes=10 * self.random.randrange(6 * hours))
        return (
            START
            + grid_offset
            + timedelta(microseconds=self.pick(0, 0, 0, 0, 1, -1, 30_500_000))
        )

    def reading(self) -> dict:
        line_id = self.pick(*LINES)
        timestamp = self.time()
        record = {
            "timestamp": self.spoiled(timestamp),
            "line_id": line_id,
            "machine_state": self.pick(*STATES),
            "is_anomaly_flag": self.spoiled(False, True),
        }
        for name, (_, high) in SENSOR_RANGES.items():
            nominal_value = round(self.random.gauss(high / 3, high / 20) * 8) / 8
            record[name] = self.spoiled(
                nominal_value, math.nan, -999.0, 0.0, high, high + 0.125
            )
        elapsed_hours = (timestamp - START) / timedelta(hours=1)
        if line_id == "no meter":
            record["throughput_units_hr"] = None
        if line_id in ("hot", "a") and elapsed_hours < 6:
            record["throughput_units_hr"] = record["temperature_c"] = None
        if line_id == "A" and 3 < elapsed_hours < 33:
            record["vibration_mm_s"] = None
        if line_id == "hot" and 10 < elapsed_hours < 30:
            record["power_kw"] = self.pick(500.0, 600.0, 100.0)
        return record

    def readings(self) -> list[dict]:
        burst = [
            {**self.reading(), "line_id": "hot", "timestamp": START} for _ in range(80)
        ]
        single_reading = {**self.reading(), "line_id": "single", "timestamp": START}
        return [*(self.reading() for _ in range(900)), *burst, single_reading]

    def state(self) -> dict:
        start = self.time()
        minutes = self.pick(10, 10, 10, 20, 30, 60, 0, -10, 120, 1500)
        return {
            "event_id": self.spoiled(f"E{self.random.randrange(900)}"),
            "line_id": self.pick(*LINES, "log only"),
            "machine_state": self.pick(*STATES),
            "event_timestamp": self.spoiled(start),
            "end_timestamp": self.spoiled(start + timedelta(minutes=minutes)),
            "duration_min": self.spoiled(minutes + self.pick(0, 0.25), math.nan),
        }

    def states(self) -> list[dict]:
        burst = [
            {**self.state(), "line_id": "hot", "event_timestamp": START}
            for _ in range(70)
        ]
        return [*(self.state() for _ in range(400)), *burst]

    def inspection(self) -> dict:
        total = self.pick(0, 20, 32, 40)
        failed = self.random.randint(0, total // 4)
        return {
            "inspection_id": self.spoiled(f"I{self.random.randrange(900)}"),
            "timestamp": self.spoiled(
                self.time() - timedelta(days=self.pick(0, 0, 0, 3, 7, 8))
            ),
            "line_id": self.pick(*LINES, "inspected only"),
            "shift": self.spoiled(self.pick("Day", "Evening", "Night"), "day"),
            "total_inspected": self.spoiled(total, total + 1),
            "passed": total - failed,
            "failed": failed,
            "scrap_count": failed // 2,
            "rework_count": self.spoiled(failed - failed // 2, -1),
            "first_pass_yield": self.spoiled(1 - failed / (total or 1), math.nan, 95.0),
            "scrap_rate": self.spoiled(0.0, math.nan),
            "defect_category": self.pick("Burr", "Bore Ø", "burr", None),
        }

    def work_order(self) -> dict:
        start = self.time()
        hours = self.pick(0.5, 1, 2, 30)
        return {
            "work_order_id": self.spoiled(f"W{self.random.randrange(150)}"),
            "line_id": self.pick(*LINES),
            "maintenance_type": self.pick(
                "Corrective", "Corrective", "Preventive", "Emergency", "x"
            ),
            "failure_category": self.pick("Wiring", "Hydraulics", None),
            "start_timestamp": self.spoiled(start),
            "end_timestamp": self.spoiled(
                start + timedelta(hours=self.pick(hours, hours, 0, -0.5))
            ),
            "duration_hr": self.spoiled(hours, 0.0, -1.0, math.nan),
            "technicians": self.spoiled(2),
            "parts_replaced": self.pick(True, False, None),
            "resolution_note": self.spoiled(self.pick(*NOTES)),
            "downtime_caused": self.pick(True, False, None),
        }

    def order(self) -> dict:
        return {
            "order_id": self.spoiled(f"O{self.random.randrange(200)}"),
            "line_id": self.pick(*LINES),
            "order_date": self.spoiled(
                date(2025, 12, 20) + timedelta(days=self.random.randrange(85)),
                date(2025, 1, 1),
            ),
            "product_type": self.pick("Spool", "", None),
            "batch_id": self.pick("Spool", "", None),
            "planned_units": self.spoiled(self.pick(0, 800, 800, 1600)),
            "actual_units": self.spoiled(self.random.randrange(900), -5),
            "attainment_pct": self.spoiled(
                self.pick(0.0, 93.5, 150.0), 150.5, math.nan
            ),
            "shift": "Day",
        }

    def logger_line(self) -> dict:
        record = self.reading()
        fields = [
            "" if record[name] is None else str(record[name])
            for name in feeds.SENSOR.columns
        ]
        text = ",".join(fields).replace("nan", "NaN")
        header = ",".join(feeds.SENSOR.columns)
        return {
            "file_name": "a.csv",
            "raw_text": self.spoiled(text, "", header, text + ",", text[:30]),
        }

    def message(self, message_seq: int) -> dict:
        record = {
            name: value for name, value in self.reading().items() if value == value
        }
        timestamp = self.time().isoformat()
        record["timestamp"] = self.pick(
            timestamp, timestamp + "Z", timestamp + "-08:00", 1772935200000, "never"
        )
        payload = json.dumps(record)
        return {
            "message_seq": message_seq,
            "received_at": self.time(),
            "topic": "plant",
            "payload": self.spoiled(payload, payload[:40], "[]"),
        }

    def tables(self) -> dict[str, tuple[feeds.Feed, list[dict]]]:
        def add_duplicates(records: list[dict]) -> list[dict]:
            return records + records[::10]

        orders = [self.order() for _ in range(150)]
        feed_records = [
            (feeds.SENSOR, self.readings()),
            (feeds.MACHINE_STATE, self.states()),
            (feeds.QUALITY, add_duplicates([self.inspection() for _ in range(500)])),
            (
                feeds.MAINTENANCE,
                add_duplicates([self.work_order() for _ in range(120)]),
            ),
            (
                feeds.MAINTENANCE_UPDATES,
                add_duplicates([self.work_order() for _ in range(60)]),
            ),
            (feeds.ERP, add_duplicates(orders[:130])),
            (feeds.ERP_RELOAD, add_duplicates(orders[25:])),
            (feeds.LOGGER_LINES, [self.logger_line() for _ in range(150)]),
            (
                feeds.MESSAGES,
                add_duplicates(
                    [self.message(message_seq) for message_seq in range(150)]
                ),
            ),
        ]
        return {feed.name: (feed, records) for feed, records in feed_records}


def write_edge_case_plant(folder: Path, seed: int = 7, empty: bool = False) -> str:
    """Write all feeds as Parquet, with ingestion order independent of both event time and row order."""
    generator = EdgeCasePlantGenerator(seed)
    for name, (feed, records) in generator.tables().items():
        ingest_seqs = generator.random.sample(range(-5000, 5000), len(records))
        sequenced_records = [
            {**record, feeds.INGEST_SEQ: seq}
            for record, seq in zip(records, ingest_seqs, strict=True)
        ]
        pq.write_table(
            make_arrow_table(feed.all_columns, [] if empty else sequenced_records),
            folder / f"{name}.parquet",
        )
    return str(folder)
