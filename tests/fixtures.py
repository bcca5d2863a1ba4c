"""A small invented fleet covering the edge cases of the reports.

Devices 2 and 3 share a name and device 4 never reports. In order, the readings
cover: just outside the 24-hour cutoff; exactly on it; code 0; a rounding tie;
an exact duplicate; the last microsecond of an hour, with a bad status but no
code; a negative code with a good status; and a reading after the report instant.
"""

from __future__ import annotations

from datetime import datetime, timezone

from fleetlens import schemas

UTC = timezone.utc
AS_OF = datetime(2024, 1, 10, 12, 30, tzinfo=UTC)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


DEVICES = [
    (1, "device-001", "sensor", "factory-1", ts("2024-01-01 00:00:00")),
    (2, "device-002", "gateway", "dc-1", ts("2024-01-01 00:00:00")),
    (3, "device-002", "edge-node", "dc-2", ts("2024-01-01 00:00:00")),
    (4, "device-004", "sensor", "factory-2", ts("2024-01-01 00:00:00")),
]

READINGS = [
    (ts("2024-01-09 12:29:59.999999"), 1, 90.0, 512.0, 99.0, 5000, "DOWN"),
    (ts("2024-01-09 12:30:00"), 1, 10.0, 512.0, 20.0, None, "OK"),
    (ts("2024-01-10 10:00:00"), 1, 20.0, 512.0, 30.0, 0, "OK"),
    (ts("2024-01-10 10:20:00"), 1, 20.0, 1024.0, 40.005, 1001, "DEGRADED"),
    (ts("2024-01-10 10:20:00"), 1, 20.0, 1024.0, 40.005, 1001, "DEGRADED"),
    (ts("2024-01-10 10:59:59.999999"), 2, 80.0, 2048.0, 60.614, None, "DEGRADED"),
    (ts("2024-01-10 11:00:00"), 3, 50.0, 256.0, 60.611, -1, "OK"),
    (ts("2024-01-10 13:00:00"), 1, 40.0, 512.0, 25.0, None, "OK"),
]


def frames(spark):
    devices = spark.createDataFrame(DEVICES, schemas.DEVICES)
    readings = spark.createDataFrame(READINGS, schemas.READINGS)
    return readings, devices
