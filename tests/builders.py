"""Row builders for the input tables. All IDs, locations and readings are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable
from datetime import datetime

from tests.support import at

HEALTHY_SENSOR_VALUES = {
    "air_temp": 300.0,
    "proc_temp": 310.0,
    "rpm": 1500,
    "torque": 40.0,
    "vibration": 0.05,
}


def numbered(rows: Iterable[dict], key: str = "id") -> list[dict]:
    """Assign sequential IDs starting at 1, preserving any existing ID."""
    return [{key: row_id, **row} for row_id, row in enumerate(rows, 1)]


def click(time: datetime, user: object = 1) -> dict:
    return {
        "topic": "click_events",
        "created_at": time,
        "payload": json.dumps({"user_id": user}),
    }


def purchase(
    time: datetime, user: object = 1, amount: object = 10, **fields: object
) -> dict:
    payload = json.dumps({"user_id": user, "amount": amount, **fields})
    return {"topic": "purchase_events", "created_at": time, "payload": payload}


def make_trip(
    time: datetime,
    minutes: object,
    delay: object = 0,
    direction: str = "dojazd",
    commute_id: int = 1,
) -> dict:
    payload = json.dumps(
        {"kierunek": direction, "czas_min": minutes, "opoznienie_min": delay}
    )
    return {"commute_id": commute_id, "created_at": time, "payload": payload}


def message(second: float, device: str = "A", **fields: object) -> dict:
    """Build a device message received ``second`` seconds after noon."""
    time = at(seconds=second)
    return {
        "device_id": device,
        "server_ts": time,
        "ts": time.isoformat(),
        **HEALTHY_SENSOR_VALUES,
        **fields,
    }


def service(second: float, device: str = "A", **fields: object) -> dict:
    return message(second, device, event_type="service", **fields)


def make_reading(second: float, device: str = "A", **fields: object) -> dict:
    """Build a stored reading timestamped ``second`` seconds after noon."""
    defaults = {
        "failure_type": "None",
        "fail_probability": 0.1,
        "is_pre_failure": 0,
        **HEALTHY_SENSOR_VALUES,
    }
    return {"device_id": device, "ts": at(seconds=second), **defaults, **fields}


def make_posted_event(without: str | None = None, **fields: object) -> dict:
    event = {
        "device_id": "A",
        "lat": 50.0,
        "lng": 20.0,
        **HEALTHY_SENSOR_VALUES,
        "ml_score": 0.1,
    }
    event |= {
        "failure_type": "None",
        "severity": "OK",
        "ts": "2025-04-03T12:00:00Z",
        **fields,
    }
    return {name: value for name, value in event.items() if name != without}


def make_post(body: object, second: float = 0) -> dict:
    endpoint = "/events/batch" if isinstance(body, list) else "/event"
    return {
        "endpoint": endpoint,
        "body": json.dumps(body),
        "received_at": at(seconds=second),
    }


def make_record(
    offset: int,
    payload: str | None = "{}",
    topic: str = "click_events",
    second: float | None = None,
) -> dict:
    time = at(seconds=offset if second is None else second)
    return {
        "topic": topic,
        "partition_no": 0,
        "msg_offset": offset,
        "payload": payload,
        "broker_ts": time,
    }


def make_rig_run(
    sequence_id: int,
    steps: Iterable[int],
    mode: str = "PWF",
    faulty: Iterable[int] = (),
) -> list[dict]:
    """Build a steady-state rig sequence whose power falls below the limit at the ``faulty`` steps."""
    base = {
        "sequence_id": sequence_id,
        "product_type": "M",
        "anomaly_mode": mode,
        "tool_wear": 10,
        **HEALTHY_SENSOR_VALUES,
    }
    return [
        {**base, "step": step, **({"torque": 10.0} if step in set(faulty) else {})}
        for step in steps
    ]


def make_degrading_runs(n_sequences: int) -> list[dict]:
    """Build noisy rig sequences. In every other one, torque declines linearly past the power limit."""
    rng, rows = random.Random(1), []
    for sequence_id in range(n_sequences):
        is_failing = sequence_id % 2
        for row in make_rig_run(
            sequence_id, range(90), "PWF" if is_failing else "NONE"
        ):
            torque_drop = (
                0.33 * max(0, row["step"] - 15 - sequence_id % 10) if is_failing else 0
            )
            rows.append(
                {
                    **row,
                    "torque": 40 - torque_drop + rng.gauss(0, 0.2),
                    "proc_temp": 310 + rng.gauss(0, 0.1),
                }
            )
    return rows
