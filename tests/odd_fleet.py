"""A small synthetic fleet dataset covering the edge cases that the input tables allow.

Timestamps lie on a coarse grid, so gaps of exactly a minute, ten minutes, half an hour or a day
are common. They cluster around month boundaries, a daylight-saving gap and job cutoff dates.
One sensor is a hot key that produces about a third of the readings.
"""

from datetime import timedelta
from itertools import count
from math import inf, nan
from random import Random

from tests.odd_input import (
    EQUIPMENT_LIST_CASES,
    VALID_LINE_CASES,
    SENSOR_MAP_CASES,
    INVALID_LINE_CASES,
)
from tests.support import (
    make_timestamp,
    make_equipment_json,
    make_log_line,
    make_reading,
    make_sensor_map_csv,
)

HOT_SENSOR = 417

_GROUPS = ["UTILITIES"] * 4 + [
    "utilities",
    "UTILITIES ",
    "G\xc1S",
    "GA\u0301S",
    "",
    "Water",
]
_NAMES = ["Pump", "pump ", "COMPRESSOR"] * 2 + [
    "",
    "\xe1gua",
    "\U0001f6e2",
    "\uffee",
    "x" * 900,
]
_LEVELS = ["ERROR"] * 9 + ["WARNING"] * 7 + ["error", "ERROR ", "INFO", ""]
_EDGE_CASE_VALUES = [nan, inf, -inf, 0.0, -0.0, -40.0, 1e6]
_BASE_TIMESTAMPS = [
    "0001-01-02 00:00",
    "1970-01-01 00:00",
    "2000-01-01 00:00",
    "2024-02-01 00:00",
    "2024-03-01 00:00",
    "2024-03-10 02:30",
    "2024-03-11 02:30",
    "2024-03-17 02:30",
    "2024-07-01 00:00",
    "2024-10-01 00:00",
    "2024-10-03 00:00",
    "2024-10-07 00:00",
    "2024-11-03 01:30",
    "2024-12-25 00:00",
    "2025-01-01 00:00",
    "9999-12-01 00:00",
]
_EQUIPMENT_IDS = [-(2**63), -1, 0, *range(1, 17), 2**63 - 1]
_SENSOR_IDS = [HOT_SENSOR, 0, *range(20, 56), 2**40, 2**63 - 1]
_UNKNOWN_EQUIPMENT = [90, 91]
_UNKNOWN_SENSORS = [900, 901, 902]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for the five input tables, keyed by table name."""
    rng = Random(seed)
    equipment_ids = _EQUIPMENT_IDS[:-3] + _EQUIPMENT_IDS[-1:] + _UNKNOWN_EQUIPMENT
    sensors = [(sensor, 7) for sensor in _SENSOR_IDS[:6]]
    sensors += [
        (sensor, equipment_ids[i % len(equipment_ids)])
        for i, sensor in enumerate(_SENSOR_IDS[6:])
    ]
    readings = _generate_readings(rng)
    files = _generate_files(rng)
    return {
        "bronze_equipment": [
            _generate_equipment_row(rng, key) for key in _EQUIPMENT_IDS
        ],
        "bronze_sensors": [*sensors, (-5, 3), (800, 90)],
        "bronze_readings": readings,
        "landing_files": files,
        "log_lines": _generate_log_lines(rng, files, readings),
    }


def _generate_equipment_row(rng, equipment_id):
    return equipment_id, rng.choice(_NAMES), rng.choice(_GROUPS)


def _generate_timestamp(rng):
    step = rng.choice(
        [timedelta(minutes=1), timedelta(minutes=5), timedelta(minutes=10)]
    )
    return make_timestamp(rng.choice(_BASE_TIMESTAMPS)) + step * rng.randint(-6, 6)


def _generate_measurement(rng, mean):
    if rng.random() < 0.06:
        return rng.choice(_EDGE_CASE_VALUES)
    return round(rng.gauss(mean, mean / 10) * 4) / 4


def _generate_readings(rng):
    events = []
    for _ in range(2400):
        all_sensors = _SENSOR_IDS + _UNKNOWN_SENSORS
        sensor = HOT_SENSOR if rng.random() < 1 / 3 else rng.choice(all_sensors)
        time = _generate_timestamp(rng) + timedelta(
            microseconds=rng.choice([0] * 8 + [1, -1])
        )
        values = _generate_measurement(rng, 80), _generate_measurement(rng, 1500)
        if sensor in (HOT_SENSOR, 20) and time.month == 3 and rng.random() < 0.93:
            values = rng.choice([0.0, -0.0]), 1500.0
        events.append((sensor, time, rng.choice(_LEVELS), *values))
    events.append((800, make_timestamp("2024-10-02 23:59:59"), "WARNING", 1.0, 1.0))

    readings_by_id = {}
    for i, event in enumerate(events):
        is_duplicate_id = make_reading(*event)[0] in readings_by_id
        row = make_reading(*event, suffix=f"#{i}" if is_duplicate_id else "")
        readings_by_id[row[0]] = row
    return list(readings_by_id.values())


def _generate_files(rng):
    deliveries = [{"equipment.json": text} for text in EQUIPMENT_LIST_CASES]
    deliveries += [{"equipment_sensors.csv": text} for text in SENSOR_MAP_CASES]
    for _ in range(12):
        equipment_ids = rng.choices(
            _EQUIPMENT_IDS + _UNKNOWN_EQUIPMENT[:1] * 3 + [70, 71], k=6
        )
        sensor_ids = [
            HOT_SENSOR,
            *rng.choices(_SENSOR_IDS + _UNKNOWN_SENSORS[:2] * 4, k=10),
        ]
        mappings = [(rng.choice([1, 7, 70, 91]), sensor) for sensor in sensor_ids]
        deliveries.append(
            {
                "site_equipment.json": make_equipment_json(
                    *(_generate_equipment_row(rng, key) for key in equipment_ids)
                ),
                "equipment_sensors_v2.csv": make_sensor_map_csv(*mappings),
                "equipment_failure_sensors.txt": None,
                ".equipment.json": "[]",
                "Equipment.json": "[]",
                "equipmentXsensors.csv": "",
            }
        )
    deliveries[-1] |= {f"copy of {name}": text for name, text in deliveries[-1].items()}
    file_ids = count(-3)
    arrival_times = [
        *_BASE_TIMESTAMPS[3:-1],
        "2025-02-01",
        "2025-02-14",
        "2025-02-28 23:59",
    ]
    return [
        (
            next(file_ids),
            f"site-{i}",
            name,
            make_timestamp(rng.choice(arrival_times)),
            text,
        )
        for i, delivery in enumerate(deliveries)
        for name, text in delivery.items()
    ]


def _generate_log_lines(rng, files, readings):
    log_file_ids = [file[0] for file in files if file[2].endswith(".txt")][1:] + [
        10_000
    ]
    lines = [
        (log_file_ids[0], make_timestamp("2021-05-19"), text)
        for text in [*VALID_LINE_CASES, *INVALID_LINE_CASES]
    ]
    for _ in range(600):
        _, level, sensor, temperature, vibration, time = rng.choice(readings)
        if rng.random() < 0.7:
            time = _generate_timestamp(rng)
            level = rng.choice(_LEVELS)
        vibration = rng.choice([vibration] * 8 + ["err", 7.5])
        lag = rng.choice(
            [None, -61, -60, 0, 60, 60.5, 3600, 86_400, 86_400.000001, 900_000]
        )
        time = time.replace(microsecond=0)
        received_at = None if lag is None else time + timedelta(seconds=lag)
        text = make_log_line(sensor, time, level, temperature, vibration)
        lines += [(rng.choice(log_file_ids), received_at, text)] * rng.choice(
            [1, 1, 1, 2]
        )
    return lines
