"""Synthetic test data for a small fleet, covering the edge cases the jobs must handle."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sensorlens.models.trees import Node
from sensorlens.schema import FEATURES
from sensorlens.sources.landed import TABLE_SCHEMAS

# DST starts in New York on this date: clocks skip from 02:00 to 03:00.
START = datetime(2025, 3, 9)
HOUR = timedelta(hours=1)
MICRO = timedelta(microseconds=1)

_NODE_TYPE = pa.struct(
    zip(
        Node._fields,
        [
            pa.int32(),
            pa.int32(),
            pa.string(),
            pa.float64(),
            pa.int32(),
            pa.int32(),
            pa.float64(),
        ],
    )
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

DEVICES = [
    ("busy", 1, 4),
    ("steady", 1, 1),
    ("Steady", 1, 2),
    ("steady ", 2, 3),
    ("stuck", 2, 1),
    ("prüf", 2, 4),
    ("\N{GRINNING FACE}", 2, 4),
    ("\N{FULLWIDTH TILDE}", 2, 4),
    ("", None, 4),
    ("wild", 3, 5),
    ("spare", 3, None),
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        schema = pa.schema(
            (column, _ARROW_TYPES.get(data_type, pa.list_(_NODE_TYPE)))
            for column, data_type in TABLE_SCHEMAS[name].items()
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    readings = _readings(rng)
    lookup_keys = [
        (device, time and time + rng.choice([-MICRO, timedelta(), HOUR - MICRO, HOUR]))
        for _, time, device, *_ in readings[::5]
    ]
    lookup_keys += [
        ("unknown", START),
        (None, START),
        ("busy", None),
        ("busy", datetime(1960, 1, 1)),
        *[("busy", START + 5 * HOUR)] * 40,
    ]
    return {
        "readings": readings,
        "anomaly_labels": _generate_labels(rng, readings),
        "devices": DEVICES,
        "deliveries": _generate_deliveries(rng),
        "endpoint_requests": _generate_requests(rng, lookup_keys),
        "observations": _assign_random_ids(rng, lookup_keys),
        "model_versions": _generate_model_versions(rng),
    }


def _assign_random_ids(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Prepend unique random IDs, which may be negative and are independent of event time and arrival order."""
    return sorted(
        (row_id, *row)
        for row_id, row in zip(rng.sample(range(-50, 10 * len(rows)), len(rows)), rows)
    )


def _readings(rng: random.Random) -> list[tuple]:
    def sample_value() -> float:
        return round(
            rng.uniform(0.3, 0.9) if rng.random() < 0.05 else rng.uniform(0.08, 0.12), 6
        )

    measurements = []
    for device in ("steady", "Steady", "steady ", "prüf", "unregistered"):
        for start in (START, datetime(2025, 3, 16, 22), datetime(2025, 3, 23, 22)):
            measurements += [
                (start + i * HOUR / 6, device, sample_value()) for i in range(22)
            ]
    measurements += [
        (START + rng.randrange(8 * 3600 * 4) * HOUR / 14400, "busy", sample_value())
        for _ in range(200)
    ]
    # A frozen device clock creates a hot key with many readings, including exact duplicates.
    measurements += [
        (START + 5 * HOUR, "busy", rng.choice([0.1, sample_value()]))
        for _ in range(250)
    ]
    measurements += [
        (START + 6 * HOUR + offset * MICRO, "busy", sample_value())
        for offset in (-1, 0, 1, 999_999, 1_000_000)
    ]
    measurements += [(START + i * HOUR / 4, "stuck", 0.1) for i in range(60)]
    measurements += [
        (START + i * HOUR / 3, "wild", 1e9 if i == 4 else sample_value())
        for i in range(40)
    ]
    measurements += [
        (datetime(1969, 12, 31, 23, 30) + i * HOUR / 7, "", sample_value())
        for i in range(9)
    ]
    measurements += [
        (START, "\N{GRINNING FACE}", 0.7),
        (START, "\N{FULLWIDTH TILDE}", 0.7),
        (START, "once", 0.0),
    ]
    measurements += [
        (START + HOUR, "steady", value)
        for value in (None, math.nan, math.inf, -math.inf, -0.5, -0.0)
    ]
    measurements += [(None, "steady", 0.1), (START, None, 0.1), (None, None, None)]

    rare_delays = [
        HOUR,
        HOUR + MICRO,
        24 * HOUR,
        24 * HOUR + MICRO,
        400 * HOUR,
        -HOUR / 10,
        -200 * HOUR,
    ]
    rows = []
    for time, device, value in measurements:
        delay = (
            rng.choice(rare_delays)
            if rng.random() < 0.2
            else rng.randrange(50) * HOUR / 60
        )
        sensor_type = rng.choices(["vibration", "Vibration", None], [8, 1, 3])[0]
        rows.append(
            (time, device, sensor_type, value, max(time or START, START) + delay)
        )
    rows += [
        (time, "wild", None, 0.1, START)
        for time in (datetime(1, 1, 2), datetime(9999, 12, 31, 22, 30))
    ]
    return _assign_random_ids(rng, rows)


def _generate_labels(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    delays = [
        12 * HOUR,
        30 * HOUR,
        48 * HOUR,
        48 * HOUR + MICRO,
        -48 * HOUR,
        -48 * HOUR - MICRO,
    ]
    rows = [
        (
            time,
            device,
            rng.choice([int((value or 0) > 0.25)] * 12 + [0, 1, 2, None]),
            received_at + rng.choice(delays),
        )
        for _, time, device, _, value, received_at in readings
        if (device, time) != ("busy", START + 5 * HOUR) and rng.random() < 0.8
    ]
    rows += [(START + 5 * HOUR, "busy", 0, START + 20 * HOUR)]
    rows += [
        (
            START + HOUR,
            "prüf",
            rng.choice([0, 0, 1]),
            START + rng.randrange(30) * 20 * HOUR,
        )
        for _ in range(120)
    ]
    rows += [
        (START - HOUR, "steady", 1, START),
        (START, "misspelt", 0, START),
        *[(None, "busy", 1, START)] * 30,
    ]
    return _assign_random_ids(rng, rows)


def generate_csv_pair(rng: random.Random, num_rows: int = 60) -> tuple[str, str]:
    """Return readings and labels CSV text with one anomaly, passing all contracts except the default row count range."""
    times = [f"{START + (i + rng.randrange(3)) * HOUR / 6}" for i in range(num_rows)]
    devices = [("steady", "prüf")[i % 2] for i in range(num_rows)]
    readings = [
        f"{time},{device},vibration,{rng.choice(['0.1', '1e-1', '0.2'])}"
        for time, device in zip(times, devices)
    ]
    anomaly_index = rng.randrange(num_rows)
    labels = [
        f"{time},{device},{int(i == anomaly_index)}"
        for i, (time, device) in enumerate(zip(times, devices))
    ]
    return (
        "\n".join(["timestamp,device_id,sensor_type,value", *readings, ""]),
        "\n".join(["timestamp,device_id,is_anomaly", *labels, ""]),
    )


def _generate_deliveries(rng: random.Random) -> list[tuple]:
    # These mutations deliberately corrupt or reformat a valid pair of CSV files.
    mutations = [
        lambda readings, labels: (None, labels),
        lambda readings, labels: (readings, ""),
        lambda readings, labels: (
            "\ufeff\r\n" + readings.replace("\n", "\r\n\r\n"),
            "\ufeff" + labels,
        ),
        lambda readings, labels: (
            readings.replace("value", "Value,,value ", 1),
            labels,
        ),
        lambda readings, labels: (
            readings.replace("value", '"value",value,"re""mark"', 1),
            labels.replace(",1\n", ",1.0,surplus\n"),
        ),
        lambda readings, labels: (readings + readings, labels),
        lambda readings, labels: (readings + "2025-03-09,steady\n", labels),
        lambda readings, labels: (
            readings + "2025-03-09,steady,vibration,NaN\n",
            labels,
        ),
        lambda readings, labels: (
            readings + "2025-03-09,steady,vibration,-inf\n",
            labels,
        ),
        lambda readings, labels: (
            readings
            + '2025-02-30,"a,""b""", x ,inf\n,"",,0\n2025-03-09T02:30:00.5,c,,.5\n',
            labels + ",steady,\n",
        ),
        lambda readings, labels: (readings, labels + ",steady,0\n"),
        lambda readings, labels: (readings, labels.replace("is_anomaly", "anomaly")),
        lambda readings, labels: (readings, labels.replace(",1\n", ",0\n")),
        lambda readings, labels: (
            readings,
            labels.replace(",1\n", ",0.5\n").replace(",0\n", ",no\n", 3),
        ),
        lambda readings, labels: (readings, labels.replace(" ", "T")),
        *[lambda readings, labels: (readings, labels)] * 30,
    ]
    dataset_names = ["often"] * 12 + ["Often", "a/b=c #1", "Prüflauf", ""]
    rows = [
        (
            rng.choice(dataset_names),
            START + rng.randrange(12) * HOUR,
            50,
            70,
            *mutate(*generate_csv_pair(rng)),
        )
        for mutate in mutations
    ]
    return _assign_random_ids(
        rng, [*rows, ("never", START, None, None, *generate_csv_pair(rng))]
    )


def _generate_requests(rng: random.Random, lookup_keys: list[tuple]) -> list[tuple]:
    bodies = [
        json.dumps(
            {
                "device_id": device,
                "timestamp": time and time.isoformat(rng.choice(" T")),
                "value": rng.random(),
            }
        )
        for device, time in lookup_keys
    ]
    # These request bodies are deliberately malformed or unusual.
    bodies += [
        None,
        "",
        "{",
        "[]",
        "{}",
        "{'value': 1}",
        bodies[0] + " x",
        bodies[0],
        '{"device_id": "a", "value": 1}',
    ]
    bodies += [
        f'{{"device_id": 17, "timestamp": "2025-03-09", "value": {value}}}'
        for value in ('"1e-1"', "NaN", "true", "-1", "0")
    ]
    rows = _assign_random_ids(
        rng, [(START + rng.randrange(200) * HOUR / 3, body) for body in bodies]
    )
    return rows + rows[::9] + rows[:1] * 50


def _generate_model_versions(rng: random.Random) -> list[tuple]:
    feature_ranges = dict(
        zip(FEATURES, [(0.09, 0.3), (0.09, 0.2), (0.005, 0.1), (-0.04, 0.1)])
    )

    def make_tree(tree_id: int) -> list[Node]:
        features = rng.choices(FEATURES, k=3)
        splits = [
            Node(
                tree_id,
                i,
                name,
                rng.uniform(*feature_ranges[name]),
                2 * i + 1,
                2 * i + 2,
                None,
            )
            for i, name in enumerate(features)
        ]
        return splits + [
            Node(
                tree_id,
                i,
                None,
                None,
                None,
                None,
                rng.randrange(-2000, 2000) / 4096 + (i - 4) / 4,
            )
            for i in range(3, 7)
        ]

    def make_version_row(name: str, version: int, nodes: list[Node]) -> tuple:
        return (
            f"{name}/{version}",
            name,
            str(version),
            START,
            [node._asdict() for node in rng.sample(nodes, len(nodes))],
        )

    rows = [
        make_version_row(
            "bearing_risk", version, make_tree(0) + make_tree(1) + make_tree(5)
        )
        for version in (3, 10, 9)
    ]
    return [
        *rows,
        make_version_row("constant", 1, [Node(0, 0, None, None, None, None, 0.25)]),
    ]
