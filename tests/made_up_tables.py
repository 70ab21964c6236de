"""Small tables for running every query on edge-case input. All rows are synthetic test data."""

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

DATASET_KINDS = ("odd", "one_row", "empty")

_LONG = pa.int64()
_TEXT = pa.string()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us")
_VECTOR = pa.list_(_DOUBLE)
_LINE_COLUMNS = {
    "line_id": _LONG,
    "file_name": _TEXT,
    "landed_at": _TIME,
    "line_text": _TEXT,
}
_TABLE_COLUMNS = {
    "class_lines": _LINE_COLUMNS,
    "point_lines": _LINE_COLUMNS,
    "vector_lines": _LINE_COLUMNS,
    "pickups": {
        "pickup_id": _LONG,
        "depot_id": _LONG,
        "vehicle_id": _LONG,
        "picked_at": _TIME,
        "received_at": _TIME,
        "x": _DOUBLE,
        "y": _DOUBLE,
    },
    "depots": {"depot_id": _LONG, "x": _DOUBLE, "y": _DOUBLE},
    "feature_vectors": {
        "vector_id": _LONG,
        "collection_id": _LONG,
        "label": _TEXT,
        "v": _VECTOR,
    },
    "probe_vectors": {"probe_id": _LONG, "v": _VECTOR},
    "embeddings": {
        "vec_id": _LONG,
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
    "blocked_labels": {"label": _TEXT},
    "events": {"event_id": _LONG, "user_id": _LONG, "event_type": _TEXT},
    "documents": {"doc_id": _LONG, "text": _TEXT},
}

# Synthetic test input that is deliberately irregular or malformed.
CLASS_LINES = [
    "5 a_ 8 b c",
    "d",
    "7",
    "-3 e 1.5",
    "1  f",
    "2 g ",
    " 4 a_a_",
    "1  2 A_",
    "",
    "   ",
    None,
    "9000000000 h",
    "0000000000000000000000012 h",
    "99999999999999999999 h 3 h",
    "2147483647 x\ty 2147483648",
    "٣ é é \U0001f600 ～",
    "6 null maxPartitionSize",
    "1 2 3",
]
INVALID_NUMBERS = [
    "",
    " ",
    "x",
    "NaN",
    "Infinity",
    "1e999",
    '"1"',
    "0x10",
    "1d",
    "1\t",
    "1 2",
]
INVALID_NUMBERS += [".", "1e", "0x1p3", "--1"]
_START_TIME = datetime(2024, 3, 9, 22)


def write(output_dir, kind):
    """Write all tables as Parquet for one of ``DATASET_KINDS`` and return the directory path."""
    output_dir.mkdir()
    for name, rows in _make_edge_case_rows(random.Random(1)).items():
        selected_rows = {"odd": rows, "one_row": rows[:1], "empty": []}[kind]
        schema = pa.schema(_TABLE_COLUMNS[name])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in selected_rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_edge_case_rows(rng):
    """Return rows by table name: points on a coarse grid to force ties, plus invalid records."""

    def make_point():
        return 10.0 + rng.randrange(9) / 8, -20.0 + rng.randrange(9) / 8

    def make_vectors(dim, n):
        valid = [
            [float(rng.randrange(3)) for _ in range(4)] + [0.5] * (dim - 4)
            for _ in range(n)
        ]
        invalid = [
            [value] + valid[0][1:] for value in (None, math.nan, math.inf, -math.inf)
        ]
        return valid + invalid + [None, [], valid[0][1:], valid[0] + [math.nan]]

    def make_csv_lines(points):
        valid = [",".join(map(str, point)) for point in points]
        irregular = [
            f"{valid[0]},,",
            f" +{valid[1]}e0 ",
            f"{valid[2]},1",
            valid[3].partition(",")[2],
            ",,",
        ]
        invalid = [f"{value},{valid[0].partition(',')[2]}" for value in INVALID_NUMBERS]
        return valid[:9] + irregular + invalid + ["", None] + valid[9:]

    def make_line_rows(texts):
        return [
            (
                7 * i - 21,
                f"file-{i // 9}",
                _START_TIME + timedelta(days=rng.randrange(5)),
                text,
            )
            for i, text in enumerate(texts)
        ]

    def make_pickup(pickup_id):
        picked_at = _START_TIME + timedelta(minutes=30 * rng.randrange(12))
        delay = timedelta(hours=rng.choice([-1, 0, 0, 2, 3, 70]))
        x, y = make_point()
        return (
            pickup_id,
            rng.choice([1, 1, 1, 2, 3, None]) if pickup_id else 1,
            rng.choice([1, 1, 2, 3, pickup_id, None]) if pickup_id else 1,
            picked_at if pickup_id % 17 != 5 else None,
            picked_at + delay,
            {3: None, 9: math.nan, 15: math.inf}.get(pickup_id % 57, x),
            y,
        )

    pickups = [make_pickup(3 * i * (-1) ** i) for i in range(150)]
    labels = ["a", "a", "A", "a ", "", None, "b"]
    return {
        "class_lines": make_line_rows(CLASS_LINES * 3 + ["12 b"] * 20),
        "point_lines": make_line_rows(
            make_csv_lines([make_point() for _ in range(120)])
        ),
        "vector_lines": make_line_rows(make_csv_lines(make_vectors(24, 110)[:110])),
        "pickups": pickups + pickups[:11] + pickups[1:2] * 70,
        "depots": [
            (9, 10.25, -19.75),
            (4, 10.75, -19.25),
            (2, 10.25, -19.75),
            (1, None, 2.0),
        ],
        "feature_vectors": [
            (4 * i - 40, [1, 1, 2, None, i][i % 5], labels[i % 7], v)
            for i, v in enumerate(make_vectors(32, 90))
        ],
        "probe_vectors": list(enumerate(make_vectors(32, 2) * 2)),
        "embeddings": [
            (i - 9, v, [1, 2, None][i % 3]) for i, v in enumerate(make_vectors(64, 60))
        ],
        "blocked_labels": [("",), (None,), ("b",), ("b",), ("D",), ("never",)],
        "events": [(i // 2 - 9, [1, None, 2][i % 3], labels[i % 7]) for i in range(60)],
        "documents": list(enumerate(CLASS_LINES + ["12\n 7\n3 Z a"])),
    }
