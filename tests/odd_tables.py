"""Generators for small edge-case test tables. All cells, lines and messages are synthetic."""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tapwarden.schema import MEASURES

_MODEL_TABLES = (
    "label_mapping feature_ranking feature_scaling linear_model network_weights".split()
)

# Deliberately malformed values, plus valid numbers in unusual formats.
_CELLS = [
    *(
        None,
        "",
        " ",
        "n/a",
        "-",
        ".",
        "1.2.3",
        "1 2",
        "12 µs",
        "x" * 6000,
        "\t5",
        "5\t",
        "٣",
    ),
    *(
        "NaN",
        "nan",
        "Infinity",
        "-Infinity",
        " +inf ",
        "1e999",
        "9" * 400,
        "1d",
        "2f",
        "0x1p3",
    ),
    *(
        "1e3",
        "1E-3",
        " 7 ",
        "+4",
        "-0",
        "-0.0",
        ".5",
        "5.",
        "007",
        "-1.7e308",
        "1e-400",
    ),
]
_LABELS = [
    *["Benign"] * 8,
    *(" Benign ", "benign", "Benign\t", "Label", " Label ", "label", None, "", "  "),
    *("Évasion Ω", "\U0001f41b", "Ａ", 'a "b": c', "100%25", "TOTAL"),
]
_TIMES = [
    *["02/03/2025 08:47:38"] * 4,
    *(
        "02/01/1970 00:00:05",
        "31/12/1969 23:59:59",
        "29/02/2024 12:00:00",
        "30/03/2025 02:30:00",
    ),
    *(
        "31/02/2025 00:00:00",
        "02/03/2025 24:00:00",
        "2/3/2025 8:47:38",
        "2025-03-02 08:47:38",
    ),
    *(" 02/03/2025 08:47:38", "02/03/2025 08:47", "", None),
]
_ALWAYS_ZERO, _ALWAYS_NULL, _NEVER_POSITIVE, _NULL_IN_ONE_FILE = MEASURES[-4:]


def _random_cell(rng: random.Random, edge_case_rate: float) -> str | None:
    if rng.random() < edge_case_rate:
        return rng.choice(_CELLS)
    return rng.choice(
        ["0", "80", str(rng.randint(-9, 999)), f"{rng.expovariate(0.01):.3f}"]
    )


def _make_raw_flows(rng: random.Random) -> list[dict]:
    files = (
        ["hot.csv"] * 60
        + ["two words.v2.csv"] * 40
        + ["gappy.csv"] * 19
        + ["single.csv"]
    )
    rows = []
    for flow_id, file in enumerate(files, -3):
        edge_case_rate = rng.choice([0, 0.01, 0.3])
        row = {name: _random_cell(rng, edge_case_rate) for name in MEASURES}
        row |= {_ALWAYS_ZERO: rng.choice(["0", "-0.0", "n/a"]), _ALWAYS_NULL: None}
        row |= {
            _NEVER_POSITIVE: rng.choice(["0", "-1"]),
            "flow_time": rng.choice(_TIMES),
        }
        if file == "gappy.csv":
            row[_NULL_IN_ONE_FILE] = None
        label = rng.choice([*_LABELS, "two\nlines", "a,b"])
        rows.append(row | {"flow_id": flow_id, "source_file": file, "label": label})
    return [*rows, rows[0] | {"flow_id": 2**62, "label": "Benign", "dst_port": "1,000"}]


def _make_capture(rng: random.Random, columns: list[str], num_flows: int) -> list[str]:
    def make_line() -> str:
        text_fields = {
            "Label": rng.choice(_LABELS),
            "Timestamp": rng.choice(_TIMES),
            "Src IP": "1.2.3.4",
        }
        edge_case_rate = rng.choice([0, 0.05])
        return ",".join(
            text_fields.get(name, _random_cell(rng, edge_case_rate)) or ""
            for name in columns
        )

    header = ",".join(columns)
    duplicates = [make_line()] * 2
    bad_lines = [
        "",
        "   ",
        "\t",
        header,
        make_line()[:40],
        make_line() + make_line(),
        *duplicates,
        '"' + make_line(),
    ]
    return [
        header,
        *rng.sample(
            [*bad_lines, *(make_line() for _ in range(num_flows))],
            len(bad_lines) + num_flows,
        ),
    ]


def _make_capture_lines(rng: random.Random) -> list[dict]:
    names = [
        name.replace("pkts_s", "pkts/s").replace("_", " ").title() for name in MEASURES
    ]
    standard_header = [*names[:2], "Timestamp", *names[2:], "Label"]
    files = {
        "a first.v2.csv": _make_capture(rng, standard_header, 30),
        "b+wider%20[1].csv": _make_capture(
            rng, ["Flow ID", "Src IP", *standard_header], 8
        ),
        "c=narrower.csv": _make_capture(rng, standard_header[2:], 8),
        "d.csv.csv": _make_capture(rng, standard_header[::-1], 8),
        "é unlabelled.csv": _make_capture(rng, standard_header[:-1], 2),
        "_underscored.csv": _make_capture(rng, standard_header, 3),
        ".dotted.csv": _make_capture(rng, standard_header, 3),
        "2025-03-01T10:00 {a,b}.csv": _make_capture(rng, standard_header, 3),
        "idle.csv": [",".join(standard_header)],
        "late.csv.tmp": _make_capture(rng, standard_header, 1),
        "LOUD.CSV": _make_capture(rng, standard_header, 1),
        "day=1/idle.csv": _make_capture(rng, standard_header, 1),
        "notes.txt": ["not a capture"],
    }
    lines = [
        (path, *line)
        for path, file_lines in files.items()
        for line in enumerate(file_lines, 1)
    ]
    rng.shuffle(lines)
    columns = ("line_id", "file_path", "line_no", "line_text")
    return [dict(zip(columns, (line_id, *line))) for line_id, line in enumerate(lines)]


def _make_flow_splits(sample_rows: list[dict]) -> list[dict]:
    """Build splits with no validation rows, a test-only class, and constant or extreme measures."""
    rows = [row for row in sample_rows[::20] if row["split"] != "val"]
    for row in rows:
        if row["label_idx"] == 1:
            row["split"] = "test"
        if row["split"] == "train":
            row["dst_port"] = 0.1
    test_row = next(row for row in rows if row["split"] == "test")
    outlier_fields = {
        "flow_id": -1,
        "flow_duration": 1e30,
        "flow_time": None,
        "timestamp_unix": None,
    }
    return [*rows, test_row | outlier_fields]


def _make_flow_messages(flows: list[dict], feature: str) -> list[dict]:
    def make_payload(flow: dict, *excluded: str) -> str:
        fields = flow | {"label_name": flow["label"]}
        return json.dumps(
            {name: fields[name] for name in fields if name not in excluded}
        )

    def extend_payload(json_fragment: str, *excluded: str) -> str:
        return f"{make_payload(flows[0], *excluded)[:-1]}, {json_fragment}}}"

    valid_json = make_payload(flows[0])
    bad_values = ["null", '"1.5"', '"NaN"', "1e999", "true", "[1]", "{}"]
    payloads = [
        *map(make_payload, flows),
        *(
            None,
            "",
            "  ",
            "\t",
            "{}",
            "null",
            "7",
            "plain text",
            valid_json[:-1],
            valid_json[:99],
        ),
        *(
            f"[{valid_json}]",
            f"{valid_json} x",
            f"{valid_json},{valid_json}",
            f"{valid_json}]}}",
            f" {valid_json}\n",
        ),
        *(
            f"{valid_json},null]}} x",
            valid_json.replace('"', "'"),
            make_payload(flows[0], "label_name"),
        ),
        *(
            extend_payload(f'"{feature}": {value}', feature)
            for value in [*bad_values, "3", "-2E+3"]
        ),
        *(extend_payload(f'"{feature}": {value}') for value in [*bad_values, "3"]),
        *(
            extend_payload(f'"label_idx": {value}')
            for value in ("2.0", '"2"', "null", "99", "-1", 2**40)
        ),
        extend_payload(f'"{feature.upper()}": 1, "inner": {{"{feature}": 1}}', feature),
        extend_payload(
            f'"note": "{"y" * 48_000}", "label_name": "\\u00c9 \\"q\\" \\\\"'
        ),
    ]
    start = datetime(2025, 5, 7, tzinfo=timezone.utc)
    return [
        {
            "message_id": message_id,
            "topic_partition": message_id % 3,
            "sent_at": start + timedelta(seconds=message_id * 17 % 24 * 1.25),
            "payload": payload,
        }
        for message_id, payload in enumerate(payloads)
    ]


def _make_holdout_scores(sample_rows: list[dict]) -> list[dict]:
    rows = sample_rows[::10]
    bad_label_rows = [
        row | {"label_idx": index}
        for row in rows[::40]
        for index in (None, -1, 15, 2**40)
    ]
    unlabelled_rows = [
        row | {"model_name": "LR", "label_idx": None} for row in rows[:12]
    ]
    return [*rows, *rows[:20], *bad_label_rows, *unlabelled_rows]


def _make_documents(sample_rows: list[dict], replays: int) -> list[dict]:
    """Build documents with partially replayed batches and one batch unique to this store."""
    rows = sample_rows[:120]
    replay_fields = {
        "detection_time": "2031-01-01 00:00:00",
        "label_idx": None,
        "correct": None,
    }
    rows += [row | replay_fields for row in rows[::replays]] + [
        rows[0] | {"batch_id": -replays}
    ]
    return [row | {"document_id": i} for i, row in enumerate(rows)]


def write_edge_case_tables(sample_dir: str, output_dir: Path) -> None:
    """Write all edge-case tables, reusing the models and schemas of the sample tables."""
    rng = random.Random(7)

    def read_sample(name: str) -> list[dict]:
        return pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()

    flows = _make_flow_splits(read_sample("flow_splits"))
    tables = {
        "raw_flows": _make_raw_flows(rng),
        "capture_lines": _make_capture_lines(rng),
        "flow_splits": flows,
        "flow_messages": _make_flow_messages(
            flows, read_sample("feature_scaling")[0]["feature"]
        ),
        "holdout_scores": _make_holdout_scores(read_sample("holdout_scores")),
        "stored_predictions": _make_documents(
            read_sample("stored_predictions"), replays=50
        ),
        "stored_alerts": _make_documents(read_sample("stored_alerts"), replays=70),
    }
    _write(
        tables | {name: read_sample(name)[::-1] for name in _MODEL_TABLES},
        sample_dir,
        output_dir,
    )


def write_empty_tables(sample_dir: str, output_dir: Path) -> None:
    """Write the sample model tables and an empty version of every other table."""
    write_edge_case_tables(sample_dir, output_dir)
    data_tables = {path.stem for path in output_dir.iterdir()} - set(_MODEL_TABLES)
    _write({name: [] for name in data_tables}, sample_dir, output_dir)


def _write(tables: dict[str, list[dict]], sample_dir: str, output_dir: Path) -> None:
    for name, rows in tables.items():
        schema = pq.ParquetDataset(f"{sample_dir}/{name}.parquet").schema
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
