"""Build a copy of the smallest tables with edge cases that commonly break jobs.

All values below are synthetic test data: infinities, signed zeros, ids above 2^53, all-null columns,
skew (one value in a third of the rows), and text that looks like SQL or CSV syntax.
"""

from __future__ import annotations

from datetime import datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    "it's",
    "${env:HOME}",
    "back\\slash",
    'say "hi"; twice',
    " padded ",
    "two\nlines",
    "tab\there",
    "#hash",
    "N/A",
    "1,5",
    "-",
    "1,5\n",
    "the",
    "THE END.",
    "ÄÖÜ straße",
    "日本語 テキスト",
    "🚗🚗 ok",
    "a_b 12 x",
    "n'mt I'd've",
    "...",
    "",
    "cr\r\nlf",
    "lone\rcr",
    'slash\\"quote',
    '"',
    '""',
    "nul\0byte",
    "﻿mark",
    "ends\n",
]
RUN_TYPE_CYCLE = "train test test train test test test delete test test train".split()
EDGE_CASE_NUMBERS = [
    "1e999",
    "12\n",
    " 7 ",
    "+.5",
    "5.",
    "1e3",
    "NaN",
    "Infinity",
    "0x10",
    "１２",
    "-0",
]
EDGE_CASE_FILES = {
    901: [
        "",
        "a;b;c",
        '1;"x;y";True',
        '2;"say ""hi""";false',
        "3",
        ";;",
        "N/A;?;-",
        "4; 5 ;TRUE",
    ],
    902: ["a, b", '1, "x, y"', "2, z"],
    903: ["a|b", "1|2"],
    904: ["only,header"],
    905: ["a,b", "1,2,3"],
    906: [
        "k,k,y",
        *(f"{n},1e{n},{n % 7}.5" for n in range(30)),
        "1234567890123456789,1e999,2",
    ],
    907: ["x\ty", *["same\tsame"] * 25],
}


def write_edge_case_tables(source_dir: Path, output_dir: Path) -> None:
    mutators = {
        "train_claims": _mutate_claims,
        "score_claims": _mutate_claims,
        "sensor_runs": _mutate_sensor_runs,
        "help_tickets": _mutate_tickets,
        "upload_lines": _mutate_lines,
        "upload_requests": _mutate_requests,
        "fold_classes": _mutate_fold_classes,
        "fold_values": _mutate_fold_values,
    }
    for name in (*mutators, "stop_words", "missing_tokens", "lineitem"):
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        mutators.get(name, list)(rows)
        pq.write_table(
            pa.Table.from_pylist(rows[::-1], table.schema),
            output_dir / f"{name}.parquet",
            row_group_size=150,
        )


def _pick(values: list, index: int):
    return values[index % len(values)]


def _mutate_claims(rows: list[dict]) -> None:
    for row in rows:
        row_id = row["row_id"]
        if row_id % 3 == 0:
            row.update(
                claim_amount=1500.0, vehicle_value=15000.0, broker_id=2**60 + row_id % 2
            )
        if row_id % 17 == 0:
            row.update(
                claim_amount=_pick([inf, -inf, nan], row_id),
                tow_cost=inf,
                balance=_pick([0.0, -0.0], row_id),
            )
        if row_id % 13 == 0:
            row.update(
                remarks=_pick(EDGE_CASE_TEXTS, row_id),
                district=_pick(EDGE_CASE_TEXTS, row_id + 1),
            )
        if row_id % 41 == 0:
            row.update(
                claim_amount=None,
                vehicle_value=nan,
                odometer_km=None,
                channel=None,
                district=None,
            )
        if row_id % 53 == 0:
            row.update(
                premium=_pick(EDGE_CASE_NUMBERS, row_id),
                policy_start=_pick([16771231, 22620101, 20230229], row_id),
            )
        row["row_id"] = row_id - 100


def _mutate_sensor_runs(rows: list[dict]) -> None:
    for row in rows:
        row_id = row["row_id"]
        row.update(
            s05=1.0 if row["is_test"] else None,
            s06=None if row_id % 9 == 0 else 0.1,
            row_id=row_id - 50,
        )
        row["s13"] = 1e5 + row_id % 11 + row_id / 64
        if row_id % 3 == 0:
            row.update(s08=3000.0, s10=_pick([0.0, -0.0], row_id))
        if row_id % 19 == 0:
            row.update(s01=inf, s02=-inf, s11=nan)


def _mutate_tickets(rows: list[dict]) -> None:
    for row in rows:
        if row["row_id"] % 4 == 0:
            row["body"] = _pick(EDGE_CASE_TEXTS, row["row_id"] // 4)


def _mutate_lines(rows: list[dict]) -> None:
    for file_id, lines in EDGE_CASE_FILES.items():
        rows += 2 * [
            {"file_id": file_id, "line_no": 2 * index + 1, "line_text": text}
            for index, text in enumerate(lines)
        ]


def _mutate_requests(rows: list[dict]) -> None:
    for index in range(60):
        rows.append(
            {
                "request_id": 1000 + index,
                "received_at": datetime(2025, 3, 1 + index % 2),
                "run_type": _pick(RUN_TYPE_CYCLE, index),
                "file_id": _pick([*EDGE_CASE_FILES, 999], index),
                "file_name": _pick(["hot.csv", "hot.txt", "ab"], index),
                "train_file_name": _pick(
                    ["hot.csv", "hot.csv", "ab", None, "hot.csv"], index
                ),
                "dataset_name": _pick(["hot", "", "hot"], index),
                "target_column": _pick(["y", "y", "b", "y", "k"], index // 2),
            }
        )


def _mutate_fold_classes(rows: list[dict]) -> None:
    template = rows[0]
    for row in rows:
        if row["row_id"] % 23 == 0:
            row["rfc_probs"] = _pick(
                [None, [], [nan] * len(row["log_reg_probs"] or []), [0.5, None]],
                row["row_id"],
            )
        if row["row_id"] % 31 == 0:
            row["mlpc"] = 99
    rows += [
        template | {"row_id": 5000 + n, "run_id": 90, "fold": 0, "actual": n % 2}
        for n in range(4)
    ]
    rows += [
        template
        | {"row_id": 5010 + n, "run_id": 91, "fold": n % 2, "actual": 1, "mlpc": None}
        for n in range(4)
    ]


def _mutate_fold_values(rows: list[dict]) -> None:
    template = dict(rows[0])
    for row in rows:
        if row["row_id"] % 37 == 0:
            row["actual"] = _pick([inf, nan], row["row_id"])
    rows += [
        template | {"row_id": 5000 + n, "run_id": 90, "fold": n % 2, "actual": 0.1}
        for n in range(6)
    ]
    rows += [
        template
        | {
            "row_id": 5010 + n,
            "run_id": 91,
            "fold": n % 2,
            "actual": n / 3,
            "rfr": n / 3,
        }
        for n in range(6)
    ]
