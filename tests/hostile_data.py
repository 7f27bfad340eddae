"""A small synthetic test dataset with far more ties, nulls, duplicates and skew than real data."""

import json
import random
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhawk.schemas import FEATURES, INVOICE, TABLES
from tallyhawk.sources.tables import table_path

EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "-",
        "NA",
        "null",
        "#1",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\slash",
        "end\\",
    ),
    *(
        '\\"',
        "two\nlines",
        "crlf\r\nend",
        "cr\rend",
        "\ttab",
        "Žluť",
        "Z\u030clut\u030c",
        "～",
        "😀",
        "x" * 3000,
    ),
]
AMOUNTS = [
    *(
        None,
        0.0,
        -0.5,
        -1.0,
        -20000.0,
        0.004,
        1.0,
        1450.0,
        1450.0,
        1450.0,
        1234.5,
        1235.5,
        2900.0,
        9999.996,
    ),
    *(
        10000.0,
        10000.004,
        19999.998,
        100000.0,
        100000.01,
        250000.0,
        57398647.33,
        4.5e12,
    ),
]
DAYS = [
    None,
    date(1925, 6, 1),
    date(2025, 5, 1),
    date(2025, 7, 5),
    date(2026, 1, 1),
    date(2205, 2, 3),
]
REASONS = [
    None,
    "",
    ";",
    " ; \t;",
    "a; ;b;",
    "\u00a0x y\u2003;x y\n",
    "one;one",
    "long " * 500,
]
RESPONSE_BODIES = [
    *(
        None,
        "",
        "<html>",
        '{"choices":[{"message":{"content":"cut',
        '{"choices":[]}',
        '{"error":{}}',
        "[1]",
        "7",
    ),
    '{"choices":[{"message":{"content":"ok"}}]} trailing',
    '{"choices":[{"message":{"content":"ok"}}]}]',
    '{"choices":{"message":{"content":"not a list"}}}',
    '{"choices":[{"message":null}]}',
    '{"choices":[{"message":{}},{"message":{"content":"second"}}]}',
    *(
        json.dumps({"choices": [{"message": {"content": content}}, 3]}, indent=1)
        for content in (
            None,
            5,
            True,
            ["a"],
            {},
            "",
            " \u00a0\n",
            "null",
            "12",
            ' "é"\\\n😀 ',
            "\u3000wide\u0085",
        )
    ),
]
# The first four values in each list are valid and are sampled most often.
CSV_FIELDS = {
    "amount_czk": [
        "12",
        "-0.50",
        '"7.25"',
        "",
        "NaN",
        "1e3",
        "1.",
        ".5",
        " 1",
        "+1",
        "1 200",
        "٣",
    ],
    "issued_on": [
        "2025-03-04",
        "2024-02-29",
        "1500-01-01",
        "N/A",
        "2025-02-29",
        "2025-3-4",
        "2025-03-04 ",
        "4.3.2025",
    ],
    "due_on": [
        "2025-04-05",
        '"2025-04-06"',
        "9999-12-31",
        "None",
        "2025-13-01",
        "2025-04-05T00",
    ],
    "is_anomaly": ["0", "1", '"1"', "", "2", "01", "yes"],
}
CSV_TEXT = ["abc", "Žluť", '"a,b"', '"say ""hi"""']
CSV_TEXT += ['""', '"NA"', "na", " x ", "a\\", '"a\\"', '""""', 'a"b', '"open', '"a" ']


def write_edge_case_tables(output_dir, source_dir, seed=0):
    """Write every table to `output_dir`, taking the models and table schemas from `source_dir`."""
    rng = random.Random(seed)
    versions = pq.read_table(table_path(source_dir, "model_versions"))[
        "model_version"
    ].to_pylist()
    tables = {
        "invoices": [_make_invoice(rng, index) for index in range(500)],
        "new_invoices": [
            {**_make_invoice(rng, index), "batch_date": date(2026, 1, day)}
            for day in range(5, 10)
            for index in rng.sample(range(440, 560), 70 if day < 9 else 3)
        ],
        "invoice_csv_lines": _make_csv_lines(rng),
        "feature_log": _with_repeats(rng, _make_feature_log(rng)),
        "feature_requests": _with_repeats(
            rng, [_make_feature_request(rng, index) for index in range(400)]
        ),
        "inference_requests": _with_repeats(
            rng, [_make_inference_request(rng, index, versions) for index in range(120)]
        ),
        "scored_queue": [
            _make_queue_row(rng, run, index)
            for run in range(6)
            for index in range(470, 473 + 25 * run)
        ],
        "chat_replies": _with_repeats(
            rng, [_make_reply(rng, index) for index in range(260)]
        ),
    }
    resent_invoices = rng.sample(tables["invoices"][:440], 120)
    tables["new_invoices"] += [
        {**row, "batch_date": date(2026, 1, 6)} for row in resent_invoices
    ]
    extra_rows = {
        "model_vendor_counts": [
            {"model_version": version, "vendor": "Hot", "n_invoices": 900}
            for version in versions
        ],
        "model_categories": [
            {
                "model_version": version,
                "category": name,
                "amount_mean": 1450.0,
                "amount_std": std,
                "category_idx": 30,
            }
            for version in versions
            for name, std in (("busy", 500.0), ("flat", 0.0))
        ],
    }
    for name in TABLES:
        source_table = pq.read_table(table_path(source_dir, name))
        rows = tables.get(name) or source_table.to_pylist() + extra_rows.get(name, [])
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            table_path(output_dir, name),
        )


def _format_invoice_id(index):
    return f"INV-{999_500 + index:06d}"


def _make_invoice(rng, index):
    category = rng.choice(
        ["busy", "busy", "Busy", "flat", "unpriced", rng.choice(EDGE_CASE_STRINGS)]
    )
    amount = rng.choice([rng.choice(AMOUNTS), round(rng.uniform(1, 5000), 2)])
    issued_on = (
        rng.choice(DAYS)
        if rng.random() < 0.15
        else date(2025, 3, 1) + timedelta(rng.randrange(45))
    )
    return {
        "invoice_id": _format_invoice_id(index),
        "vendor": rng.choice(
            [
                "Hot",
                "Hot",
                "hot",
                f"Rare {rng.randrange(60)}",
                rng.choice(EDGE_CASE_STRINGS),
            ]
        ),
        "category": category,
        "amount_czk": {"flat": 0.1, "unpriced": None}.get(category, amount),
        "issued_on": issued_on,
        "due_on": rng.choice([*DAYS, date(2025, 4, 20)]),
        "po_number": rng.choice([None, "", "PO-1", rng.choice(EDGE_CASE_STRINGS)]),
        "cost_center": rng.choice([None, "", "CC-1"]),
        "approver": rng.choice(EDGE_CASE_STRINGS),
        "is_anomaly": rng.choice([None, 0, 0, 0, 1]),
        "anomaly_type": rng.choice(
            [None, "", "duplicate", "normal", rng.choice(EDGE_CASE_STRINGS)]
        ),
    }


def _make_csv_lines(rng):
    def make_field(name):
        options = CSV_FIELDS.get(name, CSV_TEXT)
        return rng.choice(options if rng.random() < 0.2 else options[:4])

    def make_line():
        fields = [make_field(name) for name in (*INVOICE, "surplus")]
        return rng.choice(
            [",".join(fields[: rng.choice([8, 9, 9, 9, 10, 11, 11, 11, 11, 12])])] * 20
            + ["", "  "]
        )

    line_counts = {"big.csv": 400, "Big.csv": 60, "header only.csv": 0}
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "line": make_line() if line_no > 1 else "\ufeff" + ",".join(INVOICE),
        }
        for name, n_lines in line_counts.items()
        for line_no in range(1, n_lines + 2)
    ]


def _random_midnight(rng):
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(
        days=rng.choice([91, 182, 274, 366, 7 * rng.randrange(70)])
    )


def _make_feature_log(rng):
    pushes = {
        (_format_invoice_id(rng.choice([0, rng.randrange(60)])), _random_midnight(rng))
        for _ in range(400)
    }
    return [
        {
            "invoice_id": invoice_id,
            "event_timestamp": rng.choice(
                [None, pushed_at, _random_midnight(rng), _random_midnight(rng)]
            ),
            **{name: float(rng.randrange(2)) for name in FEATURES},
            "log_amount": rng.choice([None, rng.uniform(0, 15)]),
            "amount_zscore_in_category": rng.choice([None, rng.gauss(0, 2)]),
            "is_holiday": 1.0,
            "days_to_due": rng.choice([None, -3.0, 30.0]),
            "pushed_at": pushed_at,
        }
        for invoice_id, pushed_at in sorted(pushes)
    ]


def _make_feature_request(rng, index):
    offset = timedelta(
        days=rng.choice([0, 0, 365]), microseconds=rng.choice([-1, 0, 0, 1])
    )
    hot_key = _format_invoice_id(0)
    invoice_id = rng.choice(
        [None, hot_key, hot_key, hot_key.lower(), _format_invoice_id(rng.randrange(70))]
    )
    return {
        "request_id": index - 5,
        "invoice_id": invoice_id,
        "requested_at": _random_midnight(rng) + offset,
    }


def _make_inference_request(rng, index, versions):
    n_features = rng.choice([0, 8, 8, 9, 9, 300])
    vector = [
        rng.choice([None, 0.0, 1.0, rng.uniform(-5, 40), -1e300])
        for _ in range(n_features)
    ]
    version = rng.choice([*versions, *versions, None, f" {versions[0]}"])
    return {
        "request_id": index,
        "model_version": version,
        "feature_values": None if index % 17 == 0 else vector,
    }


def _make_queue_row(rng, run, index):
    score = rng.choice(
        [
            None,
            0.0,
            -0.0,
            -0.0004,
            0.0125,
            0.0135,
            0.5,
            0.5,
            0.5,
            round(rng.uniform(-40, 40), 4),
        ]
    )
    return {
        **_make_invoice(rng, index),
        "anomaly_score": None if run == 1 else score,
        "is_anomaly": {2: None, 3: 0}.get(run, rng.choice([None, 0, 0, 1])),
        "reason": rng.choice(REASONS),
        "run_date": date(2026, 1, 12) + timedelta(weeks=run),
    }


def _make_reply(rng, index):
    return {
        "reply_id": index,
        "invoice_id": _format_invoice_id(rng.randrange(440, 600)),
        "transport": rng.choice(["ok"] * 12 + ["OK", "timeout", "unreachable"]),
        "body": rng.choice(RESPONSE_BODIES),
    }


def _with_repeats(rng, rows):
    return rows + rng.sample(rows, 30) + [rows[0]] * 60
