"""Small input tables for tests. All people, contact details and corrupted values are synthetic."""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from civiclake.vocabulary import (
    NUMERIC_FIELDS,
    OFFICE_FIELDS,
    REQUEST_FIELDS,
    TIME_FIELDS,
)

_SILVER_TYPES = {
    **dict.fromkeys(TIME_FIELDS, pa.date32()),
    **dict.fromkeys(NUMERIC_FIELDS, pa.float64()),
}
_STRING_ARRAY_COLUMNS = (
    "categories",
    "channels",
    "statuses",
    "office_ids",
    "departments",
    "provinces",
)

SCHEMAS = {
    "raw_requests": pa.schema(
        [
            ("row_id", pa.int64()),
            *((field, pa.string()) for field in REQUEST_FIELDS),
            ("received_at", pa.timestamp("us")),
        ]
    ),
    "raw_offices": pa.schema(
        [("row_id", pa.int64()), *((f, pa.string()) for f in OFFICE_FIELDS)]
    ),
    "stored_requests": pa.schema(
        [(f, _SILVER_TYPES.get(f, pa.string())) for f in REQUEST_FIELDS]
    ),
    "request_files": pa.schema(
        [
            ("file_id", pa.int64()),
            *(
                (name, pa.string())
                for name in ("file_name", "source_system", "owner_team")
            ),
            ("received_at", pa.timestamp("us")),
            ("csv_text", pa.string()),
        ]
    ),
    "dashboard_views": pa.schema(
        [
            ("view_id", pa.int64()),
            ("view_name", pa.string()),
            ("show_lifetime", pa.bool_()),
            *((name, pa.list_(pa.int32())) for name in ("years", "months")),
            *(
                (name, pa.list_(pa.string()))
                for name in (*_STRING_ARRAY_COLUMNS, "districts")
            ),
        ]
    ),
    "quality_rules": pa.schema(
        [
            ("rule_id", pa.int64()),
            ("field_name", pa.string()),
            ("rule_kind", pa.string()),
            ("allowed_values", pa.list_(pa.string())),
            ("min_value", pa.float64()),
            ("max_value", pa.float64()),
            ("severity", pa.string()),
        ]
    ),
}

START_TIME = datetime(2024, 3, 4, 9)
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"
ACUTE = "\N{COMBINING ACUTE ACCENT}"

# A valid, closed request that took 54 hours.
VALID_RAW_REQUEST = {
    "request_id": "REQ-0001",
    "citizen_id": "CIU-00000001",
    "office_id": "OF-0001",
    "channel": "web",
    "request_type": "reclamo",
    "category": "obras",
    "subcategory": "bache",
    "created_at": "2024-03-01T10:00:00",
    "closed_at": "2024-03-03T16:00:00",
    "status": "cerrado",
    "priority": "alta",
    "satisfaction_rating": "4",
    "resolution_hours": "54",
    "cost_soles": "10.5",
    "department": "norte",
    "province": "valle",
    "district": "centro",
    "latitude": "-12.05",
    "longitude": "-77.04",
    "contact_email": "vecino@correo.example",
    "contact_phone": "200000001",
}

OFFICES = [
    {
        "row_id": 1,
        "office_id": "OF-0001",
        "office_name": "Obras",
        "categoria_principal": "obras",
    },
    {
        "row_id": 2,
        "office_id": "OF-0002",
        "office_name": "Rentas",
        "categoria_principal": "rentas",
    },
]


def raw_request(row_id: int, hour: float = 0, **fields) -> dict:
    """Build a valid raw request with an ID derived from ``row_id``, received ``hour`` hours after ``START_TIME``."""
    id_fields = {"row_id": row_id, "request_id": f"REQ-{row_id:04}"}
    return {
        **VALID_RAW_REQUEST,
        **id_fields,
        "received_at": START_TIME + timedelta(hours=hour),
        **fields,
    }


def make_silver_request(number: int, **fields) -> dict:
    typed_fields = {
        **{
            field: date.fromisoformat(VALID_RAW_REQUEST[field][:10])
            for field in TIME_FIELDS
        },
        **{field: float(VALID_RAW_REQUEST[field]) for field in NUMERIC_FIELDS},
    }
    return {
        **VALID_RAW_REQUEST,
        **typed_fields,
        "request_id": f"REQ-{number:04}",
        **fields,
    }


def csv_text(rows: list[dict], header=REQUEST_FIELDS, **dialect) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n", **dialect})
    writer.writerow(header)
    writer.writerows(
        [row.get(name.strip().lower().replace(" ", "_")) for name in header]
        for row in rows
    )
    return buffer.getvalue()


def make_delivery(file_id: int, text: str | None, hour: float = 0) -> dict:
    return {
        "file_id": file_id,
        "file_name": f"lote/{file_id % 3} final.csv",
        "source_system": "portal" if file_id % 2 else None,
        "owner_team": "digital",
        "received_at": START_TIME + timedelta(hours=hour),
        "csv_text": text,
    }


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, SCHEMAS[name])


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


_NULL_LIKE_VALUES = [
    None,
    "",
    " ",
    "NULL",
    " nan\t",
    "None",
    "NONE",
    "Null",
    "N/A",
    EM_SPACE,
]
_CATEGORICAL_VALUES = {
    "channel": [
        "web",
        "web",
        "APP",
        f"{NO_BREAK_SPACE}email",
        "web",
        "presencial",
        "wbe",
    ],
    "request_type": ["reclamo", "reclamo", "TRÁMITE", f"tra{ACUTE}mite"],
    "category": [
        "obras",
        "obras",
        " Obras\n",
        "ÁREAS VERDES",
        "rentas",
        "otra",
        "huérfana",
        "obrás",
    ],
    "subcategory": ["bache", "bache", "Poda", 'nota, con "comillas"\r\ny salto'],
    "status": [
        "cerrado",
        "Cerrrado",
        "abierto",
        "EN_PROCESO",
        "anulado",
        "cerrado",
        "abiertos",
    ],
    "priority": ["alta", "alta", "critica", "crítica", "baja"],
    "department": ["norte", "norte", "Sur"],
    "province": ["valle", "valle", 'co"sta, baja', "desconocido"],
    "district": [
        "centro",
        "centro",
        "\N{FULLWIDTH LATIN SMALL LETTER A}",
        "\N{DECIDUOUS TREE}",
    ],
}
_EDGE_CASE_TIMESTAMPS = [
    "2024-02-30",
    "2024-02-29 24:00",
    "2024-02-29T23:59:60",
    "0000-01-01",
    "1500-02-28",
    "9999-12-31T23:59:59.999999",
    "2024",
    "01/03/2024",
    " 31/02/2024",
    "2024-03-01T10:00:00Z",
    "2024-03-01T10:00:00.1234567",
    "2024-03-10T02:30",
    "2024-3-1",
]
_EDGE_CASE_NUMBERS = [
    "NAN",
    "inf",
    "2d",
    "0x1p3",
    "1e999",
    "-0",
    "+3.",
    ".5e1",
    "1,5",
    "1.234,50",
    "1,2,3",
]


def _generate_edge_case_raw_request(rng: random.Random, row_id: int) -> dict:
    choice = rng.choice
    created = datetime(2024, 2, 27) + timedelta(hours=6 * rng.randrange(20))
    hours = choice([-30, -2, 0, 1, 48, 54.5, 72, 73, 300])
    closed = created + timedelta(hours=hours)
    row = {
        **{field: choice(values) for field, values in _CATEGORICAL_VALUES.items()},
        "request_id": choice(
            ["REQ-0000", f"REQ-{rng.randrange(9950, 10050)}", f"REQ-{row_id:04}"]
        ),
        "citizen_id": choice(["CIU-00000001", "ciu 42", "CIU-123456789", "CIU--1"]),
        "office_id": choice(
            ["OF-0001"] * 6 + ["OF-0002\t", "OF-0003", "of 1", "OF-0404"]
        ),
        "created_at": choice(
            [created.isoformat(), f"{created:%F %H:%M}", f"{created:%F}"]
        ),
        "closed_at": choice(
            [closed.isoformat(), f"{closed:%FT%T}.25", f"{EM_SPACE}{closed:%F} "]
        ),
        "satisfaction_rating": choice(["1", "4", "4.5", "5", "5.01", "0"]),
        "resolution_hours": choice(
            [str(hours), str(hours + 1), str(hours + 24), "", "-5"]
        ),
        "cost_soles": choice(["10.25", "-40", "12", "9000", "S/ 1 200.5", "11"]),
        "latitude": choice(["-19.5", "-0.5", "-12.05", "0", "123"]),
        "longitude": choice(["-82.5", "-68", "-77.04", "77.04"]),
        "contact_email": choice(
            ["A@b.example", "a@b", f"a{EM_SPACE}b@c.example", "a@b@c.example"]
        ),
        "contact_phone": choice(
            ["200-000-001", "+51 200 000 001", "12", "sin", "510000001"]
        ),
    }
    for field in REQUEST_FIELDS:
        edge_cases = (
            _EDGE_CASE_TIMESTAMPS
            if field in TIME_FIELDS
            else _EDGE_CASE_NUMBERS if field in NUMERIC_FIELDS else []
        )
        if rng.random() < (0.15 if edge_cases else 0.04):
            row[field] = choice(_NULL_LIKE_VALUES + edge_cases)
    if rng.random() < 0.05:
        row["request_id"] = choice(
            ["req 7", "REQ-123", "REQ-\N{FULLWIDTH DIGIT ONE}234"]
        )
    return {
        **row,
        "row_id": row_id,
        "received_at": START_TIME + timedelta(days=rng.randrange(100)),
    }


def _generate_edge_case_silver_request(rng: random.Random, number: int) -> dict:
    choice = rng.choice
    created = date(2023, 12, 30) + timedelta(
        days=choice([-400, -61, -31, 0, 0, 1, 2, 3, 33, 64, 160])
    )
    row = make_silver_request(
        9900 + number,
        citizen_id=choice(
            ["CIU-00000000", "CIU-00000001", f"CIU-{rng.randrange(90):08}", None, ""]
        ),
        resolution_hours=choice(
            [0.0, 48.0, 72.0, round(rng.expovariate(0.02), 1), rng.random()]
        ),
        satisfaction_rating=choice([1.0, 3.5, 4.0, 5.0, 7.0]),
        cost_soles=choice([-20.0, round(rng.lognormvariate(3, 1.2), 2)]),
        latitude=-12.05 + choice([0, rng.gauss(0, 0.0006), rng.uniform(-0.03, 0.03)]),
        longitude=-77.04 + choice([0, rng.gauss(0, 0.0006), rng.uniform(-0.03, 0.03)]),
        contact_email=choice(
            [f" V{rng.randrange(300)}@Correo.example", "x@x.example", "sin"]
        ),
        contact_phone=choice([f"200-000-{rng.randrange(400):03}", "123", None]),
    )
    if number % 3:
        row |= {
            field: choice(values + [choice(_NULL_LIKE_VALUES)])
            for field, values in _CATEGORICAL_VALUES.items()
        }
        row["office_id"] = choice(
            ["OF-0001", "OF-0002", "OF-0003", "OF-0004", " OF-0001", "", None]
        )
        row["created_at"] = choice([created] * 9 + [None])
        row["closed_at"] = choice(
            [None, *(created + timedelta(days=d) for d in (-1, 0, 1, 7, 95))]
        )
        row[choice(NUMERIC_FIELDS)] = choice(
            [None, math.nan, math.inf, -math.inf, -1.0, -0.0]
        )
    return row


def _generate_edge_case_files(rng: random.Random, raw_rows: list[dict]) -> list[dict]:
    unnormalized_header = [
        f" {name.replace('_', ' ').title()} " for name in reversed(REQUEST_FIELDS)
    ]
    standard_csv = csv_text(raw_rows[:30])
    texts = [
        standard_csv,
        "\N{BYTE ORDER MARK}"
        + csv_text(raw_rows[20:200], unnormalized_header, lineterminator="\r\n"),
        csv_text(raw_rows[200:230], quoting=csv.QUOTE_ALL),
        csv_text(raw_rows[230:250], [*REQUEST_FIELDS[:11], "nota"]).replace(
            "nota\n", "status\n", 1
        ),
        csv_text(raw_rows[250:270], [*REQUEST_FIELDS, "zona", "extra", "zona"]).rstrip(
            "\n"
        ),
        "\n\n" + standard_csv + "\n" + "," * 21 + "\n\nREQ-0002,corto\n \n",
        csv_text(raw_rows[:5], REQUEST_FIELDS[1:]),
        csv_text([VALID_RAW_REQUEST], delimiter=";"),
        csv_text([]),
        "\r\n",
        "",
        None,
    ]
    files = [
        make_delivery(file_id, text, hour=rng.randrange(3) * 24)
        for file_id, text in enumerate(texts, start=-1)
    ]
    return [*files, files[1], files[-1]]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables from small pools of edge-case values to produce frequent ties, duplicates and hot keys."""
    rng = random.Random(seed)
    raw_rows = [
        _generate_edge_case_raw_request(rng, row_id) for row_id in range(1, 901)
    ]
    for row_id in range(1000, 1150):
        original = rng.choice(raw_rows[:20])
        delay = timedelta(hours=rng.choice([0, 168, 169, 336, 700, 869]))
        raw_rows.append(
            {
                **original,
                "row_id": row_id,
                "received_at": original["received_at"] + delay,
            }
        )
    offices = [
        (
            "OF-0001",
            'Sede "Norte", 1\\2',
            " Obras",
            "+51 (00) 0000001",
            "Mesa@sede.example",
        ),
        (" OF-0001", "Copia", "sanidad", "0000002", "copia@sede.example"),
        ("OF-0002", "NULL", "Desconocida", "000001", "mesa@sede"),
        ("OF-0003", "Parques", "ÁREAS VERDES", None, None),
        ("OF-0004", "Anexo", "obras", "0000004", None),
        ("of-0001", "Minúsculas", None, None, None),
        ("nan", "Sin código", "huérfana", None, None),
        (None, "Sin código 2", "obrás", None, None),
        ("OF-0005", "Rentas", "rentas", None, None),
    ]
    views = [
        {},
        {"show_lifetime": True, "years": [1999], "months": [13]},
        {
            "show_lifetime": False,
            "years": [2024, 2024],
            "months": [1, 1, 0, None],
            "statuses": [],
        },
        {"categories": ["obras", "Rentas"], "channels": ["desconocido", "web", None]},
        {
            "show_lifetime": True,
            "office_ids": ["", None, "OF-0001"],
            "districts": ["centro"],
        },
        {"months": [None], "departments": ["norte"], "provinces": ["valle"]},
        {"statuses": [None]},
    ]
    rules = [
        ("status", "required", None, None, None, "reject"),
        ("channel", "allowed", ["web", "APP", None], None, None, "Reject"),
        ("priority", "allowed", None, None, None, None),
        ("cost_soles", "range", None, math.nan, 12.0, "warn"),
        ("latitude", "range", None, None, math.nan, "reject"),
        ("contact_phone", "digits", None, 9.0, 9.0, "warn"),
        ("district", "length", None, 1.0, 1.5, "warn"),
        ("district", "length", None, None, None, "reject"),
        ("request_id", "unique", None, None, None, "warn"),
        ("row_id", "required", None, None, None, "warn"),
        ("status", "Required", None, None, None, "warn"),
        (None, None, None, None, None, None),
    ]

    def build_records_with_ids(table_name: str, rows: list[tuple]) -> list[dict]:
        return [
            dict(zip(SCHEMAS[table_name].names, (number, *row)))
            for number, row in enumerate(rows)
        ]

    return {
        "raw_requests": rng.sample(raw_rows, len(raw_rows)),
        "raw_offices": build_records_with_ids("raw_offices", offices),
        "stored_requests": [
            _generate_edge_case_silver_request(rng, number) for number in range(900)
        ],
        "request_files": _generate_edge_case_files(rng, raw_rows),
        "dashboard_views": [
            {"view_id": view_id, **view} for view_id, view in enumerate(views)
        ],
        "quality_rules": build_records_with_ids("quality_rules", rules),
    }
