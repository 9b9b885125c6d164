"""Report tests on small synthetic inputs with hand-computed results, covering ties, boundary values and null keys."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, timedelta

import pytest

from civiclake import catalog
from tests.support import records
from tests.tables import OFFICES, raw_request, make_silver_request, write_tables

UNKNOWN = "desconocido"
JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 2, 3, 4))


@dataclass(frozen=True)
class Example:
    """A report test case. Requests override the valid defaults in ``tests.tables`` and are numbered from 1."""

    columns: str
    expected: list[tuple]
    raw: list[dict] = field(default_factory=list)
    stored: list[dict] = field(default_factory=list)
    tables: dict[str, list[dict]] = field(default_factory=dict)
    # Predicate that selects the rows to compare, for reports that list every field or day.
    among: Callable[[dict], object] = bool


def day(offset: int) -> date:
    return JANUARY + timedelta(offset)


def each(column: str, *values: object, **common_fields: object) -> list[dict]:
    return [{column: value, **common_fields} for value in values]


def get_cell_center(y: int, x: int) -> dict:
    return {"latitude": (y - 1000 + 0.5) / 128, "longitude": (x - 9000 + 0.5) / 128}


EXAMPLES = {
    "gold_detail": Example(
        "status year week office_name cost_soles sla_breach resolution_days",
        [("cerrado", 2023, 52, "Obras", 3, 0, 3), (UNKNOWN, 0, 0, None, None, 1, 3.13)],
        stored=[
            {
                "status": " CERRRADO",
                "created_at": date(2023, 1, 1),
                "cost_soles": -3.0,
                "resolution_hours": 72.0,
            },
            {
                "status": "nan",
                "created_at": None,
                "office_id": None,
                "cost_soles": math.inf,
                "resolution_hours": 75.0,
            },
        ],
    ),
    "gold_alternative_policy": Example(
        "is_lifetime status subcategory total_requests sla_breach_count closed_within_sla_count",
        [
            (grain, *row)
            for grain in (0, 1)
            for row in [("cerrado", "bache", 2, 1, 1), ("otros", UNKNOWN, 2, 2, 0)]
        ],
        stored=each("resolution_hours", 48.0, 48.5)
        + each("status", None, "perdido", "anulado", subcategory=""),
    ),
    "gold_from_text_silver": Example(
        "is_lifetime priority total_requests closed_requests closure_rate avg_resolution_hours",
        [
            (0, "alta", 1, 2, 2, 10),
            (1, "alta", 2, 3, 1.5, 32),
            *((grain, "null", 0, 1, None, 54) for grain in (0, 1)),
        ],
        raw=[
            {"resolution_hours": " 1e1 "},
            {"request_id": None, "resolution_hours": "2d"},
            {"created_at": "01/03/2024"},
            {"request_id": None, "priority": "NULL"},
        ],
    ),
    "gold_restatements": Example(
        "run_date period_label touched_requests cells_added cells_removed total_requests_before total_requests_after",
        [
            (date(2024, 3, 31), "2024-01", 1, 0, 1, 1, 0),
            (date(2024, 3, 31), "2024-03", 2, 1, 0, 0, 2),
            (date(2024, 3, 31), "lifetime", 2, 0, 1, 2, 3),
            (date(2024, 4, 30), "2024-03", 1, 0, 0, 2, 3),
            (date(2024, 4, 30), "lifetime", 1, 0, 0, 3, 3),
        ],
        stored=[{"created_at": JANUARY, "status": "abierto"}, {"created_at": None}],
        raw=each("request_id", "REQ-0001", "REQ-0003")
        + each("request_id", "REQ-0002", "REQ-0003", hour=24 * 30),
    ),
    "category_month_service_levels": Example(
        "month_start category total_requests median_resolution_hours p90_resolution_hours total_cost_soles",
        [(MARCH, "obras", 2, 15, 19, 12.5)],
        raw=[
            {"resolution_hours": "999"},
            {"request_id": "REQ-0001", "resolution_hours": "10"},
            {"category": " OBRAS", "resolution_hours": "20", "cost_soles": "-2"},
            {"channel": "fax"},
        ],
    ),
    "kpi_catalog": Example(
        "period_label backlog_rate high_impact_closed high_satisfaction_per_closed cost_per_closed avg_resolution_days",
        [
            ("2024-03", 0, 1, 1, 10.5, 2.25),
            ("2024-01", 1, 0, None, None, None),
            ("lifetime", 0.5, 0.5, 4, 42, 2.25),
        ],
        stored=[
            {},
            {"status": "anulado", "created_at": None},
            *each(
                "status",
                "abierto",
                "en_proceso",
                created_at=JANUARY,
                priority="baja",
                resolution_hours=-1.0,
            ),
        ],
    ),
    "place_rollup_kpis": Example(
        "place_level province district total_requests avg_resolution_hours median_resolution_hours",
        [
            ("country", "", "", 4, 4, 2),
            ("department", "", "", 4, 4, 2),
            ("province", "valle", "", 3, 1.5, 1.5),
            ("province", UNKNOWN, "", 1, 9, 9),
            ("district", "valle", "centro", 3, 1.5, 1.5),
            ("district", UNKNOWN, "centro", 1, 9, 9),
        ],
        stored=each("resolution_hours", 1.0, 2.0, None)
        + [{"province": None, "resolution_hours": 9.0}],
    ),
    "dimension_completeness": Example(
        "dimension_name total_cells unknown_cells unknown_requests unknown_share",
        [
            ("channel", 3, 1, 2, 0.5),
            ("office_id", 3, 1, 1, 0.25),
            ("office_name", 3, 2, 2, 0.5),
            ("categoria_principal", 3, 2, 2, 0.5),
        ],
        stored=each("channel", None, "none") + each("office_id", None, "OF-0404"),
        among=lambda row: row["unknown_cells"],
    ),
    "dashboard_trends": Example(
        "view_id period_label total_requests sort_order",
        [
            (1, "2024", 1, 1),
            (1, "2024-01", 1, 1),
            (2, "2024", 3, 1),
            (2, "2024-01", 1, 1),
            (2, "2024-03", 2, 2),
        ],
        stored=each("created_at", MARCH, MARCH, JANUARY, None),
        tables={
            "dashboard_views": [
                {"view_id": 1, "months": [1, None, 1]},
                {"view_id": 2, "show_lifetime": True, "years": [1999]},
            ]
        },
    ),
    "dashboard_breakdowns": Example(
        "view_id dimension_value total_requests sla_breach_rate",
        [(1, "obras", 4, 0.5), (1, "web", 3, 0), (1, UNKNOWN, 1, 1)],
        stored=[{}, {}, {}, {"channel": None, "resolution_hours": 73.0}],
        tables={
            "dashboard_views": [
                {"view_id": 1, "years": []},
                {"view_id": 2, "channels": [None]},
            ]
        },
    ),
    "monthly_rate_trend": Example(
        "month_start total_requests closure_rate sla_breach_rate",
        [(MARCH, 4, 0.75, 0.25)],
        stored=[
            *each("resolution_hours", 72.0, math.nan, None, status="Cerrrado"),
            {"status": "anulado", "resolution_hours": 72.5},
            {"created_at": None},
        ],
    ),
    "geo_ranking": Example(
        "province district total_requests request_share overall_rank rank_in_parent",
        [
            ("valle", "a", 2, 1 / 3, 1, 1),
            ("valle", "b", 2, 1 / 3, 1, 1),
            ("valle", "c", 1, 1 / 6, 2, 2),
        ]
        + [
            (UNKNOWN, "a", 1, 1 / 6, 2, 1),
            ("valle", "", 5, 5 / 6, 1, 1),
            (UNKNOWN, "", 1, 1 / 6, 2, 2),
        ]
        + [("", "", 6, 1, 1, 1)],
        stored=each("district", "a", " A", "b", "b", "c")
        + [{"province": None, "district": "a"}],
    ),
    "priority_status_matrix": Example(
        "priority abierto en_proceso cerrado anulado otros total_requests",
        [
            ("alta", 1, 0, 1, 0, 2, 4),
            ("crítica", 0, 0, 1, 0, 0, 1),
            (UNKNOWN, 0, 0, 1, 0, 0, 1),
        ],
        stored=each("status", "Abierto", "cerrrado", None, "perdido")
        + each("priority", "CRÍTICA", None),
    ),
    "raw_value_checks": Example(
        "field_name missing_count malformed_count out_of_range_count usable_count",
        [
            ("satisfaction_rating", 1, 1, 1, 2),
            ("created_at", 0, 1, 0, 4),
            ("contact_phone", 0, 1, 0, 4),
        ],
        raw=each("satisfaction_rating", " nan ", "NAN", "5", "5.01")
        + [
            {
                "created_at": "2024-02-30",
                "contact_phone": "+51 200000001",
                "latitude": "-0.5",
                "cost_soles": "0",
            }
        ],
        among=lambda row: row["usable_count"] < 5,
    ),
    "raw_column_profile": Example(
        "field_name missing_share distinct_values padded_count min_length max_length top_value top_count",
        [
            ("priority", 1 / 6, 3, 1, 1, 3, "B", 2),
            ("email_contacto", 1, 0, 0, None, None, None, 0),
        ],
        raw=each("priority", "a", " a", "B", "B", "año", " None "),
        among=lambda row: row["field_name"] in ("priority", "email_contacto"),
    ),
    "date_format_check": Example(
        "date_form row_count row_share",
        [
            (date_format, 1, 1 / 8)
            for date_format in ("missing", "iso_date", "iso_datetime", "day_first")
        ]
        + [("impossible", 2, 0.25), ("other", 2, 0.25)],
        raw=each(
            "created_at",
            "",
            "2024-02-29",
            "2024-02-29 23:59",
            "99/99/9999",
            "2023-02-29",
            "0000-01-01",
        )
        + each("created_at", "2024-03-01T10:00Z", "2024"),
        among=lambda row: row["field_name"] == "created_at",
    ),
    "value_distribution": Example(
        "dataset label row_count row_share spellings",
        [
            ("raw", "web", 2, 0.4, 2),
            ("raw", "", 2, 0.4, 1),
            ("raw", "none", 1, 0.2, 1),
            ("stored", "web", 1, 1, 1),
        ],
        raw=each("channel", "web", " Web", None, "None", "NONE"),
        stored=[{}],
        among=lambda row: row["field_name"] == "channel",
    ),
    "orphan_office_report": Example(
        "office_id problem raw_rows stored_rows directory_rows",
        [("of-0001", "unknown_office", 2, 1, 0), ("OF-0002", "unused_office", 0, 0, 1)],
        raw=each("office_id", " OF-0001 ", "of-0001", "of-0001 ", "NULL"),
        stored=each("office_id", "of-0001", None),
    ),
    "configured_rule_counts": Example(
        "rule_id checked_rows failed_rows outcome",
        [
            (1, 5, 1, "failed"),
            (2, 4, 2, "warned"),
            (3, 4, 1, "warned"),
            (4, 4, 0, "passed"),
        ]
        + [(5, 4, 3, "warned"), (6, None, None, "invalid")],
        raw=each("cost_soles", "5", " 5", "5.5", "X", "nan"),
        tables={
            "quality_rules": [
                {"field_name": "cost_soles", **rule}
                for rule in (
                    {"rule_id": 1, "rule_kind": "required", "severity": "reject"},
                    {
                        "rule_id": 2,
                        "rule_kind": "range",
                        "min_value": math.nan,
                        "max_value": 5.0,
                    },
                    {"rule_id": 3, "rule_kind": "unique", "severity": "Reject"},
                    {
                        "rule_id": 4,
                        "rule_kind": "length",
                        "min_value": 1.0,
                        "max_value": 3.0,
                    },
                    {
                        "rule_id": 5,
                        "rule_kind": "allowed",
                        "allowed_values": ["x", None],
                    },
                    {"rule_id": 6, "rule_kind": "Range"},
                )
            ]
        },
    ),
    "duplicate_resolution_audit": Example(
        "request_id versions kept_row_id runner_up_row_id decided_by kept_completeness differing_fields lost_fields",
        [
            ("REQ-0001", 2, 2, 1, "file_order", 21, 0, 0),
            ("REQ-0002", 2, 4, 5, "date", 20, 2, 1),
        ],
        raw=each("channel", "web", "web", "fax", request_id="REQ-0001")
        + [
            {"request_id": "REQ-0002", "created_at": "2024-03-02", "priority": ""},
            {"request_id": "REQ-0002"},
            {},
        ],
    ),
    "cleaning_change_audit": Example(
        "field_name still_missing filled nulled rewritten kept",
        [
            ("priority", 1, 0, 0, 1, 1),
            ("resolution_hours", 0, 1, 0, 0, 2),
            ("office_id", 0, 0, 1, 0, 2),
        ],
        raw=each("priority", " nan", "alta ", cost_soles=" 1e1")
        + [{"resolution_hours": "", "office_id": "OF-0404"}],
        among=lambda row: row["kept"] < 3,
    ),
    "rule_overlap": Example(
        "failed_rules rule_count rejected_rows rejected_share lost_requests first_row_id",
        [
            ("channel_allowed", 1, 3, 0.75, 1, 2),
            ("request_id_not_null,required_fields", 2, 1, 0.25, 0, 5),
        ],
        raw=[
            {},
            *each("request_id", "REQ-0001", "REQ-0009", "REQ-0009", channel="fax"),
            {"request_id": None},
        ],
    ),
    "office_quality_scorecard": Example(
        "office_id total_rows reject_rate hours_warnings completeness top_rule quality_rank",
        [
            ("OF-0001", 2, 1, 0, 1, "channel_allowed", 2),
            ("OF-0002", 1, 0, 1, 1, None, 1),
        ]
        + [("", 1, 1, 0, 20 / 21, "required_fields", 2)],
        raw=[
            {"status": "perdido", "resolution_hours": "72"},
            {"channel": "fax"},
            {"office_id": "OF-0002", "resolution_hours": "72.5"},
            {"office_id": "OF-0404"},
        ],
    ),
    "daily_reject_alerts": Example(
        "received_date reject_rate baseline_rate upper_limit is_alert",
        [
            (date(2024, 3, 4), 0, None, None, False),
            (APRIL, 0.5, 0, 0, True),
            (date(2024, 4, 2), 1, 0.5, 2, False),
        ],
        raw=[
            {},
            *each("channel", "web", "fax", hour=24 * 28),
            {"channel": "fax", "hour": 24 * 29},
        ],
    ),
    "quarantine_recovery": Example(
        "row_id request_id office_id created_at failed_after recovered",
        [(2, "REQ-0007", "OF-0001", date(2024, 3, 2), "", True)]
        + [(3, "REQ-0003", "OF-0001", None, "required_fields", False)],
        raw=[
            {},
            {"request_id": "req 7", "office_id": "OF-1", "created_at": "02/03/2024"},
        ]
        + [{"created_at": "31/02/2024"}],
    ),
    "duration_coherence": Example(
        "office_id compared_rows inverted_rows within_1h within_24h beyond_24h max_gap_hours",
        [("OF-0001", 3, 0, 1, 1, 1, 60), ("of-9", 1, 1, 0, 0, 0, None)],
        raw=each("resolution_hours", "55", "30", "-6", "")
        + each("office_id", " of-9", None, closed_at="2024-03-01"),
    ),
    "place_hierarchy_conflicts": Example(
        "place_level place_name parent_name request_count parent_share is_main",
        [
            ("district", "centro", "valle", 1, 0.5, True),
            ("district", "centro", "ávila", 1, 0.5, False),
        ],
        stored=each("province", "Ávila", "valle", None, "nan"),
    ),
    "label_drift": Example(
        "field_name month_start row_count psi new_values",
        [("channel", MARCH, 1, math.log(3), 1)],
        raw=[{"channel": "NULL", "status": " CERRADO"}],
        stored=[{}],
        among=lambda row: row["psi"] > 1e-12,
    ),
    "label_typo_suggestions": Example(
        "field_name label row_count suggestion edit_distance",
        [
            ("channel", "aeb", 2, "web", 1),
            ("channel", "axb", 1, "app", 2),
            ("channel", "fax", 1, None, None),
        ]
        + [("category", "obra", 1, "obras", 1)],
        raw=each("channel", "aeb", " AEB", "axb", "fax", "None")
        + [{"category": "obra"}],
    ),
    "daily_backlog": Example(
        "calendar_date opened finished backlog",
        [(day(0), 4, 2, 2), (day(1), 0, 0, 2), (day(2), 0, 1, 1)],
        stored=each("closed_at", day(2), day(-5), None, created_at=day(0))
        + each("status", "abierto", "perdido", created_at=day(0))
        + [{"created_at": None}],
    ),
    "backlog_aging": Example(
        "office_id days_0_3 days_4_30 days_31_90 days_over_90 undated oldest_request_id oldest_age_days",
        [
            ("OF-0001", 1, 2, 1, 2, 0, "REQ-0005", 91),
            ("OF-0002", 0, 0, 0, 0, 1, None, None),
        ],
        stored=each(
            "created_at",
            *(day(-age) for age in (3, 4, 30, 90, 91, 91)),
            status="abierto",
        )
        + each("office_id", "OF-0002", None, status="en_proceso", created_at=None)
        + [{"created_at": day(0)}],
    ),
    "sla_threshold_sweep": Example(
        "priority sla_hours sla_breach_count sla_breach_rate closed_within_sla_rate",
        [
            ("alta", 24, 1, 0.5, 0),
            ("alta", 48, 0, 0, 0.5),
            (UNKNOWN, 24, 1, 1, None),
            (UNKNOWN, 48, 1, 1, None),
        ],
        stored=each("resolution_hours", 48.0, None)
        + [{"priority": None, "status": "abierto"}],
        among=lambda row: row["sla_hours"] <= 48,
    ),
    "office_sla_ranking": Example(
        "year office_id closed_within_sla_rate peer_rate peer_rank previous_rank",
        [(2023, "OF-0001", 0.5, 2 / 3, 2, None), (2023, "OF-0003", 1, 2 / 3, 1, None)]
        + [
            (2024, "OF-0001", 1, 1, 1, 2),
            (2024, "OF-0003", 1, 1, 1, 1),
            (2021, "OF-0001", 1, 1, 1, None),
        ],
        stored=each("resolution_hours", 72.0, None, created_at=day(-1))
        + [
            {"office_id": "OF-0003", "created_at": day(-1)},
            {"created_at": date(2021, 6, 1)},
        ]
        + each("office_id", "OF-0001", "OF-0003", "OF-0404"),
        tables={
            "raw_offices": [
                *OFFICES,
                {"row_id": 3, "office_id": "OF-0003", "categoria_principal": "obras"},
            ]
        },
    ),
    "demand_growth": Example(
        "month_start total_requests month_growth year_growth breach_rate_3m ytd_cost_soles",
        [
            (date(2023, 12, 1), 2, None, None, 0.5, 31.5),
            (JANUARY, 1, -0.5, 0, 1 / 3, 10.5),
        ]
        + [(FEBRUARY, 0, -1, None, 1 / 3, 10.5), (MARCH, 1, None, None, 0, 21)],
        stored=each("resolution_hours", 72.0, 73.0, created_at=day(-1))
        + each("created_at", date(2023, 1, 9), JANUARY, MARCH, None),
        among=lambda row: row["month_start"] >= date(2023, 12, 1),
    ),
    "closure_curve": Example(
        "horizon_days at_risk closed_by open_share",
        [
            (0, 4, 0, 1),
            (1, 4, 1, 0.75),
            (3, 2, 2, 0.375),
            (7, 1, 3, 0),
            (14, 0, 3, 0),
            (30, 0, 3, 0),
            (90, 0, 3, 0),
        ],
        stored=each(
            "closed_at", day(1), day(3), day(7), day(-1), None, created_at=day(0)
        )
        + [{"status": "abierto", "created_at": day(-1)}],
    ),
    "repeat_requests": Example(
        "first_date last_date first_request_id last_request_id request_count office_count",
        [(day(0), day(60), "REQ-0001", "REQ-0005", 4, 1)],
        stored=each("created_at", day(0), day(30), day(60), day(91))
        + [{"created_at": day(60), "office_id": None}]
        + each("citizen_id", None, None, "CIU-00000000", "CIU-00000000"),
    ),
    "misrouted_requests": Example(
        "category office_category routing total_requests category_share sla_breach_rate avg_resolution_hours",
        [
            ("obras", "obras", "own", 2, 0.5, 0.5, 80),
            ("obras", "rentas", "foreign", 1, 0.25, 0, 54),
        ]
        + [
            ("obras", UNKNOWN, "unknown", 1, 0.25, 0, 54),
            (UNKNOWN, UNKNOWN, "unknown", 1, 1, 0, 54),
        ],
        stored=each("resolution_hours", 80.0, None)
        + each("office_id", "OF-0002", "OF-0404")
        + [{"office_id": None, "category": None}],
    ),
    "satisfaction_by_delay": Example(
        "category rated_requests avg_within_sla avg_after_breach pearson spearman",
        [
            ("obras", 3, 4, 1, -math.sqrt(3) / 2, -math.sqrt(3) / 2),
            (UNKNOWN, 1, 4, None, None, None),
        ],
        stored=each("satisfaction_rating", 5.0, 3.0, 6.0, resolution_hours=72.0)
        + [
            {"satisfaction_rating": 1.0, "resolution_hours": 73.0},
            {"category": None},
            {"status": "abierto"},
        ],
    ),
    "citizen_identity_groups": Example(
        "citizen_id group_id group_size group_requests",
        [("A", "A", 3, 4), ("B", "A", 3, 4), ("C", "A", 3, 4)],
        stored=each(
            "citizen_id",
            "C",
            "B",
            "CIU-00000000",
            contact_email=None,
            contact_phone="200-000-002",
        )
        + [
            {
                "citizen_id": "B",
                "contact_email": " X@correo.example",
                "contact_phone": None,
            }
        ]
        + [
            {
                "citizen_id": "A",
                "contact_email": "x@correo.example",
                "contact_phone": None,
            }
        ]
        + each(
            "citizen_id",
            *(f"one of 21 with a placeholder {index}" for index in range(21)),
        ),
        among=lambda row: row["group_size"] > 1,
    ),
    "hotspot_areas": Example(
        "cell_y cell_x cell_count request_count center_latitude",
        [(-1000, -8999, 2, 8, -999 / 128), (-990, -9000, 1, 4, -989.5 / 128)],
        stored=[get_cell_center(0, 1), get_cell_center(1, 0), get_cell_center(10, 0)]
        * 4
        + [get_cell_center(2, x) for x in range(6)]
        + each("latitude", None, math.nan, 0.0),
    ),
    "silver_request_history": Example(
        "status valid_from replaced_on",
        [
            ("en_proceso", date(2024, 3, 4), date(2024, 3, 7)),
            ("cerrado", date(2024, 3, 7), None),
        ],
        raw=[
            {
                "request_id": "REQ-0001",
                "hour": 24 * days,
                "status": status,
                "priority": priority,
            }
            for days, status, priority in [
                (0, "abierto", "alta"),
                (0, "en_proceso", "alta"),
                (1, "en_proceso", "alta"),
            ]
            + [(2, "anulado", ""), (3, "cerrado", "alta")]
        ],
    ),
    "office_schema_check": Example(
        "column_name verdict present_count missing_count malformed_count duplicate_count",
        [("row_id", "unexpected", 4, 0, 0, 0), ("office_id", "dirty", 2, 2, 0, 2)]
        + [
            ("telefono_contacto", "dirty", 2, 2, 1, 0),
            ("email_contacto", "ok", 1, 3, 0, 0),
        ]
        + [
            (column, "ok", 0, 4, 0, 0)
            for column in ("office_name", "categoria_principal")
        ],
        tables={
            "raw_offices": [
                {"row_id": 1, "office_id": "OF-1", "telefono_contacto": "000-0001"},
                {"row_id": 2, "office_id": " OF-1", "telefono_contacto": "000-001"},
                {"row_id": 3, "office_id": "NULL", "email_contacto": " a@b.example "},
                {"row_id": 4},
            ]
        },
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since Spark planning and scheduling dominate on tables this small."""

    def run_example(name, input_dir):
        example = EXAMPLES[name]
        raw_rows = [
            raw_request(index, **overrides)
            for index, overrides in enumerate(example.raw, start=1)
        ]
        silver_rows = [
            make_silver_request(index, **overrides)
            for index, overrides in enumerate(example.stored, start=1)
        ]
        tables = {
            "raw_requests": raw_rows,
            "stored_requests": silver_rows,
            "raw_offices": OFFICES,
        } | example.tables
        return records(reports[name](spark, write_tables(input_dir, **tables)))

    reports = catalog.discover_reports()
    pool = ThreadPoolExecutor(max_workers=5)
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


def round_and_sort_rows(rows) -> list[tuple]:
    def normalize_value(value):
        return round(value + 0.0, 9) + 0.0 if type(value) in (int, float) else value

    return sorted((tuple(map(normalize_value, row)) for row in rows), key=repr)


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_matches_expected_values(name, results):
    example = EXAMPLES[name]
    rows = filter(example.among, results[name].result())
    assert round_and_sort_rows(
        [row[column] for column in example.columns.split()] for row in rows
    ) == round_and_sort_rows(example.expected)
