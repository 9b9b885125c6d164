"""Tests for sketches, samples and iterative statistics, compared with exact values computed in Python."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from civiclake.analytics.offices import (
    CASE_MIX_FACTORS,
    case_mix_office_effects,
    draw_audit_sample,
    office_audit_sample,
)
from civiclake.analytics.sketches import (
    approx_distinct_citizens,
    approx_resolution_percentiles,
)
from civiclake.quality.outliers import approx_iqr_outliers, repeated_outlier_trim
from civiclake.quality.profiles import approx_placeholder_values
from civiclake.vocabulary import ANONYMOUS_CITIZEN, MEASURE_FIELDS
from tests.support import (
    assert_same_rows,
    index_by_key,
    read_rows,
    records,
    run_definition,
)
from tests.tables import make_silver_request


@pytest.fixture(params=["awkward_dir", "medium_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_normalized_requests(data_dir):
    return records(run_definition("normalized_requests", data_dir))


def get_period_keys(day):
    return [f"{day:%Y-%m}", f"{day:%Y}", "lifetime"] if day else []


def assert_rank_error_within(estimate, values, probability, rank_error):
    values, n = sorted(values), len(values)
    min_rank = max(1, math.floor((probability - rank_error) * n))
    max_rank = min(n, math.ceil((probability + rank_error) * n) + 1)
    assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def filter_iqr_outliers(values, q1, q3):
    if q1 == q3:
        return values
    margin = 1.5 * (q3 - q1) + 1e-9
    return [value for value in values if q1 - margin <= value <= q3 + margin]


def test_rolled_up_percentiles(spark, data_dir):
    groups = defaultdict(list)
    for row in load_normalized_requests(data_dir):
        for period in get_period_keys(row["created_at"]):
            if row["resolution_hours"] is not None:
                groups[row["category"], period].append(row["resolution_hours"])
    actual = index_by_key(
        approx_resolution_percentiles(spark, data_dir), "category", "period_label"
    )
    assert actual.keys() == groups.keys()
    for key, hours in groups.items():
        assert actual[key]["value_count"] == len(hours)
        assert_rank_error_within(actual[key]["median_hours"], hours, 0.5, 0.01)
        assert_rank_error_within(actual[key]["p90_hours"], hours, 0.9, 0.01)


def test_rolled_up_distinct_counts(spark, data_dir):
    groups = defaultdict(list)
    for row in load_normalized_requests(data_dir):
        for period in get_period_keys(row["created_at"]):
            if row["citizen_id"] not in (None, ANONYMOUS_CITIZEN):
                groups[row["department"], period].append(row["citizen_id"])
                groups["", period].append(row["citizen_id"])
    actual = index_by_key(
        approx_distinct_citizens(spark, data_dir), "department", "period_label"
    )
    assert actual.keys() == groups.keys()
    for key, citizen_ids in groups.items():
        assert actual[key]["request_count"] == len(citizen_ids)
        assert actual[key]["citizen_count"] == pytest.approx(
            len(set(citizen_ids)), rel=0.05, abs=2
        )


def test_outlier_counts_are_exact_given_approx_quartiles(spark, data_dir):
    rows = read_rows(data_dir, "stored_requests")
    actual = index_by_key(approx_iqr_outliers(spark, data_dir), "field_name")
    for field in MEASURE_FIELDS:
        values = [
            row[field]
            for row in rows
            if row[field] is not None and math.isfinite(row[field])
        ]
        _, count, q1, q3, outlier_count = actual[field].values()
        assert (count, outlier_count) == (
            len(values),
            len(values) - len(filter_iqr_outliers(values, q1, q3)),
        )
        if values:
            assert_rank_error_within(q1, values, 0.25, 0.001)
            assert_rank_error_within(q3, values, 0.75, 0.001)
        else:
            assert q1 is q3 is None


def test_placeholder_detection_finds_all_frequent_values(spark, data_dir):
    rows = records(run_definition("request_text", data_dir))
    normalizers = {
        "request_id": str,
        "citizen_id": str,
        "contact_email": str.lower,
        "contact_phone": lambda phone: re.sub("[^0-9]", "", phone),
    }
    counts = Counter(
        (field, normalize(row[field] or ""))
        for row in rows
        for field, normalize in normalizers.items()
    )
    actual = index_by_key(
        approx_placeholder_values(spark, data_dir), "field_name", "field_value"
    )
    assert {key: row["estimated_count"] for key, row in actual.items()} == {
        key: count
        for key, count in counts.items()
        if key[1] and count >= 0.002 * len(rows)
    }


def test_iterative_outlier_trimming(either_spark, awkward_dir):
    costs = defaultdict(list)
    for row in load_normalized_requests(awkward_dir):
        if row["cost_soles"] is not None:
            costs[row["category"]].append(row["cost_soles"])
    actual = index_by_key(repeated_outlier_trim(either_spark, awkward_dir), "category")
    assert actual.keys() == costs.keys()
    for category, values in costs.items():
        inliers, iterations = values, 0
        while len(
            trimmed := filter_iqr_outliers(inliers, *np.quantile(inliers, [0.25, 0.75]))
        ) < len(inliers):
            inliers, iterations = trimmed, iterations + 1
        expected = [
            iterations,
            len(inliers),
            len(values) - len(inliers),
            min(inliers),
            max(inliers),
            np.mean(inliers),
        ]
        assert list(actual[category].values())[1:] == pytest.approx(expected)


def test_case_mix_objective_has_zero_gradient_at_solution(spark, data_dir):
    rows = [
        row
        for row in load_normalized_requests(data_dir)
        if row["status"] == "cerrado"
        and None not in (row["office_id"], row["resolution_hours"])
    ]
    actual = index_by_key(
        case_mix_office_effects(spark, data_dir), "factor_name", "factor_value"
    )
    assert {term: row["request_count"] for term, row in actual.items()} == Counter(
        (factor, row[factor]) for row in rows for factor in CASE_MIX_FACTORS
    )
    effects = {term: math.log(row["time_factor"]) for term, row in actual.items()}
    gradients = {term: 10 * effect for term, effect in effects.items()}
    mean = sum(math.log1p(row["resolution_hours"]) / len(rows) for row in rows)
    for row in rows:
        terms = [(factor, row[factor]) for factor in CASE_MIX_FACTORS]
        residual = (
            math.log1p(row["resolution_hours"])
            - mean
            - sum(effects[term] for term in terms)
        )
        for term in terms:
            gradients[term] -= residual
    assert all(abs(gradient) < 1e-7 for gradient in gradients.values())


def test_audit_sample_covers_every_office(spark, data_dir):
    closed_ids_by_office = defaultdict(set)
    for row in load_normalized_requests(data_dir):
        if row["status"] == "cerrado" and row["office_id"] is not None:
            closed_ids_by_office[row["office_id"]].add(row["request_id"])
    sample = index_by_key(office_audit_sample(spark, data_dir), "request_id")
    assert len(sample) == sum(
        min(20, len(request_ids)) for request_ids in closed_ids_by_office.values()
    )
    for request_ids in closed_ids_by_office.values():
        sampled_rows = [
            sample[request_id] for request_id in request_ids & sample.keys()
        ]
        assert sorted(row["draw_no"] - 1 for row in sampled_rows) == list(
            range(min(20, len(request_ids)))
        )
        assert sum(row["sample_weight"] for row in sampled_rows) == pytest.approx(
            len(request_ids)
        )


def test_audit_sample_is_uniform_and_deterministic_per_seed(frame):
    rows = [make_silver_request(i, office_id=f"OF-{i % 50}") for i in range(5000)]
    sample_df = draw_audit_sample(frame("stored_requests", rows))
    assert_same_rows(
        draw_audit_sample(frame("stored_requests", rows[::-1]).repartition(3)),
        sample_df,
    )
    sampled_ids = index_by_key(sample_df, "request_id").keys()
    assert (
        sampled_ids
        != index_by_key(
            draw_audit_sample(frame("stored_requests", rows), seed=1), "request_id"
        ).keys()
    )
    counts_by_id_range = Counter(request_id[4] for request_id in sampled_ids)
    assert list(counts_by_id_range.values()) == pytest.approx([200] * 5, abs=45)
