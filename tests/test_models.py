"""Tests for model accuracy on held-out requests, data leakage and edge-case inputs."""

import json
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from civiclake.inputs import load_normalized
from civiclake.models import anomalies, forecast, imputation, intake, segments, training
from civiclake.models.training import TRAINING_CUTOFF, created_before
from civiclake.plans.gold import normalize
from civiclake.quality.suggestions import propose_rules, suggest_quality_rules
from civiclake.vocabulary import REQUEST_FIELDS
from tests.support import assert_same_rows, index_by_key, records
from tests.tables import raw_request, make_silver_request, write_tables


def as_pandas(df):
    return df.toArrow().to_pandas()


def rmse(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


@pytest.fixture(scope="module")
def requests(spark, medium_dir):
    return load_normalized(spark, medium_dir)


@pytest.fixture(scope="module")
def closed_history(requests):
    return as_pandas(
        requests.where(created_before(TRAINING_CUTOFF) & (F.col("status") == "cerrado"))
    )


@pytest.fixture(scope="module")
def untrained_dir(tmp_path_factory):
    """Input tables with no training data: the only request was created after the training cutoff."""
    return write_tables(
        tmp_path_factory.mktemp("untrained"), stored_requests=[make_silver_request(1)]
    )


def test_breach_model_beats_base_rate_and_can_be_reloaded(
    requests, closed_history, tmp_path
):
    scores_df = intake.publish_breach_model(requests, str(tmp_path))
    labeled_pdf = as_pandas(scores_df).dropna()
    breached = labeled_pdf.actual_breach.to_numpy(bool)
    probability = labeled_pdf.breach_probability.to_numpy()
    base_rate = (closed_history.resolution_hours.dropna() > 72).mean()
    loss, baseline_loss = (
        -np.log(np.where(breached, p, 1 - p)).mean() for p in (probability, base_rate)
    )
    auc = (probability[breached, None] > probability[~breached]).mean()
    assert auc >= 0.80
    assert loss <= 0.85 * baseline_loss
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert metrics == pytest.approx(
        {"requests": len(labeled_pdf), "log_loss": loss, "roc_auc": auc}, abs=0.002
    )

    outcome_cols = (
        "status",
        "closed_at",
        "resolution_hours",
        "satisfaction_rating",
        "cost_soles",
    )
    intake_df = requests.where(~created_before(TRAINING_CUTOFF)).withColumns(
        {name: F.when(F.lit(False), F.col(name)) for name in outcome_cols}
    )
    rescored_df = intake.score_breaches(
        intake.load_breach_model(str(tmp_path)), intake_df
    )
    assert_same_rows(rescored_df.drop("actual_breach"), scores_df.drop("actual_breach"))


def test_hours_estimates_beat_mean_baseline_and_meet_p90_coverage(
    requests, closed_history, tmp_path
):
    labeled_pdf = as_pandas(
        intake.publish_hours_estimates(requests, str(tmp_path))
    ).dropna()
    actual = np.log1p(labeled_pdf.actual_hours)
    baseline = np.log1p(closed_history.resolution_hours).mean()
    coverage = (labeled_pdf.actual_hours <= labeled_pdf.p90_hours).mean()
    assert rmse(np.log1p(labeled_pdf.typical_hours) - actual) <= 0.8 * rmse(
        baseline - actual
    )
    assert 0.84 <= coverage <= 0.96
    assert json.loads((tmp_path / "quality.json").read_text())[
        "p90_coverage"
    ] == pytest.approx(coverage)


def test_imputed_ratings_beat_mean_baseline(requests, closed_history):
    labeled_pdf = as_pandas(imputation.impute_ratings(requests)).dropna()
    baseline_rmse = rmse(
        closed_history.satisfaction_rating.mean() - labeled_pdf.actual_rating
    )
    assert (
        rmse(labeled_pdf.predicted_rating - labeled_pdf.actual_rating)
        <= 0.87 * baseline_rmse
    )


def test_district_imputation_is_accurate_without_label_leakage(requests):
    imputed_df = imputation.impute_districts(requests)
    labeled_pdf = as_pandas(imputed_df).dropna(subset="actual_district")
    assert (
        labeled_pdf.predicted_district == labeled_pdf.actual_district
    ).mean() >= 0.75
    masked_district = F.when(
        created_before(TRAINING_CUTOFF), F.col("district")
    ).otherwise("elsewhere")
    masked_imputed_df = imputation.impute_districts(
        requests.withColumn("district", masked_district)
    )
    assert_same_rows(
        masked_imputed_df.drop("actual_district"), imputed_df.drop("actual_district")
    )


def test_office_routing_meets_accuracy_threshold(spark, medium_dir):
    suggestions_pdf = as_pandas(imputation.office_routing_model(spark, medium_dir))
    assert (
        suggestions_pdf.row_id.is_unique
        and suggestions_pdf.suggested_office_id.notna().all()
    )
    labeled_pdf = suggestions_pdf.dropna()
    assert (
        labeled_pdf.suggested_office_id == labeled_pdf.actual_office_id
    ).mean() >= 0.85


def test_routing_suggests_only_known_offices_and_null_without_history(frame, offices):
    assignments = (
        [("obras", "OF-0001")] * 9
        + [("rentas", "OF-0002")] * 6
        + [("rentas", "OF-0404")] * 20
    )
    history = [
        make_silver_request(n, category=category, office_id=office)
        for n, (category, office) in enumerate(assignments)
    ]
    null_fields = dict.fromkeys(REQUEST_FIELDS)
    raw_df = frame(
        "raw_requests",
        [raw_request(1, category=" RENTAS\t"), raw_request(2, **null_fields)],
    )

    def get_suggestions(rows):
        suggestions_df = imputation.suggest_offices(
            normalize(frame("stored_requests", rows)), raw_df, offices
        )
        return sorted(tuple(row.values()) for row in records(suggestions_df))

    assert get_suggestions(history) == [(1, "OF-0002", "OF-0001"), (2, "OF-0001", None)]
    assert get_suggestions([]) == [(1, None, "OF-0001"), (2, None, None)]


def test_segments_have_low_inertia_and_assign_offices_to_nearest_centroid(
    spark, medium_dir
):
    offices_pdf = as_pandas(segments.office_segments(spark, medium_dir))
    features = np.column_stack(
        [np.log(offices_pdf.total_requests), offices_pdf[list(segments.SEGMENT_RATES)]]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(offices_pdf.segment_no) == {1, 2, 3, 4}
    centroids = np.array(
        [
            features[offices_pdf.segment_no == segment_no].mean(axis=0)
            for segment_no in (1, 2, 3, 4)
        ]
    )
    squared_distances = np.square(features[:, None] - centroids).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == offices_pdf.segment_no).all()
    assert squared_distances.min(axis=1).sum() <= 0.72 * np.square(features).sum()


def test_offices_with_identical_features_share_a_segment(frame):
    rows = [
        make_silver_request(n, office_id=f"OF-{n}", priority="alta" if n else "baja")
        for n in range(5)
    ]
    actual = index_by_key(
        segments.segment_offices(frame("stored_requests", rows), starts=1), "office_id"
    )
    assert [actual[f"OF-{n}"]["segment_no"] for n in range(5)] in (
        [1, 2, 2, 2, 2],
        [2, 1, 1, 1, 1],
    )


def test_forecast_beats_constant_baseline_without_data_leakage(requests):
    forecast_df = forecast.forecast_demand(requests)
    forecast_pdf = as_pandas(forecast_df)
    assert (forecast_pdf.groupby("category").size() == 28).all()
    actual = forecast_pdf.actual_requests
    assert rmse(forecast_pdf.forecast_requests - actual) <= rmse(
        forecast_pdf.baseline_requests - actual
    )
    history_only_forecast_df = forecast.forecast_demand(
        requests.where(created_before(forecast.FORECAST_START))
    )
    assert_same_rows(
        history_only_forecast_df.drop("actual_requests"),
        forecast_df.drop("actual_requests"),
    )


def test_forecast_with_long_history_beats_baseline_by_15_percent(spark, large_dir):
    forecast_pdf = as_pandas(forecast.demand_forecast(spark, large_dir))
    actual = forecast_pdf.actual_requests
    assert rmse(forecast_pdf.forecast_requests - actual) <= 0.85 * rmse(
        forecast_pdf.baseline_requests - actual
    )


def test_baseline_and_actual_windows_each_span_exactly_four_weeks(frame):
    created_dates = [
        forecast.FORECAST_START + timedelta(days=offset)
        for offset in (-29, -28, -1, -1, 0, 0, 27, 28)
    ]
    rows = [
        make_silver_request(number, created_at=day)
        for number, day in enumerate([*created_dates, None])
    ]
    forecast_pdf = as_pandas(
        forecast.forecast_demand(frame("stored_requests", rows))
    ).sort_values("forecast_date")
    assert forecast_pdf.actual_requests.tolist() == [2, *[0] * 26, 1]
    assert forecast_pdf.baseline_requests.tolist() == pytest.approx([3 / 28] * 28)


def test_fit_linear_raises_when_not_converged(requests, monkeypatch):
    monkeypatch.setattr(training, "MAX_ITERATIONS", 2)
    features = {"office_id": F.col("office_id")}
    with pytest.raises(training.NotConvergedError):
        training.fit_linear(
            LogisticRegression(),
            requests,
            features,
            F.col("status") == "cerrado",
            1.0,
            [0.0, 1.0],
        )


def test_forecast_learns_weekly_seasonality_and_ignores_single_spike(frame):
    days = [
        forecast.FORECAST_START - timedelta(days=offset) for offset in range(1, 141)
    ]
    created_dates = [
        day for day in days for _ in range(20 if day.weekday() < 5 else 4)
    ] + [days[50]] * 1000
    rows = [
        make_silver_request(number, created_at=day)
        for number, day in enumerate(created_dates)
    ]
    for row in records(forecast.forecast_demand(frame("stored_requests", rows))):
        expected = 20 if row["forecast_date"].weekday() < 5 else 4
        assert row["forecast_requests"] == pytest.approx(expected, abs=2.5)


@pytest.mark.parametrize("tables", ["awkward_dir", "untrained_dir"])
@pytest.mark.parametrize(
    ("model", "condition"),
    [
        (intake.sla_breach_model, "breach_probability BETWEEN 0 AND 1"),
        (
            intake.resolution_hours_model,
            "typical_hours BETWEEN 0 AND p90_hours AND p90_hours < 1e9",
        ),
        (imputation.satisfaction_imputation, "predicted_rating BETWEEN 1 AND 5"),
        (
            imputation.district_imputation,
            "predicted_district IS DISTINCT FROM 'desconocido'",
        ),
        (forecast.demand_forecast, "forecast_requests BETWEEN 0 AND 1e9"),
        (anomalies.request_anomaly_scores, "anomaly_score BETWEEN 0 AND 1e9"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_predictions_are_valid_with_edge_case_or_missing_history(
    spark, model, condition, tables, request
):
    predictions_df = model(spark, request.getfixturevalue(tables))
    assert {
        row["sane"]
        for row in records(predictions_df.selectExpr(f"{condition} AS sane"))
    } == {True}


def test_anomaly_scores_flag_unusual_value_combinations(frame):
    south_fields = {
        "province": "costa",
        "district": "puerto",
        "office_id": "OF-0002",
        "latitude": -17.0,
    }
    anomaly_cases = {
        "hours": {"resolution_hours": 4000.0},
        "cost": {"cost_soles": 90_000.0},
        "rating": {"satisfaction_rating": 1.0},
        "position": {"latitude": -17.0},
        "office": {"office_id": "OF-0002"},
        "place": {"district": "puerto"},
    }
    rows = [
        *(
            make_silver_request(n, **(south_fields if n % 2 else {}))
            for n in range(100, 300)
        ),
        *(
            make_silver_request(n, **overrides)
            for n, overrides in enumerate(anomaly_cases.values())
        ),
        make_silver_request(99, channel="fax"),
    ]
    scores = index_by_key(
        anomalies.score_anomalies(normalize(frame("stored_requests", rows))),
        "request_id",
    )
    assert "REQ-0099" not in scores
    flagged_reasons = [
        row["main_reason"]
        for _, row in sorted(scores.items())
        if row["anomaly_score"] > 0
    ]
    assert flagged_reasons == list(anomaly_cases)


def test_inferred_rules_detect_injected_violations(frame):
    history = [
        make_silver_request(
            n,
            channel="web" if n % 2 else "app",
            closed_at=date(2024, 3, 3) if n % 2 else None,
            cost_soles=float(n % 100),
            district=f"d{n % 4}",
            province=f"p{n % 2}",
        )
        for n in range(400)
    ]
    # The invalid values are synthetic test data.
    violations = [
        {},
        {"channel": "fax"},
        {"cost_soles": "900"},
        {"office_id": "of 1"},
        {"province": "p1"},
        {"status": " "},
    ]
    raw_rows = [
        raw_request(n, **{"district": "D0", "province": "p0", **fields})
        for n, fields in enumerate(violations)
    ]
    rules = propose_rules(
        frame("stored_requests", history), frame("raw_requests", raw_rows)
    )
    rules = index_by_key(rules, "rule_kind", "field_name", "given_field")
    assert {
        rule: row["failed_rows"] for rule, row in rules.items() if row["failed_rows"]
    } == {
        ("allowed", "channel", ""): 1,
        ("range", "cost_soles", ""): 1,
        ("pattern", "office_id", ""): 1,
        ("dependency", "province", "district"): 1,
        ("required", "status", ""): 1,
    }
    assert rules["allowed", "channel", ""]["accepts"] == "app, web"
    assert (
        not {("required", "closed_at", ""), ("dependency", "district", "province")}
        & rules.keys()
    )


def test_infers_province_to_department_dependency(spark, medium_dir):
    rules = index_by_key(
        suggest_quality_rules(spark, medium_dir),
        "rule_kind",
        "field_name",
        "given_field",
    )
    assert 0 < rules["dependency", "department", "province"]["failed_share"] < 0.05
