"""Tests evaluating the models against brute-force results and on held-out records."""

import math
from collections import Counter
from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest

from emberlake.functions.geo import PlanarProjection
from emberlake.functions.times import days_in_range
from emberlake.models.calls import score_false_alarms, score_response_times
from emberlake.models.districts import impute_districts
from emberlake.models.forecast import forecast_demand
from emberlake.models.queries import CUTOFF
from emberlake.models.sites import find_median_sites
from emberlake.models.zones import fit_zones
from emberlake.plain_sql import load_query_sql
from emberlake.sources.inputs import read_typed
from emberlake.sources.scratch_tables import create_scratch_table
from tests.building import point, record, make_typed_df
from tests.comparing import connect

KM_PER_DEGREE = np.array(
    [PlanarProjection().km_per_longitude, PlanarProjection().km_per_latitude]
)
BEFORE_CUTOFF = CUTOFF - timedelta(days=1)
LOCATED_RECORDS_SQL = load_query_sql("emberlake.models", "located_records")
USABLE_RESPONSES_SQL = load_query_sql("emberlake.models", "usable_responses")


def run_sql(query: str, data_dir: str) -> pd.DataFrame:
    with connect(data_dir) as connection:
        return connection.sql(query).df()


def project_to_km(pdf: pd.DataFrame) -> np.ndarray:
    return pdf[["longitude", "latitude"]].to_numpy() * KM_PER_DEGREE


def pairwise_distances(sites: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(sites[:, None] - points, axis=2)


def find_min_mean_distance(points: np.ndarray) -> float:
    """Estimate the minimum mean distance by coarse-to-fine grid search, centring each grid on the best site so far."""
    offsets = np.stack(np.meshgrid(*[np.linspace(-1, 1, 9)] * 2), axis=2).reshape(-1, 2)
    best_site = points.mean(axis=0)
    radius = np.ptp(points, axis=0).max()
    for _ in range(60):
        mean_distances = pairwise_distances(best_site + radius * offsets, points).mean(
            axis=1
        )
        best_site = best_site + radius * offsets[mean_distances.argmin()]
        radius = radius * 0.7
    return mean_distances.min()


@pytest.mark.parametrize("folder", ["larger_sample", "awkward"])
def test_median_sites_are_within_tenth_of_percent_of_optimal(spark, request, folder):
    data_dir = request.getfixturevalue(f"{folder}_dir")
    areas = dict(
        list(
            run_sql(LOCATED_RECORDS_SQL, data_dir)
            .query("station_area != ''")
            .groupby("station_area")
        )
    )
    sites = find_median_sites(read_typed(spark, data_dir)).collect()
    assert sorted(site.station_area for site in sites) == sorted(areas)
    for site in sites:
        points = project_to_km(areas[site.station_area])
        assert site.n_points == len(points)
        assert site.mean_km == pytest.approx(
            pairwise_distances(
                [[site.longitude, site.latitude]] * KM_PER_DEGREE, points
            ).mean()
        )
        assert site.mean_km <= 1.001 * find_min_mean_distance(points)


def test_median_sites_handle_coincident_and_collinear_points(spark):
    locations = {
        "same": [(1.1, 2.2)] * 3,
        "hot": [(1, 1)] * 5 + [(3, 9), (9, 3), (-170, 2)],
        "line": [(1, 1), (2, 2)],
    }
    rows = [
        record("a", station_area=area, point=point(*coords))
        for area in locations
        for coords in locations[area]
    ]
    sites = {
        site.station_area: site
        for site in find_median_sites(make_typed_df(spark, *rows)).collect()
    }
    assert sites["same"][1:] == (3, 1.1, 2.2, 0)
    for area in ("hot", "line"):
        assert sites[area].mean_km <= 1.001 * find_min_mean_distance(
            locations[area] * KM_PER_DEGREE
        )


@pytest.mark.parametrize("folder", ["larger_sample", "awkward"])
def test_zones_assign_points_to_nearest_centroid_and_are_as_compact_as_districts(
    spark, request, folder
):
    data_dir = request.getfixturevalue(f"{folder}_dir")
    calls = run_sql(LOCATED_RECORDS_SQL, data_dir)
    zones = fit_zones(read_typed(spark, data_dir)).toPandas()
    zones = zones.sort_values(["longitude", "latitude"])
    sq_dists = pairwise_distances(project_to_km(zones), project_to_km(calls)) ** 2
    assert list(zones.zone_id) == list(range(1, 13))
    assert list(zones.n_points) == list(np.bincount(sq_dists.argmin(axis=0)))
    assert list(zones.squared_km) == pytest.approx(
        np.bincount(sq_dists.argmin(axis=0), sq_dists.min(axis=0)), abs=1e-6
    )
    district_points = (
        project_to_km(group)
        for _, group in calls.groupby("neighborhood_district", dropna=False)
    )
    assert zones.squared_km.sum() <= 1.25 * sum(
        points.var(axis=0).sum() * len(points) for points in district_points
    )


@pytest.mark.parametrize(("places", "zones"), [(1, 1), (3, 3), (12, 12), (14, 12)])
def test_zone_count_is_limited_by_distinct_locations_not_proximity(
    spark, places, zones
):
    rows = [record("a", point=point(1 + i * 1e-7, 2)) for i in range(places)] * 2
    fitted_zones = fit_zones(make_typed_df(spark, *rows)).collect()
    assert (len(fitted_zones), sum(zone.n_points for zone in fitted_zones)) == (
        zones,
        len(rows),
    )


def test_response_time_model_beats_median_baseline_on_holdout(spark, larger_sample_dir):
    scored = score_response_times(read_typed(spark, larger_sample_dir), CUTOFF)
    calls = run_sql(USABLE_RESPONSES_SQL, larger_sample_dir)
    predictions = scored.rows.toPandas()
    is_holdout = calls.incident_day >= str(CUTOFF)
    assert sorted(predictions.actual_seconds) == sorted(calls.seconds[is_holdout])
    model_mae = (
        (predictions.actual_seconds - predictions.predicted_seconds).abs().mean()
    )
    baseline_mae = (
        (predictions.actual_seconds - calls.seconds[~is_holdout].quantile(0.5, "lower"))
        .abs()
        .mean()
    )
    assert scored.metrics == pytest.approx(
        {"model_error_seconds": model_mae, "median_error_seconds": baseline_mae}
    )
    assert model_mae <= 0.92 * baseline_mae


def test_false_alarm_model_meets_auc_and_calibration_thresholds_on_holdout(
    spark, larger_sample_dir
):
    scored = score_false_alarms(read_typed(spark, larger_sample_dir), CUTOFF)
    pdf = scored.rows.toPandas()
    pos_probs = pdf.probability[pdf.is_false_alarm].to_numpy()
    neg_probs = pdf.probability[~pdf.is_false_alarm].to_numpy()
    auc = (np.sign(pos_probs[:, None] - neg_probs).mean() + 1) / 2
    assert scored.metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert auc >= 0.70
    assert pdf.probability.mean() == pytest.approx(pdf.is_false_alarm.mean(), abs=0.07)


@pytest.mark.parametrize("training_rows", [0, 1])
def test_scoring_handles_unseen_feature_values_and_minimal_training_data(
    spark, training_rows
):
    call = {
        "alarm_dttm": "2024-01-01T10:00:00",
        "arrival_dttm": "2024-01-01T10:05:00",
        "primary_situation": "700",
    }
    unseen_call = {
        **call,
        "station_area": "new",
        "property_use": "new",
        "point": point("NaN", 1),
    }
    table = create_scratch_table(spark)
    training_records = [record("a", BEFORE_CUTOFF, **call)] * training_rows
    table.replace_days(
        make_typed_df(spark, *training_records, record("b", CUTOFF, **unseen_call))
    )
    (prediction,) = score_response_times(table.read(), CUTOFF).rows.collect()
    assert 0 < prediction.predicted_seconds < math.inf
    scored = score_false_alarms(table.read(), CUTOFF)
    assert 0 <= scored.rows.first().probability <= 1
    assert scored.metrics == {"area_under_roc": None}


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(
    spark, larger_sample_dir
):
    incidents_df = read_typed(spark, larger_sample_dir)
    counts = Counter(
        map(
            tuple,
            incidents_df.select("battalion", "incident_day")
            .dropna(subset="incident_day")
            .collect(),
        )
    )
    rows = forecast_demand(incidents_df, CUTOFF).collect()
    battalions = {battalion for battalion, day in counts if day < CUTOFF}
    assert Counter(row[:2] for row in rows) == Counter(
        product(battalions, days_in_range(CUTOFF, "2024-01-28"))
    )
    for battalion, day, actual, naive, forecast in rows:
        same_weekday = CUTOFF + timedelta(days=(day - CUTOFF).days % 7 - 7)
        assert (actual, naive) == (
            counts[battalion, day],
            counts[battalion, same_weekday],
        )
        assert 0 <= forecast < math.inf
    errors = [
        sum(abs(row.actual_rows - row[name]) for row in rows)
        for name in ("forecast_rows", "naive_rows")
    ]
    assert errors[0] <= 0.9 * errors[1]
    train_only_forecast = forecast_demand(
        incidents_df.where(f"incident_day < '{CUTOFF}'"), CUTOFF
    ).collect()
    assert {row[:2]: row.forecast_rows for row in train_only_forecast} == {
        row[:2]: row.forecast_rows for row in rows
    }


def test_forecast_uses_full_training_history(spark):
    days = days_in_range("2023-09-01", BEFORE_CUTOFF)
    baseline_rows = [
        record("a", day, battalion=battalion)
        for day in days
        for battalion in ("B01", "B02")
    ]
    spike_rows = [record("a", days[0], battalion="B01")] * 50
    baseline_df, spike_df = (
        forecast_demand(make_typed_df(spark, *rows), CUTOFF)
        .where("battalion = 'B01'")
        .groupBy()
        .avg("forecast_rows")
        for rows in (baseline_rows, baseline_rows + spike_rows)
    )
    assert (
        baseline_df.first()[0] == pytest.approx(1) and 1.01 < spike_df.first()[0] < 1.2
    )


def test_districts_are_predicted_from_coordinates_alone(spark, larger_sample_dir):
    predictions = impute_districts(
        read_typed(spark, larger_sample_dir), CUTOFF
    ).toPandas()
    calls = run_sql(LOCATED_RECORDS_SQL, larger_sample_dir)
    is_training = calls.neighborhood_district.notna() & (
        calls.incident_day < str(CUTOFF)
    )
    assert len(predictions) == (~is_training).sum()
    assert set(predictions.predicted_district) <= set(
        calls.neighborhood_district[is_training]
    )
    assert (
        predictions.groupby(["longitude", "latitude"])
        .predicted_district.nunique()
        .max()
        == 1
    )
    labeled = predictions.dropna(subset="known_district")
    assert (labeled.known_district == labeled.predicted_district).mean() >= 0.9


def test_imputes_district_for_distant_point_if_training_data_exists(spark):
    distant_record = record("a", CUTOFF, point=point(180, 90))
    training_record = record(
        "b", BEFORE_CUTOFF, neighborhood_district="Harbor", point=point(-180, -90)
    )
    assert impute_districts(
        make_typed_df(spark, distant_record, training_record), CUTOFF
    ).collect() == [("a", 180, 90, None, "Harbor")]
    assert impute_districts(make_typed_df(spark, distant_record), CUTOFF).collect() == [
        ("a", 180, 90, None, None)
    ]
