"""Test that estimates stay within their error bounds and models outperform simple baselines on held-out bookings."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from math import log, sqrt
from random import Random

import numpy as np
import pytest

from freightflow.errors import NotFoundError
from freightflow.models import (
    destinations,
    duration,
    estimates,
    forecast,
    gravity,
    package_weight,
    segments,
    similarity,
)
from freightflow.models.holdout import DEFAULT_CUTOFF, booked_before, load_model
from freightflow.operators.routing import read_lookup, read_routed
from freightflow.sources.storage import Storage
from freightflow.sources.tables import literal_table, read_table
from freightflow.sql_statements import load_statement
from tests.helpers import (
    NOON,
    assert_same_result,
    make_locations,
    rows,
    parametrize_query,
    select,
    make_shipment,
    make_shipments,
)

AFTER_CUTOFF_FILTER = "booked_at >= DATE '2024-03-18'"
AFTER_CUTOFF_TIMESTAMP = datetime(2024, 3, 20)
ORIGIN_REGION_JOIN_SQL = (
    "FROM shipments JOIN current_regions ON location_code = origin "
    "WHERE destination IS NOT NULL AND booked_at IS NOT NULL"
)


def assert_reach_within_tolerance(estimated, exact):
    assert estimated == [(*row, pytest.approx(n, rel=0.05, abs=2)) for *row, n in exact]


@parametrize_query(estimates.approx_region_reach, "medium_dir", "odd_dir")
def test_approx_region_reach_is_within_tolerance(result, data_dir):
    exact = select(
        data_dir,
        f"""SELECT region_code, date_trunc('week', booked_at)::DATE AS week, count(*), count(DISTINCT destination)
            {ORIGIN_REGION_JOIN_SQL} GROUP BY region_code, ROLLUP (week)""",
    )
    assert_reach_within_tolerance(result.rows, exact)


def test_stored_sketches_estimate_reach_over_week_range(spark, small_dir, storage_with):
    table = estimates.reach_table(storage_with())
    table.replace(
        estimates.build_reach_sketches(
            read_table(spark, small_dir, "shipments"), read_lookup(spark, small_dir)
        )
    )
    exact = select(
        small_dir,
        f"""SELECT region_code, count(*), count(DISTINCT destination) {ORIGIN_REGION_JOIN_SQL}
            AND booked_at::DATE BETWEEN '2024-01-08' AND '2024-02-11' GROUP BY ALL""",
    )
    assert_reach_within_tolerance(
        rows(
            estimates.estimate_reach(table.read(), date(2024, 1, 8), date(2024, 2, 5))
        ),
        exact,
    )


@parametrize_query(estimates.approx_weight_quantiles, "medium_dir", "odd_dir")
def test_approx_weight_quantiles_are_within_rank_error(result, data_dir):
    exact = select(
        data_dir,
        "SELECT origin_region, destination_region, count(*), list(weight) FROM routed_shipments GROUP BY ALL",
    )
    for estimated, (*flow, weights) in zip(result.rows, exact, strict=True):
        assert list(estimated[:3]) == flow
        for quantile, value in zip((0.5, 0.9, 0.99), estimated[3:]):
            assert value in weights
            assert (
                np.mean(np.less(weights, value)) - 0.01
                <= quantile
                <= np.mean(np.less_equal(weights, value)) + 0.01
            )


@parametrize_query(estimates.estimate_flows_from_sample, "medium_dir", "odd_dir")
def test_sampled_flows_are_within_error_bounds_and_deterministic(
    spark, result, data_dir
):
    exact = select(
        data_dir,
        """SELECT origin_region, destination_region, count(*), sum(weight), sum(weight * weight)
           FROM routed_shipments GROUP BY ALL""",
    )
    sampled = result.rows
    n_shipments, total_weight, sum_of_squares = (
        sum(row[column] for row in exact) for column in (2, 3, 4)
    )
    assert sum(row[2] for row in sampled) == pytest.approx(
        n_shipments / 10, abs=1.5 * sqrt(n_shipments)
    )
    assert sum(row[3] for row in sampled) == pytest.approx(
        total_weight, abs=15 * sqrt(sum_of_squares)
    )
    estimated_weights = {row[:2]: row[3] for row in sampled}
    assert (
        np.mean(
            [
                abs(estimated_weights.get(row[:2], 0) - row[3]) <= 15 * sqrt(row[4])
                for row in exact
            ]
        )
        >= 0.99
    )
    repartitioned = read_table(spark, data_dir, "shipments").repartition(5)
    assert (
        rows(estimates.flows_from_sample(repartitioned, read_lookup(spark, data_dir)))
        == sampled
    )


@parametrize_query(duration.predict_duration, "odd_dir")
def test_predicts_standard_duration_for_every_holdout_shipment(result, odd_dir):
    predictions = result.rows
    assert [row[:2] for row in predictions] == select(
        odd_dir,
        f"SELECT shipment_id, duration FROM routed_shipments WHERE {AFTER_CUTOFF_FILTER}",
    )
    assert {row[2] for row in predictions} <= {1, 2, 5}


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_stored_duration_model_outperforms_majority_class_baseline(
    spark, data_dir, storage_with
):
    routed = read_routed(spark, data_dir)
    table = duration.model_table(storage_with())
    with pytest.raises(NotFoundError):
        load_model(table)
    table.replace(duration.fit_durations(routed.where(booked_before(DEFAULT_CUTOFF))))
    holdout = (
        routed.where(~booked_before(DEFAULT_CUTOFF))
        .where("duration IN (1, 2, 5)")
        .withColumnRenamed("duration", "truth")
    )
    predictions = rows(
        duration.with_predicted_duration(holdout, load_model(table)),
        "truth",
        "predicted",
    )
    baseline_accuracy = max(
        Counter(actual for actual, _ in predictions).values()
    ) / len(predictions)
    assert (
        np.mean([actual == predicted for actual, predicted in predictions])
        >= baseline_accuracy + 0.1
    )


def test_duration_model_trains_only_on_bookings_before_cutoff(spark, tables):
    features = {1: ("a", "b", ["Express "]), 2: ("a", "a", []), 5: ("a", "b", [None])}
    bookings = [(days, days, NOON) for days in features] * 30 + [
        (days, 5, AFTER_CUTOFF_TIMESTAMP) for days in features
    ] * 50
    shipments = [
        make_shipment(
            i,
            *features[label][:2],
            at=booked_at,
            duration=days,
            requirements=features[label][2],
        )
        for i, (label, days, booked_at) in enumerate(bookings)
    ]
    predictions = duration.predict_duration(
        spark, tables(locations=make_locations(a="aa", b="bb"), shipments=shipments)
    )
    assert rows(predictions) == [
        (i, 5, label)
        for i, (label, _, booked_at) in enumerate(bookings)
        if booked_at == AFTER_CUTOFF_TIMESTAMP
    ]


@parametrize_query(package_weight.impute_package_weight, "medium_dir", "odd_dir")
def test_imputed_package_weights_halve_median_baseline_error(result, data_dir):
    packages = select(
        data_dir,
        f"""SELECT shipment_id, place, p.weight, coalesce(NOT {AFTER_CUTOFF_FILTER} AND p.weight > 0, false)
            FROM (SELECT *, generate_subscripts(packages, 1) AS place, unnest(packages) AS p FROM shipments)
            WHERE p.x > 0 AND p.y > 0 AND p.z > 0""",
    )
    estimated = result.rows
    assert [row[:3] for row in estimated] == [row[:3] for row in packages if not row[3]]
    assert all(0 < row[3] < float("inf") for row in estimated)
    actual, predicted = np.array([row[2:] for row in estimated if (row[2] or 0) > 0]).T
    median = np.median([row[2] for row in packages if row[3]])
    assert np.abs(actual - predicted).mean() <= np.abs(actual - median).mean() / 2


def test_unseen_shape_falls_back_to_power_law(spark, tables):
    cubes = [
        (side, "a", "b", 1, [], [(side, side, side, side**2)], NOON)
        for side in (2, 3, 5)
    ]
    data_dir = tables(
        shipments=[*cubes, (9, "a", "b", 1, [], [None, (10, 10, 10, None)], NOON)]
    )
    assert rows(package_weight.impute_package_weight(spark, data_dir)) == [
        (9, 2, None, pytest.approx(100))
    ]


def test_shrinkage_toward_power_law_decreases_with_sample_size(spark):
    """All shapes have the same volume, so the power law predicts their mean log weight: ln(4096) / 2."""
    shapes = {
        (1, 1, 64): (4096, 1),
        (1, 2, 32): (4096, 2),
        (1, 4, 16): (1, 19),
        (1, 8, 8): (1, 20),
    }
    training_rows = [
        (*shape, weight)
        for shape, (weight, count) in shapes.items()
        for _ in range(count)
    ]
    packages = literal_table(
        spark,
        "shortest bigint, middle bigint, longest bigint, weight bigint",
        training_rows,
    )
    estimated = package_weight.with_estimated_weight(
        packages.distinct(), package_weight.fit_weights(packages)
    )
    assert [row[-1] for row in rows(estimated)] == pytest.approx(
        [512, 1024, 64 ** (1 / 20), 64 ** (1 / 21)]
    )


@parametrize_query(forecast.forecast_region_weight, "small_dir", "medium_dir")
def test_forecast_outperforms_seasonal_naive_baseline(result):
    actual, baseline, predicted = np.array([row[2:] for row in result.rows]).T
    assert np.abs(predicted - actual).sum() <= 0.9 * np.abs(baseline - actual).sum()


def test_forecast_is_robust_to_single_day_outlier():
    seasonal = np.tile([100.0, 90, 80, 90, 100, 40, 0], 10)
    with_outlier = seasonal + 5000 * (np.arange(len(seasonal)) == 65)
    assert forecast.fit_network_index(with_outlier, horizon=14)[-14:] == pytest.approx(
        seasonal[:14]
    )


def test_eleven_week_old_booking_affects_forecast(spark, tables):
    def forecast_next_monday(*weights):
        cutoff = datetime.combine(DEFAULT_CUTOFF, NOON.time())
        weeks = enumerate(weights, start=1)
        shipments = [
            make_shipment(week, "a", "a", weight, at=cutoff - timedelta(weeks=week))
            for week, weight in weeks
        ]
        return rows(
            forecast.forecast_region_weight(
                spark, tables(locations=make_locations(a="aa"), shipments=shipments)
            )
        )[0][4]

    recent_weights = [10, 20, 20, 10, 10, 20, 20, 10, 10, 20]
    assert forecast_next_monday(*recent_weights, 1) < forecast_next_monday(
        *recent_weights, 100
    )


@pytest.mark.parametrize("n_days", [0, 1, 6, 7, 27, 28, 400])
def test_constant_series_has_constant_network_index_for_any_history_length(n_days):
    index = forecast.fit_network_index(np.full(n_days, 1.0), horizon=14)
    assert index == pytest.approx(np.ones(n_days + 14))


def test_forecast_covers_full_horizon_without_holdout_leakage(spark, odd_dir):
    daily_totals = select(
        odd_dir,
        "SELECT origin_region, booked_at::DATE, sum(weight) FROM routed_shipments GROUP BY ALL",
    )
    weights = {
        (region, (day - DEFAULT_CUTOFF).days): weight
        for region, day, weight in daily_totals
        if day
    }
    expected = [
        (
            region,
            DEFAULT_CUTOFF + timedelta(day),
            weights.get((region, day), 0),
            weights.get((region, day % 7 - 7), 0),
        )
        for region in sorted({region for region, day in weights if day < 0})
        for day in range(14)
    ]
    result = rows(forecast.forecast_region_weight(spark, odd_dir))
    assert [row[:4] for row in result] == expected and all(
        row[4] >= 0 for row in result
    )
    without_holdout = forecast.forecast_weights(
        read_routed(spark, odd_dir).where(booked_before(DEFAULT_CUTOFF)), DEFAULT_CUTOFF
    )
    assert [row[4] for row in rows(without_holdout)] == [row[4] for row in result]


def test_predicted_destinations_outperform_popularity_baseline(spark, medium_dir):
    pairs_sql = "SELECT origin, destination FROM shipments WHERE origin IS NOT NULL AND destination IS NOT NULL"
    train = select(medium_dir, f"{pairs_sql} AND NOT {AFTER_CUTOFF_FILTER}")
    holdout = select(medium_dir, f"{pairs_sql} AND {AFTER_CUTOFF_FILTER}")
    predictions = defaultdict(dict)
    for origin, rank, destination in rows(
        destinations.predict_destinations(spark, medium_dir)
    ):
        predictions[origin][destination] = rank
    assert set(predictions) == {origin for origin, _ in train}
    assert all(
        list(ranks.values()) == [1, 2, 3, 4, 5] for ranks in predictions.values()
    )
    popular = dict(Counter(destination for _, destination in train).most_common(5))
    known_origin_pairs = [
        (origin, destination)
        for origin, destination in holdout
        if origin in predictions
    ]
    assert sum(
        destination in predictions[origin] for origin, destination in known_origin_pairs
    ) >= 2 * sum(pair[1] in popular for pair in known_origin_pairs)


def test_short_histories_fall_back_to_popular_destinations(spark, tables):
    train = make_shipments(("a", "x"), ("a", "x"), ("b", "y"), ("b", None))
    data_dir = tables(
        shipments=[
            *train,
            make_shipment(9, "c", "z", at=AFTER_CUTOFF_TIMESTAMP),
            make_shipment(10, "d", "z", at=None),
        ]
    )
    expected = [("a", 1, "x"), ("a", 2, "y"), ("b", 1, "y"), ("b", 2, "x")]
    assert rows(destinations.predict_destinations(spark, data_dir)) == expected


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_segments_explain_most_variance(spark, data_dir, tmp_path):
    storage = Storage(spark, str(tmp_path), data_dir)
    segmented = segments.segment_origins(storage).toPandas()
    profiles = segmented[list(segments.WEIGHT_CLASSES)]
    by_segment = segmented.drop(columns="origin").groupby("segment")
    assert np.allclose(profiles.sum(axis=1), 1) and segmented.origin.is_unique
    within_sum_of_squares, total_sum_of_squares = (
        ((profiles - means) ** 2).values.sum()
        for means in (by_segment.transform("mean"), profiles.mean())
    )
    assert within_sum_of_squares <= 0.4 * total_sum_of_squares
    stored_centroids = rows(segments.segments_table(storage).read().drop("n_origins"))
    assert len(stored_centroids) == 4 and np.allclose(
        stored_centroids, by_segment.mean().reset_index()
    )


@parametrize_query(segments.cluster_origins, "odd_dir")
def test_profiles_include_every_package_with_valid_weight(result, data_dir):
    origin_weights = select(
        data_dir,
        """SELECT origin, list(p.weight) FROM (SELECT origin, unnest(packages) AS p FROM shipments)
           WHERE origin IS NOT NULL AND p.weight >= 0 GROUP BY ALL""",
    )
    expected = [
        (origin, *np.histogram(weights, [0, 2, 6, 11, np.inf])[0] / len(weights))
        for origin, weights in origin_weights
    ]
    assert [row[:5] for row in result.rows] == expected


@pytest.mark.parametrize("n_profiles", [2, 4])
def test_similar_but_distinct_profiles_get_separate_segments(spark, tables, n_profiles):
    legs = [
        (f"{prefix}{n}", "x", weight)
        for prefix in "ab"
        for n in range(n_profiles)
        for weight in [0] * (9 + n) + [60, -1, None]
    ]
    segmented = segments.cluster_origins(
        spark, tables(shipments=make_shipments(*legs, (None, "x")))
    )
    assert (
        segmented.select("segment").distinct().count()
        == segmented.drop("origin").distinct().count()
        == n_profiles
    )


def assert_least_squares(storage):
    sizes = dict(
        select(
            storage.data_dir,
            "SELECT region_code, count(*) FROM current_regions GROUP BY ALL",
        )
    )
    flows = select(
        storage.data_dir,
        "SELECT origin_region, destination_region, weight FROM flow_totals WHERE weight > 0",
    )
    design_matrix = np.array(
        [
            [1, log(sizes[source]), log(sizes[target]), source == target]
            for source, target, _ in flows
        ]
    )
    fitted = (
        design_matrix
        @ np.linalg.lstsq(design_matrix, np.log([flow[2] for flow in flows]))[0]
    )
    expected = [
        (*flow, pytest.approx(value), pytest.approx(flow[2] / value))
        for flow, value in zip(flows, np.exp(fitted))
    ]
    assert rows(gravity.compare_with_gravity(storage)) == expected
    coefficients = dict(rows(gravity.coefficients_table(storage).read()))
    assert np.allclose(
        design_matrix @ [coefficients[name] for name in ("constant", *gravity.TERMS)],
        fitted,
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_gravity_model_matches_least_squares_fit(spark, tmp_path, data_dir):
    assert_least_squares(Storage(spark, str(tmp_path), data_dir))


def test_gravity_model_handles_collinear_terms(storage_with):
    locations = make_locations(a="aa", b="bb", b2="bb", c="cc", c2="cc", c3="cc")
    assert_least_squares(
        storage_with(
            locations=locations,
            shipments=make_shipments(("a", "a", 3), ("b", "b", 50), ("c", "c", 20)),
        )
    )


def test_similar_origins_handles_identical_sets_and_hot_destination(
    spark, as_if_large, tables
):
    rng = Random(5)
    destination_sets = [
        ["hub", *rng.sample("abcdefgh", rng.randint(1, 6))] for _ in range(60)
    ]
    legs = [
        (f"origin{i}", code)
        for i, codes in enumerate(destination_sets + destination_sets[:10] * 3)
        for code in codes
    ]
    data_dir = tables(shipments=make_shipments(*legs))
    assert_same_result(
        similarity.similar_origins(spark, data_dir),
        data_dir,
        load_statement("similar_origins"),
    )


def test_bitmap_filter_prunes_origin_pairs_before_exact_comparison(
    spark, tables, monkeypatch
):
    """Consecutive origins share half their destinations; the final pair is exactly at the similarity threshold."""
    destination_sets = [
        *(range(start, start + 20) for start in range(0, 300, 10)),
        range(900, 904),
        range(901, 905),
    ]
    codes = Random(1).sample(range(1000), 1000)
    legs = [
        (f"origin{i}", f"to{codes[j]}")
        for i, members in enumerate(destination_sets)
        for j in members
    ]
    captured = []
    original_overlaps = similarity._overlaps
    monkeypatch.setattr(
        similarity,
        "_overlaps",
        lambda *args: captured.append(original_overlaps(*args)) or captured[-1],
    )
    result = similarity.similar_origins(spark, tables(shipments=make_shipments(*legs)))
    assert rows(result) == rows(captured[0]) == [("origin30", "origin31", 3, 0.6)]
