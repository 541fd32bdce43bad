"""Tests that generated data has the expected distributions and is deterministic per seed. The account is synthetic."""

import re
from collections import Counter
from datetime import date, datetime
from string import ascii_lowercase

import pytest

from freightflow.errors import NotFoundError
from freightflow.jobs import examples, lane_reports
from freightflow.operators import generate
from freightflow.sources.datasets import shard_names
from freightflow.sources.tables import read_table
from tests.helpers import rows, select, stopped_before_publishing

SIZES = ["10,15,1,1", "15,15,15,5", "50,70,20,10", "120,120,120,60"]
ACCOUNTS = [(7, "Ann", datetime(2023, 1, 1))]


def compute_proportions(values):
    counts = Counter(values)
    return {value: count / counts.total() for value, count in counts.items()}


def assert_standard_mix(durations, package_fields):
    packages = [field.split(";") for field in package_fields]
    assert compute_proportions(durations) == pytest.approx(
        {1: 1 / 6, 2: 1 / 2, 5: 1 / 3}, abs=0.015
    )
    assert compute_proportions(map(len, packages)) == pytest.approx(
        dict.fromkeys([1, 2, 3, 4], 0.25), abs=0.015
    )
    assert compute_proportions(
        size for sizes in packages for size in sizes
    ) == pytest.approx(dict.fromkeys(SIZES, 0.25), abs=0.015)


def test_example_dataset_has_expected_layout_and_distributions(spark, small_dir):
    files = {}
    for name, line_no, line in rows(examples.example_dataset_job(spark, small_dir)):
        files.setdefault(name, []).append(line)
        assert line_no == len(files[name])
    regions = files.pop("regions")
    locations = [line.split("\t") for line in files.pop("locations")]
    orders = [line.split("\t") for lines in files.values() for line in lines]

    assert 95 <= len(set(regions)) == len(regions) <= 120
    assert 7990 <= len(dict(locations)) == len(locations) <= 8000
    mean_position = sum(regions.index(region) for _, region in locations) / len(
        locations
    )
    assert mean_position / len(regions) == pytest.approx(2 / 7, abs=0.015)
    assert list(files) == shard_names() and all(
        2000 <= len(lines) <= 2400 for lines in files.values()
    )
    assert {endpoint for order in orders for endpoint in order[:2]} <= set(
        dict(locations)
    )
    assert {order[3] for order in orders} == {""}
    assert_standard_mix(
        [int(order[2]) for order in orders], [order[4] for order in orders]
    )


def test_example_is_catalogued_only_when_complete(storage_with, tmp_path):
    storage = storage_with(accounts=ACCOUNTS)
    with pytest.raises(NotFoundError):
        examples.create_example(storage, "ann", seed=3, run_date=date(2024, 5, 1))
    with stopped_before_publishing("orders-part-00005"):
        examples.create_example(storage, "Ann", seed=3, run_date=date(2024, 5, 1))
    (partial_dir,) = (tmp_path / "inputs").iterdir()
    assert rows(storage.read("input_datasets")) == []

    serial = examples.create_example(storage, "Ann", seed=3, run_date=date(2024, 5, 1))
    assert serial != partial_dir.name
    assert rows(storage.read("input_datasets")) == [
        (1, 7, serial, date(2024, 5, 1), date(2024, 5, 6))
    ]
    for name in ("regions", "locations", "orders-part-00004"):
        assert (tmp_path / "inputs" / serial / name).read_text() == (
            partial_dir / name
        ).read_text()
    assert (
        lane_reports.store_lane_reports(storage, serial, strict=True)
        .where("section = 'Unbalanced'")
        .count()
        == 60
    )


def test_generated_locations_have_uniform_codes_and_skewed_regions(spark, odd_dir):
    regions = [
        code
        for (code,) in select(
            odd_dir,
            "SELECT DISTINCT region_code FROM regions WHERE region_code IS NOT NULL",
        )
    ]
    codes, assigned_regions = zip(*rows(examples.generate_locations(spark, odd_dir)))
    assert 7990 <= len(set(codes)) == len(codes) and all(
        re.fullmatch("[a-z]{6}", code) for code in codes
    )
    for i in range(6):
        assert compute_proportions(code[i] for code in codes) == pytest.approx(
            dict.fromkeys(ascii_lowercase, 1 / 26), abs=0.01
        )
    for n_regions in range(len(regions) + 1):
        x = n_regions / len(regions)
        empirical_cdf = sum(
            region in regions[:n_regions] for region in assigned_regions
        ) / len(assigned_regions)
        assert empirical_cdf == pytest.approx(
            1 - (1 - x) ** 6 - 6 * x * (1 - x) ** 5, abs=0.02
        )


def test_generated_locations_have_null_region_when_regions_table_is_empty(
    spark, empty_dir
):
    assert rows(
        examples.generate_locations(spark, empty_dir).select("region_code").distinct()
    ) == [(None,)]


def test_location_codes_are_unique_lowercase_strings(spark):
    codes = rows(generate.generate_codes(spark, 100, generate.LOCATION_CODE_LENGTH))
    assert len(set(codes)) == 100 and all(
        re.fullmatch("[a-z]{6}", code) for (code,) in codes
    )


def test_generated_codes_are_deduplicated(spark):
    assert rows(generate.generate_codes(spark, 2000, length=1)) == [
        (letter,) for letter in ascii_lowercase
    ]


def test_generated_shipments_have_expected_distributions(spark, medium_dir):
    locations = select(
        medium_dir,
        "SELECT DISTINCT location_code FROM locations WHERE location_code IS NOT NULL",
    )
    ids, origins, destinations, durations, packages = zip(
        *rows(examples.generate_shipments(spark, medium_dir))
    )
    assert ids == tuple(
        range(1, read_table(spark, medium_dir, "shipments").count() + 1)
    )
    assert set(origins) | set(destinations) == {code for (code,) in locations}
    (median,) = locations[len(locations) // 2]
    quadrant_shares = compute_proportions(
        (origin < median, destination < median)
        for origin, destination in zip(origins, destinations)
    )
    assert list(quadrant_shares.values()) == [pytest.approx(0.25, abs=0.015)] * 4
    assert_standard_mix(durations, packages)


def test_generated_shipments_are_deterministic_per_seed(spark, odd_dir, request):
    locations = read_table(spark, odd_dir, "locations")
    baseline = rows(generate.draw_shipments(locations, 200, seed=5))
    assert rows(generate.draw_shipments(locations, 200, seed=6)) != baseline
    request.getfixturevalue("as_if_large")
    assert (
        rows(generate.draw_shipments(locations.repartition(3), 200, seed=5)) == baseline
    )
