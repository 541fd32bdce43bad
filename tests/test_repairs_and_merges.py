"""Tests for location code correction and upload merging, using synthetic codes, typos and uploads."""

from collections import Counter
from datetime import date
from random import Random

from freightflow.jobs import housekeeping, lane_reports, merges, repairs, summaries
from tests.helpers import edit_distance, rows, make_shipments

DAY = date(2024, 4, 1)


def test_corrections_match_brute_force_search(storage_with):
    rng = Random(0)

    def add_typo(code):
        pos = rng.randint(0, len(code))
        return (
            code[:pos]
            + rng.choice(["", "a", "B", "é", "\U0001f69a", " "])
            + code[pos + rng.randint(0, 1) :]
        )

    codes = [
        "".join(rng.choices("abAé\U0001f69a", k=length))
        for length in [0, 1, 2, 3, 3, 6, 16, 17, 40] * 4
    ]
    locations = [
        (seq, code, rng.choice(["aa", "bb", "cc", None]))
        for seq, code in enumerate([*codes, None])
    ]
    endpoints = [
        None,
        *codes,
        *map(add_typo, codes * 6),
        *map(add_typo, map(add_typo, codes * 2)),
    ]
    legs = [
        (endpoint, rng.choice([endpoint, *endpoints[:9]])) for endpoint in endpoints
    ]
    storage = storage_with(locations=locations, shipments=make_shipments(*legs))

    def normalize(code):
        return code.strip(" ").encode().lower().decode()

    regions = {code: region for _, code, region in locations}
    expected = []
    targets = [code for code in dict.fromkeys(codes) if regions[code]]
    for code, count in sorted(
        Counter(
            endpoint for leg in legs for endpoint in set(leg) - set(regions)
        ).items()
    ):
        distances = {
            target: edit_distance(normalize(code), normalize(target))
            for target in targets
        }
        nearest = [
            target
            for target in targets
            if distances[target] == min(*distances.values(), 1)
        ]
        unique_match = (
            (nearest[0], regions[nearest[0]]) if len(nearest) == 1 else (None, None)
        )
        expected.append(
            (
                code,
                count,
                distances[nearest[0]] if nearest else None,
                len(nearest),
                *unique_match,
            )
        )
    assert {(row[2], min(row[3], 2)) for row in expected} >= {
        (None, 0),
        (0, 1),
        (1, 1),
        (1, 2),
    }
    assert rows(repairs.repair_shipments(storage)) == expected

    corrections = {row[0]: row[4] for row in expected if row[3] == 1}
    columns = (
        "shipment_id",
        "origin",
        "destination",
        "original_origin",
        "original_destination",
    )
    assert rows(repairs.RepairTables(storage).shipments.read(), *columns) == [
        (i, *(corrections.get(endpoint, endpoint) for endpoint in leg), *leg)
        for i, leg in enumerate(legs)
    ]


def test_merged_datasets_are_replaced_per_account_and_used_in_reports(storage_with):
    order = "a\tb\t1\t\t1,1,1,4"
    orders = [
        ("first", order),
        ("first", order),
        ("again", order),
        ("again", "cut"),
        ("other", order),
    ]
    locations = [
        ("again", "a\tnew"),
        ("first", "a\told"),
        ("first", "b\tbb"),
        ("first", "no tab"),
    ]
    storage = storage_with(
        input_datasets=[
            (1, 7, "first", DAY, DAY),
            (2, 7, "again", DAY, DAY),
            (3, -8, "other", DAY, DAY),
        ],
        order_lines=[
            (line_id, serial, 0, line) for line_id, (serial, line) in enumerate(orders)
        ],
        location_lines=[
            (line_id, *location) for line_id, location in enumerate(locations)
        ],
    )
    merges.merge_uploads(storage)
    merged = merges.merge_uploads(storage, account_id=7)
    assert rows(merged.quarantine.read(), "line", "reason") == [
        ("cut", "bad_grammar"),
        ("no tab", "too_few_fields"),
    ]
    assert rows(
        summaries.store_summaries(merged).where("line_no = 3"), "dataset_serial", "line"
    ) == [("a-8-0", "Number of orders: 1"), ("a7-1", "Number of orders: 2")]
    assert (
        rows(lane_reports.store_lane_reports(merged, "a7-1"), "region_b", "metric")
        == [("new", 8)] * 2
    )

    housekeeping.delete_entry(storage, "inputs/other")
    assert rows(merged.lines("order_lines"), "dataset_serial") == [("a7-1",)] * 2
