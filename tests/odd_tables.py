"""Small edge-case tables with nulls, ties, boundary values and hot keys. All data, valid or invalid, is synthetic."""

from datetime import date, datetime, timedelta
from random import Random

from tests.helpers import make_locations, make_shipment

MAX_BIGINT = 2**63 - 1

# The last two values sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
REGIONS = [
    "aa",
    "bb",
    "cc",
    "dd",
    "a",
    "aab",
    "",
    "AA",
    "aa ",
    "t\tab",
    "～",
    "\U0001f69a",
]
LOCATIONS = [
    "hub",
    *(f"loc{i}" for i in range(24)),
    "",
    "HUB",
    " hub",
    "né",
    "new\nline",
    "\U0001f3ed",
]
TAGS = [
    "cold",
    "cold",
    "fragile",
    "dry_ice",
    " COLD ",
    "\tcold",
    "KÜHL",
    "a,b",
    "",
    " ",
    None,
]
SERIALS = ["alpha", "bravo", "ALPHA", "delta", "", "../up", "né/x=1", "y" * 300]

MALFORMED_ORDERS = [
    "",
    "\t\t\t\t",
    "a\tb\t2\t1,1,1,1",
    "a\tb\t2\t\t",
    "a\tb\t2\t\t1,1,1,1\n",
    "a\tb\t2\t\t1,1,1,1\r",
    "a\tb\t2\t\t1,1,1,1 ",
    "a\tb\t2\t\t1,1,1,1;\textra;;",
    "a\tb\t-2\t\t1,1,1,1",
    "a\tb\t٢\t\t1,1,1,1",
    "é\tb\t2\t\t1,1,1,1",
    "a\tb\t2\t\t1,1,1,1;",
    "a\tb\t2\t\t1,,1",
    "a\tb\t2\t\t1,1,1;1,1,1,1",
    f"a\tb\t{MAX_BIGINT + 1}\t\t1,1,1,1",
    f"a\tb\t2\t\t1,1,1,1,{MAX_BIGINT + 1}",
    f"a\tb\t2\t\t1,1,1,{MAX_BIGINT};1,1,1,{MAX_BIGINT};1",
]
EDGE_CASE_ORDERS = [
    f"a\tb\t{MAX_BIGINT}\t,,x,\t{MAX_BIGINT},0,0,{'0' * 30}7,9",
    f"{'9' * 25}\tb\t002\t{'9' * 25}\t1,1,1,0",
    "a\tb\t1\t,\t" + ";".join(["1,2,3,4"] * 3000),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every input table."""
    rng = Random(seed)
    return {
        **_generate_network_tables(rng),
        **_generate_upload_tables(rng),
        **_generate_catalog_tables(rng),
    }


def generate_sparse_network(seed: int = 3) -> dict[str, list[tuple]]:
    """Generate a network with a hub, a few random legs, connected cycles, a dead-end chain and isolated locations."""
    rng = Random(seed)
    codes = [f"n{i}" for i in range(24)]
    legs = [("hub", code) for code in codes[:12]] + [
        tuple(rng.sample([*codes, "hub"], 2)) for _ in range(24)
    ]
    legs += [
        *zip("abcdee", "bcaedd"),
        ("c", "d"),
        ("n0", "a"),
        ("e", ""),
        ("", "É"),
        *zip("xyz", "yzx"),
    ]
    legs += [("self", "self"), ("half", None), (None, None)]
    shipments = [
        make_shipment(
            i,
            *leg,
            rng.choice([0, 1, 1, 5, 60]),
            duration=rng.choice([0, 1, 1, 2, 2, 5, -1, None]),
        )
        for i, leg in enumerate(legs * 2)
    ]
    regions = {code: f"r{rng.randrange(9)}" for code in codes}
    return {"shipments": shipments, "locations": make_locations(hub="hub", **regions)}


def _generate_timestamp(rng: Random) -> datetime | None:
    """Generate a nullable timestamp within a microsecond of a half-hour boundary, in a range spanning a DST start."""
    day = rng.choice([0, 1, 2, 19, 20, 20, 21, 22, rng.randrange(42)])
    offset = timedelta(
        days=day,
        minutes=30 * rng.randrange(8),
        microseconds=rng.choice([0, 0, 0, 1, -1]),
    )
    return None if rng.random() < 0.04 else datetime(2024, 2, 19) + offset


def _generate_packages(rng: Random) -> list | None:
    if rng.random() < 0.12:
        invalid = [
            None,
            (None, None, None, None),
            (1, 1, 1, None),
            (1, 1, 1, -3),
            (0, 1, 1, 2),
            (None, -1, 1, 2),
        ]
        return rng.choice(
            [None, [], [(1, 1, 1, 0)], [(9, 9, 9, 4), rng.choice(invalid)], invalid]
        )
    sizes = [
        (10, 15, 1, 1),
        (15, 15, 15, 5),
        (70, 20, 50, 10),
        (120, 120, 120, 60),
        (2**40, 2**40, 3, 125),
        (4, 5, 6, 0),
    ]
    return rng.choices(sizes, k=rng.randint(1, 4))


def _generate_network_tables(rng: Random) -> dict[str, list[tuple]]:
    def sample_location(hub_probability: float) -> str | None:
        return (
            "hub"
            if rng.random() < hub_probability
            else rng.choice([*LOCATIONS, *LOCATIONS[:6], "unlisted", None])
        )

    payloads = [
        (
            sample_location(1 / 3),
            sample_location(1 / 8),
            rng.choice([1, 2, 2, 2, 5, 5, 0, -1, 365, 366, MAX_BIGINT, None]),
            rng.choice([None, [], [], rng.choices(TAGS, k=2), rng.choices(TAGS, k=5)]),
            _generate_packages(rng),
            _generate_timestamp(rng),
        )
        for _ in range(900)
    ]
    payloads += rng.choices(payloads, k=60)
    payloads += [
        ("lonely", None, 1, None, packages, None)
        for packages in ([None], [(None, None, None, None)], [], None)
    ]
    ids = rng.sample(range(-5000, 5000), len(payloads) - 2) + [
        -MAX_BIGINT - 1,
        MAX_BIGINT,
    ]

    location_rows = [
        (code, rng.choice([*REGIONS, *REGIONS[:3], None]))
        for code in [*LOCATIONS, *LOCATIONS, "idle", None]
    ]
    location_rows.append(("hub", "aa"))
    updates = [
        (
            i,
            sample_location(1 / 3),
            rng.choice([*REGIONS[:4], None]),
            _generate_timestamp(rng),
        )
        for i in range(-20, 130)
    ]
    return {
        "shipments": [
            (shipment_id, *payload) for shipment_id, payload in zip(ids, payloads)
        ],
        "locations": rng.sample(
            [(seq - 9, *row) for seq, row in enumerate(location_rows)],
            len(location_rows),
        ),
        "regions": [(code,) for code in [*REGIONS[1:], "bb", "unused", "unused", None]],
        "location_updates": updates + rng.choices(updates, k=30),
    }


def _generate_upload_tables(rng: Random) -> dict[str, list[tuple]]:
    def generate_order_line() -> str:
        packages = ";".join(
            f"1,1,1,{rng.choice([0, 1, 5, 67, 100])}" for _ in range(rng.randint(1, 3))
        )
        return "\t".join(
            [
                *rng.choices("abcdefgh", k=2),
                "2",
                rng.choice(["", "cold", "cold,dry"]),
                packages,
            ]
        )

    orders = [
        (serial, generate_order_line())
        for serial in SERIALS
        for _ in range(120 if serial == "alpha" else 25)
    ]
    orders += [
        (rng.choice(SERIALS[:2]), line)
        for line in MALFORMED_ORDERS * 2 + EDGE_CASE_ORDERS
    ]
    for copy_serial in ("copy1", "copy2"):
        orders += [
            (copy_serial, line)
            for serial, line in reversed(orders)
            if serial == "delta"
        ]
    orders += [
        ("twice", "p"),
        ("twice", "p"),
        ("twice", "q"),
        ("other", "p"),
        ("other", "q"),
        ("other", "q"),
    ]

    locations = [
        (serial, f"{code}\t{rng.choice(['aa', 'bb', 'cc', 'dd', '', 'é'])}")
        for serial in [*SERIALS, "copy1", "nords"]
        for code in [*"abcdefgab", ""]
    ]
    locations += [
        ("bravo", ""),
        ("bravo", "a"),
        ("bravo", "a\tzz\t"),
        ("onlyb", "no tab"),
    ]
    regions = [
        (serial, code)
        for serial in [*SERIALS[:3], "onlyr"]
        for code in ("aa", "aa", "bb ", "")
    ]
    return {
        "order_lines": [
            (i, serial, rng.randint(-1, 6), line)
            for i, (serial, line) in enumerate(orders)
        ],
        "location_lines": rng.sample(
            [(i, *row) for i, row in enumerate(locations)], len(locations)
        ),
        "region_lines": [(i, *row) for i, row in enumerate(regions)],
    }


def _generate_catalog_tables(rng: Random) -> dict[str, list[tuple]]:
    def sample_dates() -> tuple[date, date]:
        return date(2024, 3, rng.randint(25, 26)), date(2024, 3, 31) + timedelta(
            rng.randrange(3)
        )

    def sample_tags() -> list[str | None]:
        return rng.choices(["final", "Draft", "", None], k=rng.randrange(4))

    dataset_serials = [*SERIALS[:6], "copy1", "ghost", "alpha", "bravo", "onlyr"]
    result_serials = ["ra", "rb", "rc", "rd", "re", "rf", "rg", "ra", "rb", "gone"]
    file_contents = [
        "",
        "\n",
        "\n\n",
        "one",
        "one\r\ntwo\r",
        ' "quoted"\t \n\né\U0001f69a\n',
        "last\n\nunended",
    ]
    return {
        "accounts": [
            (i, name, datetime(2023, 1, 1))
            for i, name in enumerate(["Ann", "ann", "Ann", "idle"])
        ],
        "input_datasets": [
            (i, rng.choice([0, 0, 0, 1, 1, 77, None]), serial, *sample_dates())
            for i, serial in enumerate(dataset_serials)
        ],
        "result_datasets": [
            (
                i,
                rng.choice([*range(6), 99, None]),
                serial,
                *sample_dates(),
                rng.choice(["count", "Count", ""]),
                sample_tags(),
            )
            for i, serial in enumerate(result_serials * 2)
        ],
        "result_files": [*zip(result_serials, file_contents), ("stray", "x\n")],
    }
