"""Correct mistyped location codes in shipments so that they can be included in the lane analysis.

A code missing from the locations table is corrected if it has a unique nearest match within edit distance 1
among locations that have a region. Matching ignores leading and trailing spaces and ASCII case.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    explode,
    expr,
    levenshtein,
    translate,
    trim,
)

from freightflow.operators.joins import (
    join_on_endpoints,
    join_lookup,
    join_many_to_many,
)
from freightflow.operators.routing import ENDPOINTS, get_latest_listings
from freightflow.sources.scratch import save
from freightflow.sources.storage import Storage
from freightflow.sources.tables import SCHEMAS

MAX_SEGMENTS = 16
CORRECTIONS_SCHEMA = (
    "location_code string, n_shipments bigint, distance bigint, n_candidates bigint, "
    "corrected_code string, region_code string"
)


class RepairTables:
    """Output tables of the repair job."""

    def __init__(self, storage: Storage):
        self.corrections = storage.table("location_corrections", CORRECTIONS_SCHEMA)
        original_fields = ", ".join(
            f"original_{endpoint} string" for endpoint in ENDPOINTS
        )
        self.shipments = storage.table(
            "repaired_shipments", f"{SCHEMAS['shipments']}, {original_fields}"
        )


def find_corrections(shipments: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one ``CORRECTIONS_SCHEMA`` row per origin or destination code missing from ``locations``."""
    listings = save(get_latest_listings(locations)).frame
    endpoint_codes = shipments.select(
        explode(array_distinct(array(*ENDPOINTS))).alias("location_code")
    ).dropna()
    code_counts = endpoint_codes.groupBy("location_code").agg(
        expr("count(*) AS n_shipments")
    )
    unmatched = save(
        code_counts.join(listings, "location_code", "anti").withColumn(
            "typed", _normalize_location_code()
        )
    ).frame
    targets = (
        listings.dropna()
        .groupBy(_normalize_location_code().alias("target"))
        .agg(
            expr("count(*) AS n_codes"),
            expr("min(struct(location_code, region_code)) AS first"),
        )
    )

    nearest = save(
        _find_nearest_codes(unmatched.select("typed").distinct(), save(targets).frame)
    )
    return join_lookup(
        unmatched, nearest, ["typed"], how="left", spread_by=["location_code"]
    ).selectExpr(
        "location_code",
        "n_shipments",
        "bigint(distance) AS distance",
        "coalesce(n_codes, 0) AS n_candidates",
        "if(n_codes = 1, first.location_code, NULL) AS corrected_code",
        "if(n_codes = 1, first.region_code, NULL) AS region_code",
    )


def _normalize_location_code() -> Column:
    return translate(trim("location_code"), ascii_uppercase, ascii_lowercase)


def _find_nearest_codes(input_codes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each ``typed`` code's minimum ``distance`` (at most 1), number of nearest codes and first such code."""
    probes = _add_blocking_keys(input_codes, "typed", slack=1)
    keyed_targets = _add_blocking_keys(targets, "target", slack=0)
    candidates = join_many_to_many(
        probes, keyed_targets, ["key"], left_id="typed", right_id="target"
    ).drop("key")
    matches = (
        candidates.withColumn("distance", levenshtein("typed", "target", 1))
        .where("distance >= 0")
        .distinct()
    )
    by_distance = matches.groupBy("typed", "distance").agg(
        expr("sum(n_codes) AS n_codes"), expr("min(first) AS first")
    )
    return (
        by_distance.groupBy("typed")
        .agg(expr("min(struct(distance, n_codes, first)) AS best"))
        .select("typed", "best.*")
    )


def _add_blocking_keys(codes: DataFrame, code_col: str, slack: int) -> DataFrame:
    """Add a blocking ``key`` for each segment and each target length within ``slack`` of the code's length.

    Keys hash the text around a segment. A single edit affects one segment, so codes one edit apart share a key.
    """
    lengths = codes.selectExpr(
        "*",
        f"explode(sequence(length({code_col}) - {slack}, length({code_col}) + {slack})) AS size",
    )
    n_segments = f"least(greatest(size, 1), {MAX_SEGMENTS})"
    segments = lengths.selectExpr(
        "*", f"explode(sequence(1L, {n_segments})) AS segment"
    )
    prefix = f"left({code_col}, int(size * (segment - 1) DIV {n_segments}))"
    suffix = f"right({code_col}, int(size - size * segment DIV {n_segments}))"
    return segments.selectExpr(
        *codes.columns, f"xxhash64(size, segment, {prefix}, {suffix}) AS key"
    )


def repair_shipments(storage: Storage) -> DataFrame:
    """Write the corrections and a copy of all shipments with corrected endpoints, and return the corrections.

    The copy preserves the input codes in ``original_origin`` and ``original_destination``. Null, ambiguous and
    unmatched endpoints are left unchanged.
    """
    tables = RepairTables(storage)
    shipments = storage.read("shipments")
    tables.corrections.replace(find_corrections(shipments, storage.read("locations")))
    corrections = tables.corrections.read()
    code_mapping = save(corrections.select("location_code", "corrected_code").dropna())
    joined = join_on_endpoints(
        shipments,
        code_mapping,
        "location_code",
        ENDPOINTS,
        how="left",
        spread_by=["shipment_id"],
    )
    with_originals = joined.withColumns(
        {f"original_{col}": F.col(col) for col in ENDPOINTS}
    )
    tables.shipments.replace(
        with_originals.withColumns(
            {col: coalesce(f"{col}_corrected_code", col) for col in ENDPOINTS}
        )
    )
    return corrections


def repair_location_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct unknown shipment endpoints against the locations table and return the outcome for each code."""
    return repair_shipments(Storage.scratch(spark, data_dir))
