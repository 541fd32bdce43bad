"""Predict where each sender will ship next."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_union, expr, posexplode

from freightflow.models.holdout import DEFAULT_CUTOFF, booked_before
from freightflow.operators.joins import join_lookup
from freightflow.operators.ordering import descending, top_n_per_group
from freightflow.operators.routing import ENDPOINTS
from freightflow.sources.scratch import save
from freightflow.sources.tables import read_table

RANKED_CHOICES_SQL = (
    "sort_array(collect_list(struct(rank, destination))).destination AS choices"
)


def likely_destinations(shipments: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` most frequent destinations for each origin, with their ``rank``.

    Network-wide popularity breaks ties and pads the list for origins with fewer than ``n`` destinations.
    """
    pair_counts = save(
        shipments.select(*ENDPOINTS)
        .dropna()
        .groupBy(*ENDPOINTS)
        .agg(expr("count(*) AS n_own"))
    ).frame
    popularity = save(
        pair_counts.groupBy("destination").agg(expr("sum(n_own) AS n_all"))
    )
    popularity_order = [descending("n_all"), "destination"]
    top_overall = (
        top_n_per_group(popularity.frame, n, order=popularity_order)
        .selectExpr(RANKED_CHOICES_SQL)
        .scalar()
    )

    with_popularity = join_lookup(
        pair_counts, popularity, ["destination"], spread_by=["origin"]
    )
    top_per_origin = top_n_per_group(
        with_popularity,
        n,
        order=[descending("n_own"), *popularity_order],
        within=["origin"],
    )
    padded = (
        top_per_origin.groupBy("origin")
        .agg(expr(RANKED_CHOICES_SQL))
        .withColumn("choices", array_union("choices", top_overall))
    )
    exploded = padded.select("origin", posexplode(F.slice("choices", 1, n)))
    return exploded.selectExpr("origin", "pos + 1L AS rank", "col AS destination")


def predict_destinations(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each sender's five most likely next destinations from its bookings before ``cutoff``."""
    return likely_destinations(
        read_table(spark, data_dir, "shipments").where(booked_before(cutoff))
    )
