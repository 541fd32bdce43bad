"""Gravity model that predicts the freight between two regions from their location counts."""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, exp, expr, lit

from freightflow.operators.joins import join_on_endpoints
from freightflow.operators.lanes import aggregate_flows
from freightflow.operators.routing import FLOW, build_region_lookup, route_shipments
from freightflow.sources.scratch import Saved, save
from freightflow.sources.storage import Storage
from freightflow.sources.stored import StoredTable
from freightflow.sources.tables import literal_table

TERMS = {
    "log_origin_size": "ln(origin_region_size)",
    "log_destination_size": "ln(destination_region_size)",
    "same_region": "double(origin_region = destination_region)",
}
# Directions whose relative variance is below this cutoff are treated as collinear.
COLLINEARITY_TOLERANCE = 1e-11


def coefficients_table(storage: Storage) -> StoredTable:
    """Return the table holding the fitted ``coefficient`` of the intercept and of each ``term``."""
    return storage.table("gravity_coefficients", "term string, coefficient double")


def flows_with_region_sizes(shipments: DataFrame, lookup: Saved) -> DataFrame:
    """Return the flows with a positive weight, joined with the location counts of both regions."""
    region_sizes = save(
        lookup.frame.groupBy("region_code").agg(expr("count(*) AS size"))
    )
    flows = save(
        aggregate_flows(route_shipments(shipments, lookup)).where("weight > 0")
    )
    return join_on_endpoints(flows.frame, region_sizes, "region_code", FLOW)


def fit_gravity(flows: DataFrame) -> dict[str, float]:
    """Fit least-squares coefficients for ``ln(weight)`` from a single row of means and covariances."""
    variables = [*TERMS.values(), "ln(weight)"]
    means, covariances = flows.agg(
        array(*(expr(f"coalesce(avg({variable}), 0D)") for variable in variables)),
        array(
            *(
                expr(f"coalesce(covar_pop({a}, {b}), 0D)")
                for a, b in product(variables[:-1], variables)
            )
        ),
    ).first()
    cov_matrix = np.reshape(covariances, (len(TERMS), len(variables)))
    slopes, *_ = np.linalg.lstsq(
        cov_matrix[:, :-1], cov_matrix[:, -1], rcond=COLLINEARITY_TOLERANCE
    )
    return {
        "constant": float(means[-1] - slopes @ means[:-1]),
        **dict(zip(TERMS, slopes.tolist())),
    }


def compare_with_gravity(storage: Storage) -> DataFrame:
    """Fit and store the model, then return each flow's ``expected`` weight and actual-to-expected ``ratio``."""
    flows = flows_with_region_sizes(
        storage.read("shipments"), build_region_lookup(storage.read("locations"))
    )
    coefficients = fit_gravity(flows)
    table = coefficients_table(storage)
    table.replace(literal_table(storage.spark, table.schema, coefficients.items()))
    log_expected = sum(
        (coefficients[name] * expr(term) for name, term in TERMS.items()),
        lit(coefficients["constant"]),
    )
    return flows.select(
        *FLOW, "weight", exp(log_expected).alias("expected")
    ).selectExpr("*", "weight / expected AS ratio")


def flow_gravity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each flow's weight with the weight expected from its region sizes."""
    return compare_with_gravity(Storage.scratch(spark, data_dir))
