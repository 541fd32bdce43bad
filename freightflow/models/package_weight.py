"""Estimate the weight of a package from its three dimensions, regardless of orientation.

The prior is a power law of the volume, fitted with all shapes weighted equally so that the standard sizes
do not bias it. The more observations a shape has, the closer its estimate is to its observed weight.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, exp, expr, lit

from freightflow.models.holdout import DEFAULT_CUTOFF, booked_before, load_model
from freightflow.operators.joins import join_lookup
from freightflow.sources.scratch import save
from freightflow.sources.storage import Storage
from freightflow.sources.stored import StoredTable

SHAPE_COLUMNS = ["shortest", "middle", "longest"]
LOG_VOLUME = "(ln(shortest) + ln(middle) + ln(longest))"
# Smoothing pseudo-count: the observations a shape needs to count as much as the power-law prior.
PRIOR_STRENGTH = 1
# Clamp to [0, 1] so weight neither falls with volume nor grows faster than it. This keeps estimates finite.
EXPONENT = f"least(1D, greatest(0D, regr_slope(log_weight, {LOG_VOLUME})))"


def model_table(storage: Storage) -> StoredTable:
    """Return the table of per-shape fits, ``ln(weight) = log_weight + exponent * ln(volume)``. The null shape is the fallback."""
    shape_schema = ", ".join(f"{dimension} bigint" for dimension in SHAPE_COLUMNS)
    return storage.table(
        "package_weight_model", f"{shape_schema}, log_weight double, exponent double"
    )


def extract_measured_packages(shipments: DataFrame) -> DataFrame:
    """Return one row per package with three positive dimensions: its position in the shipment, weight and shape."""
    packages = shipments.selectExpr(
        "shipment_id", "booked_at", "posexplode(packages) AS (place, package)"
    )
    sorted_dimensions = "sort_array(array(package.x, package.y, package.z))"
    return packages.where(
        "package.x > 0 AND package.y > 0 AND package.z > 0"
    ).selectExpr(
        "shipment_id",
        "place + 1L AS package_no",
        "booked_at",
        "package.weight",
        *(
            f"{sorted_dimensions}[{index}] AS {dimension}"
            for index, dimension in enumerate(SHAPE_COLUMNS)
        ),
    )


def fit_weights(packages: DataFrame) -> DataFrame:
    """Fit the model on measured packages with a positive weight and return the rows for ``model_table``."""
    shape_stats = save(
        packages.where("weight > 0")
        .groupBy(*SHAPE_COLUMNS)
        .agg(expr("count(*) AS n"), expr("avg(ln(weight)) AS log_weight"))
    ).frame
    power_law = shape_stats.selectExpr(
        f"coalesce(avg(log_weight) - {EXPONENT} * avg({LOG_VOLUME}), 0D) AS log_weight",
        f"{EXPONENT} AS exponent",
    )
    smoothed_log_weight = (
        expr("n * log_weight") + PRIOR_STRENGTH * _predict_log_weight(power_law)
    ) / (col("n") + PRIOR_STRENGTH)
    shape_estimates = shape_stats.select(
        *SHAPE_COLUMNS,
        smoothed_log_weight.alias("log_weight"),
        lit(0.0).alias("exponent"),
    )
    return shape_estimates.unionByName(power_law, allowMissingColumns=True)


def _predict_log_weight(power_law: DataFrame) -> Column:
    coefficients = power_law.first()
    return coefficients["log_weight"] + coefficients["exponent"] * expr(LOG_VOLUME)


def with_estimated_weight(packages: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``estimated_weight`` to measured packages."""
    fallback_log_weight = _predict_log_weight(model.where("shortest IS NULL"))
    joined = join_lookup(
        packages, save(model), SHAPE_COLUMNS, how="left", spread_by=["shipment_id"]
    )
    return joined.select(
        *packages.columns,
        exp(coalesce("log_weight", fallback_log_weight)).alias("estimated_weight"),
    )


def train(storage: Storage, cutoff: date) -> None:
    """Fit a model on the packages booked before ``cutoff`` and store it."""
    packages = extract_measured_packages(storage.read("shipments"))
    model_table(storage).replace(fit_weights(packages.where(booked_before(cutoff))))


def score(storage: Storage, cutoff: date) -> DataFrame:
    """Apply the stored model to packages that were booked on or after ``cutoff``, are undated or lack a positive weight."""
    is_training_row = (booked_before(cutoff) & (col("weight") > 0)).eqNullSafe(True)
    packages = extract_measured_packages(storage.read("shipments")).where(
        ~is_training_row
    )
    estimated = with_estimated_weight(packages, load_model(model_table(storage)))
    return estimated.select("shipment_id", "package_no", "weight", "estimated_weight")


def impute_package_weight(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on packages weighed before ``cutoff`` to impute missing weights and check later ones."""
    storage = Storage.scratch(spark, data_dir)
    train(storage, cutoff)
    return score(storage, cutoff)
