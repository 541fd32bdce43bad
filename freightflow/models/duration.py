"""Predict the duration of a shipment from its regions, weight and requirements.

The model is naive Bayes, stored as a table of duration counts per feature value.
Fitting takes a single aggregation, and rare or unseen values are smoothed towards a prior.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
)

from freightflow.functions.packages import normalize_requirements
from freightflow.models.holdout import DEFAULT_CUTOFF, booked_before, load_model
from freightflow.operators.joins import join_lookup
from freightflow.operators.routing import FLOW, build_region_lookup, route_shipments
from freightflow.sources.scratch import save
from freightflow.sources.storage import Storage
from freightflow.sources.stored import StoredTable

DURATIONS = (1, 2, 5)
# Smoothing pseudo-count: the shipments a feature value needs to carry as much weight as the prior.
PRIOR_STRENGTH = 5


def model_table(storage: Storage) -> StoredTable:
    """Return the table of training ``counts`` per ``feature`` and ``value``, in ``DURATIONS`` order."""
    return storage.table(
        "duration_model", "feature string, value string, counts array<bigint>"
    )


def _feature_columns() -> dict[str, Column]:
    return {
        "reach": expr("if(origin_region = destination_region, 'inside', 'between')"),
        "lane": concat_ws("|", least(*FLOW), greatest(*FLOW)),
        "weight_band": expr("string(floor(log2(weight + 1D)))"),
        "handling": concat_ws(",", sort_array(normalize_requirements())),
    }


def fit_durations(routed: DataFrame) -> DataFrame:
    """Fit the model on shipments with a standard duration and return the rows for ``model_table``."""
    features = _feature_columns()
    training_df = routed.where(col("duration").isin(*DURATIONS)).withColumns(features)
    counts = array(*(count_if(col("duration") == days) for days in DURATIONS))
    return (
        training_df.unpivot("duration", list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(counts.alias("counts"))
    )


def with_predicted_duration(routed: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted``: the most likely standard duration, with ties going to the shortest."""
    saved_model = save(model)
    features = _feature_columns()
    with_features = with_counts = routed.withColumns(features)
    for feature in features:
        counts = saved_model.where(f"feature = '{feature}'").select(
            f"value AS {feature}", f"counts AS {feature}_counts"
        )
        with_counts = join_lookup(
            with_counts,
            counts,
            [feature],
            how="left",
            spread_by=["shipment_id"],
            keys_like=with_features,
        )

    priors = _class_priors(saved_model.frame)
    lane_probs = _smoothed_probabilities(
        "lane", _smoothed_probabilities("reach", priors)
    )
    class_factors = zip(
        DURATIONS,
        priors,
        lane_probs,
        _smoothed_probabilities("weight_band", priors),
        _smoothed_probabilities("handling", priors),
    )
    candidates = [
        struct(
            (-lane_prob * weight_prob * handling_prob / prior**2).alias("doubt"),
            lit(days).cast("bigint").alias("days"),
        )
        for days, prior, lane_prob, weight_prob, handling_prob in class_factors
    ]
    return with_counts.select(
        *routed.columns, least(*candidates)["days"].alias("predicted")
    )


def _class_priors(model: DataFrame) -> list[Column]:
    """Return the prior probability of each duration, with add-one smoothing so that none is zero."""
    sum_exprs = [
        f"coalesce(sum(counts[{index}]), 0) + 1" for index in range(len(DURATIONS))
    ]
    counts = model.where("feature = 'reach'").selectExpr(*sum_exprs).first()
    return [lit(count / sum(counts)) for count in counts]


def _smoothed_probabilities(feature: str, priors: Sequence[Column]) -> list[Column]:
    """Return the probability of each duration given a row's ``feature`` value, smoothed towards ``priors``."""
    counts = [
        f"coalesce({feature}_counts[{index}], 0)" for index in range(len(DURATIONS))
    ]
    total = expr(" + ".join([*counts, str(PRIOR_STRENGTH)]))
    return [
        (expr(count) + PRIOR_STRENGTH * prior) / total
        for count, prior in zip(counts, priors)
    ]


def train(storage: Storage, cutoff: date, routed: DataFrame | None = None) -> None:
    """Fit and store a model on shipments booked before ``cutoff``. Pass ``routed`` to reuse routed shipments."""
    routed = _read_routed_shipments(storage) if routed is None else routed
    model_table(storage).replace(fit_durations(routed.where(booked_before(cutoff))))


def score(storage: Storage, cutoff: date, routed: DataFrame | None = None) -> DataFrame:
    """Return the actual duration and the stored model's prediction for shipments booked on or after ``cutoff``."""
    model = load_model(model_table(storage))
    holdout_df = (_read_routed_shipments(storage) if routed is None else routed).where(
        ~booked_before(cutoff)
    )
    return with_predicted_duration(holdout_df, model).select(
        "shipment_id", "duration", "predicted"
    )


def _read_routed_shipments(storage: Storage) -> DataFrame:
    return route_shipments(
        storage.read("shipments"), build_region_lookup(storage.read("locations"))
    )


def predict_duration(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on bookings before ``cutoff`` and predict the duration of later ones."""
    storage = Storage.scratch(spark, data_dir)
    routed = _read_routed_shipments(storage)
    train(storage, cutoff, routed)
    return score(storage, cutoff, routed)
