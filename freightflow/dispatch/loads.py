"""Pack each region's daily shipments into vehicle loads using first-fit decreasing bin packing.

Weights are integers, so each day reduces to a histogram with one count per weight up to the capacity,
regardless of volume. Only the histogram is packed. The packing plan maps each *run* of equal-weight
shipments to a range of loads, and each shipment is assigned a load by its rank within its weight.
"""

import sys
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least, lit

from freightflow.functions.dates import booking_date
from freightflow.operators.daily import REGION_DAY
from freightflow.operators.joins import join_lookup
from freightflow.operators.ordering import with_rank
from freightflow.operators.routing import read_routed
from freightflow.session import repartition_across_cores
from freightflow.sources.scratch import save_as_table

VEHICLE_CAPACITY = 250
RUN_FIELDS = ("size", "first_rank", "last_rank", "per_load", "first_load")
RUN_ARRAY_FIELDS = ("first_rank", "per_load", "first_load")
DAYS_PER_BATCH = 200

# Pickle the packing functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pack_histogram(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Pack ``counts[size]`` shipments of each size and yield the runs as ``RUN_FIELDS`` tuples.

    Each load is filled greedily with the heaviest shipments that fit, and the pattern is repeated while
    enough shipments of each size remain. No remaining shipment would have fitted into an earlier load.
    """
    remaining, sizes = dict(counts), sorted(counts)
    next_load = 1
    while sizes:
        load, free_capacity, n_candidates = {}, capacity, len(sizes)
        while n_candidates:
            size = sizes[n_candidates - 1]
            load[size] = (
                min(remaining[size], max(1, free_capacity // size))
                if size
                else remaining[size]
            )
            free_capacity -= size * load[size]
            n_candidates = bisect_right(sizes, free_capacity, hi=n_candidates - 1)
        n_loads = min(remaining[size] // per_load for size, per_load in load.items())
        for size, per_load in load.items():
            n_packed = counts[size] - remaining[size]
            yield size, n_packed + 1, n_packed + n_loads * per_load, per_load, next_load
            remaining[size] -= n_loads * per_load
            if not remaining[size]:
                sizes.remove(size)
        next_load += n_loads


def _pack_batches(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per region, day and size, holding ``RUN_ARRAY_FIELDS`` arrays in rank order."""
    for batch in (
        input_batch.slice(offset, DAYS_PER_BATCH)
        for input_batch in batches
        for offset in range(0, len(input_batch), DAYS_PER_BATCH)
    ):
        entries = (
            histogram.values.flatten() for histogram in batch.column("histogram")
        )
        histograms = (
            dict(zip(sizes.to_numpy().tolist(), counts.to_numpy().tolist()))
            for sizes, counts in entries
        )
        plans = (sorted(pack_histogram(counts, capacity)) for counts in histograms)
        runs = [
            (row_index, *run) for row_index, plan in enumerate(plans) for run in plan
        ]
        fields = dict(zip(("row", *RUN_FIELDS), np.array(runs, np.int64).T))
        group_starts = np.flatnonzero(fields["first_rank"] == 1)
        group_keys = batch.drop_columns("histogram").take(fields["row"][group_starts])
        run_arrays = [
            pa.ListArray.from_arrays(np.append(group_starts, len(runs)), fields[name])
            for name in RUN_ARRAY_FIELDS
        ]
        columns = [
            *group_keys.columns,
            pa.array(fields["size"][group_starts]),
            *run_arrays,
        ]
        yield pa.record_batch(
            columns, names=[*group_keys.column_names, "size", *RUN_ARRAY_FIELDS]
        )


def assign_loads(routed_df: DataFrame, capacity: int = VEHICLE_CAPACITY) -> DataFrame:
    """Assign each shipment a ``load_no`` within its region and date. Shipments over ``capacity`` get their own load."""
    size = least("weight", lit(capacity + 1)).alias("size")
    shipments = save_as_table(
        routed_df.where("booked_at IS NOT NULL").select(
            "shipment_id", "origin_region", booking_date(), "weight", size
        )
    )
    size_keys = [*REGION_DAY, "size"]
    counts_df = repartition_across_cores(
        shipments.frame.groupBy(*size_keys).count(), *REGION_DAY
    )
    histogram = expr("map_from_entries(collect_list(struct(size, count))) AS histogram")
    histograms_df = counts_df.groupBy(*REGION_DAY).agg(histogram)
    array_fields_ddl = ", ".join(f"{name} array<bigint>" for name in RUN_ARRAY_FIELDS)
    schema = f"origin_region string, booking_date date, size bigint, {array_fields_ddl}"
    packed_df = histograms_df.mapInArrow(
        partial(_pack_batches, capacity=capacity), schema
    )
    runs = save_as_table(packed_df, most=F.max(F.size("first_rank")))

    ranked_df = with_rank(shipments, order=["shipment_id"], within=size_keys)
    planned_df = join_lookup(
        ranked_df, runs, size_keys, spread_by=["shipment_id"], keys_like=shipments.frame
    )
    # Binary search for the last run that starts at or before the shipment's rank.
    planned_df = planned_df.withColumn("run", lit(0))
    for step in (
        1 << bit for bit in reversed(range((runs.measures["most"] or 0).bit_length()))
    ):
        planned_df = planned_df.withColumn(
            "run", expr(f"run + if(get(first_rank, run + {step}) <= rank, {step}, 0)")
        )
    return planned_df.selectExpr(
        "shipment_id",
        *REGION_DAY,
        "weight",
        "first_load[run] + (rank - first_rank[run]) DIV per_load[run] AS load_no",
    )


def load_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate each region's daily outbound shipments into vehicle loads."""
    return assign_loads(read_routed(spark, data_dir))
