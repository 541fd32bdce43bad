"""As-of joins: match each row with the nearest earlier or later event that has the same join key.

Both sides share the key columns and a time column, which must be non-null for rows; an event with a
null time sorts before all others. The match is a struct of the event's time and its other columns, the
first of which breaks ties.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    expr,
    isnull,
    sort_array,
    struct,
)

from freightflow.operators.joins import join_lookup
from freightflow.operators.ordering import (
    max_before,
    min_before,
    with_running_aggregates,
)
from freightflow.sources.scratch import Saved, save

MAX_LISTED_EVENTS = 128


def join_as_of(
    rows: DataFrame | Saved,
    events: DataFrame | Saved,
    *,
    on: Sequence[str],
    time: str,
    row_id: str,
    direction: Literal["backward", "forward"] = "backward",
) -> DataFrame:
    """Add ``event``: the latest at or before each row's time (backward), the earliest at or after it (forward), or null.

    Rows and events are unioned into one timeline per key, and the nearest event is forward- or back-filled.
    This avoids a many-to-many join, and a hot key's timeline is split across tasks. The timeline is
    materialized unless both sides are already ``Saved``.
    """
    row_counts = [side.n_rows for side in (rows, events) if isinstance(side, Saved)]
    rows, events = (
        side.frame if isinstance(side, Saved) else side for side in (rows, events)
    )
    payload_columns = [name for name in events.columns if name not in (*on, time)]
    event_structs = events.select(
        *on, time, struct(time, *payload_columns).alias("_event")
    )
    timeline = rows.unionByName(event_structs, allowMissingColumns=True)
    epoch = (
        "TIMESTAMP_NTZ '1970-01-01'"
        if dict(timeline.dtypes)[time].startswith("timestamp")
        else "0"
    )
    time_order, nearest_agg = (
        (time, max_before)
        if direction == "backward"
        else (expr(f"{epoch} - {time}"), min_before)
    )
    # Events have a null row id, so they sort before rows with the same time.
    order = [time_order, row_id, col("_event")[payload_columns[0]]]
    saved_timeline = (
        Saved(timeline, sum(row_counts)) if len(row_counts) == 2 else save(timeline)
    )
    matched = with_running_aggregates(
        saved_timeline, order=order, within=on, event=nearest_agg(col("_event"))
    )
    return matched.where("_event IS NULL").drop("_event")


class AsOfLookup:
    """Event lookup for backward as-of joins in which most keys have only a few events.

    Events for those keys are collected into one sorted array per key, so an ordinary lookup join is enough.
    Only rows with hot keys go through ``join_as_of``.
    """

    def __init__(self, events: DataFrame, key: str, time: str):
        self.key, self.time = key, time
        saved_events = save(events).frame
        self.busy = save(
            saved_events.groupBy(key)
            .count()
            .where(col("count") > MAX_LISTED_EVENTS)
            .select(key)
        )
        self.of_busy = join_lookup(
            saved_events,
            self.busy,
            [key],
            how="left_semi",
            spread_by=saved_events.columns,
        )
        cold_key_events = join_lookup(
            saved_events,
            self.busy,
            [key],
            how="left_anti",
            spread_by=saved_events.columns,
        )
        event = struct(
            time, *(name for name in events.columns if name not in (key, time))
        )
        event_arrays = cold_key_events.groupBy(key).agg(
            sort_array(collect_list(event)).alias("_events")
        )
        self.lists = save(
            event_arrays.unionByName(self.busy.frame, allowMissingColumns=True)
        )

    def join(self, rows: DataFrame, key: str, row_id: str) -> DataFrame:
        """Join each row on ``key`` to the latest ``event`` at or before its time, dropping unmatched rows."""
        column_mapping = {self.key: key}
        with_events = join_lookup(
            rows, self.lists.renamed(**column_mapping), [key], spread_by=[row_id]
        )
        past_events = F.filter(
            "_events",
            lambda event: ~(event[self.time] > col(self.time)).eqNullSafe(True),
        )
        matched = with_events.select(
            *rows.columns,
            array_max(past_events).alias("event"),
            isnull("_events").alias("_is_busy"),
        )
        if self.busy.n_rows:
            matched = save(matched).frame
            hot_key_matches = join_as_of(
                matched.where("_is_busy").drop("event"),
                self.of_busy.withColumnsRenamed(column_mapping),
                on=[key],
                time=self.time,
                row_id=row_id,
            )
            matched = matched.unionByName(hot_key_matches)
        return matched.where("event IS NOT NULL").drop("_is_busy")
