"""Maintain the location lookup from the stream of warehouse updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from freightflow.operators.updates import filter_valid_updates, latest_update
from freightflow.sources.scratch import save
from freightflow.sources.storage import Storage
from freightflow.streaming.job import StreamJob


class LocationLookup(StreamJob):
    """Upsert each location's latest region. Updates are deduplicated, and late ones never overwrite newer ones."""

    name = "location_lookup"
    feed = "location_updates"
    output_mode = "update"

    def __init__(self, storage: Storage):
        super().__init__(storage)
        schema = "location_code string, region_code string, changed_at timestamp_ntz, n_updates bigint"
        self.lookup = storage.keyed_table(
            "live_location_lookup", schema, ["location_code"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        deduplicated = filter_valid_updates(stream).dropDuplicates(["update_id"])
        latest = deduplicated.groupBy("location_code").agg(
            latest_update().alias("latest"), expr("count(*) AS n_updates")
        )
        return latest.select(
            "location_code", "latest.region_code", "latest.changed_at", "n_updates"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.lookup.upsert(save(batch).frame, batch_id)

    def result(self) -> DataFrame:
        return self.lookup.read()


def stream_location_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the location updates as a stream, and return each location's final region."""
    return LocationLookup(Storage.scratch(spark, data_dir)).backfill()
