"""Time-based split between training and holdout data."""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from freightflow.errors import NotFoundError
from freightflow.functions.dates import timestamp_ntz_literal
from freightflow.sources.stored import StoredTable

DEFAULT_CUTOFF = date(2024, 3, 18)


def booked_before(cutoff: date) -> Column:
    """Return whether a shipment was booked before ``cutoff``, or null if it has no booking time."""
    return col("booked_at") < timestamp_ntz_literal(datetime.combine(cutoff, time()))


def load_model(table: StoredTable) -> DataFrame:
    """Read a previously fitted model, raising ``NotFoundError`` if none is stored."""
    if not table.versions():
        raise NotFoundError(f"no model is stored at {table.path}")
    return table.read()
