"""Freight-flow analytics on Apache Spark.

A *shipment* carries packages from one *location* to another, and every location belongs to a *region*.
A *flow* is the freight from one region to another. A *lane* is a pair of regions with the freight
totals for each direction. See README.md for an overview of the packages and jobs.
"""

__version__ = "0.1.0"
