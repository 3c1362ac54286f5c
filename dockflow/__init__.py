"""dockflow: bike-share availability and weather analytics on Spark.

The package turns the raw JSON feeds of a bike-share station API and a weather
API into typed tables, computes event-time window aggregates over them, joins
the two feeds on time and delivers results to topics, JSON Lines folders,
document collections or the console. Every operator is a plain function from
DataFrame to DataFrame, so the same code serves batch backfills and Structured
Streaming jobs.
"""

__all__ = ["schemas"]
