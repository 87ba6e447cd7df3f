"""tapwise: Spark-native analytics for metered water consumption and demand forecasting.

The package spreads irregular meter readings over years, months and days, rolls them up by
object, region and customer segment, ingests new readings incrementally or as a stream, cleans
and forecasts many seasonal telemetry series at once, and fits regional panel models that score
what-if scenarios. Every job is a composition of DataFrame operations; the few numerical fits
that need recursion run per series inside ``applyInPandas``.
"""

__all__ = ["session"]
