"""curbflow: Spark-native analytics for geo-tagged parking-violation tickets.

The package turns a raw ticket export into congestion impact scores, junction
stress series and forecasts, a spillover graph, enforcement priorities and
patrol plans, anomaly and hotspot reports, what-if scenarios, return-on-
enforcement figures and two supervised models, all as Spark DataFrame jobs.

Layout:
    sources    readers with declared schemas, and report sinks
    functions  Column expressions (parsing, scoring lookups, geometry, rounding)
    operators  DataFrame -> DataFrame operators
    plans      named jobs over a data folder, and the staged batch run
    streaming  Structured Streaming jobs over the message feed
"""

__version__ = "0.1.0"
