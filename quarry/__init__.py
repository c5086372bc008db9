"""quarry: Spark-native jobs for rating, social, weather, shop, text, graph and web-log analytics.

Every job is a function from DataFrames to a DataFrame, built from Spark SQL expressions,
joins, aggregations and windows, so the same code runs on a laptop and on a cluster.
The layers are:

- ``quarry.sources``: table schemas, raw-text parsers, file and catalog round trips.
- ``quarry.functions``: column expressions (tokenisers, log fields, unit conversion, formats).
- ``quarry.operators``: reusable DataFrame operators (aggregates, similarity, graph search,
  validation, models).
- ``quarry.plans``: end-to-end jobs that read named tables from a data folder.
- ``quarry.streaming``: Structured Streaming jobs over arriving log files.
"""

__version__ = "0.1.0"
