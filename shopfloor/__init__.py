"""shopfloor: factory machine telemetry on Spark.

Raw machine messages are landed into a raw event table (bronze), validated
into a clean table (silver) or a quarantine, and summarised into KPI tables
(gold) for plants, lines, shifts, products and machines. Every transformation
is a plain ``DataFrame -> DataFrame`` function, so the same code runs as a
batch job or inside Structured Streaming.
"""

__version__ = "0.1.0"
