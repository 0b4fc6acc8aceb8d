"""wattline: Spark-native processing of electricity metering, grid assets and weather series.

The package is a library of ``DataFrame -> DataFrame`` operators (``operators``, ``functions``),
table readers and writers (``sources``), end-to-end jobs over a folder of input tables (``plans``)
and Structured Streaming ingestion (``streaming``).
"""

__version__ = "0.1.0"
