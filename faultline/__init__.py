"""faultline: incident analytics on Spark.

A library of DataFrame and Structured Streaming operators for infrastructure
incident data: validating an event stream and routing bad records aside,
building and incrementally maintaining a star schema, reporting views and
reliability measures, data-quality and pipeline checks, sales and inventory
measures, and bulk retrieval of similar incidents.

Operators take and return DataFrames and never collect data to the driver.
Jobs in ``faultline.plans`` bind operators to a folder of Parquet tables.
"""

__version__ = "0.1.0"
