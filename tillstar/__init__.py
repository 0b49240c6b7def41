"""tillstar: retail star-schema analytics on Spark.

Loads and cleans a sales star schema, audits its quality, keeps dimension
history, builds product, store, regional, daily-trend and customer-value marts,
and trains and serves a churn model with Spark MLlib. Every operator takes and
returns DataFrames, so a chain of them is one lazy plan that Catalyst optimises
as a whole.
"""

__version__ = "0.1.0"
