"""strata: a tiered (raw, clean, reporting) retail data job with built-in quality rules, on Apache Spark.

Raw ("bronze") customer and invoice feeds are conformed and filtered by named rules into clean
("silver") tables, aggregated into reporting ("gold") tables, checked for referential integrity,
key uniqueness and functional dependencies, and every run's rule counters are reported from an
event log. Every operator is an ordinary DataFrame or Structured Streaming function.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
