"""strata: layered batch data pipelines on Spark.

Daily source extracts are loaded into audit-stamped raw tables, merged into keyed
stage tables under schema contracts, tracked as type-2 history, and checked for
data quality and freshness. Every step is a DataFrame operator; tables are
published atomically as versioned Parquet directories so that a stopped job can
be rerun without losing or doubling data.
"""

from strata.context import RunContext, configure_session, warehouse_root

__all__ = ["RunContext", "configure_session", "warehouse_root"]
