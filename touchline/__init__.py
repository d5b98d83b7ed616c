"""touchline: football league ELT on Spark.

Landed API responses are flattened into append-only raw tables, raw history is
reduced to current staging models, and league tables and reports are computed
from them, all as DataFrame plans that Catalyst optimises and Spark distributes.
"""

__all__ = ["session", "schemas", "jobs"]
