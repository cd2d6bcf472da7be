"""Clinical-study data pipeline on Spark.

Landing files are gated and landed in Bronze, Bronze domains (DM, AE, VS, LB)
are conformed to typed Silver tables, Silver is modelled into a Gold star
schema, and study reports, rule validation, data contracts, quality KPIs and
lineage search run as DataFrame jobs over those layers.
"""

__version__ = "0.1.0"
