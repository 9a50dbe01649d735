"""cropwise: crop-production statistics on Spark.

The package cleans national-statistics crop exports (one row per area, crop,
measured element and year), answers production questions for one crop, year
and country or for every crop at once, and writes tab-separated reports.
Everything is expressed with DataFrame operations so the same code runs on a
laptop or on a large cluster.
"""

__all__ = ["schema"]
