"""Page-traffic analytics on Spark.

Parses page-hit logs from tables or streams, counts visits per page in
event-time windows, computes lagged per-page baselines, and serves each
page's newest counts beside its newest baseline.  Batch jobs and Structured
Streaming jobs share the same DataFrame transforms.
"""

__version__ = "0.1.0"
