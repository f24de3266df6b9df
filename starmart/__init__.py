"""starmart: a PySpark star-schema warehouse for sports-media engagement analytics.

Raw user, content, session, category and event tables are staged, shaped into
dimensions, bridges and an interaction fact, checked, and rolled up into the
analyses the marts exist for. Every operator is a DataFrame-to-DataFrame
function built from Spark's own column expressions, so Catalyst plans the work
and it scales with the cluster.
"""

from starmart.session import configure, work_dir

__all__ = ["configure", "work_dir"]
