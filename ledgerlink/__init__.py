"""ledgerlink: reconcile two large tables that describe the same entities, on Spark.

Given a field mapping, a main ID per side and an ordered list of join keys
("pivots"), the library cleans both sides, sets aside rows with missing or
repeated IDs, links records into an ID crosswalk and reports per-field
agreement, cell-level differences and unmatched or ambiguous records.  Every
step is a lazy ``DataFrame -> DataFrame`` transformation, so Catalyst plans
the whole reconciliation and the work is spread over the cluster.
"""

from ledgerlink.spec import FieldPair, JobSpec, Lookup, Pivot, PythonRule, SideSpec, SqlRule

__all__ = ["FieldPair", "JobSpec", "Lookup", "Pivot", "PythonRule", "SideSpec", "SqlRule"]
