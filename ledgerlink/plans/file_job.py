"""A whole reconciliation from raw files: delimited exports against workbooks.

The files come as a table with a row per file: ``path``, ``role`` and ``content`` (bytes).
Roles: ``left`` (exports), ``right`` (workbooks), ``mapping`` (``src;dest;type;info``),
``left_recode`` and ``right_recode`` (``src;dest``, the file's name is the column's).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.operators.prepare import q
from ledgerlink.plans.reconcile import reconcile, write_run
from ledgerlink.plans.staff import read_table, split_rules
from ledgerlink.plans.staff_files import newest_tag
from ledgerlink.session import new_run_dir
from ledgerlink.sources import export_files as X
from ledgerlink.sources.recode import recode_lines, recode_table_scan
from ledgerlink.sources.workbook import workbook_table
from ledgerlink.spec import FieldPair, JobSpec, check_spec_dict, resolve_side, spec_from_dict

#: Input order: by path, then by position in the file.
POSITION = "position"
#: The separator of mapping and recode files.
RULE_SEPARATOR = ";"

# The payroll job in declarative form, as a YAML or JSON job file would hold it.
PAYROLL_JOB = {
    "case_sensitive": False,
    "method": "Basic",
    "pivot_labels": ["employee_id_match", "work_email_match"],
    "left": {
        "order_col": POSITION, "main_id": "staff no", "pivots": ["staff no", "mail address"],
        "separator": ";", "skip_rows": 1, "date_format": "%d/%m/%y %H:%M",
        "concat": [{"fields": ["first name", "last name"], "name": "full name"}],
        "lookup": ["manager no", "mail address", "staff no"],
    },
    "right": {
        "order_col": POSITION, "main_id": "employee id", "pivots": ["employee id", "work email"],
        "skip_rows": 2, "date_format": "%d %B %Y",
    },
}


def delimited_files(files: DataFrame, skip: int, sep: str) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantined) of delimited files, with the header's own names as columns."""
    decoded = X.read_contents(files)
    rows, quarantined, _ = X.parse_records(decoded, skip, sep, as_written=True)
    return rows, quarantined


def in_input_order(rows: DataFrame, place: str) -> DataFrame:
    """Rows with ``POSITION`` in place of their file and line."""
    values = [q(c) for c in rows.columns if c not in ("file_name", place)]
    return rows.select(F.struct("file_name", F.col(place).alias("line")).alias(POSITION), *values)


def read_mapping(files: DataFrame) -> tuple[FieldPair, ...]:
    """The field mapping, collected to the driver: it decides every output schema."""
    rows, _ = delimited_files(files.where("role = 'mapping'"), 0, RULE_SEPARATOR)
    found = sorted(rows.collect(), key=lambda r: (r["file_name"], r["line_no"]))
    return tuple(FieldPair(pos, r["src"], r["dest"], r["type"], r["info"]) for pos, r in enumerate(found, 1))


def read_rules(files: DataFrame, spec: JobSpec) -> tuple[DataFrame, DataFrame]:
    """Left and right recode rules.  A side without recode files has none."""
    lines = files.sparkSession.createDataFrame([], "file_name string, line_no long, side string, src string, dest string")
    for side in ("left", "right"):
        own = files.where(F.col("role") == f"{side}_recode")
        if not own.isEmpty():
            lines = lines.unionByName(recode_lines(delimited_files(own, 0, RULE_SEPARATOR)[0], side))
    columns = [[f.column for f in resolve_side(spec, side)] for side in ("left", "right")]
    return split_rules(recode_table_scan(lines, *columns, spec.case_sensitive))


def run_file_job(spark: SparkSession, job: dict, files: DataFrame, out_root: str) -> str:
    """Validate a job, then read its files, reconcile them and write every table.

    What needs no data is checked before any file is opened, and the mapping before the exports.
    Besides the report tables it writes both prepared sides and ``quarantine``: records with more
    fields than their header.  All go to a new folder under ``out_root``, labelled with the newest
    snapshot tag of each side's files, which then replaces the earlier run.  Returns the folder.
    """
    check_spec_dict(job)
    spec = spec_from_dict(job, read_mapping(files))
    left, quarantined = delimited_files(files.where("role = 'left'"), job["left"]["skip_rows"], job["left"]["separator"])
    right = workbook_table(files.where("role = 'right'"), job["right"]["skip_rows"])
    run = reconcile(in_input_order(left, "line_no"), in_input_order(right, "row_no"), spec, *read_rules(files, spec))
    label = "-".join(newest_tag(files.where(F.col("role") == side).select(F.col("path").alias("file_name"))) for side in ("left", "right"))
    return write_run(spark, run, out_root, label, {"quarantine": quarantined})[1]


def reconcile_files(spark: SparkSession, folder: str) -> DataFrame:
    """The payroll exports against the people workbooks; returns the final match table as written."""
    written = run_file_job(spark, PAYROLL_JOB, read_table(spark, folder, "staff_files"), new_run_dir(spark, "payroll"))
    return spark.read.parquet(f"{written}/matches")
