"""The payroll job on raw files against a plain version that reads and links them one by one."""

import csv
import io
import os
import re
from collections import defaultdict
from itertools import groupby

import pytest
from helpers import linked, prepared
from pyspark.sql import functions as F

from ledgerlink.plans import file_job
from ledgerlink.sources.workbook import decode_workbook
from ledgerlink.spec import SpecError

FIELDS = [("staff no", "employee id"), ("full name", "full name"), ("mail address", "work email"), ("manager no", "manager email"),
          ("home address", "postal address"), ("start date", "first day"), ("contract", "contract type"), ("phone", "phone"), ("phone.2", "phone.2")]


def exported(files):
    for path, content in files:
        try:
            text = content.decode("utf-8-sig")
        except UnicodeDecodeError:
            text = content.decode("latin-1")
        rows = csv.reader(io.StringIO(text.split("\n", 1)[1].replace("\r\n", "\n"), newline=""), delimiter=";")
        header = next(rows)
        for place, row in enumerate(rows):
            if row and len(row) <= len(header):
                yield (path, place), dict(zip(header, row + [""] * len(header)))


def sheets(files):
    for path, content in files:
        header = {}
        for row, cells in groupby(decode_workbook(path, content), key=lambda c: c[1]):
            cells = {column: text for _, _, column, text in cells}
            if row == 3:
                header = cells
            elif row > 3:
                yield (path, row), {header[c]: text for c, text in cells.items()}


def test_payroll_job_equals_a_plain_run(spark, small, scratch):
    table = spark.read.parquet(os.path.join(small, "staff_files.parquet"))
    by_role = defaultdict(list)
    for r in sorted(table.collect(), key=lambda r: r["path"]):
        by_role[r["role"]].append((r["path"], bytes(r["content"])))
    recode = {}
    for side in ("left", "right"):
        for path, content in by_role[f"{side}_recode"]:
            for line in content.decode().splitlines()[1:]:
                recode[side, re.search(r"([^/]*)\.csv$", path)[1], line.split(";")[0]] = line.split(";")[1]
    own = lambda side: {(n, v): d for (s, n, v), d in recode.items() if s == side}
    left = prepared(exported(by_role["left"]), [a for a, _ in FIELDS], "%d/%m/%y %H:%M", own("left"), ("start date",))
    mail = {name: values[2] for name, (_, values) in left.items()}
    left = {name: (place, [*values[:3], mail.get(values[3], ""), *values[4:]]) for name, (place, values) in left.items()}
    right = prepared(sheets(by_role["right"]), [b for _, b in FIELDS], "%d %B %Y", own("right"), ("first day",))
    want = {(f"{a}-{b}", label, *(v for pair in zip(left[a][1], right[b][1]) for v in pair)) for (a, b), label in linked(left, right, ((0, "employee_id_match"), (2, "work_email_match"))).items()}
    written = file_job.run_file_job(spark, file_job.PAYROLL_JOB, table, scratch)
    assert written.startswith(scratch + "/20260105-20260107-")
    matches = spark.read.parquet(written + "/matches")
    names = [f"{p}_{n.replace(' ', '_').replace('.', '_')}" for pair in FIELDS for p, n in zip(("src", "dest"), pair)]
    assert matches.columns == ["id_key", "matching_source", *names]
    assert {tuple(r) for r in matches.collect()} == want and any("\n" in r[10] for r in want)
    # Records with too many fields are kept apart, and every report table is there.
    long = spark.read.parquet(written + "/quarantine")
    assert long.where(F.col("fields") <= 10).count() == 0 and long.count() == sum(
        len(row) > 10 for _, content in by_role["left"] for row in csv.reader(io.StringIO(content.decode("latin-1").split("\n", 1)[1], newline=""), delimiter=";"))
    for name in ("metrics", "differences", "crosswalk", "ambiguous", "unmatched_left", "missing_ids_right", "recap", "prepared_left", "prepared_right"):
        assert spark.read.parquet(f"{written}/{name}").columns


def test_a_wrong_job_is_rejected_before_any_file_is_read(spark, scratch):
    job = {**file_job.PAYROLL_JOB, "method": "Other"}
    with pytest.raises(SpecError):
        file_job.run_file_job(spark, job, None, scratch)
