"""Whole result rows of file and report queries against plain versions or their SQL."""

import csv
import os

import duckdb
from helpers import linked, prepared

from ledgerlink.plans import staff
from ledgerlink.spec import resolve_mapping


def test_mapping_coverage(spark, small):
    spec = staff.staff_spec(staff.read_mapping(spark, small))
    rows = {r.pos: tuple(r)[1:] for r in staff.mapping_coverage(spark, small).collect()}
    assert rows == {f.pos: (left, right, True, right != "gender", right != "gender") for f, left, right in resolve_mapping(spec)}
    assert sum(r[-1] for r in rows.values()) == 15


def test_simple_mode_equals_a_plain_run(spark, small):
    fields = [f for f in resolve_mapping(staff.staff_spec(staff.read_mapping(spark, small)))]
    fields = [(f, left, right) for f, left, right in fields if left != "full_name" and right != "gender"]
    sides, names = [], []
    for side, table, order, pattern in ((0, "hr_legacy", "row_pos", "%Y/%m/%d"), (1, "hr_target", "sheet_row", "%d-%b-%Y")):
        rules = {}
        for r in sorted(staff.recode_table_scan(spark, small).collect(), key=str):
            if r.side == ("left", "right")[side]:
                rules[r.field, r.src] = r.dest
        # Everything else that takes part in telling copies apart is mapped too.
        own = [f[1 + side].split(".")[0] for f in fields] + ([] if side else ["gender"])
        dates = {n for n, f in zip(own, fields) if f[0].type == "date"}
        rows = []
        for r in staff.read_table(spark, small, table).collect():
            values = {k: v for k, v in r.asDict().items() if k != order}
            for k, v in values.items():
                values[k] = "" if v is None else v.strftime("%Y/%m/%d") if hasattr(v, "strftime") else f"{v:.2f}" if isinstance(v, float) else v
            values["full name"] = ""
            rows.append((r[order], {k: v for k, v in values.items() if not k.startswith("virtual")}))
        if side:
            own.append("full_name")
        sides.append(prepared(rows, own, pattern, rules, dates))
        names.append(own)
    pivots = ((0, "employee_id_match"), (names[0].index("mail_address"), "email_match"))
    pairs = linked(*sides, pivots)
    found = {r.field: (r.right_field, r.compared, r.matched) for r in staff.simple_reconcile(spark, small).collect()}
    assert names[1][pivots[1][0]] == "email" and len(found) == 14
    assert found == {left: (right, len(pairs), sum(sides[0][a][1][i] == sides[1][b][1][i] for a, b in pairs)) for i, (_, left, right) in enumerate(fields)}
