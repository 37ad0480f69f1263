"""A tiny two-sided job, and a plain reconciliation to compare with; every row of the job is made up for the tests."""

import datetime as dt
from collections import Counter

from ledgerlink.plans.reconcile import reconcile
from ledgerlink.spec import FieldPair, JobSpec, Lookup, Pivot, SideSpec

LEFT_SCHEMA = "pos long, id string, mail string, boss string, note string, status string, extra string"
RIGHT_SCHEMA = "row long, emp string, email string, boss_mail string, remark string, state string"

MAPPING = (FieldPair(1, "id", "emp"), FieldPair(2, "mail", "email"), FieldPair(3, "boss", "boss_mail"),
           FieldPair(4, "note", "remark"), FieldPair(5, "status", "state"))


def tiny_spec(priority=None, lookup=True, pivots=(Pivot("id", "emp", "emp_match"), Pivot("mail", "email", "email_match"))):
    left = SideSpec("pos", "id", lookup=Lookup("boss", "mail", "id") if lookup else None,
                    priority=priority[0] if priority else None, prefix="src_")
    right = SideSpec("row", "emp", priority=priority[1] if priority else None, prefix="dest_")
    return JobSpec(mapping=MAPPING, left=left, right=right, pivots=tuple(pivots))


def tiny_run(spark, left_rows, right_rows, spec=None, left_rules=None, staged=False):
    left = spark.createDataFrame(left_rows, LEFT_SCHEMA)
    right = spark.createDataFrame(right_rows, RIGHT_SCHEMA)
    return reconcile(left, right, spec or tiny_spec(), left_rules, None, staged=staged)


def plain_date(text, pattern):
    for p in (pattern, *(day + time for day in ("%Y/%m/%d", "%Y-%m-%d") for time in ("", " %H:%M", " %H:%M:%S"))):
        try:
            return dt.datetime.strptime(text, p).strftime("%Y-%m-%d")
        except ValueError:
            pass
    return text.split(" ")[0]


def prepared(rows, names, pattern, recode, dates):
    """Clean rows by their ID, the first of ``names``, as (place, values), worked out one by one."""
    first = {}
    for place, row in rows:
        row = {k.lower(): v.strip().lower() for k, v in row.items()}
        row.setdefault("full name", " ".join(filter(None, (row.get("first name"), row.get("last name")))))
        values = tuple(plain_date(row.get(n, ""), pattern) if n in dates and row.get(n) else row.get(n, "") for n in names)
        first[values] = min(place, first.get(values, place))
    kept = [(place, [recode.get((n, v), v) for n, v in zip(names, values)]) for values, place in first.items() if values[0]]
    times = Counter(values[0] for _, values in kept)
    return {values[0]: (place, values) for place, values in kept if times[values[0]] == 1}


def linked(left, right, pivots):
    """One-to-one pairs of prepared rows and the first pivot, a place among the values, that found them."""
    found = {}
    for i, label in pivots:
        keys = [{}, {}]
        for side, rows in enumerate((left, right)):
            for name, (_, values) in sorted(rows.items(), key=lambda r: r[1][0]):
                if values[i] not in ("", "nan"):
                    keys[side].setdefault(values[i], name)
        for key in keys[0].keys() & keys[1].keys():
            found.setdefault((keys[0][key], keys[1][key]), label)
    lefts, rights = Counter(a for a, _ in found), Counter(b for _, b in found)
    return {(a, b): label for (a, b), label in found.items() if lefts[a] == rights[b] == 1}
