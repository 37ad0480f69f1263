"""Suggested links and mappings and the master table against plain versions that compare everything."""

import random
import re
import unicodedata
from collections import Counter, defaultdict

from ledgerlink.operators.suggest import suggest_links, suggest_mapping
from ledgerlink.plans import staff, staff_review


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_pairs(left, right):
    return {(a, b, x, y, edits(x, y)) for a, day, x in left for b, other, y in right
            if day is not None and day == other and x and y and edits(x, y) <= 2}


def test_suggested_links_equal_brute_force(spark):
    rng = random.Random(3)
    left, right = [], []
    for i in range(240):
        name = "".join(rng.choices("abé ", k=rng.choice([1, 2, 3, 5, 9, 14, 38, 39, 40, 41, 42, 43, 120])))
        other = name
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(other))
            other = rng.choice([other[:at] + other[at + 1:], other[:at] + "c" + other[at:], other[:at] + "a" + other[at + 1:]])
        # A third of the rows share one placeholder date.
        day = "1900-01-01" if i % 3 == 0 else rng.choice(["2000-01-01", "2001-02-03", None])
        left.append((f"l{i}", day, name))
        right.append((f"r{i}", day, other))
    left += [("l900", "1900-01-01", ""), ("l901", "1900-01-01", None), left[0]]
    make = lambda rows: spark.createDataFrame(rows, "id string, day string, name string").selectExpr("id", "cast(day as date) day", "name")
    found = Counter((r.left_id, r.right_id, r.left_name, r.right_name, r.edits) for r in suggest_links(make(left), make(right)).collect())
    assert set(found) == all_pairs(left, right)
    assert {k[0] for k, n in found.items() if n > 1} <= {"l0"}


def test_suggested_staff_links(spark, small):
    run = staff.staff_run(spark, small)
    date = re.compile(r"\d{4}-\d\d-\d\d")
    left = [(r.id, r.birth_date if date.fullmatch(r.birth_date) else None, r.full_name) for r in run.unmatched("left").collect()]
    right = [(r.employee_id, r.birthdate if date.fullmatch(r.birthdate) else None, r.full_name) for r in run.unmatched("right").collect()]
    found = staff_review.suggest_links(spark, small)
    assert found.columns == ["left_id", "right_id", "birth_date", "left_name", "right_name", "edits"]
    rows = [(r.left_id, r.right_id, r.left_name, r.right_name, r.edits) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == all_pairs(left, right)


def plain_value(text):
    text = (text or "").strip().lower()
    dated = re.fullmatch(r"(\d{4})([/-])(\d\d?)\2(\d\d?)( \d\d?:\d\d(:\d\d)?)?", text)
    if dated:
        text = f"{dated[1]}{int(dated[3]):02}{int(dated[4]):02}"
    return "".join(c for c in text if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")


def test_suggested_mapping_equals_brute_force(spark):
    left = [("A-1 ", "2001/2/3", None), ("b.2", "2001/02/03", ""), ("B2", "x", "Ü n"), ("c", "2002-01-01", "--")] * 2 + [("only", "q", "once")]
    right = [("a1", "2001-02-03", "c"), ("b2", "2002/1/1", "ü-N"), ("none", "x", "B2"), ("Only", None, "zz")]
    names = ["id", "day", "a.b"], ["key", "born on", "other"]
    found = suggest_mapping(*(spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in cols)) for rows, cols in zip((left, right), names)))
    values = [[Counter(filter(None, (plain_value(r[i]) for r in rows))) for i in range(3)] for rows in (left, right)]
    want = defaultdict(list)
    for a, l in zip(names[0], values[0]):
        for b, r in zip(names[1], values[1]):
            both = set(l) & set(r)
            if both:
                want[a].append((-len(both) / len(set(l) | set(r)), b, len(l), len(r), len(both), sum(l[v] == r[v] == 1 for v in both)))
    want = {(a, b, n, m, s, once, -less, place) for a, rows in want.items() for place, (less, b, n, m, s, once) in enumerate(sorted(rows), 1)}
    assert {tuple(r) for r in found.collect()} == want and any(w[5] for w in want)


def test_master_table_holds_every_remaining_row_once(spark, small):
    run = staff.staff_run(spark, small)
    master = staff_review.master_records(spark, small).collect()
    for side, column, own in ((run.left, "left_id", "id"), (run.right, "right_id", "employee_id")):
        assert Counter(r[column] for r in master if r[column] is not None) == Counter(r[own] for r in side.remaining.collect())
    pairs = {(r.left_id, r.right_id) for r in run.final_pairs.collect()}
    assert {(r.left_id, r.right_id) for r in master if r.origin == "matched"} == pairs
    unclear = run.ambiguous_pairs.collect()
    ids = {("l", r.left_id) for r in unclear} | {("r", r.right_id) for r in unclear}
    assert {("l", r.left_id) if r.left_id else ("r", r.right_id) for r in master if r.origin == "ambiguous"} == ids
    left, right = ({r[own]: r for r in side.remaining.collect()} for side, own in ((run.left, "id"), (run.right, "employee_id")))
    for r in master:
        assert None not in tuple(r)[3:]
        a, b = left.get(r.left_id), right.get(r.right_id)
        assert r.email == ((b and b.email) or (a and a.mail_address) or "")
        assert r.gender == (a.gender if a else "") and r.cost_center == (b.cost_center if b else "")
        assert re.fullmatch(r"(\d{4}-\d\d-\d\d)?", r.birthdate) and re.fullmatch(r"(\d{4}-\d\d-\d\d)?", r.hire_date)
