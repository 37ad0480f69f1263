"""Settled links, reporting lines and series of runs against plain versions that go step by step."""

import random
from collections import Counter, defaultdict

from ledgerlink.operators.chains import follow_up
from ledgerlink.operators.settle import settle_pairs
from ledgerlink.plans import staff, staff_repair, staff_series


def plain_verdicts(pairs):
    verdict = {}
    while True:
        undecided = [p for p in pairs if p[:2] not in verdict]
        kept = [p for p in undecided if all(p[2] > r[2] for r in undecided if r != p and (r[0] == p[0] or r[1] == p[1]))]
        if not kept:
            return {(a, b, n, verdict.get((a, b), "tied")) for a, b, n in pairs}
        for p in kept:
            verdict[p[:2]] = "kept"
        for r in undecided:
            if r[:2] not in verdict and any(r[0] == p[0] or r[1] == p[1] for p in kept):
                verdict[r[:2]] = "rejected"


def test_settled_pairs_equal_a_plain_run(spark):
    rng = random.Random(4)
    pairs = {}
    for i in range(400):  # chains of rivals, some falling all the way
        pairs[f"l{i // 2 + i % 2}-{i // 60}", f"r{i // 2}-{i // 60}"] = 15 - i % 15 if i < 120 else rng.randint(0, 4)
    pairs = [(a, b, n) for (a, b), n in pairs.items()]
    found = {tuple(r) for r in settle_pairs(spark.createDataFrame(pairs, "left_id string, right_id string, agreed int")).collect()}
    assert found == plain_verdicts(pairs) and {v for *_, v in found} == {"kept", "rejected", "tied"}


def test_settled_staff_links_leave_no_id_twice(spark, small):
    verdicts = staff_repair.settle_ambiguous(spark, small).collect()
    run = staff.staff_run(spark, small)
    assert {(r.left_id, r.right_id) for r in verdicts} == {(r.left_id, r.right_id) for r in run.ambiguous_pairs.collect()}
    assert {tuple(r) for r in verdicts} == plain_verdicts([tuple(r)[:3] for r in verdicts])
    kept = [(r.left_id, r.right_id) for r in verdicts if r.verdict == "kept"] + [(r.left_id, r.right_id) for r in run.final_pairs.collect()]
    assert len({a for a, _ in kept}) == len({b for _, b in kept}) == len(kept)


def test_chains_with_loops(spark):
    ups = {i: i - 1 for i in range(1, 70)} | {0: None, 100: 101, 101: 102, 102: 100, 103: 100, 200: None, 201: 200}
    found = {r.id: (r.top, r.levels) for r in follow_up(spark.createDataFrame(list(ups.items()), "id int, up int")).collect()}
    assert found == {i: (0, i) for i in range(70)} | {i: (None, None) for i in range(100, 104)} | {200: (200, 0), 201: (200, 1)}


def line(start, up):
    """The ids from a row to the top, and whether it has one."""
    out = [start]
    while up.get(out[-1]) is not None and up[out[-1]] not in out:
        out.append(up[out[-1]])
    return out, up.get(out[-1]) is None


def test_reporting_lines_equal_a_plain_run(spark, small):
    run = staff.staff_run(spark, small)
    left = {r.id: r.supervisor_id for r in run.left.kept.collect()}
    left = {i: s if s in left and s not in ("", i) else None for i, s in left.items()}
    rows = run.right.remaining.collect()
    by_mail = {}
    for r in sorted(rows, key=lambda r: r.sheet_row):
        by_mail.setdefault(r.email, r.employee_id)
    right = {r.employee_id: by_mail.get(r.supervisor_email) if r.supervisor_email else None for r in rows}
    right = {i: s if s != i else None for i, s in right.items()}
    finals = {r.left_id: r.right_id for r in run.final_pairs.collect()}
    want = set()
    for a, b in finals.items():
        (over_a, a_ends), (over_b, b_ends) = line(a, left), line(b, right)
        at, x, y, broken, seen = 0, a, b, None, set()
        while (x, y) not in seen:
            seen.add((x, y))
            above, other = left[x], right[y]
            if above is None and other is None:
                break
            at += 1
            if above is None or other is None or finals.get(above) != other:
                broken = x
                break
            x, y = above, other
        want.add((a, b, len(over_a) - 1 if a_ends else None, len(over_b) - 1 if b_ends else None, at if broken else None, broken))
    assert {tuple(r) for r in staff_repair.reporting_lines(spark, small).collect()} == want and any(w[5] for w in want)


def test_series_equals_a_plain_run(spark, small):
    fields = staff_series.FIELDS
    sides = defaultdict(lambda: ({}, {}))
    for r in staff.read_table(spark, small, "staff_snapshots").collect():
        rows, values = sides[r.snapshot][r.side == "right"], tuple((r[f] or "").strip().lower() for f in fields)
        rows[values] = min(r.snap_row, rows.get(values, r.snap_row))
    dates = sorted(d for d, both in sides.items() if all(both))
    finals, spells = {}, {}
    for at, date in enumerate(dates):
        kept = []
        for rows in sides[date]:
            times = Counter(v[0] for v in rows)
            kept.append({v[0]: v for v in sorted(rows, key=rows.get) if v[0] and times[v[0]] == 1})
        found = set()
        for key in (0, 2):
            first = [{}, {}]
            for own, rows in zip(first, kept):
                for v in rows.values():
                    if v[key] not in ("", "nan"):
                        own.setdefault(v[key], v[0])
            found |= {(first[0][k], first[1][k]) for k in first[0].keys() & first[1].keys()}
        finals[at] = {p for p in found if sum(p[0] == o[0] for o in found) == sum(p[1] == o[1] for o in found) == 1}
        for a, b in finals[at]:
            for f, x, y in zip(fields, kept[0][a], kept[1][b]):
                if x != y:
                    spells.setdefault((a, b, f), []).append((at, x, y))
    want = set()
    for (a, b, f), cells in spells.items():
        start = 0
        for i, (at, x, y) in enumerate(cells):
            if i + 1 == len(cells) or cells[i + 1][0] > at + 1:
                outcome = "open" if at + 1 == len(dates) else "repaired" if (a, b) in finals[at + 1] else "unlinked"
                want.add((a, b, f, dates[cells[start][0]], dates[at], i - start + 1, x, y, outcome))
                start = i + 1
    assert {tuple(r) for r in staff_series.reconcile_series(spark, small).collect()} == want
