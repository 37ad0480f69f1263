"""Mapping resolution and spec validation."""

import pytest

from ledgerlink.plans.reconcile import reconcile
from ledgerlink.spec import (FieldPair, JobSpec, Lookup, Pivot, SideSpec, SpecError, check_spec_dict, resolve_mapping,
                             resolve_side)


def spec_of(mapping, pivots=(Pivot("a", "x"),), **kw):
    return JobSpec(mapping=tuple(mapping), left=SideSpec("pos", kw.get("left_id", "a")),
                   right=SideSpec("pos", kw.get("right_id", "x")), pivots=tuple(pivots), method=kw.get("method", "Basic"))


def test_repeated_and_blank_names():
    spec = spec_of([FieldPair(1, "a", "x"), FieldPair(2, "a", "y"), FieldPair(3, "", "z"), FieldPair(4, "b", "")])
    names = [(l, r) for _, l, r in resolve_mapping(spec)]
    assert names == [("a", "x"), ("a.1", "y"), ("virtual field.1", "z"), ("b", "virtual field.2")]
    cols = [f.column for f in resolve_side(spec, "left")]
    assert cols == ["a", "a_1", "virtual_field_1", "b"]
    assert [f.source for f in resolve_side(spec, "left")][:2] == ["a", "a"]


def test_names_are_lowercased_unless_case_sensitive():
    spec = spec_of([FieldPair(1, "ID", "Emp ID")], pivots=(Pivot("id", "emp id"),), left_id="id", right_id="emp id")
    assert [(l, r) for _, l, r in resolve_mapping(spec)] == [("id", "emp id")]
    spec.validate()


def test_invalid_specs_are_rejected():
    with pytest.raises(SpecError):
        spec_of([FieldPair(1, "a", "x")], method="Fuzzy").validate()
    with pytest.raises(SpecError):
        spec_of([FieldPair(1, "a", "x")], left_id="missing").validate()
    with pytest.raises(SpecError):
        check_spec_dict({"left": {"pivots": ["a", "b"]}, "right": {"pivots": ["x"]}})


def test_a_clone_passes_over_a_mapped_name_with_a_number():
    spec = spec_of([FieldPair(1, "a", "x"), FieldPair(2, "line", "y"), FieldPair(3, "line.1", "z"), FieldPair(4, "line", "w")])
    assert [(f.column, f.source) for f in resolve_side(spec, "left")] == [
        ("a", "a"), ("line", "line"), ("line_1", "line.1"), ("line_2", "line")]


def test_field_names_may_hold_spaces_and_dots(spark):
    # A made-up job: every configured name on the left holds a space, and one field a dot.
    left = spark.createDataFrame(
        [(1, "7", "A@x", "", "left", "p", "q"), (2, "7", "b@x", "8", "active", "r", "s"), (3, "8", "c@x", "7", "active", "t", "u")],
        ["pos", "Employee ID", "mail address", "boss id", "job status", "line", "line.2"])
    right = spark.createDataFrame([(1, "70", "b@x", "c@x", "active", "r", "s"), (2, "8", "c@x", "b@x", "active", "t", "-")],
                                  ["pos", "emp id", "email", "boss mail", "state", "line", "line.2"])
    names = [("Employee ID", "emp id"), ("mail address", "email"), ("boss id", "boss mail"), ("job status", "state"),
             ("line", "line"), ("line.2", "line.2")]
    spec = JobSpec(
        mapping=tuple(FieldPair(i, a, b) for i, (a, b) in enumerate(names)),
        left=SideSpec("pos", "Employee ID", lookup=Lookup("boss id", "mail address", "Employee ID"), priority=("job status", "active")),
        right=SideSpec("pos", "emp id"), pivots=(Pivot("Employee ID", "emp id"), Pivot("mail address", "email"))).validate()
    run = reconcile(left, right, spec, None, None)
    assert sorted((r["left_id"], r["right_id"]) for r in run.crosswalk.collect()) == [("7", "70"), ("8", "8")]
    assert {r["field"]: r["matched"] for r in run.metrics.collect()} == {
        "employee id": 1, "mail address": 2, "boss id": 2, "job status": 2, "line": 2, "line.2": 1}
