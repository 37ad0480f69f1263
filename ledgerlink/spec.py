"""Declarative description of a reconciliation job.

A job names two sides (left and right), the ordered field mapping between
them, the main ID of each side and the ordered join keys.  The mapping is
configuration, not data: it decides the schema of every output, so it lives
on the driver as frozen dataclasses.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

VIRTUAL_PREFIX = "virtual field."


class SpecError(ValueError):
    """A job spec that cannot be run."""


@dataclass(frozen=True)
class FieldPair:
    """One mapping row: a left field compared with a right field.

    A blank name means the field exists on one side only; it is then shown
    against an all-blank virtual column on the other side.
    """

    pos: int
    left: str
    right: str
    type: str = ""
    info: str = ""


@dataclass(frozen=True)
class Pivot:
    """A join key: a left column, a right column and the label of its matches."""

    left: str
    right: str
    label: str = ""

    @property
    def name(self) -> str:
        return self.label or f"{self.right}_match"


@dataclass(frozen=True)
class Lookup:
    """Resolve ``ref`` through rows of the same table: ``ref == key`` gives ``value``.

    Without ``output`` the resolved value overwrites ``ref``; a miss gives blank.
    """

    ref: str
    value: str
    key: str
    output: str | None = None


@dataclass(frozen=True)
class SqlRule:
    """A derived column given as a Spark SQL expression over the row."""

    column: str
    expr: str


@dataclass(frozen=True)
class PythonRule:
    """A derived column computed by a Python function of named input values.

    ``func`` receives the inputs as keyword arguments (text, blank for
    missing) and returns text.  It runs in vectorised Arrow batches.
    """

    column: str
    inputs: tuple[str, ...]
    func: Callable[..., str]


@dataclass(frozen=True)
class SideSpec:
    """Everything that is specific to one input table."""

    order_col: str
    main_id: str
    date_format: str = "%Y/%m/%d"
    concat: tuple[tuple[tuple[str, ...], str], ...] = ()
    rules: tuple[SqlRule | PythonRule, ...] = ()
    filters: tuple[tuple[str, tuple[str, ...]], ...] = ()
    lookup: Lookup | None = None
    priority: tuple[str, str] | None = None
    decimals: tuple[tuple[str, int], ...] = ()
    prefix: str = ""


@dataclass(frozen=True)
class SideField:
    """A mapping entry resolved for one side."""

    pos: int
    name: str
    column: str
    source: str
    virtual: bool
    type: str


@dataclass(frozen=True)
class JobSpec:
    mapping: tuple[FieldPair, ...]
    left: SideSpec
    right: SideSpec
    pivots: tuple[Pivot, ...]
    case_sensitive: bool = False
    method: str = "Basic"
    null_tokens: tuple[str, ...] = ("", "nan")
    left_name: str = "left"
    right_name: str = "right"

    def validate(self) -> JobSpec:
        """Reject specs that cannot run, before any data is read."""
        if self.method != "Basic":
            raise SpecError(f"unknown method {self.method!r}; only 'Basic' exists")
        if not self.pivots:
            raise SpecError("at least one pivot is required")
        left_columns = {f.column for f in resolve_side(self, "left")}
        right_columns = {f.column for f in resolve_side(self, "right")}
        if self.column(self.left.main_id) not in left_columns:
            raise SpecError(f"left main ID {self.left.main_id!r} is not mapped")
        if self.column(self.right.main_id) not in right_columns:
            raise SpecError(f"right main ID {self.right.main_id!r} is not mapped")
        for p in self.pivots:
            if self.column(p.left) not in left_columns or self.column(p.right) not in right_columns:
                raise SpecError(f"pivot {p} must use mapped columns")
        return self

    def norm(self, name: str) -> str:
        return name if self.case_sensitive else name.lower()

    def column(self, name: str) -> str:
        """The prepared column that a field name used in the job stands for."""
        return column_name(self.norm(name.strip()))

    def side(self, which: str) -> SideSpec:
        return self.left if which == "left" else self.right


def pivots_from_lists(left: Sequence[str], right: Sequence[str], labels: Sequence[str] | None = None) -> tuple[Pivot, ...]:
    """Pair two pivot lists by position; lists of unequal length are rejected."""
    if len(left) != len(right):
        raise SpecError(f"pivot lists differ in length: {len(left)} vs {len(right)}")
    labels = list(labels) if labels is not None else [""] * len(left)
    return tuple(Pivot(a, b, c) for a, b, c in zip(left, right, labels, strict=True))


def column_name(mapping_name: str) -> str:
    """Column name for a mapping name: '.' and ' ' become '_'."""
    return mapping_name.replace(".", "_").replace(" ", "_")


def _mapped_name(spec: JobSpec, f: FieldPair, side: str) -> str:
    return spec.norm((getattr(f, side) or "").strip())


def resolve_mapping(spec: JobSpec) -> list[tuple[FieldPair, str, str]]:
    """Mapping names per row: blank cells become virtual fields, repeats get suffixes.

    Virtual fields are numbered over blank left cells in mapping order first,
    then blank right cells.  A name met again in the same column becomes
    ``name.1``, ``name.2`` and so on, passing over names that are mapped themselves.
    """
    rows = sorted(spec.mapping, key=lambda f: f.pos)
    names = {"left": [], "right": []}
    virtual = 0
    for side in ("left", "right"):
        mapped = {_mapped_name(spec, f, side) for f in rows}
        repeats: dict[str, int] = {}
        for f in rows:
            raw = _mapped_name(spec, f, side)
            if raw == "":
                virtual += 1
                names[side].append(f"{VIRTUAL_PREFIX}{virtual}")
                continue
            k = repeats.get(raw, 0)
            while k and f"{raw}.{k}" in mapped:
                k += 1
            repeats[raw] = k + 1
            names[side].append(f"{raw}.{k}" if k else raw)
    return [(f, names["left"][i], names["right"][i]) for i, f in enumerate(rows)]


def resolve_side(spec: JobSpec, side: str) -> list[SideField]:
    """The columns one side carries after projection, in mapping order."""
    out = []
    for f, left, right in resolve_mapping(spec):
        name = left if side == "left" else right
        virtual = name.startswith(VIRTUAL_PREFIX)
        source = name if virtual else _mapped_name(spec, f, side)
        out.append(SideField(f.pos, name, column_name(name), source, virtual, spec.norm((f.type or "").strip())))
    return out


@dataclass(frozen=True)
class ComparedField:
    pos: int
    field: str
    right_field: str
    left_col: str
    right_col: str
    type: str


def compared_fields(spec: JobSpec, left_columns: Sequence[str], right_columns: Sequence[str]) -> list[ComparedField]:
    """Mapping rows whose columns exist on both prepared sides, in mapping order."""
    lset = {spec.norm(c) for c in left_columns}
    rset = {spec.norm(c) for c in right_columns}
    out = []
    for f, left, right in resolve_mapping(spec):
        lc, rc = column_name(left), column_name(right)
        if lc in lset and rc in rset:
            out.append(ComparedField(f.pos, left, right, lc, rc, spec.norm((f.type or "").strip())))
    return out


def _side_from_dict(d: dict, default_prefix: str) -> SideSpec:
    concat = tuple((tuple(c["fields"]), c["name"]) for c in d.get("concat", ()))
    rules = tuple(SqlRule(r["column"], r["expr"]) for r in d.get("rules", ()))
    filters = tuple((k, tuple(str(v) for v in vals)) for k, vals in (d.get("filter") or {}).items())
    lk = d.get("lookup")
    lookup = Lookup(*lk) if lk else None
    pr = d.get("priority")
    priority = (pr["field"], str(pr["value"])) if pr else None
    decimals = tuple((k, int(v)) for k, v in (d.get("decimals") or {}).items())
    return SideSpec(order_col=d["order_col"], main_id=d["main_id"], date_format=d.get("date_format", "%Y/%m/%d"),
                    concat=concat, rules=rules, filters=filters, lookup=lookup, priority=priority,
                    decimals=decimals, prefix=d.get("prefix", default_prefix))


def check_spec_dict(d: dict) -> None:
    """Checks that need no data: the method and the pivot lists."""
    if d.get("method", "Basic") != "Basic":
        raise SpecError(f"unknown method {d.get('method')!r}; only 'Basic' exists")
    lp, rp = d["left"].get("pivots", []), d["right"].get("pivots", [])
    if len(lp) != len(rp):
        raise SpecError(f"pivot lists differ in length: {len(lp)} vs {len(rp)}")
    if not lp:
        raise SpecError("at least one pivot is required")


def spec_from_dict(d: dict, mapping: Sequence[FieldPair]) -> JobSpec:
    """A job from its declarative form (as loaded from YAML or JSON) and the mapping rows.

    Keys: ``case_sensitive``, ``method``, ``null_tokens`` and per side
    (``left``, ``right``): ``order_col``, ``main_id``, ``pivots`` (paired by
    position), ``date_format``, ``concat``, ``rules``, ``filter``, ``lookup``,
    ``priority``, ``decimals``, ``prefix``.
    """
    check_spec_dict(d)
    left = _side_from_dict(d["left"], "src_")
    right = _side_from_dict(d["right"], "dest_")
    labels = d.get("pivot_labels")
    pivots = pivots_from_lists(d["left"]["pivots"], d["right"]["pivots"], labels)
    spec = JobSpec(mapping=tuple(mapping), left=left, right=right, pivots=pivots,
                   case_sensitive=bool(d.get("case_sensitive", False)), method=d.get("method", "Basic"),
                   null_tokens=tuple(d.get("null_tokens", ("", "nan"))))
    return spec.validate()
