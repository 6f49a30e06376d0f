"""Column builders: the scalar rules of reconciliation as Spark expressions.

Everything here returns a ``Column`` and stays inside whole-stage code generation; no
Python runs per row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from timeweave.schemas import DONOR_RULES, SOURCE_PRIORITY

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _abs_days(a: Column, b: Column) -> Column:
    return F.abs(F.datediff(a, b))


def ranges_near(
    start: ColumnOrName,
    end: ColumnOrName,
    prev_start: ColumnOrName,
    prev_end: ColumnOrName,
    days: int = 5,
) -> Column:
    """True when a range touches its neighbour values: either bound lies inside
    ``prev_start..prev_end``, or any pair of bounds is at most ``days`` apart.

    Three-valued like SQL: a clause with a null operand is null, so the result is true
    when some clause is true, false when all are false and null otherwise. A null end is
    not treated as open-ended here.
    """
    f, t, pf, pt = _col(start), _col(end), _col(prev_start), _col(prev_end)
    clauses = [
        (pf <= f) & (f <= pt),
        (pf <= t) & (t <= pt),
        _abs_days(t, pf) <= days,
        _abs_days(f, pt) <= days,
        _abs_days(f, pf) <= days,
        _abs_days(t, pt) <= days,
    ]
    return reduce(lambda a, b: a | b, clauses)


def max_open_ended(c: ColumnOrName) -> Column:
    """Aggregate: the maximum, but null as soon as any value is null (an open end)."""
    c = _col(c)
    return F.when(F.count_if(c.isNull()) == 0, F.max(c))


def last_touched(created: ColumnOrName = "created_date", modified: ColumnOrName = "modified_date") -> Column:
    """The later of two audit stamps, ignoring a null one; null only if both are null."""
    return F.greatest(_col(created), _col(modified))


def source_rank(label: ColumnOrName = "source_type", priority: Sequence[str] = SOURCE_PRIORITY) -> Column:
    """Rank of a source label by trust (position in ``priority``); null when unknown."""
    label = _col(label)
    expr = None
    for rank, name in enumerate(priority):
        expr = F.when(label == F.lit(name), F.lit(rank)) if expr is None else expr.when(label == F.lit(name), F.lit(rank))
    return expr.cast("int")


def label_allowed(label: ColumnOrName = "source_type", priority: Sequence[str] = SOURCE_PRIORITY) -> Column:
    """True when the label is exactly one of the ranked labels (false for null)."""
    label = _col(label)
    return F.coalesce(label.isin(list(priority)), F.lit(False))


def donor_modality(
    donor_type: ColumnOrName = "donor_type",
    relationship: ColumnOrName = "relationship",
    sex: ColumnOrName = "sex",
    rules: Sequence = DONOR_RULES,
) -> Column:
    """Target transplant modality from the donor fields by a first-match decision table.

    Each rule lists allowed donor types, relationship codes and sex codes (``None``:
    any value, null included) and the modality it gives. A null field matches no list.
    Rows that match no rule get null.
    """
    fields = (_col(donor_type), _col(relationship), _col(sex))
    expr = None
    for *allowed, modality in rules:
        conds = [field.isin(values) for field, values in zip(fields, allowed) if values is not None]
        cond = reduce(lambda a, b: a & b, conds) if conds else F.lit(True)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(modality)) if expr is None else expr.when(cond, F.lit(modality))
    return expr.cast("bigint")


def value_changed(new: ColumnOrName, old: ColumnOrName, null_safe: bool = False) -> Column:
    """Whether a value differs from its stored version.

    By default a change counts only when both values are present and differ, so closing
    an open episode (null to a date) is not seen; ``null_safe`` also counts a change to
    or from null.
    """
    new, old = _col(new), _col(old)
    if null_safe:
        return ~new.eqNullSafe(old)
    return F.coalesce(new != old, F.lit(False))


def any_changed(pairs: Iterable[tuple[ColumnOrName, ColumnOrName]], null_safe: bool = False) -> Column:
    """OR of ``value_changed`` over (new, old) column pairs."""
    return reduce(lambda a, b: a | b, [value_changed(n, o, null_safe) for n, o in pairs])


def fill_time(c: ColumnOrName, run_time) -> Column:
    """A null audit stamp replaced by the run's shared time; present stamps unchanged."""
    return F.coalesce(_col(c), F.lit(run_time).cast("timestamp_ntz"))


def _descending_value(c: Column, data_type) -> Column:
    if isinstance(data_type, DateType):
        return -F.unix_date(c)
    if isinstance(data_type, TimestampNTZType):
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return -F.timestamp_diff("MICROSECOND", epoch, c)
    if isinstance(data_type, TimestampType):
        return -F.unix_micros(c)
    if isinstance(data_type, StringType):
        raise TypeError("descending order on text is not supported in an ordering key")
    return -c


def order_key(df: DataFrame, spec: Sequence[tuple[str, str, str]]) -> Column:
    """A struct whose minimum is the first row in the order ``spec``.

    ``spec`` lists ``(column, "asc" | "desc", "first" | "last")``: direction and null
    placement per column. Used with ``min_by`` so that a "first row per group" is an
    ordinary aggregate with map-side partial aggregation, instead of a window that
    would put a whole group into one task.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = []
    for i, (name, direction, nulls) in enumerate(spec):
        c = F.col(name)
        # false sorts before true: nulls last puts "is null = false" rows first
        flag = c.isNull() if nulls == "last" else c.isNotNull()
        value = c if direction == "asc" else _descending_value(c, types[name])
        fields += [flag.alias(f"n{i}"), value.alias(f"v{i}")]
    return F.struct(*fields)


def keyed_hash(secret: str, text: ColumnOrName) -> Column:
    """HMAC-SHA256 of ``text`` in lower-case hex, keyed with the SHA-256 of ``secret``."""
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.sha2(F.concat(inner, F.encode(_col(text), "UTF-8")), 256)
    return F.sha2(F.concat(outer, F.unhex(message)), 256)
