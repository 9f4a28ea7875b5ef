"""The log field registry: record types, their positional fields and field types.

The registry is a small, fixed table (one row per field of each log type; its size
does not grow with the data), so it is read once on the driver and turned into
static column expressions. A guard refuses registries that are not small.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_REGISTRY_ROWS = 10_000

# Fields stamped onto every clean record at intake, in message order.
METADATA_FIELDS = ["id", "table", "rksj", "filename", "absolute_filename"]


@dataclass
class Registry:
    """Positional fields and field types per record type (table name).

    ``positions[table][field]`` is the field's 1-based position in a line; fields
    without a position (intake metadata) are only typed. A line of a table is
    well formed when it has exactly ``expected[table]`` values.
    """

    positions: dict[str, dict[str, int]]
    types: dict[str, dict[str, str]] = field(default_factory=dict)

    @classmethod
    def from_table(cls, log_fields: DataFrame) -> "Registry":
        rows = log_fields.limit(MAX_REGISTRY_ROWS + 1).collect()
        if len(rows) > MAX_REGISTRY_ROWS:
            raise ValueError("the field registry is not a small table")
        positions: dict[str, dict[str, int]] = {}
        types: dict[str, dict[str, str]] = {}
        for r in rows:
            types.setdefault(r.table_name, {})[r.field] = r.field_type
            positions.setdefault(r.table_name, {})
            if r.position is not None:
                positions[r.table_name][r.field] = int(r.position)
        return cls(positions, types)

    @property
    def tables(self) -> list[str]:
        return sorted(self.positions)

    @property
    def fields(self) -> dict[str, list[str]]:
        """Positional fields of each table in position order."""
        return {t: sorted(p, key=p.get) for t, p in self.positions.items()}

    def expected(self, table: str) -> int:
        return len(self.positions.get(table, {}))

    def expected_count(self, table_col: Column) -> Column:
        """Number of positional fields of the row's table (null for unknown tables)."""
        return _case(table_col, {t: F.lit(self.expected(t)) for t in self.tables})

    def names_array(self, table_col: Column) -> Column:
        """Array whose i-th element is the name of the field at position i (null where none)."""
        branches = {}
        for t, p in self.positions.items():
            by_pos = {v: k for k, v in p.items()}
            top = max(by_pos) if by_pos else 0
            branches[t] = F.array(*[F.lit(by_pos.get(i)).cast("string") for i in range(1, top + 1)])
        return _case(table_col, branches)

    def position(self, table: str, name: str) -> int | None:
        return self.positions.get(table, {}).get(name)

    def value_of(self, parts: Column, table_col: Column, name: str,
                 tables: list[str] | None = None) -> Column:
        """Text of field ``name`` from a split line, by the row's table; null where it has no such field."""
        branches = {}
        for t in tables or self.tables:
            pos = self.position(t, name)
            if pos is not None:
                branches[t] = F.get(parts, pos - 1)
        return _case(table_col, branches)

    def tables_with(self, name: str) -> list[str]:
        return [t for t in self.tables if name in self.positions[t]]

    def typed_fields(self, kinds: tuple[str, ...]) -> dict[str, str]:
        """Field -> type for fields of the given types in any table."""
        out: dict[str, str] = {}
        for t in self.tables:
            for f, ty in self.types.get(t, {}).items():
                if ty in kinds:
                    out[f] = ty
        return out


def _case(key: Column, branches: dict[str, Column]) -> Column:
    expr = None
    for k, v in branches.items():
        expr = F.when(key == k, v) if expr is None else expr.when(key == k, v)
    return expr if expr is not None else F.lit(None)
