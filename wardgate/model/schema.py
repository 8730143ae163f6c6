"""Schema definitions for columns, keys, tables and the foreign key graph."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from graphlib import TopologicalSorter

from wardgate.model.checks import Check


@dataclass(frozen=True)
class Field:
    """A column definition with its column-level constraints.

    ``kind`` is a Spark SQL type, or 'time' for a time of day stored as microseconds since midnight.
    ``parent`` names the table whose primary key the column references. String key comparisons
    ignore case and trailing spaces unless ``case_sensitive`` is set, and a nullable unique column
    allows only one null unless ``nulls_distinct`` is set.
    """

    name: str
    kind: str
    width: int | None = None
    required: bool = False
    unique: bool = False
    parent: str | None = None
    default: bool | int | str | None = None
    case_sensitive: bool = False
    nulls_distinct: bool = False

    @property
    def sql_type(self) -> str:
        return "bigint" if self.kind == "time" else self.kind

    @property
    def is_text(self) -> bool:
        return self.kind == "string"


@dataclass(frozen=True)
class Key:
    """A primary key or unique constraint."""

    rule: str
    fields: tuple[Field, ...]
    nulls_collide: bool = False
    is_primary: bool = False


@dataclass(frozen=True)
class ForeignKey:
    """A column of ``table`` whose non-null values must be primary keys of ``parent``."""

    table: str
    column: str
    parent: str
    required: bool

    @property
    def rule(self) -> str:
        return f"fk_{self.column}"


@dataclass(frozen=True)
class Table:
    """A table definition whose first ``key_size`` fields form its primary key."""

    name: str
    fields: tuple[Field, ...]
    checks: tuple[Check, ...] = ()
    key_size: int = 1

    def __post_init__(self) -> None:
        if not all(field.required for field in self.primary_key.fields):
            raise ValueError(f"the primary key of {self.name} must be required")
        unknown_columns = {
            name for check in self.checks for name in check.columns
        } - set(self.columns)
        if unknown_columns:
            raise ValueError(
                f"checks of {self.name} use unknown columns: {sorted(unknown_columns)}"
            )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def id_column(self) -> str:
        """The first primary key column, which is the entire key for any referenced table."""
        return self.fields[0].name

    @property
    def value_fields(self) -> tuple[Field, ...]:
        """The fields that are not part of the primary key."""
        return self.fields[self.key_size :]

    @property
    def primary_key(self) -> Key:
        return Key("pk", self.fields[: self.key_size], is_primary=True)

    @property
    def unique_keys(self) -> list[Key]:
        return [
            Key(
                f"uq_{field.name}",
                (field,),
                nulls_collide=not (field.required or field.nulls_distinct),
            )
            for field in self.fields
            if field.unique
        ]

    @property
    def keys(self) -> list[Key]:
        return [self.primary_key, *self.unique_keys]

    @property
    def foreign_keys(self) -> list[ForeignKey]:
        return [
            ForeignKey(self.name, f.name, f.parent, f.required)
            for f in self.fields
            if f.parent
        ]

    @property
    def parents(self) -> list[str]:
        return list(dict.fromkeys(fk.parent for fk in self.foreign_keys))

    @property
    def is_bridge(self) -> bool:
        """Whether this is a many-to-many bridge table containing only its two foreign keys."""
        return self.key_size == len(self.fields) == len(self.foreign_keys) == 2

    @property
    def is_value_list(self) -> bool:
        """Whether the table stores a multivalued attribute of its parent, such as phone numbers."""
        return self.key_size == len(self.fields) == 2 and [
            bool(f.parent) for f in self.fields
        ] == [True, False]

    @property
    def is_extension(self) -> bool:
        """Whether the table shares its parent's primary key, with at most one row per parent row."""
        return self.key_size == 1 and self.fields[0].parent is not None

    @property
    def many_to_one_keys(self) -> list[ForeignKey]:
        """The foreign keys, excluding bridge table keys and an extension table's shared primary key."""
        if self.is_bridge:
            return []
        return self.foreign_keys[1:] if self.is_extension else self.foreign_keys


class Model:
    """Tables with an acyclic foreign key graph, iterated in topological order (parents first)."""

    def __init__(self, tables: Iterable[Table]) -> None:
        self._tables = {table.name: table for table in tables}
        self.foreign_keys = [
            fk for table in self._tables.values() for fk in table.foreign_keys
        ]
        for fk in self.foreign_keys:
            if fk.parent not in self._tables or self[fk.parent].key_size != 1:
                raise ValueError(
                    f"{fk.table}.{fk.column} must refer to a table with a one-column key"
                )
        self._levels: dict[str, int] = {}
        for name in TopologicalSorter(
            {name: table.parents for name, table in self._tables.items()}
        ).static_order():
            self._levels[name] = max(
                (self._levels[parent] + 1 for parent in self[name].parents), default=0
            )
        self.names = sorted(self._tables, key=self.level)

    def __getitem__(self, name: str) -> Table:
        return self._tables[name]

    def __iter__(self) -> Iterator[Table]:
        return (self[name] for name in self.names)

    def number(self, name: str) -> int:
        """Return the table's index in the model, which is cheaper to shuffle than its name."""
        return self.names.index(name)

    def level(self, name: str) -> int:
        """Return the table's depth: 0 if it has no parents, otherwise one more than its deepest parent."""
        return self._levels[name]

    def links_to(self, *parents: str) -> list[ForeignKey]:
        """Return the foreign keys that reference any of the given tables."""
        return [fk for fk in self.foreign_keys if fk.parent in parents]

    def with_ancestors(self, names: Iterable[str]) -> list[str]:
        """Return the given tables and all tables they transitively reference, parents first."""
        reachable = set(names)
        for name in reversed(self.names):
            if name in reachable:
                reachable.update(self[name].parents)
        return [name for name in self.names if name in reachable]

    def with_descendants(self, root: str) -> list[str]:
        """Return ``root`` and all tables that transitively reference it, parents first."""
        reachable = [root]
        for table in self:
            if any(parent in reachable for parent in table.parents):
                reachable.append(table.name)
        return reachable
