"""Storage paths and catalog table names for a deployment."""

from dataclasses import dataclass, replace
from typing import Self


@dataclass(frozen=True)
class Table:
    """A catalog table identifier and the warehouse root that stores its namespace."""

    namespace: str
    short_name: str
    warehouse: str

    @property
    def name(self) -> str:
        """The qualified name, quoted for use in SQL."""
        return f"{quote_identifier(self.namespace)}.{quote_identifier(self.short_name)}"

    @property
    def namespace_location(self) -> str:
        return f"{self.warehouse}/{self.namespace}"

    @property
    def location(self) -> str:
        return f"{self.namespace_location}/{self.short_name}"

    def sibling(self, suffix: str) -> Self:
        """Return a table in the same namespace with ``suffix`` appended to its name."""
        return replace(self, short_name=f"{self.short_name}_{suffix}")


@dataclass(frozen=True)
class Layout:
    """Data lake root paths and warehouse namespaces. Every root is a Hadoop-compatible URI.

    ``multiline`` allows line breaks inside quoted fields of the landing files. Spark reads each
    such file in a single task, so leave it off for large source files with one order per line.
    """

    landing: str
    clean: str
    quarantine: str
    warehouse: str
    state: str
    raw_namespace: str = "raw"
    analytics_namespace: str = "analytics"
    multiline: bool = False

    @classmethod
    def under(cls, root: str, **overrides: str | bool) -> Self:
        """Build the standard layout under a single root path."""
        zones = ("landing", "clean", "quarantine", "warehouse", "state")
        return cls(**{zone: f"{root.rstrip('/')}/{zone}" for zone in zones} | overrides)

    def raw_table(self, short_name: str) -> Table:
        return Table(self.raw_namespace, short_name, self.warehouse)

    def model(self, short_name: str) -> Table:
        return Table(self.analytics_namespace, short_name, self.warehouse)

    @property
    def sales(self) -> Table:
        return self.raw_table("sales")

    @property
    def staging(self) -> Table:
        return self.model("stg_sales")

    @property
    def mart(self) -> Table:
        return self.model("fct_daily_store_sales")


def quote_identifier(name: str) -> str:
    """Escape and quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
