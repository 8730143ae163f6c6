"""Declarative definitions of tables and their rules, which operators compile to Spark plans."""

from wardgate.model.checks import Check
from wardgate.model.schema import Field, ForeignKey, Key, Model, Table

__all__ = ["Check", "Field", "ForeignKey", "Key", "Model", "Table"]
