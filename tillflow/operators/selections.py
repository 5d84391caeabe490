"""Row selections for jobs that delete or overwrite part of a table."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.joins import join_null_safe


class Selection(Protocol):
    """Splits a table with the required columns in two. Each row is either inside or outside."""

    def inside(self, df: DataFrame) -> DataFrame: ...

    def outside(self, df: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class ConditionSelection:
    """Selects rows for which a condition is true; null counts as false."""

    condition: Column

    def inside(self, df: DataFrame) -> DataFrame:
        return df.filter(self.condition)

    def outside(self, df: DataFrame) -> DataFrame:
        return df.filter(~F.coalesce(self.condition, F.lit(False)))


@dataclass(frozen=True)
class KeySelection:
    """Selects rows that match one of the distinct ``keys`` on all key columns (null-safe)."""

    keys: DataFrame

    def inside(self, df: DataFrame) -> DataFrame:
        return join_null_safe(df, self.keys, self.keys.columns, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        return join_null_safe(df, self.keys, self.keys.columns, "left_anti")


@dataclass(frozen=True)
class UnionSelection:
    """Selects rows that are in either of two selections."""

    first: Selection
    second: Selection

    def inside(self, df: DataFrame) -> DataFrame:
        return self.first.inside(df).unionByName(
            self.second.inside(self.first.outside(df))
        )

    def outside(self, df: DataFrame) -> DataFrame:
        return self.second.outside(self.first.outside(df))
