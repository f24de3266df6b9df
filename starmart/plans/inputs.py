"""Staged inputs and shared intermediate models for the jobs over one folder.

Each property is a lazy DataFrame, built once per ``Warehouse`` object, so a
job that needs the fact, the calendar and staged sessions composes them into
one plan and Catalyst prunes what the job does not read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import dimensions as dims
from starmart.operators import hierarchy
from starmart.operators.facts import interaction_fact
from starmart.operators.staging import STAGERS
from starmart.session import configure
from starmart.sources.tables import read_table


class Warehouse:
    """Raw tables of one folder, staged, plus the marts built from them."""

    def __init__(self, spark: SparkSession, base_dir: str | None = None, raw_tables: dict | None = None):
        """Read raw tables from ``base_dir``, or take them ready-made from ``raw_tables``."""
        self.spark = configure(spark)
        self.base_dir = base_dir
        self.raw_tables = raw_tables

    def raw(self, name: str) -> DataFrame:
        if self.raw_tables is not None:
            return self.raw_tables[name]
        return read_table(self.spark, self.base_dir, name)

    def staged(self, name: str) -> DataFrame:
        return STAGERS[name](self.raw(name))

    @cached_property
    def users(self) -> DataFrame:
        return self.staged("users")

    @cached_property
    def content(self) -> DataFrame:
        return self.staged("content")

    @cached_property
    def sessions(self) -> DataFrame:
        return self.staged("sessions")

    @cached_property
    def events(self) -> DataFrame:
        return self.staged("user_content_events")

    @cached_property
    def categories(self) -> DataFrame:
        return self.staged("categories")

    @cached_property
    def tags(self) -> DataFrame:
        return self.staged("content_category")

    @cached_property
    def profile_updates(self) -> DataFrame:
        return self.raw("user_profile_updates")

    @cached_property
    def fact(self) -> DataFrame:
        return interaction_fact(self.events)

    @cached_property
    def date_dim(self) -> DataFrame:
        return dims.date_dim(self.events, self.sessions)

    @cached_property
    def category_dim(self) -> DataFrame:
        return dims.category_dim(self.categories)

    @cached_property
    def closure(self) -> DataFrame:
        return hierarchy.category_closure(self.category_dim)

    @cached_property
    def rollup(self) -> DataFrame:
        return hierarchy.content_category_rollup(self.tags, self.closure, self.categories)
