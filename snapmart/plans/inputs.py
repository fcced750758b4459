"""The feed's input tables under one folder, and the layers derived from them in one batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from snapmart.operators import cleanse, star
from snapmart.sources import feed
from snapmart.spec import DEFAULT_SPEC, FeedSpec


@dataclass
class FeedInputs:
    """Lazy access to the tables of a feed folder and its one-batch layers.

    Nothing is computed until an action runs; each property builds a fresh plan
    that Catalyst optimises as a whole.
    """

    spark: SparkSession
    base: str
    spec: FeedSpec = DEFAULT_SPEC

    @property
    def raw(self) -> DataFrame:
        return feed.raw_reports(self.spark, self.base)

    @property
    def aliases(self) -> DataFrame:
        return feed.country_aliases(self.spark, self.base)

    @property
    def excluded(self) -> DataFrame:
        return feed.excluded_entities(self.spark, self.base)

    @property
    def landing_files(self) -> DataFrame:
        return feed.landing_files(self.spark, self.base)

    @property
    def landing_lines(self) -> DataFrame:
        return feed.landing_lines(self.spark, self.base)

    def annotated(self, raw: DataFrame | None = None) -> DataFrame:
        return cleanse.annotate_rows(self.raw if raw is None else raw, self.aliases, self.excluded, self.spec)

    def prepared(self, raw: DataFrame | None = None) -> DataFrame:
        return cleanse.prepare_rows(self.raw if raw is None else raw, self.aliases, self.excluded, self.spec)

    def clean(self, raw: DataFrame | None = None) -> DataFrame:
        """Clean rows of all (or the given) landed rows, with the merge columns."""
        return cleanse.dedup_keep_last(self.prepared(raw))

    def facts(self, raw: DataFrame | None = None) -> DataFrame:
        """Fact rows with natural keys over the clean rows."""
        return star.fact_rows(self.clean(raw), self.spec)
