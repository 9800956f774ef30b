"""A fact table and its dimensions, used as input to reports and audits."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from forecourt.operators.joins import lookup_all
from forecourt.schemas import Dimension


@dataclass(frozen=True)
class StarSchema:
    """The star schema of a live warehouse or a snapshot.

    Surrogate keys are unique within a dimension; business keys may be duplicated.
    """

    fact: DataFrame
    dimensions: Mapping[Dimension, DataFrame]

    def ids(self, dimension: Dimension) -> DataFrame:
        """Select a dimension's surrogate key and business key columns."""
        return self.dimensions[dimension].select(dimension.key, dimension.id)

    def fact_with_ids(self, *dimensions: Dimension) -> DataFrame:
        """Add the given dimensions' business keys to every fact row. Null or unmatched surrogate keys yield null."""
        return lookup_all(
            self.fact, {dimension.key: self.ids(dimension) for dimension in dimensions}
        )

    def fact_with_attributes(self) -> DataFrame:
        """Enrich every fact row with all columns of its dimensions."""
        return lookup_all(
            self.fact,
            {dimension.key: dim_df for dimension, dim_df in self.dimensions.items()},
        )
