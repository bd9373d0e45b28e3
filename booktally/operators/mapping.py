"""Join positions to the industry mapping.

Symbols must match exactly, and null keys never match. A position is counted once per mapping row
for its symbol. Aggregations use a ``weight`` column instead of duplicated rows, so a symbol with
many mapping rows cannot cause a join explosion.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booktally.functions.numbers import as_column, exposure
from booktally.operators.taxonomy import LEVELS, Taxonomy
from booktally.scaling.joins import dimension_join
from booktally.scaling.sizes import fits_as_dimension


def apply_row_weight(value: Column | str) -> Column:
    """Multiply a value by the row's ``weight``."""
    return as_column(value) * F.col("weight")


def match_symbols(
    df: DataFrame,
    industry: DataFrame,
    columns: Sequence[Column | str] = (),
    keep_unmatched: bool = False,
) -> DataFrame:
    """Join on ``rsymbol`` to add ``matched``, ``weight`` and the given mapping ``columns``.

    Each input row yields one row per distinct value of ``columns``. With ``keep_unmatched``,
    unmatched rows have nulls in those columns and a weight of 1.
    """
    weights = industry.groupBy(F.col("symbol").alias("rsymbol"), *columns).agg(
        F.count("*").alias("weight")
    )
    return _join_on_symbol(
        df, weights, "left" if keep_unmatched else "inner"
    ).withColumns(
        {
            "matched": F.col("weight").isNotNull(),
            "weight": F.coalesce("weight", F.lit(1)),
        }
    )


def explode_levels(df: DataFrame) -> DataFrame:
    """Unpivot ``sector`` and ``bizsector`` into two rows with ``group_level`` and ``group_label``."""
    id_cols = [name for name in df.columns if name not in LEVELS]
    level_structs = (
        F.struct(F.lit(level).alias("group_level"), F.col(level).alias("group_label"))
        for level in LEVELS
    )
    # Unlike ``unpivot``, ``inline`` preserves Spark's partitioning information.
    return df.select(*id_cols, F.inline(F.array(*level_structs)))


@dataclass(frozen=True)
class IndustryMapping:
    """A symbol-to-industry-code mapping and the taxonomy that labels those codes."""

    industry: DataFrame
    taxonomy: Taxonomy

    def classified(self) -> DataFrame:
        """Return the mapping rows with their codes and labels at both levels."""
        return self.taxonomy.classify(self.industry)

    def enrich(self, positions: DataFrame) -> DataFrame:
        """Left join positions to the mapping, adding all its columns and signed ``exposure``.

        Returns one row per position and matching mapping row. An unmatched position appears once,
        with nulls in the mapping columns.
        """
        # Add codes and labels after the join to keep the lookup table narrow.
        joined = _join_on_symbol(positions, self._by_symbol(), "left")
        is_matched = F.col("symbol").isNotNull()
        label_cols = {
            level: F.when(is_matched, self.taxonomy.label(level)) for level in LEVELS
        }
        return self.taxonomy.classify(joined).withColumns(
            {**label_cols, "exposure": exposure()}
        )

    def enriches_in_place(self) -> bool:
        """Return whether ``enrich`` can run without shuffling the positions."""
        return fits_as_dimension(self._by_symbol())

    def tag(
        self,
        df: DataFrame,
        levels: Sequence[str] = LEVELS,
        keep_unmatched: bool = False,
    ) -> DataFrame:
        """Join to the mapping, adding ``weight`` and a label column for each of ``levels``."""
        label_cols = [self.taxonomy.label(level).alias(level) for level in levels]
        return match_symbols(df, self.industry, label_cols, keep_unmatched)

    def aggregate_by_group(
        self, df: DataFrame, extra_keys: Sequence[Column | str], aggs: Sequence[Column]
    ) -> DataFrame:
        """Compute ``aggs`` over matched rows by simulation, group (both levels) and ``extra_keys``.

        A row contributes once to each of its groups, with a ``weight``. Level and label are encoded
        as an integer key until after the aggregation, which is much faster to hash and shuffle.
        """
        groups = [
            {"group_level": level, "group_label": label}
            for level in LEVELS
            for label in self.taxonomy.groups(level)
        ]
        group_lookup = F.from_json(
            F.lit(json.dumps(groups)),
            "array<struct<group_level:string,group_label:string>>",
        )
        group_index = F.array_position(
            group_lookup, F.struct("group_level", "group_label")
        ).cast("int")
        aggregated = (
            match_symbols(
                df, explode_levels(self.classified()), [group_index.alias("group_no")]
            )
            .groupBy("simulation", "group_no", *extra_keys)
            .agg(*aggs)
        )
        return aggregated.withColumn(
            "group", F.element_at(group_lookup, F.col("group_no"))
        ).select(
            "simulation", "group.*", *aggregated.drop("simulation", "group_no").columns
        )

    def _by_symbol(self) -> DataFrame:
        return self.industry.withColumn("rsymbol", F.col("symbol"))


def _join_on_symbol(df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    spread_by = [name for name in ("simulation", "trade_date") if name in df.columns]
    return dimension_join(df, lookup, ["rsymbol"], how, spread_by=spread_by)
