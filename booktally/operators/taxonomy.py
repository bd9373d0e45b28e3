"""The two-level industry hierarchy and its group labels."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Length of the industry code prefix that identifies the group at each level.
CODE_LENGTHS = {"sector": 2, "bizsector": 4}
LEVELS = tuple(CODE_LENGTHS)

# Fallback label for a mapped symbol whose code has no label. Unmapped symbols have no group.
OTHER_LABEL = "Other"

# Upper bound on the number of distinct two- and four-digit codes.
MAX_LABELS = sum(10**length for length in CODE_LENGTHS.values())


def extract_group_code(level: str, code_col: str = "new_industry") -> Column:
    """Return the industry code prefix that identifies the group at ``level``."""
    return F.substring(code_col, 1, CODE_LENGTHS[level])


@dataclass(frozen=True)
class Taxonomy:
    """Labels by level and code. Results are grouped by label, so ``Other`` can span sectors."""

    labels: Mapping[str, Mapping[str, str]]

    @classmethod
    def from_table(cls, industry_labels: DataFrame) -> Taxonomy:
        """Read the labels from a table with ``code``, ``group_level`` and ``group_label``."""
        rows = industry_labels.take(MAX_LABELS + 1)
        if len(rows) > MAX_LABELS:
            raise ValueError(f"A taxonomy has at most {MAX_LABELS} labels.")
        return cls(
            {
                level: {
                    row.code: row.group_label
                    for row in rows
                    if row.group_level == level
                }
                for level in LEVELS
            }
        )

    def label(self, level: str, code_col: str = "new_industry") -> Column:
        """Look up an industry code's group label, using ``Other`` for unknown or null codes."""
        labels_by_code = F.from_json(
            F.lit(json.dumps(dict(self.labels[level]))), "map<string,string>"
        )
        return F.coalesce(
            F.try_element_at(labels_by_code, extract_group_code(level, code_col)),
            F.lit(OTHER_LABEL),
        )

    def groups(self, level: str) -> list[str]:
        """Return all possible labels for ``level``, sorted."""
        return sorted({*self.labels[level].values(), OTHER_LABEL})

    def classify(self, industry: DataFrame) -> DataFrame:
        """Add ``sector_code``, ``bizsector_code``, ``sector`` and ``bizsector`` to mapping rows."""
        codes = {f"{level}_code": extract_group_code(level) for level in LEVELS}
        return industry.withColumns(
            {**codes, **{level: self.label(level) for level in LEVELS}}
        )


# Standard sector and bizsector labels, used when a run does not supply its own.
DEFAULT_TAXONOMY = Taxonomy(
    {
        "sector": {
            "50": "Energy",
            "51": "Materials",
            "52": "Industrials",
            "53": "Consumer Discretionary",
            "54": "Consumer Staples",
            "55": "Financials",
            "56": "Health Care",
            "57": "Information Technology",
            "58": "Communication Services",
            "59": "Utilities",
            "60": "Real Estate",
        },
        "bizsector": {
            "5010": "Oil, Gas & Consumable Fuels",
            "5020": "Renewable Energy",
            "5110": "Chemicals",
            "5120": "Construction Materials",
            "5130": "Containers & Packaging",
            "5210": "Capital Goods",
            "5220": "Commercial & Professional Services",
            "5240": "Transportation",
            "5310": "Automobiles & Components",
            "5320": "Consumer Durables & Apparel",
            "5330": "Consumer Services",
            "5340": "Retailing",
            "5410": "Food, Beverage & Tobacco",
            "5420": "Household & Personal Products",
            "5430": "Food & Staples Retailing",
            "5440": "Industrial Conglomerates",
            "5510": "Financial Services",
            "5530": "Insurance",
            "5550": "Private Equity",
            "5610": "Health Care Equipment & Services",
            "5620": "Pharmaceuticals & Biotechnology",
            "5710": "Technology Hardware & Equipment",
            "5720": "Software & Services",
            "5730": "Financial Technology",
            "5740": "Telecommunications",
            "5910": "Electric Utilities",
            "6010": "Real Estate Investment Trusts (REITs)",
        },
    }
)
