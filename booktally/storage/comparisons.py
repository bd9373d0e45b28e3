"""Storage for comparison results: CSV with headers, and nested JSON for the matrices."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from booktally import filesystem
from booktally.functions.numbers import finite_or_null
from booktally.functions.statistics import correlation_strength
from booktally.operators import comparison, matrices
from booktally.operators.comparison import MEMBER_KEY, SCOPE_KEY
from booktally.reports.comparison_facts import ComparisonResults
from booktally.scaling.execution import run_concurrently, materialize
from booktally.scope import Periods
from booktally.storage.folders import ComparisonTable, PeriodTable
from booktally.storage.keyed import KeyedTable

_MEMBER_SCHEMA = "comparison_id bigint, simulation string, list_order int"
COMPARISON_SCHEMAS = {
    "totals": f"{_MEMBER_SCHEMA}, total_pnl double",
    "risk_metrics": (
        f"{_MEMBER_SCHEMA}, trading_days bigint, avg_daily_return double, volatility double, "
        "sharpe_ratio double, max_drawdown double, win_rate double"
    ),
    "correlations": (
        "comparison_id bigint, simulation_a string, simulation_b string, list_order_a int, "
        "list_order_b int, pair_label string, common_days bigint, correlation double"
    ),
    "baseline_differences": "comparison_id bigint, metric string, metric_value double",
    "matrices": (
        "comparison_id bigint, group_level string, metric string, "
        "matrix map<string,map<string,double>>"
    ),
}
# A null ``fingerprint`` marks an overwrite in progress; ``leader`` still holds the previous value.
_LEDGER_SCHEMA = "comparison_id bigint, period string, fingerprint bigint, leader string, best_pnl double"


class PackedComparisonStore:
    """Stores all comparisons in one keyed table, upserted by comparison and period."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.path = path
        self.keyed = KeyedTable(spark, path, f"{schema}, period string", SCOPE_KEY)

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self.keyed.exists()

    def read(self, scope: DataFrame | Periods | None = None) -> DataFrame:
        """Read the stored rows with their ``period``, optionally filtered to ``scope``."""
        df = self.keyed.read()
        if isinstance(scope, DataFrame):
            join_keys = [name for name in SCOPE_KEY if name in scope.columns]
            return df.join(scope.select(join_keys), join_keys, "left_semi").select(
                df.columns
            )
        return df if scope is None else df.where(scope.covers(F.col("period")))

    def replace(self, df: DataFrame, scope: DataFrame) -> None:
        """Replace all rows in ``scope`` with ``df``, without modifying existing files."""
        self.keyed.upsert(df, keys=scope)


class ComparisonStore:
    """Stores the comparison tables under one ``root``, each partitioned by period.

    A period's partition holds all comparisons of a run, so use a separate root for each set of
    comparisons. This class can also read tables written by ``TrackedComparisonStore``.
    """

    _table_type = PeriodTable

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> PeriodTable | PackedComparisonStore:
        """Return the named table. ``matrices`` has one JSON line per group of each matrix."""
        file_format = "json" if name == "matrices" else "csv"
        location = f"{self.root}/{name}"
        schema = COMPARISON_SCHEMAS[name]
        if self._is_packed():
            return PackedComparisonStore(self.spark, f"{location}.packed", schema)
        return self._table_type(self.spark, location, schema, file_format)

    def missing(self) -> list[str]:
        """Return the names of the tables that don't exist. Reading one returns no rows."""
        return [name for name in COMPARISON_SCHEMAS if not self.table(name).exists()]

    def replace(self, results: ComparisonResults, scope: Periods | DataFrame) -> None:
        """Overwrite the results in ``scope``, leaving everything outside it untouched."""
        self._check_layout()
        differences = comparison.baseline_differences(results.standings)
        tables = {
            "totals": results.standings,
            "risk_metrics": results.standings,
            "correlations": results.correlations,
            "baseline_differences": comparison.build_baseline_metrics(differences),
            "matrices": matrices.nested(results.cells),
        }
        run_concurrently(
            self.spark,
            *(
                partial(self.table(name).replace, df, scope)
                for name, df in tables.items()
            ),
        )

    def standings(self, periods: Periods | None = None) -> DataFrame:
        """Read each comparison member's total P&L and risk metrics."""
        totals, risk_metrics = (
            self.table(name).read(periods) for name in ("totals", "risk_metrics")
        )
        return totals.join(risk_metrics, MEMBER_KEY, "full")

    def correlations(self, periods: Periods | None = None) -> DataFrame:
        """Read the correlations and add their ``strength``. Non-finite values become null."""
        return (
            self.table("correlations")
            .read(periods)
            .withColumn("correlation", finite_or_null("correlation"))
            .withColumn("strength", correlation_strength("correlation"))
        )

    def cells(self, periods: Periods | None = None) -> DataFrame:
        """Read the matrices, flattened to one row per cell."""
        return matrices.flattened(self.table("matrices").read(periods))

    def load(self, periods: Periods | None = None) -> ComparisonResults:
        """Load the results for ``periods``, materialized so that they are parsed only once."""

        def read_and_materialize(
            reader: Callable[[Periods | None], DataFrame],
        ) -> DataFrame:
            return materialize(reader(periods))

        tasks = [
            partial(read_and_materialize, reader)
            for reader in (self.standings, self.correlations, self.cells)
        ]
        return ComparisonResults(*run_concurrently(self.spark, *tasks))

    def _is_packed(self) -> bool:
        return self._holds("packed")

    def _holds(self, *extensions: str) -> bool:
        table_dirs = {
            f"{name}.{extension}"
            for name in COMPARISON_SCHEMAS
            for extension in extensions
        }
        return not table_dirs.isdisjoint(filesystem.children(self.spark, self.root))

    def _check_layout(self) -> None:
        if filesystem.exists(self.spark, f"{self.root}/ledger"):
            raise ValueError(
                f"The comparisons in {self.root} are tracked; update them instead."
            )


class TrackedComparisonStore(ComparisonStore):
    """A comparison store partitioned by period and comparison, so each is replaced independently.

    A scope is a DataFrame of ``comparison_id`` and ``period``. For each pair, the ``ledger``
    records a fingerprint of its inputs and the P&L leader in its stored totals.

    This layout writes five files per pair. ``packed`` stores everything in a few large files
    instead, which only ``KeyedTable`` reads correctly. Existing tables keep their layout regardless
    of ``packed``.
    """

    _table_type = ComparisonTable

    def __init__(self, spark: SparkSession, root: str, packed: bool = False):
        super().__init__(spark, root)
        self._packed = self._holds("packed") or (
            packed and not self._holds("csv", "json")
        )
        self.ledger = KeyedTable(spark, f"{root}/ledger", _LEDGER_SCHEMA, SCOPE_KEY)
        self._check_layout()

    def _is_packed(self) -> bool:
        return self._packed

    def _check_layout(self) -> None:
        if not self.ledger.exists() and len(self.missing()) < len(COMPARISON_SCHEMAS):
            raise ValueError(
                f"The comparisons in {self.root} share folders; use a new location."
            )
