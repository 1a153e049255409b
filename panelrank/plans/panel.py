"""Panel data: each stock's daily prices and quarterly reports, and the feature rows derived from them."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelrank.defaults import HORIZON
from panelrank.functions.names import double_array, quoted
from panelrank.functions.series import forward_return
from panelrank.operators.asof import Derivation, with_latest_report
from panelrank.operators.cleaning import (
    filter_until_date,
    drop_null_keys,
    exclude_benchmark,
    filter_by_symbols,
    find_unmatched_symbols,
)
from panelrank.operators.features import NON_FEATURE_COLUMNS
from panelrank.operators.indicators import (
    Indicators,
    last_row_with_indicators,
    with_indicators,
)
from panelrank.operators.labels import (
    OUTCOME_COLUMNS,
    outcome_is_known,
    outperformed,
    with_returns,
)
from panelrank.operators.snapshots import get_recent_bars, drop_missing_close
from panelrank.operators.versions import deduplicate_bars, deduplicate_reports
from panelrank.sources import financial_folder, price_folder, symbol_files
from panelrank.sources.landed import METRICS

PRICE_COLUMNS = ("close", "volume")


@dataclass(frozen=True)
class DatasetSettings:
    """Settings for deriving features and labels.

    ``report_lag_days`` delays each report to simulate publication lag. ``drop_unknown`` excludes rows whose outcome
    is not yet known from the dataset, instead of labelling them as negatives.
    """

    indicators: Indicators = Indicators()
    horizon: int = HORIZON
    report_lag_days: int = 0
    drop_unknown: bool = False

    def __post_init__(self) -> None:
        if self.horizon < 1:
            raise ValueError(
                f"The horizon must be at least one row, not {self.horizon}"
            )

    @property
    def fixed_columns(self) -> tuple[str, ...]:
        """The dataset's non-metric columns. These names are reserved and cannot be used for metrics."""
        return (*NON_FEATURE_COLUMNS, *PRICE_COLUMNS, *self.indicators.names)


@dataclass(frozen=True)
class Panel:
    """Cleaned inputs in a source-independent form.

    ``prices`` has one ``close, volume`` row per symbol and date, excluding the benchmark. ``reports`` has one row per
    symbol and ``report_date`` with the ``metrics`` and ``descriptions`` columns. Output is limited to the symbols in
    ``covered``: those with any financials, even if all are undated. Depending on the source of ``prices``, ``bars``
    holds the underlying landed versions or ``price_files`` holds the symbols of the source files.

    Each method builds one lazy plan, in which the as-of join, indicators and labels share one shuffle by symbol.
    """

    prices: DataFrame
    reports: DataFrame
    covered: DataFrame
    metrics: Sequence[str]
    descriptions: Sequence[str] = ("sector",)
    settings: DatasetSettings = DatasetSettings()
    vendor_columns: Mapping[str, str] = field(default_factory=dict)
    bars: DataFrame | None = None
    price_files: DataFrame | None = None

    @classmethod
    def from_landed(
        cls,
        bars: DataFrame,
        reports: DataFrame,
        settings: DatasetSettings = DatasetSettings(),
    ) -> "Panel":
        """Build a panel from all versions of the landed bars and standardised reports."""
        return replace(
            cls.from_series(deduplicate_bars(bars), reports, settings),
            bars=exclude_benchmark(bars),
        )

    @classmethod
    def from_series(
        cls, prices: DataFrame, reports: DataFrame, settings: DatasetSettings
    ) -> "Panel":
        """Build a panel from deduplicated price series and landed reports."""
        current_reports = deduplicate_reports(reports, (*METRICS, "sector"))
        return cls(
            exclude_benchmark(prices),
            current_reports,
            reports,
            METRICS,
            settings=settings,
        )

    @classmethod
    def from_folders(
        cls,
        spark: SparkSession,
        prices_dir: str,
        financials_dir: str,
        settings: DatasetSettings = DatasetSettings(),
        strict_dates: bool = False,
        max_metrics: int = financial_folder.MAX_WIDE_METRICS,
    ) -> "Panel":
        """Build a panel from the per-symbol CSV folders, with every metric found in any file header.

        ``vendor_columns`` maps each metric to its column, which keeps the vendor's name unless it collides.
        ``metric_count`` is the number of populated metrics in a report. With ``strict_dates``, malformed dates raise.
        """
        financial_files, price_files = (
            symbol_files.read_files(spark, folder)
            for folder in (financials_dir, prices_dir)
        )
        headers = financial_folder.parse_headers(financial_files)
        metric_columns = financial_folder.discover_metrics(
            headers, settings.fixed_columns, max_metrics
        )
        return cls(
            exclude_benchmark(price_folder.parse_prices(price_files, strict_dates)),
            financial_folder.parse_metrics(
                financial_files, metric_columns, strict_dates
            ),
            symbol_files.list_symbols_from_files(financial_files, financials_dir),
            list(metric_columns.values()),
            ("metric_count", "sector"),
            settings,
            metric_columns,
            price_files=exclude_benchmark(
                symbol_files.list_symbols_from_files(price_files, prices_dir)
            ),
        )

    @property
    def price_features(self) -> list[str]:
        """The features that do not require financials."""
        return [*PRICE_COLUMNS, *self.settings.indicators.names]

    @property
    def features(self) -> list[str]:
        """All features, in dataset column order."""
        return [*PRICE_COLUMNS, *self.metrics, *self.settings.indicators.names]

    def until(self, cutoff: date) -> "Panel":
        """Return the panel without prices dated after ``cutoff``."""
        bars = None if self.bars is None else filter_until_date(self.bars, cutoff)
        return replace(self, prices=filter_until_date(self.prices, cutoff), bars=bars)

    def with_metrics_among(self, metric_names: Collection[str]) -> "Panel":
        """Return the panel pruned to the given metrics, so that the others are neither read nor processed."""
        return replace(
            self, metrics=[name for name in self.metrics if name in metric_names]
        )

    def symbols_without_financials(self) -> DataFrame:
        """Return symbols with prices or a price file but no financials, without parsing files or deduplicating bars."""
        price_rows = (
            self.prices
            if self.bars is None
            else drop_null_keys(self.bars, ["trade_date"])
        )
        return find_unmatched_symbols(
            price_rows if self.price_files is None else self.price_files, self.covered
        )

    def feature_rows(self) -> DataFrame:
        """Return one row per stock and date, with its latest report and indicators."""
        return self._finished(self._with_reports(self.prices, self._with_indicators))

    def rows_with_returns(self) -> DataFrame:
        """Return ``feature_rows`` with ``future_return``, which does not require a benchmark."""
        future_return = forward_return(col("close"), self.settings.horizon)

        def derive(df: DataFrame) -> DataFrame:
            return self._with_indicators(df.withColumn("future_return", future_return))

        return self._finished(
            self._with_reports(self.prices, derive), ["future_return"]
        )

    def labelled_rows(self, benchmark: DataFrame) -> DataFrame:
        """Return ``feature_rows`` with ``outcome_date``, ``future_return``, ``benchmark_return`` and ``label``."""

        def derive(df: DataFrame) -> DataFrame:
            return self._with_indicators(
                with_returns(df, benchmark, self.settings.horizon)
            )

        # Add the label last so that Spark merges the returns window with the first indicator window.
        labelled = self._with_reports(self.prices, derive).withColumn(
            "label", outperformed()
        )
        return self._finished(labelled, OUTCOME_COLUMNS)

    def dataset(self, benchmark: DataFrame) -> DataFrame:
        """Return the training dataset: ``feature_rows`` with ``future_return`` and ``label``."""
        labelled = self.labelled_rows(benchmark)
        filtered = (
            labelled.filter(outcome_is_known())
            if self.settings.drop_unknown
            else labelled
        )
        return filtered.drop("outcome_date", "benchmark_return")

    def snapshot(self) -> DataFrame:
        """Return each stock's latest feature row, unless it has no close. Only that row is joined to the reports."""
        indicators = self.settings.indicators
        prices = (
            self.prices
            if self.bars is None
            else deduplicate_bars(get_recent_bars(self.bars, indicators.reach + 1))
        )
        return self.snapshot_of(last_row_with_indicators(prices, indicators))

    def snapshot_of(self, latest_prices: DataFrame) -> DataFrame:
        """Build the ``snapshot`` from each stock's latest price row with precomputed indicators."""
        return self._finished(self._with_reports(drop_missing_close(latest_prices)))

    def _with_indicators(self, df: DataFrame) -> DataFrame:
        return with_indicators(df, self.settings.indicators)

    def _with_reports(
        self, df: DataFrame, derive: Derivation | None = None
    ) -> DataFrame:
        # There can be hundreds of metrics, so pack them into one array for the windows. ``_finished`` unpacks them.
        metrics_array = double_array(self.metrics).alias("_figures")
        packed_reports = self.reports.select(
            "symbol", "report_date", metrics_array, *self.descriptions
        )
        return with_latest_report(
            df, packed_reports, self.settings.report_lag_days, derive
        )

    def _finished(
        self, df: DataFrame, outcome_columns: Sequence[str] = ()
    ) -> DataFrame:
        return filter_by_symbols(df, self.covered).selectExpr(
            "symbol",
            "trade_date",
            *PRICE_COLUMNS,
            "report_date",
            *(
                f"_figures[{index}] AS {quoted(name)}"
                for index, name in enumerate(self.metrics)
            ),
            *self.descriptions,
            *self.settings.indicators.names,
            *outcome_columns,
        )
