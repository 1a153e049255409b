"""Update a stored dataset incrementally, recomputing only the rows that newly landed data may affect."""

from dataclasses import asdict, dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_add, least, lit, when

from panelrank.operators.cleaning import (
    distinct_symbols,
    drop_null_keys,
    stack_by_name,
    find_unmatched_symbols,
)
from panelrank.operators.labels import (
    benchmark_returns,
    outcome_is_known,
    with_benchmark_returns,
)
from panelrank.operators.stretches import Stretch
from panelrank.operators.versions import (
    BAR_KEY,
    deduplicate_bars,
    deduplicate_benchmark,
)
from panelrank.plans.dataset import build_dataset
from panelrank.plans.panel import DatasetSettings, Panel
from panelrank.reporting import log
from panelrank.session import broadcast_if_small
from panelrank.sources.landed import LandedTables
from panelrank.sources.stored_table import StoredTable

# Each input's id column, which increases in ingestion order.
ID_COLUMNS = {"bars": "bar_id", "reports": "report_id", "benchmark_bars": "bar_id"}


@dataclass(frozen=True)
class DatasetInputs:
    """The landed input tables, including every version of each record."""

    bars: DataFrame
    reports: DataFrame
    benchmark_bars: DataFrame

    @classmethod
    def read(cls, landed: LandedTables) -> "DatasetInputs":
        return cls(
            *map(landed.read, ("daily_bars", "quarterly_reports", "benchmark_bars"))
        )

    def fetched_before(self, cutoff: datetime) -> "DatasetInputs":
        """Return the inputs fetched before ``cutoff``, given in UTC."""
        is_before_cutoff = col("fetched_at") < _timestamp_literal(cutoff.isoformat())
        return DatasetInputs(
            **{name: df.filter(is_before_cutoff) for name, df in vars(self).items()}
        )

    def high_water_marks(self) -> dict[str, dict]:
        """Return the latest fetch time and highest id of each non-empty input."""
        tagged_inputs = (
            df.select(
                lit(name).alias("input"),
                "fetched_at",
                col(ID_COLUMNS[name]).alias("id"),
            )
            for name, df in vars(self).items()
        )
        watermarks = (
            stack_by_name(*tagged_inputs)
            .groupBy("input")
            .agg(F.max("fetched_at").cast("string"), F.max("id"))
        )
        return {
            name: {"fetched_at": fetched_at, "id": last_id}
            for name, fetched_at, last_id in watermarks.collect()
        }

    def split_at(
        self, watermarks: dict[str, dict]
    ) -> tuple["DatasetInputs", "DatasetInputs"]:
        """Split the inputs at the watermarks into processed and new rows. The id check catches late-arriving rows."""

        def is_processed(name: str) -> Column:
            if name not in watermarks:
                return lit(False)
            fetched_by_watermark = col("fetched_at") <= _timestamp_literal(
                watermarks[name]["fetched_at"]
            )
            return fetched_by_watermark & (
                col(ID_COLUMNS[name]) <= watermarks[name]["id"]
            )

        processed = {
            name: df.filter(is_processed(name)) for name, df in vars(self).items()
        }
        new = {name: df.filter(~is_processed(name)) for name, df in vars(self).items()}
        return DatasetInputs(**processed), DatasetInputs(**new)


def update_dataset(
    inputs: DatasetInputs,
    table: StoredTable,
    settings: DatasetSettings = DatasetSettings(),
) -> DataFrame:
    """Update the stored dataset to match a full build from ``inputs``, and return it.

    The watermarks are stored in the table's notes and committed together with the rows, so the update is idempotent
    and safe to rerun after an interruption. A table without this metadata, or built with different settings, is fully
    rebuilt.
    """
    stored_metadata = table.notes() if table.exists() else {}
    metadata = {
        "current_through": inputs.high_water_marks(),
        "settings": repr(asdict(settings)),
    }
    log.info("Making the dataset current through %s", metadata["current_through"])
    if stored_metadata.get("settings") != metadata["settings"]:
        panel = Panel.from_landed(inputs.bars, inputs.reports, settings)
        return build_dataset(
            panel, deduplicate_benchmark(inputs.benchmark_bars), table, notes=metadata
        )
    if stored_metadata != metadata:
        delete_condition = ~outcome_is_known() if settings.drop_unknown else None
        table.upsert(
            _recompute_affected_rows(
                inputs, stored_metadata["current_through"], settings
            ),
            BAR_KEY,
            delete_condition,
            metadata,
        )
    return table.read()


def _recompute_affected_rows(
    inputs: DatasetInputs, watermarks: dict[str, dict], settings: DatasetSettings
) -> DataFrame:
    """Recompute the labelled rows that data past the watermarks may affect.

    Window functions run only on the changed tail of each series, plus the preceding horizon and lookback rows.
    """
    (processed, new), horizon = inputs.split_at(watermarks), settings.horizon
    benchmark = deduplicate_benchmark(inputs.benchmark_bars)
    trade_date = col("trade_date")
    benchmark_from = lit(
        _find_first_benchmark_change(
            processed.benchmark_bars, inputs.benchmark_bars, horizon
        )
    ).cast("date")
    stale_symbols = broadcast_if_small(
        _find_stale_symbols(
            processed, new, inputs.bars.filter(trade_date >= benchmark_from)
        )
    )

    def load_series(date_range: Stretch) -> DataFrame:
        return with_benchmark_returns(
            deduplicate_bars(date_range.of(inputs.bars), ["close"]),
            benchmark,
            [horizon],
        )

    # Anchor rows must precede the first benchmark change, so the search starts at most about one horizon after it.
    start_date = least(
        "bars_from", "reports_from", date_add(benchmark_from, horizon * 7 // 5)
    )
    has_observed_values = (
        col("close").isNotNull() & col(f"benchmark_{horizon}").isNotNull()
    )
    is_anchor = has_observed_values & coalesce(trade_date < benchmark_from, lit(True))
    changed_range = Stretch.starting(
        stale_symbols.select("symbol", when(~col("is_new"), start_date).alias("since"))
    )
    input_range = changed_range.with_lookback(
        load_series, is_anchor, settings.indicators.reach, beyond_rows=horizon
    )

    panel = Panel.from_landed(
        input_range.of(inputs.bars),
        input_range.of_its_symbols(inputs.reports),
        settings,
    )
    is_affected = (
        col("is_new")
        | (trade_date >= least("reports_from", benchmark_from))
        | _depends_on_date(col("bars_from"))
    )
    return (
        panel.labelled_rows(benchmark).join(stale_symbols, "symbol").filter(is_affected)
    )


def _find_stale_symbols(
    processed: DatasetInputs, new: DatasetInputs, benchmark_affected_bars: DataFrame
) -> DataFrame:
    """Return the symbols to recompute, with the earliest dates of their new bars and reports.

    A symbol receiving its first financials is flagged ``is_new`` and needs a full backfill.
    """
    changes = stack_by_name(
        new.bars.select("symbol", col("trade_date").alias("bars_from")),
        new.reports.select("symbol", col("report_date").alias("reports_from")),
        find_unmatched_symbols(new.reports, processed.reports).withColumn(
            "is_new", lit(True)
        ),
        distinct_symbols(benchmark_affected_bars),
    )
    min_dates = (F.min(name).alias(name) for name in ("bars_from", "reports_from"))
    return (
        drop_null_keys(changes, ["symbol"])
        .groupBy("symbol")
        .agg(*min_dates, (count("is_new") > 0).alias("is_new"))
    )


def _find_first_benchmark_change(
    old_bars: DataFrame, new_bars: DataFrame, horizon: int
) -> date | None:
    old, new = (
        benchmark_returns(deduplicate_benchmark(bars), [horizon]).dropna()
        for bars in (old_bars, new_bars)
    )
    symmetric_diff = (
        old.unionByName(new).groupBy(*old.columns).count().filter(col("count") == 1)
    )
    return symmetric_diff.agg(F.min("trade_date")).first()[0]


def _depends_on_date(change_date: Column) -> Column:
    """Check whether a row's horizon reaches ``change_date``, since it depends on its symbol's bars up to that point."""
    return change_date.isNotNull() & coalesce(
        col("outcome_date") >= change_date, lit(True)
    )


def _timestamp_literal(text: str) -> Column:
    return lit(text).cast("timestamp_ntz")
