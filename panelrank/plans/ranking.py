"""Rank stocks with a saved model, using the latest data or as of a past date."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    explode,
    get,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from panelrank.defaults import LIST_LENGTH, SECTOR_LIST_LENGTH
from panelrank.functions.dates import days_before, format_date
from panelrank.functions.names import column, feature_name, text_array
from panelrank.functions.numbers import format_score
from panelrank.operators.cleaning import exclude_benchmark, filter_by_symbols
from panelrank.operators.features import (
    Medians,
    align_features,
    impute_medians,
    learn_medians,
)
from panelrank.operators.ordering import top_n_per_group, with_row_number
from panelrank.operators.trees import TreeModel
from panelrank.plans.panel import DatasetSettings, Panel
from panelrank.reporting import log, report, log_row_count, store_report
from panelrank.session import checkpoint
from panelrank.sources import financial_folder, price_folder, symbol_files
from panelrank.sources.stored_table import StoredTable

_MODEL_INPUT_TYPE = "struct<feature: string, feature_value: double, origin: string>"


def ranking_order() -> list[Column]:
    """Return the sort order for all rankings: probability descending, with ties broken by symbol."""
    return [desc("probability"), asc("symbol")]


@dataclass(frozen=True)
class Candidates:
    """One feature row per stock, ready for scoring.

    ``medians`` holds the imputation value for each model feature present in the rows. Model features absent from
    the rows default to 0.
    """

    rows: DataFrame
    model: TreeModel
    medians: Medians

    @classmethod
    def among(
        cls, df: DataFrame, features: Sequence[str], model: TreeModel
    ) -> "Candidates":
        """Create candidates whose nulls are imputed with medians computed from ``df`` itself."""
        checkpointed_df = checkpoint(df)
        return cls(
            checkpointed_df,
            model,
            learn_medians(
                checkpointed_df, [name for name in features if name in model.features]
            ),
        )

    @classmethod
    def newest_of(cls, panel: Panel, model: TreeModel) -> "Candidates":
        """Create candidates from the panel's latest snapshot."""
        panel = panel.with_metrics_among(model.features)
        return cls.among(panel.snapshot(), panel.features, model)

    @classmethod
    def in_folders(
        cls,
        spark: SparkSession,
        prices_dir: str,
        financials_dir: str,
        model: TreeModel,
        settings: DatasetSettings = DatasetSettings(),
        cutoff: date = date.max,
    ) -> "Candidates":
        """Build the snapshot directly from the CSV folders, dropping only malformed lines and values from bad files.

        Only metrics used by the model are kept. A metric counts as present if any candidate's file has a dated line
        and a column for it, even if that column is empty.
        """
        metrics = [
            name
            for name in model.features
            if name == feature_name(name) and name not in settings.fixed_columns
        ]
        files_df = symbol_files.read_files(spark, financials_dir)
        quarters_df = checkpoint(financial_folder.parse_features(files_df, metrics))
        prices_df = exclude_benchmark(price_folder.read_prices(spark, prices_dir))
        panel = Panel(
            prices_df,
            quarters_df,
            symbol_files.list_symbols_from_files(files_df, financials_dir),
            metrics,
            settings=settings,
        )
        snapshot_df = checkpoint(panel.until(cutoff).snapshot())
        metric_names_df = (
            filter_by_symbols(quarters_df, snapshot_df)
            .select(explode("_named").alias("name"))
            .distinct()
        )
        available_features = {
            *panel.price_features,
            *(row.name for row in metric_names_df.collect()),
        }
        return cls(
            snapshot_df,
            model,
            learn_medians(
                snapshot_df,
                [name for name in model.features if name in available_features],
            ),
        )

    def with_training_medians(self) -> "Candidates":
        """Return a copy that imputes nulls with the model's training medians."""
        training_medians = self.model.training_medians()
        return replace(
            self, medians={name: training_medians[name] for name in self.medians}
        )

    def values(self) -> list[Column]:
        """Return the imputed feature columns in the order the model expects."""
        return align_features(impute_medians(self.medians), self.model.features)

    def scored(self) -> DataFrame:
        """Return the rows with their predicted ``probability``."""
        return self.rows.withColumn(
            "probability", self.model.probability(impute_medians(self.medians))
        )

    def model_inputs(self) -> DataFrame:
        """Return the exact model inputs as ``symbol, feature, feature_value, origin``.

        ``origin`` is 'own' for an observed value, 'median' for an imputed one, 'missing' if the feature is null for
        every candidate, or 'absent' if the feature is not in the data.
        """

        def origin_expr(name: str) -> Column:
            if name not in self.medians:
                return lit("absent")
            fallback_origin = "missing" if self.medians[name] is None else "median"
            return when(column(name).isNotNull(), "own").otherwise(fallback_origin)

        features = self.model.features
        input_structs = [
            struct(lit(name), value, origin_expr(name))
            for name, value in zip(features, self.values())
        ]
        input_array = array(
            *(entry.cast(_MODEL_INPUT_TYPE) for entry in input_structs)
        ).cast(f"array<{_MODEL_INPUT_TYPE}>")
        return self.rows.select("symbol", inline(input_array))

    def explain_picks(self, top_k: int = LIST_LENGTH) -> DataFrame:
        """Compute each model feature's ``effect`` on the probability of each pick.

        The effect is the actual probability minus the probability with only that feature set to its baseline. The
        baseline (``typical_value``) is the median over all candidates, which median imputation leaves unchanged.
        """
        features = self.model.features
        baseline_values = lit([self.medians.get(name, 0.0) for name in features]).cast(
            "array<double>"
        )
        picks_df = select_top_k(self.scored(), top_k).select(
            "rank",
            "symbol",
            "probability",
            array(*self.values()).cast("array<double>").alias("values"),
        )
        ablations_df = picks_df.select(
            "*", posexplode(baseline_values).alias("replaced", "typical_value")
        )
        ablated_values = {
            name: when(col("replaced") == position, col("typical_value")).otherwise(
                get("values", position)
            )
            for position, name in enumerate(features)
        }
        return ablations_df.select(
            "rank",
            "symbol",
            get(text_array(features), "replaced").alias("feature"),
            get("values", "replaced").alias("feature_value"),
            "typical_value",
            (col("probability") - self.model.probability(ablated_values)).alias(
                "effect"
            ),
        )


def select_top_k(
    scored_df: DataFrame, top_k: int = LIST_LENGTH, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``top_k`` highest-scoring rows with their ``rank``, per group if ``group_cols`` is given."""
    if not group_cols:
        scored_df = scored_df.orderBy(*ranking_order()).limit(top_k)
    return top_n_per_group(scored_df, group_cols, ranking_order(), top_k)


def rank_all(scored_df: DataFrame, top_k: int = LIST_LENGTH) -> DataFrame:
    """Add a ``rank`` to every row and flag the first ``top_k`` as ``picked``."""
    ranked_df = with_row_number(scored_df, [], ranking_order(), "rank")
    return ranked_df.withColumns(
        {"rank": col("rank").cast("int"), "picked": col("rank") <= top_k}
    )


def format_picks(picks_df: DataFrame) -> DataFrame:
    """Format picks for display: sorted by rank, with ISO dates and probabilities to four decimals."""
    return picks_df.orderBy("rank").select(
        "rank",
        "symbol",
        format_date(col("trade_date")).alias("trade_date"),
        format_score(col("probability")).alias("probability"),
    )


def listed(
    candidates: Candidates, top_k: int = LIST_LENGTH, title: str = "Top picks"
) -> DataFrame:
    """Score the candidates, report the top picks and return them as ``rank, symbol, trade_date, probability``."""
    picks_df = select_top_k(
        candidates.scored().select("symbol", "trade_date", "probability"), top_k
    )
    if absent_features := [
        name for name in candidates.model.features if name not in candidates.medians
    ]:
        log.info(
            "Model features that the data lacks, taken as 0: %s",
            ", ".join(absent_features),
        )
    log_row_count("Symbols scored", candidates.rows)
    report(title, format_picks(picks_df), top_k)
    return picks_df.select("rank", "symbol", "trade_date", "probability")


def select_picks_as_of(
    candidates: Candidates,
    cutoff: date,
    dates_table: StoredTable,
    top_k: int = LIST_LENGTH,
) -> DataFrame:
    """Run ``listed`` on historical candidates, adding the age in days of each pick's row at ``cutoff``.

    Every candidate's trade date is written to ``dates_table``.
    """
    store_report(
        "Date used for each candidate",
        candidates.rows.select("symbol", "trade_date"),
        dates_table,
    )
    return listed(candidates, top_k, f"Top picks as of {cutoff}").select(
        "rank",
        "symbol",
        lit(cutoff).alias("as_of"),
        "trade_date",
        days_before(col("trade_date"), cutoff).alias("days_before"),
        "probability",
    )


def rank_latest(panel: Panel, model: TreeModel, top_k: int = LIST_LENGTH) -> DataFrame:
    """Return the stocks most likely to beat the benchmark, using each stock's latest row even if it is stale."""
    return listed(Candidates.newest_of(panel, model), top_k)


def rank_as_of(
    panel: Panel,
    model: TreeModel,
    cutoff: date,
    dates_table: StoredTable,
    top_k: int = LIST_LENGTH,
) -> DataFrame:
    """Run ``select_picks_as_of`` on the prices and reports dated up to ``cutoff``."""
    return select_picks_as_of(
        Candidates.newest_of(panel.until(cutoff), model), cutoff, dates_table, top_k
    )


def rank_sectors(
    panel: Panel, model: TreeModel, top_k: int = SECTOR_LIST_LENGTH
) -> DataFrame:
    """Return the current top stocks per sector with their overall rank. Null sectors form their own group."""
    scored_df = checkpoint(
        Candidates.newest_of(panel, model)
        .scored()
        .select("sector", "symbol", "probability")
    )
    ranked_df = with_row_number(
        scored_df, [], ranking_order(), "overall_rank", group_rows=scored_df.count()
    )
    sector_sizes_df = scored_df.groupBy(col("sector").alias("counted")).agg(
        count("*").alias("sector_size")
    )
    picks_df = top_n_per_group(
        ranked_df, ["sector"], ranking_order(), top_k, "sector_rank"
    )
    return picks_df.join(
        sector_sizes_df, col("sector").eqNullSafe(col("counted"))
    ).select(
        "sector",
        "sector_rank",
        "symbol",
        col("overall_rank").cast("int"),
        "probability",
        "sector_size",
    )
