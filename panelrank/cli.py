"""The command line: one subcommand per job."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelrank import defaults
from panelrank.functions.dates import cutoff_date
from panelrank.operators.boosting import Boosting
from panelrank.operators.indicators import Indicators
from panelrank.plans import (
    audit,
    ingest,
    portfolio,
    quality,
    ranking,
    stores,
    studies,
    training,
)
from panelrank.plans.dataset import build_dataset, read_dataset
from panelrank.plans.incremental import DatasetInputs, update_dataset
from panelrank.plans.panel import DatasetSettings, Panel
from panelrank.plans.ranking import Candidates
from panelrank.plans.refresh import Refresh
from panelrank.queries import all_queries, inputs
from panelrank.reporting import log, report, get_report_table
from panelrank.session import start_session
from panelrank.sources import financial_folder, price_folder
from panelrank.sources.landed import METRICS, LandedTables, read_universe_csv
from panelrank.sources.model_store import load_model
from panelrank.sources.stored_table import StoredTable
from panelrank.streaming import feed, financials, prices
from panelrank.streaming.job import StreamingJob

Option = tuple[str, dict]


def option(name: str, purpose: str, **settings) -> Option:
    """The arguments of one ``add_argument`` call."""
    return name, {
        "help": purpose + (" (default: %(default)s)" if "default" in settings else ""),
        **settings,
    }


def required(*options: Option) -> list[Option]:
    """The same options, but no longer optional."""
    return [(name, settings | {"required": True}) for name, settings in options]


LANDED = option("--landed", "folder of the landed Parquet tables")
PRICES = option("--prices", "folder of per-symbol price CSVs")
BENCHMARK = option("--benchmark", "folder of the benchmark's CSV")
FINANCIALS = option("--financials", "folder of per-symbol financial CSVs")
DATASET = option("--dataset", "folder of the stored dataset")
MODEL = option("--model", "path of the saved model")
HOME = option("--home", "folder for everything that the job stores")
OUTPUT = option("--output", "folder in which to publish the result")
UNIVERSE = option(
    "--universe", "CSV with a Symbol column, instead of the landed constituents"
)
START = option(
    "--start",
    "first day of history",
    type=date.fromisoformat,
    default=defaults.HISTORY_START,
)
TODAY = option("--today", "today's date", type=date.fromisoformat, default=date.today())
DAYS_BACK = option(
    "--days-back",
    "days between the cutoff and today",
    type=int,
    default=defaults.BACKTEST_DAYS,
)
LENGTH = option(
    "--length", "stocks on the list", type=int, default=defaults.LIST_LENGTH
)
KEEP_BENCHMARK = option(
    "--keep-benchmark", "leave the stored benchmark untouched", action="store_true"
)
TRAINING_MEDIANS = option(
    "--training-medians", "fill gaps with the model's own medians", action="store_true"
)
MAX_METRICS = option(
    "--max-metrics",
    "most columns of metrics",
    type=int,
    default=financial_folder.MAX_WIDE_METRICS,
)
ROW_OPTIONS = [
    option(
        "--lookbacks",
        "rows per return and average",
        type=int,
        nargs="+",
        default=defaults.LOOKBACKS,
    ),
    option(
        "--volatility-rows",
        "returns per volatility",
        type=int,
        default=defaults.VOLATILITY_ROWS,
    ),
    option(
        "--no-padding", "do not bridge missing closes in returns", action="store_true"
    ),
    option("--horizon", "rows until the outcome", type=int, default=defaults.HORIZON),
    option("--report-lag-days", "days until a report counts", type=int, default=0),
    option(
        "--drop-unknown", "leave out rows whose outcome is unknown", action="store_true"
    ),
]
FIT_OPTIONS = [
    option(
        "--rounds",
        "boosting rounds; studies of several models default to fewer",
        type=int,
    ),
    option("--max-depth", "depth of a tree", type=int, default=Boosting.max_depth),
    option(
        "--learning-rate",
        "weight of a tree",
        type=float,
        default=Boosting.learning_rate,
    ),
    option(
        "--row-share",
        "share of rows that a tree learns from",
        type=float,
        default=Boosting.row_share,
    ),
    option(
        "--feature-share",
        "share of features that a split may use",
        type=float,
        default=Boosting.feature_share,
    ),
    option(
        "--max-bins",
        "most bins per feature in a step",
        type=int,
        default=Boosting.max_bins,
    ),
    option(
        "--trees-per-step",
        "trees grown from the same gradients",
        type=int,
        default=Boosting.trees_per_step,
    ),
    option(
        "--seed", "seed of row and feature sampling", type=int, default=Boosting.seed
    ),
    option(
        "--train-share",
        "share of rows that train",
        type=float,
        default=defaults.TRAIN_SHARE,
    ),
    option(
        "--max-missing",
        "share of gaps at which a feature goes",
        type=float,
        default=defaults.MAX_MISSING_RATIO,
    ),
    option("--approx-medians", "estimate the medians in one pass", action="store_true"),
]


def ingest_prices(spark: SparkSession, args: Namespace) -> None:
    """Write or refresh the price folder from the landed bars."""
    bars = inputs.landed(spark, args.landed, "daily_bars")
    _publish(
        ingest.ingest_prices(
            bars, _load_universe(spark, args), args.prices, args.start
        ).per_symbol,
        args,
    )


def ingest_benchmark(spark: SparkSession, args: Namespace) -> None:
    """Write the benchmark's folder from its landed bars."""
    bars = inputs.landed(spark, args.landed, "benchmark_bars")
    ingest.ingest_benchmark(
        bars, args.benchmark, args.start, update=not args.keep_benchmark
    )


def ingest_financials(spark: SparkSession, args: Namespace) -> None:
    """Write or refresh the financials folder from the landed statements."""
    _publish(
        ingest.ingest_financials(
            *_load_vendor_tables(spark, args), args.financials
        ).per_symbol,
        args,
    )


def validate_bars(spark: SparkSession, args: Namespace) -> None:
    """Divide the landed bars into accepted and quarantined ones."""
    bars = LandedTables(spark, args.landed).read_checked("daily_bars")
    accepted, quarantine = (
        StoredTable(spark, f"{args.home}/{name}") for name in ("accepted", "quarantine")
    )
    quality.validate_bars(
        bars, _load_universe(spark, args), accepted, quarantine, args.start
    )


def audit_folders(spark: SparkSession, args: Namespace) -> None:
    """Account for every file in the two CSV folders, and quarantine the lines and cells that a build loses."""
    files, quarantine = (
        StoredTable(spark, f"{args.home}/{name}") for name in ("files", "quarantine")
    )
    files.replace(audit.audit_folders(args.prices, args.financials, quarantine))


def consolidate(spark: SparkSession, args: Namespace) -> None:
    """Turn the financials folder into one wide table."""
    stores.consolidate_financials(args.financials, StoredTable(spark, args.output))


def merge_history(spark: SparkSession, args: Namespace) -> None:
    """Merge the landed statements into the financial history, which starts from the financials folder."""
    history = StoredTable(spark, args.output)
    stores.initialize_history(
        history, financial_folder.read_cells(spark, args.financials)
    )
    stores.merge_into_history(
        history, ingest.fresh_financials(*_load_vendor_tables(spark, args))
    )


def build(spark: SparkSession, args: Namespace) -> None:
    """Build the training dataset, from the landed tables or from the CSV folders."""
    if _uses_csv_folders(args):
        folders = (args.prices, args.financials)
        panel = Panel.from_folders(
            spark,
            *folders,
            _build_dataset_settings(args),
            args.strict_dates,
            args.max_metrics,
        )
    else:
        panel = _load_landed_panel(spark, args)
    if args.benchmark:
        benchmark = price_folder.read_benchmark(spark, args.benchmark)
    elif args.landed:
        benchmark = inputs.benchmark(spark, args.landed)
    else:
        raise SystemExit("Give --benchmark or --landed.")
    if benchmark.isEmpty():
        raise SystemExit("The benchmark has no rows, so no outcome could be known.")
    build_dataset(panel, benchmark, StoredTable(spark, args.dataset), args.format)


def update(spark: SparkSession, args: Namespace) -> None:
    """Bring the stored dataset up to date with what has landed since."""
    landed = DatasetInputs.read(LandedTables(spark, args.landed))
    update_dataset(
        landed, StoredTable(spark, args.dataset), _build_dataset_settings(args)
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Train the classifier on a stored dataset, evaluate it on the last rows and save it."""
    run = training.train_evaluate(
        read_dataset(spark, args.dataset), args.model, _build_training_settings(args)
    )
    _publish(run.predictions, args)


def rank(spark: SparkSession, args: Namespace) -> None:
    """List the stocks most likely to beat the benchmark, from the landed tables or from the CSV folders."""
    _publish(ranking.listed(_load_candidates(spark, args, date.max), args.length), args)


def backtest(spark: SparkSession, args: Namespace) -> None:
    """List the stocks that the model would have picked at a past date."""
    cutoff = cutoff_date(args.today, args.days_back)
    dates = get_report_table(spark, args.output or "backtest", "dates")
    _publish(
        ranking.select_picks_as_of(
            _load_candidates(spark, args, cutoff), cutoff, dates, args.length
        ),
        args,
    )


def portfolio_backtest(spark: SparkSession, args: Namespace) -> None:
    """Follow day by day what money put into each month's list would have become against the benchmark."""
    market = (_load_landed_panel(spark, args), inputs.benchmark(spark, args.landed))
    model = load_model(spark, args.model)
    portfolio.run_portfolio_backtest(
        *market, model, StoredTable(spark, args.output), args.length
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Ingest, build, train and rank in order. Running it again with the same run id resumes it."""
    landed = LandedTables(spark, args.landed)
    settings = (_build_dataset_settings(args), _build_training_settings(args))
    universe = _load_universe(spark, args)
    Refresh(
        landed,
        args.home,
        args.start,
        not args.keep_benchmark,
        *settings,
        args.length,
        universe,
    ).run(args.run_id)


def study(spark: SparkSession, args: Namespace) -> None:
    """Train on the past and test on the future, in one of several ways."""
    market = (_load_landed_panel(spark, args), inputs.benchmark(spark, args.landed))
    models = f"{args.home}/model"
    full = _build_training_settings(args)
    short = _build_training_settings(args, studies.STUDY_SETTINGS.boosting.rounds)
    cutoff = cutoff_date(args.today, args.days_back)
    picks = StoredTable(spark, f"{args.home}/picks")
    kinds = {
        "chronological": lambda: training.train_chronological(
            *market, models, full
        ).predictions,
        "as-of": lambda: training.retrain_rank_as_of(
            *market, cutoff, models, picks, full, args.length
        ),
        "early-stop": lambda: studies.early_stop(*market, models, full),
        "walk-forward": lambda: studies.walk_forward(*market, models, short),
        "tune": lambda: studies.tune(*market, models, short),
        "ablation": lambda: studies.financials_ablation(*market, short),
        "sectors": lambda: studies.sector_models(*market, models, short),
    }
    result = StoredTable(spark, f"{args.home}/result")
    result.replace(kinds[args.kind]())
    report(f"Result, stored in {result.folder}", result.read())


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current while bars and reports land."""
    landed = LandedTables(spark, args.landed)
    settings = _build_dataset_settings(args)
    bars = landed.stream("daily_bars", args.files_per_batch)
    if args.kind == "ranking" and not args.model:
        raise SystemExit("The ranking needs --model.")
    kinds = {
        "prices": lambda: prices.current_prices(bars, args.home),
        "indicators": lambda: prices.current_indicators(
            bars, args.home, settings.indicators
        ),
        "reports": lambda: prices.build_asof_financials_job(
            bars, landed.stream("quarterly_reports"), args.home, METRICS
        ),
        "labels": lambda: prices.build_matured_labels_job(
            bars, inputs.benchmark(spark, args.landed), args.home, args.horizon
        ),
        "ranking": lambda: prices.build_top_ranking_job(
            bars,
            landed.read("quarterly_reports"),
            load_model(spark, args.model),
            args.home,
            args.length,
            settings,
        ),
        "feed": lambda: feed.feed_counts(bars, args.home),
    }
    _run_streaming_job(kinds[args.kind](), args)


def watch_financials(spark: SparkSession, args: Namespace) -> None:
    """Add financial CSVs to one table as they land in the financials folder."""
    _run_streaming_job(
        financials.build_financial_cells_job(spark, args.financials, args.home), args
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run any of the named queries with the default settings; without a name, list them."""
    queries = all_queries()
    if args.name not in queries or not args.landed:
        listing = "\n".join(
            f"{name}: {inspect.getdoc(run).splitlines()[0]}"
            for name, run in queries.items()
        )
        raise SystemExit(f"Give --landed and one of these queries.\n\n{listing}")
    report(args.name, _publish(queries[args.name](spark, args.landed), args))


def make_parser() -> ArgumentParser:
    """The parser of all subcommands. Each sets ``run`` to its function."""
    parser = ArgumentParser(
        prog="panelrank",
        description="Rank stocks by their chance of beating a benchmark.",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--checkpoint-dir", help="shared folder, unless spark.checkpoint.dir is set"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable[[SparkSession, Namespace], None], *options: Option) -> None:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name, settings in options:
            command.add_argument(name, **settings)

    sources = [LANDED, PRICES, FINANCIALS]
    listing = [
        *required(MODEL),
        *sources,
        LENGTH,
        TRAINING_MEDIANS,
        OUTPUT,
        *ROW_OPTIONS,
    ]
    file_format = option(
        "--format",
        "file format",
        choices=["parquet", "csv", "csv.gz"],
        default="parquet",
    )
    strict_dates = option(
        "--strict-dates", "fail on a malformed date in the folders", action="store_true"
    )
    run_id = option("--run-id", "name of this run", default=date.today().isoformat())
    every = option(
        "--every",
        "keep running with a batch this often, such as '5 minutes'; else stop when caught up",
    )
    batch_size = option(
        "--files-per-batch", "most files of bars in one batch", type=int
    )
    studied = [
        "chronological",
        "as-of",
        "early-stop",
        "walk-forward",
        "tune",
        "ablation",
        "sectors",
    ]
    streamed = ["prices", "indicators", "reports", "labels", "ranking", "feed"]
    study_kind = option("kind", "which study", choices=studied)
    stream_kind = option("kind", "which table", choices=streamed)

    add(ingest_prices, *required(LANDED, PRICES), START, UNIVERSE, OUTPUT)
    add(ingest_benchmark, *required(LANDED, BENCHMARK), START, KEEP_BENCHMARK)
    add(ingest_financials, *required(LANDED, FINANCIALS), UNIVERSE, OUTPUT)
    add(
        build,
        *required(DATASET),
        *sources,
        BENCHMARK,
        file_format,
        strict_dates,
        MAX_METRICS,
        *ROW_OPTIONS,
    )
    add(train, *required(DATASET, MODEL), OUTPUT, *FIT_OPTIONS)
    add(rank, *listing)
    add(backtest, *listing, TODAY, DAYS_BACK)
    add(
        refresh,
        *required(LANDED, HOME),
        run_id,
        START,
        UNIVERSE,
        KEEP_BENCHMARK,
        LENGTH,
        *ROW_OPTIONS,
        *FIT_OPTIONS,
    )
    add(update, *required(LANDED, DATASET), *ROW_OPTIONS)
    add(validate_bars, *required(LANDED, HOME), START, UNIVERSE)
    add(portfolio_backtest, *required(LANDED, MODEL, OUTPUT), LENGTH, *ROW_OPTIONS)
    add(audit_folders, *required(PRICES, FINANCIALS, HOME))
    add(consolidate, *required(FINANCIALS, OUTPUT))
    add(merge_history, *required(LANDED, FINANCIALS, OUTPUT), UNIVERSE)
    add(
        study,
        study_kind,
        *required(LANDED, HOME),
        TODAY,
        DAYS_BACK,
        LENGTH,
        *ROW_OPTIONS,
        *FIT_OPTIONS,
    )
    add(
        stream,
        stream_kind,
        *required(LANDED, HOME),
        MODEL,
        LENGTH,
        every,
        batch_size,
        *ROW_OPTIONS,
    )
    add(watch_financials, *required(FINANCIALS, HOME), every)
    add(query, option("name", "name of the query", nargs="?"), LANDED, OUTPUT)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand and print what it reports."""
    args = make_parser().parse_args(argv)
    printer = logging.StreamHandler(sys.stdout)
    level = log.level
    log.addHandler(printer)
    log.setLevel(logging.INFO)
    try:
        args.run(start_session(args.master, args.checkpoint_dir), args)
    finally:
        log.removeHandler(printer)
        log.setLevel(level)


def _build_dataset_settings(args: Namespace) -> DatasetSettings:
    indicators = Indicators(
        tuple(args.lookbacks), args.volatility_rows, not args.no_padding
    )
    return DatasetSettings(
        indicators, args.horizon, args.report_lag_days, args.drop_unknown
    )


def _build_training_settings(
    args: Namespace, default_rounds: int = Boosting.rounds
) -> training.TrainingSettings:
    chosen = {setting.name: getattr(args, setting.name) for setting in fields(Boosting)}
    boosting = Boosting(**chosen | {"rounds": args.rounds or default_rounds})
    return training.TrainingSettings(
        boosting, args.train_share, args.max_missing, not args.approx_medians
    )


def _load_universe(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.universe:
        return read_universe_csv(spark, args.universe)
    return inputs.landed(spark, args.landed, "constituents")


def _load_vendor_tables(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    landed = LandedTables(spark, args.landed)
    return (
        landed.read("vendor_statements"),
        _load_universe(spark, args),
        landed.read("company_profiles"),
    )


def _uses_csv_folders(args: Namespace) -> bool:
    if bool(args.prices) != bool(args.financials) or not (args.prices or args.landed):
        raise SystemExit("Give either --landed, or both --prices and --financials.")
    return bool(args.prices)


def _load_landed_panel(spark: SparkSession, args: Namespace) -> Panel:
    landed = LandedTables(spark, args.landed)
    return Panel.from_landed(
        landed.read("daily_bars"),
        landed.read("quarterly_reports"),
        _build_dataset_settings(args),
    )


def _load_candidates(spark: SparkSession, args: Namespace, cutoff: date) -> Candidates:
    model = load_model(spark, args.model)
    if _uses_csv_folders(args):
        candidates = Candidates.in_folders(
            spark,
            args.prices,
            args.financials,
            model,
            _build_dataset_settings(args),
            cutoff,
        )
    else:
        candidates = Candidates.newest_of(
            _load_landed_panel(spark, args).until(cutoff), model
        )
    return candidates.with_training_medians() if args.training_medians else candidates


def _run_streaming_job(job: StreamingJob, args: Namespace) -> None:
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        log.info("The tables in %s are current", job.catch_up().home)


def _publish(result: DataFrame, args: Namespace) -> DataFrame:
    if not args.output:
        return result
    table = StoredTable(result.sparkSession, args.output)
    table.replace(result)
    log.info("Published in %s", table.data_folders()[0])
    return table.read()
