"""Default settings shared by all jobs."""

from datetime import date

# Index fund used as the performance benchmark.
BENCHMARK_SYMBOL = "SPY"

# Earliest date of price history to ingest.
HISTORY_START = date(2010, 1, 1)

# Window sizes, measured in rows of a symbol's time series rather than calendar days.
LOOKBACKS = (5, 20, 50)
VOLATILITY_ROWS = 20
HORIZON = 126
HORIZONS = (21, 63, 126, 252)

# A feature is used for training only if its missing-value ratio is strictly below this threshold.
MAX_MISSING_RATIO = 0.8

# Fraction of rows used for training; the rest is held out.
TRAIN_SHARE = 0.8

# A report is a stub if more than this fraction of its metrics is missing.
STUB_SHARE = 0.8

# Number of days between the backtest cutoff and today.
BACKTEST_DAYS = 365

# Number of top-ranked stocks to publish, overall and per sector.
LIST_LENGTH = 20
SECTOR_LIST_LENGTH = 5
