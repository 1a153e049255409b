"""A small market dataset covering edge cases. All data, including the malformed files, is synthetic."""

import math
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelrank.operators.trees import Node
from panelrank.sources import model_store
from panelrank.sources.landed import METRICS, SCHEMAS

NAN, INF = math.nan, math.inf

# Symbols that path handling, CSV parsing or type inference could corrupt.
EDGE_CASE_SYMBOLS = [
    "BRK.B",
    "0700",
    " PAD ",
    "aa",
    "A/B",
    "_U",
    "É:%41+*",
    'Q"R,S',
    "",
]
PLAIN_SYMBOLS = ["AA", "BB", "CC", "DD", "EE", "FF"]
OVERLONG_SYMBOL = "É" * 130
SHORT_SYMBOLS = [f"S{i:02d}" for i in range(16)]

DAYS = [
    day
    for day in (date(2024, 6, 3) + timedelta(offset) for offset in range(605))
    if day.weekday() < 5
]
QUARTERS = [
    date(2024, 6, 30),
    date(2024, 9, 30),
    date(2024, 12, 31),
    date(2025, 3, 31),
    date(2025, 9, 30),
]


def to_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the declared schema, filling missing columns with nulls."""
    schema_ddl = (
        model_store.SCHEMA if table_name == "model_trees" else SCHEMAS[table_name]
    )
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema_ddl)))


def write_market(landing_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the tables as Parquet files in a landing directory and return its path."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            to_table(table_name, rows), landing_dir / f"{table_name}.parquet"
        )
    return str(landing_dir)


def append_landed_rows(landing_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append rows to a landed table as a new Parquet part file."""
    table_dir = landing_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        to_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def make_edge_case_market() -> dict[str, list[dict]]:
    """Generate rows for all landed tables, keyed by table name."""
    rng = random.Random(7)
    constituents = [
        *EDGE_CASE_SYMBOLS,
        *PLAIN_SYMBOLS[:-1],
        *SHORT_SYMBOLS,
        "AA",
        "NODATA",
        "OLD",
        None,
        OVERLONG_SYMBOL,
    ]
    return {
        "daily_bars": _assign_ids(_make_daily_bars(rng), "bar_id", rng),
        "benchmark_bars": _assign_ids(
            _make_symbol_bars(rng, None, [date(2009, 12, 31), *DAYS[:-3]]),
            "bar_id",
            rng,
        ),
        "constituents": [{"symbol": symbol} for symbol in constituents],
        "company_profiles": _assign_ids(_make_profiles(), "profile_id", rng),
        "vendor_statements": _assign_ids(_make_statements(), "statement_id", rng),
        "quarterly_reports": _assign_ids(_make_reports(rng), "report_id", rng),
        "price_files": _files(_make_price_files(rng)),
        "financial_files": _files(_make_financial_files()),
        "model_trees": [
            {"tree_id": tree_id, "nodes": nodes}
            for tree_id, nodes in enumerate(_make_trees(rng))
        ],
    }


def _evening_timestamp(day: date, offset_days: int = 0) -> datetime:
    return datetime.combine(day + timedelta(offset_days), time(23, 30))


def _assign_ids(rows: list[dict], id_column: str, rng: random.Random) -> list[dict]:
    rows_with_ids = [
        row | {id_column: row_id} for row_id, row in enumerate(rows, start=-3)
    ]
    rows_with_duplicates = rows_with_ids + rng.sample(
        rows_with_ids, len(rows_with_ids) // 10
    )
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _make_symbol_bars(
    rng: random.Random, symbol: str | None, days: list[date]
) -> list[dict]:
    bars, price = [], rng.uniform(10, 200)
    for day in days:
        price *= math.exp(rng.gauss(0, 0.02))
        if rng.random() < 0.04:
            continue
        close = (
            rng.choice([None, NAN, INF, 0.0, -1.5])
            if rng.random() < 0.01
            else round(price, 2)
        )
        volume = (
            rng.choice([None, NAN, -5.0])
            if rng.random() < 0.02
            else float(rng.randrange(10**8))
        )
        bar = {
            "symbol": symbol,
            "trade_date": day,
            "close": close,
            "volume": volume,
            "fetched_at": _evening_timestamp(day),
        }
        bars.append(bar)
        if rng.random() < 0.05:
            bars.append(
                bar
                | {
                    "close": round(price + 1, 2),
                    "fetched_at": _evening_timestamp(day, rng.choice([-1, 0, 200])),
                }
            )
    return [
        *bars,
        {"symbol": symbol, "close": 1.0, "fetched_at": _evening_timestamp(days[-1])},
    ]


def _make_daily_bars(rng: random.Random) -> list[dict]:
    days_by_symbol = dict.fromkeys([*PLAIN_SYMBOLS, "SPY"], DAYS) | {
        "BB": DAYS[:150] + DAYS[190:400],
        None: DAYS[-5:],
    }
    days_by_symbol |= dict.fromkeys(
        EDGE_CASE_SYMBOLS, DAYS[150:175] + DAYS[-30:]
    ) | dict.fromkeys(SHORT_SYMBOLS, DAYS[-3:])
    bars = [
        bar
        for symbol, days in days_by_symbol.items()
        for bar in _make_symbol_bars(rng, symbol, days)
    ]
    fetched_at = _evening_timestamp(DAYS[-1], 1)
    constant_price_bars = [
        {"symbol": "CC", "trade_date": day, "close": 10.1, "fetched_at": fetched_at}
        for day in DAYS[60:130]
    ]
    return [
        *bars,
        *constant_price_bars,
        {
            "symbol": "DD",
            "trade_date": DAYS[-1],
            "close": NAN,
            "fetched_at": _evening_timestamp(DAYS[-1], 300),
        },
        {
            "symbol": "OLD",
            "trade_date": date(2009, 12, 31),
            "close": 3.0,
            "volume": 1.0,
            "fetched_at": fetched_at,
        },
        {
            "symbol": "AA",
            "trade_date": date(2025, 3, 2),
            "close": 77.0,
            "fetched_at": fetched_at,
        },
        {"symbol": "UNDATED", "close": 3.0, "fetched_at": fetched_at},
    ]


def _make_reports(rng: random.Random) -> list[dict]:
    def make_metrics(fill_rate: float) -> dict:
        values = {
            name: rng.choice([NAN, INF, *[rng.uniform(-1, 5)] * 30])
            for name in METRICS[:-1]
        }
        values["insurance_claims"] = 2.0 if rng.random() < 0.1 else None
        values["total_assets"] *= 1e12
        return {
            name: value for name, value in values.items() if rng.random() < fill_rate
        }

    reports = []
    for symbol in [
        *PLAIN_SYMBOLS[:4],
        *EDGE_CASE_SYMBOLS,
        *SHORT_SYMBOLS[1:],
        "SPY",
        "OLD",
        "UNDATED",
        None,
    ]:
        sector = rng.choice(["Finance", "Finance", "Travel, Leisure", " Cafés", None])
        for quarter in QUARTERS:
            report = {"symbol": symbol, "report_date": quarter, "sector": sector}
            delay_days, fill_rate = rng.choice([-3, 20, 40]), rng.choice(
                [0.15, 0.9, 0.9, 1]
            )
            reports.append(
                report
                | make_metrics(fill_rate)
                | {"fetched_at": _evening_timestamp(quarter, delay_days)}
            )
            if rng.random() < 0.3:
                reports.append(
                    report
                    | make_metrics(0.9)
                    | {
                        "fetched_at": _evening_timestamp(
                            quarter, rng.choice([delay_days, 300])
                        )
                    }
                )
    undated_report = {
        "symbol": "EE",
        "total_revenue": 9.0,
        "fetched_at": _evening_timestamp(QUARTERS[0]),
    }
    late_first_report = {
        "symbol": "FF",
        "report_date": QUARTERS[-1],
        "fetched_at": _evening_timestamp(QUARTERS[-1], 40),
    }
    return [*reports, undated_report, late_first_report]


def _make_profiles() -> list[dict]:
    versions = [
        ("AA", "Finance", 0),
        ("AA", "Travel, Leisure", 5),
        ("BB", "Mining", 0),
        ("BB", None, 0),
        ("0700", ' Cafés "Noirs" ', 0),
        (None, "Media", 0),
    ]
    return [
        {
            "symbol": symbol,
            "sector": sector,
            "fetched_at": _evening_timestamp(DAYS[0], offset_days),
        }
        for symbol, sector, offset_days in versions
    ]


def _make_statements() -> list[dict]:
    first, second, third = QUARTERS[:3]

    def make_statement(
        symbol, statement_type, period_ends, line_items, failure=None, offset_days=0
    ):
        metadata = {
            "symbol": symbol,
            "kind": statement_type,
            "failure": failure,
            "fetched_at": _evening_timestamp(DAYS[-9], offset_days),
        }
        return metadata | {"period_ends": period_ends, "line_items": line_items}

    valid_items = [("Total Revenue", ["10", "20.5"]), ("Net Income", ["1", None])]
    income = [
        ("Total Revenue", [" 1.5e3 ", "junk", "7", "junk", "junk"]),
        ("Total Revenue", ["99"]),
        ("Net Income", ["-2"]),
        ("Notes", ["see note", None, "1"]),
        ("Share_bal", ["3"]),
        ("Share", ["4"]),
        ('Land, "Quays" (Net).', [".5"]),
        ("net income", ["8"]),
        ("Empty", None),
        (None, ["5"]),
        None,
    ]
    balance = [
        ("Share", ["5", "6"]),
        ("Notes", ["2"]),
        ("Total Assets", ["1,000"]),
        ("Stockholders Equity", ["1e999"]),
    ]
    cashflow = [
        ("Net Income", ["11"]),
        ("Total Assets", ["12"]),
        ("Free Cash Flow", []),
    ]
    return [
        make_statement("AA", "income", [second, None, first, second], income),
        make_statement("AA", "balance", [third, second], balance),
        make_statement("AA", "cashflow", [first], cashflow),
        make_statement("BB", "income", [second, first], valid_items),
        make_statement("BB", "cashflow", [first], valid_items),
        make_statement("BB", "cashflow", None, None, "timed out", 1),
        make_statement("CC", "balance", [first], valid_items),
        make_statement("DD", "income", [], valid_items),
        make_statement("EE", "income", None, None, "timed out"),
        make_statement("EE", "income", [second, first], valid_items),
        make_statement("EE", "balance", None, valid_items),
        make_statement("S00", "income", [first], [("Total Revenue", ["n/a"])]),
        make_statement("S01", "income", [None], valid_items),
        make_statement("S02", "income", [first], [("sector", ["1"]), *valid_items]),
        make_statement("S02", "balance", [first], [("sector", ["2"])]),
        make_statement(OVERLONG_SYMBOL, "income", [second, first], valid_items),
        *(
            make_statement(symbol, "income", [second, first], valid_items)
            for symbol in [*EDGE_CASE_SYMBOLS, "FF", None]
        ),
    ]


def _files(file_contents: dict[str, str]) -> list[dict]:
    return [
        {"file_name": name, "body": body, "modified_at": _evening_timestamp(DAYS[0])}
        for name, body in file_contents.items()
    ]


def _make_price_files(rng: random.Random) -> dict[str, str]:
    def make_csv(days: list[date], line_separator: str = "\n") -> str:
        lines = [
            f"X,{day},{rng.uniform(5, 90):.2f},{rng.randrange(10**6)}" for day in days
        ]
        return line_separator.join(["symbol,date,close,volume", *lines, ""])

    malformed_lines = [
        "close,date,symbol,close,open",
        ",,AA,AA",
        "",
        '" 12.5 ",2024-06-04 16:00:00,X,1,2,surplus',
        '"1,204.50",2024-06-05,"Q""R,S",1,1d',
        "inf,2024-06-06,X,1,0x10",
        "3,2024-02-30",
        "4,06/07/2024",
        "5,2024-6-7",
        '6.,"2024-06-10"',
        "+7e-1,2024-06-10",
        "8,2024-06-1",
    ]
    valid_files = {
        f"{symbol}.csv": make_csv(DAYS[140:160])
        for symbol in [*EDGE_CASE_SYMBOLS, "SPY", "DD", "EE", "NOFILE"]
    }
    return valid_files | {
        "AA.csv": make_csv(DAYS[:300]),
        "FF.csv": make_csv(DAYS[200::-1], "\r\n")[:-1],
        "BB.csv": "\n".join(malformed_lines),
        "CC.csv": "",
        "HEAD.csv": "symbol,date,close,volume\n",
        "NODATE.csv": "close\n2024-06-04\n",
        "AA.csv.tmp": make_csv(DAYS[:3]),
        ".notes": "",
    }


def _make_financial_files() -> dict[str, str]:
    malformed_lines = [
        'sector,"Land, ""Quays"" (Net).",report_date,Net Income,net income,Net Income,Close,Tax `Rate`,Total Revenue',
        '"Travel, Leisure",1,2024-09-30,2,3,4,5,6,7',
        " Cafés,n/a,2024-06-30 00:00:00,(2),inf,4,5,6,1500,surplus",
        "",
        "Mining,1,TTM,2",
        ",9,2024-09-30,8",
    ]
    valid_csv = "symbol,report_date,Total Revenue,Net Income,sector\r\nX,2024-09-30,10,,Finance\r\n"
    return {f"{symbol}.csv": valid_csv for symbol in [*EDGE_CASE_SYMBOLS, "SPY"]} | {
        "AA.csv": "\n".join(malformed_lines),
        "BB.csv": 'report_date,Diluted EPS,Research Expense,sector\n2024-03-31,1.5,,"Travel, Lei',
        "DD.csv": "symbol,report_date,Windfall Levy,TOTAL REVENUE,Split,sector\n",
        "EE.csv": "symbol,Free Cash Flow\nEE,2024-06-30\n",
        "FF.csv": "",
        "AA.csv.bak": valid_csv,
    }


def _make_trees(rng: random.Random) -> list[list[Node | None]]:
    feature_scales = {
        "close": 100,
        "return_5d": 0.05,
        "price_ma_ratio_20d": 1.5,
        "volatility_20d": 0.04,
        "diluted_eps": 4,
    }
    feature_scales |= {
        "net_income": 4,
        "research_expense": 4,
        "windfall_levy": 1,
        "order_backlog": 1,
        "ma_50d": 100,
    }

    def build_tree(node_id: int = 1) -> list[Node]:
        if node_id >= 16 or (node_id >= 4 and rng.random() < 0.2):
            return [Node(node_id, leaf_value=rng.randint(-4000, 4000) / 8192)]
        feature = rng.choice(list(feature_scales))
        split = Node(
            node_id,
            feature,
            rng.uniform(-0.3, 1) * feature_scales[feature],
            rng.random() < 0.5,
        )
        return [split, *build_tree(2 * node_id), *build_tree(2 * node_id + 1)]

    left = Node(2, leaf_value=0.25)
    right = Node(3, leaf_value=-0.125)
    return [
        *(build_tree() for _ in range(12)),
        [Node(1, "close", 50.0, True), left],
        [Node(1, "close", None, True), left, right],
        [Node(1, "windfall_levy", 1.0, None), left, right],
        [Node(1, "label", 0.5, False, 9.0), left, right],
        [Node(1, "Close", 0.5, False), Node(2), right, Node(None), None],
        [Node(1, leaf_value=-0.25), Node(9, "unreachable", 1.0)],
        [],
    ]
