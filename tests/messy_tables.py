"""Small versions of all input tables, covering every data quality issue their keys allow.

All data is synthetic, including the deliberately corrupted sheet lines.
"""

import random
from datetime import UTC, date, datetime, timedelta
from itertools import count
from math import inf, nan
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from tests.builders import utc_datetime, utc_midnight, month, create_input_df
from yearahead.sources.tables import table_path

MONTHS = [month(offset, date(2013, 1, 1)) for offset in range(150)]
REGULAR_STOCKS = [
    "AAA",
    "aaa",
    " AAA",
    "B.B",
    "C-C",
    "Ünï",
    "Ａ",
    "\U0001f600",
    "",
    'Q"O,T',
]
EDGE_CASE_STOCKS = [
    "FLAT",
    "ZERO",
    "TWIN",
    "NEAR",
    "LATE",
    "GONE",
    "ONCE",
    "VOID",
    "WILD",
]
INVALID_VALUES = [None, nan, inf, -inf]


def _add_duplicates(rows: list, rng: random.Random) -> list:
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[-1:] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_return_series(rng: random.Random) -> dict[str, dict]:
    market_returns = [rng.gauss(0, 0.02) for _ in MONTHS]
    series = {}
    for stock in REGULAR_STOCKS + EDGE_CASE_STOCKS:
        drift = rng.gauss(0.008, 0.01)
        series[stock] = {
            m: market_ret + rng.gauss(drift, 0.04)
            for m, market_ret in zip(MONTHS, market_returns)
        }
    series["FLAT"] = dict.fromkeys(MONTHS, 0.0078125)
    series["ZERO"] |= dict.fromkeys(MONTHS[40:60], 0.0)
    series["TWIN"] = dict(series["AAA"])
    series["NEAR"] = {m: ret + rng.gauss(0, 0.005) for m, ret in series["AAA"].items()}
    series["LATE"] = {m: series["LATE"][m] for m in MONTHS[80:]}
    series["GONE"] = {m: series["GONE"][m] for m in MONTHS[:70]}
    series["ONCE"] = {MONTHS[147]: 0.1}
    series["VOID"] = dict(zip(MONTHS[30:], INVALID_VALUES))
    series["WILD"] |= {MONTHS[50]: -1.0, MONTHS[70]: -1.25, MONTHS[90]: 3.0}
    for stock, value in zip(REGULAR_STOCKS[3:], INVALID_VALUES):
        series[stock][rng.choice(MONTHS[24:130])] = value
    for returns in series.values():
        returns.pop(MONTHS[5], None)
    return series


def _generate_stock_returns(rng: random.Random) -> list:
    rows, ids = [], count(-500)
    for stock, returns in _generate_return_series(rng).items():
        for month_start, ret in returns.items():
            reported_at = utc_midnight(month(1, month_start)) + timedelta(
                days=rng.choice([1, 1, 13, 14, 90])
            )
            if rng.random() < 0.1:
                prior_reported_at = reported_at - timedelta(days=rng.choice([0, 1, 80]))
                rows.append(
                    (
                        next(ids),
                        stock,
                        month_start,
                        rng.choice([0.5, None]),
                        prior_reported_at,
                    )
                )
            return_date = month_start.replace(day=rng.choice([1, 28]))
            rows.append((next(ids), stock, return_date, ret, reported_at))
    rows.append((next(ids), "aaa", MONTHS[100], 0.02, utc_datetime(2025, 3, 1)))
    return _add_duplicates(rows, rng)


def _generate_external_forecasts(rng: random.Random) -> list:
    rows, ids = [], count()
    for model, decimals in (("oak", 9), ("Oak", 1), ("flat", 0)):
        for stock in [*REGULAR_STOCKS, *EDGE_CASE_STOCKS, "STRANGER"]:
            for month_start in MONTHS[118:125] + MONTHS[126:134] + MONTHS[-1:]:
                for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2])):
                    value = round(rng.gauss(0.08, 0.05), decimals)
                    value = rng.choice(INVALID_VALUES) if rng.random() < 0.03 else value
                    submitted_at = utc_midnight(month_start) + timedelta(
                        days=rng.choice([30, 31])
                    )
                    rows.append(
                        (
                            next(ids),
                            model,
                            stock,
                            month_start.replace(day=20),
                            value,
                            submitted_at,
                        )
                    )
    return _add_duplicates(rows, rng)


def _generate_price_bars(rng: random.Random) -> list:
    rows, ids = [], count()
    timezone_by_stock = {
        "QVORAX": "America/New_York",
        "ZELUNT": "Asia/Tokyo",
        "DRAVUN.XA": "Europe/Amsterdam",
        "OSTVEL": "Pacific/Kiritimati",
        " PAD ": "Australia/Lord_Howe",
        "UNLISTED": "UTC",
    }
    for stock, zone in timezone_by_stock.items():
        close = 100.0
        for month_start in rng.sample(MONTHS, 140):
            start_ts = datetime(
                month_start.year, month_start.month, 1, tzinfo=ZoneInfo(zone)
            ).astimezone(UTC)
            hour_offsets = rng.sample(
                range(1, 600), 8 if stock == "QVORAX" else rng.choice([0, 1])
            )
            for hours in [0, *hour_offsets]:
                ts = start_ts + timedelta(hours=hours, microseconds=hours)
                for _ in range(rng.choice([1, 1, 1, 2])):
                    close *= rng.choice([1, 1 + rng.gauss(0, 0.05)])
                    adj_close = rng.choice([*INVALID_VALUES, 0.0, -3.0] + [close] * 20)
                    tz = rng.choice(
                        [None, "", "unknown", "+01:00", zone.lower()] + [zone] * 40
                    )
                    fetched_at = ts + timedelta(days=rng.choice([31, 31, 45, 46, 900]))
                    volume = rng.choice([None, 7])
                    rows.append(
                        (next(ids), stock, ts, tz, adj_close, volume, fetched_at)
                    )
    return _add_duplicates(rows, rng)


def _generate_daily_tables(rng: random.Random) -> tuple[list, list]:
    quotes, actions, ids = [], [], count()
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(200)]
    for stock, quote_dates in (
        ("D1", days),
        ("D2", days[:40] + days[110:150]),
        ("D3", days[70:71]),
    ):
        for day in quote_dates:
            for _ in range(rng.choice([0, 1, 1, 1, 2]) if len(quote_dates) > 1 else 1):
                choices = [*INVALID_VALUES, 0.0, -1.0] + [
                    rng.uniform(9, 11) for _ in range(30)
                ]
                prices = rng.sample(choices, 4)
                quotes.append((next(ids), stock, day, *prices, rng.choice([None, 5])))
        ex_dates = [
            None,
            date(2023, 1, 1),
            date(2026, 1, 1),
            quote_dates[0],
            quote_dates[-1],
            *days[5::25],
        ]
        for _ in range(40):
            action_type = rng.choice(
                ["dividend", "dividend", "split", "Split", "rights", None]
            )
            amount = rng.choice(
                [*INVALID_VALUES, 0.0, -1.0, 50.0] + [0.25, 0.5, 2.0] * 4
            )
            actions.append(
                (next(ids), stock, rng.choice(ex_dates), action_type, amount)
            )
    return _add_duplicates(quotes, rng), _add_duplicates(actions, rng)


def _generate_return_sheets(rng: random.Random) -> list:
    sheets = {
        1: [
            "Date, AAA ,NEW,,NEW\r",
            "2019-03-01,0.01,1e-2,5,.5",
            "2019-03-31 00:00:00+01:00, -0.5 ,+1.,,\r",
            "2013-06-01,2E+0,0.3,0.1,#N/A",
            "2019-04-01,nan,1.2%,0.02d,1e999",
            "2019-05-01,−0.1,0x1p3,\t1,1\n",
            " 2030-01-15,.,-,١,Infinity",
            "2019-02-30,1,1,1,1",
            "2019-2-3,1,1,1,1",
            "0000-01-01,1,1,1,1",
            "Date,AAA,NEW,,NEW",
            "2019-06-01,1",
            "2019-06-01,1,1,1,1,",
            " \r",
            "",
            None,
        ],
        2: ["Date,NEW,VOID", "2019-03-01,0.7,0.1", "2015-07-01,,0.2"],
        3: [None, "2019-03-01,1"],
        4: ["", "2019-03-01", "junk"],
    }
    rows = [
        (sheet_id, n, text)
        for sheet_id, lines in sheets.items()
        for n, text in enumerate(lines, 1)
    ]
    return _add_duplicates([*rows, (5, 2, "2019-03-01,1")], rng)


def _generate_portfolio_tables(rng: random.Random) -> tuple[list, list]:
    stock_lists = [
        ["AAA"],
        ["AAA", "TWIN", "B.B"],
        ["AAA", "NEAR", "C-C"],
        ["FLAT"],
        ["FLAT", "aaa"],
        ["LATE", "GONE", "AAA"],
        ["GONE", "aaa", " AAA"],
        ["VOID"],
        ["ONCE", "AAA", "AAA", None, "STRANGER"],
        [None],
        REGULAR_STOCKS + EDGE_CASE_STOCKS,
        *[
            rng.sample(REGULAR_STOCKS + ["WILD", "ZERO", "LATE"], size)
            for size in range(2, 12)
        ],
    ]
    members = [
        (portfolio_id, rng.randrange(4), stock)
        for portfolio_id, stocks in enumerate(stock_lists)
        for stock in stocks
    ]
    rates = [*INVALID_VALUES, 4.5, -0.01] + [0.02] * 4
    portfolios = [
        (portfolio_id, None, rng.choice(rates), None)
        for portfolio_id in range(1, len(stock_lists) + 2)
    ]
    return portfolios, _add_duplicates(members, rng)


def _generate_run_configs() -> list:
    dates = (date(2015, 1, 1), date(2023, 1, 1), date(2024, 1, 1))
    month_ends = (date(2016, 3, 31), date(2024, 5, 31), date(2025, 3, 31))
    non_default_aggs = [
        "sem",
        "count",
        "skew",
        "kurt",
        "rank",
        "median",
        "var",
        "count",
    ]
    return [
        (1, *month_ends, 3, [1, 2, 3, 4, 4], non_default_aggs, [1, 3, 3, 9]),
        (2, *dates, 1, [200], None, None),
        (3, *dates, 500, [3], [], []),
        (4, *dates, 0, None, None, None),
        (5, *dates, None, [3], None, None),
        (6, None, *dates[1:], 12, [3], None, None),
        (7, *dates, 12, None, None, None),
        (8, *dates, 12, [3, None], None, None),
        (9, *dates, 12, [3], None, [None]),
        (10, *dates, 12, [3], ["mean", None], None),
        (11, *dates[:2], dates[1], 12, [3], None, None),
    ]


def write_messy_tables(spark, data_dir: str, seed: int = 1) -> None:
    rng = random.Random(seed)
    quotes, actions = _generate_daily_tables(rng)
    portfolios, members = _generate_portfolio_tables(rng)
    tickers = [
        "QVORAX",
        "QVORAX",
        "ZELUNT",
        "zelunt",
        "DRAVUN.XA",
        "OSTVEL",
        " PAD ",
        "",
        None,
    ]
    tables = {
        "stock_returns": _generate_stock_returns(rng),
        "outside_forecasts": _generate_external_forecasts(rng),
        "price_bars": _generate_price_bars(rng),
        "universe": [(ticker, None, None, None) for ticker in tickers],
        "daily_quotes": quotes,
        "corporate_actions": actions,
        "return_sheets": _generate_return_sheets(rng),
        "portfolios": portfolios,
        "portfolio_members": members,
        "run_configs": _generate_run_configs(),
    }
    for name, rows in tables.items():
        pq.write_table(
            create_input_df(spark, name, rows).toArrow(), table_path(data_dir, name)
        )
