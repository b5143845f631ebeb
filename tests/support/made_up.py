"""Small synthetic input tables covering edge cases. All names, prices and headlines are fictional.

Each table is skewed so that one hot key holds about a third of the rows. Timestamps often tie or fall on
a boundary, and IDs are out of chronological order, negative or too large for a double to represent exactly.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import made_up_documents
from tickloom.sources.tables import SCHEMAS, create_literal_df

STOCKS = ("HOT", "AAA", "aaa", " AAA", "NA", "", "ÉCU", "Ａ", "\U0001f4c8")
COINS = ("hotcoin", "Hotcoin", "tinycoin", "AAA", "")
TRADING_DAYS = [
    date(2019, 12, 30),
    date(2019, 12, 31),
    date(2020, 1, 1),
    date(2024, 4, 1),
    date(2024, 4, 2),
] + [
    day
    for offset in range(64)
    if (day := date(2024, 4, 26) + timedelta(offset)).weekday() < 5
]
TIMESTAMPS = [
    datetime(2024, month, day, tzinfo=UTC) + timedelta(microseconds=offset)
    for month, day in (
        (4, 1),
        (5, 1),
        (5, 17),
        (6, 1),
        (6, 5),
        (6, 24),
        (6, 29),
        (7, 1),
    )
    for offset in (-1, 0, 1, 3_600_000_000, 45_000_123_456)
]

_NOT_FINITE = (None, math.nan, math.inf, -math.inf)
_TITLES = (
    "Bullish call lifts revenue",
    "BULLISH CALL LIFTS REVENUE",
    "\xa0Bullish call lifts revenue\t\n",
    "Bearish or bullish? Merger talk",
    "Glossy profit, bearish growth",
    'A "quoted", two-line\r\ntitle with a back\\slash',
    "Caf\xe9 earnings decline \U0001f4c9",
    "Cafe\N{COMBINING ACUTE ACCENT} earnings decline \U0001f4c9",
    "\N{IDEOGRAPHIC SPACE}acquisition\N{ZERO WIDTH SPACE}",
    "long " * 600 + "bearish",
    "NA",
    "null",
    " ",
    "",
    None,
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,8)": pa.decimal128(18, 8),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def create_input_df(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping]
) -> DataFrame:
    """Create a DataFrame with the input table's schema. Missing fields default to null."""
    return create_literal_df(spark, rows, SCHEMAS[table_name])


def write_tables(output_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        tokens = [token.rstrip(",") for token in ddl.split()]
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in zip(tokens[::2], tokens[1::2])
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(name, ())), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_bar_series(
    symbol: str, closes: Sequence[float | None], first_id: int = 0, **overrides
) -> list[dict]:
    """Build one bar per closing price on consecutive days starting from 2020-01-01."""
    common_fields = {
        "symbol": symbol,
        "volume": 1,
        "extraction_timestamp": TIMESTAMPS[0],
        **overrides,
    }
    return [
        {
            "bar_id": first_id + offset,
            "date": date(2020, 1, 1) + timedelta(offset),
            "close": close,
            **common_fields,
        }
        for offset, close in enumerate(closes)
    ]


def odd_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for all twelve input tables."""
    rng = Random(seed)
    return {
        "stock_bars": _generate_bars(rng),
        "crypto_quotes": _generate_quotes(rng),
        "headlines": _generate_headlines(rng),
        "user_holdings": _generate_holdings(rng),
        "user_transactions": _generate_transactions(rng),
        "watchlist": _generate_watchlist(),
        "run_metrics": _generate_run_metrics(rng),
        **made_up_documents.generate_edge_case_documents(rng),
    }


def _generate_bars(rng: Random) -> list[dict]:
    keys = [
        (symbol, day) for symbol in STOCKS for day in TRADING_DAYS if rng.random() < 0.9
    ]
    keys += rng.sample(keys, 60) + [
        ("HOT", day) for day in TRADING_DAYS[::12] for _ in range(60)
    ]
    keys += [
        ("ONCE", TRADING_DAYS[9]),
        (None, TRADING_DAYS[9]),
        (None, None),
        ("HOT", None),
    ]
    rows = [
        {
            "symbol": symbol,
            "date": day,
            **{
                column: _maybe_edge_case(
                    rng, _random_price(rng), *_NOT_FINITE, 0.0, -3.0
                )
                for column in ("open", "high", "low")
            },
            "close": _maybe_edge_case(
                rng, _random_price(rng), *_NOT_FINITE, 0.0, -3.0, 1000.0
            ),
            "volume": _maybe_edge_case(rng, rng.randrange(4) * 10**9, None, -5),
            "extraction_timestamp": rng.choice(TIMESTAMPS),
        }
        for symbol, day in keys
    ]
    common_fields = {"extraction_timestamp": TIMESTAMPS[0]}
    rows += [
        {"symbol": "FLAT", "date": day, "open": 4.0, "close": 4.0, **common_fields}
        for day in TRADING_DAYS
    ]
    # Add many invalid versions per valid one, so that more than a full window of invalid rows can precede it.
    rows += [
        {"symbol": "HOT", "date": TRADING_DAYS[20], "close": -i / 4, **common_fields}
        for i in range(90)
    ]
    return _assign_ids(rng, rows, "bar_id")


def _generate_quotes(rng: Random) -> list[dict]:
    boundary_prices = (
        100.0,
        1000.0,
        10000.0,
        10000.01,
        0.125,
        0.375,
        1e-9,
        -0.001,
        0.0,
    )
    rows = [
        {
            "crypto_id": _choose_skewed_key(rng, *COINS, None),
            "price_usd": rng.choice(
                [_random_price(rng), rng.choice(boundary_prices + _NOT_FINITE)]
            ),
            **{
                column: rng.choice(
                    [_random_price(rng), 0.0, -0.004, 1234.565, *_NOT_FINITE]
                )
                for column in ("market_cap", "volume_24h", "change_24h")
            },
            "timestamp": rng.choice(TIMESTAMPS),
        }
        for _ in range(400)
    ]
    rows = _assign_ids(
        rng,
        [*rows, {"crypto_id": "bare", "price_usd": 1.0, "timestamp": TIMESTAMPS[-1]}],
        "quote_id",
    )
    return rows + rng.sample(rows, 40) + rows[:1] * 30


def _generate_headlines(rng: Random) -> list[dict]:
    rows = [
        {
            "symbol": _choose_skewed_key(rng, *STOCKS, "UNPRICED", None),
            "title": rng.choice(
                [
                    _choose_skewed_key(rng, *_TITLES),
                    f"Story {rng.randrange(120)} of a loss",
                ]
            ),
            "url": _maybe_edge_case(
                rng, f"https://news.example/{rng.randrange(700)}", None, "", " "
            ),
            "source": rng.choice(["primary", "secondary", "tertiary"]),
            "scraped_at": rng.choice(TIMESTAMPS),
            "label": rng.choice(["bullish", "bearish", "neutral", "Bullish", None]),
        }
        for _ in range(400)
    ]
    return _assign_ids(rng, rows, "headline_id")


def _generate_holdings(rng: Random) -> list[dict]:
    assets = [(name, "stock") for name in (*STOCKS, "UNPRICED", None)] + [
        (name, "crypto") for name in COINS
    ]
    rows = [
        {
            "user_id": _choose_skewed_key(rng, *range(12), None),
            "symbol": symbol,
            "quantity": _random_quantity(rng),
            "purchase_price": _random_amount(rng),
            "purchase_date": _maybe_edge_case(
                rng, rng.choice(TIMESTAMPS).date(), None, date(2025, 1, 1)
            ),
            "asset_type": _maybe_edge_case(rng, asset_type, None, "Stock", "bond"),
            "created_at": _maybe_edge_case(rng, rng.choice(TIMESTAMPS), None),
        }
        for symbol, asset_type in (_choose_skewed_key(rng, *assets) for _ in range(250))
    ]
    duplicate_lots = [
        {**row, "created_at": rng.choice(TIMESTAMPS)} for row in rng.sample(rows, 50)
    ]
    offsetting_lots = [
        {
            "user_id": 99,
            "symbol": symbol,
            "quantity": Decimal(quantity),
            "purchase_price": Decimal("0.10"),
        }
        for symbol, quantity in (("AAA", 1), ("AAA", 2), ("HOT", -3))
    ]
    return _assign_ids(rng, rows + duplicate_lots + offsetting_lots, "id")


def _generate_transactions(rng: Random) -> list[dict]:
    positions = [
        (user_id, symbol)
        for user_id in (0, 1, 2, 77, None)
        for symbol in ("HOT", "AAA", "hotcoin", "?", None)
    ]
    rows = [
        {
            "user_id": user_id,
            "symbol": symbol,
            "transaction_type": _maybe_edge_case(
                rng, rng.choice(["BUY", "SELL"]), " buy", "Sell ", "DIVIDEND", None
            ),
            "quantity": _random_quantity(rng),
            "price": _random_amount(rng),
            "transaction_date": _maybe_edge_case(
                rng, rng.choice(TIMESTAMPS), None, datetime(2001, 1, 1, tzinfo=UTC)
            ),
        }
        for user_id, symbol in (_choose_skewed_key(rng, *positions) for _ in range(400))
    ]
    return _assign_ids(rng, rows, "id")


def _generate_watchlist() -> list[dict]:
    symbols_by_type = {
        "crypto": ["hotcoin", "tinycoin", "hotcoin", "", "bare", "NA"],
        "stock": [
            "HOT",
            "AAA",
            "HOT",
            "NA",
            "UNPRICED",
            "UNKNOWN",
            "FLAT",
            "",
            "\U0001f4c8",
        ],
        "bond": ["AAA"],
    }
    entries = [
        (symbol, asset_type)
        for asset_type, symbols in symbols_by_type.items()
        for symbol in symbols
    ]
    return [
        {"entry_id": 3 * i, "symbol": symbol, "asset_type": asset_type}
        for i, (symbol, asset_type) in enumerate(entries)
    ]


def _generate_run_metrics(rng: Random) -> list[dict]:
    rows = [
        {
            "run_id": f"run {_choose_skewed_key(rng, *range(60))}",
            "table_name": _choose_skewed_key(rng, "stock_prices", "market_news", ""),
            "records_loaded": _maybe_edge_case(rng, rng.randrange(500), None),
            "execution_time_seconds": _maybe_edge_case(
                rng, rng.randrange(40) / 4, *_NOT_FINITE
            ),
            "status": rng.choice(["SUCCESS", "SUCCESS", "FAILED", "success", None]),
            "error_message": _maybe_edge_case(rng, None, "two\nlines"),
            "run_timestamp": rng.choice(TIMESTAMPS),
        }
        for _ in range(200)
    ]
    return [
        *rows,
        *rng.sample(rows, 20),
        {"run_id": "bare", "table_name": "other", "run_timestamp": TIMESTAMPS[0]},
    ]


def _maybe_edge_case(rng: Random, typical_value, *edge_cases):
    return typical_value if rng.random() < 0.88 else rng.choice(edge_cases)


def _choose_skewed_key(rng: Random, hot_key, *other_keys):
    return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)


def _random_price(rng: Random) -> float:
    return round(rng.uniform(90, 110), 1)


def _random_quantity(rng: Random) -> Decimal | None:
    quantity = Decimal(
        rng.choice([rng.randrange(1, 10**9), rng.randrange(1, 9) * 5 * 10**7])
    ).scaleb(-8)
    return _maybe_edge_case(
        rng, quantity, None, Decimal(0), Decimal(-2), Decimal("-0.00000001")
    )


def _random_amount(rng: Random) -> Decimal | None:
    return _maybe_edge_case(
        rng, Decimal(rng.randrange(200_000)).scaleb(-2), None, Decimal(0)
    )


def _assign_ids(rng: Random, rows: list[dict], id_column: str) -> list[dict]:
    ids = [
        number if number < 100 else 2**62 + number
        for number in rng.sample(range(-100, 3000), len(rows))
    ]
    return [{id_column: row_id, **row} for row_id, row in zip(ids, rows)]
