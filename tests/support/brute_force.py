"""Brute-force, in-memory reference implementations of the queries that cannot be expressed in SQL.

This module is independent of the library. Documents are parsed with Python's json and csv modules,
and HTML pages with a tag scanner that shares no code with the library's parser.
"""

import csv
import html
import io
import json
import math
import re
import statistics
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from operator import itemgetter

import pyarrow.parquet as pq

AS_OF = datetime(2024, 7, 1, 6, tzinfo=UTC)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)"
_BAR_VALUES = ("open", "high", "low", "close", "volume")
_KEYWORDS = "earnings merger acquisition revenue profit loss growth decline bullish bearish".split()
_SITES = ("primary", "secondary", "tertiary")
_DATASETS = ("stock", "crypto", "news", "portfolio")

Rows = list[dict]


def table(folder: str, name: str) -> Rows:
    """Read an input table, sorted and deduplicated by its ID (the first column)."""
    arrow_table = pq.read_table(f"{folder}/{name}.parquet")
    id_column = arrow_table.column_names[0]
    return deduplicate(
        sorted(arrow_table.to_pylist(), key=itemgetter(id_column)), id_column
    )


def groups(rows: Iterable[dict], *keys: str) -> dict:
    grouped = defaultdict(list)
    for row in rows:
        grouped[itemgetter(*keys)(row)].append(row)
    return grouped


def deduplicate(rows: Iterable[dict], *keys: str) -> Rows:
    return [group[0] for group in groups(rows, *keys).values()]


def select_columns(row: dict, *columns: str) -> dict:
    return {name: row[name] for name in columns}


def without(rows: Iterable[dict], *columns: str) -> Rows:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


# API responses


def stock_extract(folder: str) -> Rows:
    return [
        {
            **select_columns(payload, "payload_id", "run_date", "symbol"),
            **bar,
            "extraction_timestamp": payload["fetched_at"],
        }
        for payload in table(folder, "stock_payloads")
        for bar in _parse_bars(payload)
    ]


def stock_payload_rejects(folder: str) -> Iterator[dict]:
    for payload in table(folder, "stock_payloads"):
        if _parse_bars(payload):
            continue
        body = _parse_body(payload)
        reason = "bad_series"
        message = None
        if payload["http_status"] != 200:
            reason = "http_error"
        elif body is None:
            reason = "bad_json"
        elif "Time Series (Daily)" not in body:
            messages = (body.get("Note"), body.get("Error Message"), "Unknown error")
            reason = "no_series"
            message = next(text for text in messages if isinstance(text, str))
        yield {
            **select_columns(
                payload, "payload_id", "run_date", "symbol", "http_status"
            ),
            "reason": reason,
            "message": message,
        }


def stock_daily_load(folder: str) -> Rows:
    series = groups(stock_extract(folder), "payload_id").values()
    return without(
        (
            {**bar, "transformed_at": AS_OF}
            for bars in series
            for bar in _clean_price_rows(bars)
        ),
        "run_date",
    )


def stream_stock_ingest(folder: str) -> Rows:
    bars = [{**bar, "volume": bar["volume"] or 0} for bar in stock_extract(folder)]
    valid_bars = [bar for bar in bars if (bar["close"] or 0) > 0 and bar["volume"] >= 0]
    valid_bars.sort(key=itemgetter("extraction_timestamp", "payload_id"), reverse=True)
    return without(deduplicate(valid_bars, "symbol", "date"), "run_date")


def crypto_extract(folder: str) -> Iterator[dict]:
    for payload in table(folder, "crypto_payloads"):
        for crypto_id, fields in (_parse_coins(payload) or {}).items():
            yield {
                **select_columns(payload, "payload_id", "run_date"),
                "timestamp": payload["fetched_at"],
                "crypto_id": crypto_id,
                "price_usd": _parse_number(fields.get("usd", 0)),
                "market_cap": _parse_number(fields.get("usd_market_cap", 0)),
                "volume_24h": _parse_number(fields.get("usd_24h_vol", 0)),
                "change_24h": _parse_number(fields.get("usd_24h_change", 0)),
            }


def crypto_payload_rejects(folder: str) -> Rows:
    rejected = without(
        (row for row in table(folder, "crypto_payloads") if _parse_coins(row) is None),
        "body",
    )
    return [
        {**row, "reason": "bad_body" if row["http_status"] == 200 else "http_error"}
        for row in rejected
    ]


def crypto_daily_load(folder: str) -> Iterator[dict]:
    for quote in without(crypto_extract(folder), "run_date"):
        if quote["price_usd"] is not None:
            bucket = sum(
                quote["price_usd"] > threshold for threshold in (0, 100, 1000, 10000)
            )
            category = (None, "low", "medium", "high", "very_high")[bucket]
            yield {**quote, "price_category": category, "transformed_at": AS_OF}


def crypto_history_extract(folder: str) -> Rows:
    return [
        point
        for payload in table(folder, "history_payloads")
        for point in _parse_history_points(payload)
        if timedelta(0)
        <= payload["fetched_at"] - point["timestamp"]
        <= timedelta(days=30)
    ]


def crypto_history_backfill(folder: str) -> Rows:
    points = [
        point
        for payload in table(folder, "history_payloads")
        for point in _parse_history_points(payload)
    ]
    quotes = [
        {**quote, "price": quote["price_usd"]}
        for quote in table(folder, "crypto_quotes")
    ]
    prices = {}
    for origin, rows in (("history", points), ("live", quotes)):
        for row in sorted(rows, key=itemgetter("timestamp")):
            if row["crypto_id"] is not None and 0 < (row["price"] or 0) < math.inf:
                latest = {
                    "price_usd": row["price"],
                    "priced_at": row["timestamp"],
                    "origin": origin,
                }
                prices[row["crypto_id"], row["timestamp"].date()] = latest
    return [
        {"crypto_id": crypto_id, "day": day, **latest}
        for (crypto_id, day), latest in prices.items()
    ]


def _parse_body(payload: dict) -> dict | None:
    try:
        body = json.loads(
            payload["body"] or "",
            parse_float=Decimal,
            parse_int=Decimal,
            parse_constant=int,
        )
    except ValueError:
        return None
    return body if payload["http_status"] == 200 and isinstance(body, dict) else None


def _parse_bars(payload: dict) -> Rows:
    series = (_parse_body(payload) or {}).get("Time Series (Daily)")
    bars = []
    for day, fields in series.items() if isinstance(series, dict) else ():
        if not _parse_iso_date(day) or not isinstance(fields, dict) or len(fields) != 5:
            return []
        values = [
            (
                Decimal(v)
                if isinstance(v, str) and re.fullmatch(_DECIMAL_PATTERN, v)
                else v
            )
            for v in fields.values()
        ]
        if (
            not all(isinstance(value, Decimal | None) for value in values)
            or (values[4] or 0) % 1
        ):
            return []
        typed_values = [
            None if value is None else cast(value)
            for cast, value in zip([float] * 4 + [int], values)
        ]
        bars.append(
            {"date": _parse_iso_date(day), **dict(zip(_BAR_VALUES, typed_values))}
        )
    return bars


def _parse_coins(payload: dict) -> dict | None:
    body = _parse_body(payload)
    return (
        body
        if body is not None and all(isinstance(coin, dict) for coin in body.values())
        else None
    )


def _parse_history_points(payload: dict) -> Rows:
    pairs = (_parse_body(payload) or {}).get("prices")
    points = []
    for index, pair in enumerate(pairs if isinstance(pairs, list) else ()):
        match pair:
            case [Decimal() as millis, Decimal() | None as price] if millis % 1 == 0:
                point = {
                    "timestamp": _EPOCH + timedelta(milliseconds=int(millis)),
                    "price": _parse_number(price),
                }
                points.append(
                    {
                        **select_columns(payload, "payload_id", "crypto_id"),
                        "point_index": index,
                        **point,
                    }
                )
            case _:
                return []
    return points


# News pages


def site_headlines(folder: str, source: str) -> Rows:
    pages = groups(table(folder, "news_pages"), "source")[source]
    return without(
        (headline for page in pages for headline in _parse_headlines(page)),
        "run_date",
        "source",
    )


def news_extract(folder: str) -> Rows:
    pages = sorted(
        table(folder, "news_pages"), key=lambda page: _SITES.index(page["source"])
    )
    selected_pages = deduplicate(filter(_parse_headlines, pages), "run_date", "symbol")
    return [headline for page in selected_pages for headline in _parse_headlines(page)]


def news_source_fallback(folder: str) -> Rows:
    return [
        {
            "run_date": run_date,
            "source": source,
            "symbols": len(groups(rows, "symbol")),
            "headlines": len(rows),
        }
        for (run_date, source), rows in groups(
            news_extract(folder), "run_date", "source"
        ).items()
    ]


def news_daily_load(folder: str) -> Rows:
    return without(
        map(
            _add_keyword_flags,
            deduplicate(news_extract(folder), "run_date", "symbol", "title"),
        ),
        "page_id",
        "item_rank",
    )


def daily_run(folder: str) -> Iterator[dict]:
    def count_by_run(rows: Iterable[dict]) -> Counter:
        return Counter(row["run_date"] for row in rows)

    run_dates = count_by_run(
        row
        for name in ("stock_payloads", "crypto_payloads", "news_pages")
        for row in table(folder, name)
    )
    bars = stock_extract(folder)
    quotes = list(crypto_extract(folder))
    headlines = news_extract(folder)
    lots = [
        {**lot, "run_date": run_date}
        for lot in table(folder, "user_holdings")
        for run_date in run_dates
    ]
    get_required_fields = itemgetter("user_id", "symbol", "quantity", "purchase_price")
    extracted = {
        "stock_prices": count_by_run(bars),
        "crypto_prices": count_by_run(quotes),
        "market_news": count_by_run(headlines),
        "user_portfolio": count_by_run(lots),
    }
    loadable = {
        "stock_prices": count_by_run(
            bar for bar in bars if (bar["close"] or 0) > 0 and (bar["volume"] or 0) >= 0
        ),
        "crypto_prices": count_by_run(
            quote for quote in quotes if quote["price_usd"] is not None
        ),
        "market_news": count_by_run(
            deduplicate(headlines, "run_date", "symbol", "title")
        ),
        "user_portfolio": count_by_run(
            lot for lot in lots if None not in get_required_fields(lot)
        ),
    }
    for run_date in run_dates:
        run_ok = (
            extracted["stock_prices"][run_date] > 0
            and extracted["crypto_prices"][run_date] > 0
        )
        loaded = {
            name: counts[run_date] if run_ok else 0 for name, counts in loadable.items()
        }
        for name in extracted:
            yield {
                "run_date": run_date,
                "table_name": name,
                "status": "SUCCESS" if run_ok else "FAILED",
                "records_extracted": extracted[name][run_date],
                "records_loaded": loaded[name],
                "total_loaded": sum(loaded.values()),
            }


def staged_daily_run(folder: str) -> Iterator[dict]:
    bars_by_run = groups(stock_extract(folder), "run_date")
    for run_date, entries in groups(daily_run(folder), "run_date").items():
        scheduled_at = datetime(
            run_date.year, run_date.month, run_date.day, 6, tzinfo=UTC
        )
        yield {
            **select_columns(entries[0], "run_date", "status", "total_loaded"),
            "execution_date": f"{scheduled_at:%Y-%m-%d %H:%M:%S}",
            "duration_seconds": (AS_OF - scheduled_at).total_seconds(),
            "symbols": ", ".join(
                sorted({bar["symbol"] for bar in bars_by_run[run_date]} - {""})
            )
            or "N/A",
            **{
                f"{dataset}_count": entry["records_extracted"]
                for dataset, entry in zip(_DATASETS, entries)
            },
            **{
                f"{dataset}_loaded": entry["records_loaded"]
                for dataset, entry in zip(_DATASETS, entries)
            },
        }


def warehouse_compaction(folder: str) -> Iterator[dict]:
    stored_bars = (
        bar
        for bars in groups(stock_extract(folder), "payload_id").values()
        for bar in _clean_price_rows(bars)
    )
    for day, bars in groups(stored_bars, "date").items():
        distinct_counts = {
            "symbols": len(groups(bars, "symbol")),
            "loads": len(groups(bars, "run_date")),
        }
        volume = sum(bar["volume"] for bar in bars)
        yield {
            "date": day,
            "row_count": len(bars),
            **distinct_counts,
            "total_volume": volume,
            "file_count": 1,
        }


@dataclass
class _Element:
    tag: str = ""
    attributes: dict = field(default_factory=dict)
    text: str = ""
    descendants: list["_Element"] = field(default_factory=list)

    def all(self, tag: str, css_class: str | None = None) -> list["_Element"]:
        matches = [element for element in self.descendants if element.tag == tag]
        return [
            element
            for element in matches
            if not css_class or css_class in element.attributes.get("class", "").split()
        ]


def _scan(markup: str) -> _Element:
    visible_markup = re.sub(
        r"(?is)<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1>|\Z)", "", markup
    )
    stack = [_Element()]
    for closing, tag, raw_attrs, text in re.findall(
        r"""<(/?)(!?\w+)((?:"[^"]*"|'[^']*'|[^>])*)>|([^<]+|<)""", visible_markup
    ):
        open_tags = [element.tag for element in stack]
        if text:
            for element in stack:
                element.text += html.unescape(text)
        elif not closing:
            attrs = re.findall(
                r"""([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", raw_attrs
            )
            child = _Element(
                tag.lower(),
                {name.lower(): html.unescape("".join(value)) for name, *value in attrs},
            )
            for element in stack:
                element.descendants.append(child)
            stack.append(child)
        elif tag.lower() in open_tags:
            del stack[len(open_tags) - 1 - open_tags[::-1].index(tag.lower()) :]
    return stack[0]


def _parse_headlines(page: dict) -> Rows:
    def first_or_empty(elements: list[_Element]) -> _Element:
        return elements[0] if elements else _Element()

    root = _scan(page["html"] or "") if page["http_status"] == 200 else _Element()
    streams = [
        section
        for section in root.all("section")
        if section.attributes.get("data-test") == "news-stream"
    ]
    candidates = {
        "primary": root.all("h3", "Mb(5px)")
        or root.all("a", "subtle-link")
        or first_or_empty(streams).all("a"),
        "secondary": root.all("a", "link"),
        "tertiary": [
            first_or_empty(row.all("a"))
            for row in first_or_empty(root.all("table", "fullview-news-outer")).all(
                "tr"
            )
        ],
    }
    page_metadata = {
        **select_columns(page, "page_id", "run_date", "symbol", "source"),
        "scraped_at": page["fetched_at"],
    }
    headlines = []
    is_table_layout = page["source"] == "tertiary"
    for rank, element in enumerate(candidates[page["source"]][:10], 1):
        title = element.text.strip()
        url = element.attributes.get("href")
        if url and len(title) >= (1 if is_table_layout else 20):
            if not is_table_layout and not url.startswith("http"):
                url = "/".join(page["url"].split("/")[:3]) + url
            headlines.append(
                {**page_metadata, "item_rank": rank, "title": title, "url": url}
            )
    return headlines


# Staged files


def staged_stock_transform(folder: str) -> Iterator[dict]:
    for run_id, files in groups(table(folder, "staged_files"), "run_id").items():
        for bar in without(_transformed(files, "stock"), "price_range", "price_change"):
            yield {"run_id": run_id, **bar}


def staged_news_transform(folder: str) -> Iterator[dict]:
    for run_id, files in groups(table(folder, "staged_files"), "run_id").items():
        yield from (
            {"run_id": run_id, **article} for article in _transformed(files, "news")
        )


def staged_files_transform(folder: str) -> Iterator[dict]:
    for run_id, files in groups(table(folder, "staged_files"), "run_id").items():
        run_ok = bool(
            _parse_staged_records(files, "stock")
            and _parse_staged_records(files, "crypto")
        )
        for dataset in _DATASETS:
            input_rows = _parse_staged_records(files, dataset)
            output_rows = _transformed(files, dataset) if run_ok else []
            counts = {"records_in": len(input_rows), "records_out": len(output_rows)}
            yield {"run_id": run_id, "dataset": dataset, **counts, "run_ok": run_ok}


def staged_files_load(folder: str) -> Iterator[dict]:
    def is_valid_lot(row: dict) -> bool:
        numbers = [
            _parse_number(row[name])
            for name in ("user_id", "quantity", "purchase_price")
        ]
        return None not in (row["symbol"], *numbers) and numbers[0].is_integer()

    load_rules = {
        "stock": ("stock_prices", lambda row: True),
        "crypto": (
            "crypto_prices",
            lambda row: None
            not in (row["crypto_id"], _parse_timestamp(row["timestamp"])),
        ),
        "news": ("market_news", lambda row: None not in (row["symbol"], row["title"])),
        "portfolio": ("user_portfolio", is_valid_lot),
    }
    files_by_run = groups(table(folder, "staged_files"), "run_id")
    entries = []
    for counts in staged_files_transform(folder):
        run_id, (table_name, is_valid) = counts["run_id"], load_rules[counts["dataset"]]
        loaded = (
            sum(map(is_valid, _transformed(files_by_run[run_id], counts["dataset"])))
            if counts["run_ok"]
            else 0
        )
        metrics = {
            "records_extracted": counts["records_in"],
            "records_transformed": counts["records_out"],
        }
        status = "SUCCESS" if counts["run_ok"] else "FAILED"
        entries.append(
            {
                "run_id": run_id,
                "table_name": table_name,
                "status": status,
                **metrics,
                "records_loaded": loaded,
            }
        )
    portfolio_run_ids = [
        entry["run_id"]
        for entry in groups(entries, "table_name")["user_portfolio"]
        if entry["records_loaded"]
    ]
    latest_run_id = max(
        portfolio_run_ids,
        key=lambda run_id: (
            min(file["scheduled_at"] for file in files_by_run[run_id]),
            run_id,
        ),
        default=None,
    )
    for entry in entries:
        is_overwritten = (
            entry["table_name"] == "user_portfolio" and entry["run_id"] != latest_run_id
        )
        yield {**entry, "rows_stored": 0 if is_overwritten else entry["records_loaded"]}


def run_summary_report(folder: str) -> Iterator[dict]:
    for run_id, files in groups(table(folder, "staged_files"), "run_id").items():
        start = min(file["scheduled_at"] for file in files)
        counts = {
            f"{dataset}_count": len(_parse_staged_records(files, dataset))
            for dataset in _DATASETS
        }
        yield {
            "run_id": run_id,
            "execution_date": f"{start:%Y-%m-%d %H:%M:%S}",
            "duration_seconds": (
                max(file["written_at"] for file in files) - start
            ).total_seconds(),
            **counts,
            "total_extracted": sum(counts.values()),
            "symbols": ", ".join(
                sorted(
                    {bar["symbol"] for bar in _parse_staged_records(files, "stock")}
                    - {None}
                )
            )
            or "N/A",
        }


def _parse_staged_records(files: Rows, dataset: str) -> Rows:
    versions = [
        None,
        *(
            file["content"]
            for file in files
            if file["file_name"] == f"{dataset}_data.csv"
        ),
    ]
    lines = [
        fields for fields in csv.reader(io.StringIO(versions[-1], newline="")) if fields
    ]
    return [
        defaultdict(lambda: None, zip(lines[0], (text or None for text in fields)))
        for fields in lines[1:]
    ]


def _transformed(files: Rows, dataset: str) -> Rows:
    records = _parse_staged_records(files, dataset)
    if dataset == "stock":
        bars = [
            {
                "symbol": row["symbol"],
                "date": day,
                **{name: _parse_number(row[name]) for name in _BAR_VALUES},
            }
            for row in records
            if row["symbol"] and (day := _parse_iso_date(row["date"]))
        ]
        return [
            bar
            for series in groups(bars, "symbol").values()
            for bar in _clean_price_rows(series)
        ]
    if dataset == "news":
        for row in records:
            row.update(
                title=row["title"] and row["title"].strip(),
                scraped_at=_parse_timestamp(row["scraped_at"]),
            )
        articles = deduplicate(records, "symbol", "title")
        return [
            _add_keyword_flags(
                select_columns(row, "symbol", "title", "url", "source", "scraped_at")
            )
            for row in articles
        ]
    return [
        row
        for row in records
        if dataset == "portfolio" or _parse_number(row["price_usd"]) is not None
    ]


# Historical data


def clean_series(folder: str) -> dict[str, Rows]:
    """Return each symbol's valid, deduplicated bars in date order, with daily returns added."""
    keyed_bars = [
        bar
        for bar in table(folder, "stock_bars")
        if bar["symbol"] is not None and bar["date"]
    ]
    valid_bars = [
        bar
        for bar in keyed_bars
        if 0 < (bar["close"] or 0) < math.inf and (bar["volume"] or 0) >= 0
    ]
    bars_by_symbol = groups(
        sorted(deduplicate(valid_bars, "symbol", "date"), key=itemgetter("date")),
        "symbol",
    )
    for bars in bars_by_symbol.values():
        for prev_bar, bar in zip([None, *bars], bars):
            bar["daily_return"] = prev_bar and bar["close"] / prev_bar["close"] - 1
    return bars_by_symbol


def stock_return_outliers(folder: str) -> Iterator[dict]:
    for bars in clean_series(folder).values():
        remaining, iteration = bars[1:], 0
        while len(remaining) > 1:
            returns = [bar["daily_return"] for bar in remaining]
            mean, threshold = (
                statistics.fmean(returns),
                3 * statistics.stdev(returns) + 1e-12,
            )
            outliers = [
                bar for bar in remaining if abs(bar["daily_return"] - mean) > threshold
            ]
            if not outliers:
                break
            iteration += 1
            yield from (
                {
                    **select_columns(bar, "symbol", "date", "daily_return"),
                    "removed_in_round": iteration,
                }
                for bar in outliers
            )
            remaining = [bar for bar in remaining if bar not in outliers]


def news_story_groups(folder: str) -> Iterator[dict]:
    def get_match_keys(row: dict) -> set:
        values = {"url": row["url"], "title": (row["title"] or "").strip().lower()}
        return {(column, value) for column, value in values.items() if value}

    unvisited = {
        row["headline_id"]: {**row, "ties": get_match_keys(row)}
        for row in table(folder, "headlines")
    }
    while unvisited:
        story = [unvisited.pop(min(unvisited))]
        for member in story:
            story += [
                unvisited.pop(key)
                for key, row in list(unvisited.items())
                if row["ties"] & member["ties"]
            ]
        symbols = {member["symbol"] for member in story} - {None}
        story_stats = {
            "story_id": story[0]["headline_id"],
            "story_rows": len(story),
            "story_symbols": len(symbols),
        }
        yield from (
            {"headline_id": member["headline_id"], **story_stats} for member in story
        )


# Value parsing and transforms


def _parse_number(value) -> float | None:
    numeric_match = re.fullmatch(rf" *{_DECIMAL_PATTERN}([eE][+-]?\d+)? *", str(value))
    return float(value) if numeric_match and math.isfinite(float(value)) else None


def _parse_iso_date(text: str | None) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def _parse_timestamp(text: str | None) -> datetime | None:
    try:
        return datetime.fromisoformat(text or "").replace(tzinfo=UTC)
    except ValueError:
        return None


def _add_keyword_flags(article: dict) -> dict:
    title = article["title"]
    flags = {
        f"has_{keyword}": keyword in (title or "").lower() for keyword in _KEYWORDS
    }
    return {**article, "title_length": None if title is None else len(title), **flags}


def _clean_price_rows(bars: Rows) -> Rows:
    def subtract_or_none(left: float | None, right: float | None) -> float | None:
        return None if left is None or right is None else left - right

    rows = []
    for bar in sorted(
        (bar for bar in bars if bar["close"] is not None), key=itemgetter("date")
    ):
        prev_close = rows[-1]["close"] if rows else None
        row = {
            **bar,
            "volume": bar["volume"] or 0,
            "daily_return": bar["close"] / prev_close - 1 if prev_close else None,
        }
        rows.append(row)
        returns = [
            window_row["daily_return"]
            for window_row in rows[-30:]
            if window_row["daily_return"] is not None
        ]
        row["volatility_30d"] = statistics.stdev(returns) if len(returns) > 1 else None
        row |= {
            f"ma_{n}": statistics.fmean(window_row["close"] for window_row in rows[-n:])
            for n in (7, 30)
        }
        row["price_range"], row["price_change"] = subtract_or_none(
            bar["high"], bar["low"]
        ), subtract_or_none(bar["close"], bar["open"])
        row["price_change_pct"] = (
            row["price_change"] / bar["open"] * 100 if bar["open"] else None
        )
    valid_rows = [
        {**row, "volume": int(row["volume"])}
        for row in rows
        if row["close"] > 0 and row["volume"] >= 0
    ]
    return deduplicate(valid_rows, "date")
