"""Synthetic API responses, HTML pages and CSV files for tests. Many are intentionally malformed."""

import csv
import io
import json
from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta
from itertools import cycle
from random import Random

RUN_DATES = [date(2024, 6, day) for day in (24, 25, 26)]
RUN_WITHOUT_BARS = date(2024, 6, 27)
RUN_WITHOUT_QUOTES = date(2024, 6, 28)

_MALFORMED_JSON = (
    None,
    "",
    " ",
    "null",
    "[]",
    "[{}]",
    "7",
    '"text"',
    "{",
    "<html>",
    "{} {}",
    "{},{}",
    "{'a': {}}",
)
# Trailing text after a complete body that could parse if the body were interpolated into a JSON array or object.
JSON_INJECTION_SUFFIXES = (
    '],"x":[1',
    '],"x":[{}',
    '],"_closed":true} junk',
    "]}} junk",
    ']},"_parts":{"x":[{}',
    ',"x":1',
)
_LONG_TITLE = "A made-up story that is long enough"


def build_series_response(*bars: tuple[str, str]) -> str:
    """Build a daily time series response from (date, pipe-delimited JSON values) pairs."""

    def format_fields(values: str) -> str:
        return ", ".join(
            f'"{9 - index}. field": {value}'
            for index, value in enumerate(values.split("|"))
        )

    series = ", ".join(f'"{day}": {{{format_fields(values)}}}' for day, values in bars)
    return f'{{"Meta Data": {{"2. Symbol": "OTHER"}},\n "Time Series (Daily)": {{{series}}}}}'


def generate_edge_case_documents(rng: Random) -> dict[str, list[dict]]:
    """Generate edge-case rows for the five input tables that hold raw documents."""
    return {
        "stock_payloads": _generate_stock_payloads(rng),
        "crypto_payloads": _generate_quote_payloads(rng),
        "history_payloads": _generate_history_payloads(rng),
        "news_pages": _generate_pages(rng),
        "staged_files": _generate_staged_files(rng),
    }


def _generate_stock_payloads(rng: Random) -> list[dict]:
    def generate_bar() -> str:
        prices = [f'"{rng.uniform(9, 11):.4f}"' for _ in range(30)] + [
            "null",
            '"0"',
            '"-2.5"',
            "10.25",
        ]
        return "|".join(
            [
                *rng.choices(prices, k=4),
                rng.choice(['"700"'] * 9 + ["12", "null", '"-1"']),
            ]
        )

    days = [str(date(2024, 5, 1) + timedelta(offset)) for offset in range(40)]
    day, valid_bar = days[0], '"1"|"2"|"1"|"2"|"5"'
    bodies = [
        build_series_response(
            *((bar_date, generate_bar()) for bar_date in rng.sample(days, size))
        )
        for size in (40, 38, 35, 9, 3, 1)
    ]
    bodies += [
        build_series_response((bar_date, valid_bar))
        for bar_date in ("2024-02-29", "2023-02-29", "2024-5-1", f"{day} 16:00", "")
    ]
    closes = (
        '"N/A"',
        '""',
        '"1,5"',
        '"nan"',
        "NaN",
        '" 2"',
        "true",
        "[1]",
        '"+2."',
        "12345678.5",
        "0.0001",
    )
    bodies += [
        build_series_response((day, f'"1"|"2"|"1"|{close}|"5"')) for close in closes
    ]
    bodies += [
        build_series_response((day, f"1|2|1|2|{volume}"))
        for volume in ('"1.5"', '"7.0"', "9007199254740993")
    ]
    bodies += [
        build_series_response((day, "1|2|1|2")),
        build_series_response((day, "1|2|1|2|5|6")),
        build_series_response(
            (day, "1|2|1|3|5"), (days[1], valid_bar), (day, "1|2|1|4|5")
        ),
        build_series_response((day, '1|2|1|"replaced"|5'), (day, valid_bar)),
        build_series_response((day, "null|null|null|null|null")),
        build_series_response((day, valid_bar))[:-1],
        build_series_response((day, valid_bar)) + " trailing",
        *(
            build_series_response((day, valid_bar)) + suffix
            for suffix in JSON_INJECTION_SUFFIXES
        ),
        build_series_response((day, valid_bar)).lower(),
        build_series_response(),
        *(
            f'{{"Time Series (Daily)": {value}}}'
            for value in ("null", "[]", '"none"', f'{{"{day}": null}}')
        ),
        f'{{"Time Series (Daily)": {{"{day}": [1, 2, 3, 4, 5]}}}}',
        r'{"Error Message": "Bad call", "Note": "Slow \"down\" é"}',
        '{"Note": 5, "Error Message": "Bad call"}',
        '{"note": "lower case", "Note": null}',
        "{}",
        *_MALFORMED_JSON,
    ]
    rows = _generate_payloads(
        rng, bodies, failed_run=RUN_WITHOUT_BARS, other_run=RUN_WITHOUT_QUOTES
    )
    return _add_duplicates(
        [
            {**row, "symbol": symbol}
            for row, symbol in zip(rows, cycle(["HOT", "HOT", "NA", "hot"]))
        ]
    )


def _generate_quote_payloads(rng: Random) -> list[dict]:
    prices = (
        "100",
        "100.01",
        "1e4",
        "2.5e-7",
        '"12.5"',
        '"n/a"',
        '"inf"',
        "1e999",
        "null",
        "true",
        "[1]",
        "-1",
    )
    bodies = [
        json.dumps(
            {
                "hotcoin": {
                    "usd": 1000,
                    "usd_market_cap": None,
                    "usd_24h_vol": "7",
                    "usd_24h_change": -2.5,
                }
            }
        ),
        "{"
        + ", ".join(
            f'"coin {index}": {{"usd": {price}}}' for index, price in enumerate(prices)
        )
        + "}",
        '{"twice": {"usd": 1}, "Twice": {"usd": 3}, "twice": {"usd": 2}}',
        '{"repriced": {"usd": 1, "usd": 2}}',
        '{"": {}, " é.x ": {"USD": 5, "extra": {"usd": 6}}}',
        '{"good": {"usd": 1}, "error": "Some ids were skipped"}',
        '{"good": {"usd": 1}, "absent": null}',
        '{"listed": [], "good": {"usd": 1}}',
        '{"good": {"usd": NaN}}',
        "{}",
        *_MALFORMED_JSON,
    ]
    return _add_duplicates(
        _generate_payloads(
            rng, bodies, failed_run=RUN_WITHOUT_QUOTES, other_run=RUN_WITHOUT_BARS
        )
    )


def _generate_history_payloads(rng: Random) -> list[dict]:
    fetched_at = datetime(2024, 6, 24, 6, tzinfo=UTC)
    now = int(fetched_at.timestamp()) * 1000
    day_ms = 86_400_000
    timestamps = [
        now + 1,
        now,
        now,
        now - 1,
        now - 30 * day_ms,
        now - 30 * day_ms - 1,
        now - 3 * day_ms,
        now - 3 * day_ms,
        -1,
    ]
    prices = [1.5, 2, 3.25, 4, 0, -1, None]
    bodies = [
        json.dumps(
            {"prices": [[ts, rng.choice(prices)] for ts in timestamps], "caps": "?"}
        )
        for _ in range(6)
    ]
    pairs = (
        f"[{now}]",
        f"[{now}, 1, 2]",
        f"[{now}.5, 1]",
        f'["{now}", 1]',
        f'[{now}, "1"]',
        "[null, 1]",
        "null",
    )
    bodies += [
        f'{{"prices": [[{now}, 9], {pair}]}}'
        for pair in (*pairs, f"[{now}, true]", f"[{now}.0, 8]")
    ]
    bodies += [
        '{"prices": []}',
        '{"prices": null}',
        '{"prices": {}}',
        "{}",
        *_MALFORMED_JSON,
    ]
    rows = _generate_payloads(rng, bodies, RUN_DATES[0], RUN_DATES[0])
    coins = cycle(["hotcoin", "unpolled"])
    return _add_duplicates(
        [
            {**row, "crypto_id": coin, "fetched_at": fetched_at}
            for row, coin in zip(rows, coins)
        ]
    )


def _generate_payloads(
    rng: Random, bodies: Sequence[str | None], failed_run: date, other_run: date
) -> list[dict]:
    """Assign response bodies to runs round-robin.

    The first body is also added to ``failed_run`` with HTTP 500 and a null status, and to ``other_run`` with HTTP 200.
    """
    responses = [
        (run_date, 200, body) for run_date, body in zip(cycle(RUN_DATES), bodies)
    ]
    responses += [
        (failed_run, 500, bodies[0]),
        (failed_run, None, bodies[0]),
        (other_run, 200, bodies[0]),
    ]
    return [
        {
            "payload_id": payload_id,
            "run_date": run_date,
            "fetched_at": _scheduled_time(run_date),
            "http_status": status,
            "body": body,
        }
        for payload_id, (run_date, status, body) in zip(
            rng.sample(range(1000), len(responses)), responses
        )
    ]


def _generate_pages(rng: Random) -> list[dict]:
    def build_anchors(attributes: str) -> list[str]:
        return [
            f'<a {attributes} href="/a?x=1&amp;y=2">\xa0 {_LONG_TITLE} &amp; <b>bullish</b>\n</a>',
            f"<A {attributes.replace('class', 'CLASS')} HREF='https://other.example/b'>{_LONG_TITLE} on a merger</A>",
            f'<a {attributes} href="no-slash"><img src="i.png">{_LONG_TITLE}<!-- x --><script>"y"</script> on loss</a>',
            f'<a {attributes} href="/repeat">{_LONG_TITLE} on a merger</a>',
            f'<a {attributes} href="/twenty">{"&#x1F4C8;" * 20}</a>',
            f'<a {attributes} href="/nineteen">{"&#x1F4C8;" * 19}</a>',
            f'<a {attributes} href="/blank">&nbsp;</a>',
            f'<a {attributes} title="a > b" href=/bare>{_LONG_TITLE} with <span>an unclosed span</a>',
            f'<a {attributes} href="">{_LONG_TITLE} but has an empty link</a>',
            f"<a {attributes}>{_LONG_TITLE} but has no link</a>",
        ]

    def render_items(template: str, attributes: str = "") -> str:
        return "".join(
            template.format(anchor)
            for anchor in rng.choices(build_anchors(attributes), k=12)
        )

    non_matching_html = (
        f"""<script>show('<a class="link subtle-link" href="/ad">{_LONG_TITLE}</a>')</script>"""
        f'<!-- <h3 class="Mb(5px)" href="/old">{_LONG_TITLE}</h3> -->'
        f'<a class="links Link subtle-links" data-class="link" href="/menu">{_LONG_TITLE}</a><h3 class="mb(5px)">x</h3>'
    )
    stream_tag = '<section data-test="news-stream">'
    table_tag = '<table class="wide fullview-news-outer">'
    subtle_link_attr = 'class="subtle-link"'
    row_template = '<tr><td>{}<a href="/second">Second</a></td></tr>'
    layouts = {
        "primary": [
            render_items('<h3 class="Mb(5px)">{}</h3>', subtle_link_attr),
            f'<h3 class="x  Mb(5px)" href="/own">{_LONG_TITLE}</h3>'
            + render_items("{}", subtle_link_attr),
            render_items("<li>{}</li>", subtle_link_attr)
            + stream_tag
            + render_items("{}"),
            f"{stream_tag}<section></section>{render_items('{}')}</section>",
            f"{stream_tag}</section>{stream_tag}{render_items('{}')}</section>",
        ],
        "secondary": [
            render_items("<p>{}</p>", 'class="tab\tlink"'),
            f'<div><a class="link" href="/open">{_LONG_TITLE}</div>outside<a class="link" href="/cut">{_LONG_TITLE} but cut',
        ],
        "tertiary": [
            f"<table><tr><td><a href='/x'>Other</a></td></tr></table>{table_tag}<tr><th>Time</th></tr>{render_items(row_template)}",
            f"{table_tag}{render_items(row_template)}</table>{table_tag}{render_items(row_template)}</table>",
        ],
    }
    responses = [
        (source, 200, non_matching_html + html)
        for source, pages in layouts.items()
        for html in pages
    ] * 3
    responses += [
        (source, 200, html)
        for source in layouts
        for html in (None, "", "<p>Consent</p></b>")
    ]
    responses += [
        (source, status, layouts[source][1])
        for source in layouts
        for status in (404, None)
    ]
    rows = [
        {
            "page_id": page_id,
            "run_date": (run_date := rng.choice([*RUN_DATES[:2], RUN_WITHOUT_BARS])),
            "symbol": rng.choice(["HOT", "HOT", "NA", "AAA", "aaa", ""]),
            "source": source,
            "url": f"https://{source}.example:8443/quote?t=1",
            "fetched_at": _scheduled_time(run_date),
            "http_status": status,
            "html": html,
        }
        for page_id, (source, status, html) in zip(
            rng.sample(range(1000), len(responses)), responses
        )
    ]
    return _add_duplicates(rows)


def _generate_staged_files(rng: Random) -> list[dict]:
    edge_case_numbers = [
        "",
        "N/A",
        "nan",
        "inf",
        "1_000",
        "12d",
        "1e3",
        " 2.5 ",
        "0",
        "-4",
        "-0.5",
        ".5",
        "1e999",
    ]
    numbers = [f"{rng.uniform(1, 200):.2f}" for _ in range(80)] + edge_case_numbers
    days = [str(date(2024, 5, 1) + timedelta(offset)) for offset in range(50)] + [
        "",
        "2024-02-30",
        "5/1/2024",
    ]
    timestamps = [
        "2024-06-24 06:00:00",
        "2024-06-24 23:59:59.123456",
        "2024-06-24T06:00:00",
        "2024-13-01 00:00:00",
        "x",
    ]
    names = ["HOT", "HOT", "HOT", "NA", "a,b", " HOT", "Ａ", "\U0001f4c8", ""]
    titles = [
        "Bullish growth",
        " Bullish growth\xa0",
        'Say "loss", then\nstop',
        "a\r\n\r\nb",
        "back\\",
        '"',
        " ",
        "",
    ]
    datasets = {
        "stock": {
            "date": days,
            "symbol": names,
            **dict.fromkeys(("open", "high", "low", "close", "volume"), numbers),
        },
        "crypto": {
            "crypto_id": names,
            "price_usd": numbers,
            "market_cap": numbers,
            "timestamp": timestamps,
        },
        "news": {
            "symbol": names,
            "title": titles,
            "url": titles,
            "source": names,
            "scraped_at": timestamps,
        },
        "portfolio": {
            "user_id": ["1", "2.0", ""],
            "symbol": names,
            "quantity": numbers,
            "purchase_date": days,
        },
    }

    def generate_csv(dataset: str, num_rows: int) -> str:
        choices = {**datasets[dataset], "extra": titles}
        buffer = io.StringIO()
        header = rng.sample(list(choices), len(choices))
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerows(
            [
                header,
                [],
                *(
                    [rng.choice(choices[column]) for column in header]
                    for _ in range(num_rows)
                ),
            ]
        )
        return buffer.getvalue()

    files = [
        (run_id, name, generate_csv(name, 120))
        for run_id in ("full", "retried", "retried", "NA")
        for name in datasets
    ]
    files += [
        ("thin", "stock", generate_csv("stock", 2).rstrip()),
        ("thin", "crypto", "price_usd\nx"),
    ]
    files += [
        ("thin", "news", "\n"),
        ("thin", "portfolio", None),
        ("unknown", "other", "a\n1\n"),
    ]
    files += [
        ("no quotes", name, generate_csv(name, 0 if name == "crypto" else 9))
        for name in datasets
    ]
    files += [
        ("emptied", "stock", generate_csv("stock", 9)),
        ("emptied", "stock", ""),
        ("emptied", "crypto", "a\n1"),
    ]
    return [
        {
            "file_id": 7 * index,
            "run_id": run_id,
            "scheduled_at": _scheduled_time(RUN_DATES[index % 2]),
            "file_name": f"{dataset}_data.csv",
            "written_at": _scheduled_time(RUN_DATES[1])
            + timedelta(microseconds=rng.randrange(10**9)),
            "content": content,
        }
        for index, (run_id, dataset, content) in enumerate(files)
    ]


def _scheduled_time(run_date: date) -> datetime:
    return datetime.combine(run_date, time(6), UTC)


def _add_duplicates(rows: list[dict]) -> list[dict]:
    return rows + rows[::5] + rows[:1] * 3
