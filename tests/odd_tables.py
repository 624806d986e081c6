"""Small input tables of edge-case rows. All data is synthetic, including the malformed text."""

from datetime import date, datetime

import numpy as np

from tests.building import FETCHED_AT, FeedBuilder, date_at_offset

NAN, INF = float("nan"), float("inf")
LATER_FETCHED_AT = datetime(2024, 7, 1)
HEADER = "date,dividends,splits,open,high,low,close,volume,ticker"


def make_price_line(when="2024-01-01", close="1.5", volume="10", ticker="A"):
    """Return one CSV line of a vendor price file."""
    return f"{when},0,0.0,1,2,.5,{close},{volume},{ticker}"


def make_csv_text(*lines):
    return "\n".join([HEADER, *lines]) + "\n"


def make_request_body(table_id="t", uri="a.csv", flag="0"):
    return f'{{"table_id": "{table_id}", "uri": "{uri}", "replace_flag": {flag}}}'


def add_long_series(feeds):
    """Add tickers with enough history for training. Cyclical prices provide a learnable signal."""
    weekdays = [offset for offset in range(-3_640, 260) if offset % 7 < 5]
    weekdays_with_gaps = weekdays[:900] + weekdays[1_300:-60]
    # Per ticker: day offsets, then close, volume and dividend overrides keyed by row index.
    ticker_specs = {
        "CYCLE": (weekdays, {}, {}, {}),
        "DIRTY": (
            weekdays,
            {700: 0.0, 701: None, 1_500: NAN},
            {900: None},
            {1_000: -0.5},
        ),
        "HALTED": (
            weekdays_with_gaps,
            {},
            dict.fromkeys(range(1_000, 1_060), 0),
            {899: 0.3},
        ),
        "NEGATIVE": (weekdays, {}, {}, {400: 99.0}),
        "WIPED": (weekdays, {300: 40.0}, {}, {300: 40.0}),
        "YOUNG": (weekdays[-1_300:], {}, {}, {}),
        "FLAT": (weekdays, dict.fromkeys(range(len(weekdays)), 5.0), {}, {}),
    }
    for seed, (ticker, (day_offsets, closes, volumes, dividends)) in enumerate(
        ticker_specs.items()
    ):
        feeds.listing(ticker, dataset="long")
        rng = np.random.default_rng(seed)
        for i, offset in enumerate(day_offsets):
            close = round(50 + 12 * np.sin(offset / 70 + seed) + rng.normal(0, 0.5), 2)
            volume = volumes.get(i, int(rng.integers(1, 900)))
            fetch_kwargs = {
                "fetched_at": (
                    FETCHED_AT
                    if date_at_offset(offset) < LATER_FETCHED_AT.date()
                    else LATER_FETCHED_AT
                )
            }
            feeds.bar(
                ticker,
                date_at_offset(offset),
                closes.get(i, close),
                volume=volume,
                **fetch_kwargs,
            )
            feeds.action(
                ticker, date_at_offset(offset), dividends.get(i, 0.0), **fetch_kwargs
            )


def make_edge_case_feeds():
    feeds = FeedBuilder()
    special_char_ticker = 'Q,"é"\r\n\n #\\_x'
    for ticker in ("A", "B_1", "", " a ", "A", None, "  ", "NOPE", "OLD"):
        feeds.listing(ticker)
    feeds.listing("SPY", None, dataset="007")
    feeds.listing("B_1", "Stock", dataset="007")
    feeds.listing(
        special_char_ticker,
        "crypto",
        dataset="é/ü =",
        name=" x ",
        notes='a\r\nb\rc\\"',
        venue="",
    )
    feeds.listing("A", dataset="")
    feeds.listing("NOPE", dataset="no feed")

    feeds.walk("A", [0, 1, 2, 3, 7, 8, 31, 95], seed=1)
    feeds.walk("B_1", [2, 3, 4], seed=2)
    feeds.walk("", [1, 4], seed=3)
    feeds.walk(special_char_ticker, [-3, 5, 6], seed=4)
    feeds.walk("UNLISTED", [50], seed=5)
    feeds.walk("SPY", [0, 200], seed=6, fetched_at=LATER_FETCHED_AT)
    feeds.bar("A", date_at_offset(1), None, open=NAN)
    feeds.bar(
        "A", date_at_offset(1), 7.0, fetched_at=LATER_FETCHED_AT, high=INF, volume=2**62
    )
    feeds.bar("A", date_at_offset(2), 9.0, fetched_at=datetime(2023, 1, 1))
    feeds.bar("A", date_at_offset(3), NAN, volume=None)
    feeds.bar("A", date_at_offset(4), -1.0, fetched_at=LATER_FETCHED_AT)
    feeds.bar("A", date_at_offset(96), 0.0, fetched_at=LATER_FETCHED_AT)
    for offset, dividends in [
        (1, 8.0),
        (2, -1.0),
        (3, 1.0),
        (4, 1.0),
        (7, NAN),
        (9, 2.0),
    ]:
        feeds.action(
            "A",
            date_at_offset(offset),
            dividends,
            fetched_at=LATER_FETCHED_AT if offset < 3 else FETCHED_AT,
        )
    invalid_timestamps = [
        None,
        "",
        "NaT",
        "2023-02-29 00:00",
        "2024-1-5 00:00:00",
        "2024-01-1 00:00",
    ]
    for timestamp in [
        *invalid_timestamps,
        "2024-01-11",
        date(1979, 12, 31),
        date(1899, 12, 30),
    ]:
        feeds.bar("B_1", timestamp, 3.0)
        feeds.action("B_1", timestamp, 0.5)
    feeds.action(special_char_ticker, date(1899, 12, 31), 0.5)
    feeds.action("OLD", date(1899, 12, 30), 1.0)
    feeds.action("OLD", date(1500, 1, 1), 1.0)
    add_long_series(feeds)
    feeds.bars += feeds.bars[::3]
    feeds.actions += feeds.actions[::4]
    return feeds


def make_edge_case_series():
    observations = [
        (-8, 1.0),
        (-1, 2.0),
        (-1, NAN),
        (0, 3.0),
        (6, -4.0),
        (20, 5.0),
        (60, None),
    ]
    rows = [
        {
            "ticker": ticker,
            "frequency": frequency,
            "date": date_at_offset(offset),
            "value": value,
        }
        for ticker in ("A", "UNLISTED", "NOPE")
        for frequency in ("week", "month", "quarter", "Week")
        for offset, value in observations
    ]
    rows.append({"ticker": "A", "frequency": "week", "value": 9.0})
    rows_with_ids = [row | {"obs_id": obs_id} for obs_id, row in enumerate(rows)]
    return rows_with_ids + rows_with_ids[::2]


def make_edge_case_files():
    invalid_lines = [
        make_price_line() + ",extra",
        "2024-01-01,0",
        " ",
        make_price_line(ticker='"open'),
        make_price_line(ticker='"closed"late'),
        *(
            make_price_line(when=date_str)
            for date_str in ("2023-02-29", "2024-1-1", "2024-01-01 ")
        ),
        *(
            make_price_line(close=x)
            for x in ('"1,204.5"', "NaN", "1e999", "1d", " 1", "0x10", ".")
        ),
        *(make_price_line(volume=x) for x in ("1.0", "9223372036854775808", "1e3")),
    ]
    valid_lines = [
        make_price_line(
            when='"2024-01-02"', close="+1.E2", volume="-5", ticker='" a,""b"" "'
        ),
        "",
        ',,,,,,"",,""',
        make_price_line(),
        make_price_line(close="-.25e-1"),
        make_price_line(when="2024-01-04", close=""),
    ]
    contents = [
        ("a.csv", "﻿x,y\r\n" + "\r\n".join(valid_lines)),
        (
            "a.csv",
            make_csv_text(
                make_price_line(close="3"),
                make_price_line(when="2024-01-02", close="7"),
            ),
        ),
        ("a.csv", make_csv_text(make_price_line(), *invalid_lines)),
        ("b.csv", make_csv_text(make_price_line(ticker="B"))),
        ("b.csv", None),
        ("c.csv", ""),
        ("C.csv", HEADER),
        ("d.csv", make_csv_text("junk")),
    ]
    files = [
        (file_id, uri, datetime(2024, 6 + file_id % 3, 1), content)
        for file_id, (uri, content) in enumerate(contents)
    ]
    return files + files[:3]


def make_edge_case_requests():
    flags = ["0", "1", "2", "true", "false", "1.0", '"1"', "null", "1e0", "[1]", "0"]
    bodies = [make_request_body(flag=flag) for flag in flags]
    bodies += [make_request_body("T", uri, "1") for uri in ("b.csv", "d.csv", "z.csv")]
    bodies += [
        None,
        "",
        "{}",
        "null",
        "{'a': 1}",
        make_request_body()[:-1],
        f"[{make_request_body()}]",
    ]
    bodies += [
        make_request_body() + suffix for suffix in (" \n", "x", "{}", "]", ",{}")
    ]
    bodies += [
        make_request_body(table_id=""),
        make_request_body(uri=""),
        '{"table_id": 7, "uri": "a.csv"}',
    ]
    bodies += [
        '{"table_id": "t", "uri": "a.csv", "x": {"replace_flag": 1}, "Replace_Flag": 1}'
    ]
    timestamps = [
        datetime(2024, 6, 1),
        datetime(2024, 7, 2),
        datetime(2024, 5, 1),
        datetime(2024, 9, 1),
    ]
    rows = [
        (timestamp, " Application/JSON ; v=1", body)
        for timestamp in timestamps
        for body in bodies
    ]
    rows += [
        (LATER_FETCHED_AT, content_type, make_request_body())
        for content_type in (None, "text/plain", "application/json5")
    ]
    requests = [(request_id, *row) for request_id, row in enumerate(rows)]
    return requests + requests[::5]


def make_edge_case_sheets():
    header = (
        "Open_Z,Close_A_B,Open_C,note,Close_A_B,Adj Close_D,Low_,Volume_A_B,close_E"
    )
    cells = [
        "1,2,x,3,4,5,1200.0,6",
        ",,,,,,,",
        "NaN,#N/A,,,,,-,",
        '1e999,"2",,,,, 1,',
        "1,2",
    ]
    lines = [f"2024-01-01,{text}" for text in cells] + ["", f"2024-02-30,{cells[0]}"]
    long_sheet = "\n".join(
        [
            "date,High_H",
            *(f"{date_at_offset(offset)},{offset}" for offset in range(300)),
        ]
    )
    return [
        (1, "\r\n".join([header, *lines])),
        (2, None),
        (3, "date"),
        (4, long_sheet + "\n"),
    ]


def make_edge_case_tables():
    volatilities = [
        (1, "A", date_at_offset(1), 0.1),
        (2, "A", date_at_offset(1), NAN),
        (3, "A", date_at_offset(40), 0.3),
    ]
    volatilities += [
        (4, "A", None, 0.4),
        (5, "UNLISTED", date_at_offset(1), 0.5),
        (6, "NOPE", date_at_offset(1), 0.6),
    ]
    return {
        **make_edge_case_feeds().tables(),
        "ticker_series": make_edge_case_series(),
        "market_series": make_edge_case_series(),
        "option_vols": volatilities * 2,
        "csv_files": make_edge_case_files(),
        "load_requests": make_edge_case_requests(),
        "wide_sheets": make_edge_case_sheets(),
    }
