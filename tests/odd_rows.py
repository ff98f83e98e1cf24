"""Small input tables covering edge cases. All data, including corrupt records, is synthetic."""

import json
from datetime import date

import pyarrow as pa

from tests.helpers import at, epoch, listing_row, raw_row, record_line, landing_file_row

NAN = float("nan")
JAN_2 = date(2024, 1, 2)
JAN_20 = date(2024, 1, 20)
MAR_9 = date(2024, 3, 9)
WATCH_LIST = "ABC DEF GHI JKL MNO"

RAW_POSTS = [
    # Post versions: an exact duplicate, an edit, and ties resolved only by later sort columns.
    raw_row("a", "ABC bullish", selftext="$abc mooning, DEF too", engagement=10),
    raw_row("a", "ABC bullish", selftext="$abc mooning, DEF too", engagement=10),
    raw_row("a", "ABC bearish", selftext="DEF", engagement=3, ingest_date=JAN_2),
    raw_row("tie", "ABC", selftext=None),
    raw_row("tie", "ABC", selftext="sell DEF", num_comments=None),
    raw_row("tie", None, selftext="zzz"),
    raw_row("A", "ids keep their case: ABC", forum="STOCKS"),
    # Null IDs deduplicate to a single post; the empty string is a separate ID.
    raw_row(None, "GHI crash", "2024-01-02 09:00"),
    raw_row(None, "GHI ABC buy, said Acme Corp", "2024-01-03 09:00", engagement=None),
    raw_row("", "$new and $NEW and $ABC", forum=None),
    # Timestamps: near midnight, missing, invalid and extreme values.
    raw_row("up", "ABC rally", "2024-01-01 23:59:59.500", engagement=-4, ups=-9),
    raw_row("down", "ABC panic", "2024-01-01 23:59:59.499"),
    raw_row("undated", "DEF $new", None, engagement=None),
    raw_row("nan", "DEF dated version"),
    raw_row("nan", "DEF wins without a date", NAN),
    raw_row("millis", "JKL", 1.7e12),
    raw_row("minus", "JKL", -86400.5),
    raw_row("ancient", "JKL", epoch("0100-03-01 12:00")),
    raw_row("last", "MNO", "2024-02-25 10:00", ingest_date=JAN_2),
    # The latest ingest changes one post's date, leaving its old date empty, and duplicates another.
    raw_row("moved", "ONLY here", "2023-12-24 10:00"),
    raw_row("moved", "ONLY there", "2024-01-04 10:00", ingest_date=JAN_20),
    raw_row("down", "ABC panic", "2024-01-01 23:59:59.499", ingest_date=JAN_20),
    raw_row(
        "mute",
        "Quarterly earnings",
        "2024-02-27 10:00",
        ingest_date=JAN_20,
        selftext=None,
    ),
    # A post taken down after its original text was landed and loaded.
    raw_row("kept", "ABC rally"),
    raw_row("kept", "[taken down]", "2024-02-11 10:00", ingest_date=JAN_20),
    # Text edge cases.
    raw_row(
        "text",
        "café niño Maß ﬁne İbuy ıt",
        selftext="ABC.B don't A1 x_y\nbuyer SELL-off 🚀",
    ),
    raw_row("blank", None, selftext=None, forum=None, ups=None, engagement=None),
    raw_row(
        "names",
        "on acme",
        selftext="corp trust; 日本 and É&Co. (Intl.) but not acme corporal",
    ),
    raw_row("inside", "xacme corp, acme corp_x, a\\e+", forum="Other"),
    *(
        raw_row(f"list{n}", WATCH_LIST, f"2024-01-0{n} 12:00", forum="Lists")
        for n in (4, 5, 8)
    ),
]

LISTINGS = [
    # A large poll with mixed-case forum names. Stickied and downvoted posts count toward the cap.
    listing_row(1, "2024-03-09 10:00", "pin", stickied=True),
    listing_row(2, "2024-03-09 10:00", "low", score=-3, num_comments=2),
    *(
        listing_row(
            n << 18, "2024-03-09 10:01", f"p{n}", forum="STOCKS" if n % 2 else "stocks"
        )
        for n in range(1, 53)
    ),
    # Repeated fetches of one post: exact duplicates, tied timestamps, an edit and a revert.
    *[listing_row(1 << 30, "2024-03-09 11:05", "p1", score=5)] * 3,
    listing_row((1 << 30) + 1, "2024-03-09 11:05", "p1", score=7, title="DEF crash"),
    listing_row((1 << 30) + 2, "2024-03-09 11:05:10", "p1", score=6, title="DEF crash"),
    listing_row((1 << 30) + 3, "2024-03-09 11:05:20", "p1", score=6, selftext=None),
    listing_row(7, "2024-03-09 11:40:00.000001", "p1", score=None, num_comments=4),
    listing_row(
        8, "2024-03-09 23:59:59.999999", "p1", created_utc=epoch("2024-03-10 01:00")
    ),
    # Missing fields and text that requires JSON escaping.
    listing_row(
        10,
        "2024-03-10 07:30:00.250",
        "bare",
        **dict.fromkeys(
            [
                "title",
                "selftext",
                "score",
                "num_comments",
                "stickied",
                "permalink",
                "created_utc",
            ]
        ),
    ),
    listing_row(
        11,
        "2024-03-10 07:31",
        " pad\n",
        title='"Maß"\\\t 🚀\u2028',
        selftext="a\r\nGHI",
    ),
    listing_row(
        12,
        "2024-03-10 07:32",
        "a",
        title="ABC returns",
        created_utc=epoch("2024-01-01 10:00"),
    ),
    # Hourly batches that fail, have nothing to extract or are already landed, plus unknown forums.
    listing_row(20, "2024-03-10 08:00", None),
    listing_row(21, "2024-03-10 08:00", None),
    listing_row(22, "2024-03-10 08:01", "lost"),
    listing_row(23, "2024-03-10 09:00", None, stickied=True),
    listing_row(24, "2024-03-09 12:00", "p2"),
    listing_row(25, "2024-03-11 00:00", "x", forum="Elsewhere"),
    listing_row(26, "2024-03-11 00:00", "y", forum=None),
]

BAD_LINES = [
    '{"id": "cut", "title": "ABC ra',
    "<html>down</html>",
    '{"id": "a"} trailing',
    '{"id": "a"}{"id": "b"}',
    '{"id": "a"}, 1]',
    "{'id': 'a'}",
    "null",
    "[]",
    '[{"id": "a"}]',
    '"text"',
    '{"id": 7}',
    '{"id": "n", "forum": false, "title": ["x"]}',
    '{"id": "n", "title": {"id": 1}, "engagement": -0.5}',
    '{"id": "n", "title": 1.5, "num_comments": 2.5}',
    '{"id": "n", "num_comments": "7"}',
    '{"id": "n", "num_comments": 9223372036854775808}',
    '{"id": "n", "created_utc": "yesterday"}',
]

GOOD_LINES = [
    "{}",
    '{"id": "twice", "x": 1, "x": {"y": 2, "y": 3}, "created_utc": 1704103200}',
    ' {"ID": 7, "extra": {"id": 3}, "created_utc": 1704103200}\r',
    '{"id": "e\\u0073c", "title": "\\ud83d\\ude80 \\"buy\\" ABC\\n", "created_utc": 1.7041032e9}',
    '{"id": " p10\\t", "num_comments": -9223372036854775808, "forum": null}',
    record_line("a", "ABC is newer", "2024-01-05 10:00", selftext="Maß\u2028"),
]

_BATCH_FILES = [
    ("bad.jsonl", date(2024, 1, 1), "23", [*BAD_LINES, record_line("kept")]),
    ("good.jsonl", date(2024, 1, 1), "07", [*GOOD_LINES, "", " \t"]),
    (
        "early.jsonl",
        date(2024, 1, 1),
        "06",
        [record_line("down", "ABC panic", "2024-01-01 23:59:59.499")],
    ),
    (
        "first.jsonl",
        MAR_9,
        "12",
        [record_line("p2"), record_line("p10", engagement=-1)],
    ),
    (
        "retry.jsonl",
        MAR_9,
        "12",
        [record_line("p2", "DEF"), record_line("p2", permalink=5)],
    ),
    ("void.jsonl", date(2024, 3, 8), "00", ["", "not json"]),
]

BATCH_LINES = [
    {
        "line_id": 100 * file_idx + line_idx,
        "file_name": name,
        "ingest_date": day,
        "ingest_hour": hour,
        "json_line": line,
    }
    for file_idx, (name, day, hour, lines) in enumerate(_BATCH_FILES)
    for line_idx, line in enumerate(lines)
]

LANDING_FILES = [
    *(
        landing_file_row(name, "\n".join(lines), day, hour)
        for name, day, hour, lines in _BATCH_FILES
    ),
    landing_file_row("zero_bytes", b""),
    landing_file_row(
        "cut_off", landing_file_row("", record_line("z"))["file_bytes"][:-5]
    ),
    landing_file_row("huge_header", b"\xff\xff\xff\xff\x0f\x00a"),
    landing_file_row(
        "bad_byte", pa.compress(b'{"id": "\xff"}\n{"id": "ok"}', "snappy", asbytes=True)
    ),
    landing_file_row("marked", "\ufeff" + record_line("marked"), hour="08"),
    landing_file_row("no_lines", "", JAN_2),
]

_ERRORS = [403, 404, 429, 503, "429", False, {"code": 403}, None]
_CAPTURED = [
    *BAD_LINES,
    *GOOD_LINES,
    *GOOD_LINES,
    *(json.dumps({"error": error, "id": "e"}) for error in _ERRORS),
    '{"error": 429, "id": 7}',
    '{"id": "s", "stickied": "yes"}',
    '{"id": "s", "stickied": true, "score": -3, "permalink": "/p/s"}',
    "",
    " \t\r",
]

CAPTURE_LINES = [
    {
        "line_id": line_idx,
        "fetched_at": at(["2024-03-09 23:59:59", "2024-03-10 00:00"][line_idx % 2]),
        "polled_forum": (
            "silent" if not line.strip() else ["Stocks", "stocks", "x"][line_idx % 3]
        ),
        "json_line": line,
    }
    for line_idx, line in enumerate(_CAPTURED)
]

MANIFEST_LINES = [
    {"ingest_date": MAR_9, "ingest_hour": hour, "id_line": line}
    for hour, lines in {
        "10": ["\tp3\r", "P4", "", "p3"],
        "12": [" p2 ", " \t", "%abc"],
    }.items()
    for line in lines
]

_LABEL_VALUES = [
    *[("a", "NEGATIVE", ["ABC", "DEF"])] * 4,
    ("a", "POSITIVE", None),
    ("up", "POSITIVE", ["ABC", None, "ABC"]),
    ("up", "positive", ["abc", "", "ABC\n", "$ABC", "ABC.B", "TOOLONG", "É"]),
    ("down", "NEGATIVE", []),
    ("down", "POSITIVE", []),
    ("last", "POSITIVE", ["MNO"]),
    ("last", "POSITIVE ", None),
    ("stranger", "NEGATIVE", ["A1"]),
    *[("stranger", "MIXED", None)] * 2,
    ("text", None, None),
    ("text", "", None),
]

POST_LABELS = [
    {
        "label_id": label_id,
        "post_id": post_id,
        "labeled_at": at("2024-03-01"),
        "sentiment": sentiment,
        "tickers": tickers,
    }
    for label_id, (post_id, sentiment, tickers) in enumerate(_LABEL_VALUES)
]

SYMBOLS = [
    {"symbol": symbol, "company": company, "sector": sector}
    for symbol, company, sector in [
        ("ABC", "Acme Corp", "Tools"),
        ("ABC.B", "Acme Corp", "Tools"),
        ("DEF", "Acme Corp Trust", "Tools"),
        ("GHI", "É&Co. (Intl.)", None),
        ("JKL", "日本", "Food"),
        ("MNO", None, "Food"),
        ("B", " ", None),
        ("new", "A\\E+", "Food"),
    ]
]

SYMBOL_PRICES = [
    {"symbol": symbol, "price_date": date(2024, 1, day), "close_price": close}
    for symbol, closes in {
        "ABC": [
            (1, 10.0),
            (1, 11.0),
            (2, 12.0),
            (2, 12.0),
            (3, 9.0),
            (4, 0.0),
            (5, 9.5),
            (9, 8.0),
        ],
        "DEF": [(1, 5.0), (4, 5.0), (5, 5.0), (6, NAN), (7, None), (8, 5.0), (9, 5.0)],
        "GHI": [(6, 1.0)],
    }.items()
    for day, close in closes
]

COIN_PRICES = [
    {"price_date": date(2024, 1, day), "close_price": close}
    for day, close in [
        (1, 100.0),
        (1, 101.0),
        (1, None),
        (2, None),
        (3, 0.0),
        (30, 5.0),
    ]
]

TABLES = {
    "raw_posts": RAW_POSTS,
    "listings": LISTINGS,
    "batch_lines": BATCH_LINES,
    "landing_files": LANDING_FILES,
    "capture_lines": CAPTURE_LINES,
    "manifest_lines": MANIFEST_LINES,
    "forums": [{"forum": name} for name in ("stocks", "Stocks", "Quiet", " Elsewhere")],
    "post_labels": POST_LABELS,
    "symbols": SYMBOLS,
    "symbol_prices": SYMBOL_PRICES,
    "coin_prices": COIN_PRICES,
}
