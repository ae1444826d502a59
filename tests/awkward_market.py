"""Generate a small edge-case dataset with many ties, nulls, boundary values and malformed strings.

All data is synthetic, including the corrupted files and messages. Values are sampled from short lists so that
collisions that are rare in real data occur frequently.
"""

import json
import math
import random
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from quotelake.schemas import MEASURES, QUOTE_COLUMNS, STANDARD_HEADER
from quotelake.sources.exports import EXPORT_SCHEMAS, export_path
from tests.builders import INF, NAN, make_arrow_table, timestamp_at, date_hour_at

UNDERLYINGS = ("U", "u", "É", "😀", "ｚ")
DEFAULT_DELTAS = {"90": 0.75, "99.9999": 0.625, "100": 0.375, "105": 0.25, "110": 0.125}
HOURS = (*range(10, 38), 61, 62, 87)
VOLUMES = (
    "0.00",
    "0.50",
    "1",
    "1.0",
    " 2.5 ",
    "7",
    "0.004",
    "0.005",
    "1e2",
    "-2",
    "3000000000",
    "0E-8",
    "x",
    "",
    None,
)
DIRTY_TEXT = {
    "date": (
        "2025-3-4",
        "2025-03",
        "2025",
        "2025-02-30",
        "04/03/2025",
        "2025-03-03T13:00",
        "202503",
        "1969-12-31",
    ),
    "hour": ("7.9", "24", "-1", "1e1", " 07 ", "+3", ".5", "2147483648"),
    "strike": (
        "250307-48000",
        "0.925",
        "-1.005",
        "1e3",
        "9999999999999999.994",
        "10000000000000000",
    ),
    "measure": (
        "NaN",
        "nan",
        "inf",
        "-Infinity",
        "-0.0",
        "1,5",
        "1.5f",
        "2D",
        "0x1p3",
        "16777217",
        "1e-50",
        "\t1\n",
    ),
}
NOTES = (
    "plain",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "two\r\nlines",
    "tab\there",
    "再確認 📉",
    "n" * 20_000,
)


def write_edge_case_market(folder: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    contracts = _generate_listings()
    quotes = _generate_quotes(rng, contracts)
    requests = _generate_requests(rng)
    tables = {
        "option_listings": contracts[2:],
        "quote_history": _generate_history(rng, quotes),
        "raw_quotes": _generate_raw_quotes(rng, quotes),
        "quote_files": _generate_files(rng, quotes),
        "quote_docs": _generate_documents(rng, quotes),
        "index_ticks": _generate_ticks(rng),
        "job_requests": requests,
        "job_reports": _generate_reports(rng, requests),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(EXPORT_SCHEMAS[name], rows), export_path(str(folder), name)
        )


def _generate_listings() -> list[dict]:
    return [
        {
            "symbol": f"{underlying}-{expiry}-{strike}-{option_type}",
            "underlying": underlying,
            "type": option_type,
            "strike": Decimal(strike),
            "listed_at": timestamp_at(12 if strike == "110" else -48),
            "expires_at": timestamp_at(expiry),
        }
        for underlying in UNDERLYINGS
        for expiry in ((32, 32 + 7 * 24, 1200.5) if underlying == "U" else (88,))
        for strike in DEFAULT_DELTAS
        for option_type in "CP"
    ]


def _generate_quotes(rng: random.Random, contracts: list[dict]) -> list[dict]:
    quotes = []
    for contract in contracts:
        top_of_book = {}
        for hour in HOURS:
            quote = {name: rng.choice((0.5, 1.0, 1.5, 2.5, 4.0)) for name in MEASURES}
            if not top_of_book or rng.random() < 0.4:
                top_of_book = {
                    name: quote[name]
                    for name in MEASURES
                    if name.startswith(("best_bid", "best_ask"))
                }
            base_iv = (
                1
                + math.sin(hour if contract["underlying"] in "Uu" else hour * hour) / 2
            )
            default_delta = DEFAULT_DELTAS[str(contract["strike"])]
            delta = rng.choice(
                (0, 0.125, 0.25, 0.375, 0.625, 0.75, 1, *[default_delta] * 10)
            )
            quote |= (
                top_of_book
                | date_hour_at(hour)
                | {name: contract[name] for name in ("symbol", "underlying", "type")}
            )
            quote |= {
                "strike": str(contract["strike"]),
                "mark_iv": (
                    0.5
                    if contract["underlying"] == "ｚ"
                    else base_iv + rng.choice((0, 0, 0.01, 0.02, 9))
                ),
                "delta": delta if quote["type"] == "C" else -delta,
                "volume_contracts": rng.choice(VOLUMES),
                "volume_usdt": rng.choice(VOLUMES),
            }
            if rng.random() < 0.9:
                quotes.append(_corrupt_quote(rng, quote))
    return quotes


def _corrupt_quote(rng: random.Random, quote: dict) -> dict:
    overrides = {
        rng.choice(MEASURES): rng.choice((None, NAN, INF, -INF, 0.0, -0.0, -1.0))
    }
    if rng.random() < 0.3:
        overrides[rng.choice(QUOTE_COLUMNS)] = None
    if rng.random() < 0.02:
        overrides["hour"] = rng.choice((24, -1))
    if rng.random() < 0.02 and quote["symbol"]:
        overrides["symbol"] = f" {quote['symbol'][:-1]}{quote['symbol'][-1].lower()}"
    return quote | overrides


def _generate_history(rng: random.Random, quotes: list[dict]) -> list[dict]:
    restated = [_corrupt_quote(rng, quote) for quote in rng.choices(quotes[::5], k=300)]
    hot_key_rows = [
        quotes[40] | {"open": rng.choice((0.0, -0.0, NAN))} for _ in range(200)
    ]
    rows = (
        quotes
        + restated
        + rng.choices(quotes[::5] + restated, k=400)
        + hot_key_rows
        + [{}, {}]
    )
    rng.shuffle(rows)
    last_load = [
        row | {"volume_contracts": "0"}
        for row in rows
        if row.get("date") == timestamp_at(87).date()
    ] + [{}]
    load_ids = [i // 300 for i in range(len(rows))] + [98] * 20 + [99] * len(last_load)
    return [
        row
        | {
            "row_id": (i - 100) * 30_011,
            "load_id": load_id,
            "loaded_at": timestamp_at(load_id - 11),
        }
        for i, (row, load_id) in enumerate(zip(rows + rows[:20] + last_load, load_ids))
    ]


def _stringify_quote(rng: random.Random, quote: dict) -> dict:
    fields = {
        name: None if value is None else str(value) for name, value in quote.items()
    }
    if rng.random() < 0.3:
        kind = rng.choice(list(DIRTY_TEXT))
        fields[rng.choice(MEASURES) if kind == "measure" else kind] = rng.choice(
            (*DIRTY_TEXT[kind], "", " ")
        )
    return fields | {"note": rng.choice(NOTES) if rng.random() < 0.1 else None}


def _generate_raw_quotes(rng: random.Random, quotes: list[dict]) -> list[dict]:
    arrival_times = (
        timestamp_at(11),
        timestamp_at(24),
        timestamp_at(23.9999),
        timestamp_at(38),
        timestamp_at(38.0001),
        timestamp_at(60),
    )
    rows = [
        _stringify_quote(rng, quote) for quote in rng.choices(quotes[:500], k=1200)
    ] + [{}]
    rows = [
        row | {"record_id": 2**53 + i, "landed_at": rng.choice(arrival_times)}
        for i, row in enumerate(rows)
    ]
    return rows + rng.choices(rows, k=100)


def _generate_files(rng: random.Random, quotes: list[dict]) -> list[dict]:
    standard_header = list(STANDARD_HEADER)
    drifted_headers = [
        standard_header[::-1],
        standard_header[:-1],
        [*standard_header, "venue"],
        standard_header[1:],
        [" DATE ", "Hour", "symbol", "hour"],
    ]
    folders = [
        "drop_date=2025-03-04/drop_hour=07",
        "drop_date=2025-03-05/drop_hour=00",
        "drop_date=a b:%41+",
        "loose",
    ]

    def generate_content(header: list[str], separator: str, line_endings: str) -> str:
        lines = [separator.join(header)]
        for quote in rng.choices(quotes, k=6):
            values = [
                _stringify_quote(rng, quote).get(name.strip().lower()) or ""
                for name in header
            ] + ["surplus"]
            fields = [
                (
                    '"' + value.replace('"', '\\"') + '"'
                    if set(value) & set(',\t\n"') or rng.random() < 0.1
                    else value
                )
                for value in values[: rng.choice((len(header), len(header), 4, None))]
            ]
            lines += [separator.join(fields)] * rng.choice((1, 1, 2)) + rng.choice(
                ([], [], [""], [separator])
            )
        return "".join(line + rng.choice(line_endings) for line in lines).removesuffix(
            rng.choice(("\r\n", ""))
        )

    rows = [
        {
            "path": f"in/{rng.choice(folders)}/{filename}",
            "content": generate_content(header, separator, line_endings),
        }
        for header in [standard_header] * 4 + drifted_headers
        for filename, separator in (("_a [1].csv", ","), ("b.tsv", "\t"))
        for line_endings in (["\n"], ["\r\n"], ["\n", "\r\n"])
    ]
    rows += [
        rows[0],
        rows[0] | {"path": "../c.csv.tmp"},
        rows[0] | {"content": ""},
        rows[3] | {"content": ""},
    ]
    rows += [
        rows[0] | {"content": ",".join(standard_header)},
        rows[0] | {"content": "\n" + rows[0]["content"]},
    ]
    return [
        row | {"file_id": i, "landed_at": timestamp_at(i % 7)}
        for i, row in enumerate(rows)
    ]


def _generate_documents(rng: random.Random, quotes: list[dict]) -> list[dict]:
    extra_fields = [
        {},
        {},
        {"desk_note": NOTES[2]},
        {"desk_note": NOTES[-1], "reviewed": False},
        {"tags": ["b", "a"]},
    ]
    extra_fields += [
        {"tags": [], "Größe": {"high": 1, "price_diff": [2]}},
        {"price_diff": "old", "iv_spread": None},
    ]
    bodies = [
        "",
        "ping",
        "null",
        "[]",
        '[{"hour": 1}]',
        "{}",
        ' {\n"hour" : 3 } ',
        '{"hour": 1} x',
        '{"hour": 1},{}',
    ]
    bodies += [
        "{'hour': 1}",
        '{"hour": 01}',
        '{"hour": 1',
        '{"symbol": "\\u0041\\n", "hour": "7.9"}',
    ]
    for quote in rng.choices(quotes[:400], k=300):
        fields = {
            name: (
                value
                if isinstance(value, (int, float)) and math.isfinite(value)
                else value and str(value)
            )
            for name, value in quote.items()
        }
        bodies.append(
            json.dumps(rng.choice(extra_fields) | fields, indent=rng.choice((None, 1)))
        )
    return [{"doc_id": i, "body": body} for i, body in enumerate(bodies)]


def _generate_ticks(rng: random.Random) -> list[dict]:
    hour_offsets = [
        hour + fraction
        for hour in range(14, 70)
        if hour != 30
        for fraction in (0, 0, 0.5, 0.5)
    ]
    prices = (95.0, 98.5, 100.0, 101.25, 104.0, 97.0, 0.0, -1.0, NAN, INF, None)
    rows = [
        {
            "underlying": underlying,
            "ticked_at": timestamp_at(offset),
            "price": rng.choice(prices),
        }
        for underlying in (*UNDERLYINGS[:3], "unquoted")
        for offset in hour_offsets
    ]
    rows.append(
        {"underlying": "😀", "ticked_at": timestamp_at(-500_000.5), "price": 100.0}
    )
    rng.shuffle(rows)
    rows = [row | {"tick_id": i} for i, row in enumerate(rows)]
    return rows + rng.choices(rows, k=60)


def _generate_requests(rng: random.Random) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "job_id": rng.choice([None, *(f"job-{i}" for i in range(60))]),
            "job_type": rng.choice(("rawDataIngest", "rawdataingest", None)),
            "output_path": rng.choice([None, *(f"out/{i}" for i in range(50))]),
            "spark_cpu": rng.choice(("4096", "1023", " 2048.9", "-1", "2e3", None)),
            "spark_ram": rng.choice(("15360", "15360", "lots", None)),
            "submitted_at": timestamp_at(rng.randrange(3)),
        }
        for request_id in range(150)
    ]


def _generate_reports(rng: random.Random, requests: list[dict]) -> list[dict]:
    statuses = ("RUNNING", "COMPLETED") * 4 + (
        "FAILED",
        "FAILED_OUTPUT_EMPTY",
        "completed",
        None,
    )
    end_times = [f"2025-03-03T00:00:0{second}.00000{second}" for second in range(4)] * 3
    bodies = ["ping", "[]", '{"taskId": "job-1", "status": "FAI']
    for request in rng.choices(requests[:70], k=250):
        message = {
            "taskId": request["job_id"],
            "status": rng.choice(statuses),
            "endTime": rng.choice((*end_times, "soon", "2025-02-30T00:00:00.000000")),
            "taskFailReason": rng.choice(("disk", "network", None)),
        }
        bodies.append(json.dumps(message, indent=2))
    rows = [
        {"message_id": i, "received_at": timestamp_at(1), "body": body}
        for i, body in enumerate(bodies)
    ]
    return rows + rng.choices(rows, k=40)
