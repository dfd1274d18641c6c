"""Generator for a small random catalogue that is far dirtier than production data.

All names, reviews and malformed strings are synthetic. Values are sampled from short lists, so ties,
duplicates and id collisions are common.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from random import Random

from reelhouse.bronze.tables import CATALOGUE_COLUMNS, LOADED_AT
from tests.support import march_timestamp, quote, write_tables

LOAD_TIMES = [
    march_timestamp(2),
    march_timestamp(2, 9, 7),
    march_timestamp(3, 0),
    march_timestamp(3),
    march_timestamp(4, 23, 59),
    march_timestamp(9),
    march_timestamp(10),
    march_timestamp(10, 23, 30),
]
DROP_TIMES = [
    march_timestamp(30),
    march_timestamp(31, 23, 45),
    datetime(2026, 4, 1, 0, 0, 0, 250, tzinfo=UTC),
]

MISSING_VALUES = [
    None,
    None,
    "",
    "  ",
    "N/A",
    " unknown ",
    "Não informado",
    "NULL",
    "none",
]
IDS = [
    *(str(i) for i in range(1, 41) for _ in range(2)),
    *[
        "0012",
        "12.0",
        " 12.7",
        "\t13\n",
        "+14",
        "15.",
        "-3",
        ".5",
        "999",
        "1300",
        "4294967297",
    ],
    *[
        "9223372036854775807",
        "9223372036854775808",
        "1e1",
        "1 2",
        "١٢",
        "tt12",
        "",
        None,
    ],
]
KEYS = [
    *(f"wk{i}" for i in range(60)),
    " wk1 ",
    "WK1",
    "12",
    "\twk2",
    *MISSING_VALUES,
    *MISSING_VALUES,
]
TITLES = [
    *[
        "Mar Alto",
        "mar alto",
        "Mar Alta",
        "Mar Altos",
        "Már Alto",
        " Mar  Alto",
        "Unknown Soldier",
        "100% %s",
    ],
    *["A", "B", "aa", "aaa", "海", "海😀", "海😁", "～", "\t", "None", None],
]
DATES = [
    *[
        "2025-03-04",
        "2025/03/04",
        "04/03/2025",
        "04-03-2025",
        "2025-03-04",
        "12/31/2024",
        "12-31-2024",
        "05/05/2023",
    ],
    *[
        "2026-02-27",
        "2026-03-01",
        "2024-02-29",
        "2024-03-01",
        "2021-03-01",
        "2026-04-02",
        "1500-02-28",
        "9999-12-31",
    ],
    *[
        "2023-02-29",
        "30/02/2020",
        "2020-1-5",
        " 2020-01-05",
        "2020-01-05\n",
        "2020-01-05 10:00",
        "soon",
        None,
    ],
]
RUNTIMES = [
    "104",
    "104.0",
    " 90 ",
    "0",
    "-1",
    "104 min",
    "2147483647",
    "2147483648",
    "1e2",
    None,
]
STATUSES = [
    *["Released", " released ", "RELEASED"] * 4,
    *[
        "Post-Production",
        "post -\tproduction",
        "In Production",
        "Planned",
        "Rumored",
        "Canceled",
    ],
    *["Released-", "\tReleased", "Cancelled", "", None],
]
SYNOPSES = [
    *[
        "A ghost haunts the ranch.",
        "Two pilots fall in love.",
        "Ends in 1984",
        "year 1984.",
        'tail ""45.002',
        "1984",
    ],
    *[
        ' "1984"',
        'He said \\"no\\" twice',
        'x""y\\z',
        '"\\"',
        "two\nlines 3\n",
        "1 2 3",
        "v 1.2.3",
        "\u00a0a\u00a07",
    ],
    *MISSING_VALUES,
]
AMOUNTS = [
    *[
        "1000",
        "1K",
        "$1,000",
        "2500000",
        "2.5m",
        "USD 500",
        "usd\t7",
        "1,5M",
        " 12.345 ",
        "0.004",
        ".5B",
        "5.k",
    ],
    *[
        "9999999999999999.99",
        "9999999999999999.995",
        "3000000B",
        "1" + "0" * 40,
        "0." + "0" * 45 + "1",
    ],
    *[
        "0",
        "0.0M",
        "-5M",
        "+5",
        "1.5E8",
        "1.2.3",
        "R$ 10",
        "U SD5",
        "US$5",
        "K",
        ".",
        *MISSING_VALUES,
    ],
]
METRIC_VALUES = [
    *[
        "7.5",
        "7,5",
        "6.125",
        "0",
        "10",
        "10.0",
        "8",
        "3",
        "29",
        "30",
        "+4",
        "\t5\n",
        "1e0",
        ".5",
        "5.",
    ],
    *[
        "10.01",
        "-1",
        "-0",
        "57.0",
        "1,234",
        "2147483648",
        "NaN",
        "Infinity",
        "0x10",
        "7d",
        "7/10",
        "",
        None,
    ],
]
POPULARITIES = [
    "1.5",
    "2,25",
    "3",
    "40",
    "40.0",
    "512.75",
    "2020",
    " 1800 ",
    "2100",
    "2020.0",
    "-2",
    "1e3",
    "",
    None,
]
GENRES = [
    "Drama",
    "Action",
    "TV Movie",
    "Thriller",
    "Science Fiction",
    "drama",
    "Sci-Fi",
    "\tWar",
    "n/a",
    "0.6",
]
NAMES = [
    *[
        "Ana Lume",
        "ana LUME",
        "Ána Lume",
        "A\u0301na Lume",
        "Ana  Lume",
        "Ana-Lume",
        "bo O'VEL-LUM",
        "Ciro de Sá",
    ],
    *[
        "Éva Orn",
        "иван петров",
        "李 明",
        "김 민",
        "😀 Films",
        "～ Films",
        "A24",
        "Inc.",
        "Jpg Studio",
        "??",
        "!!",
    ],
    *[
        "X",
        "12.5",
        "- -",
        "a.JPG",
        "b.webp?x",
        "HTTP://a.b",
        "www.a.b",
        "Wwwood",
        "N/A",
        "Não Informado",
        "",
    ],
]
USERS = ["ana", " ana", "ANA", "bo", "ciro", "dea", "Anônimo", "N/A", "", " ", None]
COMMENTS = [
    "ótimo filme",
    " ótimo filme",
    "péssimo",
    'disse "uau", e\nsaiu 😀',
    "Sem comentário",
    "\t",
    "!!!",
    *MISSING_VALUES,
]

QUOTES = [
    quote(float("nan"), "2025-02-27 13:00:00"),
    quote(5.10, "2025-02-28 13:00:00"),
    quote(5.12345, "2025-02-28 13:05:00.5"),
    quote(0.0, " 2025-03-03T10:00:00"),
    quote(5.2, "2025-03-04"),
    quote(5.3, "2025-03-04", march_timestamp(3)),
    quote(5.25, "2025-03-04", march_timestamp(3)),
    quote(5.15685, "2026-02-26 13:00:00"),
    quote(1e15, "2026-02-28 13:00:00", march_timestamp(4)),
    quote(9.0, "2026-02-30 13:00:00"),
    quote(9.0, "2026-03-05x"),
    quote(9.0, "05/03/2026"),
]


def _random_delimited_list(rng: Random, items: list[str], max_items: int) -> str | None:
    if rng.random() < 0.1:
        return None
    wrapped = [
        rng.choice(["{}", "{}", " {} ", "'{}'", '[" {}"]']).format(item)
        for item in items
    ]
    return rng.choice([",", "; ", "|", ",,"]).join(
        rng.choices(wrapped, k=rng.randint(0, max_items))
    )


def _fields(rng: Random, source: str) -> list[str | None]:
    if source == "credits_and_tags":
        return [
            rng.choice(IDS),
            _random_delimited_list(rng, GENRES, 3),
            *(
                _random_delimited_list(rng, NAMES, max_items)
                for max_items in (3, 1, 2, 2)
            ),
        ]
    choices = {
        "movies_info": [
            IDS,
            KEYS,
            TITLES,
            TITLES,
            DATES,
            RUNTIMES,
            ["en", " pt", None],
            STATUSES,
            SYNOPSES,
            TITLES,
        ],
        "movies_financials": [IDS, AMOUNTS, AMOUNTS],
        "movies_metrics": [
            IDS,
            POPULARITIES,
            METRIC_VALUES,
            METRIC_VALUES,
            METRIC_VALUES,
            METRIC_VALUES,
        ],
        "movies_reviews": [IDS, USERS, METRIC_VALUES, COMMENTS],
    }
    return [rng.choice(values) for values in choices[source]]


def _generate_load_history(rng: Random, source: str, size: int) -> list[dict]:
    """Generate ``size`` random rows plus as many exact duplicates, reloaded rows and near-duplicates, shuffled."""
    columns = [*CATALOGUE_COLUMNS[source], LOADED_AT]
    rows = [
        dict(zip(columns, [*_fields(rng, source), rng.choice(LOAD_TIMES)]))
        for _ in range(size)
    ]
    for original in rng.choices(rows, k=size):
        changed_columns = rng.choice([[], [LOADED_AT], [rng.choice(columns)]])
        rows.append(
            original | {column: rng.choice(rows)[column] for column in changed_columns}
        )
    rng.shuffle(rows)
    return rows


def _generate_csv_record(rng: Random, source: str) -> str:
    def format_field(field: str | None) -> str:
        text = field or ""
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set('",\n') or rng.random() < 0.1
            else text
        )

    fields = [format_field(field) for field in _fields(rng, source)]
    malformed_records = [
        fields[:2],
        [*fields, "surplus"],
        [*fields, ""],
        [""],
        [" "],
        ['""'],
        ["#1", "\\"],
        ["", ""],
    ]
    return ",".join(
        fields
        if rng.random() < 0.6
        else rng.choice([*malformed_records, CATALOGUE_COLUMNS[source]])
    )


def _generate_landed_records(rng: Random) -> list[dict]:
    files = [
        (
            source,
            landed_at,
            [
                ",".join(columns),
                *(_generate_csv_record(rng, source) for _ in range(15)),
            ],
        )
        for landed_at in DROP_TIMES
        for source, columns in CATALOGUE_COLUMNS.items()
        if (source, landed_at) != ("movies_metrics", DROP_TIMES[1])
    ]
    files += [
        ("movies_financials", DROP_TIMES[0], ["id,budget,revenue"]),
        ("movies_financials", DROP_TIMES[0], ["id,revenue,budget", "1,2,3"]),
        ("movies_financials", DROP_TIMES[1], ["", "id,budget,revenue", "1,2,3"]),
        ("movies_financials", DROP_TIMES[1], ['"id",budget,revenue', '1,"2,3']),
        ("movies_financials", DROP_TIMES[2], ["ID,budget,revenue", "1,2,3"]),
        ("movies_financials", DROP_TIMES[2], ["id,budget,revenue\r", "1,2,3\r"]),
        ("movies_financials", DROP_TIMES[2], ["\ufeffid,budget,revenue", "1,2,3"]),
        ("movies_info", DROP_TIMES[2], ["id,budget,revenue", "1,2,3"]),
        ("pôsteres/2026", DROP_TIMES[0], ["id,url", "1,a.jpg"]),
        ("", DROP_TIMES[0], [""]),
    ]
    record_ids = count(-20, 3)
    records = [
        {
            "record_id": next(record_ids),
            "file_id": file_id,
            "source_name": source,
            "landed_at": landed_at,
            "record_text": text,
        }
        for file_id, (source, landed_at, texts) in enumerate(files)
        for text in texts
    ]
    rng.shuffle(records)
    return records


def _generate_rate_responses(rng: Random) -> list[dict]:
    def body(*items: object, **overrides: object) -> str:
        return json.dumps(
            {"@odata.context": "rates", "value": list(items), **overrides},
            indent=rng.choice([None, 1]),
        )

    def item(rate: object, quoted_at: object = "2026-03-02 13:00:00") -> dict:
        return {"cotacaoCompra": rate, "dataHoraCotacao": quoted_at}

    valid = item(5.1569)
    bodies = [
        *[
            body(valid, valid),
            body(valid, malformed=1),
            body(),
            body(item("5.25"), item(5), item(1e-7, "junk")),
        ],
        *[
            body(valid, item(invalid_rate))
            for invalid_rate in (None, True, "5,2", "NaN", "", [5])
        ],
        *[body(valid, item(5, invalid_time)) for invalid_time in (None, 20260302, {})],
        *[
            body(valid, None),
            body(valid, 5),
            body({"cotacaocompra": 5, "dataHoraCotacao": "x"}),
            body(value=valid),
        ],
        *[
            body(value=None),
            body(valid, **{"@odata.context": 1}),
            json.dumps({"value": [valid]}),
        ],
        *[
            body(valid)[:-2],
            body(valid) + "}",
            body(valid) + body(valid),
            f"[{body(valid)}]",
            body(valid).replace('"', "'"),
        ],
        *["", "null", "<html>busy</html>", '{"error": {"code": 503}}'],
    ]
    return [
        {"response_id": i, "fetched_at": rng.choice(DROP_TIMES), "json_text": text}
        for i, text in enumerate(bodies)
    ]


def write_dirty_catalogue(folder: Path, seed: int = 0) -> str:
    """Write all tables to a data folder. The output is deterministic for a given seed."""
    rng = Random(seed)
    sizes = dict(zip(CATALOGUE_COLUMNS, (90, 90, 200, 120, 250)))
    return write_tables(
        folder,
        **{
            source: _generate_load_history(rng, source, size)
            for source, size in sizes.items()
        },
        dollar_quotes=QUOTES,
        landing_records=_generate_landed_records(rng),
        rate_responses=_generate_rate_responses(rng),
    )
