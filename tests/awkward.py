"""A small dataset of edge cases allowed by the schemas. All data, including the malformed text, is synthetic.

A third of the rows share one hot key, join keys are duplicated on both sides, amounts reach the bigint limit and values
fall on the label thresholds.
"""

import csv
import io
import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from reelbook.schemas import CATALOGUE, DELIVERED_COLUMNS, NUMERIC_COLUMNS, STAR_COLUMNS

HOT_MOVIE_ID = 7
MAX_BIGINT = 2**63 - 1

LABELS = {
    "rating_category": ["excellent", "good", "average", "poor", "Good", None],
    "budget_category": [
        "blockbuster",
        "big_budget",
        "medium_budget",
        "micro_budget",
        None,
    ],
    "runtime_category": ["very_long", "long", "standard", "long ", None],
}
OTHER_ATTRIBUTES = {
    "viewer_tag": ["cosy", "Cosy", "é", "\U0001f3ac", "～", "", None],
    "age_band": ["12", "16", None],
    "award_count": ["3", "-1.50", "1e3", "4.", " 2", "5\n", "many", None],
    "restored": ["true", "FALSE", "yes", " true"],
    "festival_date": [
        "2020-02-29",
        "2021-02-29",
        "2020-1-5",
        "2020-01-05 ",
        "0000-01-01",
        "1500-03-01",
    ],
    **{
        name: ["x"]
        for name in (
            "Rating_Category",
            "rating_category ",
            "",
            "a/b=%20",
            "clé",
            "k" * 300,
        )
    },
    "__HIVE_DEFAULT_PARTITION__": ["x"],
}
NULL_MARKERS = ["-INF", "NA", "", None]
VALID_NUMBERS = [
    "7",
    "7.95",
    " 8 ",
    "+6.",
    ".5",
    "-2.5",
    "90.5",
    "99.94",
    "1.2e+01",
    "25E-1",
    "0e50",
    *NULL_MARKERS,
]
INVALID_NUMBERS = [
    "7,5",
    "1_000",
    "1.5d",
    " ",
    "0x1F",
    "8\n",
    "\t8",
    "1e",
    ".",
    " NA",
    "1e30",
    str(MAX_BIGINT + 1),
    "99.95",
]
CSV_VALUES_BY_COLUMN = {
    "release_date": [
        "2020-02-29",
        "2021-02-29",
        "1999-12-31T23:59",
        "1999-12-31 \nlater",
        "1999-12-311",
        "2020",
        "NA",
    ],
    "adult": ["true", "TRUE", " true", "yes", "1", "", None],
    "title": [
        "Infinity",
        "NA",
        " NA",
        " ",
        'Say "when"',
        '"',
        "a,b",
        "two\nlines",
        "gap\n\nhere",
        "\\",
        "\U0001f3ac" * 1001,
    ],
}


def make_edge_case_tables(seed=1):
    rng = Random(seed)
    feed = [
        {
            **_make_attribute(rng),
            "entry_id": 3 * n - 50,
            "edited_at": _make_timestamp(rng),
        }
        for n in range(300)
    ]
    for entry in feed[10:30]:
        entry["key_name"] = None
    runs = [_make_run(rng, seq) for seq in range(-40, 1200, 4)]
    tables = {
        "movies": [{**_make_movie(rng), "id": 2 * n - 9} for n in range(400)],
        "movie_keyvalue": [
            {
                **_make_attribute(rng),
                "id": 3 * n,
                "created_at": rng.choice([None, _make_timestamp(rng)]),
            }
            for n in range(700)
        ],
        "movie_arrivals": [_make_arrival(rng, 10 * n - 30) for n in range(200)],
        "attribute_feed": feed + rng.sample(feed, 30) + [feed[5]] * 150,
        "raw_movies": [
            {"row_no": n, **{name: _make_csv_value(rng, name) for name in CATALOGUE}}
            for n in range(150)
        ],
        "catalogue_csv": _make_csv_archive(rng),
        "query_runs": runs + rng.sample(runs, 30) + [runs[100]] * 150,
        "paired_runs": [_make_pair(rng, pair_id) for pair_id in range(90)],
        "result_files": [
            {"file_id": n, "file_name": f"{n}.json", "file_text": text}
            for n, text in enumerate(_make_json_logs())
        ],
    }
    for records in tables.values():
        rng.shuffle(records)
    return tables


def _make_movie_id(rng, upper_bound=120):
    return rng.choices([HOT_MOVIE_ID, None, rng.randrange(upper_bound)], [33, 12, 55])[
        0
    ]


def _make_timestamp(rng):
    """Return a timestamp near New York's spring daylight saving time gap."""
    return datetime(2025, 3, 9, 2) + timedelta(
        days=rng.choice([-9, -7, -1, 0, 0, 1]), minutes=30 * rng.randint(-2, 2)
    )


def _make_delimited_list(rng, names, max_items):
    items = rng.choices(
        [*names, names[0], names[0].lower(), "", f"\t{names[1]}", f"{names[1]}\u00a0"],
        k=max_items,
    )
    text = rng.choice([",", ", ", " , "]).join(items[: rng.randint(1, max_items)])
    return rng.choice([None, "", " ", *[text] * 12])


def _make_movie(rng):
    people = [f"Actor {n}" for n in range(12)] + ["Ann Lee, Jr.", "Émile"]
    amounts = [
        None,
        0,
        -1,
        1,
        3,
        999_999,
        10**6,
        10**7,
        3 * 10**7,
        5 * 10**7,
        10**8,
        2 * 10**8,
        3 * 10**8 + 1,
        MAX_BIGINT,
    ]
    ratings = ["0.0", "4.9", "5.0", "6.0", "6.9", "7.0", "7.1", "8.0", "8.1", "10.0"]
    return {
        "movie_id": _make_movie_id(rng),
        "title": rng.choice(
            [None, "", "  ", "ACTION", "Reaction", "Ácti0n", "Plain", "plain"]
        ),
        "overview": rng.choice(
            [None, "", "An Adventure\nin two lines", "a quiet story", "?!"]
        ),
        "vote_average": rng.choice([None, *map(Decimal, ratings)]),
        "vote_count": rng.choice([None, 0, 5, 5, -1, 2**31 - 1]),
        "popularity": rng.choice(
            [None, Decimal(0), Decimal("0.005"), Decimal("9999999.999")]
        ),
        "release_date": rng.choice(
            [None, date(2020, 1, 1), date(2099, 11, 18), date(1500, 3, 1)]
        ),
        "release_year": rng.choice(
            [
                None,
                -5,
                1999,
                2000,
                2010,
                2015,
                2018,
                2020,
                2020,
                2020,
                2023,
                2024,
                2**31 - 1,
            ]
        ),
        "budget": rng.choice(amounts),
        "revenue": rng.choice(amounts),
        "runtime": rng.choice([None, 0, -3, 59, 60, 90, 120, 180, 181, 2**31 - 1]),
        "genres": _make_delimited_list(rng, ["Drama", "Comedy", "Épopée"], 4),
        "production_companies": _make_delimited_list(
            rng, ["Acme", "Bolt, Inc.", "Crane", f"Solo {rng.random()}"], 7
        ),
        "cast_members": _make_delimited_list(rng, people, 9),
        "writer": _make_delimited_list(rng, people[:3], 3),
        "producers": _make_delimited_list(rng, people[:4], 3),
        "music_composer": rng.choice([None, *people[-3:]]),
        "imdb_id": rng.choice([None, "", str(rng.randrange(900))]),
        "tmdb_id": rng.choice([None, "", str(rng.randrange(900))]),
        **{
            star: rng.choice(
                [None, " ", " Actor 0 ", f"Extra {rng.randrange(99)}", *people]
            )
            for star in STAR_COLUMNS
        },
    }


def _make_arrival(rng, arrival_no):
    movie = {
        **_make_movie(rng),
        "movie_id": rng.choice(
            [500, _make_movie_id(rng, 300), _make_movie_id(rng, 300)]
        ),
    }
    payload = {name: movie.get(name) for name in DELIVERED_COLUMNS}
    return {
        **payload,
        "arrival_no": arrival_no,
        "batch_no": rng.choice([-1, 0, 5]),
        "exported_at": _make_timestamp(rng),
    }


def _make_attribute(rng):
    key_name, values = rng.choice(list(rng.choice([LABELS, OTHER_ATTRIBUTES]).items()))
    key_type = {
        "award_count": "number",
        "restored": "boolean",
        "festival_date": "date",
    }.get(key_name, "string")
    return {
        "movie_id": _make_movie_id(rng, 150),
        "key_name": key_name,
        "key_value": rng.choice(values),
        "key_type": rng.choice([key_type, key_type, key_type, key_type.title(), None]),
    }


def _make_csv_value(rng, column):
    if column in NUMERIC_COLUMNS:
        typical_value = {
            "movie_id": str(rng.randrange(100, 160)),
            "release_year": "2020.0",
            "budget": "5e7",
        }.get(column, "7")
        return rng.choice(
            INVALID_NUMBERS
            if rng.random() < 0.04
            else [*VALID_NUMBERS, *[typical_value] * 25]
        )
    return rng.choice(
        CSV_VALUES_BY_COLUMN.get(column, ["text", " padded ", "null", "", None])
    )


def _make_csv_archive(rng):
    """Generate interleaved records from CSV exports whose file names require escaping."""
    layouts = {
        "z.csv": {
            "": "movie_id",
            "title": "title",
            "budget": "budget",
            "revenue": "revenue",
            "Release Year": "release_year",
        },
        "a b+c%20/é.csv.3": {
            "adult": "adult",
            "x,\ny": "note",
            "": "note",
            "Unnamed: 0": "movie_id",
            "movie_id": "title",
        },
        "_keyless": {
            "title": "title",
            "Title": "title",
            "id": "tmdb_id",
            "vote_average": "vote_average",
            "runtime": "runtime",
        },
        "": {"title": "title"},
    }
    records = [
        (name, _format_csv_record(list(layout))) for name, layout in layouts.items()
    ]
    for name in rng.choices(list(layouts)[:3], [4, 2, 1], k=160):
        cells = [_make_csv_value(rng, column) for column in layouts[name].values()]
        records.append(
            (
                name,
                _format_csv_record(
                    rng.choices([cells, cells[:2], [*cells, ""], []], [17, 1, 1, 1])[0]
                ),
            )
        )
    return [
        {"record_id": 2 * n - 99, "file_name": name, "record_text": text}
        for n, (name, text) in enumerate(records)
    ]


def _format_csv_record(cells):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(cells)
    return buffer.getvalue()[:-1]


def _time(rng):
    return rng.choice(
        [
            0.0,
            -0.25,
            0.5,
            0.5,
            64.0,
            rng.randrange(2**22) / 2**22,
            rng.randrange(2**22) / 2**22,
        ]
    )


def _make_run(rng, seq):
    return {
        "seq": seq,
        "suite_id": rng.choice([1, 1, 2, 3, rng.randrange(60)]),
        "category": (
            "Once"
            if seq == 0
            else rng.choice([None, "Simple", "Simple", "simple", "Complex", ""])
        ),
        "test_name": rng.choice(["top", "top", "Top", "années", 'say "x"']),
        "execution_time": _time(rng),
        "row_count": rng.choice([0, 20, 100, 10**6]),
        "finished_at": _make_timestamp(rng)
        + timedelta(microseconds=rng.choice([0, -1, 120_000])),
    }


def _make_pair(rng, pair_id):
    times = {"kv_time": _time(rng), "traditional_time": _time(rng)}
    return {
        "pair_id": pair_id,
        "suite_id": rng.choice([1, 2, 99]),
        "test_name": "t",
        "kv_rows": 0,
        "traditional_rows": 5,
        **times,
    }


def _make_json_logs():
    run = {
        "category": "Simple",
        "test_name": "é",
        "execution_time": 1e-7,
        "row_count": 3,
        "timestamp": "2025-03-09T02:30:00",
    }
    invalid_run = {
        "timestamp": "soon",
        "row_count": "many",
        "execution_time": [1],
        "note": {"test_name": "no"},
    }
    valid = json.dumps(
        [
            run,
            {**run, "timestamp": "2025-01-01T00:00:00.000001", "category": None},
            {},
            invalid_run,
        ],
        indent=2,
    )
    return [
        *(valid, valid, f"\n {valid}\n", json.dumps([run], ensure_ascii=False), "[]"),
        *(
            "",
            " ",
            "null",
            valid[:-1],
            valid[: len(valid) // 2],
            f"{valid}]",
            f"{valid} x",
            f"{valid}, {valid}",
        ),
        *(
            json.dumps(run),
            json.dumps([run, 3]),
            json.dumps([run, None]),
            json.dumps([[run]]),
            str([run]),
        ),
    ]
