"""Generate small input tables with a high proportion of edge cases.

All data is synthetic, including the deliberately corrupted text.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from geoenrich.sources.tables import TABLES
from tests.building import answer, date_range, write_table

# Inland, on a geohash cell corner, at (0, 0), on either side of the antimeridian, and polar.
CENTRES = [
    (47.5, 19.0),
    (45.0, 22.5),
    (0.0, 0.0),
    (-16.9, 179.99),
    (-16.9, -179.99),
    (89.9, 40.0),
]
CITIES = ["Oldport", "Ängby", "Null Isle", "Eastend", "Westend", "Полюс"]

_EDGE_CASE_POINTS = [
    *[
        (90.0, 180.0),
        (-90.0, -180.0),
        (95.0, 200.0),
        (-999.0, 19.0),
        (47.5, 341.0),
        (0.0, 0.0),
    ],
    *[
        (-1e-300, -1e-300),
        (None, 19.0),
        (47.5, None),
        (math.nan, 1.0),
        (1.0, -math.inf),
    ],
]
_EDGE_CASE_DATES = [
    *[
        None,
        "",
        "2016/12/20",
        "20-12-2016",
        "2016-12",
        "2016-12-5",
        "2016-12-5 ",
        "2016-11-31",
    ],
    *["2016-12-20 ", "2016-12-20T00:00:00", "2016-12-20\n", "02016-1-05", "2017-02-29"],
]
_EDGE_CASE_TEMPERATURES = [
    *[
        (None, None),
        (50.0, None),
        (None, 10.0),
        (10.0, 50.0),
        (50.0, 50.0),
        (-9999.0, -9999.0),
    ],
    *[(math.nan, math.nan), (999.9, 3.0), (140.0, 60.0), (-130.0, -90.0), (32.0, 0.0)],
]
_EDGE_CASE_COORDINATES = [
    *[
        None,
        "",
        "  ",
        "NA",
        "null",
        "NaN",
        "Infinity",
        "1e999",
        "47,5",
        "47..5",
        "47.5d",
        "0x1p3",
    ],
    *[
        "47.5°",
        "47.5 n",
        "19°W",
        "47°30'0.5\"N",
        "19°60'0\"E",
        "95,5",
        "\t47.5",
        "47.5\n",
    ],
    *[" +4.75e1 ", ".5", "19.", "0", "475000", "-47.5"],
]
_EDGE_CASE_RESPONSE_BODIES = [
    *[
        None,
        "",
        "null",
        "[]",
        "{}",
        "<html>busy</html>",
        '{"results":[]}',
        '{"results":{}}',
    ],
    *['{"results":null}', '{"results":[null]}', '{"results":[{"geometry":[1,2]}]}'],
    '{"results":[7,{"geometry":{"lat":1,"lng":2}}]}',
    '{"results":[{"geometry":{"lat":"47.5","lng":"19"}}]}',
    '{"results":[{"geometry":{"lat":true,"lng":19}}]}',
    '{"results":[{"bounds":{"lat":1,"lng":2},"geometry":{"lat":47.5}}]}',
    '{"x":{"results":[]},\n "\\u0072esults": [{"geometry": {"lng": 1.9E1, "lat": 47}}]}\n',
    '{"note":1,"note":2,"results":[{"geometry":{"lat":47.5,"lng":19},"more":{"a":1,"a":2}}]}',
    *[
        answer((47.5, 19.0))[:-1],
        answer((47.5, 19.0)) + " x",
        answer((47.5, 19.0)) + "]",
    ],
    *[
        answer((47.5, 19.0)).replace('"', "'"),
        f"[{answer((47.5, 19.0))}]",
        answer((1, 2)) * 2,
    ],
]
_HEADER = "Id,Name,Address,City,Country,Latitude,Longitude"
_EDGE_CASE_CSV_LINES = [
    *[
        "",
        "   ",
        _HEADER,
        "# remark",
        ",,,,,,",
        "7",
        "8,Short,Quay 1",
        "9,A,B,C,D,1,2,3,4",
    ],
    *[
        "10,A,B,C,D,1,2,",
        '11,"Open, Quay,Oldport',
        '12,A,"',
        '13,"Cut \\',
        '14,"",null,NA, ,1,2',
    ],
    *[
        '15,5" Inn,C:\\new,"C:\\new","\\\\",1,2',
        '"16",A,B,C,D,1,2',
        '17, "A,B",C,D,1,2',
    ],
    *[
        f"{raw_id},A,B,C,D,1,2"
        for raw_id in ("+18", "-19", " 20", "2.1", "x", 2**63 - 1, 2**63)
    ],
    "21,Wide,B,C,D,1,2" + "," * 21_000,
]
_DAYS = ["2016-02-29", "2016-10-01", *date_range("2016-12-24", 14)]
_NEW_YEAR = datetime(2017, 1, 1)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write all input tables to `output_dir` and return its path."""
    rng = random.Random(seed)
    sites = [
        *CENTRES,
        *(_random_point_near(rng, centre, 0.3) for centre in CENTRES * 4),
    ]
    hotels = [_generate_hotel_row(rng) for _ in range(240)]
    revisions = [
        (*_generate_hotel_row(rng), revision_id, _random_timestamp(rng, 6))
        for revision_id in range(150)
    ]
    tables = {
        "weather": _generate_weather_rows(rng, sites, _DAYS),
        "weather_reissue": _generate_weather_rows(
            rng, sites[4:], ["2016-11-20", "2016-12-27", "2017-01-02"]
        ),
        "hotels": hotels + hotels[:20],
        "hotel_revisions": revisions + revisions[:10],
        "hotel_csv_lines": _generate_csv_lines(rng),
        "geocoder_responses": [
            _generate_response_row(rng, response_id) for response_id in range(400)
        ],
        "gazetteer": [_generate_town_row(rng, row_index) for row_index in range(24)],
    }
    stored_hotels = [
        (*row[:5], *_maybe_inject_edge_case(rng, CENTRES[0], _EDGE_CASE_POINTS))
        for row in hotels[:9]
    ]
    tables |= {
        "stored_hotels": stored_hotels,
        "stored_output": _generate_stored_output_rows(rng, stored_hotels),
    }
    for name, rows in tables.items():
        write_table(
            output_dir / f"{name}.parquet", TABLES[name], rng.sample(rows, len(rows))
        )
    return str(output_dir)


def _maybe_inject_edge_case(
    rng: random.Random, default: object, edge_cases: list, probability: float = 0.08
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_point_near(
    rng: random.Random, centre: tuple, max_offset_deg: float
) -> tuple[float, float]:
    lat, lng = (
        coord + rng.uniform(-max_offset_deg, max_offset_deg) for coord in centre
    )
    return round(min(lat, 90.0), 5), round((lng + 180) % 360 - 180, 5)


def _random_timestamp(rng: random.Random, max_offset_days: int) -> datetime:
    """Return a timestamp near New Year, limited to noon or midnight so that ties are common."""
    return _NEW_YEAR + timedelta(
        hours=12 * rng.randint(-2 * max_offset_days, 2 * max_offset_days)
    )


def _generate_weather_rows(
    rng: random.Random, sites: list[tuple], days: list[str]
) -> list[tuple]:
    rows = []
    for day in days:
        for site in rng.sample(sites, len(sites) * 4 // 5) + sites[:1] * 14:
            celsius = round(rng.gauss(10 - abs(site[0]) / 4, 2), 1)
            partition_date = datetime.fromisoformat(day) + timedelta(
                _maybe_inject_edge_case(rng, 0, [1, 9])
            )
            delivered_at = partition_date + timedelta(
                hours=_maybe_inject_edge_case(rng, 30, [24, 48, 200], 0.3)
            )
            row = (
                _maybe_inject_edge_case(rng, day, _EDGE_CASE_DATES),
                *_maybe_inject_edge_case(rng, site, _EDGE_CASE_POINTS),
                *_maybe_inject_edge_case(
                    rng,
                    (round(celsius * 1.8 + 32, 1), celsius),
                    _EDGE_CASE_TEMPERATURES,
                ),
                *(
                    partition_date.year,
                    partition_date.month,
                    partition_date.day,
                    delivered_at,
                ),
            )
            rows += [row] * _maybe_inject_edge_case(rng, 1, [2, 3])
    return rows


def _generate_hotel_row(rng: random.Random) -> tuple:
    town_index = _maybe_inject_edge_case(rng, rng.randrange(len(CITIES)), [0], 0.3)
    point = _random_point_near(
        rng, CENTRES[town_index], rng.choice([0.001, 0.001, 0.2, 1.5])
    )
    point = _maybe_inject_edge_case(
        rng, point, [point[::-1], (0, 0), (-point[0], point[1])], 0.05
    )
    return (
        _maybe_inject_edge_case(rng, rng.randrange(400), [5, 5, 5, -3, 2**40], 0.2),
        rng.choice(["Inn", "INN ", "I nn", "Grand", 'The "Oak", \\ 🌳', " ", None]),
        _maybe_inject_edge_case(
            rng, f"Quay {rng.randrange(6)}", [None, "", "quay 1", "Long " * 900]
        ),
        _maybe_inject_edge_case(
            rng,
            CITIES[town_index],
            [None, "", " ", f" {CITIES[town_index].upper()} "],
            0.2,
        ),
        _maybe_inject_edge_case(rng, "Norland", [None, "", "NORLAND ", "Sudland"], 0.2),
        *(
            _maybe_inject_edge_case(rng, str(coord), _EDGE_CASE_COORDINATES, 0.2)
            for coord in point
        ),
    )


def _generate_response_row(rng: random.Random, response_id: int) -> tuple:
    request = ", ".join(
        part for part in _generate_hotel_row(rng)[2:5] if part is not None
    )
    points = [
        _random_point_near(rng, centre, 0.2) for centre in rng.choices(CENTRES, k=3)
    ]
    body = _maybe_inject_edge_case(
        rng, answer(*points[: rng.randint(1, 3)]), _EDGE_CASE_RESPONSE_BODIES, 0.5
    )
    return (
        response_id,
        request,
        _random_timestamp(rng, 50),
        rng.choice([200, 200, 429, None, None]),
        body,
    )


def _generate_town_row(rng: random.Random, row_index: int) -> tuple:
    town_index = row_index % (len(CITIES) - 1)
    point = rng.choice(
        [CENTRES[town_index], _random_point_near(rng, CENTRES[town_index], 0.5)]
    )
    return (
        row_index - 3,
        rng.choice(["Norland", " norland", "Sudland"]),
        CITIES[town_index],
        *_maybe_inject_edge_case(rng, point, _EDGE_CASE_POINTS, 0.2),
        rng.choice([None, 0, 500, 500]),
    )


def _generate_stored_output_rows(
    rng: random.Random, hotels: list[tuple]
) -> list[tuple]:
    return [
        (
            _maybe_inject_edge_case(rng, "u2mw", ["s000"], 0.02),
            _maybe_inject_edge_case(rng, day, _EDGE_CASE_DATES, 0.02),
            *_maybe_inject_edge_case(rng, (50.0, 10.0), _EDGE_CASE_TEMPERATURES, 0.02),
            *CENTRES[0],
            *_maybe_inject_edge_case(rng, hotel, [(None,) * 7], 0.02),
            *map(int, day.split("-")),
            f"part-{rng.randrange(3)}.parquet",
        )
        for day in _DAYS
        for hotel in hotels * _maybe_inject_edge_case(rng, 1, [2])
    ]


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value).replace("\n", "")
        escaped = text.replace("\\", "\\\\").replace('"', '\\"')
        return f'"{escaped}"' if "," in text or '"' in text else text

    files = {
        "mixed.csv": [
            ",".join(map(format_field, _generate_hotel_row(rng))) for _ in range(60)
        ],
        "damaged, late.csv": _EDGE_CASE_CSV_LINES,
        "numbers.csv": ["1,A,B,C,D,47,19.5", "2,A,B,C,D,,NaN"],
        "_empty.csv": [],
    }
    return [
        (file_name, line_number, line)
        for file_name, lines in files.items()
        for line_number, line in enumerate([_HEADER, *lines], start=1)
    ]
