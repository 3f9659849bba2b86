"""Small edge-case tables. The garbled strings and malformed response bodies are synthetic."""

import math
import random
from datetime import date, datetime

from tests.builders import (
    LOOKUP_TABLES,
    make_weather_body,
    geocode,
    make_geocode_reply,
    make_geocode_body,
    make_line,
    model,
    make_reading,
    make_scenario,
    scores,
    make_weather_reply,
)

NAN = math.nan
DAY = date(2018, 1, 15)
OTHER_DAY = date(2016, 2, 29)

CITIES = [
    "Paris",
    "Paris",
    "Paris",
    " PARIS\xa0",
    "Lyon",
    "Nice",
    "Ōsaka",
    "a|b",
    "",
    "\t",
    None,
]
CITIES += ["Unknown", 'St. "Olaf", old\ntown', "007", "港 🚚", "x" * 400]
COUNTRIES = [
    "Francia",
    "Francia",
    " france\t",
    "FRANCIA",
    "U.S.",
    "Japón",
    "somalia",
    "Somalla",
]
COUNTRIES += [
    "kingdom",
    "united",
    "north urlandia",
    "JapÃ³n",
    "",
    " ",
    None,
    "y " * 150,
]

LINE_VALUES = {
    "order_id": [1, 2, 3, 4, 5, 6, None],
    "payment_type": ["DEBIT", "CASH", None],
    "shipping_mode": [
        "Same Day",
        "First Class",
        "Second Class",
        "same day",
        "Unknown",
        None,
    ],
    "category": ["Electronics", "Clothing", "clothing", "Furniture", "Toys", None],
    "region": ["Western Europe", " East Africa", "South of  USA ", "Nowhere", None],
    "city": CITIES,
    "country": COUNTRIES,
    "market": ["Europe", "Africa", "Africa ", "Unknown", "", None],
    "quantity": [1, 2, 5, 0, -3, None],
    "unit_price": [500.0, 19.95, 120.5, 0.0, -4.0, NAN, None],
    "discount_rate": [0.0, 0.1, 0.25, 1.5, -0.1, NAN, None],
    "origin_lat": [40.71, 46.0, -33.5, 0.0, -120.0, NAN, None],
    "origin_lon": [-74.0, -74.0, 2.0, 200.0, NAN, None],
    "scheduled_days": [None],
    "order_time": [
        "1/15/2018 9:05",
        "01/15/2018 23:59",
        "2/29/2016 0:00",
        "3/11/2018 2:30",
    ]
    + [
        "7/4/2014 12:00",
        "1/5/2019 7:07",
        "2/30/2018 1:00",
        "1/15/2018",
        "2018-01-15 09:05",
        None,
    ],
    "item_total": [450.0, 80.0, 33.3, -20.0, NAN, None],
    "order_profit": [20.0, 75.5, 300.0, 3.0, 0.0, -12.0, NAN, None],
}

SCENARIO_VALUES = {
    "requested_at": [
        datetime(2026, 1, 15, 23, 59),
        datetime(2026, 3, 8, 2, 30),
        datetime(2026, 8, 1),
    ],
    "origin_lat": ["46", "-90", "+.5", " 12.5\xa0", "1e1", "", None] * 3
    + ["41,3", "90.01"],
    "origin_lon": ["2", "180", "5.", None] * 4 + ["NaN", "12d"],
    "country": [*COUNTRIES, "cote d'ivoire"],
    "city": CITIES,
    "shipping_mode": ["Same Day", " First Class ", "same day", "", None],
    "scheduled_days": ["1", "+3", "007", None] * 4 + ["0", "2.0"],
    "category": [
        "Carpet Tiles",
        "Golf Footwear",
        "VIDEO GAMES",
        "video  game",
        "Clothing",
        None,
    ],
    "quantity": ["1", "4", "2147483647", " "] * 4 + ["2147483648", "٣"],
    "unit_price": ["0.01", "250", "9e2", None] * 4 + ["0.009", "1e999"],
    "discount_rate": ["0", "1", "0.35", None] * 4 + ["1.01", "-0.1"],
}

FEATURES = [
    ("city", True, None),
    ("shipping_mode", True, None),
    ("discount_rate", False, 0.1),
    ("distance_km", False, 5000.0),
    ("price_per_km", False, 0.02),
    ("scheduled_days", False, 4.0),
    ("lpi", False, 3.0),
    ("parcel_weight", False, 2.5),
    ("handling_fee", False, None),
    ("carrier", True, None),
]
DISTANCE_SUBTREE = (
    "distance_km",
    5000.0,
    (0.6, 3.0),
    ("distance_km", 9000.0, (0.1, 4.0), (-0.7, 2.0)),
)
TREES = [
    (
        "city",
        ["Paris", "", "Unknown"],
        DISTANCE_SUBTREE,
        ("price_per_km", 0.03, (-0.4, 5.0), DISTANCE_SUBTREE),
    ),
    ("discount_rate", 0.3, (0.3, 6.0), ("discount_rate", 0.6, (-0.9, 3.0), (0.2, 1.0))),
    (
        "shipping_mode",
        ["Same Day"],
        (-0.5, 1.0),
        ("scheduled_days", 2.0, (0.25, 2.0), (0.05, 7.0)),
    ),
    (0.125, 10.0),
    (
        "parcel_weight",
        3.0,
        ("carrier", ["Unknown"], (-0.15, 2.0), (0.3, 2.0)),
        (0.4, 6.0),
    ),
    ("handling_fee", 0.0, (0.5, 5.0), ("city", [], (9.0, 0.5), (-0.02, 4.5))),
]


def build_all_tables():
    rng = random.Random(7)

    def sample_fields(values):
        return {name: rng.choice(options) for name, options in values.items()}

    lines = [make_line(i * 3 - 100, **sample_fields(LINE_VALUES)) for i in range(600)]
    lines += [{**lines[i % 2], "line_id": 5000 + i} for i in range(5)]
    scenarios = [make_scenario(i, **sample_fields(SCENARIO_VALUES)) for i in range(200)]
    rng.shuffle(lines)
    return {
        **LOOKUP_TABLES,
        "order_lines": lines,
        "delivery_scenarios": scenarios + scenarios[:9],
        "geocode_store": [
            geocode("paris", "france", 48.8566, 2.3522),
            geocode("lyon", "france", 46.00005, 2.0),
            geocode("nice", "france", NAN, 7.2),
            geocode("a|b", "unknown", 0.0, -0.042),
            geocode("ōsaka", "japan", None, None),
            geocode("polar", "nowhere", -80.0, 0.0),
        ],
        "weather_store": [
            make_reading(48.8566, 2.3522, DAY, -0.5, 10.5),
            make_reading(48.8566, 2.3522, date(2026, 1, 15), 3.0, 7.0),
            make_reading(46.0, 2.0, DAY, 15.0, 0.0),
            make_reading(46.0, 2.0, OTHER_DAY, 15.0, 5.0),
            make_reading(-3.0, 36.0, DAY, 15.0, 0.0),
            make_reading(-0.042, 1.0, DAY, 15.0, 0.0),
        ],
        "geocode_replies": _make_geocode_responses(),
        "weather_replies": _make_weather_responses(),
        "holdout_scores": _make_holdout_scores(rng),
        "saved_models": [
            model(9, FEATURES, TREES, 0.55),
            model(4, FEATURES[::-1], TREES[1:]),
        ],
    }


def _make_geocode_responses():
    responses = [
        make_geocode_reply(
            5, "Lyon", "France", make_geocode_body(45.76, 4.83), minute=3
        ),
        make_geocode_reply(
            4, " LYON", "France", make_geocode_body(45.7, 4.8), minute=3
        ),
        make_geocode_reply(3, "Lyon", "France", make_geocode_body(1, 1), status=429),
        make_geocode_reply(6, "Paris", "France", make_geocode_body(2, 2)),
        make_geocode_reply(7, "Nice", "France", make_geocode_body(43.7, 7.27)),
        make_geocode_reply(8, "Paris", "Somalia", '[{"lat": 2, "lon": 45.3e0}, 7]'),
        make_geocode_reply(9, "007", "USA", "[]"),
        make_geocode_reply(10, "007", "Somalia", make_geocode_body(1, 1)[:-3]),
        make_geocode_reply(11, "", "Japan", None, status=None),
    ]
    return responses + responses[:2]


def _make_weather_responses():
    responses = [
        make_weather_reply(2, 46.0, 2.0, DAY, make_weather_body(4.5, 6), minute=9),
        make_weather_reply(3, 46.00001, 2.0, DAY, make_weather_body(3.5, 12), minute=1),
        make_weather_reply(1, 46.0, 2.0, DAY, "<html>"),
        make_weather_reply(4, 48.8566, 2.3522, DAY, make_weather_body(30, 0)),
        make_weather_reply(5, -3.0, 36.0, DAY, make_weather_body("null", "null")),
        make_weather_reply(6, 38.0, -97.0, DAY, make_weather_body("null", 5.5)),
        make_weather_reply(7, 45.7, 4.8, DAY, make_weather_body('"4"', 1)),
        make_weather_reply(
            8, 7.0, 20.0, OTHER_DAY, make_weather_body(1, 1), status=500
        ),
    ]
    return responses + responses[:2]


def _make_holdout_scores(rng):
    def sample_predictions(count, digits):
        labels = [rng.random() < 0.6 for _ in range(count)]
        return [(y, round(rng.betavariate(2 + y, 3 - y), digits)) for y in labels]

    boundary_cases = [(0, 0.0), (1, 0.0), (1, 1.0), (0, 0.29), (1, 0.57), (1, 0.58)]
    return [
        *scores(1, "validation", sample_predictions(150, 2) + boundary_cases),
        *scores(1, "test", sample_predictions(150, 2) + boundary_cases),
        *scores(1, "cv", sample_predictions(40, 9), fold=1),
        *scores(1, "cv", sample_predictions(25, 1), fold=2),
        *scores(1, "cv", [(1, 0.7), (1, 0.2)], fold=3),
        *scores(1, "cv", sample_predictions(5, 3)),
        *scores(2, "test", [(0, 0.1), (0, 0.2), (0, 0.2)]),
        *scores(3, "validation", [(1, 0.01), (1, 0.02)]),
        *scores(3, "test", [(1, 0.5)]),
        *scores(3, "cv", [(0, 0.9)], fold=4),
        *scores(4, "validation", [(0, 0.4), (1, 0.4), (1, 0.4)]),
        *scores(4, "test", [(0, 0.4), (1, 0.4)]),
        *scores(5, "cv", sample_predictions(10, 3), fold=1),
    ]
