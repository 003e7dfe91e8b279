"""Small test tables covering edge cases. All ids, records and malformed lines are synthetic."""

from __future__ import annotations

import json
import random

from starcast.schema import USER_NUMERIC_COLUMNS, VOTE_COLUMNS

USER_IDS = [
    "",
    "-lead",
    "Ab",
    "aB",
    "ab",
    "_x",
    "é",
    "shared",
    *(f"u{n:02d}" for n in range(28)),
]
BUSINESS_IDS = [
    "hot",
    "",
    "-dash",
    "Cd",
    "cD",
    "shared",
    *(f"b{n:02d}" for n in range(16)),
]
DATES = [
    *(
        "2016-01-05",
        "2016-1-5",
        "2019-01-01",
        "2019-1-2",
        "2019-12-31",
        "2020-01-01",
        "2020-02-29",
    ),
    *(
        None,
        "",
        "2017-02-30",
        "03/04/2016",
        "2019-06-01 12:30:00",
        "0000-01-01",
        "2016",
        "2016-01",
    ),
    *(" 2016-01-05", "2016-01-05\n", "2016-13-01"),
]
PRICES = [
    "1",
    "4",
    "2.0",
    " 3",
    "-1 ",
    None,
    "",
    "None",
    "$$",
    "NaN",
    "1e1",
    "2.",
    "+2",
    "3\n",
]
TIME_SLOTS = [
    *("Mon-0", "Mon-9", "Tue-9", "Sat-23", "Sun-10"),
    *("Sun-24", "Mon-09", "mon-1", "Fri", "Sat-1 "),
]
RAW_STAR_VALUES = [
    *("4", "3.5", " 2.0 ", "5.0", "1.0"),
    *("", "NaN", '"2.0"', "4,5", "1e0", "-1", "7", "?" * 999),
]
JSON_NUMBERS = [
    0,
    7,
    -1,
    2.5,
    1e30,
    "3",
    "-4.5",
    "1,5",
    "many",
    "",
    None,
    True,
    [1],
    {"n": 1},
]
MALFORMED_JSON = [
    "",
    "null",
    "[]",
    "7",
    "cut off",
    "{'business_id': 'b01'}",
    '{"business_id": "b0',
]


def awkward_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for all ten tables."""
    rng = random.Random(7)
    choice = rng.choice

    def random_rating(users: list[str], businesses: list[str]) -> dict:
        business = "hot" if rng.random() < 1 / 3 else choice(businesses)
        stars = choice([1.0, 2.0, 3.0, 4.0, 4.0, 5.0, 5.0, 5.0, None])
        return {"user_id": choice(users), "business_id": business, "stars": stars}

    def make_rating(user: str, business: str, stars: float | None) -> dict:
        return {"user_id": user, "business_id": business, "stars": stars}

    def random_count() -> int | None:
        return choice([0, 1, 5, 2**24 + 1, -1, None])

    def random_attributes() -> dict | None:
        price = {"RestaurantsPriceRange2": choice(PRICES), "Parking": None}
        return choice([price, price, price, {"restaurantspricerange2": "1"}, {}, None])

    def random_slots(values: list) -> dict | None:
        return choice(
            [{key: choice(values) for key in rng.sample(TIME_SLOTS, 6)}] * 4
            + [{}, None]
        )

    scoring_users = [*USER_IDS, "new", "starless"]
    scoring_businesses = [*BUSINESS_IDS, "new", "unrated"]
    activity_businesses = [*BUSINESS_IDS[3:], "no-profile"]
    reviews = [
        {
            **random_rating([*USER_IDS, None, ""], activity_businesses),
            "review_id": f"r{rng.randrange(90)}",
        }
        | {"review_date": choice(DATES), "review_text": 'two\n"lines"'}
        | {vote: random_count() for vote in VOTE_COLUMNS}
        for _ in range(120)
    ]
    return {
        "ratings": [
            *(random_rating(USER_IDS, BUSINESS_IDS) for _ in range(260)),
            *(
                make_rating("busy", business, choice([1.0, 3.0, 5.0]))
                for business in BUSINESS_IDS
            ),
            *(make_rating("fives", business, 5.0) for business in BUSINESS_IDS[:6]),
            *(
                make_rating(f"isle{user}", f"cove{business}", 4.0)
                for user in "12"
                for business in "12"
            ),
            *[make_rating("hermit", "hut", 2.0)] * 3,
            make_rating("stingy", "b00", 0.0001),
            make_rating("starless", "unrated", None),
        ],
        "score_pairs": [
            *(random_rating(scoring_users, scoring_businesses) for _ in range(140)),
            *(
                make_rating("busy", business, choice([2.0, 4.0]))
                for business in BUSINESS_IDS
            ),
            *(
                make_rating("isle1", "cove1", 3.0),
                make_rating("hermit", "hut", 5.0),
                make_rating("new", "new", 1.0),
            ),
            *(
                make_rating("fives", "hot", 5.0),
                make_rating("fives", "hot", 1.0),
                make_rating("ab", "hut", None),
            ),
        ],
        "user_profiles": [
            {name: random_count() for name in USER_NUMERIC_COLUMNS}
            | {"user_id": choice([*USER_IDS, "new"]), "member_since": choice(DATES)}
            | {
                "average_stars": choice([1.1, 3.33, None]),
                "compliment_cute": None,
                "fans": 2,
            }
            for _ in range(45)
        ],
        "businesses": [
            {
                "business_id": choice([*BUSINESS_IDS, "new"]),
                "attributes": random_attributes(),
            }
            | {
                "city": choice(["Aa", "aa", "aa", None]),
                "is_open": choice([1, 1, 1, 0, None]),
            }
            | {
                "latitude": choice([36.1, 36.100001, None]),
                "longitude": choice([-115.2, 3.0, None]),
            }
            | {"stars": choice([2.5, 4.0, None]), "review_count": random_count()}
            for _ in range(35)
        ],
        "reviews": reviews + reviews[:15],
        "checkins": [
            {
                "business_id": choice(activity_businesses),
                "time_slots": random_slots([1, 1, 2, 0, -3, None]),
            }
            for _ in range(25)
        ],
        "tips": [
            {"business_id": choice(activity_businesses), "tip_date": choice(DATES)}
            for _ in range(40)
        ],
        "photos": [
            {"photo_id": choice("pq"), "business_id": choice(activity_businesses)}
            for _ in range(20)
        ],
        "csv_lines": _make_csv_lines(rng),
        "json_lines": _make_json_lines(
            rng,
            random_attributes,
            lambda: random_slots([1, 4, 4, 4, 4, 2.0, "3", None]),
        ),
    }


def _make_csv_lines(rng: random.Random) -> list[dict]:
    choice = rng.choice
    headers = [
        "user_id,business_id,stars",
        "user_id, business_id, stars",
        "user_id,business_id",
    ]
    rows = []
    for feed in ("ratings", "pairs"):
        for file_index, header in enumerate(headers):
            lines = [*headers, "", "u01", "u01,b01", ",,", "u01,b01,4,"]
            for _ in range(45):
                user = choice([*USER_IDS, "fresh", "", '"u01"'])
                business = choice([*BUSINESS_IDS, "fresh", "", " b01"])
                lines.append(f"{user},{business},{choice(RAW_STAR_VALUES)}")
            rng.shuffle(lines)
            rows += [
                {"feed": feed, "file_name": f"part-{file_index}.csv", "raw_line": line}
                for line in (header, *lines)
            ]
    return rows


def _make_json_lines(rng: random.Random, random_attributes, random_slots) -> list[dict]:
    choice = rng.choice

    def random_numeric_fields(*names: str) -> dict:
        candidates = JSON_NUMBERS[: choice([7, 10, None])]
        return {name: choice(candidates) for name in names}

    record_factories = {
        "user": lambda: {
            **random_numeric_fields(*USER_NUMERIC_COLUMNS),
            "member_since": choice([*DATES, 20160105]),
        },
        "business": lambda: {
            **random_numeric_fields(
                "review_count", "stars", "is_open", "latitude", "longitude"
            ),
            "attributes": choice(
                [random_attributes(), random_attributes(), "none", [1]]
            ),
        },
        "review": lambda: {
            "useful": choice([1, "2", "x"]),
            "funny": 0,
            "cool": choice([3, None]),
        }
        | {"review_date": choice(DATES)},
        "checkin": lambda: {
            "time_slots": choice(
                [random_slots(), random_slots(), {"Mon-1": 2}, "closed", [4]]
            )
        },
        "tip": lambda: {"tip_date": choice(DATES)},
        "photo": lambda: {"photo_id": "p"},
        "Photo": dict,
    }
    rows = []
    for feed, make_record in record_factories.items():
        key, ids = (
            ("user_id", USER_IDS) if feed == "user" else ("business_id", BUSINESS_IDS)
        )
        lines = [
            *MALFORMED_JSON,
            f'{{"{key}": "x"}} and more',
            f'[{{"{key}": "x"}}]',
            "{}",
        ]
        for _ in range(30):
            fields = {
                **make_record(),
                key: choice([*ids, "fresh", "", None, 5]),
                "export": {key: "inner"},
            }
            sampled_fields = rng.sample(
                list(fields.items()), len(fields) - choice([0, 0, 0, 1])
            )
            lines.append(
                json.dumps(dict(sampled_fields), ensure_ascii=choice([True, False]))
            )
        rows += [{"feed": feed, "raw_line": line} for line in lines + lines[-2:]]
    rng.shuffle(rows)
    return rows
