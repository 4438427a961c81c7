"""Small test tables covering edge cases. All rows, including the corrupt lines, are synthetic."""

import json
import random
from datetime import datetime, timedelta
from itertools import product

NAN, INF = float("nan"), float("inf")

# The last two ids sort differently in code-point and UTF-16 order, and "x1" is also a business id.
USER_IDS = [f"u{n}" for n in range(45)] + [
    "U1",
    " u1",
    '"u1"',
    "#u",
    "x1",
    "ｕ",
    "\U0001d462",
]
BUSINESS_IDS = [f"b{n}" for n in range(36)] + ["B1", "b1 ", "x1", "ｂ", "\U0001d44f"]
STARS = [1.0, 2.0, 3.0, 3.0, 4.0, 4.0, 4.0, 5.0, 5.0, 2.5, 3.7, 0.1, 0.0, -1.0, 10.0]

# The generated timestamps span a daylight saving transition in the test session's time zone.
START_TIME = datetime(2025, 3, 3)
WEEK = timedelta(hours=168)
TICK = timedelta(microseconds=1)


def make_edge_case_tables(seed=7):
    rng = random.Random(seed)

    def maybe_corrupt(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.06 else value

    def random_pair():
        return maybe_corrupt(rng.choice(USER_IDS), None, ""), maybe_corrupt(
            rng.choice(BUSINESS_IDS), None, ""
        )

    def random_stars():
        return maybe_corrupt(rng.choice(STARS), None, NAN, INF, -INF)

    def random_timestamp():
        return START_TIME + timedelta(
            hours=rng.randrange(24 * 20), microseconds=rng.choice([0, 5])
        )

    ratings = [(*random_pair(), random_stars()) for _ in range(420)]
    ratings += [(user, "crowded", random_stars()) for user in USER_IDS]
    ratings += [("busy", business, random_stars()) for business in BUSINESS_IDS]
    ratings += [("busy", f"lone{n}", 4.0) for n in range(14)]
    for user, rating in (("u1", 5.0), ("u2", 1.0), ("busy", 4.0)):
        ratings += [(user, f"copy{n}", rating) for n in range(24)]
    ratings += [(f"u{n}", "flat", 3.7) for n in range(7)]
    ratings += [
        ("twin", business, rating) for user, business, rating in ratings if user == "u3"
    ]
    ratings += [
        (f"c{n + offset}", f"chain{n}", 3.0) for n in range(9) for offset in range(3)
    ]
    rng.shuffle(ratings)

    request_pairs = [random_pair() for _ in range(200)] + [
        (user, "crowded") for user in USER_IDS[:20]
    ]
    request_pairs += [
        ("guest", business) for business in [*BUSINESS_IDS[:15], "unknown"]
    ]
    request_pairs += product(
        ["busy", "u4", "u9"], ["chain2", "copy3", "flat", "unknown"]
    )
    requests = [
        (n * 2, *ids, maybe_corrupt(random_timestamp(), None))
        for n, ids in enumerate(request_pairs)
    ]

    change_events = [(*random_pair(), random_timestamp()) for _ in range(80)]
    change_events += [
        (user, business, random_timestamp()) for user, business, _ in ratings[:40]
    ]
    for _, user, business, time in requests[:90]:
        for delay in rng.sample(
            [-TICK, 0 * TICK, 0 * TICK, WEEK / 3, WEEK, WEEK + TICK], 2
        ):
            change_events.append((user, business, time and time + delay))
    rng.shuffle(change_events)
    ops = ["upsert", "upsert", "upsert", "delete"]
    changes = [
        (
            n,
            user,
            business,
            maybe_corrupt(rng.choice(ops), None, "DELETE"),
            random_stars(),
            time,
            random_timestamp(),
        )
        for n, (user, business, time) in enumerate(change_events)
    ]
    changes.append((9000, "busy", "lone0", "delete", None, START_TIME, START_TIME))

    reviews = []
    for n in range(200):
        written_at = random_timestamp()
        received_at = written_at + rng.choice(
            [-TICK, TICK, WEEK, WEEK + TICK, 3 * WEEK]
        )
        reviews.append(
            (
                n,
                *random_pair(),
                random_stars(),
                maybe_corrupt(written_at, None),
                received_at,
                "made up",
            )
        )

    def number_and_shuffle(lines):
        rows = [(3 * n + 1, line) for n, line in enumerate(lines)]
        return rng.sample(rows, len(rows))

    def make_csv_line():
        user = rng.choice(USER_IDS)
        business = rng.choice([*BUSINESS_IDS, "new1", "new2", "new3"])
        rating = maybe_corrupt(
            rng.choice(STARS), " 4 ", "4e0", "3,5", "NaN", "inf", "4d", "", "1e999"
        )
        line = f"{user},{business},{rating}"
        headers = ["user_id,business_id,stars", "user_id,business_id"]
        return maybe_corrupt(line, *headers, "", "u1", ",b1,3")

    def make_json_line(**fields):
        record = {
            key: maybe_corrupt(value, None, str(value), "")
            for key, value in fields.items()
        }
        line = json.dumps(record)
        return maybe_corrupt(
            line, line[:-1], line.upper(), "null", "[]", "", f"{line} x"
        )

    categories = [None, [], ["cafe"], ["cafe", "cafe", None], ["Cafe", "gym"]]
    return {
        "ratings": [(3 * n - 100, *row) for n, row in enumerate(ratings)][::-1],
        "requests": requests,
        "businesses": [
            (
                business,
                random_stars(),
                maybe_corrupt(rng.randrange(90), None),
                None,
                rng.choice(categories),
            )
            for business in BUSINESS_IDS[3:]
        ]
        + [("crowded", 4.0, 900, "made up", categories[3])],
        "user_accounts": [
            (user, random_stars(), "made up")
            for user in [*USER_IDS[3:], "guest", "busy"]
        ],
        "reviews": reviews + reviews[:30],
        "rating_changes": changes + changes[:30],
        "rating_lines": number_and_shuffle(
            [make_csv_line() for _ in range(450)] + ["stranger,new4,3"]
        ),
        "request_lines": number_and_shuffle(make_csv_line() for _ in range(150)),
        "business_lines": number_and_shuffle(
            make_json_line(
                business_id=rng.choice([*BUSINESS_IDS, "new1"]),
                stars=4.0,
                review_count=n,
            )
            for n in range(80)
        ),
        "user_lines": number_and_shuffle(
            make_json_line(
                user_id=rng.choice(USER_IDS), average_stars=rng.choice(STARS)
            )
            for _ in range(80)
        ),
        "review_lines": number_and_shuffle(
            make_json_line(user_id=rng.choice(USER_IDS)) for _ in range(120)
        ),
    }


def make_learnable_tables(seed=11):
    """Return the edge-case tables plus a majority of ratings predictable from user and business means."""
    rng = random.Random(seed)
    tables = make_edge_case_tables()
    user_means = {f"user{n}": rng.uniform(2, 5) for n in range(400)}
    business_means = {
        f"place{n}": rng.choice([2.0, 2.5, 3.0, 4.0, 4.5, 5.0]) for n in range(120)
    }
    ratings = [
        (
            user,
            business,
            float(
                round(
                    user_means[user]
                    + business_means[business]
                    - 3.5
                    + rng.gauss(0, 0.4)
                )
            ),
        )
        for user in user_means
        for business in rng.sample(sorted(business_means), 8)
    ]

    def append_rows(table_name, rows):
        tables[table_name] += [(10_000 + n, *row) for n, row in enumerate(rows)]

    def append_json_rows(table_name, keys, rows):
        append_rows(table_name, [(json.dumps(dict(zip(keys, row))),) for row in rows])

    business_rows = [
        (business, stars, 30) for business, stars in business_means.items()
    ]
    tables["businesses"] += [(*row, None, None) for row in business_rows]
    tables["user_accounts"] += [(user, mean, None) for user, mean in user_means.items()]
    append_rows("ratings", ratings)
    append_rows(
        "requests", [(user, business, START_TIME) for user, business, _ in ratings[::5]]
    )
    append_rows(
        "rating_lines",
        [(f"{user},{business},{stars}",) for user, business, stars in ratings],
    )
    append_rows(
        "request_lines", [(f"{user},{business}",) for user, business, _ in ratings[::5]]
    )
    append_json_rows(
        "business_lines", ["business_id", "stars", "review_count"], business_rows
    )
    append_json_rows("user_lines", ["user_id", "average_stars"], user_means.items())
    append_json_rows("review_lines", ["user_id"], user_means.items())
    return tables
