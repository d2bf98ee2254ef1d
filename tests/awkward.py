"""Generators for small test tables full of edge cases. All values, including the corrupted text, are synthetic."""

import datetime as dt
from random import Random

from rankshelf.functions.rules import GUEST_ACCOUNT

STORED_ASINS = [
    *(f"{n:010d}" for n in range(1, 25)),
    "B00000000X",
    "b00000000x",
    "x' OR '1'='1",
    "é1",
    "😀",
    "￮",
    "",
]
ASINS = [*STORED_ASINS, "MISSING001", "MISSING002", "1"]
CUSTOMERS = [f"A{number}" for number in range(9)] + ["a1", "", GUEST_ACCOUNT, None]
GROUPS = ["Book"] * 6 + ["Music", "DVD", "Video"]
GROUPS += [
    "Video Games",
    " Video\tClips",
    "Audio Book",
    "Book\N{NO-BREAK SPACE}Club",
    "book",
    " ",
    "",
    None,
]
TITLES = ["Plain", 'A "quoted", title\\', "group: Toy rating: 1 rating: 2"]
TITLES += [" padded\t", "a\u0085b\u2028c\u00a0", "\\N", "", None]
RANKS = [-1, -7, 0, 1, 2, 2, 3, 5, 8, 13, 500, 10**17, None]
RATINGS = [1, 2, 3, 4, 4, 5, 5, 5, 0, 10, -2, None]

NUMBER_STRINGS = [
    "0",
    "1",
    "2",
    "3",
    "4",
    "5",
    "5",
    "5",
    "9",
    "007",
    "-1",
    "+5",
    "4.5",
    "1e3",
    "12,345",
    "NaN",
    "٣",
    "1" * 19,
]
DATES = ["2021-1-5", "2021-01-05", "2022-12-31", "2024-2-29"]
DATES += ["2023-2-29", "1500-1-1", "0000-1-1", "2021-1", "2021-1-5T1", "7/4/21"]
CATEGORY_NODES = ["Hall[1]", "A & B [2]", "Osk [Teld][4]"]
CATEGORY_NODES += [
    "[5]",
    "No id",
    "Bad[x]",
    "Low[-3]",
    f"Long[{'9' * 19}]",
    "Tail[6]\x85",
    " ",
    "",
]
NOISE_LINES = ["", " \t", "  discontinued product"]
NOISE_LINES += [
    "discontinued product too",
    " Id: 3",
    "ASIN:X",
    "Group: Book",
    "2021-1-1 customer: A1",
]

START_TIME = dt.datetime(2024, 10, 26, 22)


def _random_whitespace(rng: Random) -> str:
    return rng.choice([" ", " ", "  ", "\t", " \r "])


def _line(rng: Random, *tokens: str) -> str:
    selected_tokens = (
        tokens[: rng.randint(1, len(tokens))] if rng.random() < 0.08 else tokens
    )
    padded = rng.choice(["", "  ", "\t"]) + "".join(
        token + _random_whitespace(rng) for token in selected_tokens
    )
    return padded[: rng.choice([-1, None])]


def record_lines(rng: Random) -> list[str]:
    """Generate one record's lines. Any line after the Id can be missing, duplicated, truncated or out of order."""

    def random_number() -> str:
        return rng.choice(NUMBER_STRINGS)

    def random_total() -> str:
        return rng.choice(["30", random_number()])

    line_factories = [
        lambda: _line(rng, "ASIN:", rng.choice(ASINS)),
        lambda: _line(rng, "title:", rng.choice(TITLES) or ""),
        lambda: _line(rng, "group:", rng.choice(GROUPS) or ""),
        lambda: _line(rng, "salesrank:", random_number()),
        lambda: _line(
            rng, "similar:", random_number(), *rng.choices(ASINS, k=rng.randint(0, 6))
        ),
        lambda: _line(rng, "categories:", random_number()),
        lambda: _line(
            rng,
            "reviews:",
            "total:",
            random_total(),
            "downloaded:",
            random_number(),
            "avg",
            "rating:",
            random_number(),
        ),
        lambda: "   |" + "|".join(rng.choices(CATEGORY_NODES, k=rng.randint(0, 4))),
        lambda: rng.choice(NOISE_LINES),
    ]
    lines = [
        make_line()
        for make_line in line_factories
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2, 2]))
    ]
    for _ in range(rng.choice([0, 2, 25])):
        fields = (
            "rating:",
            random_number(),
            "votes:",
            random_number(),
            "helpful:",
            random_number(),
        )
        lines.append(
            _line(
                rng, rng.choice(DATES), "cutomer:", rng.choice(CUSTOMERS) or "", *fields
            )
        )
    if rng.random() < 0.3:
        rng.shuffle(lines)
    return [
        f"Id:{rng.choice(['', '   '])}{random_number()}{rng.choice(['', '', chr(13), ' x'])}",
        *lines,
    ]


def _generate_dump_lines(rng: Random) -> list[tuple]:
    files = {
        1: [
            "# banner",
            "ASIN: BANNER0001",
            *(line for _ in range(25) for line in record_lines(rng)),
        ],
        2: ["Only a banner", ""],
        10: [line for _ in range(25) for line in record_lines(rng)],
    }
    return [
        (file_id, line_no, line)
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _generate_products(rng: Random) -> list[tuple]:
    attribute_choices = (
        [*range(20), None],
        [True] * 9 + [False],
        [*TITLES, "two\nlines\r\n"],
        GROUPS,
        RANKS,
    )
    review_summary_choices = (
        [0, 3, 50, None],
        [0, 3, None],
        [0.0, 3.5, 5.0, 5.0, float("nan"), None],
    )
    return [
        (asin, *map(rng.choice, attribute_choices + review_summary_choices))
        for asin in STORED_ASINS
    ]


def _random_review_fields(rng: Random) -> tuple:
    return tuple(
        map(
            rng.choice,
            (CUSTOMERS, RATINGS, [0, 3, 9, 9, None], [-1, 0, 2, 3, 3, 12, None]),
        )
    )


def _generate_reviews(rng: Random) -> list[tuple]:
    dates = [
        dt.date(2023, 11, 2) + dt.timedelta(offset)
        for offset in (0, 0, 0, 1, 30, 31, 59, 60, 89, 90)
    ] + [None]
    review_counts = [0, 1, 4, 9, 30]
    reviews_by_asin = {
        asin: [
            (rng.choice(dates), *_random_review_fields(rng))
            for _ in range(rng.choice(review_counts))
        ]
        for asin in ASINS
    }
    base_reviews = max(reviews_by_asin.values(), key=len)
    reviews_by_asin |= {
        ASINS[0]: base_reviews[::-1],
        ASINS[1]: base_reviews + base_reviews[:3],
        ASINS[2]: base_reviews[5:],
    }
    return [
        (asin, seq, *review)
        for asin, reviews in reviews_by_asin.items()
        for seq, review in enumerate(reviews, 1)
    ]


def _generate_categories(rng: Random) -> list[tuple]:
    return [
        (
            asin,
            path,
            depth,
            rng.choice(["Hall", "hall", "😀", "￮", None]),
            rng.choice([1, 2, 3, 4, 5, None]),
        )
        for asin in ASINS
        for path in range(1, rng.randint(1, 4))
        for depth in rng.sample(range(1, 6), 4)
    ]


def _random_timestamp(rng: Random) -> dt.datetime:
    minutes = rng.choice([*range(0, 300, 30), 1, 2, 3, 1500])
    return START_TIME + dt.timedelta(
        minutes=minutes, microseconds=rng.choice([0, 0, 1])
    )


def _random_review_event(rng: Random) -> tuple:
    posted_at = rng.choice([_random_timestamp(rng)] * 9 + [None])
    return (
        posted_at,
        _random_timestamp(rng),
        rng.choice([*ASINS[-12:], None]),
        *_random_review_fields(rng),
    )


def _generate_edges(rng: Random) -> list[tuple]:
    return [
        (asin, position, rng.choice(ASINS))
        for asin in ASINS
        for position in range(1, rng.randint(1, 9))
    ]


def _random_record_text(rng: Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice([None, "", "<html>Busy</html>"])
    return "\n".join(
        record_lines(rng)[rng.choice([0, 0, 1]) :] + rng.choice([[], ["Id: 99"]])
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Return shuffled rows for every table, by table name. Keys are unique except for exact duplicates in the feeds."""
    rng = Random(seed)
    fetches = [
        (
            fetch_id,
            _random_timestamp(rng),
            _random_timestamp(rng),
            _random_record_text(rng),
        )
        for fetch_id in range(200)
    ]
    events = [(event_id, *_random_review_event(rng)) for event_id in range(200)]
    tables = {
        "dump_lines": _generate_dump_lines(rng),
        "products": _generate_products(rng),
        "reviews": _generate_reviews(rng),
        "similar_edges": _generate_edges(rng),
        "categories": _generate_categories(rng),
        "record_feed": fetches + rng.choices(fetches, k=40),
        "review_feed": events + rng.choices(events, k=40),
        "product_requests": list(
            enumerate([*rng.choices(ASINS, k=25), "x' OR '1'='1", " 0000000001", None])
        ),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
