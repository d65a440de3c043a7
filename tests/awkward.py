"""Small synthetic input tables filled with edge-case values."""

import math
import random

from tests.support import make_message

HOT_CELL = "qp02z1"

_CELLS = [
    f"qp{area}{suffix}"
    for area in ("02", "03", "1x")
    for suffix in ("z1", "z2", "x5", "b0", "bz")
]
_EDGE_CASE_VALUES = {
    "geohash": [
        None,
        "",
        "nan",
        "QP02Z1",
        "qp02z1 ",
        "s",
        "zoné🚧7",
        "qp02z1" + "m9x2" * 9,
        "7" + "z" * 11,
        "￮",
        "😀",
    ],
    "day_no": [None, -3, 50, 2**31 - 1],
    "clock": [
        None,
        *"|7|x:30|25:70|7:-1|7.9:0| 8:15 |07:15:30|1e1:0|1000000:5|-1:-16|٧:0".split(
            "|"
        ),
    ],
    "demand": [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        1.0,
        -1.0,
        -2.5,
        7.0,
        1e-17,
    ],
    "roadtype": [
        None,
        "",
        "\t",
        " Street ",
        "street",
        "Unknown",
        "Street_Sunny",
        "Allée",
        "Allée",
        "it's",
    ],
    "numberoflanes": [
        None,
        "",
        "2.0",
        "2.5",
        "-1.5",
        " 3",
        "two",
        "3d",
        "1e1",
        "1e6",
        "nan",
        "0x2",
    ],
    "largevehicles": [None, " ", "ALLOWED", "allowed　", "Allowed at night"],
    "landmarks": [None, "YES", "yeſ", "Yes, two", "note " * 600],
    "temperature": [
        None,
        None,
        "-99",
        "+1.850e+01",
        "21,5",
        "17d",
        "warm",
        "5.",
        ".5",
        "1e999",
        "inf",
        "1e9",
    ],
    "weather": [None, "  ", " Sunny", "sunny", "Sunny_Rainy", "🌧", "Ｆｏｇ"],
}


def _generate_reading(rng: random.Random, days: list[int]) -> dict:
    hour = rng.choice([0, 3, 7, 8, 12, 17, 23])
    weather = rng.choice(["Sunny", "Sunny", "Rainy", "Snowy"])
    has_temperature = weather != "Snowy" and (weather, hour) != ("Rainy", 3)
    values = {
        "geohash": HOT_CELL if rng.random() < 0.4 else rng.choice(_CELLS),
        "day_no": rng.choice(days),
        "clock": f"{hour}:{rng.choice([0, 15])}",
        "demand": rng.random() ** 2,
        "roadtype": rng.choice(["Street", "Highway"]),
        "numberoflanes": str(rng.randint(1, 5)),
        "largevehicles": rng.choice(["Allowed", "Not Allowed"]),
        "landmarks": rng.choice(["Yes", "No"]),
        "temperature": f"{rng.gauss(15, 6):.1f}" if has_temperature else None,
        "weather": weather,
    }
    return {
        name: rng.choice(_EDGE_CASE_VALUES[name]) if rng.random() < 0.15 else value
        for name, value in values.items()
    }


def _generate_scores(rng: random.Random, row_index: int) -> dict:
    def generate_score() -> float | None:
        return (
            rng.choice([None, math.nan, math.inf, -0.3, 1.4])
            if rng.random() < 0.1
            else rng.random() * 0.7
        )

    return {
        "row_index": row_index,
        "score_a": generate_score(),
        "score_b": generate_score(),
        "score_c": generate_score(),
    }


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with geohash skew, a heavily duplicated row, late and duplicate messages, and invalid values in every column."""
    rng = random.Random(7)
    distinct_rows = [
        {"row_index": index, **_generate_reading(rng, [45, 46, 47, 48, 48, 49, 49])}
        for index in [*range(600), 2**60]
    ]
    duplicated_row = next(
        row
        for row in distinct_rows
        if row["day_no"] == 49 and row["geohash"] == HOT_CELL
    )
    train = [*distinct_rows, *rng.sample(distinct_rows, 20), *[duplicated_row] * 120]
    test = [
        {"row_index": index, **_generate_reading(rng, [48, 49, 49, 49])}
        for index in range(0, 400, 2)
    ]
    test[0].update(geohash="u4pruy", roadtype="Track", weather="Hail")

    feed = [
        make_message(
            message_number,
            rng.randrange(540, 760),
            minute=rng.uniform(0, 3000),
            **_generate_reading(rng, [49, 50, 51]),
        )
        for message_number in range(300)
    ]
    feed += rng.choices(feed, k=40)
    holdout = [_generate_scores(rng, index) for index in range(20, 650)]
    demand_values = [0.1, 0.4, *_EDGE_CASE_VALUES["demand"]]
    draft = [
        {"row_index": rng.randrange(420), "demand": rng.choice(demand_values)}
        for _ in range(250)
    ]
    for table in (train, test, feed):
        rng.shuffle(table)
    return {
        "train_readings": train,
        "test_readings": test,
        "reading_feed": feed,
        "holdout_scores": [*holdout, *holdout[::9]],
        "test_scores": [_generate_scores(rng, index) for index in range(10, 450)],
        "submission_draft": draft,
    }
