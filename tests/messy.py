"""Raw test tables that consist mostly of edge cases. All values, valid or not, are synthetic.

Keys come from small pools, so key collisions, ties and duplicates far exceed those in real data.
"""

import random
from datetime import date, datetime, timedelta

NULL_FRACTION = 0.06

INVALID_TIMESTAMPS = [
    "",
    "null",
    "2024",
    "2024-2-3",
    "0000-01-01",
    "2023-02-29",
    "2024-02-30 10:00:00",
    "2024-02-10 24:00:00",
    "2024-02-10 23:59:60",
    "2024-02-10 10:00",
    "2024-02-10 10:00:00.",
    "2024-02-10 10:00:00.12345678",
    "2024-02-10 10:00:00Z",
    "2024-02-10t10:00:00",
    "2024-02-10  10:00:00",
    "2024-02-10 10:00:00\n",
    "\t2024-02-10",
    "٢٠٢٤-٠٢-١٠",
    "10/02/2024",
    "1707559200",
]
EXTREME_TIMESTAMPS = [
    "0001-01-01",
    "1582-10-10",
    "1969-12-31 23:59:59.5",
    "9999-12-31 23:59:59.9999999",
]
# The second date is a DST transition: 02:30 does not exist in the test time zone.
INSTALL_DAYS = [datetime(2024, 2, 8), datetime(2024, 3, 10), datetime(2024, 3, 9)]
TIMES_OF_DAY = [timedelta(seconds=seconds) for seconds in (0, 9_000, 11_700, 86_399)]
USERS = (
    [f"u{n}" for n in range(24)] + ["hot"] * 14 + ["", "U1", "u1 ", "é" * 50, "x" * 51]
)
STEPS = [("intro", 1), ("avatar", 2), ("😀" * 100, 255)]
INVALID_STEPS = [("intro", -1), ("intro", 256), ("intro", 99_999), ("s" * 101, 3)]
STAGES = (
    ["start"] * 4 + ["finish"] * 6 + ["Start ", "FINISH", " finish", "skip", "z" * 51]
)
ID_LIST_STRINGS = [
    *[
        "",
        "  ",
        "null",
        "NULL ",
        " null",
        "1",
        "2",
        "07",
        "1,2",
        "2, 1",
        "3 ,3,3",
        "4,,5",
        ",1,",
    ],
    *[
        "x,2",
        "1 2",
        "-1,+2",
        "1.0",
        "٣",
        "2\n",
        "99",
        "1" * 18,
        "1" * 19 + ",4",
        "7,6,5,4,3,2,1",
    ],
]
DISTANCES = [
    "7.5km",
    "7.5 km",
    " 3 KM ",
    "12",
    "0",
    "007.250",
    "3.",
    ".5",
    "4,7",
    "-1",
    "2 mi",
]
DURATIONS = [
    "19 minutes",
    "8mins",
    "1 Minute",
    " 40 ",
    "0",
    "999999999",
    "9" * 10,
    "17.5",
    "5 min",
]
ADDRESSES = [
    *[
        "1 Elm St, Town",
        "1 ELM ST,  TOWN ",
        "2 St. Ann Rd, Côte, QV",
        "Unit 4, 9 Oak, Port, QV",
    ],
    *["no comma", "", " ", ",", "trailing,", ", leading", "ｚ wide, town", "😀, town"],
]
TOPPINGS = ["Basil", "basil", "BBQ Sauce", "Échalote", "5-Seed", "1 Egg", "Basil"]
MENU = [
    (1, "Feast", 12, "1, 2, 3, 4, 5, 6, 7"),
    (2, "Fold", 2_000_000_000, "3,1,3,,99"),
    (3, "Fold", 9, "02"),
    (4, "Éclair", 0, ""),
    (5, "bare", 7, None),
]


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all twelve raw tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    return {
        **_generate_telemetry_tables(rng),
        **_generate_shop_tables(rng),
        **_generate_outbreak_tables(rng),
        "housing": _generate_housing_rows(rng),
    }


class _RandomDataGenerator(random.Random):
    def pick(self, values):
        return None if self.random() < NULL_FRACTION else self.choice(list(values))

    def rows(self, count, make_row):
        rows = [make_row() for _ in range(count)]
        rows += self.choices(rows, k=count // 5)
        self.shuffle(rows)
        return rows

    def spelling(self, timestamp):
        if self.random() < 0.12:
            return self.pick(INVALID_TIMESTAMPS + EXTREME_TIMESTAMPS)
        truncated = timestamp.replace(microsecond=0)
        return self.choice(
            [
                f"{truncated}",
                f"{timestamp}",
                truncated.isoformat(),
                f" {truncated}.0000019 ",
            ]
        )


def _generate_telemetry_tables(rng):
    def make_event(make_fields, day_offsets):
        event_time = (
            rng.choice(INSTALL_DAYS)
            + timedelta(rng.choice(day_offsets))
            + rng.choice(TIMES_OF_DAY)
        )
        delay = timedelta(
            seconds=rng.choice([0, 5, 5, 86_400, 86_401, -3_600, -3_601, 2_000_000])
        )
        return (*make_fields(rng.spelling(event_time), event_time), event_time + delay)

    def make_install(raw_time, _):
        platform = rng.pick(["ios", "android", "iOS", "", "ü" * 20, "p" * 21])
        return rng.pick(USERS[3:]), platform, raw_time

    def make_launch(raw_time, event_time):
        time_spent = rng.pick([0, 5, 5, 60, 900, -1, 2**31 - 1])
        gap = rng.pick([-5, 0, 9])
        return (
            rng.pick(USERS),
            rng.pick(range(25)),
            raw_time,
            rng.spelling(event_time),
            time_spent,
            gap,
        )

    def make_ftue_step(raw_time, _):
        step_name, step_order = rng.choice(STEPS * 8 + INVALID_STEPS)
        key = (
            rng.pick(USERS),
            rng.pick([step_name]),
            rng.pick(STAGES),
            rng.pick([step_order]),
        )
        return *key, raw_time, rng.pick([0, 3, 3, 8, -2])

    def make_unlock(raw_time, _):
        return (
            *(rng.pick(USERS[6:]), rng.pick(range(3)), raw_time),
            rng.pick([0, 1, 2, 2, 32_767, 32_768, -1]),
            rng.pick(["Robot", "Robot", "robot", "", "t" * 100, "t" * 101]),
            rng.pick(["gift", "Quest", "ｚ", "😀", "c" * 101]),
            rng.pick([True, False]),
            rng.pick(["scan", "box", "m" * 50, "m" * 51]),
        )

    return {
        "installs": rng.rows(90, lambda: make_event(make_install, [0])),
        "launch_resume": rng.rows(
            1500, lambda: make_event(make_launch, [-1, 0, 1, 1, 6, 7, 7, 14, 15])
        ),
        "ftue": rng.rows(900, lambda: make_event(make_ftue_step, [0, 0, 1, 7])),
        "toy_unlock": rng.rows(500, lambda: make_event(make_unlock, [-1, 0, 1, 8])),
    }


def _generate_shop_tables(rng):
    def make_order_time(order_id):
        day = (
            datetime(2021, 3, 14)
            if order_id == 7
            else datetime(2021, 1, 1) + timedelta(order_id or 0)
        )
        return day + timedelta(
            seconds=rng.choice([7_190, 7_190, 7_190.5, 9_000, 10_799])
        )

    def make_order_line():
        order_id = rng.pick([*range(5, 45), *[7] * 20])
        customer_id = rng.pick([*range(12), *[3] * 6])
        product_id = rng.pick([1, 1, 2, 3, 4, 5, 77])
        id_lists = [rng.pick(ID_LIST_STRINGS + [None] * 12) for _ in range(2)]
        return (
            order_id,
            customer_id,
            product_id,
            *id_lists,
            rng.pick([make_order_time(order_id)]),
        )

    def make_runner_order():
        order_id = rng.pick([*range(40), *[7] * 15])
        pickup_delay = timedelta(
            seconds=rng.choice([-90, 0, 80, 610.25, 4_500, 10_800, 10_801])
        )
        return (
            *(
                order_id,
                rng.pick(range(5)),
                rng.spelling(make_order_time(order_id) + pickup_delay),
            ),
            *(rng.pick([*DISTANCES, "null"]), rng.pick([*DURATIONS, ""])),
            rng.pick([None, None, "", "null", "Null  ", " null", "Shop closed"]),
            rng.pick([None, 0, 1, 3, 5, 6]),
        )

    def make_signup():
        base_date = rng.choice(
            [date(2020, 12, 20), date(2021, 1, 10), date(2021, 12, 20)]
        )
        signup_type = rng.choice(
            ["member", "member", "runner", "runner", "Member", "runner "]
        )
        return (
            rng.pick(range(9)),
            signup_type,
            rng.pick([base_date + timedelta(rng.randrange(20))]),
        )

    return {
        "customer_orders": rng.rows(500, make_order_line),
        "runner_orders": rng.rows(110, make_runner_order),
        "signups": [
            *rng.rows(50, make_signup),
            (9, "member", None),
            (50, "member", date(2019, 5, 5)),
        ],
        "menu": MENU,
        "pizza_toppings": list(enumerate(TOPPINGS, start=1)),
    }


def _generate_outbreak_tables(rng):
    def pick_location_and_date():
        dates = [
            date(2021, 12, 20) + timedelta(n) for n in (0, 1, 2, 5, 6, 7, 8, 13, 14, 30)
        ]
        return rng.pick(
            ["Hot", "Hot", "Hot", "hot", "", "Île", "Zed", "😀", "ｚ"]
        ), rng.pick(dates)

    def make_report():
        counts = [rng.pick([None, 0, 1, 3, 10, -4, 10**13]) for _ in range(4)]
        population = rng.pick([0, 100, 100, 300])
        return (
            rng.pick(["North", "South", ""]),
            *pick_location_and_date(),
            population,
            *counts,
        )

    return {
        "deaths": rng.rows(150, make_report),
        "vaccinations": rng.rows(
            70, lambda: (*pick_location_and_date(), rng.pick([None, 0, 5, 70, -2]))
        ),
    }


def _generate_housing_rows(rng):
    def make_sale():
        parcel = rng.pick([*range(40), *[3] * 20])
        deeds = [f"deed {(parcel or 0) // 2}"] * 9 + [
            f"deed {(parcel or 0) // 2 + 1}",
            "",
            "  ",
        ]
        return (
            None if parcel is None else f"p{parcel * 7 % 40}",
            rng.pick(ADDRESSES + [None] * 8),
            rng.pick(
                datetime(year, 1, 1, hour)
                for year in (2015, 2016, 2018)
                for hour in (0, 9)
            ),
            rng.pick([0, 1, 100, 101, 250, -5, 10**12]),
            rng.pick(deeds),
            rng.pick(["Y", "N", "y ", " Y", "Yes", "no", ""]),
            rng.pick(ADDRESSES),
            "district",
        )

    sales = [
        *rng.rows(260, make_sale),
        ("lonely", None, None, None, None, None, None, None),
    ]
    return [(unique_id, *sale) for unique_id, sale in enumerate(sales, start=-3)]
