"""Small synthetic test tables covering every data quality issue that the sources allow.

Amounts are multiples of 0.25, so floating-point sums are exact in any order and ties compare equal.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

from quorumscope.sources import schemas
from quorumscope.sources.schemas import Source
from quorumscope.sources.sheets import HEADERS

FIRST_DAY = date(2020, 8, 10)
# Date gaps: all of November, plus one Monday and one Thursday in October.
DAYS = [
    day
    for day in (FIRST_DAY + timedelta(days=offset) for offset in range(200))
    if day.month != 11 and day not in (date(2020, 10, 12), date(2020, 10, 15))
]
THURSDAYS = [day for day in DAYS if day.weekday() == 3]
PROVIDER_IDS = [*(f"p{number}" for number in range(30)), "P1", " p1", "", None]
# The last two sort differently by code point and by UTF-16 code unit.
UNUSUAL_IDS = ["O1", "é", "\N{GRINNING FACE}", "\N{HALFWIDTH KATAKANA LETTER A}"]
OWNER_IDS = [*(f"o{number}" for number in range(14)), *UNUSUAL_IDS, "", None]
NUMBER_CELLS = [
    "2,675,000",
    "0",
    "-12.125",
    ".5",
    "5.",
    "1E7",
    "+3,0,0",
    "\t41,005,000\xa0",
    "88.885",
]
BAD_CELLS = [
    "",
    None,
    "#DIV/0!",
    "#div/0!",
    "nan",
    "inf",
    "1e999",
    "1_000",
    "1d",
    'a "b",\nc',
    "٣",
]
BAD_DATES = [
    "",
    None,
    "2021-02-30",
    "2020-10-1",
    "2020-10-01 00:00",
    "20201001",
    "0000-01-06",
]


def generate_edge_case_tables(seed: int) -> dict[Source, list[tuple]]:
    """Generate rows for every source, in the column order of ``support.make_arrow_table``."""
    rng = random.Random(seed)
    return {
        schemas.PROVIDER_DAYS: _with_duplicates(rng, _generate_provider_days(rng)),
        schemas.PROVIDERS: _with_duplicates(rng, _generate_providers(rng)),
        schemas.NETWORK_DAYS: _with_duplicates(rng, _generate_network_days(rng)),
        schemas.COST_SHEET: [
            (line, *_record(rng)) for line in rng.sample(range(900), 120)
        ],
        schemas.SHEET_FILES: _generate_sheet_files(rng),
        schemas.REWARD_UPDATES: _with_duplicates(rng, _generate_reward_updates(rng)),
        schemas.OWNER_CHANGES: _with_duplicates(rng, _generate_owner_changes(rng)),
        schemas.SECTOR_PLEDGES: _generate_sector_pledges(rng),
    }


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.08 else value


def _random_amount(rng: random.Random) -> float | None:
    return _maybe_null(
        rng, rng.choice([0.0, 0.0, 1.0, 1.0, 8.0, -2.5, rng.randrange(400) / 4])
    )


def _generate_provider_days(rng: random.Random) -> list[tuple]:
    rows = []
    for provider in [*PROVIDER_IDS, "unlisted", *["p0"] * 8]:
        start, end = sorted(rng.sample(range(len(DAYS) + 1), 2))
        for day in rng.sample(
            DAYS[start:end], (end - start) * rng.choice([1, 3, 4]) // 4
        ):
            # All rewards are zero in August, and fixed on the 7th, 14th and 21st of other months.
            reward = {7: None, 14: 0.0, 21: -1.0}.get(day.day, _random_amount(rng))
            power = _maybe_null(
                rng, 0 if day.day == 3 else rng.choice([0, 32, 32, 64, -32, 4096])
            )
            reward = 0.0 if day.month == 8 else reward
            rows.append(
                (_maybe_null(rng, day), provider, reward, power, _random_amount(rng))
            )
    return rows


def _generate_providers(rng: random.Random) -> list[tuple]:
    accounts = [*OWNER_IDS, *(f"w{number}" for number in range(150))]
    regions = ["North", " north ", "ÉST", "ést", "", "  ", None, "unknown"]
    return [
        (
            provider,
            rng.choice(OWNER_IDS),
            _maybe_null(rng, rng.choice(accounts)),
            rng.choice([None, [], [None], rng.choices(accounts, k=1) * 2]),
            rng.choice(regions),
        )
        for provider in [*PROVIDER_IDS, "silent", "p0", "p2", "p3"]
    ]


def _generate_network_days(rng: random.Random) -> list[tuple]:
    def random_total() -> float | None:
        return _maybe_null(
            rng, rng.choice([0.0, 2_675_000.0, -4e6, 1.25e13, rng.uniform(1e6, 2e8)])
        )

    days = [*DAYS, *rng.choices(THURSDAYS, k=8), THURSDAYS[-1]]
    return [
        (
            _maybe_null(rng, day),
            random_total(),
            random_total(),
            _maybe_null(rng, rng.randrange(4) << 30),
        )
        for day in days
    ]


def _record(rng: random.Random) -> list[str | None]:
    day = rng.choice([*THURSDAYS[:-2], *DAYS[:4]])
    date_cell = rng.choice(BAD_DATES if rng.random() < 0.1 else [f"{day}", f" {day}\t"])
    return [date_cell, *(rng.choice(BAD_CELLS + NUMBER_CELLS * 9) for _ in range(3))]


def _generate_sheet_files(rng: random.Random) -> list[tuple]:
    column_names = list(HEADERS.values())
    contents = [None, "", "\n\n", ",".join(column_names)]
    for _ in range(24):
        header = rng.sample(
            [*column_names, "Notes", rng.choice(column_names)], rng.choice([5, 6, 6, 6])
        )
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(header)
        for _ in range(rng.choice([1, 2, 30, 60])):
            record = dict(zip(column_names, _record(rng), strict=True))
            cells = [record.get(name, 'x,"y"\r\nz') for name in header]
            row = rng.choice([cells] * 12 + [[], [""], cells[:2], [*cells, "surplus"]])
            writer.writerows([row] * rng.choice([1, 1, 1, 2]))
        bom = rng.choice(["", "\N{BYTE ORDER MARK}"])
        contents.append(
            bom + rng.choice([buffer.getvalue(), buffer.getvalue().rstrip("\r\n")])
        )
    contents += contents[-3:]
    ids = rng.sample(range(1000), len(contents))
    timestamps = [datetime(2021, 3, rng.randint(1, 5)) for _ in contents]
    return list(zip(ids, timestamps, contents, strict=True))


def _generate_reward_updates(rng: random.Random) -> list[tuple]:
    days = [*DAYS[20:45], *DAYS[-3:], date(2020, 11, 9), date(2020, 10, 12)]
    return [
        (
            update_id,
            datetime(2020, 9, 25, 23, 30) + timedelta(hours=25 * rng.randrange(20)),
            _maybe_null(rng, rng.choice(days)),
            rng.choice([*PROVIDER_IDS[:6], *PROVIDER_IDS[-3:], "unlisted"]),
            _random_amount(rng),
            rng.choice([True, False, False, None]),
        )
        for update_id in range(400)
    ]


def _generate_owner_changes(rng: random.Random) -> list[tuple]:
    owners = [*OWNER_IDS[:3], None]
    return [
        (
            change_id,
            rng.choice([*PROVIDER_IDS[:3], *PROVIDER_IDS[10:], "unlisted"]),
            _maybe_null(rng, rng.choice(DAYS[::24])),
            rng.choice(owners),
            rng.choice(owners),
        )
        for change_id in range(70)
    ]


def _generate_sector_pledges(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(500):
        start = rng.choice(DAYS[58:-20])
        expiry = start + timedelta(
            days=rng.choice([-7, 0, 1, 7, 30, 180, 181, 187, 400])
        )
        power = rng.choice([32, 32, 64, 96, 0, -32])
        rows.append(
            (
                _maybe_null(rng, start),
                _random_amount(rng),
                _maybe_null(rng, expiry),
                _maybe_null(rng, power),
            )
        )
    return rows
