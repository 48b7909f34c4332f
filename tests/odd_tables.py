"""Generate raw tables with frequent defects and heavy skew on one lot, one request ID and one complaint type.

All values are synthetic, and many are deliberately corrupted.
"""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from civicmill.sources.schemas import FEED_SCHEMA, LOTS, REQUESTS
from tests.building import format_export_time, lot, request, make_version, write_parquet

DEFECT_RATE = 0.1
LOT_KEYS = [
    f"{borough}00001{number:04}" for borough in (2, 3) for number in range(1, 46)
]

BLANKS = [None, "", "  ", "\t", "N/A", " n/a "]
BAD_TIMES = [
    "3/4/2021 5:06:07 pm",
    "2021-03-04t17:06:07",
    " 2024-02-29 23:59:59 ",
    "02/30/2021 05:06:07 PM",
    "03/04/2021 00:06:07 AM",
    "03/04/2021 13:06:07 PM",
    "2021-03-04",
    "2021-03-04 17:06:07.5",
    "2021-03-04 17:06:07\n",
    "12/31/1899 07:00:00 PM",
    "01/01/1900 12:00:00 AM",
    "02/29/1500 01:00:00 AM",
    "10/10/1582 01:00:00 AM",
    "10/12/2026 11:59:59 PM",
    "10/13/2026 12:00:00 AM",
    "12/31/9999 11:59:59 PM",
]
BAD_KEYS = [
    "24",
    "0000000000",
    "6000010001",
    " 2000010002 ",
    "2000010003\n",
    "２000010004",
    "5999999999",
]
BAD_NUMBERS = [
    "0",
    "00",
    "1,614",
    "3,1",
    "-3",
    "+4",
    "1.5",
    "1e3",
    "2,000,000",
    "9223372036854775807",
    "9" * 20,
]
BAD_COORDINATES = ["0", "-0.0", "40,7", "NaN", "4.07e1", "91", "-180", "1e999", ".5"]

REQUEST_DEFECTS = {
    "unique_key": [" 7", "007", "x1", "1\n", "１２", "9" * 24],
    "created_date": BAD_TIMES,
    "closed_date": BAD_TIMES,
    "due_date": BAD_TIMES,
    "resolution_action_updated_date": BAD_TIMES,
    "status": [
        "CLOSED",
        " closed\t",
        "in  progress",
        "Pending",
        "on\nHold",
        "Completed",
    ],
    "agency": [" roads", "pärks"],
    "problem": ["POTHOLE ", "heat/hot  water", "élan\tvital", "😀 party"],
    "problem_detail": ["o'clock rock-fall", "DEEP"],
    "borough": ["bronx ", "Unspecified", "unknown", "Staten  Island", "QUEENS"],
    "community_board": [
        "64 manhattan",
        "13 BRONX",
        "00 QUEENS",
        "1 BRONX",
        "0 Unspecified",
        "03 STATEN ISLAND",
    ],
    "incident_zip": ["00083", "10451-1234", "1045", " 10452"],
    "bbl": BAD_KEYS,
    "address_type": ["BBL", " BBL", "bbl"],
    "incident_address": ["1  elm street "],
    "street_name": ["elm street "],
    "latitude": BAD_COORDINATES,
    "longitude": BAD_COORDINATES,
    "resolution_description": [
        'a "quoted"\\ line\nbreak',
        "bell\x07, escape\x1b and delete\x7f",
        "</   😀",
    ],
}
LOT_DEFECTS = {
    "bbl": BAD_KEYS,
    "borough": ["bk ", "XX"],
    "landuse": ["01", "12", " 2", "10"],
    "bldgclass": [" a1", "d4"],
    "yearbuilt": ["0", "0000", "985", "0985", "9999", "19x6"],
    "address": ["1 ELM STREET"],
    **dict.fromkeys(
        [
            "unitsres",
            "unitstotal",
            "numbldgs",
            "lotarea",
            "bldgarea",
            "resarea",
            "comarea",
        ],
        BAD_NUMBERS,
    ),
}


def write_dirty_tables(output_dir: Path, seed: int = 11) -> str:
    """Write the requests, lots and update feed as Parquet and return the output directory."""
    rng = Random(seed)
    lots = [lot(key, address=_make_address(key), postcode="10451") for key in LOT_KEYS]
    lots = lots[:1] + [_inject_defects(record, LOT_DEFECTS, rng) for record in lots[1:]]
    requests = [
        _generate_request(key, rng)
        for key in [*range(1, 1200), *[7] * 400, *range(20, 60)]
    ]
    feed_keys = [*rng.choices(range(1000, 1400), k=500), *[1100] * 200]
    feed = [
        make_version(update_id, rng.randrange(20), _generate_request(key, rng))
        for update_id, key in enumerate(feed_keys)
    ]
    tables = {
        "tax_lots": (LOTS.schema, [*lots, *lots[-2:], {}]),
        "service_requests": (
            REQUESTS.schema,
            [*requests, *requests[100:130], *[requests[200]] * 50, {}],
        ),
        "request_updates": (
            FEED_SCHEMA,
            [*feed, *feed[:40], *[feed[50]] * 50, make_version(-1, 0, {})],
        ),
    }
    for name, (schema, rows) in tables.items():
        write_parquet(
            output_dir / f"{name}.parquet", schema, rng.sample(rows, len(rows))
        )
    return str(output_dir)


def _generate_request(key: int, rng: Random) -> dict:
    created_at = datetime(2023, 1, 1) + timedelta(
        days=rng.randrange(0, 1200, 20), hours=rng.choice([0, 9, 24, 49])
    )
    bbl = LOT_KEYS[0] if rng.random() < 1 / 3 else rng.choice(LOT_KEYS)
    record = request(
        key,
        created_at,
        rng.choice([None, -30, -1, 0, 0.005, 1, 1.005, 24, 100, 240, 2000]),
        bbl=bbl,
        problem=rng.choice(["Pothole", "Pothole", "Noise", "Leak", "Litter"]),
        agency=rng.choice(["ROADS", "ROADS", "WATER"]),
        due_date=format_export_time(created_at + timedelta(days=1)),
        incident_address=_make_address(bbl),
        street_name=rng.choice(["ELM STREET", "OAK LANE", "ASH ROAD"]),
        latitude=f"{40.7 + rng.randrange(12) / 256:.5f}",
        longitude=f"{-73.9 + rng.randrange(12) / 256:.5f}",
    )
    return _inject_defects(record, REQUEST_DEFECTS, rng)


def _make_address(lot_key: str) -> str:
    return f"{LOT_KEYS.index(lot_key)} ELM STREET"


def _inject_defects(record: dict, defects: dict[str, list[str]], rng: Random) -> dict:
    columns_to_corrupt = [name for name in defects if rng.random() < DEFECT_RATE]
    return record | {
        name: rng.choice(BLANKS + defects[name]) for name in columns_to_corrupt
    }
