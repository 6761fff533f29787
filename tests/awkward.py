"""Synthetic edge-case tables with many ties, boundary values and nulls.

Values are sampled from short lists so that equal timestamps, gaps of exactly one hour, trips across
midnight or DST transitions, and null keys often coincide. The fact table is skewed: duplicates of a
single row make up a third of it.
"""

import math
import random
from datetime import datetime, timedelta

from farelake.schemas import LEDGER, ZONE
from tests.builders import NAN, refund_of, trip

ANCHOR_TIMESTAMPS = [
    "1969-12-31 23:30",
    "2024-02-29 23:00",
    "2024-11-03 00:45",
    "2024-12-31 23:15",
    "2025-01-04 23:30",
    "2025-01-05 06:00",
    "2025-03-09 01:30",
    "2025-03-24 23:40",
    "2077-05-14 00:00",
]
STORED_MONTHS = [(2024, 2), (2024, 11), (2024, 12), (2025, 1), (2025, 3)]
LOCATIONS = [1, 1, 1, 2, 2, 3, 4, 0, -7, 2**53 + 1, 2**53, None]
DURATIONS_MINUTES = [
    0,
    5,
    5,
    10,
    15,
    30,
    60,
    0.01,
    1 / 60,
    -5,
    360,
    360.001,
    3 * 24 * 60,
]
AMOUNTS = [
    5.0,
    5.0,
    5.0,
    7.25,
    7.26,
    10.0,
    0.125,
    0.004,
    9000.0,
    0.0,
    -0.0,
    -3.5,
    NAN,
    None,
]
FLAGS = [
    "N",
    "N",
    "n",
    " N ",
    "",
    " ",
    None,
    'a,"b"',
    '"',
    '""',
    "\\",
    '\\"',
    "#",
    "NA",
    "ñ✓",
]
FLAGS += ["a\nb", "a\r\nb", "a\rb", "\n", "\t", "x" * 5000]

# CSV contents, including deliberately malformed records. Each file starts with its header.
CSV_FILES = {
    "sound.csv.gz": [
        'Fare_Amount,note,"VENDORID",store_and_fwd_flag,tpep_pickup_datetime',
        " 1.50 ,anything goes,1.0, y ,2021-03-14 02:30:00",
        "",
        '"2",",",9223372036854775807,"a,""b""","2020-02-29 23:59:59"',
        'NA,,"NaN","",NA',
        '-.5,5"6,-0,a""b,',
        '-.5,5"6,-0,a""b,',
    ],
    "header_only.csv.gz": ["VendorID,fare_amount"],
    "damaged.csv.gz": [
        "tpep_pickup_datetime,VendorID,fare_amount,store_and_fwd_flag",
        "2021-01-01 00:00:00,1,2.5,N",
        "2021-01-01 00:00:00,1,2.5",
        "2021-01-01 00:00:00,1,2.5,N,",
        '2021-01-01 00:00:00,1,2.5,"N',
        '2021-01-01 00:00:00,1,2.5,"N""',
        "tpep_pickup_datetime,VendorID,fare_amount,store_and_fwd_flag",
        "2021-02-29 00:00:00,1,2.5,N",
        "2021-01-01 24:00:00,1,2.5,N",
        "2021-01-01 00:00:60,1,2.5,N",
        "2021-01-01,1,2.5,N",
        " 2021-01-01 00:00:00,1,2.5,N",
        ",1.5,$2,N",
        ",9223372036854775808,2.5,N",
        ',1,"2,5",N',
        ",1,2.5d,N",
        ",1,Infinity,N",
        ",1, ,N",
        " ",
        '"' + "junk" * 50_000,
    ],
}


def generate_fact_rows(
    seed: int = 0, size: int = 1500, infinities: bool = False
) -> list[dict]:
    rng = random.Random(seed)
    amounts = AMOUNTS * 8 + [math.inf] * infinities
    rows = []
    for _ in range(size):
        pickup = datetime.fromisoformat(rng.choice(ANCHOR_TIMESTAMPS)) + timedelta(
            minutes=5 * rng.randrange(24), microseconds=rng.choice([0, 0, 0, 0, 1, -1])
        )
        row = trip(
            pickup,
            rng.choice(DURATIONS_MINUTES),
            vendorid=rng.choice([1, 1, 2, None]),
            passenger_count=rng.choice([1.0, 0.0, NAN, None]),
            store_and_fwd_flag=rng.choice(FLAGS),
            pulocationid=rng.choice(LOCATIONS),
            dolocationid=rng.choice(LOCATIONS),
            payment_type=rng.choice([1, 1, 2, 3, None]),
            cbd_congestion_fee=rng.choice([0.75, 0.75, 0.75, 0.0, NAN, None]),
        )
        for name in (
            "trip_distance",
            "fare_amount",
            "extra",
            "tip_amount",
            "total_amount",
        ):
            row[name] = rng.choice(amounts)
        for name in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
            row[name] = None if rng.random() < 0.04 else row[name]
        if (pickup.year, pickup.month) not in STORED_MONTHS or rng.random() < 0.05:
            row = _assign_random_partition(row, rng)
        rows.append(row)
        for duplicate_or_refund in (row, refund_of(row)):
            rows += [
                _assign_random_partition(duplicate_or_refund, rng)
                for _ in range(rng.choice([0] * 8 + [1, 2]))
            ]
    rows += [trip("2025-01-05 00:00", pulocationid=1, dolocationid=2)] * (
        len(rows) // 2
    )
    rng.shuffle(rows)
    return rows


def _assign_random_partition(row: dict, rng: random.Random) -> dict:
    year, month = rng.choice(STORED_MONTHS)
    return row | {"data_year": year, "data_month": month}
