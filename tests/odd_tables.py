"""Small input tables in which nearly every row is an edge case.

All data, including the malformed JSON, is synthetic. Values are sampled from short lists with a
fixed seed, so that ties, duplicates and boundary values are common.
"""

import json
from datetime import timedelta
from itertools import zip_longest
from pathlib import Path
from random import Random

from tests.rows import (
    make_activity,
    make_bundle,
    make_delivery,
    sample,
    utc,
    write_tables,
)
from wattmill.operators.seconds import BLOCK_SECONDS

FIRST_ID = 20_000_000_000
STORED_IDS = range(FIRST_ID, FIRST_ID + 150)
DELIVERED_IDS = range(FIRST_ID + 20, FIRST_ID + 200, 3)
LEFT_RUNNING = 7

WATTS = [None, None, -5, -1, 0, 1, 138, 139, 188, 225, 263, 264, 300, 375, 1000, 1001]
HEART_RATES = [None, None, -3, 0, 1, 106, 107, 140, 141, 157, 158, 174, 210, 211]
MONDAYS = [
    *(
        "2024-01-01",
        "2024-06-17",
        "2024-12-30",
        "2025-01-13",
        "2025-03-10",
        "2025-03-24",
    ),
    *(
        "2025-04-07",
        "2025-05-19",
        "2025-06-02",
        "2025-06-09",
        "2025-06-16",
        "2025-06-23",
    ),
]
MIDNIGHT_OFFSETS = [-86_400, -600, -2, -1, -0.25, 0, 0, 1, 600, 3_600, 30_000]

START_DATE_JSON = '"start_date":"2025-06-27T10:00:00Z"'
EDGE_CASE_PAYLOADS = [
    *(None, "", " ", "null", "[]", "7", '"text"', "{}", "<html>busy</html>"),
    *(
        f"[{{{START_DATE_JSON}}}]",
        f"{{{START_DATE_JSON}",
        f"{{{START_DATE_JSON}}} x",
        f"{{{START_DATE_JSON}}}{{}}",
        f"{{{START_DATE_JSON}}},{{}}",
    ),
    *(
        f"{{{START_DATE_JSON}}}]",
        f"{{{START_DATE_JSON},}}",
        f'{{{START_DATE_JSON},"kilojoules":NaN}}',
    ),
    f'{{{START_DATE_JSON},"name":"raw\nbreak"}}',
    f"{{{START_DATE_JSON}}}".replace('"', "'"),
    f"{{{START_DATE_JSON}}}".replace("start_date", "Start_Date"),
    f' \n{{ "new" : {{"start_date": 1}}, {START_DATE_JSON} , "kilojoules" : 1e2 }}\t',
    f'{{{START_DATE_JSON},"name":"caf\\u00e9 \\"x\\"","Name":"other","_end":"here"}}',
    *(
        json.dumps({"start_date": start})
        for start in (
            *(
                None,
                1_750_000_000,
                ["2025-06-27T10:00:00Z"],
                "2025-06-27",
                "2025-02-30T07:15:00Z",
            ),
            *(
                "2025-06-27 10:00:00Z",
                "2025-06-27T10:00:00",
                "2025-06-27T10:00:00+02:00",
            ),
            *(
                "2025-06-27T10:00:00.5Z",
                "2025-06-27T24:00:00Z",
                "2025-06-27T10:00:00Z\n",
            ),
        )
    ),
]
PAYLOAD_FIELDS = {
    "id": [5, 5.5, "5", None],
    "athlete": [{"id": 9}, {"id": "nine"}, [9], "nine"],
    "name": [
        "Loop",
        "Loop",
        "Loop",
        "loop ",
        "",
        7,
        None,
        {"text": "Loop"},
        '早朝 "x"\n\\',
    ],
    "sport_type": ["Ride", "Ride", "Ride", True],
    "kilojoules": [100.5, 100.5, 100.5, 40, "40", None, [1], False],
    "elapsed_time": [60, "60", 1.5],
    "device_watts": [True, False, "true", 1],
    "start_latlng": [[1.5, 2], [], [3.25], [None, 4], ["x", 5], "1,2", {"0": 1}],
    "map": [
        {"summary_polyline": "ab\\c"},
        {"summary_polyline": 3, "id": "m"},
        None,
        [],
    ],
    "start_date_local": ["2025-03-09T02:30:00Z", "2025-02-30T00:00:00Z", "noon", 0],
}
PAYLOAD_STARTS = [
    *("2023-12-31T23:59:59Z", "2024-01-01T00:00:00Z", "2025-03-09T02:30:00Z"),
    *("2025-06-23T08:20:00Z", "2025-06-23T08:20:01Z", "2025-06-29T23:59:59Z"),
    *("2025-06-30T00:00:00Z", "2025-07-02T12:00:00Z"),
]
EDGE_CASE_BODIES = [
    *(None, "", "{}", "[]", '{"time":[0,1', '{"time":[0]} x', '{"time":[]}'),
    '{"time":[0,1],"watts":[5]}',
    '{"time":[0],"note":"[1]"}',
    '{"time":[0],"watts":null}',
    '{"distance":[1.5,2.5]}',
    '{"time":[0,0],"watts":[null,null],"Watts":[1,2]}',
    '{"time":[9],"watts":[1,2],"time":[0,1]}',
    '{"watts":[2.5,-2.5,0.49,1e2],"temp":[21.0,22.0,23.0,24.0],"altitude":[1,2.5,null,"3"]}',
    '{"heartrate":["90",true,[1.5],{"a":1},91],"moving":[true,0,"true",null,false]}',
    '{"latlng":[[1.5,2.5],null],"cadence":[80,81],"time":[0,4000000000]}',
    '{"temp":[1e30],"serial":[123456789012345678901234]}',
    '{"time":[0,1.5],"x":[{"a":1,"a":2},1],"watts":[138.5,138]}',
    '{"latlng":[[1,2],[1],[1,2,3],[1,"2"],[null,2]],"grade_smooth":[-1.5,0,null,"1",[]]}',
]
EDGE_CASE_POLYLINES = [
    *("_p~iF~ps|U_ulLnnqC_mqNvxq`@", "????@@", "_cidP_gsia@", "acidP?", "?`gsia@"),
    *("?", "??_", "?? ", "??\n", "é?", "_____??", "______??"),
]


def write(output_dir: Path, seed: int = 1) -> str:
    """Write all tables and return the output directory."""
    rng = Random(seed)
    return write_tables(
        output_dir,
        activities=[
            activity | {"map": {"summary_polyline": polyline}} if polyline else activity
            for activity, polyline in zip_longest(
                _generate_activities(rng), EDGE_CASE_POLYLINES * 3
            )
        ],
        samples=_samples(rng),
        activity_feed=_generate_feed(rng),
        channel_bundles=_generate_bundles(rng),
        channel_files=[
            {"activity_id": activity_id, "body": body}
            for first_id in (STORED_IDS[0], STORED_IDS[100], STORED_IDS[-1] + 500)
            for activity_id, body in enumerate(EDGE_CASE_BODIES, first_id)
        ],
        zone_schemes=_generate_zone_schemes(rng),
        activity_deletions=[
            {
                "activity_id": FIRST_ID + rng.randrange(-3, 200, 4),
                "deleted_at": _random_timestamp(rng),
            }
            for _ in range(40)
        ],
    )


def _random_timestamp(rng: Random):
    return utc(rng.choice(MONDAYS)) + timedelta(seconds=rng.choice(MIDNIGHT_OFFSETS))


def _random_landed_at(rng: Random):
    seconds = rng.choice([0, 0.5, 3_599, 3_600, 3_600.000001, 7_200, 9_000])
    return utc("2025-06-24") + timedelta(days=rng.choice([0, 0, 4, 9]), seconds=seconds)


def _generate_activities(rng: Random) -> list[dict]:
    def random_latlng():
        valid_latlng = [
            rng.choice([-0.015, -0.005, 0, 0.02, 0.03]),
            rng.choice([179.99, 180, -180]),
        ]
        return rng.choice(
            [valid_latlng] * 12 + [None, [], [1.0], [1.0, None], [0.0, 180.0, 0.0]]
        )

    activities = [
        make_activity(LEFT_RUNNING, "2025-06-15 22:00", 900.0, elapsed_time=500_000)
    ]
    for activity_id in STORED_IDS:
        start = _random_timestamp(rng)
        local_start = start.replace(tzinfo=None) + timedelta(
            hours=rng.choice([-8, 0, 9])
        )
        activities.append(
            make_activity(
                activity_id,
                start,
                rng.choice([None, None, 0.0, -5.0, 0.1, 0.2, 3.0, 100.0]),
                athlete_id=rng.choice([1, 1, 1, 2, 3, 4, 5, 6]),
                start_date_local=rng.choice([local_start, local_start, None]),
                name=rng.choice(["Loop", None, "", ' "quoted"\r\n 早朝 \\ 🚲 ']),
                sport_type=rng.choice(["Ride", "Ride", "ride", None]),
                elapsed_time=rng.choice([None, -1, 0, 1, 2, 600, 3_600]),
                moving_time=rng.choice([None, 0, 300, 500, 3_000]),
                average_watts=rng.choice([None, 120.5, 150.0, 200.0]),
                distance=rng.choice([None, 0.0, -1.0, 9_000.0]),
                total_elevation_gain=rng.choice([None, -900.0, 50.0]),
                start_latlng=random_latlng(),
                end_latlng=random_latlng(),
                map=rng.choice([None, {}, {"summary_polyline": ""}]),
                **{
                    flag: rng.choice([True, False, None])
                    for flag in (
                        "device_watts",
                        "manual",
                        "has_heartrate",
                        "commute",
                        "trainer",
                    )
                },
            )
        )
    return activities


def _samples(rng: Random) -> list[dict]:
    rows = [
        sample(
            activity_id,
            rng.choice(
                [None, -70, -1, 0, 0, 1, 2, 12, 23, 38, 54, 63, 64, 114, 175, 600, 700]
            ),
            rng.choice(WATTS) if activity_id % 5 else None,
            rng.choice(HEART_RATES) if activity_id % 7 else None,
            temp=rng.choice([None, -6, -1, 0, 20]),
            moving=rng.choice([None, True]),
        )
        for activity_id in range(FIRST_ID - 3, FIRST_ID + 90)
        for _ in range(rng.choice([1, 2, 30]))
    ]
    # Gap-free recordings. Some have constant power, giving tied efforts and undefined correlations.
    for activity_id in STORED_IDS[40:70]:
        base_watts = rng.choice([0, 200, 200, 280])
        jitter = rng.choice([0, 30])
        for time in range(1_000, 1_000 + rng.choice([29, 30, 299, 300, 700, 700])):
            watts = base_watts + rng.randint(-jitter, jitter)
            rows.append(
                sample(activity_id, time, watts, 80 + watts // 4, temp=activity_id % 3)
            )
    # One recording whose efforts and pauses span block boundaries and a week boundary (Monday 00:00).
    for block, (before, pause, after) in enumerate(
        [
            (40, 0, 40),
            (900, 0, 900),
            (20, 1, 50),
            (50, 9, 50),
            (5, 14, 5),
            (5, 59, 5),
            (5, 60, 5),
        ]
    ):
        pause_start = block * BLOCK_SECONDS - pause // 2
        for time in (
            *range(pause_start - before, pause_start),
            *range(pause_start + pause, pause_start + pause + after),
        ):
            watts = (
                400 + rng.randrange(50) + (300 if abs(time - BLOCK_SECONDS) < 3 else 0)
            )
            rows.append(
                sample(LEFT_RUNNING, time, watts, rng.choice([None, 150, 170]), temp=25)
            )
    rows += [sample(LEFT_RUNNING, 5, 420, 150, temp=25)] * 6_000
    rng.shuffle(rows)
    return rows


def _generate_feed(rng: Random) -> list[dict]:
    deliveries = [
        (rng.choice(DELIVERED_IDS), payload) for payload in EDGE_CASE_PAYLOADS
    ]
    for _ in range(120):
        fields = {name: rng.choice(options) for name, options in PAYLOAD_FIELDS.items()}
        del fields[rng.choice(list(fields))]
        payload = json.dumps(fields | {"start_date": rng.choice(PAYLOAD_STARTS)})
        activity_id = (
            DELIVERED_IDS[0] if rng.random() < 0.33 else rng.choice(DELIVERED_IDS)
        )
        deliveries += [(activity_id, payload)] * rng.choice([1, 1, 3])
    delivery_ids = rng.sample(range(-50, 10**6), len(deliveries))
    return [
        make_delivery(
            delivery_id,
            *row,
            athlete_id=rng.choice([1, 1, 2, 9]),
            landed_at=_random_landed_at(rng),
        )
        for delivery_id, row in zip(delivery_ids, deliveries)
    ]


def _generate_bundles(rng: Random) -> list[dict]:
    def random_channel(options: list, length: int):
        length = rng.choice([length] * 12 + [None, None, None, length + 1])
        return None if length is None else rng.choices(options, k=length)

    bundles = [make_bundle(0, DELIVERED_IDS[1])]
    for bundle_id in rng.sample(range(1, 10**6), 130):
        length = rng.choice([0, 1, 2, 3, 8])
        bundles.append(
            make_bundle(
                bundle_id,
                rng.choice(
                    [
                        *DELIVERED_IDS,
                        *[DELIVERED_IDS[0]] * 10,
                        FIRST_ID - 1,
                        STORED_IDS[41],
                    ]
                ),
                landed_at=_random_landed_at(rng),
                time=random_channel([None, 0, 1, 700], length),
                watts=random_channel(WATTS, length),
                heartrate=random_channel(HEART_RATES, length),
                moving=random_channel([None, True, False], length),
            )
        )
    return bundles


def _generate_zone_schemes(rng: Random) -> list[dict]:
    invalid_breaks = [None, [], [200, 100], [100, 100], [100, None]]
    valid_breaks = [[140], [0, 139, 263], list(range(0, 300, 20))]
    return [
        {
            "scheme_id": scheme_id,
            "athlete_id": rng.choice([1, 1, 2, 3, 99]),
            "metric": rng.choice(["power", "power", "hr", "hr", "Power", "pace"]),
            "valid_from": utc(rng.choice(MONDAYS[2:8])),
            "breaks": rng.choice(invalid_breaks + valid_breaks * 3),
        }
        for scheme_id in range(60)
    ]
