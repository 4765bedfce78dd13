"""A small dataset of edge-case rows. All data, including the malformed lines, is synthetic."""

from __future__ import annotations

import itertools
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from edgeflow.sources.tables import SCHEMAS, table_path
from tests.helpers import to_arrow_table

HUB_IDS = (700, 40_000, -300)
EXTREME_IDS = (-(2**63), 2**63 - 1, 0, 2**32, 39_999, 40_001)

BAD_EDGE_LINES = [
    None,
    "",
    " ",
    "src,dst",
    "12",
    "7,",
    ",7",
    "1;2",
    " 1,2",
    "1,2 ",
    "1.0,2",
    '"1","2"',
    "1,,2",
    "١,٢",
    "1,2 ",
    "1,1234567890123456789",
    "--1,2",
    "+,-",
    "\ufeff1,2",
]
GOOD_EDGE_LINES = [
    "+5,0700",
    "5,700,extra",
    "5,700,",
    "-0,-300",
    "999999999999999999,999999999999999900",
]
NODE_LINES = [
    None,
    "",
    "id",
    "700",
    "0900",
    "+900",
    "-100",
    "1100 ",
    "1200.0",
    "13",
    "3,1400",
    "0",
]
EDGE_CASE_PAGE_LINES = [
    None,
    "",
    "0 0 0",
    "0 5 0.5",
    "1 2",
    "1  2 0.1",
    "1 x 0.1",
    "1 2 NaN",
    "1 2 -0.1",
    "1 2 1.5",
    "1 2 1e3",
    "1\t2\t0.1",
    "1 2 0.25 retry",
    "+01 3 1.25E-2",
    "90 91 1",
    "91 90 .5",
    "92 92 0",
    "93 999 5e-11",
    "94 90 0.00000000025",
    "94 -4 0.1",
    "95 94 1e-400",
    "96 91 0.01",
]
TEXT_LINES = [
    None,
    "",
    "",
    " ",
    "   ",
    "a",
    " a  b ",
    "A a\ta",
    "a b",
    "(x,1)",
    ",",
    "é é 😀",
    "end  ",
    "a b c",
]


def build_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    accounts = [100 * i + i % 2 for i in range(10, 70)]
    edges = _edges(rng, accounts)
    edge_lines = (
        [f"{src},{dst}" for src, dst in edges if rng.random() < 0.8]
        + BAD_EDGE_LINES
        + GOOD_EDGE_LINES
    )
    chain = [f"{page} {(page + 1) % 41} 0.01" for page in range(1, 41)]
    return {
        "follow_edges": edges,
        "user_nodes": [
            (account,) for account in [*accounts[5:], *accounts[:3], None, 31, 31, 700]
        ],
        "edge_lines": list(enumerate(edge_lines)),
        "node_lines": list(enumerate(NODE_LINES)),
        "page_lines": list(enumerate(chain + chain[:3] + EDGE_CASE_PAGE_LINES)),
        "text_lines": list(
            enumerate(["\ufeffmarked"] * 9 + TEXT_LINES * 2 + [" ".join(["hot"] * 500)])
        ),
        "page_links": _generate_page_links(rng),
        "follow_events": _generate_events(rng, accounts[:9] + list(HUB_IDS), edges),
        "account_labels": [
            (rng.choice(accounts), rng.choice([0, 0, 1, None])) for _ in range(80)
        ]
        + [(32, 1)],
        "topic_accounts": [
            (1000, "tea"),
            (1000, "tea"),
            (1101, "tea"),
            (1101, "Tea"),
            (33, "Tea"),
            (8008, ""),
        ],
    }


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> None:
    """Write every table to the data directory as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema),
            table_path(str(data_dir), name),
        )


def _edges(rng: random.Random, accounts: list[int]) -> list[tuple]:
    all_ids = [*accounts, *HUB_IDS, *EXTREME_IDS]
    edges = [(rng.choice(all_ids), rng.choice(all_ids)) for _ in range(150)]
    for hub, probability in zip(HUB_IDS, (1.0, 0.6, 0.45)):
        edges += [(account, hub) for account in all_ids if rng.random() < probability]
        edges += [(hub, account) for account in all_ids if rng.random() < probability]
    edges += [(follower, HUB_IDS[0]) for follower in range(20_000, 20_150)]
    edges += [(HUB_IDS[1], followee) for followee in range(30_000, 30_120)]
    edges += [
        (bot, account)
        for bot in range(9000, 9006)
        for account in accounts[: 20 + bot % 3]
    ]
    edges += itertools.pairwise(range(8000, 8009))
    edges += [
        (7001, 7002),
        (7002, 7003),
        (7003, 7001),
        (7003, 7004),
        (7004, 7005),
        (7005, 7004),
        (7100, 7100),
    ]
    edges += (
        rng.sample(edges, 60)
        + [(1000, HUB_IDS[0])] * 40
        + [(HUB_IDS[0], HUB_IDS[0])] * 2
    )
    return edges + [(None, 700), (700, None), (None, None), (34, None)]


def _generate_page_links(rng: random.Random) -> list[tuple]:
    links = [
        (rng.randrange(1, 30), rng.choice([0, 1, 1, rng.randrange(1, 36)]))
        for _ in range(120)
    ]
    links += [(1, page) for page in range(2, 36)]
    links += [(100 + i, 100 + (i + 1) % 25) for i in range(25)] + [(3, 104)]
    links += [
        (200, 201),
        (201, 200),
        (201, 0),
        (300, 300),
        (4, 300),
        (400, 401),
        (401, 400),
        (401, 300),
    ]
    return links + [(0, 500), (None, 501), (502, None), (-7, -8), (-8, -7)]


def _generate_events(
    rng: random.Random, accounts: list[int], edges: list[tuple]
) -> list[tuple]:
    # Start just before the DST transition in much of North America, when clocks skip from 02:00 to 03:00.
    start = datetime(2025, 3, 9, 1, 40)
    minute = timedelta(minutes=1)
    microsecond = timedelta(microseconds=1)
    kinds = ["follow"] * 6 + ["unfollow"] * 3 + ["FOLLOW", "follow ", None]
    delays = [microsecond] * 6 + [
        60 * minute,
        60 * minute + microsecond,
        3000 * minute,
        -2000 * minute,
    ]
    specs = []
    for _ in range(260):
        pair = (
            rng.choice(edges)
            if rng.random() < 0.3
            else (rng.choice(accounts), rng.choice(accounts))
        )
        specs.append(
            (
                *pair,
                rng.choice(kinds),
                start + 20 * minute * rng.randrange(-100, 100),
                rng.choice(delays),
            )
        )
    specs += [
        (51, 1000 + i, "follow", start + 5 * minute * i, microsecond) for i in range(14)
    ]
    specs += [
        (
            52,
            1000 + i,
            "follow",
            start + 5 * minute * i + microsecond * (i > 9),
            microsecond,
        )
        for i in range(19)
    ]
    specs += [
        (53, 54, "follow", start, microsecond),
        (53, 54, "unfollow", start, microsecond),
        (54, 53, "follow", start, microsecond),
    ]
    specs += [
        (54, 53, "follow", start + 1440 * minute + offset, microsecond)
        for offset in (0 * microsecond, microsecond)
    ]
    rng.shuffle(specs)
    events = [
        (event_id, src, dst, kind, time, time + delay)
        for event_id, (src, dst, kind, time, delay) in enumerate(specs)
    ]
    return events + rng.sample(events, 30)
