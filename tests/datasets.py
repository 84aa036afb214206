"""Small input tables for the tests. All rows are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

BIG_ID = 18446744073709551615

GAZETTEER = {
    "countries": [
        (1, "GB", "GBR", "United Kingdom"),
        (2, "CA", "CAN", "Canada"),
        (3, "CY", "CYP", "Cyprus"),
        (4, "NE", "NER", "Niger"),
        (5, "NG", "NGA", "Nigeria"),
        (6, "US", "USA", "United States"),
    ],
    "cities": [
        (10, "London"),
        (11, "York"),
        (20, "London"),
        (30, "Limassol"),
        (60, "New York"),
    ],
    "cities_alt_names": [
        (10, "London", "GB", "GBR"),
        (11, "York", "GB", "GBR"),
        (11, "Eboracum", "GB", "GBR"),
        (20, "London", "CA", "CAN"),
        (30, "Limassol", "CY", "CYP"),
        (30, "Λεμεσός", "CY", "CYP"),
        (60, "New York", "US", "USA"),
        (5, "Ghost", "GB", "GBR"),
    ],
}

# One or two rows per rule, few enough to compute the expected warehouse tables by hand.
WORKED_EXAMPLE = {
    **GAZETTEER,
    "leak_addresses": [
        (101, "1 Eboracum Road, London", "GBR", "leak_a"),
        (102, "2 King St, London", "CAN", "leak_a"),
        (103, "3 King St, London", "CAN;USA", "leak_a"),
        (104, "XYork", None, "leak_a"),
        (105, "Ghost Lane London", "GBR", "leak_a"),
        (106, "LONDON", "GBR", "leak_a"),
        (107, None, "ZZZ", "leak_a"),
    ],
    "ownership_addresses": [
        (1, BIG_ID, "5 High St, York", "GB"),
        (2, BIG_ID, "6 Low St, London", "GB"),
        (3, 202, "7 Broadway New York", "US"),
        (4, 203, "8 New Street", "US"),
        (5, 203, "Unit 9, Dock", "US"),
        (6, 101, "Nowhere", "GB"),
    ],
    "register_addresses": [
        (301, "Λεμεσός, 3030", "Main", "A"),
        (302, "Greater London", "Main", None),
        (202, "Unknown", "Side", "B"),
    ],
    "nodes": [
        (1, "leak_a", 1, "entity"),
        (2, "leak_a", 2, "officer"),
        (3, "leak_a", 3, "other"),
        (4, "openownership", 202, "entity"),
        (5, "openownership", 203, "officer"),
        (6, "openownership", 204, "entity"),
        (7, "cyprus", 1, "entity"),
        (8, "cyprus", 900, "officer"),
    ],
    "leak_relationships": [
        (2, 1, "officer_of", "leak_a"),
        (1, 101, "registered_address", "leak_a"),
        (2, 3, "similar_name", "leak_a"),
        (1, 999, "head_office", "leak_a"),
    ],
    "entity_jurisdictions": [
        (1, "entity", "leak_a", "NGA", "Nigeria"),
        (1, "entity", "leak_a", "NGA", "Nigeria"),
        (3, "other", "leak_a", None, "Canada"),
        (202, "statement", None, "US"),
        (204, "statement", None, "US-DE"),
    ],
    "ownership_relationships": [(202, 203), (202, 204), (202, 999)],
    "register_persons": [(1, 900)],
    "register_organisations": [(1, 301)],
}


def make_messy_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate random low-cardinality tables to force ID collisions, duplicate rows and ties."""
    rng = random.Random(seed)
    ids = [*range(1, 25), BIG_ID, BIG_ID - 1]
    sources = ["leak_a", "leak_a", "leak_b", "openownership", "cyprus", "x" * 61]
    iso2 = ["GB", "CY", "US", "XX"]
    iso3 = ["GBR", "CYP", "USA", "GBR;CYP"]
    names = [
        "Ab",
        "Ab Cd",
        "b",
        "Cd",
        "A_",
        "b%d",
        "C\\d",
        "Λε",
        "𠀀b",
        "Cd,",
        "Efghi",
        "Efgh",
    ]
    labels = [
        "officer_of",
        "registered_address",
        "intermediary_of",
        "same_as",
        "head_office",
    ]
    labels += ["city", "country_of", "jurisdiction", "y" * 51, "y" * 50 + "_of"]
    start = datetime(2022, 12, 20)

    def pick(values):
        return None if rng.random() < 0.08 else rng.choice(values)

    def text():
        tokens = rng.choices(
            [*names, "zz", "q", "Efgxi", "", "ab"], k=rng.randint(1, 3)
        )
        return pick(
            [
                "".join(
                    token + rng.choice(["", " ", ",", ", ", "\n"]) for token in tokens
                )
            ]
        )

    def misspell(value):
        pos = rng.randrange(len(value))
        return rng.choice(
            [text(), value[:pos] + rng.choice(["", "ß", "𠀀"]) + value[pos + 1 :]]
        )

    def timestamp():
        return pick([start + timedelta(hours=12 * rng.randrange(70))])

    def date():
        return pick([(start - timedelta(days=500 * rng.randrange(-3, 28))).date()])

    def make_rows(count, row_factory):
        rows = [row_factory() for _ in range(count)]
        return rows + rng.sample(rows, count // 8)

    def record_id(offset):
        return rng.choice([rng.choice(ids), offset + rng.randrange(40)])

    node_types = ["entity", "entity", "officer", "officer", "other", "intermediary"]
    shares = [0.0, 20.0, 50.0, 60.0, 60.0, 100.0, 250.0, -1.0]
    return {
        "countries": [
            (1, "GB", "GBR", "Ab"),
            (2, "CY", "CYP", "Ab Cd"),
            (3, "US", "GBR", "C_"),
            (4, "ZZ", None, None),
        ],
        "cities": [(city_id, pick(names)) for city_id in (1, 2, 4, 5, 7, 8)],
        "cities_alt_names": [
            *make_rows(
                30, lambda: (pick(range(1, 9)), pick(names), pick(iso2), pick(iso3))
            ),
            (9, "", "US", "USA"),
        ],
        "nodes": [
            (n, pick(sources), pick(ids), pick(node_types), misspell("Ida Marlowe"))
            for n in range(1, 170)
        ],
        "entity_jurisdictions": make_rows(
            120,
            lambda: (
                rng.choice(ids),
                rng.choice(["entity", "other", "statement"]),
                pick(sources),
                pick(iso2 + iso3),
                text(),
            ),
        ),
        "leak_addresses": make_rows(
            50, lambda: (record_id(100), text(), pick(iso3), pick(sources))
        ),
        "leak_relationships": make_rows(
            700,
            lambda: (
                pick(ids),
                pick(ids),
                pick(labels),
                pick(sources),
                date(),
                date(),
                timestamp(),
            ),
        ),
        "ownership_addresses": [
            (
                n,
                record_id(120),
                misspell("17 Tunnel Street, Efghi, 4410"),
                pick(iso2),
                timestamp(),
            )
            for n in range(120)
        ],
        "ownership_relationships": make_rows(
            50,
            lambda: (pick(ids[:12]), pick(ids), pick(shares), timestamp(), timestamp()),
        ),
        "register_addresses": make_rows(
            50, lambda: (record_id(140), text(), text(), text())
        ),
        "register_organisations": make_rows(
            90, lambda: (rng.choice(ids), pick(ids[:4]), timestamp())
        ),
        "register_persons": make_rows(
            150, lambda: (pick(ids), pick([1] * 20 + ids), timestamp())
        ),
    }
