"""Small synthetic input tables with edge-case values, including malformed JSON.

Values are sampled from short lists, so keys repeat and edge cases occur in many combinations.
"""

import hashlib
import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

NAN, INF = float("nan"), float("inf")
NEUROLOGY_CODE = "2084N0400X"

PROVIDER_NUMBERS = [f"90000000{n:02d}" for n in range(30)] + ["8000000001"] * 6
EDGE_CASE_PROVIDER_NUMBERS = [
    "0012345678",
    "AB12",
    "ab12",
    "AB12 ",
    "",
    "1" * 11,
    "1" * 13,
    "1" * 21,
]
FIRST_NAMES = ["Ann", "Bo", "Éva"]
EDGE_CASE_FIRST_NAMES = [
    None,
    "",
    " ",
    "ann",
    "ANN ",
    "\tAnn",
    "😀" * 64,
    "N" * 65,
    "😀" * 200,
    "N" * 201,
]
LAST_NAMES = ["Lindqvist", "Marsh", "Marsch", "O'Hara", "Øster"]
EDGE_CASE_LAST_NAMES = [
    None,
    "",
    "lindqvist",
    "\xa0Marsh ",
    "Featherstonehaugh-Cholmondeley",
    "L" * 65,
]
STREETS = [
    "1 Elm St",
    "1 Elm St.",
    "1 Elm Street",
    "12 Oak Rd",
    "12 Oak Rd #4",
    "7 Fir Way",
    "9 Ash Ct",
    "PO Box 5",
]
EDGE_CASE_STREETS = [
    None,
    "",
    " 1 Elm St ",
    "1  Elm St",
    "\t1 Elm St",
    "1 Elm\nSt",
    '3 "A"|B',
    "1 Élm 😀",
    ".,#",
    "S" * 129,
]
# Fits the bronze length limit, but exceeds the silver limit once uppercased.
EDGE_CASE_STREETS.append("s" * 127 + "ß")
SUITES = [None, None, "Suite 2"]
EDGE_CASE_SUITES = ["", " ", "#3", "Ste. 2", "U" * 129, "U" * 256]
CITIES = ["Alder", "St. Birch", "Cedar"]
EDGE_CASE_CITIES = [
    None,
    "",
    "alder",
    "ALDER ",
    "Álder",
    "ST BIRCH",
    "C" * 65,
    "C" * 121,
]
STATES = ["MA", "MA", "RI", "NY"]
EDGE_CASE_STATES = [None, "", "ma", "MA ", " RI", "MA, USA", "M/", "S" * 11]
POSTAL_CODES = ["01001", "010011234", "02901", "10001"]
EDGE_CASE_POSTAL_CODES = [
    None,
    "",
    "1001",
    " 01001",
    "01001-1234",
    "k1a0b1",
    "9" * 11,
    "9" * 21,
]
ADDRESS_PURPOSES = ["LOCATION", "LOCATION", "MAILING"]
EDGE_CASE_ADDRESS_PURPOSES = [None, "", "location", "LOCATION ", "\tLOCATION"]
TAXONOMY_CODES = [NEUROLOGY_CODE, "207Q00000X", "208D00000X"]
EDGE_CASE_TAXONOMY_CODES = [
    None,
    "",
    NEUROLOGY_CODE.lower(),
    f" {NEUROLOGY_CODE}",
    "C" * 21,
]

COORDINATES = [
    (42.36, -71.07),
    (42.3607, -71.0704),
    (42.3618, -71.0711),
    (42.1, -71.5),
    (41.82, -71.41),
    (40.7, -74.0),
]
DISTANT_COORDINATES = [
    (0.0, 0.0),
    (42.36, 71.07),
    (52.0, 179.9996),
    (52.0003, -179.9997),
    (-90.0, 0.0),
    (-89.9995, 140.0),
]
INVALID_COORDINATES = [
    (None, None),
    (42.36, None),
    (None, -71.07),
    (95.0, -71.07),
    (42.36, 288.93),
]
NON_FINITE_COORDINATES = [(NAN, -71.07), (42.36, INF)]
COORDINATE_STRINGS = ["42.3600004", "-71.0700005", "41.82", "0"]
EDGE_CASE_COORDINATE_STRINGS = [
    *(
        None,
        "",
        " ",
        " 42.5 ",
        "\t42.5",
        "42.5\n",
        "+4.25e1",
        "5.",
        ".5",
        "-0.0000004",
        "1e-30",
        "0.0000005",
    ),
    *(
        "90.0000004",
        "90.0000005",
        "-180.0000005",
        "1e400",
        "1" * 45,
        "42,5",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "٤٢",
    ),
]
SEARCH_TERMS = [None, "", "marsh", "alder", "elm", "a"]
EDGE_CASE_SEARCH_TERMS = [
    *(
        " ",
        "\xa0MARSH\t",
        "marsh  1",
        "marsh 1",
        "lindquist",
        "marshh",
        "o'",
        ".*",
        "%",
        "😀",
        "é",
        "ma 0",
    ),
    *("featherstonhaugh-cholmondely", "x" * 300),
]

DELIVERY_TIMESTAMPS = [
    datetime(2025, 1, 6),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 4, 7, 0, 0, 0, 123456),
]
JUNE = datetime(2025, 6, 1)


class EdgeCaseTableGenerator:
    """Generates random rows for every input table; ``odds`` is the probability of an edge-case value."""

    def __init__(self, seed: int = 0, odds: float = 0.15):
        self.random = random.Random(seed)
        self.odds = odds

    def all(self) -> dict[str, list[dict]]:
        return {
            "registry_pages": self.registry_pages(),
            "registry_records": self.registry_records(),
            "stg_taxonomy": [self.staged_taxonomy() for _ in range(120)],
            "stg_address": [
                {
                    "number": self.pick(PROVIDER_NUMBERS, EDGE_CASE_PROVIDER_NUMBERS),
                    **self.address(),
                }
                for _ in range(500)
            ],
            "silver_provider": self.silver_provider(),
            "geocodes": [self.geocode(i) for i in range(300)],
            "provider_feed": self.provider_feed(),
            "feed_documents": self.feed_documents(),
            "match_labels": [self.match_label(i) for i in range(60)],
            "search_log": self.search_log(),
            "search_requests": [
                {"request_id": i - 5, **self.search()} for i in range(150)
            ],
            "postal_areas": self.postal_areas(),
            "reviews": [self.review(i) for i in range(200)] * 2,
        }

    def review(self, review_id: int) -> dict:
        address = self.address()
        return {
            "review_id": review_id,
            "reviewed_at": self.pick(DELIVERY_TIMESTAMPS),
            "rating": self.pick([1, 4, 5], [None, 0, 10]),
            "place_name": self.pick(
                [" ".join(filter(None, self.name().values()))],
                [None, "Dr.", " - ", ", MD"],
            ),
            "address": address["address_1"],
            "postal_code": address["postal_code"],
        }

    def pick(self, typical_values, edge_cases=()):
        return self.random.choice(
            edge_cases
            if edge_cases and self.random.random() < self.odds
            else typical_values
        )

    def several(self, make_element) -> list | None:
        return self.pick(
            [
                [
                    self.pick([make_element()], [None])
                    for _ in range(self.random.randint(1, 3))
                ]
            ],
            [None, []],
        )

    def name(self) -> dict:
        first = self.pick(FIRST_NAMES, EDGE_CASE_FIRST_NAMES)
        last = self.pick(LAST_NAMES, EDGE_CASE_LAST_NAMES)
        return {"first_name": first, "last_name": last}

    def address(self) -> dict:
        return {
            "address_1": self.pick(STREETS, EDGE_CASE_STREETS),
            "address_2": self.pick(SUITES, EDGE_CASE_SUITES),
            "city": self.pick(CITIES[:1] * 3 + CITIES, EDGE_CASE_CITIES),
            "state": self.pick(STATES, EDGE_CASE_STATES),
            "postal_code": self.pick(POSTAL_CODES, EDGE_CASE_POSTAL_CODES),
            "address_purpose": self.pick(ADDRESS_PURPOSES, EDGE_CASE_ADDRESS_PURPOSES),
        }

    def taxonomy(self) -> dict:
        return {
            "code": self.pick(TAXONOMY_CODES, EDGE_CASE_TAXONOMY_CODES),
            "desc": self.pick(
                ["Neurology", "Child NEUROLOGY", "Family Medicine"],
                [None, "", "D" * 256],
            ),
            "primary": self.pick([True, True, False], [None]),
        }

    def record(self) -> dict:
        return {
            "number": self.pick(
                PROVIDER_NUMBERS, [None, None, *EDGE_CASE_PROVIDER_NUMBERS]
            ),
            "enumeration_type": self.pick(["NPI-1"], [None, "NPI-2", " npi-1 "]),
            "basic": self.pick([self.name()], [None, {}]),
            "taxonomies": self.several(self.taxonomy),
            "addresses": self.several(self.address),
        }

    def registry_records(self) -> list[dict]:
        records = [
            {
                "record_id": 1_000_000 * i - 7,
                "delivered_at": self.pick(DELIVERY_TIMESTAMPS),
                "source_file": self.pick(["a.json", "b.json"], ["", "../c d%.json"]),
                "last_updated": self.pick(DELIVERY_TIMESTAMPS, [None]),
                **self.record(),
            }
            for i in range(300)
        ]
        for i, record in enumerate(records[::3]):
            org_name = (
                "Elm Clinic",
                " Elm Clinic ",
                "Alder Hospital",
                "Élan Care",
                " ",
                None,
            )[i % 6]
            record |= {
                "enumeration_type": " npi-2",
                "basic": {**(record["basic"] or {}), "organization_name": org_name},
            }
        return [
            *records,
            {
                "record_id": 1,
                "delivered_at": datetime(2025, 2, 3),
                "source_file": "useless.json",
            },
        ]

    def page_body(self) -> str | None:
        mistyped_records = [
            {
                "number": 9000000001,
                "taxonomies": [{"code": NEUROLOGY_CODE, "primary": True}],
                "extra": {"deep": [[1.5]]},
            },
            {
                "number": "9000000002",
                "taxonomies": [
                    {"code": NEUROLOGY_CODE, "primary": flag}
                    for flag in ("Y", "true", 1)
                ],
            },
            {
                "number": "9000000003",
                "basic": "none",
                "taxonomies": [7, {"code": NEUROLOGY_CODE, "primary": True}],
            },
            {
                "number": "9000000004",
                "basic": [],
                "taxonomies": "none",
                "addresses": [None, 3],
                "NUMBER": 1,
            },
            None,
            5,
        ]
        records = [
            self.pick([self.record()], mistyped_records)
            for _ in range(self.random.randint(1, 5))
        ]
        body = json.dumps(
            {"result_count": len(records), "results": records},
            ensure_ascii=self.pick([True, False]),
        )
        malformed_bodies = [
            None,
            "",
            "<html>",
            body[:-2],
            f"{body} x",
            f"{body}]",
            f"{body},1",
            body.replace('"', "'"),
        ]
        no_result_bodies = ["null", "[]", f"[{body}]", '{"Errors": [1]}']
        no_result_bodies += [
            json.dumps({"results": results}) for results in ([], {}, None)
        ]
        return self.pick([body, f" {body}\n"], malformed_bodies + no_result_bodies)

    def registry_pages(self) -> list[dict]:
        locations = [
            ("MA", "Alder"),
            ("MA", "alder "),
            ("MA", ""),
            ("MA", None),
            ("RI", None),
            ("ma", "Elm"),
            ("", None),
        ]
        requests = [
            {
                "run_id": run_id,
                "state": state,
                "city": city,
                "city_rank": rank // 2,
                "page_skip": skip,
            }
            for run_id in (1, 2, 3, 4)
            for rank, (state, city) in enumerate(locations)
            for skip in (0, 100, *range(200, 1400, 200))
            for _ in range(self.pick([1], [0, 2, 3]))
        ]
        self.random.shuffle(requests)
        return [
            {
                **request,
                "page_id": page_id,
                "status_code": self.pick([200], [200, 200, 503]),
                "fetched_at": self.pick(DELIVERY_TIMESTAMPS),
                "body": self.page_body(),
            }
            for page_id, request in enumerate(requests)
        ]

    def staged_taxonomy(self) -> dict:
        code, specialty, is_primary = self.taxonomy().values()
        npi = self.pick(PROVIDER_NUMBERS[3:], EDGE_CASE_PROVIDER_NUMBERS)
        return {
            "number": npi,
            **self.name(),
            "taxonomy_code": code,
            "specialty": specialty,
            "is_primary": is_primary,
        }

    def silver_provider(self) -> list[dict]:
        rows_by_key = {}
        for _ in range(250):
            *raw_parts, _ = self.address().values()
            street, suite, city, state, postal_code = (part or "" for part in raw_parts)
            address = {
                "addr1": street.upper(),
                "city": self.pick([city.upper()], [city]),
                "state": state,
            }
            address["zip5"] = postal_code[:5]
            coordinates = self.pick(
                COORDINATES + DISTANT_COORDINATES, INVALID_COORDINATES
            )
            lat, lon = (
                None if degrees is None else Decimal(str(degrees))
                for degrees in coordinates
            )
            hash_input = "|".join(part for part in raw_parts if part is not None)
            row = {
                "npi": self.pick(PROVIDER_NUMBERS, EDGE_CASE_PROVIDER_NUMBERS),
                **self.name(),
                **address,
                "addr2": suite or None,
                "address_key": "|".join(address.values()),
                "lat": lat,
                "lon": lon,
                "source_hash": hashlib.sha256(hash_input.encode()).hexdigest(),
                "ingested_at": datetime(2024, 3, 10, 2, 30),
                "updated_at": self.pick(
                    [None, *DELIVERY_TIMESTAMPS], [datetime(2025, 8, 1, 23, 59)]
                ),
            }
            rows_by_key[row["npi"], row["address_key"]] = row
        return list(rows_by_key.values())

    def geocode(self, geocode_id: int) -> dict:
        return {
            "geocode_id": geocode_id,
            "address_1": self.pick(STREETS[:5], EDGE_CASE_STREETS),
            "postal_code": self.pick(POSTAL_CODES, EDGE_CASE_POSTAL_CODES),
            "lat": self.pick(
                self.pick([COORDINATE_STRINGS, EDGE_CASE_COORDINATE_STRINGS])
            ),
            "lon": self.pick(COORDINATE_STRINGS, EDGE_CASE_COORDINATE_STRINGS),
            "geocoded_at": self.pick(DELIVERY_TIMESTAMPS),
        }

    def entry(self) -> dict:
        address = self.address()
        entry = {
            "city": address["city"],
            "state": address["state"],
            "org_name": self.pick([None, "Elm Clinic"], [""]),
        }
        for _ in range(self.pick([1], [0, 2])):
            identifiers = {
                "id": self.pick(PROVIDER_NUMBERS, [""]),
                "provider_id": self.random.randrange(90),
                "npi": None,
            }
            entry |= [
                self.pick(
                    [*identifiers.items(), ("number", self.pick(PROVIDER_NUMBERS))],
                    [("npi", "AB12")],
                )
            ]
            entry |= self.pick(
                [self.name(), {"name": "Ann Marsh"}],
                [{"name": ""}, {"name": " Dr. Ann Marsh "}],
            )
            entry[self.pick(["addr1", "address_1", "address"])] = self.pick(
                STREETS, EDGE_CASE_STREETS
            )
            entry[self.pick(["zip", "postal_code"])] = self.pick(
                POSTAL_CODES, EDGE_CASE_POSTAL_CODES
            )
        return entry

    def provider_feed(self) -> list[dict]:
        return [
            {
                "entry_id": 3 * i - 10,
                "listed_at": self.pick(DELIVERY_TIMESTAMPS),
                **self.entry(),
                **self.pick([self.position(), self.position(), {}]),
                "latitude": self.pick([None, "42.36"], EDGE_CASE_COORDINATE_STRINGS),
                "longitude": self.pick(["-71.07"], EDGE_CASE_COORDINATE_STRINGS),
                "distance_miles": self.pick(
                    [None], [0.0, 0.25, 50.0, 700.0, -3.0, NAN, INF]
                ),
            }
            for i in range(250)
        ]

    def feed_documents(self) -> list[dict]:
        def generate_document() -> str:
            entries = [
                self.pick([self.entry()], [None, {}])
                for _ in range(self.random.randint(0, 4))
            ]
            return json.dumps(self.pick([entries, {"items": entries, "total": 99}]))

        invalid_bodies = [
            None,
            "",
            "null",
            "7",
            "{}",
            '{"items": {"id": 1}}',
            '[{"id": "cut"}',
            '[{"id": "extra"}]]',
        ]
        bodies = [generate_document() for _ in range(30)] + invalid_bodies
        return [
            {"document_id": document_id, "body": body}
            for document_id, body in enumerate(bodies)
        ]

    def match_label(self, pair_id: int) -> dict:
        return {
            "pair_id": pair_id,
            "entry_id": self.random.randrange(-10, 60),
            "npi": self.pick(PROVIDER_NUMBERS, ["unknown"]),
            "is_match": self.pick([True, False, None]),
        }

    def position(self) -> dict:
        lat, lon = self.pick(
            [*COORDINATES * 2, *DISTANT_COORDINATES, (None, None)],
            INVALID_COORDINATES + NON_FINITE_COORDINATES,
        )
        return {"lat": lat, "lon": lon}

    def search(self) -> dict:
        return {
            "q": self.pick(
                self.pick([SEARCH_TERMS, SEARCH_TERMS, EDGE_CASE_SEARCH_TERMS])
            ),
            **self.position(),
            "radius": self.pick([50.0, 5.0, 0.1, None], [0.0, -1.0, NAN, INF, 13000.0]),
            "page_limit": self.pick([None, 1, 7, 1000], [0, 1001]),
            "page_offset": self.pick([None, 0, 5], [-1, 60, 2**31 - 1]),
        }

    def search_log(self) -> list[dict]:
        searches = []
        for search_id in range(250):
            requested_at = JUNE + timedelta(
                minutes=10 * self.random.randrange(150),
                microseconds=self.pick([0], [1, -1]),
            )
            delay = self.pick(
                [timedelta(0), timedelta(hours=1)],
                [timedelta(hours=1, microseconds=1), timedelta(2)],
            )
            timestamps = {
                "requested_at": requested_at,
                "received_at": requested_at + delay,
            }
            visitor_id = self.pick([1, 1, 2, 3], [None])
            searches.append(
                {
                    "search_id": search_id,
                    "visitor_id": visitor_id,
                    **timestamps,
                    **self.search(),
                }
            )
        return searches + self.random.sample(searches, 40)

    def postal_areas(self) -> list[dict]:
        zip_codes = [
            "01001",
            "02901",
            "10001",
            "",
            *(f"{n:05d}" for n in range(50000, 50020)),
        ]
        coordinates = (
            COORDINATES
            + COORDINATES[:1]
            + DISTANT_COORDINATES
            + INVALID_COORDINATES
            + NON_FINITE_COORDINATES
        )
        remote_coordinates = [
            (45.0, -100.0),
            (45.3, -100.1),
            (45.6, -100.3),
            (30.0, -90.0),
        ]
        return [
            {
                "zip5": zip_code,
                "city": self.pick(CITIES),
                "state": self.pick(STATES, ["ma "]),
                "lat": lat,
                "lon": lon,
                "population": self.pick([100, 2500, 2**31 - 1], [None, 0, -5]),
            }
            for zip_code, (lat, lon) in zip(
                zip_codes, coordinates + remote_coordinates, strict=True
            )
        ]
