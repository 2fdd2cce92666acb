"""Test data for a small city where nearly every value is an edge case. All synthetic, including the corrupted text."""

import random
from datetime import datetime
from math import inf, nan

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from rentlake.schemas import FEED_LISTING, INPUT_TABLES

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()


def _build_struct(**fields):
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_ARCHIVE_FIELDS = {
    f.name: f.dataType
    for f in reversed(FEED_LISTING.fields)
    if f.name != "top_new_development"
} | {
    "price": TEXT,
    "bathrooms": DOUBLE,
    "distance": LONG,
    "detailed_type": _build_struct(typology=TEXT, sub_typology=TEXT),
    "suggested_texts": _build_struct(title=TEXT, subtitle=TEXT),
    "parking_space": _build_struct(
        is_parking_space_included_in_price=FLAG, has_parking_space=FLAG
    ),
    "agency_note": TEXT,
}
_NAME_FIELDS = {"neigh_name": TEXT, "district_id": TEXT, "district_name": TEXT}

SCHEMAS = INPUT_TABLES | {
    "listing_docs": _build_struct(
        doc_no=LONG, _id=TEXT, value=ArrayType(_build_struct(**_ARCHIVE_FIELDS))
    ),
    "income_docs": _build_struct(
        _id=LONG,
        **_NAME_FIELDS,
        info=ArrayType(_build_struct(rfd=DOUBLE, pop=TEXT, year=LONG)),
    ),
    "building_age_docs": _build_struct(
        _id=TEXT,
        **_NAME_FIELDS,
        info=ArrayType(_build_struct(mean_age=DOUBLE, year=LONG)),
    ),
}

NEIGHBORHOODS = {
    "N1": "la ribera",
    "N10": "la rivera",
    "N2": "la ribera",
    "N3": "sant marti",
    "N4": "Vallcarca ",
    "N5": "el",
    "N6": None,
    "N7": 'l\'hort "vell" \\ 🏠',
    "N8": "gràcia nova",
    "N9": "poble sec",
}
DISTRICTS = {
    "D1": "centre",
    "D10": "centro",
    "D2": "muntanya",
    "D3": None,
    "D4": "",
    "D5": "platja",
}

_NEIGHBORHOOD_SPELLINGS = [
    *NEIGHBORHOODS.values(),
    *[
        "LA RIBERA",
        "la riera",
        "Sant Martí",
        "SANT MARTI\u0301",
        "Sànt Màrtí",
        "  sant marti ",
        "sant\u00a0marti",
    ],
    *[
        "vallcarca",
        "",
        " ",
        "x",
        "🏠🏠",
        'L\'Hort "Vell" \\ 🏡!',
        "Gracia Nova",
        "GRÀCÌA NÒVÀ",
        "Poble Sec",
        "İİ",
    ],
    *[
        "elsewhere",
        "pasted " * 40,
        "pasted " * 40 + "!",
        "pasted " * 20 + "pXsted " + "pasted " * 19,
    ],
]
_DISTRICT_SPELLINGS = [
    *DISTRICTS.values(),
    "Centre",
    "CÈNTRE",
    "Montanya",
    "platja  ",
    "far away",
]
_INTEGERS = [
    "1",
    "2",
    "3",
    "-1",
    "+4",
    " 5",
    "6\n",
    "\x0b7",
    "007",
    "",
    "bj",
    "1.0",
    "1e1",
    "٣",
    "2147483648",
    None,
]
_DECIMALS = [
    "900",
    "1250.5",
    " 7e2\t",
    ".5",
    "800.",
    "-0",
    "1e999",
    "NaN",
    "Infinity",
    "1d",
    "0x1p3",
    "1,5",
    "",
    None,
]
_VALID_DATES = [
    "2022_11_30",
    "2022_12_01",
    "2022_12_15",
    "2022_12_30",
    "2022_12_31",
    "2023_02_01",
    "2023_03_01",
    "2024_02_29",
]
_INVALID_DATES = [
    "2023_02_29",
    "2023-01-05",
    "2023_1_5__",
    "0000_01_01",
    "٢٠٢٣_01_05",
    "2023_01_055",
    " 2023_01_05",
    "",
]
_CODES = [None, "", " ", "7", "07", "a", "A", "é"]
_COUNTS = [0, 1, 2, 3, 4, 1, 2, 3, -1, 2**31, None]
_FLAGS = [True, False] * 12 + [None]
_ARRIVALS = [
    datetime(2022, 12, 31, 23, 59, 59),
    datetime(2023, 1, 1),
    datetime(2023, 3, 1),
    None,
]


def generate_edge_case_tables(seed=1):
    choice = random.Random(seed).choice
    folders = [f"{day}_homesfeed" for day in _VALID_DATES * 3 + _INVALID_DATES] + [
        "2022_12_31_5%+ [é]*🏠",
        "tmp",
    ]
    files = [(folder, "listings.parquet") for folder in folders]
    files += [
        ("2022_12_01_homesfeed", "LISTINGS.PARQUET"),
        ("2022_12_15_homesfeed", "second.parquet"),
    ]
    manifest = {
        *files,
        ("2023_01_09_homesfeed", "no_rows.parquet"),
        ("2023_01_10_homesfeed", "_SUCCESS"),
        ("void", None),
    }
    manifest -= {("2023_03_01_homesfeed", "listings.parquet")}
    streets = [
        choice(["", "carrer de "])
        + "".join(choice("abé") for _ in range(choice(range(8))))
        for _ in range(300)
    ]

    def generate_listing():
        return {
            field.name: choice(_FLAGS)
            for field in FEED_LISTING
            if field.dataType == FLAG
        } | {
            "property_code": choice(
                ["hot", choice(_CODES), *[f"p{choice(range(150))}"] * 2]
            ),
            "external_reference": choice([None, "", None, f"x{choice(range(150))}"]),
            "thumbnail": choice([None, "", None, f"x{choice(range(150))}"]),
            "address": choice(
                [None, choice(streets), choice(streets).upper() + "a, 4, b", ", 5"]
            ),
            "neighborhood": choice(_NEIGHBORHOOD_SPELLINGS),
            "district": choice(_DISTRICT_SPELLINGS),
            "municipality": choice(
                ["Barcelona"] * 12 + ["barcelona", "Barcelona ", None]
            ),
            "property_type": choice(["flat", "Flat", "", None]),
            "floor": choice(_INTEGERS[:9] * 3 + _INTEGERS),
            "rooms": choice(_COUNTS),
            "bathrooms": choice(_COUNTS),
            "num_photos": choice(_COUNTS),
            "price": choice(
                [700.0, 900.0, 1250.5, 2000.0] * 3
                + [0.0, -0.0, -5.0, nan, inf, -inf, None]
            ),
            "size": choice([30.0, 55.5, 80.0] * 5 + [0.0, -1.0, nan, inf, None]),
            "latitude": choice(
                [41.38, 41.39] * 6 + [0.0, -0.001, 90.0, 90.5, nan, None]
            ),
            "longitude": choice([2.17, 2.18] * 6 + [0.0, -180.0, 1e30, nan, None]),
            "detailed_type": choice(
                [None, {}, {"typology": "flat", "sub_typology": "studio"}]
            ),
            "suggested_texts": choice(
                [None, {}, {"title": "Flat", "subtitle": "Centre"}]
            ),
            "parking_space": choice(
                [
                    None,
                    {},
                    {
                        "has_parking_space": True,
                        "parking_space_price": choice([nan, 50.0]),
                    },
                ]
            ),
        }

    def generate_archived_listing():
        overrides = {
            "price": choice(_DECIMALS),
            "bathrooms": choice([1.0, 2.9, -0.9, nan, inf, 3e9, None]),
        }
        return (
            generate_listing()
            | overrides
            | {"distance": choice([0, -12, 10**15, None])}
        )

    rows = [
        dict(zip(("folder", "file_name"), choice(files))) | generate_listing()
        for _ in range(700)
    ]
    rows += [
        row | choice([{}, {"detailed_type": None}, {"detailed_type": {}}])
        for row in rows[:90]
    ]
    listing_arrays = [
        None,
        [],
        [None],
        *(
            [choice([generate_archived_listing()] * 9 + [None]) for _ in range(6)]
            for _ in range(30)
        ),
    ]
    return {
        "listing_rows": [
            row | {"row_id": (index - 20) * 10**9} for index, row in enumerate(rows)
        ],
        "listing_docs": [
            {
                "doc_no": doc_no,
                "_id": choice(_VALID_DATES * 3 + _INVALID_DATES),
                "value": value,
            }
            for doc_no, value in enumerate(listing_arrays + listing_arrays[-3:])
        ],
        "snapshot_files": [
            {
                "folder": folder,
                "file_name": name,
                "arrived_at": choice(_ARRIVALS[:1] + _ARRIVALS),
            }
            for folder, name in sorted(manifest, key=str)
        ],
        "street_lookup": [
            {"street_id": key, "street_name": name}
            for key, name in enumerate([None, "AB", *streets])
        ],
        "building_lines": _generate_building_lines(choice),
        "income_docs": _generate_documents(
            choice, "rfd", [2**40, 2**41, *range(3, 25)]
        ),
        "building_age_docs": _generate_documents(
            choice, "mean_age", ["", "07", *map(str, range(3, 25))]
        ),
        **_build_lookups(),
    }


def _generate_documents(choice, measure, keys):
    def generate_entry():
        value = choice([50.0, 75.0, 99.5, 120.25] * 8 + [0.0, -3.0, nan, inf, None])
        return {
            "year": choice([2015, 2016, 2018, 2**35, None]),
            "pop": choice(_INTEGERS),
            measure: value,
        }

    documents = [
        {
            "_id": key,
            "neigh_name": choice(_NEIGHBORHOOD_SPELLINGS),
            "district_id": choice(_INTEGERS),
            "district_name": choice(_DISTRICT_SPELLINGS),
            "info": choice(
                [
                    None,
                    [],
                    [generate_entry(), None],
                    *[[generate_entry(), generate_entry(), generate_entry()]] * 15,
                ]
            ),
        }
        for key in keys
    ]
    return documents + documents[::4] + documents[::8]


def _generate_building_lines(choice):
    def generate_line():
        name = choice(
            ["Ribera", " Sant Martí ", '"Hort, ""Vell"""', '""', "", "#1 \\", "🏠"]
        )
        fields = [
            choice(["1999", "#"]),
            choice(["1", '"2"']),
            name,
            choice(["7", "07", "", '"7"', "99"]),
            name,
            "",
        ]
        age = choice(
            ["10", "55.5", '"80"', " 1e2 ", "-1", "n/d", "NaN", '"54,3"', "", "1e999"]
        )
        full_line = ",".join([*fields, age])
        return choice(
            [full_line] * 12
            + [full_line + ",", full_line + ",1", ",".join(fields), "", "  ", header]
        )

    header = "year,district_code,district_name,neighborhood_code,neighborhood_name,census_block,mean_age"
    file_names = [
        "2017_ages.csv",
        "2018_ages.csv",
        "20189.txt",
        "2020_ages.csv",
        "2023_a.csv",
        "2023_b.csv",
        "draft.csv",
    ]
    return [
        {"file_name": name, "line_no": line_no, "line": text}
        for name in file_names
        for line_no, text in enumerate(
            [
                choice(["\ufeff" + header, "1,1,a,5,b,,9"]),
                *(generate_line() for _ in range(25)),
            ],
            1,
        )
    ]


def _build_lookups():
    income_neighborhood_ids = {
        "D1": ["N1", None, "N1"],
        "D10": [],
        "D2": None,
        "D3": ["N3"],
        "D4": ["N5"],
        "D9": ["N9"],
    }
    rent_neighborhood_ids = {
        "D1": ["N3", None, "N0"],
        "D10": [],
        "D2": ["N4"],
        "D3": ["N1"],
        "D4": None,
        "D5": ["N8"],
    }
    rent_names = {
        "N1": "la ribeira",
        "N2": "la ribera",
        "N3": None,
        "N4": "vallcarca",
        "N11": "elsewhere",
    }
    return {
        "income_lookup_district": [
            {"_id": key, "neighborhood_id": ids}
            for key, ids in income_neighborhood_ids.items()
        ],
        "rent_lookup_district": [
            {"_id": key, "di": name, "di_n": name, "ne_id": rent_neighborhood_ids[key]}
            for key, name in DISTRICTS.items()
        ],
        "income_lookup_neighborhood": [
            {"_id": key, "neighborhood": name, "neighborhood_name": name}
            for key, name in NEIGHBORHOODS.items()
        ],
        "rent_lookup_neighborhood": [
            {"_id": key, "ne": name, "ne_n": name} for key, name in rent_names.items()
        ],
    }
