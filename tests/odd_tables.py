"""Generate a small synthetic test dataset consisting mostly of edge cases.

Values are sampled from small pools, so nulls, duplicates, ties and sums that cancel to zero are
common. Areas are multiples of 0.25, which keeps floating-point sums exact in any order.
"""

import math
from pathlib import Path
from random import Random

from landloom.schema import COVER_CLASSES, MODEL_YEARS, RUN_PARAMETERS
from tests.support import NAN, at, save_table

RUNS = [
    "base",
    "Base",
    "a/b=1",
    "é",
    "😀",
    "￮",
    "twin 1",
    "twin 2",
    "loop 1",
    "loop 2",
    "self",
]
REGIONS = ["North"] * 4 + [
    "Old North",
    "NA",
    "NA",
    "Søuth",
    "South",
    " North",
    "Gone",
    "",
    None,
]
LABELS = [
    *(
        "Forest_Alpha",
        "Forest_Beta",
        "Forest_Gamma",
        "Forest_",
        "Wood_Alpha",
        "Meadow_Alpha",
    ),
    *("RockIceDesert_Alpha", "RockIceDesert_Gamma", "snow_Alpha", "Corn_Alpha_IRR_hi"),
    *(
        "Corn_Alpha_IRR_lo",
        "Corn_Beta_RFD_IRR",
        "Corn_Alpha_hi_RFD",
        "Root_Tuber_Beta_RFD_hi",
    ),
    *(
        "_Alpha",
        "Corn_IRR",
        "Forest_Alpa",
        "Forest_ßeta",
        "Root_Tuber",
        "Corn",
        "",
        None,
    ),
]
AREAS = [None, NAN, -1.0, -0.0, 0.0, 0.25, 1.0, 1.0, 2.5, 8.0]
IDS = [None, 1, 1, 1, 2, 2, 3]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    rng = Random(seed)
    tables = {
        "allocations": _allocations(rng),
        "allocation_revisions": _revisions(rng),
        "model_runs": _runs(rng),
        "observed_cover": _cells(rng),
        "cover_updates": _updates(rng),
        "projected_land": _projections(rng),
        "inbox_lines": _inbox(rng),
        **_settings(),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        save_table(data_dir, name, rows)
    return str(data_dir)


def _settings() -> dict[str, list[dict]]:
    regions = [
        ("North", 9),
        ("Gone", 4),
        ("North", 1),
        ("Old North", 1),
        ("NA", 2),
        (None, 5),
    ]
    regions += [("Søuth", 3), ("Gone", None), ("north", 6)]
    basins = [
        ("Alpha", None),
        ("Alpha", 1),
        ("Beta", 2),
        ("Gamma", 7),
        ("", 3),
        ("Zeta", 2),
    ]
    classes = {
        "Forest": "forest",
        "Wood": "forest",
        "Meadow": "grass",
        "Corn_IRR": "crops",
    }
    classes |= {"RockIceDesert": "sparse", "snow": "ice", "Corn_RFD": None}
    rules = [
        ("RockIceDesert", "snow"),
        ("RockIceDesert", "sparse"),
        ("RockIceDesert", "snow"),
    ]
    rules += [("snow", "water"), ("Rangeland", "Grass"), ("Rangeland", None)]
    return {
        "region_lookup": [
            {"line_no": n, "region_name": name, "region_id": i}
            for n, (name, i) in enumerate(regions)
        ],
        "basin_lookup": [
            {"line_no": n, "glu_name": name, "basin_id": i}
            for n, (name, i) in enumerate(basins)
        ],
        "class_map": [
            {"landclass": name, "cover_class": cover} for name, cover in classes.items()
        ],
        "split_rules": [
            {"target_landclass": name, "cover_class": cover} for name, cover in rules
        ],
    }


def _allocation(rng: Random, runs: list[str], years: list[int | None]) -> dict:
    area = rng.choice(AREAS)
    units = rng.choice(["thous km2"] * 3 + ["km2", "KM2", None])
    return {
        "scenario": rng.choice(runs),
        "region": rng.choice(REGIONS),
        "land_allocation": rng.choice(LABELS),
        "year": rng.choice(years),
        "value": area and area * (1000 if units == "km2" else 1),
        "units": units,
    }


def _allocations(rng: Random) -> list[dict]:
    years = [*MODEL_YEARS, *[2010, 2050, 2100] * 6, 2005, 2012, None]
    rows = [_allocation(rng, [*RUNS[:6], "unregistered"], years) for _ in range(2500)]
    rows += [
        _allocation(rng, ["loop 1", "self"], [2015, 2020, 2040]) for _ in range(40)
    ]
    rows += [
        dict(
            scenario=run,
            region="North",
            land_allocation=label,
            year=year,
            value=40.0 + i,
        )
        for i, run in enumerate(RUNS[:6])
        for label in ("Forest_Alpha", "Meadow_Alpha", "Corn_Alpha_IRR_hi")
        for year in MODEL_YEARS
    ]
    rows += rng.sample(rows, 100)
    rows.append(
        dict(
            scenario="é",
            region="North",
            land_allocation="Meadow_Alpha",
            year=2030,
            value=900.0,
        )
    )
    base_rows = [row for row in rows if row["scenario"] == "base"]
    return rows + [
        {**row, "scenario": duplicate_run}
        for duplicate_run in RUNS[6:8]
        for row in base_rows
    ]


def _revisions(rng: Random) -> list[dict]:
    rows = [
        {
            **_allocation(rng, ["base", "é", "only revised"], [2010, 2010, 2005, None]),
            "revision_id": revision_id,
            "change_kind": rng.choice(["set", "set", "set", "delete", "Set", None]),
            "revised_at": at(15 * rng.randrange(-150, 150)),
            "received_at": at(9000 if revision_id % 3 else 200_000),
        }
        for revision_id in range(300)
    ]
    hot_key = {"region": "North", "land_allocation": "Forest_Alpha", "year": 2010}
    rows[:120] = [row | hot_key for row in rows[:120]]
    return rows + rng.choices(rows, k=60)


def _runs(rng: Random) -> list[dict]:
    parents = [None, "base", "Base", "a/b=1", "unregistered", "😀", "base", "loop 1"]
    parents += ["loop 2", "loop 1", "self"]
    return [
        {
            "scenario": run,
            "study": "alone" if run == "self" else "main",
            "parent_scenario": parent,
            "started_at": at(200_000 if run == "é" else 0),
            **{
                name: rng.choice([None, NAN, 1.0, 2.0, 3.5, 7.0])
                for name in RUN_PARAMETERS[:2]
            },
            "yield_growth": 0.1,
        }
        for run, parent in zip(RUNS, parents)
    ]


def _cover(rng: Random) -> dict:
    ids = {name: rng.choice(IDS) for name in ("region_id", "basin_id", "aez_id")}
    areas = {name: rng.choice(AREAS) for name in COVER_CLASSES if rng.random() < 0.6}
    zero_sum_areas = {"snow": 1.0, "sparse": -1.0} if ids["basin_id"] == 2 else {}
    return ids | areas | zero_sum_areas


def _cells(rng: Random) -> list[dict]:
    coordinates = [step / 100 + 0.005 for step in range(-8, 8)] * 3 + [
        NAN,
        -math.inf,
        95.0,
    ]
    return [
        {
            "cell_id": i * 97 - 500,
            "latitude": rng.choice(coordinates),
            "longitude": rng.choice(coordinates),
            "cell_km2": rng.choice(AREAS),
            **_cover(rng),
        }
        for i in range(300)
    ]


def _updates(rng: Random) -> list[dict]:
    rows = []
    for update_id in range(150):
        observed_minute = 720 * rng.randrange(-2, 4)
        rows.append(
            {
                "update_id": update_id,
                "cell_id": rng.randrange(260, 320) * 97 - 500,
                "observed_at": at(observed_minute),
                "received_at": at(
                    observed_minute + rng.choice([-5, 1440, 1440.001, 200_000])
                ),
                **_cover(rng),
            }
        )
    return rows + rng.choices(rows, k=30)


def _projections(rng: Random) -> list[dict]:
    classes = ["RockIceDesert"] * 4 + [
        "RockIceDesert ",
        "Rangeland",
        "snow",
        "Corn_RFD",
        None,
    ]
    return [
        {
            "row_id": row_id,
            "scenario": rng.choice(RUNS[:4]),
            "metric": rng.choice(["basin_id", "basin_id", "aez_id", "county"]),
            "region_name": rng.choice(REGIONS),
            "region_id": rng.choice([*IDS, 8]),
            "metric_id": rng.choice([*IDS, 7]),
            "landclass": rng.choice(classes),
            "note": rng.choice([None, "", ' a, "b" ', "two\nlines"]),
            **{
                f"y{year}": rng.choice(AREAS)
                for year in rng.sample(MODEL_YEARS, row_id % 20)
            },
        }
        for row_id in range(200)
    ]


def _inbox(rng: Random) -> list[dict]:
    headers = {
        "allocation": [
            "Units",
            "scenario",
            "region",
            "land-allocation",
            "Year",
            "value",
        ],
        "observed": ["cell", "region_id", "basin_id", "snow", "sparse"],
        "projected": [
            "glu_name",
            "region_id",
            "metric_id",
            "landclass",
            "2010",
            "1999",
            "2010",
        ],
    }
    default_pool = ["1", "1.0", '"2"', "2e0"] * 8 + [
        "",
        '""',
        "NA",
        "nan",
        "-.25",
        "x",
        '"a,""b"',
        'a"',
    ]
    pools_by_column = {
        "landclass": ["RockIceDesert", "NA", ""],
        "Year": ["2010", "2015.0", "2.1e3", "2012", "2010.5", "NA"],
        "region": ["North", '"NA"', " North", ""],
        "land-allocation": [label or "" for label in LABELS],
    }
    rows = []
    for i in range(30):
        kind = list(headers)[i % 3]
        columns = rng.sample(headers[kind], len(headers[kind]) - (i % 4 == 0))
        lines = [",".join(columns)]
        for _ in range(rng.choice([0, 20, 20])):
            pools = (pools_by_column.get(column, default_pool) for column in columns)
            lines.append(
                ",".join(map(rng.choice, pools))[: rng.choice([0, 4, *[99] * 12])]
            )
        line_ending = "\r" * (i % 2)
        rows += [
            dict(
                file_name=f"f{i}",
                file_kind=kind,
                line_no=line_no,
                line_text=text + line_ending,
            )
            for line_no, text in enumerate(lines, start=1 + (i == 7))
        ]
    return rows
