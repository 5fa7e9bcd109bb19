"""Small synthetic inputs and hand-calculated expected outputs for extraction and split tests."""

from pathlib import Path
from types import SimpleNamespace

ALLOCATIONS = """\
Units,scenario,region,land-allocation,Year,value
km2,ref,North,Corn_Alpha_IRR_hi,2010,1.5
km2,ref,North,Corn_Alpha_IRR_lo,2010,2.5
km2,alt,North,Corn_Alpha_IRR_hi,2010,1.0
km2,ref,North,Corn_Alpha_IRR_hi,2015,3.0
km2,ref,North,Wheat_Alpha_IRR_hi,2005,99.0
km2,ref,North,Root_Tuber_Alpha_RFD_lo,2010,4.0
km2,ref,North,biomass_grass_Beta_IRR_hi,2015,6.0
km2,ref,South,biomass_tree_Beta_RFD_hi,2010,
km2,ref,North,RockIceDesert_Alpha,2010,100.0
km2,ref,North,RockIceDesert_Alpha,2015,80.0
km2,ref,North,RockIceDesert_Beta,2010,40.0
km2,ref,South,RockIceDesert_Gamma,2010,8.0
km2,ref,Nowhere,Corn_Alpha_RFD_hi,2010,7.0
km2,ref,North,Other_Grain_Alpha_RFD_hi,2010,7.0
"""

REGIONS = """\
region_id,region_name
1,North
2,South
"""

BASINS = """\
basin_id,glu_name,note
9,Alpha,superseded
2,Beta,
3,Gamma,
1,Alpha,last row wins
"""

OBSERVED = """\
cell,region_id,basin_id,aez_id,snow,sparse,forest
1,1,1,1,1.0,1.0,5.0
2,1,1,2,NA,2.0,5.0
3,1,2,2,0.0,0.0,9.0
4,2,2,3,3.0,1.0,0.0
5,,2,3,50.0,0.0,0.0
"""

PROJECTED = """\
region_name,glu_name,region_id,metric_id,landclass,2010,2015
North,Alpha,1,1,Corn_IRR,5.0,3.0
North,Alpha,1,1,RockIceDesert,100.0,80.0
North,Alpha,1,1,Root_Tuber_RFD,4.0,0.0
North,Beta,1,2,RockIceDesert,40.0,0.0
North,Beta,1,2,biomass_grass_IRR,0.0,6.0
South,Beta,2,2,biomass_tree_RFD,0.0,0.0
South,Gamma,2,3,RockIceDesert,8.0,0.0
"""

SPLIT = """\
region_name,glu_name,region_id,metric_id,landclass,2010,2015
North,Alpha,1,1,sparse,75.0,60.0
North,Beta,1,2,sparse,0.0,0.0
South,Gamma,2,3,sparse,,
North,Alpha,1,1,snow,25.0,20.0
North,Beta,1,2,snow,0.0,0.0
South,Gamma,2,3,snow,,
North,Alpha,1,1,Corn_IRR,5.0,3.0
North,Alpha,1,1,Root_Tuber_RFD,4.0,0.0
North,Beta,1,2,biomass_grass_IRR,0.0,6.0
South,Beta,2,2,biomass_tree_RFD,0.0,0.0
"""


def parse_csv_rows(text: str) -> list[list[str]]:
    return [line.split(",") for line in text.splitlines()]


def write_example(folder: Path, **changed: str) -> SimpleNamespace:
    """Write the input CSV files, applying any overrides in `changed`, and return their paths."""
    csv_contents = {
        "allocations": ALLOCATIONS,
        "regions": REGIONS,
        "basins": BASINS,
        "observed": OBSERVED,
        "projected": PROJECTED,
        **changed,
    }
    paths = {name: str(folder / f"{name}.csv") for name in csv_contents}
    for name, text in csv_contents.items():
        Path(paths[name]).write_text(text, encoding="utf-8", newline="")
    extraction_paths = (paths["allocations"], paths["regions"], paths["basins"])
    return SimpleNamespace(**paths, extraction=extraction_paths, output=folder / "out")
