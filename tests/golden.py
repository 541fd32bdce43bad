"""A hand-written golden dataset with boundary cases for every lane report threshold, and its expected results."""


def _to_tab_separated(*lines: str) -> list[str]:
    return [line.replace("|", "\t") for line in lines]


FILES = {
    "regions": ["aa", "bb", "cc", "dd", "ee"],
    "locations": _to_tab_separated(
        "aaaone|aa", "aaatwo|aa", "bbbone|bb", "bbbtwo|bb", "cccone|cc", "dddone|dd"
    ),
    "orders-part-00000": _to_tab_separated(
        "aaaone|bbbone|2||90,90,90,500;50,70,20,40",
        "aaatwo|bbbtwo|1||120,120,120,60",
        "bbbone|aaaone|5|fragile,cold|90,90,90,410",
    ),
    "orders-part-00001": _to_tab_separated(
        "aaaone|cccone|2||9,9,9,100;9,9,9,100;9,9,9,100;9,9,9,100",
        "cccone|aaatwo|2||80,80,80,240",
    ),
    "orders-part-00002": _to_tab_separated(
        "aaaone|dddone|5||9,9,9,100",
        "dddone|aaaone|2||120,120,120,60;15,15,15,5;10,15,1,1;10,15,1,1",
    ),
    "orders-part-00003": _to_tab_separated(
        "bbbone|cccone|1||50,70,20,10;5,5,5,3",
        "cccone|bbbtwo|2|fragile|20,20,20,13",
        "cccone|dddone|2||30,30,30,33",
    ),
    "orders-part-00004": _to_tab_separated("dddone|bbbone|5||15,15,15,5"),
    "orders-part-00005": _to_tab_separated(
        "dddone|bbbone|5||15,15,15,5",
        "aaaone|aaatwo|1||120,120,120,60",
        "aaaone|aaaone|1||15,15,15,5",
        "bbbone|bbbtwo|2||200,200,200,2000",
    ),
}

SUMMARY = [
    "Number of locations: 6",
    "Number of regions: 5",
    "Number of orders: 15",
    "Number of packages: 23",
]

# aa-bb has the largest weight difference but a ratio of only 0.317, and aa-dd has exactly 0.33. The totals of aa-cc
# and bb-cc equal the High and Low thresholds, which the heavy intra-region lane in bb must not affect.
LANE_REPORT = [
    ("Hidden", 1, "bb", "bb", 2000, 0, 2000),
    ("Hidden", 2, "aa", "aa", 65, 0, 65),
    ("High", 1, "aa", "bb", 600, 410, 1010),
    ("High", 2, "aa", "cc", 400, 240, 640),
    ("Low", 1, "bb", "dd", 0, 10, 10),
    ("Unbalanced", 1, "aa", "cc", 400, 240, 160),
    ("Unbalanced", 2, "aa", "dd", 100, 67, 33),
    ("Unbalanced", 3, "cc", "dd", 33, 0, 33),
    ("Unbalanced", 4, "bb", "dd", 0, 10, 10),
]
