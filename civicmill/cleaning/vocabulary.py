"""Reference data: the city's code lists and key formats."""

# Each pattern must match the entire trimmed value. A lot key (BBL) is a borough digit, block and lot number.
REQUEST_ID_PATTERN = "[0-9]+"
LOT_KEY_PATTERN = "[1-5][0-9]{9}"
ZIP_CODE_PATTERN = "[0-9]{5}"
ZIP_PLUS_FOUR_PATTERN = "[0-9]{5}-[0-9]{4}"
YEAR_PATTERN = "[0-9]{4}"
ALL_ZEROS_PATTERN = "0+"

# Source placeholder for a borough or community board that the requester did not provide.
UNSPECIFIED = "UNSPECIFIED"

# Two-letter code in the lots table -> borough name, ordered by the borough digit of the lot key.
BOROUGH_BY_CODE = {
    "MN": "MANHATTAN",
    "BX": "BRONX",
    "BK": "BROOKLYN",
    "QN": "QUEENS",
    "SI": "STATEN ISLAND",
}
BOROUGHS = tuple(BOROUGH_BY_CODE.values())

# Community boards are formatted like "07 QUEENS" and numbered from 1 to the borough's board count.
BOARD_PATTERN = f"[0-9]{{2}} (?:{'|'.join(BOROUGHS)})"
BOARD_COUNTS = {
    "MANHATTAN": 12,
    "BRONX": 12,
    "BROOKLYN": 18,
    "QUEENS": 14,
    "STATEN ISLAND": 3,
}

# Codes for areas outside any community board, such as large parks and airports.
SPECIAL_AREAS = {
    "MANHATTAN": (64,),
    "BRONX": (26, 27, 28),
    "BROOKLYN": (55, 56),
    "QUEENS": (80, 81, 82, 83, 84),
    "STATEN ISLAND": (95,),
}

# Canonical request statuses. Only CLOSED counts as resolved.
CLOSED = "Closed"
STATUSES = (
    CLOSED,
    "Open",
    "In Progress",
    "Pending",
    "Assigned",
    "Unspecified",
    "Cancel",
    "Email Sent",
    "Started",
    "Completed",
)

# Land-use code -> display name.
LAND_USE_NAMES = {
    "1": "One & two family",
    "2": "Multi-family walk-up",
    "3": "Multi-family elevator",
    "4": "Mixed res. & commercial",
    "5": "Commercial & office",
    "6": "Industrial & manufacturing",
    "7": "Transportation & utility",
    "8": "Public facilities",
    "9": "Open space & recreation",
    "10": "Parking",
    "11": "Vacant land",
}
RESIDENTIAL_LAND_USES = ("1", "2", "3")
