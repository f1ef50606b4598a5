"""Default rule data for Vietnamese administrative names.

Every operator takes its rules as arguments; these are the defaults used by
the published jobs. The values must stay exactly as written (NFC text) for the
outputs to agree with the established boundary and census releases.
"""

from __future__ import annotations

# Title rules: lower-case prefix -> canonical title, tried in this order.
# The first prefix that a name starts with (ignoring case) wins, both when a
# title is stripped from a name and when a raw title is canonicalised.
TITLE_RULES: tuple[tuple[str, str], ...] = (
    ("tp.", "Thành Phố"),
    ("t.", "Tỉnh"),
    ("q.", "Quận"),
    ("tx.", "ThịXã"),
    ("h.", "Huyện"),
    ("p.", "Phường"),
    ("tt.", "ThịTrấn"),
    ("x.", "Xã"),
    ("thành phố", "ThànhPhố"),
    ("thànhphố", "ThànhPhố"),
    ("tỉnh", "Tỉnh"),
    ("quận", "Quận"),
    ("thị xã", "ThịXã"),
    ("thịxã", "ThịXã"),
    ("huyện", "Huyện"),
    ("phường", "Phường"),
    ("thị trấn", "ThịTrấn"),
    ("thịtrấn", "ThịTrấn"),
    ("xã", "Xã"),
    ("trungtâmhuấnluyện", "TTHL"),
    ("đảo", "Huyện"),
)

# ASCII title prefixes stripped from the replacement layer's name keys, in order.
ASCII_TITLES: tuple[str, ...] = (
    "thanhpho",
    "tinh",
    "quan",
    "thixa",
    "huyen",
    "phuong",
    "thitran",
    "xa",
    "trungtamhuanluyen",
    "dao",
)

# Whole-value spelling fixes of base-layer district names.
DISTRICT_NAME_FIXES: dict[str, str] = {
    "QuiNhơn": "QuyNhơn",
    "TânThành": "PhúMỹ",
}

# Whole-value spelling fixes of base-layer ward names.
WARD_NAME_FIXES: dict[str, str] = {
    "ViệtKhái": "NguyễnViệtKhái",
    "TrựcPhú": "NinhCường",
    "ChươngDươngĐộ": "ChươngDương",
    "PhiêngCôn": "PhiêngKôn",
    "CưYang": "CưJang",
    "Cầukho": "CầuKho",
    "MườngChanh": "MươngChanh",
}

# Base-layer wards whose name is set by id, after the spelling fixes.
WARD_NAME_BY_ID: dict[str, str] = {
    "VNM.39.1.15_1": "ThanhPhú",
}

# Substring fixes of census province labels, applied once each, in order.
CITY_LABEL_FIXES: tuple[tuple[str, str], ...] = (
    ("Thanh Hoá", "Thanh Hóa"),
    ("Khánh Hoà", "Khánh Hòa"),
)

# Substring fixes of census ward labels, applied once each, in order.
WARD_LABEL_FIXES: tuple[tuple[str, str], ...] = (
    ("Qui Hướng", "Quy Hướng"),
    ("Mương Tranh", "Mương Chanh"),
    ("Xốp Cộp", "Sốp Cộp"),
    ("La Tơi", "Ia Tơi"),
    ("La Dom", "Ia Dom"),
    ("La Dal", "Ia Dal"),
    ("La Rong", "Ia Rong"),
    ("La Pal", "Ia Pal"),
    ("Nà Ơt", "Nà Ớt"),
    ("Hòa Tú II", "Hòa Tú 2"),
    ("trấn Phước Cát", "trấn Phước Cát 1"),
    ("Phường Phường Đúc", "Phường Đúc"),
)

# Text that marks a subtotal row in the census pivot reports.
SUBTOTAL_MARKER = "Tổng số"

# Province (as cleaned in the base layer) whose polygons the replacement layer supersedes.
PATCH_REGION = "HồChíMinh"

# Replacement-layer words turned into the Vietnamese title before keys are built.
REPLACEMENT_DISTRICT_WORD = ("District", "Quan")
REPLACEMENT_WARD_WORD = ("Ward", "Phuong")
