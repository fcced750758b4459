"""The feed profile: every constant that describes the daily report feed.

A ``FeedSpec`` is a frozen value object. Jobs take one as a parameter so that a
different feed of cumulative counters (other headers, other NA tokens, another
window length) can reuse the same operators. ``DEFAULT_SPEC`` describes the daily
case-report feed this library was built for.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Landed (bronze) text columns, in table order.
LANDED_COLUMNS: tuple[str, ...] = (
    "province_state_v1",
    "country_region_v1",
    "last_update_v1",
    "latitude_v1",
    "longitude_v1",
    "fips",
    "admin2",
    "province_state",
    "country_region",
    "last_update",
    "lat",
    "long_",
    "active",
    "combined_key",
    "incident_rate",
    "case_fatality_ratio",
    "confirmed",
    "deaths",
    "recovered",
)

# Source header -> landed column. Matching is exact and case-sensitive; the two
# rate columns were published under two spellings each.
HEADER_MAP: dict[str, str] = {
    "Province/State": "province_state_v1",
    "Country/Region": "country_region_v1",
    "Last Update": "last_update_v1",
    "Latitude": "latitude_v1",
    "Longitude": "longitude_v1",
    "Province_State": "province_state",
    "Country_Region": "country_region",
    "Last_Update": "last_update",
    "Lat": "lat",
    "Long_": "long_",
    "FIPS": "fips",
    "Admin2": "admin2",
    "Active": "active",
    "Combined_Key": "combined_key",
    "Confirmed": "confirmed",
    "Deaths": "deaths",
    "Recovered": "recovered",
    "Incident_Rate": "incident_rate",
    "Incidence_Rate": "incident_rate",
    "Case_Fatality_Ratio": "case_fatality_ratio",
    "Case-Fatality_Ratio": "case_fatality_ratio",
}

# Field values read as missing (the default NA tokens of the pandas CSV reader).
NA_TOKENS: tuple[str, ...] = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# New-style column first, old-style fallback second.
UNIFIED_PAIRS: tuple[tuple[str, str, str], ...] = (
    ("country_region", "country_region", "country_region_v1"),
    ("province_state", "province_state", "province_state_v1"),
    ("last_update", "last_update", "last_update_v1"),
    ("lat", "lat", "latitude_v1"),
    ("long_", "long_", "longitude_v1"),
)

COUNT_COLUMNS: tuple[str, ...] = ("confirmed", "deaths", "recovered", "active")

LOCATION_KEY: tuple[str, ...] = ("country_region", "province_state")
CLEAN_KEY: tuple[str, ...] = ("report_date", "country_region", "province_state")


@dataclass(frozen=True)
class FeedSpec:
    """Parameters of a feed of daily cumulative-count files."""

    feed_start: dt.date = dt.date(2020, 1, 22)
    feed_end: dt.date = dt.date(2023, 3, 9)
    file_name_format: str = "MM-dd-yyyy"
    file_suffix: str = ".csv"
    header_map: dict[str, str] = field(default_factory=lambda: dict(HEADER_MAP))
    na_tokens: tuple[str, ...] = NA_TOKENS
    # Rows in the moving-average frame (the row itself and up to n-1 before it).
    window_rows: int = 7
    # Earlier rows per location an incremental fact load reads (window_rows for
    # the frame's lag chain).
    history_rows: int = 7
    # Row-count threshold the landed-table audit asserts.
    min_landed_rows: int = 1_000_000
    # First date after which every fact row must carry a moving average.
    moving_avg_audit_after: dt.date = dt.date(2020, 1, 29)
    # What one partition of the clean table and the fact holds: day, week, month, quarter or
    # year. Runs rewrite whole partitions, so take days where a day has many million rows.
    period: str = "month"
    # Rows of a table partition (day or landed file) that one task writes, about.
    rows_per_file: int = 5_000_000

    @property
    def file_name_regex(self) -> str:
        return r"^[0-9]{2}-[0-9]{2}-[0-9]{4}" + self.file_suffix.replace(".", r"\.") + "$"

    def file_name(self, day: dt.date) -> str:
        return day.strftime("%m-%d-%Y") + self.file_suffix


DEFAULT_SPEC = FeedSpec()
