"""Site configuration: exclusion lists, locations, priorities and lookups.

Every site-specific value the jobs use lives in one frozen ``Rules`` object,
so a site can pass its own lists without touching the operators.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# Storage locations that carry a stock column on the worklist, in the order
# the wide stock vector lists them.
PLANNING_LOCATIONS = ("0004", "0005", "0007", "0003", "0024", "0010", "0750", "0021")

# Locations that may supply a line, best first.
SOURCE_PRIORITY = ("0007", "0003", "0750", "0005")

# Product-name prefixes that mark lines nobody stages (case-sensitive, untrimmed).
EXCLUDED_NAME_PREFIXES = (
    "ZRV", "ZAR", "EFL", "ED_", "POS", "SET", "PALETTE", "AAS", "Ständer",
    "Behang Screen", "Koszty transportu", "ZESTAW.DOSZCZ",
)

# Whole product names that are excluded.
EXCLUDED_NAMES = ("Artikel",)

# Unanchored, case-insensitive patterns of kit names that are excluded.
EXCLUDED_NAME_PATTERNS = (
    "Ausstellarm.*kpl", "Eckumlenkung.*kpl", "Gasfeder.*kpl", "FSU.*kpl",
    "FSO.*kpl", "Kapot.*kpl",
)

# Document authors whose documents are machine-made and never staged.
EXCLUDED_AUTHORS = ("AUTOJOB", "BATCHRUN")

# Material prefixes of packaging.
EXCLUDED_MATERIAL_PREFIXES = ("99",)

# Product-name prefixes of in-house families that are not staged.
INHOUSE_FAMILY_PREFIXES = ("EBR", "EDR", "DICHT")


@dataclass(frozen=True)
class Rules:
    """All parameters of the worklist and posting jobs."""

    as_of: dt.date = dt.date(2025, 6, 30)
    stockout_horizon_days: int = 1
    excluded_name_prefixes: tuple[str, ...] = EXCLUDED_NAME_PREFIXES
    excluded_names: tuple[str, ...] = EXCLUDED_NAMES
    excluded_name_patterns: tuple[str, ...] = EXCLUDED_NAME_PATTERNS
    excluded_authors: tuple[str, ...] = EXCLUDED_AUTHORS
    excluded_material_prefixes: tuple[str, ...] = EXCLUDED_MATERIAL_PREFIXES
    inhouse_family_prefixes: tuple[str, ...] = INHOUSE_FAMILY_PREFIXES
    inhouse_type: str = "E"
    planning_locations: tuple[str, ...] = PLANNING_LOCATIONS
    source_priority: tuple[str, ...] = SOURCE_PRIORITY
    staging_location: str = "0004"
    bin_managed_location: str = "0007"
    reserved_special_stock: str = "E"
    replenished_recipient: str = "0000210010"
    replenishment_plant: str = "0410"
    customer_plant: str = "1510"
    missing_label: str = "???"
    courier_label: str = "kurier"
    header_overrides: tuple[tuple[str, str], ...] = ()
    approved_flag: str = "t"
    unapproved_flag: str = "n"
    outbound_movement: str = "313"
    inbound_movement: str = "315"
    issue_movement: str = "261"
    report_bucket_lines: int | None = 1 << 20

    @property
    def stockout_cutoff(self) -> dt.date:
        return self.as_of + dt.timedelta(days=self.stockout_horizon_days)

    def with_(self, **changes) -> "Rules":
        return replace(self, **changes)


DEFAULT_RULES = Rules()
