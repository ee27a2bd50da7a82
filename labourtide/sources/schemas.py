"""Names and declared schemas of the tables that jobs read and share."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

# Maps column names to the header names used in the statistics office's files.
_HEADER_NAMES = {
    "unit": "Values",
    "year_text": "Year",
    "region_label": "Region (level 2) <all>",
    "labour_status": "Work status <3>",
    "sector_label": "Tätigkeitsfeld (grob)",
    "age_label": "Altersstufe jünger/älter",
    "thousands": "Number",
    "note": "Annotations",
}


@dataclass(frozen=True)
class Feed:
    """One of the three series that the statistics office exports.

    Attributes:
        name: Feed identifier used in deliveries.
        table: Name of the feed's raw table.
        labels: Dimension columns between the region and value columns.
        category: The dimension column that breaks down a region's total, if any.
    """

    name: str
    table: str
    labels: tuple[str, ...]
    category: str | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        """Column names in file order. ``spare`` is the empty field after a line's trailing comma."""
        return (
            "unit",
            "year_text",
            "region_label",
            *self.labels,
            "thousands",
            "note",
            "spare",
        )

    @property
    def header(self) -> list[str]:
        """Expected header names, in file order."""
        return [_HEADER_NAMES[name] for name in self.columns if name in _HEADER_NAMES]

    @property
    def schema(self) -> str:
        """DDL schema of the raw table. All columns are strings except ``thousands``."""
        return ", ".join(
            f"{name} {'double' if name == 'thousands' else 'string'}"
            for name in self.columns
        )


TOTAL = Feed("total", "raw_total_employment", ("labour_status",))
SECTOR = Feed(
    "sector", "raw_sector_employment", ("labour_status", "sector_label"), "sector_label"
)
AGE = Feed("age", "raw_age_demographics", ("age_label",), "age_label")
FEEDS = (TOTAL, SECTOR, AGE)


class RawFeeds(NamedTuple):
    """DataFrames for the three raw tables, in ``FEEDS`` order."""

    total: DataFrame
    sector: DataFrame
    age: DataFrame


EXPORT_FILES = "export_files"
TABLE_DUMPS = "table_dumps"
KNOWN_REGIONS = "known_regions"
REVISIONS = "employment_revisions"
REQUESTS = "region_requests"

PANEL = "transformed_labour"
SCORES = "recovery_scores"
FORECAST = "model_output"

PANEL_SCHEMA = (
    "year int, region string, total_employed bigint, manufacturing_employed bigint, healthcare_employed bigint, "
    "manufacturing_share double, healthcare_share double, pop_under_15 bigint, pop_working_age bigint, "
    "pop_over_65 bigint, old_age_dependency_ratio double"
)
# Partition column of each partitioned table, which lets filtered reads use partition pruning.
PARTITION_COLUMNS = {PANEL: "year"}

INPUT_SCHEMAS = {
    **{feed.table: feed.schema for feed in FEEDS},
    EXPORT_FILES: (
        "file_id bigint, file_name string, feed string, release_date date, exported_at timestamp, "
        "content binary"
    ),
    TABLE_DUMPS: "dump_id bigint, file_name string, feed string, content binary",
    KNOWN_REGIONS: "region string, region_code string, country_code string",
    REVISIONS: (
        "revision_id bigint, published_at timestamp, received_at timestamp, year_text string, "
        "region_label string, thousands double, withdrawn boolean, note string"
    ),
    REQUESTS: "request_id bigint, requested_at timestamp, endpoint string, region_name string",
}
