"""Small input tables for tests. All names, figures and malformed lines are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from labourtide.sources.schemas import (
    AGE,
    EXPORT_FILES,
    FEEDS,
    INPUT_SCHEMAS,
    KNOWN_REGIONS,
    REQUESTS,
    REVISIONS,
    SECTOR,
    TABLE_DUMPS,
    TOTAL,
)

UNIT = "Thousands of people"
MANUFACTURING = "BRANCH 3 \x96 MANUFACTURING OF GOODS"
HEALTH = "Branch 16 - Health and care services"
NEW_YEAR = datetime(2026, 1, 1, tzinfo=timezone.utc)
YEARS = range(2013, 2026)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def add_file(input_dir, table, rows):
    """Append rows to a table as a new Parquet file, simulating an incremental load."""
    fields = (column.split() for column in INPUT_SCHEMAS[table].split(", "))
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
    path = Path(input_dir, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        path / f"part-{len(list(path.iterdir())):03}.parquet",
    )


def write_tables(input_dir, tables):
    """Write every input table and return the directory path. Tables missing from ``tables`` are written empty."""
    for table in INPUT_SCHEMAS:
        add_file(input_dir, table, tables.get(table, []))
    return str(input_dir)


def _year_text(year):
    return None if year is None else str(year)


def total(year, region_label, thousands):
    return UNIT, _year_text(year), region_label, "In work", thousands, None, None


def sector(year, region_label, sector_label, thousands):
    return (
        UNIT,
        _year_text(year),
        region_label,
        "In work",
        sector_label,
        thousands,
        None,
        None,
    )


def age(year, region_label, age_label, thousands):
    return UNIT, _year_text(year), region_label, age_label, thousands, None, None


def make_revision(
    revision_id,
    offset_hours,
    year,
    region_label,
    thousands,
    withdrawn=False,
    delay=timedelta(minutes=5),
):
    published_at = NEW_YEAR + timedelta(hours=offset_hours)
    return (
        revision_id,
        published_at,
        published_at + delay,
        _year_text(year),
        region_label,
        thousands,
        withdrawn,
        None,
    )


class FeedRows:
    """Row builder for the raw total, sector and age tables."""

    def __init__(self):
        self.total, self.sector, self.age = [], [], []

    def add(
        self, region_label, totals, manufacturing=20.0, healthcare=10.0, older=40.0
    ):
        """Add a region's total, sector and age rows for each year in ``totals``."""
        for year, thousands in totals.items():
            self.total.append(total(year, region_label, thousands))
            self.sector += [
                sector(year, region_label, MANUFACTURING, manufacturing),
                sector(year, region_label, HEALTH, healthcare),
            ]
            age_bands = {
                "Under 15 years": 30.0,
                "15 to 24 years": 50.0,
                "25 to 34 years": 80.0,
            }
            self.age += [
                age(year, region_label, *band)
                for band in {**age_bands, "65 years and older": older}.items()
            ]
        return self

    def tables(self):
        return {TOTAL.table: self.total, SECTOR.table: self.sector, AGE.table: self.age}


def csv_line(row):
    """Serialise a raw row in the statistics office's CSV format: strings quoted, numbers unquoted and nulls empty."""
    quoted = (
        '"' + field.replace('"', '""') + '"' if isinstance(field, str) else field
        for field in row
    )
    return ",".join("" if field is None else str(field) for field in quoted)


def export_content(lines, line_terminator="\n", ends_last_line=True):
    """Build a Latin-1 export from data lines. The preamble has a year in the same column as a data line."""
    preamble = [
        '"Table service"',
        '"Übersicht"',
        "",
        '"Latest year","2024"',
        *['"Remark"'] * 4,
        "",
    ]
    all_lines = [
        *preamble,
        '"Values","Year","Region"',
        *lines,
        "",
        '"(x)","withheld, too few answers"',
    ]
    return (line_terminator.join(all_lines) + line_terminator * ends_last_line).encode(
        "latin-1"
    )


def release_files(month, feed_rows):
    """Build a monthly release with one export file per feed in ``feed_rows``."""
    contents = [
        export_content(map(csv_line, raw_rows))
        for raw_rows in feed_rows.tables().values()
    ]
    return [
        (
            month * 10 + index,
            f"{feed.name}.csv",
            feed.name,
            date(2026, month, 1),
            NEW_YEAR,
            contents[index],
        )
        for index, feed in enumerate(FEEDS)
    ]


def _edge_case_feeds():
    rng = random.Random(7)
    rows = FeedRows()
    for region_index in range(12):
        baseline, growth_rate = rng.uniform(80, 400), rng.uniform(-0.01, 0.02)
        totals = {
            year: round(
                baseline
                * (
                    1
                    + growth_rate * (year - 2013)
                    - 0.03 * (year == 2020)
                    + rng.gauss(0, 0.004)
                ),
                1,
            )
            for year in YEARS
        }
        sector_totals = (round(baseline * rng.uniform(0.05, 0.25), 1) for _ in range(2))
        rows.add(
            f"Plain {region_index} <P{region_index}>",
            totals,
            *sector_totals,
            round(rng.uniform(25, 80), 1),
        )

    key_year_totals = {2019: 160.0, 2020: 150.0, 2023: 155.0}
    for label in (
        "Twin <T1>",
        "TWIN <T2>",
        "  Padded   <T3>",
        "Tabbed\t<T4>",
        "Unbroken\xa0<T5>",
        " <T6>",
        None,
    ):
        rows.add(label, key_year_totals, manufacturing=23.0)
    for label in (
        "No code",
        'Łęż, "Old Shore"<T7>',
        "Long " * 200 + "<T8>",
        "Ａ wide <T9>",
        "\U0001d400 bold <",
    ):
        rows.add(
            label,
            {**key_year_totals, 2021: 150.0, 2022: 160.0, 2024: 90.0},
            manufacturing=0.2,
        )
    rows.add(
        "Ombrevia <C0>", {2019: 800.0, 2020: 760.0, 2023: 900.0}, manufacturing=0.5
    )
    rows.add("Flat <F>", dict.fromkeys(YEARS, 64.1))
    rows.add("Single <S1>", {2016: 50.0}).add("Pair <S2>", {2013: 50.0, 2015: 40.0})
    rows.add("Zero <Z>", {2019: 0.0, 2020: 0.0, 2023: 0.0}).add(
        "Minus <M>", {2019: -8.0, 2020: -8.01, 2023: 5.0}
    )
    rows.add(
        "Blank <B>",
        {2019: None, 2020: 10.0, 2023: None},
        manufacturing=None,
        older=None,
    )
    rows.add(
        "Wild <W>",
        {
            2013: float("nan"),
            2014: float("inf"),
            2015: 1e300,
            2016: 0.0005,
            2017: 0.0015,
        },
    )
    rows.add(
        "Years <Y>",
        dict.fromkeys(
            [" 2019", "2020\t", "+2023", "02021", "2012", "2026", "-5"], 70.0
        ),
    )
    rows.add(
        "Years <Y>",
        dict.fromkeys(
            [None, "", "2019p", "2019.0", "All years", "\x012019", "9" * 12], 99.0
        ),
    )
    for label in (
        "Alder <R1>",
        "Birch <R1>",
        "Birch <R2>",
        "Cedar <R2>",
        "Cedar <R3>",
        "Aspen <R3>",
        "Elm <>",
    ):
        rows.add(label, {2018: 30.0})

    rows.total += [
        total(2019, "Plain 0 <P0>", 1.0),
        total(2019, "Plain 0 <P0>", None),
        *rows.total[20:23] * 2,
    ]
    rows.total += [total(2019, "Total only <O1>", 5.0), total(2022, "Others <O2>", 5.0)]
    rows.sector += [
        sector(2019, "Sector only <O3>", HEALTH, 1.0),
        sector(2022, "Others <O2>", "Farms", 1.0),
    ]
    for label in (
        "Manufacture of metal wares",
        "HEALTH DEVICE MANUFACTURING",
        "",
        None,
        "Not stated",
    ):
        rows.sector.append(sector(2019, "Plain 1 <P1>", label, 1.5))
    rows.age += [
        age(2019, "Age only <O4>", "65+", 1.0),
        age(2022, "Others <O2>", "65 years and older", 1.0),
    ]
    for label in ("55 to 65 years", "UNDER 15 YEARS", "65 years and older ", "", None):
        rows.age.append(age(2019, "Plain 2 <P2>", label, 2.5))
    return rows


def _edge_case_exports():
    valid_totals = {2018: 99.0, 2019: 100.0, 2020: 95.0, 2023: 101.0}
    files = [
        *release_files(1, FeedRows().add("Dörf <E1>", {2019: 100.0, 2020: None})),
        *release_files(
            2,
            FeedRows()
            .add("Dörf <E1>", valid_totals)
            .add('Quay, "Old" <E2>', valid_totals),
        ),
        *release_files(
            3,
            FeedRows()
            .add("Dörf <E1>", {**valid_totals, 2023: 102.5})
            .add("Late <E3>", {2023: 7.0}),
        ),
        *release_files(4, FeedRows().add("Dörf <E1>", valid_totals))[:2],
        *release_files(
            5,
            FeedRows().add("Dörf <E1>", {**valid_totals, 2024: 103.0}, healthcare=None),
        ),
    ]
    malformed_lines = [
        '"u","2019","Cut <E4>"',
        '"u"," 2019","Padded year <E4>","In work",1.0,,',
        '"u","2012","Early <E4>","In work",1.0,,',
        "",
        " ",
        '"","2020","","In work","-","a ""quoted"", note\x85",',
        '"u",2021, Spaced <E4> ,"In work","(x)",,,,extra',
        '"u","2022","Cut <E4>","In work",NaN,,',
        *['"u","2023","Cut <E4>","In work",-.5,,'] * 2,
    ]
    extra_files = [
        (90, "total", export_content(malformed_lines, "\r\n", ends_last_line=False)),
        (91, "total", b""),
        (92, "age", b'"only"\n"two","2019"\n'),
        (93, "wages", export_content(malformed_lines)),
    ]
    files += [
        (file_id, "extra.csv", feed, date(2026, 5, 1), NEW_YEAR, content)
        for file_id, feed, content in extra_files
    ]
    return [*files, files[3], files[-4], files[-4]]


def _edge_case_dumps():
    rows = FeedRows().add('Łęż, "Old" <D1>', {2019: 1.5, "2019p": None, None: -2.0})
    texts = [
        "\n".join(["header", *map(csv_line, raw_rows)])
        for raw_rows in rows.tables().values()
    ]
    files = [
        *zip(("total", "sector", "age"), texts),
        ("total", "header only\n"),
        ("wages", texts[0]),
    ]
    files.append(
        ("age", "header\r\n\r\n  \r\nu, 2020,  Spaced ,65+, 1.0,#note,\r\n#u,2021\r\n")
    )
    return [
        (file_id, "dump.csv", feed, text.encode())
        for file_id, (feed, text) in enumerate(files)
    ]


def edge_case_revisions():
    """Return revisions covering timestamp ties, duplicates, late arrivals, withdrawals, inserts and invalid keys."""
    rows = [
        make_revision(1, 30, 2023, "Plain 0 <P0>", 500.0),
        make_revision(2, 10, 2023, "Plain 0 <P0>", 400.0, delay=timedelta(days=30)),
        make_revision(4, 5, 2019, "Plain 1 <P1>", 0.1, delay=timedelta(hours=24)),
        make_revision(
            3,
            5,
            " 2019",
            " Plain 1<other>",
            300.0,
            delay=timedelta(hours=24, microseconds=1),
        ),
        make_revision(5, 7, 2020, "Plain 2 <P2>", None, withdrawn=True),
        make_revision(6, 6, 2020, "Plain 2 <P2>", 250.0),
        make_revision(7, 8, 2019, "Plain 3 <P3>", 9.0, withdrawn=True),
        make_revision(8, 9, 2019, "Plain 3 <P3>", 260.0),
        make_revision(9, 23.99, 2016, "Single <S1>", None, withdrawn=True),
        make_revision(10, 24, 2015, "Pair <S2>", None, withdrawn=True),
        make_revision(11, 48, 2019, "Brand new <N>", 10.0),
        make_revision(12, 48, 2020, "Brand new <N>", 11.0),
        make_revision(13, 50, 2023, "Plain 4 <P4>", None),
        make_revision(14, 50, 2022, "Plain 4 <P4>", -1.0),
        make_revision(15, 51, "2019p", "Plain 5 <P5>", 1.0),
        make_revision(16, 51, 2012, "Plain 5 <P5>", 1.0),
        make_revision(17, 51, 2019, None, 1.0),
        make_revision(18, 52, 2024, "Twin <T1>", 170.0),
    ]
    return [*rows, rows[1], rows[2], rows[14]]


def edge_case_tables():
    """Return rows for every input table, including nulls, duplicates, ties and malformed text."""
    known_regions = [
        *(f"Plain {region_index}" for region_index in range(11)),
        "Twin",
        "TWIN",
        "Ombrevia",
        "Blank",
        "Silent",
    ]
    country_by_region = {"Blank": "XC", "Silent": "XD", "Twin": "XB", "TWIN": "XB"}
    requested_regions = [
        "twin",
        "TWIN",
        "ombrevia",
        " Flat",
        "Fla%",
        None,
        "",
        'ŁĘŻ, "OLD SHORE"',
        "Single",
        "Blank",
    ]
    requests = [
        (endpoint, name)
        for endpoint in ("forecast", "recovery", "regions", "Recovery")
        for name in requested_regions
    ]
    return {
        **_edge_case_feeds().tables(),
        EXPORT_FILES: _edge_case_exports(),
        TABLE_DUMPS: _edge_case_dumps(),
        KNOWN_REGIONS: [
            (name, "code", country_by_region.get(name, "XA")) for name in known_regions
        ],
        REVISIONS: edge_case_revisions(),
        REQUESTS: [
            (request_id, NEW_YEAR - timedelta(days=request_id), *request)
            for request_id, request in enumerate(requests)
        ],
    }
