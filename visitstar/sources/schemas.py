"""Declared schemas of the raw sources and specs of the seven warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 28 columns of an arrival extract in file order, with the types the
# extract format stores (every number is a double).
ARRIVAL_COLUMNS: list[tuple[str, T.DataType]] = [
    ("cicid", T.DoubleType()),
    ("i94yr", T.DoubleType()),
    ("i94mon", T.DoubleType()),
    ("i94cit", T.DoubleType()),
    ("i94res", T.DoubleType()),
    ("i94port", T.StringType()),
    ("arrdate", T.DoubleType()),
    ("i94mode", T.DoubleType()),
    ("i94addr", T.StringType()),
    ("depdate", T.DoubleType()),
    ("i94bir", T.DoubleType()),
    ("i94visa", T.DoubleType()),
    ("count", T.DoubleType()),
    ("dtadfile", T.StringType()),
    ("visapost", T.StringType()),
    ("occup", T.StringType()),
    ("entdepa", T.StringType()),
    ("entdepd", T.StringType()),
    ("entdepu", T.StringType()),
    ("matflag", T.StringType()),
    ("biryear", T.DoubleType()),
    ("dtaddto", T.StringType()),
    ("gender", T.StringType()),
    ("insnum", T.StringType()),
    ("airline", T.StringType()),
    ("admnum", T.DoubleType()),
    ("fltno", T.StringType()),
    ("visatype", T.StringType()),
]
ARRIVAL_NAMES = [name for name, _ in ARRIVAL_COLUMNS]
ARRIVALS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ARRIVAL_COLUMNS])

# Columns a fact row needs, in the order the fact load names them.  A record
# missing any of them is incomplete (NaN counts as present).
FACT_REQUIRED = [
    "cicid", "visatype", "i94res", "i94port", "arrdate", "i94mode", "i94addr",
    "depdate", "i94bir", "count", "biryear", "gender", "airline", "fltno",
]

# Text sources as read from CSV: every column a string, names from the header.
TEMPERATURE_COLUMNS = ["dt", "AverageTemperature", "AverageTemperatureUncertainty",
                       "City", "Country", "Latitude", "Longitude"]
DEMOGRAPHIC_COLUMNS = ["city", "state", "median_age", "male_population", "female_population",
                       "total_population", "number_of_veterans", "foreign_born",
                       "average_household_size", "state_code", "race", "count"]
DEMOGRAPHIC_MEASURES = ["median_age", "male_population", "female_population", "total_population",
                        "number_of_veterans", "foreign_born", "average_household_size", "count"]
DEMOGRAPHIC_KEY = ["city", "state", "state_code", "race"]
AIRPORT_COLUMNS = ["ident", "type", "name", "elevation_ft", "continent", "iso_country",
                   "iso_region", "municipality", "gps_code", "iata_code", "local_code",
                   "coordinates"]

# Header names of the original CSV files, mapped to the column names used here.
DEMOGRAPHIC_HEADER_NAMES = {
    "City": "city", "State": "state", "Median Age": "median_age",
    "Male Population": "male_population", "Female Population": "female_population",
    "Total Population": "total_population", "Number of Veterans": "number_of_veterans",
    "Foreign-born": "foreign_born", "Average Household Size": "average_household_size",
    "State Code": "state_code", "Race": "race", "Count": "count",
}

# Declared target types of the text sources, used by conform checks.
DECLARED_TEXT_TYPES: dict[str, list[tuple[str, str]]] = {
    "city_temperatures": [("dt", "date"), ("AverageTemperature", "decimal"),
                          ("AverageTemperatureUncertainty", "decimal")],
    "city_demographics": [("median_age", "decimal"), ("male_population", "int"),
                          ("female_population", "int"), ("total_population", "int"),
                          ("number_of_veterans", "int"), ("foreign_born", "int"),
                          ("average_household_size", "decimal"), ("count", "int")],
    "airport_codes": [("elevation_ft", "int")],
    "country_codes": [("code", "int")],
    "travel_modes": [("mode_id", "int")],
}

# Natural key of each raw source.
SOURCE_KEYS: dict[str, list[str]] = {
    "arrivals": ["cicid"],
    "city_temperatures": ["dt", "City", "Country"],
    "city_demographics": ["city", "state", "state_code", "race"],
    "airport_codes": ["ident"],
    "country_codes": ["code"],
    "travel_modes": ["mode_id"],
    "port_codes": ["code"],
}

RAW_TABLES = ["arrivals", "city_temperatures", "city_demographics", "airport_codes",
              "country_codes", "travel_modes", "port_codes", "label_lines"]


@dataclass(frozen=True)
class TableSpec:
    """A stored warehouse table: its key and partition columns."""

    name: str
    key: list[str]
    partition_by: list[str] = field(default_factory=list)
    not_null: list[str] = field(default_factory=list)


FACT = TableSpec("fact_usa_immigration", ["cic_id"], ["arr_year", "arr_month"])
DEMOGRAPHICS = TableSpec("lu_usa_demographics", ["id"], [],
                         ["id", "city", "state", "state_cd", "race"])
CALENDAR = TableSpec("lu_arrival_calendar", ["arr_dt_cd"], ["arr_year", "arr_month"])
COUNTRY = TableSpec("lu_country", ["country_cd"])
VISA = TableSpec("lu_visa", ["visa_type_id"], [], ["visa_type_id", "visa_type"])
PORT = TableSpec("lu_port", ["iata_cd"])
TRAVEL_MODE = TableSpec("lu_travel_mode", ["mode_id"])
# Complete arrival records as delivered, kept by extract month so that a month can be corrected.
DELIVERED = TableSpec("delivered_arrivals", ["cicid"], ["extract_year", "extract_month"])

WAREHOUSE_TABLES = [FACT, DEMOGRAPHICS, CALENDAR, COUNTRY, VISA, PORT, TRAVEL_MODE]
