"""Table specifications shared by ingest, silver, gold and the checks.

One specification per gold table drives the empty-table DDL, the narrowing
casts applied before a write and the constraint checks run after it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 19 named listing columns, in the order listing files carry them.
LISTING_FIELDS: list[tuple[str, T.DataType]] = [
    ("realSum", T.DoubleType()),
    ("room_type", T.StringType()),
    ("room_shared", T.BooleanType()),
    ("room_private", T.BooleanType()),
    ("person_capacity", T.DoubleType()),
    ("host_is_superhost", T.BooleanType()),
    ("multi", T.IntegerType()),
    ("biz", T.IntegerType()),
    ("cleanliness_rating", T.DoubleType()),
    ("guest_satisfaction_overall", T.DoubleType()),
    ("bedrooms", T.IntegerType()),
    ("dist", T.DoubleType()),
    ("metro_dist", T.DoubleType()),
    ("attr_index", T.DoubleType()),
    ("attr_index_norm", T.DoubleType()),
    ("rest_index", T.DoubleType()),
    ("rest_index_norm", T.DoubleType()),
    ("lng", T.DoubleType()),
    ("lat", T.DoubleType()),
]
LISTING_COLUMNS = [name for name, _ in LISTING_FIELDS]
LISTING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LISTING_FIELDS])

# Bronze: the stacked listing files with their day type.
BRONZE_SCHEMA = T.StructType(
    list(LISTING_SCHEMA.fields) + [T.StructField("day_type", T.StringType(), True)]
)

# Country metric names as used in the enriched listings and in gold.
METRICS = [
    "cost_of_living_index",
    "rent_index",
    "groceries_index",
    "restaurant_price_index",
    "happiness_score",
    "gdp_per_capita",
]
COST_METRICS = METRICS[:4]
WELLBEING_METRICS = METRICS[4:]

# Silver spells four metric names with capitals, as the warehouse loads read them.
SILVER_METRIC_NAMES = {
    "cost_of_living_index": "Cost_of_Living_Index",
    "rent_index": "Rent_Index",
    "groceries_index": "Groceries_Index",
    "restaurant_price_index": "Restaurant_Price_Index",
    "happiness_score": "happiness_score",
    "gdp_per_capita": "gdp_per_capita",
}
SILVER_FIELDS: list[tuple[str, T.DataType]] = (
    LISTING_FIELDS
    + [("day_type", T.StringType()), ("city", T.StringType()), ("country", T.StringType())]
    + [(SILVER_METRIC_NAMES[m], T.DoubleType()) for m in METRICS]
)
SILVER_COLUMNS = [name for name, _ in SILVER_FIELDS]
SILVER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SILVER_FIELDS])


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: list[Column]
    natural_key: list[str] = field(default_factory=list)
    foreign_keys: list[tuple[str, str]] = field(default_factory=list)  # (column, parent table)

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    def column(self, name: str) -> Column:
        return next(c for c in self.columns if c.name == name)


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


DIM_COUNTRY = TableSpec(
    "dim_country",
    [
        Column("country_key", T.IntegerType(), True),
        Column("country", T.StringType(), True, 100),
        Column("cost_of_living_index", _dec(6, 2)),
        Column("rent_index", _dec(6, 2)),
        Column("groceries_index", _dec(6, 2)),
        Column("restaurant_price_index", _dec(6, 2)),
        Column("happiness_score", _dec(5, 3)),
        Column("gdp_per_capita", _dec(6, 3)),
    ],
    natural_key=["country"],
)
DIM_CITY = TableSpec(
    "dim_city",
    [
        Column("city_key", T.IntegerType(), True),
        Column("city", T.StringType(), True, 100),
        Column("country_key", T.IntegerType(), True),
    ],
    natural_key=["city", "country_key"],
    foreign_keys=[("country_key", "dim_country")],
)
DIM_ROOM_TYPE = TableSpec(
    "dim_room_type",
    [
        Column("room_type_key", T.IntegerType(), True),
        Column("room_type", T.StringType(), True, 50),
        Column("room_shared", T.BooleanType(), True),
        Column("room_private", T.BooleanType(), True),
    ],
    natural_key=["room_type", "room_shared", "room_private"],
)
DIM_HOST = TableSpec(
    "dim_host",
    [
        Column("host_key", T.IntegerType(), True),
        Column("host_is_superhost", T.BooleanType(), True),
        Column("is_multi_listing", T.BooleanType(), True),
        Column("is_business_listing", T.BooleanType(), True),
    ],
    natural_key=["host_is_superhost", "is_multi_listing", "is_business_listing"],
)
DIM_DAY_TYPE = TableSpec(
    "dim_day_type",
    [
        Column("day_type_key", T.IntegerType(), True),
        Column("day_type", T.StringType(), True, 10),
    ],
    natural_key=["day_type"],
)
FACT_LISTINGS = TableSpec(
    "fact_listings",
    [
        Column("listing_key", T.LongType(), True),
        Column("city_key", T.IntegerType(), True),
        Column("room_type_key", T.IntegerType(), True),
        Column("host_key", T.IntegerType(), True),
        Column("day_type_key", T.IntegerType(), True),
        Column("price", _dec(10, 2), True),
        Column("person_capacity", _dec(4, 1)),
        Column("bedrooms", T.IntegerType()),
        Column("cleanliness_rating", _dec(4, 2)),
        Column("guest_satisfaction_overall", _dec(5, 2)),
        Column("dist", _dec(8, 4)),
        Column("metro_dist", _dec(8, 4)),
        Column("lat", _dec(9, 6)),
        Column("lng", _dec(9, 6)),
        Column("attr_index", _dec(10, 4)),
        Column("attr_index_norm", _dec(10, 4)),
        Column("rest_index", _dec(10, 4)),
        Column("rest_index_norm", _dec(10, 4)),
    ],
    foreign_keys=[
        ("city_key", "dim_city"),
        ("room_type_key", "dim_room_type"),
        ("host_key", "dim_host"),
        ("day_type_key", "dim_day_type"),
    ],
)

DIMENSIONS = [DIM_COUNTRY, DIM_CITY, DIM_ROOM_TYPE, DIM_HOST, DIM_DAY_TYPE]
GOLD_TABLES = DIMENSIONS + [FACT_LISTINGS]
GOLD_SPECS = {spec.name: spec for spec in GOLD_TABLES}

# Fact measure name -> silver column it is narrowed from.
FACT_MEASURE_SOURCES = {
    "price": "realSum",
    "person_capacity": "person_capacity",
    "bedrooms": "bedrooms",
    "cleanliness_rating": "cleanliness_rating",
    "guest_satisfaction_overall": "guest_satisfaction_overall",
    "dist": "dist",
    "metro_dist": "metro_dist",
    "lat": "lat",
    "lng": "lng",
    "attr_index": "attr_index",
    "attr_index_norm": "attr_index_norm",
    "rest_index": "rest_index",
    "rest_index_norm": "rest_index_norm",
}
