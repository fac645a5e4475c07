"""Schemas and fixed choices of the title catalog.

Every table is read with a declared schema. The spec collects the catalog's
cleaning choices (fill labels, the repair rule, how each list column is split)
so that the operators themselves stay generic.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

RAW_TITLE_COLUMNS = [
    "show_id", "type", "title", "director", "cast", "country",
    "date_added", "release_year", "rating", "duration", "listed_in", "description",
]

RAW_TITLES_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType() if c == "release_year" else T.StringType()) for c in RAW_TITLE_COLUMNS]
)

CLEAN_TITLES_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.DateType() if f.name == "date_added" else f.dataType)
        for f in RAW_TITLES_SCHEMA.fields
    ]
)

IMAGE_COLUMNS = RAW_TITLE_COLUMNS[1:]

TITLE_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("show_id", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
    + [f for f in RAW_TITLES_SCHEMA.fields if f.name != "show_id"]
)

FILTER_SELECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("selection_id", T.LongType()),
        T.StructField("attribute", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("made_at", T.TimestampType()),
    ]
)

LANDING_FILES_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

LANDING_TEXTS_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

SOURCE_SCHEMAS = {
    "landing_texts": LANDING_TEXTS_SCHEMA,
    "raw_titles": RAW_TITLES_SCHEMA,
    "title_updates": TITLE_UPDATES_SCHEMA,
    "filter_selections": FILTER_SELECTIONS_SCHEMA,
    "landing_files": LANDING_FILES_SCHEMA,
}

FACT_TITLES_SCHEMA = T.StructType(
    [
        T.StructField("show_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_year", T.IntegerType()),
        T.StructField("duration", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("TypeKey", T.IntegerType()),
        T.StructField("RatingKey", T.IntegerType()),
        T.StructField("DateKey", T.IntegerType()),
    ]
)

DIM_TYPE_SCHEMA = T.StructType([T.StructField("TypeKey", T.IntegerType()), T.StructField("type", T.StringType())])
DIM_RATING_SCHEMA = T.StructType(
    [T.StructField("RatingKey", T.IntegerType()), T.StructField("rating", T.StringType())]
)
DIM_DATE_SCHEMA = T.StructType(
    [
        T.StructField("Date", T.DateType()),
        T.StructField("DateKey", T.IntegerType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Quarter", T.StringType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("Month_Name", T.StringType()),
        T.StructField("Week", T.IntegerType()),
        T.StructField("Day", T.IntegerType()),
        T.StructField("Day_Name", T.StringType()),
        T.StructField("Day_of_Week", T.IntegerType()),
        T.StructField("Is_Weekend", T.BooleanType()),
    ]
)


def _bridge_schema(name: str) -> T.StructType:
    return T.StructType([T.StructField("show_id", T.StringType()), T.StructField(name, T.StringType())])


# The eight star tables, in the order they are written and reported.
STAR_SCHEMAS: dict[str, T.StructType] = {
    "fact_titles": FACT_TITLES_SCHEMA,
    "dim_type": DIM_TYPE_SCHEMA,
    "dim_rating": DIM_RATING_SCHEMA,
    "dim_date": DIM_DATE_SCHEMA,
    "bridge_genre": _bridge_schema("Genre"),
    "bridge_country": _bridge_schema("Country"),
    "bridge_director": _bridge_schema("Director"),
    "bridge_actor": _bridge_schema("Actor"),
}
STAR_TABLES = list(STAR_SCHEMAS)

# Name of the source catalog among the nine datasets a validation needs (it and the star).
SOURCE_DATASET = "catalog"

# File names a complete load of the landing folder holds.
LANDING_FILE_NAMES = [
    "catalog.csv", "fact_titles.csv", "dim_type.csv", "dim_rating.csv", "dim_date.csv",
    "bridge_genre.csv", "bridge_country.csv", "bridge_director.csv", "bridge_actor.csv",
]


@dataclass(frozen=True)
class BridgeSpec:
    """How one multi-valued text column becomes bridge rows."""

    source: str
    name: str
    separator: str
    strip: bool
    drop_empty: bool


@dataclass(frozen=True)
class CatalogSpec:
    """The title catalog's cleaning and modelling choices."""

    key: str = "show_id"
    fill_labels: dict[str, str] = field(
        default_factory=lambda: {
            "director": "Unknown",
            "country": "Unknown",
            "cast": "Not specified",
            "rating": "Not specified",
            "duration": "Not specified",
        }
    )
    date_column: str = "date_added"
    # A rating containing this text (case-sensitive) is really a duration.
    misplaced_pattern: str = "min"
    misplaced_source: str = "rating"
    misplaced_target: str = "duration"
    misplaced_filler: str = "Not specified"
    bridges: tuple[BridgeSpec, ...] = (
        BridgeSpec("listed_in", "Genre", ", ", strip=False, drop_empty=False),
        BridgeSpec("country", "Country", ",", strip=True, drop_empty=False),
        BridgeSpec("director", "Director", ",", strip=True, drop_empty=True),
        BridgeSpec("cast", "Actor", ",", strip=True, drop_empty=True),
    )

    def bridge(self, name: str) -> BridgeSpec:
        for b in self.bridges:
            if b.name == name:
                return b
        raise KeyError(name)


TITLE_CATALOG = CatalogSpec()

BRIDGE_TABLE_OF = {
    "Genre": "bridge_genre",
    "Country": "bridge_country",
    "Director": "bridge_director",
    "Actor": "bridge_actor",
}
