"""Declared schemas of the catalog, the raw rating lines and the documents."""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
STR = T.StringType()
DBL = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


USERS = _schema(("userid", LONG), ("name", STR))
MOVIES = _schema(("movieid", LONG), ("title", STR))
TAGINFO = _schema(("tagid", LONG), ("content", STR))
GENRES = _schema(("genreid", LONG), ("name", STR))
RATINGS = _schema(("userid", LONG), ("movieid", LONG), ("rating", DBL), ("timestamp", LONG))
TAGS = _schema(("userid", LONG), ("movieid", LONG), ("tagid", LONG), ("timestamp", LONG))
HASAGENRE = _schema(("movieid", LONG), ("genreid", LONG))

RATING_LINES = _schema(("file_name", STR), ("line_no", LONG), ("line", STR))

BUSINESSES = _schema(
    ("business_id", LONG),
    ("name", STR),
    ("full_address", STR),
    ("city", STR),
    ("state", STR),
    ("latitude", DBL),
    ("longitude", DBL),
    ("categories", T.ArrayType(STR, True)),
)

SEARCH_REQUESTS = _schema(
    ("request_id", LONG),
    ("kind", STR),
    ("city", STR),
    ("latitude", DBL),
    ("longitude", DBL),
    ("max_miles", DBL),
    ("categories", T.ArrayType(STR, True)),
)

# Parsed rating lines: position in the delivery plus the four parsed fields.
PARSED_LINES = _schema(
    ("file_name", STR),
    ("line_no", LONG),
    ("userid", LONG),
    ("movieid", LONG),
    ("rating", DBL),
    ("timestamp", LONG),
)

CATALOG = {
    "users": USERS,
    "movies": MOVIES,
    "taginfo": TAGINFO,
    "genres": GENRES,
    "ratings": RATINGS,
    "tags": TAGS,
    "hasagenre": HASAGENRE,
}

ALL_TABLES = {
    **CATALOG,
    "rating_lines": RATING_LINES,
    "businesses": BUSINESSES,
    "search_requests": SEARCH_REQUESTS,
}

# Declared primary keys of the catalog tables.
PRIMARY_KEYS = {
    "users": ["userid"],
    "movies": ["movieid"],
    "taginfo": ["tagid"],
    "genres": ["genreid"],
    "ratings": ["userid", "movieid"],
    "tags": ["userid", "movieid", "tagid"],
    "hasagenre": ["movieid", "genreid"],
}

# Declared foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("ratings", "userid", "users", "userid"),
    ("ratings", "movieid", "movies", "movieid"),
    ("tags", "userid", "users", "userid"),
    ("tags", "movieid", "movies", "movieid"),
    ("tags", "tagid", "taginfo", "tagid"),
    ("hasagenre", "movieid", "movies", "movieid"),
    ("hasagenre", "genreid", "genres", "genreid"),
]

# Declared character widths: (table, text column, id column, width).
TEXT_WIDTHS = [
    ("users", "name", "userid", 20),
    ("genres", "name", "genreid", 20),
    ("taginfo", "content", "tagid", 255),
]

# Load order: every parent before its children.
LOAD_ORDER = ["users", "movies", "taginfo", "genres", "ratings", "tags", "hasagenre"]
