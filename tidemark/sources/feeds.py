"""Feed configuration: where a feed lands, where it is published and which columns it declares.

A feed's ``cols`` setting is a JSON object from column name to declared type, whose key order is
the column order. Declared types map to Spark types; anything else is rejected.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared column types a feed may use, and the Spark type each one reads as.
DECLARED_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "date": T.DateType()}

DECLARED_COLUMNS_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("declared_name", T.StringType()),
            T.StructField("declared_type", T.StringType()),
        ]
    )
)


def parse_declared_columns_text(text: str | None) -> list[tuple[int, str, str]] | None:
    """Ordered ``(position, name, type)`` triples of a ``cols`` JSON object, repeats kept.

    Returns None unless the text is one JSON object whose values are all strings.
    """
    if text is None:
        return None
    try:
        pairs = json.loads(text, object_pairs_hook=tuple)  # an array gives a list
    except (ValueError, TypeError):
        return None
    if not isinstance(pairs, tuple) or not all(isinstance(value, str) for _, value in pairs):
        return None
    return [(i + 1, k, v) for i, (k, v) in enumerate(pairs)]


@F.pandas_udf(DECLARED_COLUMNS_TYPE)
def declared_columns(cols: pd.Series) -> pd.Series:
    """Spark column: the ordered declared columns of each feed, NULL when ``cols`` is malformed."""

    def one(text):
        parsed = parse_declared_columns_text(text)
        if parsed is None:
            return None
        return [{"position": p, "declared_name": n, "declared_type": t} for p, n, t in parsed]

    return cols.map(one)


def normalize_name(name: str) -> str:
    """Column name as stored: every space removed and every '.' turned into '_', case kept."""
    return name.replace(" ", "").replace(".", "_")


def normalized_name_col(name: Column) -> Column:
    """Column-expression form of :func:`normalize_name`."""
    return F.replace(F.replace(name, F.lit(" "), F.lit("")), F.lit("."), F.lit("_"))


def format_event_type(feed_name: Column, correlation_id: Column) -> Column:
    """The type of the event that a feed's rejected delivery raises."""
    subject = F.when(feed_name == "companies", "REGISTER").otherwise(F.coalesce(correlation_id, F.lit("unknown feed")))
    return F.concat(subject, F.lit(" incorrect file format"))


@dataclass(frozen=True)
class Feed:
    """One configured feed of dated snapshot deliveries."""

    name: str
    correlation_id: str
    data_product: str
    file_prefix: str
    source_prefix: str
    destination_prefix: str
    db_name: str
    table_name: str
    partition_column: str
    columns: tuple[tuple[str, str], ...]
    pii: bool = False  # whether its files are tagged as holding personal data

    @staticmethod
    def from_row(row) -> "Feed":
        parsed = parse_declared_columns_text(row["cols"])
        if parsed is None:
            raise ValueError(f"feed {row['feed_name']}: cols is not a JSON object of type names")
        return Feed(
            name=row["feed_name"],
            correlation_id=row["Correlation_Id"],
            data_product=row["DataProduct"],
            file_prefix=row["filename"],
            source_prefix=row["source_prefix"],
            destination_prefix=row["destination_prefix"],
            db_name=row["db_name"],
            table_name=row["table_name"],
            partition_column=row["partitioning_column"],
            columns=tuple((n, t) for _, n, t in parsed),
            pii=bool(row.asDict().get("pii")),
        )

    @property
    def declared_schema(self) -> T.StructType:
        """The CSV schema: declared names and types, all nullable. Unknown types are rejected."""
        fields = []
        for name, kind in self.columns:
            if kind not in DECLARED_TYPES:
                raise ValueError(f"feed {self.name}: column {name} has unsupported type {kind!r}")
            fields.append(T.StructField(name, DECLARED_TYPES[kind], True))
        return T.StructType(fields)

    @property
    def stored_columns(self) -> list[str]:
        """Declared names as stored, in declared order; collisions are an error."""
        names = [normalize_name(n) for n, _ in self.columns]
        if len(set(names)) != len(names):
            raise ValueError(f"feed {self.name}: column names collide once normalized")
        if self.partition_column in names:
            raise ValueError(f"feed {self.name}: a column is named like the partition column")
        return names

    @property
    def qualified_table(self) -> str:
        return f"`{self.db_name}`.`{self.table_name}`"


def load_feed(feed_config: DataFrame, feed_name: str) -> Feed:
    """The settings of one feed. Reads a single configuration row."""
    rows = feed_config.where(F.col("feed_name") == feed_name).limit(2).collect()
    if len(rows) != 1:
        raise KeyError(f"feed {feed_name!r} is configured {len(rows)} times")
    return Feed.from_row(rows[0])
