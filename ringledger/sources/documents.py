"""The document collection as JSON documents read with an explicit schema.

Documents are read as VARIANT values, which keep the JSON type of each field: a missing field, an explicit
null or a value of the wrong JSON type (a number where text belongs) is NULL, and unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringledger.schemas import DOCUMENT_SCHEMA, DOCUMENT_COLUMNS


def _typed(field: T.StructField) -> Column:
    """A field of the document in the schema's type, if it has the JSON type that belongs to it."""
    path = f"$['{field.name}']"
    kind = F.schema_of_variant(F.try_variant_get("document", path, "variant"))
    whole = isinstance(field.dataType, T.IntegralType)
    value = F.try_variant_get("document", path, "bigint" if whole else "string").try_cast(field.dataType)
    return F.when(kind == ("BIGINT" if whole else "STRING"), value)


def read_collection(spark: SparkSession, path: str, fields: list[str] | None = None, fmt: str = "json",
                    options: dict | None = None) -> DataFrame:
    """Read the collection with the document schema and keep only ``fields``.

    ``fmt="mongodb"`` reads a live collection through the MongoDB connector (``options`` naming the
    connection, database and collection); the default reads exported JSON documents at ``path``.
    """
    fields = fields or DOCUMENT_COLUMNS
    unknown = [f for f in fields if f not in DOCUMENT_COLUMNS]
    if unknown:
        raise ValueError(f"unknown document fields: {unknown}")
    if fmt == "json":
        documents = spark.read.option("singleVariantColumn", "document").json(path)
        return documents.select(*[_typed(DOCUMENT_SCHEMA[f]).alias(f) for f in fields])
    else:
        df = spark.read.format(fmt).schema(DOCUMENT_SCHEMA).options(**(options or {})).load()
    return df.select(*fields)
