"""Reading RECORD messages with Spark's XML support instead of a per-row Python parser.

``from_xml`` gives an empty element as ``''`` and a missing one as NULL when fields are read as
strings, which is exactly the distinction the archive keys need. It does not check the root tag or
reject trailing text, so a structural check on the message text is added.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringledger.functions.text import strict_long

CORRUPT = "_corrupt_record"
_XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
                "ignoreSurroundingSpaces": "false"}
# Comments, character data sections and processing instructions may hold anything that looks like a tag.
_ASIDES = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>"
# RECORD is the outermost element, with nothing but blanks around it.
_RECORD_SHAPE = r"(?s)^\s*<RECORD(\s[^>]*)?>.*</RECORD\s*>\s*\z"
# Another element begins after RECORD has ended: the text has several roots.
_SECOND_ROOT = r"</RECORD\s*>[^<]*<[^/]"


def record_schema(elements: list[str]) -> T.StructType:
    fields = [T.StructField(name, T.StringType()) for name in elements]
    return T.StructType(fields + [T.StructField(CORRUPT, T.StringType())])


def parse_record(text: Column, elements: list[str]) -> Column:
    """Struct of the named child elements of RECORD as text, plus ``_corrupt_record``."""
    return F.from_xml(text, record_schema(elements), _XML_OPTIONS)


def well_formed_record(text: Column, parsed: Column) -> Column:
    """True when the text is one well-formed RECORD document; false for an absent text."""
    plain = F.when(text.rlike(r"<[!?]"), F.regexp_replace(text, _ASIDES, "")).otherwise(text)
    well_formed = plain.rlike(_RECORD_SHAPE) & ~plain.rlike(_SECOND_ROOT) & parsed[CORRUPT].isNull()
    return F.coalesce(well_formed, F.lit(False))


def element_id(parsed: Column, element: str) -> Column:
    """An element's text as bigint: empty gives 0, a non-integer gives NULL."""
    value = parsed[element]
    return F.when(value == "", F.lit(0).cast("bigint")).otherwise(strict_long(value))


def text_or_null(parsed: Column, element: str) -> Column:
    """An element's text, NULL when it is empty or absent."""
    value = parsed[element]
    return F.when(value != "", value)


def escape_text(c: Column) -> Column:
    """Text escaped for an XML element: & < > become entities."""
    return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
                     F.lit(">"), F.lit("&gt;"))


def record_text(children: list[tuple[str, Column]]) -> Column:
    """One ``<RECORD>`` element with the given children in order; NULL or '' is an empty element."""
    parts = []
    for name, value in children:
        parts.append(F.when(value.isNull() | (value == ""), F.lit(f"<{name} />"))
                     .otherwise(F.concat(F.lit(f"<{name}>"), escape_text(value), F.lit(f"</{name}>"))))
    return F.concat(F.lit("<RECORD>"), *parts, F.lit("</RECORD>"))
