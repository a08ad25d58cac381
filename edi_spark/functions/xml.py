"""XML document helpers: root element, well-formedness and the one parse."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from edi_spark import schemas

# Skip a byte-order mark, white space, the declaration, processing
# instructions, comments and a doctype, then capture the root element name.
_ROOT = (
    r"(?s)^\x{FEFF}?(?:[ \t\r\n]+|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>\[]*(?:\[.*?\])?[^>]*>)*"
    r"<([A-Za-z_:][-A-Za-z0-9_:.\x{B7}\x{C0}-\x{FFFF}]*)"
)

# What may hold angle brackets that are no tags. The group keeps a trace of character data.
_NO_TAGS = r"(?s)<!--.*?-->|<!\[CDATA(\[).*?\]\]>|<\?.*?\?>"

# The rest of a tag after its name, up to and with its end.
_TAG_END = r"(?=[\s/>])(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>"

# Surrounding white space inside elements and attributes is data, so it is kept.
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}


def root_name(c: Column) -> Column:
    """Name of the document's root element, null when none can be found."""
    name = F.regexp_extract(c, _ROOT, 1)
    return F.when(name != "", name)


def parse_document(c: Column) -> Column:
    """Parse a document once with the schema that covers every handled root."""
    return F.from_xml(c, schemas.DOCUMENT, XML_OPTIONS)


def is_well_formed(doc_text: Column, parsed: Column) -> Column:
    """True when the text has a root element, the XML parser accepted it, and no text trails it.

    Spark's reader parses the first element and ignores what follows.  So the tags of the
    root's name are counted here: they must first balance at the last of them, and nothing but
    comments, instructions and white space may follow that.
    """
    name = root_name(doc_text)
    tags_only = F.regexp_replace(doc_text, _NO_TAGS, "$1")
    tag = F.concat(F.lit("</?+\\Q"), name, F.lit("\\E" + _TAG_END))
    rest = F.element_at(F.split(tags_only, tag), -1)

    def count(s: Column, t: Column) -> Column:
        depth = s["depth"] + F.when(t.startswith("</"), -1).when(t.endswith("/>"), 0).otherwise(1)
        return F.struct(depth.alias("depth"), (s["ends"] + F.when(depth == 0, 1).otherwise(0)).alias("ends"))

    zero = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("ends"))
    balance = F.aggregate(F.regexp_extract_all(tags_only, tag, F.lit(0)), zero, count)
    return F.coalesce(
        name.isNotNull() & parsed.isNotNull() & parsed["_corrupt_record"].isNull()
        & rest.rlike(r"\A[ \t\r\n]*\z") & (balance["depth"] == 0) & (balance["ends"] == 1),
        F.lit(False),
    )


def first(c: Column) -> Column:
    """First item of a repeated element, null when absent."""
    return F.try_element_at(c, F.lit(1))


def xml_text(c: Column) -> Column:
    """A text without the characters that XML can't hold."""
    return F.regexp_replace(c, r"[^\t\n\r\x{20}-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]", "")
