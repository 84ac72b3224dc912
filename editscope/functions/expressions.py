"""Scalar column helpers: ids, paths, times and rounding.

Everything here builds a :class:`pyspark.sql.Column` from built-in functions, so
it runs inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vocabulary the data model depends on.
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
XSD_STRING = "http://www.w3.org/2001/XMLSchema#string"
OWL_ANNOTATED_SOURCE = "http://www.w3.org/2002/07/owl#annotatedSource"
OWL_ANNOTATED_PROPERTY = "http://www.w3.org/2002/07/owl#annotatedProperty"
OWL_ANNOTATED_TARGET = "http://www.w3.org/2002/07/owl#annotatedTarget"
SKOLEM_PREFIX = "urn:skolem:axiom:"

# Model IRIs, and the title and state predicates read from each model's own IRI.
BASE_IRI = "http://models.example.org/"
TITLE_PREDICATE = "http://purl.org/dc/elements/1.1/title"
CONTRIBUTOR_PREDICATE = "http://purl.org/dc/elements/1.1/contributor"
STATE_PREDICATE = "http://vocab.example.org/terms/modelstate"
EVIDENCE_PREDICATE = "http://vocab.example.org/terms/evidence"
# Terms of the shared vocabularies that models are written in.
TERM_IRI = "http://terms.example.org/obo/"

# ISO-8601 to the minute, optional seconds with a fraction of up to nine digits, and an offset with or without a colon.
_ISO_TIME = r"^(\d{4}-\d\d-\d\dT\d\d:\d\d)(?::(\d\d)(?:\.(\d{1,9}))?)?(?:Z|([+-]\d\d)(?::?(\d\d))?)$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_quote(text: str) -> str:
    """Quote text for a Java regular expression."""
    return re.sub(r"([\\^$.|?*+()\[\]{}])", r"\\\1", text)


def parse_instant(text: str | Column) -> Column:
    """ISO-8601 text with an offset to an instant, cut to microseconds; NULL when it does not parse."""
    time, seconds, fraction, hours, minutes = (F.regexp_extract(col(text), _ISO_TIME, k) for k in range(1, 6))
    offset = F.when(hours == "", "Z").otherwise(F.concat(hours, F.lit(":"), F.rpad(minutes, 2, "0")))
    plain = F.concat(time, F.lit(":"), F.rpad(seconds, 2, "0"), F.lit("."), F.rpad(F.substring(fraction, 1, 6), 6, "0"), offset)
    return F.try_to_timestamp(plain, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))


def skolem_id(src: str | Column, prop: str | Column, tgt: str | Column) -> Column:
    """Stable id of an axiom node: MD5 of its source, property and target joined by '|'.

    A missing part counts as the empty string, so nodes without key parts share one id.
    """
    parts = [F.coalesce(col(c), F.lit("")) for c in (src, prop, tgt)]
    return F.concat(F.lit(SKOLEM_PREFIX), F.md5(F.concat_ws("|", *parts)))


def strip_quotes(text: str | Column) -> Column:
    """Remove one leading and one trailing double quote, nothing else."""
    return F.regexp_replace(F.regexp_replace(col(text), r'^"', ""), r'"$', "")


def first_chars(text: str | Column, n: int) -> Column:
    """The first n characters (code points) of a string."""
    return F.substring(col(text), 1, n)


def store_path(blob_oid: str | Column) -> Column:
    """Sharded location of an object in the document store: ``ab/abcdef....ttl``."""
    oid = col(blob_oid)
    return F.concat(F.substring(oid, 1, 2), F.lit("/"), oid, F.lit(".ttl"))


def source_url(base: str, sha: str | Column, model_id: str | Column) -> Column:
    """Address of a model file as of one commit."""
    return F.concat(F.lit(base), col(sha), F.lit("/models/"), col(model_id), F.lit(".ttl"))


def git_blob_oid(content: str | Column) -> Column:
    """Git object id of a blob: SHA-1 over ``blob <length>\\0`` and the bytes."""
    data = col(content)
    header = F.concat(F.lit("blob ").cast("binary"), F.length(data).cast("string").cast("binary"),
                      F.unhex(F.lit("00")))
    return F.sha1(F.concat(header, data))


_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def local_wall_clock(ts: str | Column, tz: str) -> Column:
    """The wall-clock reading of an instant in zone ``tz``, as a zone-free timestamp.

    Built from the instant's microseconds, so neither the conversion nor later
    dates and differences depend on the session time zone.
    """
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(col(ts)), F.expr(_EPOCH_NTZ))
    return utc if tz == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def wall_clock_micros(local: Column) -> Column:
    """Microseconds of a zone-free timestamp since 1970-01-01 00:00, for gap arithmetic."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), local)


def whole_days_between(first_local: Column, last_local: Column) -> Column:
    """Whole 24-hour periods between two wall-clock readings (not a date difference)."""
    secs = F.timestamp_diff("SECOND", first_local, last_local)
    return F.floor(secs / F.lit(86400)).cast("bigint")


def round_tenths(x: str | Column) -> Column:
    """Round to one decimal from the exact binary value, ties to even, as Python's round(x, 1)."""
    c = col(x).cast("double")
    text = F.regexp_replace(F.format_number(c, 1), ",", "")
    return F.when(c.isNull() | F.isnan(c), F.lit(None).cast("double")).otherwise(text.cast("double"))


def round_tenths_scaled(x: str | Column) -> Column:
    """Nearest integer to x times 10 (ties to even), divided by 10: 0.15 gives 0.2."""
    c = col(x).cast("double")
    return F.when(c.isNull() | F.isnan(c), F.lit(None).cast("double")).otherwise(F.rint(c * 10) / 10)
