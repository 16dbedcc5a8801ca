"""Column expressions shared by the operators.

Everything here is a composition of built-in Spark functions, so it stays inside
whole-stage code generation; there are no Python UDFs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatline.config import BUSINESS_ZONE, EARTH_RADIUS_MILES


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_struct(names: Iterable[str]) -> T.StructType:
    """A JSON schema reading every named field as text.

    Reading leaves as text means one odd value (NaN, an object where text is
    expected, a number as a string) can never void the whole record; each field is
    typed afterwards with a ``try_`` cast.
    """
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def json_object(payload: Column | str, schema: T.DataType) -> Column:
    """Parse a JSON object; anything else (array, scalar, malformed or cut-off text, NULL) gives NULL."""
    p = col(payload)
    if not isinstance(schema, T.StructType):
        return F.when(F.ltrim(p).startswith("{"), F.from_json(p, schema))
    malformed = "_malformed"
    parsed = F.from_json(p, T.StructType([*schema.fields, T.StructField(malformed, T.StringType())]),
                         {"columnNameOfCorruptRecord": malformed})
    # Bound once as a list's element: Spark would otherwise parse the text again for every field that is read.
    whole = F.transform(F.array(parsed), lambda o: F.when(o[malformed].isNull(), F.struct(*(o[f.name].alias(f.name) for f in schema.fields))))
    return F.when(F.ltrim(p).startswith("{"), whole[0])


def is_json_object(payload: Column | str) -> Column:
    """True when the text parses as a JSON object (bare NaN and infinity tokens, which
    common JSON readers accept, do not make an object invalid)."""
    p = col(payload)
    pattern = r"([:\[,]\s*)(-?Infinity|NaN)(\s*[,\]}])"
    lenient = F.regexp_replace(F.regexp_replace(p, pattern, "$1null$3"), pattern, "$1null$3")
    parsed = F.try_parse_json(lenient)
    return F.coalesce(
        F.ltrim(p).startswith("{") & parsed.isNotNull() & F.schema_of_variant(parsed).startswith("OBJECT"),
        F.lit(False),
    )


def scalar_text(c: Column | str) -> Column:
    """Text of a JSON scalar read as text; an object or array reads as NULL."""
    v = col(c)
    t = F.ltrim(v)
    return F.when(~(t.startswith("{") | t.startswith("[")), v)


def iso_ts(c: Column | str) -> Column:
    """ISO-8601 text with a full date to a timestamp; digits beyond microseconds are dropped, junk gives NULL."""
    v = F.regexp_replace(col(c), r"(\.\d{6})\d+", "$1")
    return F.when(v.rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}"), F.try_to_timestamp(v))


def iso_date(c: Column | str) -> Column:
    """Strict ``yyyy-MM-dd`` text to a date; impossible dates give NULL."""
    v = col(c)
    return F.when(v.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(v, "yyyy-MM-dd"))


def finite(c: Column | str) -> Column:
    """NULL for NaN and infinities."""
    v = col(c)
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def as_double(c: Column | str) -> Column:
    return finite(col(c).try_cast("double"))


def as_long(c: Column | str) -> Column:
    v = col(c)
    d = finite(v.try_cast("double"))
    return F.coalesce(v.try_cast("bigint"), F.when(d == F.floor(d), d.try_cast("bigint")))


def as_bool(c: Column | str) -> Column:
    return col(c).try_cast("boolean")


def cents(c: Column | str) -> Column:
    """Integer cents as text to currency units; non-finite gives NULL."""
    return finite(col(c).try_cast("double")) / F.lit(100.0)


def blank_or_not_set(c: Column | str) -> Column:
    """NULL for text that is blank after trimming or equals '(not set)' in any case."""
    v = col(c)
    t = F.lower(F.trim(v))
    return F.when((t != "") & (t != "(not set)"), v)


def ws_trim(c: Column | str) -> Column:
    """Trim all surrounding whitespace (tabs and newlines too), not only spaces."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def business_date(ts: Column | str) -> Column:
    """Calendar date of an instant in the business time zone (requires a UTC session)."""
    return F.to_date(F.from_utc_timestamp(col(ts), BUSINESS_ZONE))


def url_path(url: Column | str, bare: str | None = None) -> Column:
    """Path of a URL: text after the host up to '?' or '#'.

    ``bare`` is returned when the URL has no path (NULL by default).
    """
    path = F.regexp_extract(col(url), r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://)?[^/?#]*([^?#]*)", 1)
    empty = F.lit(bare) if bare is not None else F.lit(None).cast("string")
    return F.when(col(url).isNull(), F.lit(None).cast("string")).when(path == "", empty).otherwise(path)


def query_param(url: Column | str, name: str) -> Column:
    """Raw value of a query-string parameter, NULL when absent."""
    raw = F.regexp_extract(col(url), rf"[?&]{name}=([^&#]*)", 1)
    has = col(url).rlike(rf"[?&]{name}=")
    return F.when(has, raw)


def lenient_url_decode(c: Column | str) -> Column:
    """URL-decode where '+' is a space and a '%' not followed by two hex digits stays literal."""
    escaped = F.regexp_replace(col(c), r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.try_url_decode(escaped)


GUID_PATTERN = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$"


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of 3958.8 miles."""
    rl1, rl2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(rl1) * F.cos(rl2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def sha256_hex(c: Column | str) -> Column:
    return F.sha2(col(c), 256)


def round6(c: Column | str) -> Column:
    return F.round(col(c), 6)


def grows(table: DataFrame) -> DataFrame:
    """``table`` marked as one that grows with the business.

    Joins sort and merge it, in tasks of bounded size. Without the mark Spark sends a table that looks small enough through
    the driver to every machine, and a query with many joins does so many times.
    """
    return table.hint("merge")


def join_known(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on ``key``. Rows without a key are set aside, so that they never gather in one task."""
    known = left.where(F.col(key).isNotNull()).join(grows(right), key, "left")
    return known.unionByName(left.where(F.col(key).isNull()), allowMissingColumns=True)
