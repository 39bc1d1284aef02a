"""Column expressions over the JSON event envelope, kept as a VARIANT.

The envelope is ``{event_id, event_type, event_time, source, payload{...}}``.
It is parsed once into a VARIANT so that checks can tell a number from a
boolean, a numeric string or a JSON null -- ``from_json`` with a fixed schema
would silently turn ``true`` or ``"7"`` into a number or a null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bare NaN / Infinity number literals: many JSON writers emit them and many
# readers accept them, but they are not JSON.  They are quoted before a second
# parse attempt so such a record parses and then fails the number contract.
_NON_FINITE = r"(?<=[:\[,])(\s*)(-?)(NaN|Infinity)(?=\s*[,\]}])"


def parse_envelope(value: Column, non_finite: str = '$1"$2$3"') -> Column:
    """VARIANT of the message value, or null when it is not JSON.

    The parser stops at the end of the first value, so the text is read as the
    first item of a list whose second is the text's own hash.  Whatever follows
    the value, even a bracket that closes the list, then hides or moves the hash.
    Of repeated keys the last one counts (``larder.session.SESSION_CONF``).
    ``non_finite`` is what NaN and infinities are read as, by default text.
    """
    return field(only_item(listed_items(value, non_finite), value), "$[0]")


def listed_items(value: Column, non_finite: str = '$1"$2$3"') -> Column:
    """The message value and its hash as a VARIANT list; the costly half of ``parse_envelope``."""
    listed = F.concat(F.lit("["), value, F.lit(","), F.xxhash64(value), F.lit("]"))
    quoted = F.regexp_replace(listed, _NON_FINITE, non_finite)
    return F.coalesce(F.try_parse_json(listed), F.when(value.rlike("NaN|Infinity"), F.try_parse_json(quoted)))


def only_item(items: Column, value: Column) -> Column:
    """The ``listed_items`` of a value, or null when something followed it."""
    return F.when(F.try_variant_get(items, "$[1]", "bigint") == F.xxhash64(value), items)


def field(v: Column, path: str) -> Column:
    """Sub-VARIANT at ``path``; SQL null when absent, a VOID variant for JSON null."""
    return F.try_variant_get(v, path, "variant")


def head(v: Column) -> Column:
    """First character of a VARIANT value's JSON text: its JSON type.

    '"' string, '-' or a digit number, 't'/'f' boolean, 'n' null, '{' object,
    '[' array; null when the value is absent.  Serialising a scalar is cheap,
    far cheaper than deriving a full type name per value.
    """
    return F.substring(F.to_json(v), 1, 1)


def head_is_string(h: Column) -> Column:
    return F.coalesce(h == F.lit('"'), F.lit(False))


def head_is_number(h: Column) -> Column:
    return F.coalesce(h.isin("-", "0", "1", "2", "3", "4", "5", "6", "7", "8", "9"), F.lit(False))


def head_is_object(h: Column) -> Column:
    return F.coalesce(h == F.lit("{"), F.lit(False))


def is_string(v: Column) -> Column:
    return head_is_string(head(v))


def is_object(v: Column) -> Column:
    return head_is_object(head(v))


def is_number(v: Column) -> Column:
    return head_is_number(head(v))


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def non_empty_string(v: Column) -> Column:
    return is_string(v) & F.coalesce(as_string(v) != F.lit(""), F.lit(False))


def truthy(v: Column) -> Column:
    """Truth value of a JSON value: true, non-zero number, non-empty text/list/object."""
    text = F.to_json(v)
    h = F.substring(text, 1, 1)
    return (
        F.when(v.isNull(), F.lit(False))
        .when(h.isin("t", "f"), F.try_variant_get(v, "$", "boolean"))
        .when(head_is_number(h), F.try_variant_get(v, "$", "double") != 0)
        .when(h == F.lit('"'), F.length(as_string(v)) > 0)
        .when(h.isin("[", "{"), ~text.isin("[]", "{}"))
        .otherwise(F.lit(False))
    )


USUAL_UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
DASHED_DATE = r"^\d{4}-\d\d-"


def uuid_hex(raw: Column) -> Column:
    """32 lower-case hex digits of a UUID string, or null when it is not one.

    Accepted forms: dashed, undashed, upper case, ``{...}`` braces and an
    ``urn:uuid:`` prefix.
    """
    usual = raw.rlike(USUAL_UUID)
    s = F.regexp_replace(F.regexp_replace(raw, "urn:", ""), "uuid:", "")
    s = F.regexp_replace(s, r"^[{}]+|[{}]+$", "")
    # translate() folds the six hex letters without a Unicode case mapping.
    s = F.translate(F.regexp_replace(s, "-", ""), "ABCDEF", "abcdef")
    return F.when(usual, F.replace(raw, F.lit("-"), F.lit(""))).when(s.rlike("^[0-9a-f]{32}$"), s)


def dashed(hex32: Column) -> Column:
    """Format 32 hex digits as 8-4-4-4-12."""
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )


_DATE = r"(\d{4})-?(0[1-9]|1[0-2])-?([0-2]\d|3[01])"
_ISO_8601 = (r"^(?:\d{4}-\d\d-\d\d|\d{8})"
             r"(?:[T ](?:\d\d(?::\d\d(?::\d\d(?:[.,]\d+)?)?)?|\d{4}(?:\d\d(?:[.,]\d+)?)?)(?:Z|[+-]\d\d(?::?\d\d)?)?)?$")
_TIME = r"^" + _DATE + r"(?:[T ](\d\d):?(\d\d)?:?(\d\d)?(?:[.,](\d+))?(Z|[+-]\d\d)?:?(\d\d)?)?$"


def parse_instant(text: Column) -> Column:
    """ISO-8601 text to an instant; an offset is honoured, none means UTC.

    Dates and times may have separators or not.  Other forms that Spark would
    read (a time alone, one-digit months, zone names) give null.
    """
    part = lambda at, default: F.coalesce(F.nullif(F.regexp_extract(text, _TIME, at), F.lit("")), F.lit(default))
    zone = F.when(part(8, "Z") == "Z", "Z").otherwise(F.concat(part(8, ""), F.lit(":"), part(9, "00")))
    plain = F.concat(part(1, ""), F.lit("-"), part(2, ""), F.lit("-"), part(3, ""), F.lit("T"), part(4, "00"), F.lit(":"),
                     part(5, "00"), F.lit(":"), part(6, "00"), F.lit("."), F.substring(part(7, "0"), 1, 6), zone)
    usual = text.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?$")
    return F.when(usual, F.try_to_timestamp(text)).when(text.rlike(_ISO_8601), F.try_to_timestamp(plain))
