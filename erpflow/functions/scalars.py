"""Scalar column functions.

Each returns a ``Column`` built from Spark built-ins, so it stays inside
whole-stage code generation.  They exist where the obvious Spark call behaves
differently from what the ERP data needs (decimal commas, byte budgets,
NULL-as-empty concatenation, offsets on ISO times).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OFFSET = r"([+-])(\d{2}):?(\d{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_trim(c) -> Column:
    """Trimmed, upper-cased text; the usual normalisation of free-text codes."""
    return F.upper(F.trim(_col(c)))


def moment(value) -> Column:
    """A wall-clock time as a ``timestamp_ntz`` literal.

    ``F.lit`` of a datetime converts it through the time zone of the Python process; text does not.
    """
    return F.lit(None if value is None else str(value)).cast("timestamp_ntz")


def round_half_up(c, scale: int, precision: int = 18) -> Column:
    """Round a decimal half up (away from zero) and fix its type to (precision, scale)."""
    return F.round(_col(c), scale).cast(f"decimal({precision},{scale})")


def parse_locale_number(c, precision: int = 18, scale: int = 6) -> Column:
    """Spreadsheet number text to a decimal.

    The text is trimmed.  If it holds a comma, dots are grouping marks and the
    comma is the decimal mark; otherwise a dot is the decimal mark.  Anything
    that is then not a plain signed number (``n/a``, stray inner spaces) is NULL.
    """
    t = F.trim(_col(c))
    t = F.when(t.contains(","), F.translate(F.regexp_replace(t, r"\.", ""), ",", ".")).otherwise(t)
    plain = t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    return F.when(plain, t.try_cast(f"decimal({precision},{scale})"))


def format_decimal(c) -> Column:
    """Decimal as plain text: no grouping, leading zero, 1 to 13 decimals (5 -> ``5.0``).

    ``format_number`` with a pattern uses ``java.text.DecimalFormat`` under
    ``Locale.US``: '.' as the mark, no grouping, at least one and at most 13 decimals.
    """
    return F.call_function("format_number", _col(c), F.lit("0.0############"))


def truncate_bytes(c, n: int) -> Column:
    """Longest prefix of whole characters whose UTF-8 encoding fits in ``n`` bytes.

    A UTF-8 character has at most 4 bytes, so one of the cuts at n, n-1, n-2
    and n-3 bytes ends on a character boundary; the first valid one wins.
    """
    s = _col(c)
    raw = F.encode(s, "UTF-8")
    cuts = [F.call_function("try_validate_utf8", F.substring(raw, 1, k).cast("string"))
            for k in range(n, max(n - 4, -1), -1)]
    return F.when(s.isNull(), F.lit(None)).when(F.octet_length(s) <= n, s).otherwise(F.coalesce(*cuts))


def concat_nullable(*cols) -> Column:
    """Concatenation where a NULL part counts as empty; NULL only when every part is NULL."""
    parts = [_col(c) for c in cols]
    return F.when(F.coalesce(*parts).isNull(), F.lit(None)).otherwise(
        F.concat(*[F.coalesce(p.cast("string"), F.lit("")) for p in parts]))


def split_list_to_rows(c) -> Column:
    """Comma list to (pos, value) rows; positions are kept and an empty item is NULL."""
    return F.posexplode(F.transform(F.split(_col(c), ",", -1), lambda x: F.nullif(F.trim(x), F.lit(""))))


def decode_xml_entities(c) -> Column:
    """Decode the five predefined XML entities; the ampersand goes last so that
    ``&amp;lt;`` becomes the text ``&lt;`` rather than ``<``."""
    s = _col(c)
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")):
        s = F.replace(s, F.lit(ent), F.lit(ch))
    return s


def instant_text_to_utc(c) -> Column:
    """ISO-8601 time with an offset (``2024-01-02T08:00:00.000+01:00``) as the UTC
    wall-clock ``timestamp_ntz``, independent of the session time zone."""
    s = _col(c)
    local = F.coalesce(
        F.call_function("try_to_timestamp", F.substring(s, 1, 23), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS")),
        F.call_function("try_to_timestamp", F.substring(s, 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss")))
    # Parsed and cast back in the same session zone, so the written wall clock survives.
    local_ntz = local.cast("timestamp_ntz")
    sign = F.when(F.regexp_extract(s, _OFFSET, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.coalesce(F.regexp_extract(s, _OFFSET, 2).try_cast("int"), F.lit(0))
    mins = F.coalesce(F.regexp_extract(s, _OFFSET, 3).try_cast("int"), F.lit(0))
    shift = F.make_dt_interval(F.lit(0), sign * hours, sign * mins)
    return local_ntz - shift


def local_date_of(c) -> Column:
    """The calendar date written at the start of an ISO time, its offset dropped without conversion."""
    return F.call_function("try_to_date", F.substring(_col(c), 1, 10), F.lit("yyyy-MM-dd"))
