"""Rule-driven column derivations for the migration (codes, currency, addresses, accounts).

Rule tables are small literal parameters; they are applied as ``when`` chains or
literal maps so no join is needed and the work stays in generated code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpflow.functions.scalars import upper_trim

# Fixed conversion rate of the kuna to the euro (kuna per euro).
HRK_PER_EUR = "7.5345"

# Current EU member states as ISO-2 codes.
EU_MEMBERS = ("AT", "BE", "BG", "CY", "CZ", "DE", "DK", "EE", "ES", "FI", "FR", "GR", "HR", "HU",
              "IE", "IT", "LT", "LU", "LV", "MT", "NL", "PL", "PT", "RO", "SE", "SI", "SK")


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_map(mapping: Mapping[str, str]) -> Column:
    """A map literal built from a small parameter dict."""
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def map_code(c, mapping: Mapping[str, str]) -> Column:
    """Look a code up in a small parameter map; a missing or NULL code gives NULL."""
    return F.try_element_at(literal_map(mapping), _c(c))


def hrk_to_eur(c, rate: str = HRK_PER_EUR) -> Column:
    """Exact decimal division of a kuna amount by the fixed rate (unrounded)."""
    return _c(c) / F.lit(rate).cast("decimal(5,4)")


def list_price_eur(c, rate: str = HRK_PER_EUR) -> Column:
    """List price in euro: NULL and 0 pass; else rounded half up to 2 places with a
    floor of 0.01 that also catches negative prices."""
    p = _c(c)
    r = F.round(hrk_to_eur(p, rate), 2)
    return (F.when(p.isNull(), F.lit(None)).when(p == 0, F.lit(0))
            .when(r < F.lit("0.01").cast("decimal(3,2)"), F.lit("0.01").cast("decimal(3,2)"))
            .otherwise(r)).cast("decimal(18,2)")


def order_price_eur(price, currency, rate: str = HRK_PER_EUR) -> Column:
    """Order price: kuna orders are converted and rounded half up to 2 places; others unchanged."""
    return F.when(_c(currency) == "HRK", F.round(hrk_to_eur(price, rate), 2)).otherwise(_c(price))


def corrected_country(country, state, home: str = "HR") -> Column:
    """A home-country site with a different state takes the state as its country;
    otherwise the legacy Kosovo code CS becomes XK."""
    c, s = _c(country), _c(state)
    return (F.when((c == home) & s.isNotNull() & (s != home), s)
            .when(c == "CS", F.lit("XK")).otherwise(c))


def address_language(country, home: str = "HR") -> Column:
    """HR for the home country, D for German-speaking DE and AT, else US."""
    c = _c(country)
    return (F.when(c == home, F.lit("HR")).when(c.isin("DE", "AT"), F.lit("D"))
            .otherwise(F.lit("US")))


def tax_zone(country, home: str = "HR", members: Sequence[str] = EU_MEMBERS) -> Column:
    """DOMESTIC, EU or THIRD by country; NULL for an unknown country."""
    c = _c(country)
    return (F.when(c.isNull(), F.lit(None)).when(c == home, F.lit("DOMESTIC"))
            .when(c.isin(*members), F.lit("EU")).otherwise(F.lit("THIRD")))


def normalize_segment(c, position: int) -> Column:
    """One legacy account segment: a one-character company gets a leading 0; a
    ``0`` segment expands to six zeros (seven in segment 6)."""
    s = _c(c)
    if position == 1:
        return F.when(F.length(s) == 1, F.concat(F.lit("0"), s)).otherwise(s)
    zeros = "0" * (7 if position == 6 else 6)
    return F.when(s == "0", F.lit(zeros)).otherwise(s)


def account_string(segs: Sequence, tail: str = ".00.000000.000000") -> Column:
    """Ten-segment account: seven normalised segments joined by dots (NULL as empty,
    keeping positions) plus the fixed tail."""
    parts = [F.coalesce(normalize_segment(s, i + 1), F.lit("")) for i, s in enumerate(segs)]
    return F.concat(F.concat_ws(".", *parts), F.lit(tail))


def select_pending(df: DataFrame, status: str = "status", message: str = "message", retry: bool = True,
                   permanent: Sequence[str] = ("already exists",), error_code: str = "E") -> DataFrame:
    """Rows still to send: NULL status, or errors (when ``retry``) whose message
    matches no permanent pattern (case-insensitive)."""
    st = F.col(status)
    msg = F.lower(F.coalesce(F.col(message), F.lit("")))
    perm = F.lit(False)
    for p in permanent:
        perm = perm | msg.contains(p.lower())
    cond = st.isNull()
    if retry:
        cond = cond | ((st == error_code) & ~perm)
    return df.where(cond)


def filter_optional(df: DataFrame, **params) -> DataFrame:
    """``col = nvl(p, col)``: a given parameter filters by equality (or ``like`` when
    it holds ``%``); an omitted one keeps every non-NULL value of the column."""
    out = df
    for name, value in params.items():
        c = F.col(name)
        if value is None:
            out = out.where(c.isNotNull())
        elif isinstance(value, str) and "%" in value:
            out = out.where(c.like(value))
        else:
            out = out.where(c == F.lit(value))
    return out


def remap(c, mapping: Mapping[str, str], on_missing: str = "keep", default: str | None = None) -> Column:
    """Map a code; unmapped codes are kept, defaulted, or NULL (``error``)."""
    mapped = map_code(c, mapping)
    if on_missing == "keep":
        return F.coalesce(mapped, _c(c))
    if on_missing == "default":
        return F.coalesce(mapped, F.lit(default))
    return mapped


def is_active(status) -> Column:
    """Active status ``A`` in any case and spacing."""
    return upper_trim(status) == "A"
