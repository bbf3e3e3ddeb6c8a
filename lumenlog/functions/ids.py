"""Device identifiers of an ad request: presence, priority and prefixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ID columns in priority order with the prefix that marks their type.  The MAC
# shares the IMEI prefix, and the hashed OpenUDID / Android ID prefixes are
# crossed; downstream profiles are keyed by these exact strings.
ID_PREFIXES: list[tuple[str, str]] = [
    ("imei", "IM:"), ("mac", "IM:"), ("idfa", "ID:"), ("androidid", "AD:"),
    ("openudid", "OU:"),
    ("imeimd5", "IMM:"), ("macmd5", "IMM:"), ("idfamd5", "IDM:"),
    ("openudidmd5", "ADM:"), ("androididmd5", "OUM:"),
    ("imeisha1", "IMS:"), ("macsha1", "IMS:"), ("idfasha1", "IDS:"),
    ("openudidsha1", "ADS:"), ("androididsha1", "OUS:"),
]

ID_COLUMNS = [c for c, _ in ID_PREFIXES]


def present(c: Column | str) -> Column:
    """True when the value is neither NULL nor the empty string."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c != F.lit(""), F.lit(False))


def has_any_id(prefixes: list[tuple[str, str]] = ID_PREFIXES) -> Column:
    """At least one device ID is present."""
    cond = F.lit(False)
    for name, _ in prefixes:
        cond = cond | present(name)
    return cond


def _prefixed(name: str, prefix: str) -> Column:
    return F.when(present(name), F.concat(F.lit(prefix), F.col(name)))


def primary_uid(prefixes: list[tuple[str, str]] = ID_PREFIXES) -> Column:
    """The first present ID in priority order, with its prefix; NULL if none."""
    return F.coalesce(*[_prefixed(n, p) for n, p in prefixes])


def all_uids(prefixes: list[tuple[str, str]] = ID_PREFIXES) -> Column:
    """Every present ID, prefixed, in priority order (repeats kept)."""
    return F.array_compact(F.array(*[_prefixed(n, p) for n, p in prefixes]))
