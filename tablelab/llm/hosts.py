"""Columns about web hosts, and lookups by host that a host with very many pages doesn't slow down."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tasks that share a host's rows when a table is too large to broadcast.
SALTS = 64
#: Registries that stand before a country code, as in example.co.uk.
_REGISTRIES = "ac|co|com|edu|gov|net|org"
_SUFFIX = rf"(?<![^.])(?:(?:{_REGISTRIES})\.[a-z]{{2}}|[^.]+)$"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL: what follows the first ``://`` up to ``/``, ``?`` or ``#``, then up to ``?`` or ``#``.

    ASCII letters of the host are lower-cased.  Both are empty for null and where there is no ``://``.
    """
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def host_name(host: Column) -> Column:
    """A host without user and port."""
    return F.regexp_replace(host, r"^.*@|:\d*$", "")


def public_suffix(host: Column) -> Column:
    """The part of a host under which domains are registered: ``com``, or ``co.uk``."""
    return F.regexp_extract(host_name(host), _SUFFIX, 0)


def registered_domain(host: Column) -> Column:
    """The public suffix with one more label, or the suffix alone where the host has none."""
    return F.coalesce(F.nullif(F.regexp_extract(host_name(host), r"[^.]+\." + _SUFFIX, 0), F.lit("")), public_suffix(host))


def with_host_columns(rows: DataFrame, table: DataFrame, spread_by: list[str], broadcast_bytes: int) -> DataFrame:
    """``rows`` with the columns of ``table`` (one row per ``host``), null where it has no such host.

    ``table`` is broadcast if its text, which is counted, takes up to ``broadcast_bytes``, so that
    rows needn't move.  Beyond that each host's rows are spread over tasks by the columns ``spread_by``, and each
    of these tasks has a copy of the host's entry.
    """
    texts = [F.octet_length(f.name) for f in table.schema.fields if f.dataType.simpleString() == "string"]
    size = table.agg(F.sum(sum(texts, F.lit(16)))).first()[0] or 0
    if size <= broadcast_bytes:
        return rows.join(F.broadcast(table), "host", "left")
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(SALTS)).cast("int"))
    copies = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, ["host", "_salt"], "left").drop("_salt")
