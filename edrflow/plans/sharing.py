"""A copy of the usage records that can leave the house: stable pseudonyms, shortened URLs."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edrflow.functions.columns import USAGE_FIELDS

# Fields that tell a subscriber's devices apart are left out.
SHARED_COLUMNS = [c for c in USAGE_FIELDS if c not in ("radius_user_name", "ip_server_ip_address", "http_user_agent")]

BLOCK_BYTES = 64


def keyed_hash(text: Column, pads: DataFrame) -> Column:
    """HMAC-SHA256 of a text as hex, from the two padded keys in the one row of ``pads``.

    The keys come from a subquery, so they are in no plan, explain output or event log."""
    inner, outer = (pads.select(c).scalar() for c in ("inner_pad", "outer_pad"))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def padded_keys(records: DataFrame, secret: bytes) -> DataFrame:
    key = (hashlib.sha256(secret).digest() if len(secret) > BLOCK_BYTES else secret).ljust(BLOCK_BYTES, b"\0")
    pads = tuple(bytearray(byte ^ pad for byte in key) for pad in (0x36, 0x5C))
    return records.sparkSession.createDataFrame([pads], "inner_pad binary, outer_pad binary")


def without_private_parts(url: Column) -> Column:
    """The URL up to its first '?' or '#', without user info before the host."""
    return F.regexp_replace(F.regexp_extract(url, "^[^?#]*", 0), "(?s)^((?>.*?://))[^/]*@", "$1")


def pseudonymized(records: DataFrame, secret: bytes) -> DataFrame:
    """Every record with ``subscriber``, a pseudonym of its subscriber that needs ``secret`` to find,
    and its URL without user info, query or fragment.

    Equal names get equal pseudonyms in every run with the same secret. NULL and '' stay.
    Pseudonyms start with 'p-' and have 66 characters, so none is a subscriber number."""
    name = F.col("radius_user_name")
    pseudonym = F.when(name == "", "").when(name.isNotNull(), F.concat(F.lit("p-"), keyed_hash(name, padded_keys(records, secret))))
    kept = {c: F.col(c) for c in SHARED_COLUMNS} | {"http_url": without_private_parts(F.col("http_url"))}
    return records.select(pseudonym.alias("subscriber"), *[value.alias(c) for c, value in kept.items()])
