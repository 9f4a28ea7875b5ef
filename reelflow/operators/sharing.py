"""Copies of log tables that can be shared: keyed pseudonyms instead of identifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.functions.text import col_of

#: Fields that name a person or a device.
IDENTIFIERS = ("imei", "imsi", "phone_mac", "device_mac", "username", "object_username", "phone", "send_mail", "accept_mail")
#: Fields that give away messages, places or where a record came from.
PRIVATE = ("send_message", "accept_message", "mail_content", "longitude", "latitude", "filename", "absolute_filename")


def pseudonym(text: Column | str, key: str) -> Column:
    """The SHA-256 digest of ``key`` and the exact text; null for null or empty text.

    Equal texts have equal pseudonyms wherever the same key is used, so tables still join.
    """
    text = col_of(text).cast("string")
    return F.when(text != "", F.sha2(F.concat(F.lit(key), text), 256))


def pseudonymize(records: DataFrame, key: str) -> DataFrame:
    """``records`` without the ``PRIVATE`` fields and with pseudonyms for the ``IDENTIFIERS``."""
    kept = [name for name in records.columns if name not in PRIVATE]
    return records.select([pseudonym(name, key).alias(name) if name in IDENTIFIERS else F.col(name) for name in kept])
