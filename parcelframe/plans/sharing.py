"""Ads for outside analysts: no phone numbers, and accounts only as tokens."""

from __future__ import annotations

import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.functions.text import PHONE_PATTERN, normalized_account
from parcelframe.sources.sinks import overwrite_table
from parcelframe.sources.tables import ListingTables


def without_phones(text: str) -> Column:
    """The text with ``[phone]`` in place of every phone number."""
    return F.regexp_replace(text, PHONE_PATTERN, "[phone]")


def shareable_ads(raw: DataFrame, secret: bytes) -> DataFrame:
    """One row per distinct raw row, with clean texts and an ``account_token``.

    The token is a keyed digest (HMAC-SHA-256) of the account: the same for
    one account under one secret, and of no use without it.  A Python function
    computes it, because a secret in a Spark expression would show in query
    plans and event logs.
    """
    @F.pandas_udf("string")
    def token(accounts: pd.Series) -> pd.Series:
        return accounts.map(lambda a: None if a is None else hmac.new(secret, a.encode(), "sha256").hexdigest()).astype(object)

    return raw.dropDuplicates().select(
        "ad_id", "list_time", "area_v2", "ward", "category", "price", without_phones("subject").alias("subject"),
        without_phones("body").alias("body"), token(normalized_account()).alias("account_token"))


def shareable_ads_export(spark: SparkSession, base: str, secret: bytes | None = None) -> DataFrame:
    """The ads under ``base`` for sharing; without a ``secret``, tokens hold for this one result only."""
    return shareable_ads(ListingTables(spark, base).raw_ads(), secret or secrets.token_bytes(32))


def run_sharing(raw: DataFrame, out: str, secret: bytes, fmt: str = "parquet") -> None:
    """Write the shareable ads to a folder of their own."""
    overwrite_table(shareable_ads(raw, secret), out, fmt)
