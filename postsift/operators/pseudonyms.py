"""Tokens in place of ids: the same id always gets the same token, which only the secret's owner can compute."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(secret: bytes) -> Callable[[Column | str], Column]:
    """A function that turns a column of ids into tokens (HMAC-SHA256, 64 hex digits); null stays null.

    In a list of ids between spaces, every id gets its own token. This runs in
    Python because Spark writes the constants of its own expressions into query
    plans and event logs, where the secret could be read.
    """
    if not secret:
        raise ValueError("an empty secret protects nothing")

    def token(id_: str) -> str:
        return hmac.new(secret, id_.encode(), hashlib.sha256).hexdigest() if id_ else id_

    @F.pandas_udf("string")
    def tokenized(ids: pd.Series) -> pd.Series:
        codes, distinct = pd.factorize(ids)
        made = [" ".join(map(token, cell.split(" "))) for cell in distinct]
        return pd.Series([made[i] if i >= 0 else None for i in codes], dtype=object)

    return tokenized


def without_handles(text: Column | str) -> Column:
    """The text with every ``@handle`` replaced by ``@user``."""
    return F.regexp_replace(text, "@[A-Za-z0-9_]+", "@user")
