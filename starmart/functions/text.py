"""Text cleaning: missing-value tokens and outer whitespace."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.contract import NA_TOKENS, WHITESPACE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str, chars: str = WHITESPACE) -> Column:
    """Remove leading and trailing Unicode whitespace; inner text and case stay.

    ``btrim`` with an explicit character set also removes tabs, line breaks and no-break spaces,
    unlike ``trim``.  Most values have no outer whitespace, so the first and last characters are
    looked up first and the trim runs only when one of them is whitespace.
    """
    c = _col(c)
    edge = F.left(c, F.lit(1)).isin(list(chars)) | F.right(c, F.lit(1)).isin(list(chars))
    return F.when(edge, F.btrim(c, F.lit(chars))).otherwise(c)


def is_na_token(c: Column | str, tokens: Sequence[str] = NA_TOKENS) -> Column:
    """True when the raw value is exactly one of the missing-value tokens (no stripping)."""
    return _col(c).isin(list(tokens))


def normalize(c: Column | str, tokens: Sequence[str] = NA_TOKENS) -> Column:
    """The value as the contract sees it: null when null, an NA token or blank; else stripped."""
    c = _col(c)
    stripped = strip(c)
    return F.when(c.isNull() | is_na_token(c, tokens) | (stripped == ""), F.lit(None)).otherwise(
        stripped
    )
