"""Exchange rates and currency conversion.

Raw quotes are units of each currency per 1 CZK. ``cross_rates`` turns them into directed
pair rates per day (``a_to_b = q(b) / q(a)``, rounded to 5 places), and ``convert`` attaches
the same day's pair rates to facts with a left equi-join on ``date_day``.

The rate table has one row per day (a few days have a revised second row), so it is broadcast
after a check of its rows and bytes: the facts are never shuffled for the lookup, however large they are
or however skewed their days. A day with two rate rows doubles its facts, as a plain left join
does; ``rate_day_duplicates`` reports such days.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.session import broadcast_if_small
from adlens.sources.schemas import QUOTE, RATE

# Currencies quoted per 1 CZK in the raw rate table, and the 20 pair rates it publishes.
QUOTED = ("eur", "usd", "huf", "gbp", "pln")
STANDARD_PAIRS = (
    ("czk", "usd"), ("czk", "eur"), ("czk", "huf"), ("czk", "pln"), ("czk", "gbp"),
    ("usd", "czk"), ("eur", "czk"), ("huf", "czk"), ("pln", "czk"), ("gbp", "czk"),
    ("usd", "eur"), ("eur", "usd"), ("usd", "huf"), ("huf", "usd"), ("eur", "huf"),
    ("huf", "eur"), ("pln", "eur"), ("eur", "pln"), ("gbp", "eur"), ("eur", "gbp"),
)

RATE_ROW_LIMIT = 1_000_000


def quote(currency: str) -> Column:
    """Units of ``currency`` per 1 CZK, rounded half away from zero to 9 places; NULL for a quote
    that is too large."""
    if currency == "czk":
        return F.lit(1).cast(QUOTE)
    return F.col(f"rates__{currency}").try_cast(QUOTE)


def pair_rate(a: str, b: str) -> Column:
    """``q(b) / q(a)`` rounded half away from zero to 5 places; NULL for a NULL or zero quote
    and for a rate too large for the column, never an error."""
    return F.round(F.try_divide(quote(b), quote(a)), 5).try_cast(RATE)


def cross_rates(raw: DataFrame, pairs: Iterable[tuple[str, str]] = STANDARD_PAIRS) -> DataFrame:
    """One row per raw rate row: ``date_day`` and one ``a_to_b`` column per pair."""
    return raw.select(
        F.col("date").alias("date_day"),
        *[pair_rate(a, b).alias(f"{a}_to_{b}") for a, b in pairs],
    )


def conversion_pairs(to: str, convert_from: Iterable[str]) -> list[tuple[str, str]]:
    return [(c, to) for c in convert_from if c != to]


def rates_for(raw: DataFrame, to: str, convert_from: Iterable[str],
              row_limit: int = RATE_ROW_LIMIT) -> DataFrame:
    """The pair rates needed to convert into ``to``, ready for a broadcast lookup."""
    rates = cross_rates(raw, conversion_pairs(to, convert_from))
    return broadcast_if_small(rates, row_limit)


def converted(amount: str | Column, currency: str | Column, to: str,
              convert_from: Iterable[str], out_type: T.DecimalType) -> Column:
    """The amount in ``to``: unchanged for ``to`` itself (even without a rate row), multiplied
    by the day's ``<from>_to_<to>`` rate for a listed currency, NULL for anything else."""
    amt = F.col(amount) if isinstance(amount, str) else amount
    cur = F.upper(F.col(currency) if isinstance(currency, str) else currency)
    expr = F.when(cur == to.upper(), amt.cast(out_type))
    for c in convert_from:
        if c != to:
            expr = expr.when(cur == c.upper(), (amt * F.col(f"{c}_to_{to}")).cast(out_type))
    return expr


def convert(
    df: DataFrame,
    rates: DataFrame | None,
    amounts: Mapping[str, tuple[str, T.DecimalType]],
    currency: str,
    to: str | None,
    convert_from: Iterable[str],
) -> DataFrame:
    """Adds ``<amount>_final`` columns and ``currency_code_final``.

    ``amounts`` maps each amount column to its output name and type. With ``to=None``
    conversion is off: amounts pass through and ``currency_code_final`` is the row's currency.
    """
    if to is None:
        return df.withColumns(
            {out: F.col(a).cast(t) for a, (out, t) in amounts.items()}
            | {"currency_code_final": F.col(currency)}
        )
    to = to.lower()
    convert_from = [c.lower() for c in convert_from]
    rate_cols = [f"{c}_to_{to}" for c in convert_from if c != to]
    r = rates.select(F.col("date_day").alias("__rate_day"), *rate_cols)
    joined = df.join(r, df["date_day"] == r["__rate_day"], "left")
    new = {
        out: converted(a, currency, to, convert_from, t) for a, (out, t) in amounts.items()
    }
    new["currency_code_final"] = F.lit(to.upper())
    return joined.select(*[df[c] for c in df.columns], *[v.alias(k) for k, v in new.items()])
