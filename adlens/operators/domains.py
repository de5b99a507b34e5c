"""Registrable domains of traffic sources, and the cleaned channel key built from them.

A source such as ``l.talkerbee.com`` and the ad platform's ``talkerbee / cpc`` must meet on
one key, so every source is reduced to its registrable domain (the public suffix plus one
label) under a table of suffix rules: plain rules (``co.uk``), wildcards (``*.ck``) and
exceptions (``!www.ck``).

The work runs once per *distinct* source, not per traffic row:

1. normalise each distinct source to a host and explode it into its trailing label runs
   (``a.b.c`` -> ``c``, ``b.c``, ``a.b.c``), each also in wildcard form (``*.c``);
2. equi-join the candidates to the rules (broadcast after a check of its rows and bytes);
3. keep, per source, an exception's length minus one, else the longest matching rule;
4. join the small source -> domain map back to the facts.

The map is materialised in the shared checkpoint folder and broadcast only after its size
is checked; a hot source (a third of all rows) then costs nothing extra. Past the limit hot
sources are still joined by a broadcast, of their own few rows, and only the others shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.config import PAID_MEDIA
from adlens.session import broadcast_if_small, checkpointed, join_lookup

DEFAULT_BROADCAST_LIMIT = 1_000_000


def host_of(source: str | Column) -> Column:
    """Host part of a traffic source: blanks trimmed, scheme, user info, port, path, query,
    fragment and one trailing dot removed; original case kept."""
    s = F.col(source) if isinstance(source, str) else source
    s = F.regexp_replace(s, r"^\s+|\s+$", "")
    s = F.regexp_replace(s, r"^[A-Za-z][A-Za-z0-9+.\-]*://", "")
    s = F.regexp_replace(s, r"^[^/?#@]*@", "")
    s = F.regexp_replace(s, r"(?s)[/?#:].*$", "")
    return F.regexp_replace(s, r"\.$", "")


def prepare_rules(rules: DataFrame) -> DataFrame:
    """Suffix rules as ``pattern`` (lower case, ``!`` removed) and ``is_exception``."""
    rule = F.lower(F.trim(F.col("rule")))
    return (
        rules.where(F.col("rule").isNotNull())
        .select(
            F.when(rule.startswith("!"), F.expr("substring(lower(trim(rule)), 2)")).otherwise(rule).alias("pattern"),
            rule.startswith("!").alias("is_exception"),
        )
        .where(F.col("pattern") != "")
        .distinct()
    )


def registered_domains(
    sources: DataFrame, rules: DataFrame, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT
) -> DataFrame:
    """One row per distinct non-NULL ``source``: ``source, registered_domain``.

    ``registered_domain`` is NULL when no rule matches, the host is itself a suffix, a label is
    empty, or the host is empty.

    One pass: the distinct sources are shuffled once; host parsing, the label-run explode, the
    broadcast rule lookup and the longest-match aggregate all run on that partitioning. An
    invalid host simply yields no candidates, so no filter on the parsed host exists that the
    optimizer could push below the distinct (which would parse every raw row).
    """
    distinct = sources.select("source").where(F.col("source").isNotNull()).distinct()
    hosts = distinct.select("source", host_of("source").alias("host")).select(
        "source", "host", F.split(F.col("host"), r"\.", -1).alias("labels"))
    valid = (F.col("host") != "") & ~F.array_contains("labels", "")
    runs = hosts.select(
        "source",
        "host",
        F.size("labels").alias("n"),
        F.lower("host").alias("lower_host"),
        F.explode_outer(
            F.when(valid, F.sequence(F.lit(1), F.size("labels"))).otherwise(F.array().cast("array<int>"))
        ).alias("k"),
    )
    # Each trailing label run, exact and with its first label as a wildcard.
    candidates = runs.select(
        "source",
        "host",
        "n",
        "k",
        F.explode_outer(
            F.when(F.col("k").isNotNull(), F.array(
                F.expr("substring_index(lower_host, '.', -k)"),
                F.expr("IF(k >= 2, concat('*.', substring_index(lower_host, '.', 1 - k)), NULL)"),
            ))
        ).alias("pattern"),
    )
    prepared = broadcast_if_small(prepare_rules(rules), broadcast_limit)
    matched = candidates.join(prepared, "pattern", "left")
    suffix = matched.groupBy("source", "host", "n").agg(
        F.max(F.when(F.col("is_exception"), F.col("k") - 1)).alias("exception_len"),
        F.max(F.when(~F.col("is_exception"), F.col("k"))).alias("rule_len"),
    )
    domain = F.expr(
        "IF(coalesce(exception_len, rule_len) < n, "
        "substring_index(host, '.', -(coalesce(exception_len, rule_len) + 1)), NULL)"
    )
    return suffix.select("source", domain.alias("registered_domain"))


def clean_channel_columns(
    domain: str | Column = "registered_domain",
    source: str = "source",
    medium: str = "medium",
    source_medium: str = "source_medium",
    paid_media=PAID_MEDIA,
) -> dict[str, Column]:
    """``source_clean`` and ``source_medium_clean`` from a row's registrable domain.

    For paid media the domain's first label names the channel (``talkerbee``), otherwise the
    whole domain (``talkerbee.com``). Without a domain the raw source and source/medium stay.
    Medium case is kept, so ``CPC`` traffic does not meet lower-case ad keys.
    """
    d = F.col(domain) if isinstance(domain, str) else domain
    paid = F.lower(F.col(medium)).isin(list(paid_media))
    x = F.when(paid, F.substring_index(d, ".", 1)).otherwise(d)
    return {
        "source_clean": F.coalesce(x, F.col(source)),
        "source_medium_clean": F.coalesce(
            F.concat(x, F.lit(" / "), F.col(medium)), F.col(source_medium)
        ),
    }


def domain_map(
    facts: DataFrame | list[DataFrame],
    rules: DataFrame,
    source: str = "source",
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Materialised ``source -> registered_domain`` map over the distinct sources of ``facts``."""
    frames = facts if isinstance(facts, list) else [facts]
    sources = frames[0].select(F.col(source).alias("source"))
    for f in frames[1:]:
        sources = sources.unionByName(f.select(F.col(source).alias("source")))
    return checkpointed(registered_domains(sources, rules, broadcast_limit), "domain-map")


def with_registered_domain(
    df: DataFrame, column: str, rules: DataFrame, out: str = "registered_domain",
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Adds the registrable domain of ``column`` as ``out`` (NULL when there is none).

    Built from the distinct values of ``column`` (see ``domain_map``) and joined back, so
    each distinct value is parsed once however many rows carry it.
    """
    mapping = domain_map(df, rules, source=column, broadcast_limit=broadcast_limit)
    m = mapping.select(F.col("source").alias(column), F.col("registered_domain").alias(out))
    return join_lookup(df, m, column, broadcast_limit)


def clean_channels(
    df: DataFrame,
    rules: DataFrame | None = None,
    paid_media=PAID_MEDIA,
    mapping: DataFrame | None = None,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Adds ``source_clean`` and ``source_medium_clean`` to a staged traffic or event table.

    ``mapping`` may be a domain map already built for several tables (see ``domain_map``).
    """
    if mapping is None:
        mapping = domain_map(df, rules, broadcast_limit=broadcast_limit)
    joined = join_lookup(df, mapping, "source", broadcast_limit)
    cols = clean_channel_columns(F.col("registered_domain"), paid_media=paid_media)
    return joined.select(*df.columns, *[v.alias(k) for k, v in cols.items()])


def channel_map(
    frames: list[DataFrame], rules: DataFrame, paid_media=PAID_MEDIA,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """One row per distinct ``(source, medium, source_medium)`` with its cleaned keys."""
    keys = frames[0].select("source", "medium", "source_medium")
    for f in frames[1:]:
        keys = keys.unionByName(f.select("source", "medium", "source_medium"))
    keys = keys.distinct()
    mapping = domain_map(keys, rules, broadcast_limit=broadcast_limit)
    return clean_channels(keys, paid_media=paid_media, mapping=mapping, broadcast_limit=broadcast_limit)
