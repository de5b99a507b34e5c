"""Quality rules whose thresholds keep the loss of good documents under a stated limit.

Each rule measures one sign of junk and rejects documents above a cutoff. Cutoffs are chosen per
stratum on labelled documents: going from the loosest cutoff to the strictest, a cutoff holds
while an exact binomial test rules out that it rejects more good documents than its share of the
limit allows. The tests of one rule stop at the first failure, and the error level is divided by
the number of rules and strata, so all proven cutoffs hold together with the stated confidence.
Among them a rule takes one only for the labelled bad documents that it catches.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.session import checkpointed

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8

# Signs of junk as shares of a document's words or characters, each with the cutoffs to test.
CUTOFFS = (0.9, 0.7, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.12, 0.1, 0.08, 0.06, 0.05, 0.04, 0.03, 0.02)
RULES = {
    "symbols": "n_symbols / word_chars",
    "capitals": "n_capitals / word_chars",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
}
# Share of the labelled bad documents for which no rule is made stricter.
HARDLY_ANY = 0.01


def words_of(text: Column) -> Column:
    """The runs of a text without ASCII white space."""
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def repeated_window_words(words: Column, size: int = WINDOW) -> Column:
    """How many words lie in windows of ``size`` words that the text holds twice or more.

    Windows are compared by 64-bit hashes. Only texts with a repeated window sort them: in order
    of hash and place, a repeated one has an equal neighbour; in order of place, each adds the
    words that the next one does not cover.
    """
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1))
    hashes = F.coalesce(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size))), F.array().cast("array<bigint>"))

    def equal(pairs: Column, here: Column, there: Column) -> Column:
        return F.coalesce(F.get(pairs, there)["hash"] == F.get(pairs, here)["hash"], F.lit(False))

    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        repeated = F.transform(F.array(pairs), lambda p: F.filter(p, lambda x, i: equal(p, i, i - 1) | equal(p, i, i + 1)))[0]
        places = F.sort_array(F.transform(repeated, lambda x: x["at"]))

        def total(at: Column) -> Column:
            gaps = F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(size)), F.lit(size)))
            return F.aggregate(gaps, F.lit(0), lambda n, gap: n + gap)

        return F.transform(F.array(places), total)[0]

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(hashes))

    return F.transform(F.array(hashes), count)[0]


def signals(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", stratum_column: str = "lang", keep: Sequence[str] = ()
) -> DataFrame:
    """Counts that the rules rest on, one row per document.

    Returns ``id_column``, ``stratum`` (NULL as empty), ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``n_capitals``, ``n_lines`` and the columns ``keep``. NULL texts count as empty,
    and all their counts are 0.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column), F.coalesce(F.col(stratum_column).cast("string"), F.lit("")).alias("stratum"), text.alias("text"), *keep)
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.withColumn("words", words_of(F.col("text"))).withColumn("lines", lines)
    return rows.select(
        id_column,
        "stratum",
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).cast("bigint").alias("n_repeat_words"),
        F.char_length(F.regexp_replace("text", r"\P{Lu}+", "")).cast("bigint").alias("n_capitals"),
        F.size("lines").cast("bigint").alias("n_lines"),
        *keep,
    )


def at_most(successes: Column, trials: Column, rate: Column) -> Column:
    """The exact probability of at most ``successes`` among ``trials`` when each has ``rate``.

    The terms of the binomial sum are built one from the other as logarithms, so that large
    samples do not underflow.
    """
    odds = F.log(rate) - F.log1p(-rate)
    start = F.struct((trials * F.log1p(-rate)).alias("term"), F.exp(trials * F.log1p(-rate)).alias("total"))

    def add(state: Column, k: Column) -> Column:
        term = state.term + F.log((trials - k + 1) / k) + odds
        return F.struct(term.alias("term"), (state.total + F.exp(term)).alias("total"))

    steps = F.when(successes > 0, F.sequence(F.lit(1).cast("bigint"), successes)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, start, add, lambda state: F.least(state.total, F.lit(1.0)))


def chosen_cutoffs(measured: DataFrame, labels: DataFrame, id_column: str, limit: float, error: float) -> DataFrame:
    """The cutoff of each rule in each stratum: ``stratum`` and a column per rule.

    ``labels`` has ``id_column`` and ``quality``, 1 for good documents and 0 for bad ones. Rules
    are set in turn, each on the labelled documents that those before it let through. A cutoff
    gains the bad documents it catches less the good ones it loses; a rule takes the loosest
    proven cutoff that gains as much as the best one, but for ``HARDLY_ANY`` of the stratum's bad
    documents. A rule that gains no more than that is off and has NULL there. With few labelled
    documents no cutoff can be proven.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy(id_column).agg(F.max("quality").alias("good"))
    known = measured.where("NOT base_failed").join(known, id_column).select("stratum", "good", *RULES)
    known = checkpointed(known, "labelled")
    above = [F.count_if((F.col("good") == 1) & (F.col(rule) > cut)).alias(f"{rule}_{i}") for rule in RULES for i, cut in enumerate(CUTOFFS)]
    totals = F.count_if(F.col("good") == 1).alias("n_good"), F.count_if(F.col("good") == 0).alias("n_bad")
    counts = checkpointed(known.groupBy("stratum").agg(*totals, *above).where("n_good > 0"), "strata")
    share, level = F.lit(limit / len(RULES)), error / len(RULES) / max(1, counts.count())

    def proven(rule: str) -> Column:
        """How many cutoffs hold: they are tested in turn, and the first that fails ends the test."""
        lost = F.array(*(F.col(f"{rule}_{i}") for i in range(len(CUTOFFS))))
        failed = F.array_position(F.transform(lost, lambda n: at_most(n, F.col("n_good"), share) <= level), False)
        return F.when(failed == 0, len(CUTOFFS)).otherwise(failed - 1).cast("int").alias(f"{rule}_proven")

    chosen = checkpointed(counts.select("stratum", "n_bad", *map(proven, RULES)), "proven")
    for rule in RULES:
        gain = [F.sum(F.when(F.col(rule) > cut, 1 - 2 * F.col("good")).otherwise(0)) for cut in CUTOFFS]
        gains = known.groupBy("stratum").agg(F.array(F.lit(0).cast("bigint"), *gain).alias("gains"))
        held = F.slice("gains", 1, F.col(f"{rule}_proven") + 1)
        enough = F.transform(held, lambda g: g >= F.array_max(held) - HARDLY_ANY * F.col("n_bad"))
        cutoff = F.get(F.array(F.lit(None), *map(F.lit, CUTOFFS)), F.array_position(enough, True).cast("int") - 1)
        chosen = checkpointed(chosen.join(gains, "stratum", "left").withColumn(rule, cutoff).drop("gains"), "cutoffs")
        passed = chosen.select("stratum", F.col(rule).alias("cutoff"))
        known = known.join(passed, "stratum", "left").where(F.col("cutoff").isNull() | (F.col(rule) <= F.col("cutoff"))).drop("cutoff")
    return chosen.select("stratum", *RULES)


def judged(
    measured: DataFrame, labels: DataFrame, id_column: str = "doc_id", limit: float = 0.08, error: float = 0.05
) -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to the counts of ``signals``.

    Documents of fewer than 20 words or with over 30% repeated words fail outright. Of the good
    documents that pass, the rules reject at most the share ``limit`` in every stratum, which
    holds with probability 1 - ``error``, and only where that catches labelled bad ones.
    ``measured`` is read twice and should be a stored table.
    Strata without labels keep what passes. Rows with NULL ids are judged as any other.
    """
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rules = [F.coalesce(F.try_divide(*map(F.col, formula.split(" / "))), F.lit(0.0)).alias(rule) for rule, formula in RULES.items()]
    measured = measured.select("*", base.alias("base_failed"), *rules)
    cutoffs = chosen_cutoffs(measured, labels, id_column, limit, error)
    cutoffs = cutoffs.select("stratum", *(F.col(rule).alias(f"{rule}_cutoff") for rule in RULES))
    broken = reduce(Column.__or__, (F.coalesce(F.col(rule) > F.col(f"{rule}_cutoff"), F.lit(False)) for rule in RULES))
    return measured.join(cutoffs, "stratum", "left").withColumn("kept", ~F.col("base_failed") & ~broken)
