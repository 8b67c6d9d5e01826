"""A ledger of quality rules: every rule is evaluated once, decisions come later.

``rule_ledger`` measures each text once and stores, beside the measurements, one
bit per rule that the text fails. A policy is a set of rules under a version
name. Applying one, or finding out what each of its rules costs, needs only the
bits: neither reads a text again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
CAPITALS = r"\p{Lu}"
#: Words of a window that counts as repeated if its text has it twice.
WINDOW = 8

#: Rule name -> when a measured text fails it. A rule's bit is its place here; new rules go to the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 4 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 60 * n_lines",
    "capitals": "100 * n_capitals > 40 * word_chars",
    "long_words": "word_chars > 25 * n_words",
}

#: Version -> the rules that a text must pass.
POLICIES = {"base": ("few_words", "repeated_words"), "v1": tuple(RULES)}

MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(RULES).index(x) for x in POLICIES[policy])


def passes(policy: str, failed: str = "failed") -> Column:
    """Whether a ledger row passes every rule of a policy."""
    return F.col(failed).bitwiseAND(F.lit(mask(policy))) == 0


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeat_words(words: Column) -> Column:
    """Number of words in windows that occur twice or more in an array of words.

    Windows are compared by 64-bit hash. Sorting the hashes, each with its
    window's place, brings equal ones together.
    """

    def keys(codes: Column) -> Column:
        code = lambda i: F.xxhash64(*(F.get(codes, i + k) for k in range(WINDOW)))
        window = lambda i: F.struct(code(i).alias("code"), i.alias("at"))
        return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(codes) - WINDOW), window))

    def repeated(order: Column) -> Column:
        like = lambda x, i: F.coalesce(x["code"] == F.get(order, i)["code"], F.lit(False))
        twins = F.filter(order, lambda x, i: like(x, i + 1) | like(x, i - 1))
        return F.sort_array(F.transform(twins, lambda x: x["at"]))

    def covered(at: Column) -> Column:
        reach = lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)))
        return F.aggregate(F.transform(at, reach), F.lit(0).cast("bigint"), lambda a, b: a + b)

    codes = F.transform(words, lambda x: F.xxhash64(x))
    return F.when(F.size(words) < WINDOW, 0).otherwise(bind(bind(bind(codes, keys), repeated), covered))


def rule_ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measure each text and note the rules that it fails: ``key``, the ``MEASUREMENTS`` and failed (a bitmask).

    Words are runs of anything but ASCII white space, lines with a word end at
    line feeds. NULL counts as an empty text, which has no words and fails
    few_words; NULL or repeated keys are rows like any other.
    """
    words, lines, whole = F.col("words"), F.col("lines"), F.col("text")
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).select(
        "key",
        F.array_remove(F.split("text", GAP), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        (F.length(whole) - F.length(F.regexp_replace(whole, SYMBOLS, ""))).alias("n_symbols"),
        (F.length(whole) - F.length(F.regexp_replace(whole, CAPITALS, ""))).alias("n_capitals"),
    )
    measured = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.col("n_symbols"),
        "n_capitals": F.col("n_capitals"),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": repeat_words(words),
    }
    rows = rows.select("key", *(measured[x].cast("bigint").alias(x) for x in MEASUREMENTS))
    failed = sum((F.expr(rule).cast("bigint") * (1 << i) for i, rule in enumerate(RULES.values())), F.lit(0))
    return rows.withColumn("failed", failed).withColumnRenamed("key", key)


def ablations(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """What each rule of a policy does to the corpus: rule, n_failed, and n_only (texts that no other rule catches)."""
    own = ledger.select(F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("failed"))
    patterns = own.groupBy("failed").count()  # at most 2 ** len(RULES) rows, however large the corpus
    bits = {name: 1 << i for i, name in enumerate(RULES) if name in POLICIES[policy]}
    rule = F.explode(F.array(*(F.struct(F.lit(n).alias("rule"), F.lit(b).alias("bit")) for n, b in bits.items())))
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return (
        patterns.select("failed", "count", rule.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only"),
        )
    )
