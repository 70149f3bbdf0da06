"""Quality rules whose cutoffs are chosen under a limit on false rejections.

Each rule rejects documents whose score lies above a cutoff. On labelled
documents every cutoff of a rule's grid is tested, from the loosest to the
strictest: is the share of good documents that it rejects below the limit? The
test is the exact binomial one. Testing a rule's cutoffs in a fixed order and
stopping at the first failure needs no correction within the rule; the error
rate is divided by the number of rules and strata (Bonferroni). So with
probability ``confidence`` no stratum loses more than ``max_false_rejection``
of its good documents to the rules together. A stratum with too few labels to
prove a cutoff keeps everything.

Defined results: a null text has no words and fails the base rule. A null
language is a stratum of its own. Unlabelled strata, empty label tables and
labels without a document certify nothing. A document with several labels is
good only if all of them say so. Other columns are carried or ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.session import staged

WORD = r"[^ \t-\r]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5

#: Scores of the rules with their grids of cutoffs, from the loosest to the strictest.
RULES: dict[str, tuple[str, list[float]]] = {
    "symbol_share": ("n_symbols / word_chars", [0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05]),
    "repeated_line_share": ("n_dup_lines / n_lines", [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3]),
    "mean_word_length": ("word_chars / n_words", [30.0, 20.0, 15.0, 12.0, 10.0, 9.0, 8.0]),
}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def with_counts(docs: DataFrame) -> DataFrame:
    """``row`` (the document whole) and the counts the rules use.

    n_words, word_chars, n_symbols, n_lines (with a word), n_dup_lines (equal to
    an earlier one) and n_repeat_words (words in five-word windows found twice or
    more in the text). All of it happens inside the row, without a shuffle. Write
    the result before filtering on a count: a filter moves below the steps that
    compute the count and repeats them.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    hashed = F.transform("words", lambda w: F.xxhash64(w))

    def joined(first: str, second: str, distance: int) -> Column:
        """Hashes of the word runs that ``first`` starts and ``second`` ends, ``distance`` words later."""
        n = F.greatest(F.size(second) - distance, F.lit(0))
        return F.zip_with(F.slice(first, F.lit(1), n), F.slice(second, F.lit(1 + distance), n), lambda a, b: F.xxhash64(a, b))

    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def found_twice(x: Column, k: Column) -> Column:
        return F.coalesce(F.get("placed", k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(
            F.get("placed", k + 1)["h"] == x["h"], F.lit(False)
        )

    repeated = F.sort_array(F.transform(F.filter("placed", found_twice), lambda x: x["i"]))
    covered = F.transform(
        "repeated", lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get("repeated", k + 1) - i, F.lit(WINDOW)))
    )
    none = F.array().cast("array<struct<h:bigint,i:int>>")
    return (
        docs.select(F.struct("*").alias("row"))
        .select("row", text.alias("body"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
        .select(
            "row",
            F.size("words").alias("n_words"),
            F.length(F.array_join("words", "")).alias("word_chars"),
            F.regexp_count("body", F.lit(SYMBOLS)).alias("n_symbols"),
            F.filter(F.split("body", "\n"), lambda x: x.rlike(WORD)).alias("lines"),
            hashed.alias("hashes"),
        )
        .withColumn("pairs", joined("hashes", "hashes", 1))
        .withColumn("fours", joined("pairs", "pairs", 2))
        .withColumn("windows", joined("fours", "hashes", WINDOW - 1))
        .withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed).otherwise(none))
        .withColumn("repeated", repeated)
        .select(
            "row",
            *[F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols")],
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_repeat_words"),
        )
    )


def base_failed() -> Column:
    """Too few words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _score(rule: str) -> Column:
    return F.coalesce(F.try_divide(*[F.col(c).cast("double") for c in RULES[rule][0].split(" / ")]), F.lit(0.0))


def ln_gamma(x: Column) -> Column:
    """Natural logarithm of the gamma function for x >= 1, by Stirling's series from x + 8 on."""
    y = x + 8
    shift = sum((F.log(x + k) for k in range(1, 8)), F.log(x))
    series = 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * y * y * y * y * y)
    return (y - 0.5) * F.log(y) - y + 0.9189385332046727 + series - shift


def binomial_at_most(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p); 1 where k is at or above the mean.

    Below the mean the terms fall from k down, so the sum stops after 40
    standard deviations, where nothing is left to add in double precision.
    """
    k, n = k.cast("double"), n.cast("double")
    top = F.exp(
        ln_gamma(n + 1) - ln_gamma(k + 1) - ln_gamma(n - k + 1) + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p))
    )
    terms = F.least(k, F.ceil(40 * F.sqrt(n * p)) + 40).cast("int")
    tail = F.aggregate(
        F.sequence(F.lit(0), terms),
        F.struct(F.lit(0.0).alias("sum"), top.alias("term")),
        lambda a, j: F.struct(
            (a["sum"] + a["term"]).alias("sum"),
            (a["term"] * (k - j) / (n - k + j + 1) * ((1 - p) / p)).alias("term"),
        ),
        lambda a: a["sum"],
    )
    return F.when(k >= n * p, F.lit(1.0)).otherwise(tail)


def certified_cutoffs(
    counted: DataFrame, labels: DataFrame, max_false_rejection: float = 0.01, confidence: float = 0.95
) -> DataFrame:
    """One row per stratum (lang) with the strictest certified cutoff of each rule, null where none is.

    ``counted`` needs doc_id, lang and the counts of ``with_counts``; ``labels``
    doc_id and quality (1: good). Only counts move, never texts.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    limit = max_false_rejection / len(RULES)
    rejected = [
        F.array(*[F.count_if(_score(rule) > c) for c in cutoffs]).alias(rule) for rule, (_, cutoffs) in RULES.items()
    ]
    tallies = counted.where(~base_failed()).join(good, "doc_id").groupBy("lang").agg(F.count(F.lit(1)).alias("n"), *rejected)
    tallies = staged(tallies, "tallies")
    error = F.lit(1 - confidence) / (len(RULES) * F.greatest(F.lit(tallies.count()), F.lit(1)))

    def strictest(rule: str) -> Column:
        grid = F.array(*[F.lit(c) for c in RULES[rule][1]])
        passed = F.transform(rule, lambda k: binomial_at_most(k, F.col("n"), limit) <= error)
        first_failure = F.coalesce(F.nullif(F.array_position(passed, False), F.lit(0)), F.size(passed) + 1)
        return F.get(grid, (first_failure - 2).cast("int")).alias(rule)

    return tallies.select(F.col("lang").alias("stratum"), *[strictest(rule) for rule in RULES])


def judged(counted: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add base_failed and kept to counted documents with a lang column."""
    over = [F.coalesce(_score(rule) > F.col(f"limits.{rule}"), F.lit(False)) for rule in RULES]
    rejected = over[0]
    for x in over[1:]:
        rejected = rejected | x
    limits = staged(cutoffs, "cutoffs").select("stratum", F.struct(*RULES).alias("limits"))
    return (
        counted.join(limits, F.col("lang").eqNullSafe(F.col("stratum")), "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & ~rejected)
        .drop("stratum", "limits")
    )


def quality_verdicts(docs: DataFrame, labels: DataFrame, **limits: float) -> DataFrame:
    """doc_id, the counts, base_failed and kept for every document (columns doc_id, lang and text)."""
    counted = staged(with_counts(docs.select("doc_id", "lang", "text")).select("row.doc_id", "row.lang", "n_lines", *COUNTS), "counts")
    verdicts = judged(counted, certified_cutoffs(counted, labels, **limits))
    return verdicts.select("doc_id", *COUNTS, "base_failed", "kept")


def passing_documents(docs: DataFrame, labels: DataFrame, **limits: float) -> DataFrame:
    """The documents that pass, with their own columns."""
    counted = staged(with_counts(docs), "counted").withColumn("lang", F.col("row.lang"))
    cutoffs = certified_cutoffs(counted.withColumn("doc_id", F.col("row.doc_id")).drop("row"), labels, **limits)
    return judged(counted, cutoffs).where("kept").select("row.*")
