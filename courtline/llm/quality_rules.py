"""Rule-based quality checks in built-in functions: word statistics and distribution divergence.

Two histograms of a text, of its character classes and of common function words, are
compared with those of the corpus in each language by the Jensen-Shannon divergence (base 2,
from 0 to 1). A text far from every language is no prose: capitals, symbols, lists or
repeated words. Short texts have noisy histograms, so those below a minimum are not judged.

Null and empty texts have no words; they fail the length rule. Without any reference text
no document is judged by divergence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.tables import read_documents
from courtline.session import run_dir

#: Frequent function words by language.
COMMON_WORDS = {
    "en": "the of and to in a is that it for on was be with as by this are at from",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au plus pas",
    "es": "de la que el en y a los del se las por un para con no una su al lo",
}
#: Character classes after lower-case letters, which are counted first; the rest is one more class.
CLASSES = (r"[\x20\x09-\x0D]+", r"\p{Lu}+", "[.,;:!?'\"()-]+", "[0-9]+")
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Common words that a text must have before their histogram is judged.
MIN_COMMON = 30
MAX_CLASS_DIVERGENCE = 0.1
MAX_WORD_DIVERGENCE = 0.6


def _repeated_words(words: str) -> list[tuple[str, Column]]:
    """Steps to the number of words in three-word windows that occur twice or more.

    Each window becomes its hash and its position, so one sort brings equal windows together.
    """
    def word(i: Column) -> Column:
        return F.get(words, i)

    def same(x: Column, other: Column) -> Column:
        return x["hash"] == other["hash"]

    windows = F.transform(words, lambda w, i: F.struct(F.xxhash64(w, word(i + 1), word(i + 2)).alias("hash"), i.alias("at")))
    return [
        ("windows", F.sort_array(F.slice(windows, 1, F.greatest(F.size(words) - 2, F.lit(0))))),
        ("repeats", F.sort_array(F.transform(
            F.filter("windows", lambda x, i: same(x, F.get("windows", i - 1)) | same(x, F.get("windows", i + 1))),
            lambda x: x["at"]))),
        ("n_repeat_words", F.aggregate(
            F.transform("repeats", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("repeats", i + 1) - p, F.lit(3)))),
            F.lit(0).cast("long"), lambda total, n: total + n)),
    ]


def text_statistics(docs: DataFrame) -> DataFrame:
    """Per document: word statistics, character class counts and counts of common words."""
    out = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("body"))
    out = out.withColumns({"words": F.array_remove(F.split("body", SPACE), ""),
                           "lines": F.filter(F.split("body", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))})
    for name, step in _repeated_words("words"):
        out = out.withColumn(name, step)
    known = sorted({w for words in COMMON_WORDS.values() for w in words.split()})
    out = out.withColumns({
        "common": F.sort_array(F.filter("words", lambda w: w.isin(known))),
        "rest0": F.regexp_replace("body", r"\p{Ll}+", "")})
    for i, group in enumerate(CLASSES):
        out = out.withColumn(f"rest{i + 1}", F.regexp_replace(f"rest{i}", group, ""))
    lengths = [F.length("body"), *(F.length(f"rest{i}") for i in range(len(CLASSES) + 1))]
    counts = [a - b for a, b in zip(lengths, [*lengths[1:], F.lit(0)], strict=True)]
    out = out.withColumn("distinct", F.array_distinct("common"))
    return out.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"),
        (F.length("body") - counts[1]).cast("long").alias("word_chars"),
        (F.length("rest0") - F.length(F.translate("rest0", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.array(*counts).alias("classes"),
        F.map_from_arrays("distinct", F.transform("distinct", lambda w, i: F.coalesce(
            F.array_position("common", F.get("distinct", i + 1)), F.size("common") + 1)
            - F.array_position("common", w))).alias("common"))


def language_references(statistics: DataFrame) -> dict[str, tuple[dict, dict]]:
    """Shares of character classes and of common words in all texts of each known language."""
    rows = statistics.where(F.col("lang").isin(*COMMON_WORDS))
    classes = rows.select("lang", F.posexplode("classes").alias("key", "n"))
    words = rows.select("lang", F.explode("common").alias("key", "n"))
    found: dict[str, tuple[dict, dict]] = {lang: ({}, {}) for lang in COMMON_WORDS}
    for at, part in enumerate((classes, words)):
        # One row for each language and class or listed word.
        for lang, key, n in part.groupBy("lang", "key").agg(F.sum("n")).collect():
            found[lang][at][key] = n
    return {lang: tuple({k: n / sum(h.values()) for k, n in h.items()} for h in both)
            for lang, both in found.items() if all(sum(h.values()) for h in both)}


def _divergence(shares: Column, reference: list[float]) -> Column:
    """Jensen-Shannon divergence of an array of shares from fixed shares."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    both = F.zip_with(shares, F.array(*map(F.lit, reference)), lambda p, q: part(p, q) + part(q, p))
    return F.aggregate(both, F.lit(0.0), lambda total, x: total + x) / 2


def judge(statistics: DataFrame, references: dict[str, tuple[dict, dict]]) -> DataFrame:
    """Add each text's least divergence from a language, and the verdict of all rules."""
    known = sorted({w for words in COMMON_WORDS.values() for w in words.split()})
    n_common = F.aggregate(F.map_values("common"), F.lit(0).cast("long"), lambda total, n: total + n)
    out = statistics.withColumns({
        "n_common": n_common,
        "n_chars": F.aggregate("classes", F.lit(0), lambda total, n: total + n)})
    out = out.withColumns({
        "class_shares": F.transform("classes", lambda n: n / F.greatest("n_chars", F.lit(1))),
        "word_shares": F.transform(F.array(*map(F.lit, known)),
                                   lambda w: F.coalesce(F.element_at("common", w), F.lit(0)) / F.greatest("n_common", F.lit(1)))})

    def least(name: str, at: int, keys: list) -> Column:
        found = [_divergence(F.col(name), [both[at].get(k, 0.0) for k in keys]) for both in references.values()]
        return F.array_min(F.array(*found)) if found else F.lit(0.0)

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    out = out.withColumns({"class_divergence": least("class_shares", 0, list(range(len(CLASSES) + 2))),
                           "word_divergence": least("word_shares", 1, known), "base_failed": failed})
    far = (F.col("class_divergence") > MAX_CLASS_DIVERGENCE) | (
        (F.col("n_common") >= MIN_COMMON) & (F.col("word_divergence") > MAX_WORD_DIVERGENCE))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                      (~F.col("base_failed") & ~far).alias("kept"), "class_divergence", "word_divergence")


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Word statistics and the rules' verdict on every document.

    The statistics are written once: the references need all of them before any is judged.
    """
    path = run_dir(spark, "text-statistics")
    text_statistics(read_documents(spark, root)).write.parquet(path)
    statistics = spark.read.parquet(path)
    return judge(statistics, language_references(statistics))
