"""Line-first cleaning: drop failing lines, then reject documents that lose too much.

Boilerplate, menus and symbol noise come in whole lines, so each line is judged
by itself and the good lines of a page survive its bad ones.  A document is
rejected when its text as a whole is too short or too repetitive, or when the
failing lines held most of its words.  Everything runs in SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsales.llm.tables import read

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

# Phrases of cookie banners, menus, footers and script warnings.
BOILERPLATE = (
    "accept all cookies", "we use cookies", "this site uses cookies", "all rights reserved",
    "terms of use", "terms of service", "privacy policy", "sign up for our newsletter",
    "subscribe to our newsletter", "enable javascript", "skip to content", "back to top",
    "share on facebook", "click here to", "alle rechte vorbehalten", "tous droits réservés",
    "todos los derechos reservados",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the document rules that follow them.

    ``symbols_per_word`` and ``shouts_per_word`` are the most symbols and
    exclamation marks a line may hold for each word.  A line of fewer than
    ``menu_words`` words needs closing punctuation.  A line naming a
    boilerplate phrase fails up to ``boilerplate_words`` words; longer prose
    may mention one.  A document keeps its place while its failing lines hold
    at most ``lost_share`` of its words.
    """

    symbols_per_word: float = 0.3
    shouts_per_word: float = 0.5
    menu_words: int = 3
    boilerplate_words: int = 25
    lost_share: float = 0.5
    min_words: int = 50
    repeat_share: float = 0.5


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """Number of words inside 3-word windows that occur twice or more in the text."""
    def windows(w: Column) -> Column:
        return F.slice(F.transform(w, lambda x, i: F.struct(
            F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i"))),
            1, F.greatest(F.size(w) - 2, F.lit(0)))

    def repeated(s: Column) -> Column:
        return F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]))

    def covered(p: Column) -> Column:
        return F.aggregate(F.transform(p, lambda x, k: F.least(F.lit(3), F.get(p, k + 1) - x)),
                           F.lit(0), lambda total, n: total + n)

    ordered = F.sort_array(bind(words, windows))
    places = F.sort_array(F.transform(bind(ordered, repeated), lambda x: x["i"]))
    return bind(places, covered).cast("long")


def _judged_lines(text: Column, rules: LineRules) -> Column:
    phrases = "(?i)" + "|".join(BOILERPLATE)

    def judge(line: Column) -> Column:
        def verdict(words: Column) -> Column:
            noisy = F.regexp_count(line, F.lit(SYMBOL)) > words * rules.symbols_per_word
            shouting = F.regexp_count(line, F.lit("!")) > words * rules.shouts_per_word
            menu = (words < rules.menu_words) & ~line.rlike(r"[.!?:;…。！？][\"'”’»)\]]*[\x20\x09-\x0D]*$")
            boilerplate = (words <= rules.boilerplate_words) & line.rlike(phrases)
            # One exclamation mark is an ordinary end of a short line.
            shouting = shouting & (F.regexp_count(line, F.lit("!")) > 1)
            return F.struct(line.alias("line"), words.alias("words"),
                            ((words == 0) | ~(noisy | shouting | menu | boilerplate)).alias("good"))
        return bind(F.regexp_count(line, F.lit(WORD)), verdict)

    return F.transform(F.split(text, "\n", -1), judge)


def assess(docs: DataFrame, text: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """One row per document with the column ``doc`` (all its columns) and ``quality``.

    ``quality`` holds the counts behind the verdict, the text left after line
    cleaning (``clean_text``) and ``kept``.  A null or empty text has no words
    and is rejected.  Repeated rows are judged alike.
    """
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                      F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"))
    row = row.withColumn("_words", F.filter(F.split("_text", SPACE), lambda w: w != ""))
    row = row.withColumn("_lines", _judged_lines(F.col("_text"), rules))
    full_lines = F.transform(F.filter("_lines", lambda x: x["words"] > 0), lambda x: x["line"])
    good = F.filter("_lines", lambda x: x["good"])
    row = row.select(
        "doc",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        bind(full_lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).alias("n_repeat_words"),
        F.aggregate(good, F.lit(0), lambda n, x: n + x["words"]).cast("long").alias("good_words"),
        F.array_join(F.transform(good, lambda x: x["line"]), "\n").alias("clean_text"))
    failed = ((F.col("n_words") < rules.min_words)
              | (F.col("n_repeat_words") > F.col("n_words") * rules.repeat_share))
    lost = (F.col("n_words") - F.col("good_words")) > F.col("n_words") * rules.lost_share
    return row.select("doc", F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~lost).alias("kept"), "good_words", "clean_text").alias("quality"))


def clean(docs: DataFrame, text: str = "text", length: str = "n_chars",
          rules: LineRules = LineRules()) -> DataFrame:
    """The kept documents with their cleaned texts, in the columns of ``docs``.

    ``length``, where ``docs`` has it, is set to the new text's characters.
    """
    judged = assess(docs, text, rules).where("quality.kept")
    changed = {text: F.col("quality.clean_text"),
               length: F.length("quality.clean_text").cast(dict(docs.dtypes).get(length, "long"))}
    return judged.select(*[(changed[c] if c in changed else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and the verdict for every document."""
    judged = assess(read(spark, root, "documents").select("doc_id", "text"))
    return judged.select("doc.doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")])
