"""Allowing and blocking web addresses by rules, and by a model beyond them.

A rule names a host, with all its subdomains, and the beginning of a path; the
longest rule that fits decides.  The addresses that rules decide are labelled
examples for the rest: gradient-boosted trees learn from the look of an address
(lengths, depth, digits, entropy, parameters) and from how often its domain
ending and its first path part were blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsales.llm.tables import read, saved

FEATURES = ("url_length", "host_length", "path_length", "host_labels", "path_depth", "digit_share", "hyphens",
            "host_entropy", "parameters", "suffix_blocked", "section_blocked", "both_blocked")


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


RULES = (Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
         Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))


def with_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host`` (A-Z in lower case) and ``path``; both empty for a null or a text without ``://``."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    return pages.withColumn("host", F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) \
        .withColumn("path", part(2))


def matching_rule(rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null."""
    fits = [F.when(F.concat(F.lit("."), "host").endswith(f".{r.host}") & F.col("path").startswith(r.path),
                   F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"),
                            F.lit(r.verdict).alias("verdict"))) for r in rules]
    return F.array_max(F.array_compact(F.array(*fits)))


def _lexical(judged: DataFrame, url: str) -> DataFrame:
    whole = F.coalesce(F.col(url), F.lit(""))
    letters = F.array_distinct(F.split("host", ""))
    length = F.greatest(F.length("host"), F.lit(1))

    def surprise(total: Column, letter: Column) -> Column:
        share = (F.length("host") - F.length(F.replace("host", letter, F.lit("")))) / length
        return total - F.when((letter != "") & (share > 0), share * F.log2(share)).otherwise(0.0)

    return judged.select(
        "*", F.length(whole).alias("url_length"), F.length("host").alias("host_length"),
        F.length("path").alias("path_length"), F.size(F.split("host", r"\.")).alias("host_labels"),
        F.regexp_count("path", F.lit("/")).alias("path_depth"),
        (F.regexp_count(whole, F.lit("[0-9]")) / F.greatest(F.length(whole), F.lit(1))).alias("digit_share"),
        F.regexp_count("host", F.lit("-")).alias("hyphens"),
        F.aggregate(letters, F.lit(0.0), surprise).alias("host_entropy"),
        F.regexp_count(whole, F.lit("[?&][^=&#]+=")).alias("parameters"),
        F.substring_index("host", ".", -2).alias("suffix"),
        F.element_at(F.split(F.concat("path", F.lit("/")), "/"), 2).alias("section"))


def _with_blocked_shares(lexical: DataFrame) -> DataFrame:
    """How often labelled addresses of the same ending, first path part, or both were blocked.

    The counts cover all labelled rows.  Rare values lean towards one half.
    """
    blocked = F.when(F.col("known.verdict") == "block", 1).otherwise(0)
    labelled = lexical.where("known is not null").groupBy("suffix", "section").agg(
        F.sum(blocked).alias("blocked"), F.count("*").alias("n"))
    labelled = saved(labelled, "labelled-parts")
    out = lexical
    for name, keys in (("suffix_blocked", ["suffix"]), ("section_blocked", ["section"]), ("both_blocked", ["suffix", "section"])):
        shares = saved(labelled.groupBy(*keys).agg(
            ((F.sum("blocked") + 5) / (F.sum("n") + 10)).alias(name)), name.replace("_", "-"))
        out = out.join(shares, keys, "left").fillna(0.5, [name])
    return out


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, url: str = "url",
               sample: int = 20_000, trees: int = 12, depth: int = 4) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    The model is fitted on at most ``sample`` of the labelled addresses, chosen
    by hash.  Where all labels agree, or none exist, their verdict (or allow)
    holds for the rest.  Null addresses are judged as empty ones.  Columns of
    these names in ``pages`` are replaced.
    """
    inputs = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "block_score")]
    packed = pages.select(F.struct(*inputs).alias("page"), F.col(url).alias("_url"))
    parts = with_parts(packed, "_url").withColumn("known", matching_rule(rules))
    featured = _with_blocked_shares(_lexical(parts, "_url"))
    label = F.when(F.col("known.verdict") == "block", 1.0).otherwise(0.0)
    labelled = saved(featured.where("known is not null").select(label.alias("label"), *FEATURES)
                     .orderBy(F.xxhash64(*FEATURES)).limit(sample), "labelled-urls")
    kinds = [r[0] for r in labelled.select("label").distinct().collect()]
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
    if len(kinds) == 2:
        model = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=trees, maxDepth=depth, seed=7).fit(
            vectors.transform(labelled))
        scored = model.transform(vectors.transform(featured)).withColumn(
            "block_score", F.element_at(vector_to_array("probability"), 2))
    else:
        scored = featured.withColumn("block_score", F.lit(float(kinds[0]) if kinds else 0.0))
    learned = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return scored.select(*[F.col(f"page.`{c}`").alias(c) for c in inputs], "host", "path", F.col("known.rule").alias("rule"),
                         F.coalesce("known.verdict", learned).alias("verdict"), "block_score")


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Rule and verdict for the address of every page."""
    return judge_urls(read(spark, root, "pages").select("page_id", "url"))
