"""Allow or block URLs by host rules and, beyond them, by boosted trees on the URL's form."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SUFFIX_LABELS = (1, 2, 3)
FEATURES = ["url_length", "host_length", "labels", "depth", "digit_ratio", "hyphens", "entropy",
            "parameters", *(f"suffix_{n}" for n in SUFFIX_LABELS)]


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, below a path."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def deciding_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """A struct of name and verdict of the longest rule that fits; null if none does.

    The rules become one expression, which suits some hundreds of them.
    """
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: (-len(r.name), r.name))]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<name:string,verdict:string>")


def _suffix(labels: int) -> Column:
    return F.substring_index("host", ".", -labels)


def _lexical(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path, ...) with the features that need nothing but the URL."""
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    shares = F.transform(F.array_distinct(F.split(url, "")),
                         lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length)
    entropy = F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    return urls.withColumns({
        "url_length": F.length(url), "host_length": F.length("host"),
        "labels": F.size(F.split("host", r"\.")),
        "depth": F.size(F.filter(F.split("path", "/"), lambda part: part != "")),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / length,
        "hyphens": F.length("host") - F.length(F.replace("host", F.lit("-"), F.lit(""))),
        "entropy": entropy,
        "parameters": F.size(F.split(F.regexp_extract(url, r"\?([^#]*)", 1), "[&;]"))
        * F.contains(url, F.lit("?")).cast("int")})


class UrlModel:
    """Boosted trees and the share of unwanted URLs below each host suffix."""

    def __init__(self, trees: GBTClassificationModel | None, suffixes: list[DataFrame], share: float):
        self.trees, self.suffixes, self.share = trees, suffixes, share

    def features(self, urls: DataFrame) -> DataFrame:
        def with_share(rows: DataFrame, known: tuple[int, DataFrame]) -> DataFrame:
            labels, shares = known
            return rows.withColumn("suffix", _suffix(labels)).join(shares, "suffix", "left").withColumn(
                f"suffix_{labels}", F.coalesce("suffix_share", F.lit(self.share))).drop("suffix", "suffix_share")

        rows = reduce(with_share, zip(SUFFIX_LABELS, self.suffixes), _lexical(urls))
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)

    def judge(self, urls: DataFrame) -> DataFrame:
        """``urls`` (url, host, path, ...) with ``unwanted``, 1.0 or 0.0."""
        if self.trees is None:
            return urls.withColumn("unwanted", F.lit(float(self.share > 0.5)))
        kept = [*urls.columns, F.col("prediction").alias("unwanted")]
        return self.trees.transform(self.features(urls)).select(*kept)


def _with_parts(urls: DataFrame) -> DataFrame:
    return urls.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})


def labelled_by_rules(urls: DataFrame, rules: list[Rule], url_col: str = "url") -> DataFrame:
    """(url, unwanted) of every URL that a rule decides, as examples for those that none does."""
    rows = _with_parts(urls.select(F.col(url_col).alias("url")))
    rule = deciding_rule(rules, F.col("host"), F.col("path"))
    return rows.select("url", (rule["verdict"] == "block").cast("int").alias("unwanted")).where("unwanted is not null")


def train_url_model(labelled: DataFrame, max_rows: int = 20_000, prior_rows: int = 20, rounds: int = 10,
                    depth: int = 4, seed: int = 42) -> UrlModel:
    """Fit on ``labelled`` (url, unwanted 0 or 1; rows with a null are left out).

    Suffix shares count every labelled URL and lean to the overall share by
    ``prior_rows``.  The trees are fitted on about ``max_rows`` different URLs drawn by a
    hash of the URL, and both labels weigh the same, since examples don't tell how common unwanted
    URLs are elsewhere.  With one label only there are no trees and every URL gets it.
    """
    rows = _with_parts(labelled.select("url", F.col("unwanted").cast("double").alias("label")).dropna())
    total, unwanted, different = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0)),
                                          F.approx_count_distinct("url")).first()
    share = unwanted / total if total else 0.0
    if not 0 < share < 1:
        return UrlModel(None, [], share)
    suffixes = [rows.groupBy(_suffix(n).alias("suffix")).agg(
        ((F.sum("label") + share * prior_rows) / (F.count("*") + prior_rows)).alias("suffix_share"))
        for n in SUFFIX_LABELS]
    draw = F.pmod(F.xxhash64(F.lit(seed), "url"), F.lit(1_000_000))
    drawn = rows.where(draw < 1_000_000 * max_rows / different).distinct()
    model = UrlModel(None, suffixes, share)
    trees = GBTClassifier(maxIter=rounds, maxDepth=depth, seed=seed, weightCol="weight")
    weight = F.when(F.col("label") == 1, 0.5 / share).otherwise(0.5 / (1 - share))
    model.trees = trees.fit(model.features(drawn).select("features", "label", weight.alias("weight")))
    return model


def url_verdicts(urls: DataFrame, rules: list[Rule], model: UrlModel, id_col: str = "page_id",
                 url_col: str = "url") -> DataFrame:
    """Per URL its host, path, the rule that decides it if any, and the verdict.

    The longest rule that fits wins; the model judges all other URLs.  One row per
    input row.  A null URL or one without ``://`` has an empty host and path, fits no
    rule and is left to the model.
    """
    rows = _with_parts(urls.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")))
    judged = model.judge(rows.withColumn("decided", deciding_rule(rules, F.col("host"), F.col("path"))))
    by_model = F.when(F.col("unwanted") > 0.5, "block").otherwise("allow")
    return judged.select(F.col("id").alias(id_col), "host", "path", F.col("decided.name").alias("rule"),
                         F.coalesce("decided.verdict", by_model).alias("verdict"))
