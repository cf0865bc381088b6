"""URL filter: list rules first, gradient-boosted trees on lexical features for the rest.

The trees learn from labelled URLs. Their features are lengths, depth, digit share, character
entropy, parameter counts and statistics of the host's suffixes; the text of a page is never
read. A null URL, or one without ``://``, has an empty host and path and no rule.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkanalytics.session import new_work_dir

LEXICAL = ("url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_share",
           "hyphens", "n_parameters", "has_fragment", "host_entropy", "path_entropy",
           "ending_blocked", "domain_blocked")
CHARACTERS = "abcdefghijklmnopqrstuvwxyz0123456789-_.%/"


def split_url(url: str = "url") -> tuple[Column, Column]:
    """Host (ASCII capitals lowered) and path of a URL column; both empty without ``://``."""
    at = F.instr(F.col(url), "://")
    rest = F.when(at > 0, F.expr(f"substring({url}, instr({url}, '://') + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*(/[^?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), path


def longest_rule(rules: list[tuple[str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does.

    A rule is a host, then a path from its first slash on. It fits the host and its
    subdomains if the URL's path starts with the rule's.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _entropy(text: str) -> Column:
    """Shannon entropy, in bits, of the characters that URLs are made of."""
    count = f"(length({text}) - length(replace({text}, c, '')))"
    return F.expr(f"coalesce(aggregate(split('{CHARACTERS}', ''), 0D, (total, c) -> total - "
                  f"if({count} > 0, {count} / length({text}) * log2({count} / length({text})), 0D)), 0D)")


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the features of ``url``, given its ``host`` and ``path``, but for suffix statistics."""
    url = F.coalesce(F.col("url"), F.lit(""))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    return urls.withColumns({
        "url_length": F.length(url).cast("double"), "host_length": F.length("host").cast("double"),
        "path_length": F.length("path").cast("double"), "host_depth": count(F.col("host"), r"\."),
        "path_depth": count(F.col("path"), "/"), "hyphens": count(F.col("host"), "-"),
        "digit_share": count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)),
        "n_parameters": count(url, "[?&][^=&#]+="), "has_fragment": F.contains(url, F.lit("#")).cast("double"),
        "host_entropy": _entropy("host"), "path_entropy": _entropy("path"),
        "ending": F.substring_index("host", ".", -1), "domain": F.substring_index("host", ".", -2)})


def with_suffix_statistics(features: DataFrame, labelled: DataFrame, weight: float = 20.0) -> DataFrame:
    """Add the share of blocked URLs for the last one and two labels of the host.

    Shares are drawn towards one half by ``weight`` URLs, so rare suffixes say little.
    """
    for suffix in ("ending", "domain"):
        share = ((F.sum("label") + weight / 2) / (F.count("*") + weight)).alias(f"{suffix}_blocked")
        features = features.join(labelled.groupBy(suffix).agg(share), suffix, "left").fillna(0.5, [f"{suffix}_blocked"])
    return features


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]], labelled: DataFrame | None = None,
                max_training_urls: int = 50_000, trees: int = 10, depth: int = 4) -> DataFrame:
    """Judge pages (``page_id``, ``url``) by rules, and by learned trees where no rule fits.

    ``labelled`` has ``url`` and ``label`` (1: block); by default the URLs that rules decide
    are the examples. Trees grow on at most about ``max_training_urls`` of them, picked by
    hash; suffix statistics cover all. Without examples of both kinds the rest is allowed.
    Returns ``page_id, host, path, rule, verdict`` and ``block_score`` (null under a rule).
    """
    host, path = split_url()
    pages = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, decided = longest_rule(rules, F.col("host"), F.col("path"))
    judged = pages.withColumns({"rule": rule, "decided": decided})
    if labelled is None:
        examples = judged.filter("rule is not null").withColumn("label", (F.col("decided") == "block").cast("double"))
    else:
        examples = labelled.select("url", host.alias("host"), path.alias("path"), F.col("label").cast("double"))
    examples = lexical_features(examples.filter("label is not null"))
    sizes = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return judged.select("page_id", "host", "path", "rule", F.coalesce("decided", F.lit("allow")).alias("verdict"),
                             F.lit(None).cast("double").alias("block_score"))
    share = min(1.0, max_training_urls / sum(sizes.values()))
    training = examples.filter(F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < int(share * (1 << 20)))
    to_vector = VectorAssembler(inputCols=list(LEXICAL), outputCol="features")
    path = new_work_dir(pages.sparkSession, "url-examples")  # the trees read it many times
    with_suffix_statistics(training, examples).select(*LEXICAL, "label").coalesce(8).write.parquet(path)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1).fit(
        to_vector.transform(pages.sparkSession.read.parquet(path)))
    open_pages = with_suffix_statistics(lexical_features(judged.filter("rule is null")), examples)
    score = vector_to_array("probability")[1]
    scored = model.transform(to_vector.transform(open_pages)).withColumn("block_score", score)
    columns = ["page_id", "host", "path", "rule"]
    return judged.filter("rule is not null").select(
        *columns, F.col("decided").alias("verdict"), F.lit(None).cast("double").alias("block_score")).unionByName(
        scored.select(*columns, F.when(F.col("block_score") >= 0.5, "block").otherwise("allow").alias("verdict"), "block_score"))
