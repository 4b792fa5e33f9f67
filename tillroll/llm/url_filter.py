"""Allowing or blocking web addresses, by rules and a learned judge.

Rules such as ``example.org/es/`` decide the addresses that they fit.  Gradient
boosted trees judge the others from the look of the address: its length, depth,
share of digits, entropy and parameters, and how often labelled addresses with
the same host suffix or the same first folder were blocked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.site_lines import host_of
from tillroll.llm.stages import settled

#: (verdict, host and path) in the form that a rule is written in.
RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]
PRIOR = 10  # labelled addresses that the overall share counts for in each suffix's share


def path_of(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule whose host is ``host`` or a parent domain of it and
    whose path begins ``path``; null if none fits."""

    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)

    ordered = sorted({rule for _, rule in rules}, key=lambda x: (-len(x), x))
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in ordered], F.lit(None).cast("string"))


def _entropy(text: Column) -> Column:
    """Bits per character by the text's own character frequencies."""
    size = F.length(text)
    total = F.aggregate(
        F.array_distinct(F.split(text, "")),
        F.lit(0.0),
        lambda sum_, char: sum_ + F.coalesce(
            (size - F.length(F.replace(text, char, F.lit("")))) * F.log2(size - F.length(F.replace(text, char, F.lit("")))),
            F.lit(0.0),
        ),
    )
    return F.when(size > 0, F.log2(size) - total / size).otherwise(0.0)


def _lexical(urls: DataFrame) -> DataFrame:
    """``urls`` (``url``, ``host``, ``path``) with the features of each address and its groups."""
    url = F.coalesce(F.col("url"), F.lit(""))
    size = F.length(url).cast("double")
    return urls.withColumns({
        "f_length": size,
        "f_depth": F.size(F.split("path", "/")).cast("double"),
        "f_digits": F.coalesce(F.length(F.regexp_replace(url, "[^0-9]", "")) / F.nullif(size, F.lit(0.0)), F.lit(0.0)),
        "f_entropy": _entropy(url),
        "f_parameters": F.length(F.regexp_replace(url, "[^=]", "")).cast("double"),
        "top": F.substring_index("host", ".", -1),
        "site": F.substring_index("host", ".", -2),
        "folder": F.element_at(F.split(F.concat("path", F.lit("//")), "/"), 2),
    })


LEXICAL = ["f_length", "f_depth", "f_digits", "f_entropy", "f_parameters"]
GROUPS = ["top", "site", "folder"]


def _with_shares(urls: DataFrame, shares: dict[str, DataFrame], overall: float) -> DataFrame:
    """Adds the blocked share of each group."""
    joined = reduce(lambda df, name: df.join(shares[name], name, "left"), GROUPS, urls)
    filled = joined.withColumns({f"s_{x}": F.coalesce(f"s_{x}", F.lit(overall)) for x in GROUPS})
    return VectorAssembler(inputCols=[*LEXICAL, *[f"s_{x}" for x in GROUPS]], outputCol="features").transform(filled)


def judge_urls(
    pages: DataFrame,
    rules: list[tuple[str, str]] = RULES,
    id_col: str = "page_id",
    url_col: str = "url",
    sample: int = 20_000,
    trees: int = 12,
    depth: int = 4,
) -> DataFrame:
    """A verdict for every page.

    The blocked shares come from all distinct addresses labelled by the rules.
    The trees are trained on at most ``sample`` of them, picked by a hash.  Returns ``id_col``, ``host``,
    ``path``, ``rule`` (the longest that fits, else null), ``verdict``
    (``allow`` or ``block``) and ``block_score``, the trees' probability.  Null
    addresses and those without ``://`` have an empty host and path.  Without
    labelled addresses of both kinds, the score is the overall blocked share
    (0 without any).  Repeated rows give repeated results,
    and an empty table gives an empty one.
    """
    urls = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path")
    ).withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = F.col("rule").isin([rule for verdict, rule in rules if verdict == "block"])
    labelled = settled(
        _lexical(
            urls.filter("rule IS NOT NULL").select("url", "host", "path", blocked.cast("double").alias("label"))
            .distinct()
        ).select("url", "label", *LEXICAL, *GROUPS),
        "labelled-urls",
    )
    counts = labelled.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("blocked")).first()
    overall = counts["blocked"] / max(1, counts["n"])

    judged = _lexical(urls)
    if 0 < counts["blocked"] < counts["n"]:
        shares = {
            name: settled(
                labelled.groupBy(name).agg(((F.sum("label") + PRIOR * overall) / (F.count("*") + PRIOR)).alias(f"s_{name}")),
                f"blocked-by-{name}",
            )
            for name in GROUPS
        }
        some = settled(labelled.orderBy(F.xxhash64("url"), "url").limit(sample), "training-urls")
        model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1).fit(
            _with_shares(some, shares, overall).select("features", "label")
        )
        judged = model.transform(_with_shares(judged, shares, overall)).withColumn(
            "block_score", vector_to_array("probability")[1]
        )
    else:
        judged = judged.withColumn("block_score", F.lit(overall))
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    by_rule = F.when(blocked, "block").otherwise("allow")
    return judged.select(
        F.col("id").alias(id_col),
        "host",
        "path",
        "rule",
        F.when(F.col("rule").isNotNull(), by_rule).otherwise(learned).alias("verdict"),
        "block_score",
    )
