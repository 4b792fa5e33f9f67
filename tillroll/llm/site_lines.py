"""Boilerplate lines of web pages, by how many pages of a site share them.

Menus, banners and footers repeat within one site and are rare elsewhere, so a
line is judged against its own host: the pages that contain it divided by all
pages of the host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.stages import ascii_lower, settled

MASK = "\u0001"
SHORT_PAGE = 20_000


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end in
    lower case; empty where there is none."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)), F.lit(""))


def _masked(html: Column, opening: str, closing: str) -> Column:
    """``html`` with ``MASK`` for each ``<`` before ``opening`` that no ``closing`` follows.

    Such an opening hides nothing, but a pattern would follow each one to the
    end of the page.  On a page of up to ``SHORT_PAGE`` characters that costs less
    than this search, and the lines are the same either way.
    """
    def masked(page: Column) -> Column:
        closed = F.regexp_extract(page, f"(?is)^.*{closing}", 0)
        rest = F.substring(page, F.length(closed) + 1, F.length(page))
        whole = F.concat(closed, F.regexp_replace(rest, f"(?i)<(?={opening})", MASK))
        return F.when(F.length(page) > SHORT_PAGE, whole).otherwise(page)

    return F.transform(F.array(html), masked)[0]


def html_lines(html: Column) -> Column:
    """The visible lines of a page: one for each block element, without tags,
    scripts, styles and comments, and with white space collapsed."""
    seen = F.coalesce(html, F.lit(""))
    for opening, closing in (("!--", "-->"), ("script", r"</script\s*>"), ("style", r"</style\s*>")):
        seen = _masked(seen, opening, closing)
    seen = F.regexp_replace(seen, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    seen = _masked(F.replace(seen, F.lit(MASK), F.lit("<")), "", ">")
    seen = F.regexp_replace(
        seen, r"(?i)<(?:/?(?:p|div|li|ul|ol|h[1-6]|tr|table|nav|article|section|header|footer|title|head|body)\b[^>]*|br\b[^>]*)>", "\n"
    )
    seen = F.replace(F.regexp_replace(seen, r"<[^>]*>", ""), F.lit(MASK), F.lit("<"))
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&nbsp;", " "), ("&amp;", "&")):
        seen = F.replace(seen, F.lit(entity), F.lit(char))
    lines = F.transform(F.split(seen, r"[\r\n]+"), lambda x: F.trim(F.regexp_replace(x, r"\s+", " ")))
    return F.filter(lines, lambda x: x != "")


def drop_site_lines(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    max_ratio: float = 0.2,
    min_pages: int = 3,
) -> DataFrame:
    """The text of every page without the lines common on its site.

    A line goes if at least ``min_pages`` pages of the host and more than
    ``max_ratio`` of them contain it.  Returns ``id_col``, ``host``, ``text``,
    ``n_lines`` and ``n_dropped``.  Pages without a host have no site to
    compare with and keep all lines; null pages are empty.  A line counts once
    a page however often the page repeats it.  Repeated rows are pages of their
    own; an empty table gives an empty result.
    """
    lines = settled(
        pages.select(
            F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), html_lines(F.col(html_col)).alias("lines")
        ),
        "page-lines",
    )
    hashes = F.transform("lines", lambda x: F.xxhash64(x))
    sited = lines.filter("host <> ''")
    totals = sited.groupBy("host").agg(F.count("*").alias("pages"))
    common = (
        sited.select("host", F.explode(F.array_distinct(hashes)).alias("line"))
        .groupBy("host", "line").agg(F.count("*").alias("with_line"))
        .filter(F.col("with_line") >= min_pages)
        .join(totals, "host")
        .filter(F.col("with_line") > F.lit(max_ratio) * F.col("pages"))
        # A host has at most (mean lines a page) / max_ratio such lines.
        .groupBy("host").agg(F.collect_list("line").alias("common"))
    )
    judged = lines.join(settled(common, "site-lines"), "host", "left").withColumn(
        "left",
        F.when(F.col("common").isNull(), F.col("lines")).otherwise(
            F.filter("lines", lambda x: ~F.array_contains(F.col("common"), F.xxhash64(x)))
        ),
    )
    return judged.select(
        F.col("id").alias(id_col),
        "host",
        F.array_join("left", "\n").alias("text"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size("left")).alias("n_dropped"),
    )
