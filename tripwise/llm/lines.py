"""Removes lines that many pages of one site share, such as menus and legal notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.llm.lineage import broadcast_below, stored

# A line on more than half of at least this many pages belongs to the site, whatever else they hold.
SURE_PAGES = 10


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _length(lines: Column) -> Column:
    return F.aggregate(lines, F.lit(0), lambda total, line: total + line["size"])


def _by_site(lines: DataFrame) -> DataFrame:
    """Rows ``(of, frequent)``: the hashes of ``lines(site, key)`` as one array per site, broadcast while they are few."""
    arrays = stored(lines.groupBy("site").agg(F.collect_list("key").alias("frequent")), "frequent-lines")
    return broadcast_below(arrays.withColumnRenamed("site", "of"), 8 * F.size("frequent") + 64)


def frequent_lines(pages: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """Rows ``(of, frequent)``: hashes of the boilerplate lines of each site.

    ``pages`` has the columns ``site`` and ``text``. A line is shared when over ``max_ratio`` of
    a site's pages hold it, and ``min_pages`` of them, since two pages may agree by chance, or
    all pages of a smaller site. A site has fewer than (mean lines per page / ``max_ratio``)
    such lines, so its array stays short however many pages it has. Counts are summed within
    each task before they are sent on.

    The text of an article does not become boilerplate by being copied. Pages with the same set
    of lines count as one. Near copies, which differ in a line or two, share nearly all of their
    text; so a shared line is boilerplate only if its pages hold mostly other text on average,
    or if it stands on over half of a site's pages, more than a group of copies would fill.
    """
    known = F.transform(F.filter(_lines(F.col("text")), lambda x: F.trim(x) != ""), lambda x: F.struct(_key(x).alias("key"), F.length(F.trim(x)).alias("size")))
    contents = pages.select("site", F.array_sort(F.array_distinct(known)).alias("lines")).where(F.size("lines") > 0).distinct()
    contents = stored(contents, "page-lines")
    totals = contents.groupBy("site").agg(F.count("*").alias("pages")).withColumnRenamed("site", "total_of")
    held = contents.select("site", F.explode("lines.key").alias("key")).groupBy("site", "key").agg(F.count("*").alias("n"))
    enough = (F.col("n") > max_ratio * F.col("pages")) & (F.col("n") >= F.least(F.lit(min_pages), F.col("pages")))
    shared = held.where("n > 1").join(totals, F.col("site").eqNullSafe(F.col("total_of"))).where(enough)
    shared = stored(shared.select("site", "key", ((F.col("n") >= SURE_PAGES) & (F.col("n") * 2 > F.col("pages"))).alias("sure")), "shared-lines")

    common = F.filter("lines", lambda x: F.array_contains(F.col("frequent"), x["key"]))
    mixed = contents.join(_by_site(shared), F.col("site").eqNullSafe(F.col("of"))).select("site", "lines", common.alias("common"))
    own = mixed.select("site", F.explode("common.key").alias("key"), (1 - _length(F.col("common")) / _length(F.col("lines"))).alias("own"))
    own = own.groupBy(F.col("site").alias("own_of"), F.col("key").alias("own_key")).agg(F.avg("own").alias("own"))
    judged = shared.join(own, F.col("site").eqNullSafe(F.col("own_of")) & (F.col("key") == F.col("own_key")))
    return _by_site(judged.where("sure OR own >= 0.5").select("site", "key"))


def drop_site_boilerplate(
    docs: DataFrame, site: Column, text_col: str = "text", max_ratio: float = 0.01, min_pages: int = 3
) -> DataFrame:
    """``docs`` with the boilerplate lines removed from ``text_col``, all other columns intact.

    A line is boilerplate on a site when more than ``max_ratio`` of its pages and at least
    ``min_pages`` hold it, or all pages of a smaller site, blanks at its ends aside, unless these
    pages are copies of each other (see ``frequent_lines``). The ratio is low because large sites
    have many sections, each with a menu and notes of its own. Pages that hold nothing but
    boilerplate stay whole, since such lines are all the text they have.

    Empty lines stay. Null texts stay null. Rows without a site form one site. Repeated rows
    each keep their row. Other columns may have any name. An empty table gives no rows.
    """
    found = frequent_lines(docs.select(site.alias("site"), F.col(text_col).alias("text")), max_ratio, min_pages)
    rows = docs.select(F.struct("*").alias("doc"), site.alias("site"), F.col(text_col).alias("text"))
    joined = rows.join(found, F.col("site").eqNullSafe(F.col("of")), "left")
    kept = F.array_join(F.filter(_lines(F.col("text")), lambda x: ~F.array_contains(F.col("frequent"), _key(x))), "\n")
    text = F.when(F.col("frequent").isNotNull() & kept.rlike(r"[^ \n]"), kept).otherwise(F.col("text"))
    return joined.select("doc", text.alias("text")).select(
        *(F.col("text").alias(c) if c == text_col else F.col(f"doc.`{c}`") for c in docs.columns)
    )


def visible_lines(html: Column) -> Column:
    """Text of a web page with one line per block: scripts, styles, comments and tags removed."""
    bare = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>", "")
    broken = F.regexp_replace(bare, r"(?i)</?(p|div|li|ul|ol|br|h[1-6]|tr|table|nav|article|title|head|body|footer|header)\b[^>]*>", "\n")
    plain = F.regexp_replace(broken, r"<[^>]*>", "")
    return F.trim(F.regexp_replace(plain, r"\s*\n\s*", "\n"))
