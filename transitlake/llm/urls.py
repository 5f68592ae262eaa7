"""Allow and block rules for addresses, carried over to the other addresses of the same page."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.components import connected_components
from transitlake.session import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Parameters that name where a visitor came from and not what the page shows.
_TRACKING = r"(?<=[?&])(utm_[^=&#]*|ref|gclid|fbclid)=[^&#]*&?"

# An unclosed tag ends at the next "<", and no pattern tries a run of characters twice.
_TAG = re.compile(r"""<(link|meta|base)\b((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>""", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""(?<![a-z-])([a-z-]++)\s*+=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_REFRESH = re.compile(r"""\burl\s*=\s*(?:"([^"]*)|'([^']*)|([^\s"']+))""", re.IGNORECASE)


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``; empty without a host."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def page_key(url: Column) -> Column:
    """What spellings of one address share: no scheme, fragment, tracking parameter or last slash."""
    rest = F.regexp_replace(F.regexp_replace(F.regexp_extract(url, r"://[^/?#]*([^#]*)", 1), _TRACKING, ""), r"/?[?&]?$", "")
    return F.when(host_of(url) != "", F.concat(host_of(url), rest))


def targets_of(url: str, html: str) -> list[str]:
    """The whole addresses that a page's canonical links and refresh tags name."""
    base, found = None, []
    for tag, inside in _TAG.findall(html):
        values = {name.lower(): unescape(a or b or c).strip() for name, a, b, c in reversed(_ATTRIBUTE.findall(inside))}
        if tag.lower() == "base":
            base = values.get("href") if base is None else base
        elif tag.lower() == "link" and "canonical" in values.get("rel", "").lower().split():
            found.append(values.get("href"))
        elif tag.lower() == "meta" and values.get("http-equiv", "").lower() == "refresh":
            found += ["".join(parts).strip() for parts in _REFRESH.findall(values.get("content", ""))[:1]]
    whole = []
    for target in filter(None, found):
        try:
            whole.append(urljoin(urljoin(url, base or ""), target))
        except ValueError:  # a malformed host names no page
            continue
    return [target for target in whole if "://" in target]


def declared_aliases(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(from_url, to_url)``: the canonical address that a page declares, and where its refresh tag redirects to.

    Character references in a target are decoded, and a relative one is resolved against the page's
    ``base`` tag or own address.  Null and empty pages declare nothing.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(url.as_py(), to) for url, html in zip(batch[0], batch[1], strict=True) for to in targets_of(url.as_py(), html.as_py())]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], pa.string()) for i in (0, 1)], ["from_url", "to_url"])

    declaring = pages.where(F.col(url_col).isNotNull() & F.col(html_col).rlike(r"(?i)canonical|http-equiv\s*=\s*.?refresh"))
    return declaring.select(url_col, html_col).mapInArrow(run, "from_url string, to_url string")


def judge(pages: DataFrame, rules: DataFrame, aliases: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all subdomains
    if the address's path starts with the rule's, and the longest rule that fits decides.
    ``aliases`` has ``from_url`` and ``to_url``, from redirects and canonical links.
    Addresses that such links connect, over any number of steps, are one page.  Where no
    rule fits, an address is blocked if a rule blocks one of its page's addresses and
    none allows one explicitly.

    A null address, or one without ``://``, has an empty host and path and is allowed.
    Repeated rows are all kept.  The pages may hold other columns, except that ``host``,
    ``path``, ``rule`` and ``verdict`` are replaced.
    """
    # read several times below, and made from whole pages
    aliases = materialize(aliases.select("from_url", "to_url"), "aliases")
    urls = pages.select(F.col(url_col).alias("url")).union(aliases.select("from_url")).union(aliases.select("to_url")).distinct()
    # the host itself and every parent domain
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rule = F.struct(F.length(F.concat("r.host", "r.path")).alias("size"), F.concat("r.host", "r.path").alias("rule"), F.col("r.verdict").alias("verdict"))
    named = urls.where(host_of(F.col("url")) != "").select(
        "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), page_key(F.col("url")).alias("key"))
    spread = named.select("url", "path", "key", F.explode(parents).alias("parent"))
    fitting = (F.col("parent") == F.col("r.host")) & F.startswith("s.path", "r.path")
    ruled = spread.alias("s").join(rules.alias("r"), fitting, "left").groupBy("url", "key").agg(F.max(F.when(F.col("r.host").isNotNull(), rule)).alias("best"))
    ruled = materialize(ruled.select("url", "key", "best.rule", "best.verdict"), "ruled")

    links = aliases.select(page_key(F.col("from_url")).alias("a"), page_key(F.col("to_url")).alias("b"))
    groups = connected_components(links).select(F.col("node").alias("key"), F.col("component").alias("page"))
    grouped = ruled.join(groups, "key", "left").withColumn("page", F.coalesce("page", "key"))
    blocked = grouped.groupBy("page").agg(F.max(F.col("verdict") == "allow").alias("allows"), F.max(F.col("verdict") == "block").alias("blocks"))
    blocked = blocked.where("blocks and not coalesce(allows, false)").select("page", F.lit("block").alias("shared"))
    judged = grouped.join(blocked, "page", "left").select(
        F.col("url").alias("_url"), F.col("rule").alias("_rule"), F.coalesce("verdict", "shared").alias("_verdict"))
    kept = pages.drop("host", "path", "rule", "verdict")
    return kept.join(judged, kept[url_col] == judged["_url"], "left").withColumns({
        "host": host_of(F.col(url_col)), "path": path_of(F.col(url_col)), "rule": F.col("_rule"),
        "verdict": F.coalesce("_verdict", F.lit("allow")),
    }).drop("_url", "_rule", "_verdict")
