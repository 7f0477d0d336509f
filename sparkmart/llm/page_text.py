"""Main text of web pages, by wrappers inferred from the pages of each host.

A page becomes a stream of structural tokens and text slots.  Repeated runs of
tokens fold into repeated groups.  Aligning the streams of a host one after
another, with mismatches turned into optional groups, gives a wrapper: a regular
expression without unions that all its pages fit.  Where the wrapper has an
article or main element, the text of that container is taken.  Elsewhere all
containers count whose text varies between the pages of the host; what stays the
same on all of them belongs to the template.  Menus, notices, adverts, forms and
comments inside are left out.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Collection, Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.tables import load, written

GROUP = 200
PAGES = 3
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>|([^<]+|<)", re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PAGE_PART = re.compile(r"</form\b|<(?:article|main|nav|header|footer|h1)\b", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i img kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("html body div section article main table tbody tr td center".split())
OUTSIDE = frozenset("head nav footer aside form button select dialog menu".split())
HEAD = frozenset("html head base link meta".split())  # elements that leave a head open; titles, scripts and the like are passed over whole
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
OUTSIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup promo related replies share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split())


class Text(NamedTuple):
    path: tuple[str, ...]  # containers, outermost first
    text: str


def _named_outside(tag: str, named: list[tuple[str, str]]) -> bool:
    """Whether the class, role or id of a block says that it stands outside the article.

    Headings, inline elements and single paragraphs or items often have an id
    made from a title, which says nothing; sections too, so all words of theirs
    must be known.
    """
    if tag in INLINE or tag in HEADINGS or tag in ("html", "body", "article", "main"):
        return False
    for kind, value in named:
        words = {w.lower() for w in _WORD.findall(value)}
        if kind != "id" or tag in CONTAINERS - {"section"} or tag in ("ul", "ol", "dl"):
            if words & OUTSIDE_WORDS:
                return True
        elif tag == "section" and words and words <= OUTSIDE_WORDS:
            return True
    return False


def _label(tag: str, attributes: str) -> tuple[str, bool]:
    """Name of an element by tag and classes, and whether it stands outside the article."""
    named = [(m[1].lower(), m[2] or m[3] or m[4] or "") for m in _NAMES.finditer(attributes)] if "=" in attributes else []
    classes = sorted({w for kind, value in named if kind == "class" for w in value.split() if not re.search(r"\d", w)})
    return ".".join([tag, *classes]), tag in OUTSIDE or _named_outside(tag, named)


def read_page(page: str) -> tuple[list[str], list[Text]]:
    """Structural tokens of a page, and its texts outside menus, notices and the like, in order."""
    stack: list[tuple[str, str, bool]] = []  # tag, label, outside
    tokens: list[str] = []
    texts: list[Text] = []
    for m in _TOKEN.finditer(page):
        tag, content = (m[3] or "").lower(), m[5]
        if stack and stack[-1][0] == "head" and (content.strip() if content is not None else tag and not m[2] and tag not in HEAD):
            stack.pop()  # the first thing that belongs to the body ends the head, with or without a closing tag
        if content is not None:
            if not (stack and stack[-1][2]):
                texts.append(Text(tuple(s[1] for s in stack if s[0] in CONTAINERS), html.unescape(content)))
                if content.strip() and tokens[-1:] != ["#"]:
                    tokens.append("#")
            continue
        if not tag:
            continue
        block = tag not in INLINE
        if m[2]:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if at is None:
                continue
            del stack[at:]
        else:
            if block and tag != "br":
                open_p = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == "p" or stack[i][0] in CONTAINERS), None)
                if open_p is not None and stack[open_p][0] == "p":
                    del stack[open_p:]
            if tag in ("li", "tr", "td", "th", "dd", "dt", "option") and stack and stack[-1][0] == tag:
                stack.pop()
            if tag not in VOID:
                label, outside = _label(tag, m[4])
                if tag == "form" and not any(s[0] == "form" for s in stack):  # a form around the whole page is none to fill in
                    part = _PAGE_PART.search(page, m.end())
                    outside = outside and (part is None or part[0][1] == "/")
                inner = any(s[0] in ("article", "main") for s in stack)
                outside = outside or (tag == "header" and not inner) or bool(stack and stack[-1][2])
                stack.append((tag, label, outside))
        if block:
            texts.append(Text((), "\n"))
            if tag in CONTAINERS or tag in OUTSIDE:
                tokens.append(f"</{tag}>" if m[2] else f"<{stack[-1][1] if stack else tag}>")
            elif not m[2] and tag != "br":
                tokens.append(f"<{tag}>")
    return tokens, texts


def fold(tokens: list[str], widest: int = 6) -> list[str]:
    """Tokens with immediate repetitions of up to ``widest`` tokens folded into repeated groups."""
    out: list[str] = []
    for token in tokens:
        out.append(token)
        for size in range(1, min(widest, len(out) - 1) + 1):
            last, before = out[-size:], out[-2 * size: -size] if 2 * size <= len(out) else []
            if last == before:
                del out[-size:]
                if size > 1 or not out[-1].endswith(")+"):
                    out[-size:] = ["(" + " ".join(last) + ")+"]
                break
            if size > 1 and out[-size - 1] == "(" + " ".join(last) + ")+":
                del out[-size:]
                break
    return out


def align(wrapper: list[str], stream: list[str]) -> list[str]:
    """The wrapper widened to fit another stream or wrapper; what only one of them has becomes optional."""
    a, b = [w.rstrip("?") for w in wrapper], [s.rstrip("?") for s in stream]
    out: list[str] = []
    for kind, i, j, k, n in SequenceMatcher(None, a, b, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [x if x.endswith("?") else y for x, y in zip(wrapper[i:j], stream[k:n])]
        else:
            out += [f"{x}?" for x in dict.fromkeys(a[i:j] + b[k:n])]
    return out


def _digest(texts: list[str]) -> str:
    return hashlib.md5("\n".join(texts).encode("utf-8", "replace"), usedforsecurity=False).hexdigest()


def _streams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for f in frames:
        for at in range(0, len(f), 200):
            part = f.iloc[at: at + 200]
            rows = []
            for host, page in zip(part["host"], part["html"]):
                tokens, texts = read_page(page or "")
                slots: dict[str, list[str]] = {}
                for t in texts:
                    if t.path and t.text.strip():
                        slots.setdefault(">".join(t.path), []).append(t.text.strip())
                rows.append((host, "\n".join(fold(tokens)), list(slots), [sum(map(len, v)) for v in slots.values()],
                             [_digest(v) for v in slots.values()], _digest([x for v in slots.values() for x in v])))
            yield pd.DataFrame(rows, columns=["host", "stream", "paths", "sizes", "texts", "page"])


def _infer(group: pd.DataFrame) -> pd.DataFrame:
    wrapper: list[str] = []
    for i, stream in enumerate(sorted(group["stream"])):
        wrapper = stream.split("\n") if i == 0 else align(wrapper, stream.split("\n"))
    return pd.DataFrame({"host": [group["host"].iloc[0]], "stream": ["\n".join(wrapper)]})


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper, region, fixed): the wrapper of every host, the path of its article element, and containers of the template.

    ``region`` is null for hosts without article or main element.  ``fixed``
    lists containers with one and the same text on at least ``PAGES`` pages that differ.

    Equal streams are aligned once.  Hosts with many different streams are
    aligned in groups, then their groups' wrappers with each other.
    """
    streams = written(pages.select("host", "html").mapInPandas(_streams, "host string, stream string, paths array<string>, sizes array<long>, texts array<string>, page string"), "streams")
    level = streams.groupBy("host", "stream").agg(F.count("*").alias("n")).drop("n")
    parts = level.groupBy("host").agg(F.ceil(F.count("*") / GROUP).alias("parts"))
    grouped = (level.join(parts, "host").withColumn("part", F.pmod(F.xxhash64("stream"), "parts")).groupBy("host", "part")
               .applyInPandas(lambda key, g: _infer(g), "host string, stream string"))
    wrappers = grouped.groupBy("host").applyInPandas(lambda key, g: _infer(g), "host string, stream string").withColumnRenamed("stream", "wrapper")
    sizes = (streams.select("host", F.explode(F.arrays_zip("paths", "sizes")).alias("s")).groupBy("host", "s.paths")
             .agg(F.sum("s.sizes").alias("size")))
    inner = F.regexp_extract("wrapper", r"(?m)^<((?:article|main)[^>?]*)>", 1)  # a container that every page of the host has
    region = (sizes.join(wrappers, "host").withColumn("article", inner)
              .withColumn("at", F.when(F.col("article") != "", F.array_position(F.split("paths", ">"), F.col("article"))).otherwise(0))
              .where("at > 0").withColumn("region", F.array_join(F.slice(F.split("paths", ">"), F.lit(1), F.col("at").cast("int")), ">"))
              .groupBy("host", "region").agg(F.sum("size").alias("size")).groupBy("host").agg(F.max_by("region", F.struct("size", "region")).alias("region")))
    fixed = (streams.select("host", "page", F.explode(F.arrays_zip("paths", "texts")).alias("s")).distinct()
             .groupBy("host", "s.paths").agg(F.count("*").alias("pages"), F.min("s.texts").alias("low"), F.max("s.texts").alias("high"))
             .where(f"pages >= {PAGES} and low = high").groupBy("host").agg(F.collect_list("paths").alias("fixed")))
    return wrappers.join(region, "host", "left").join(fixed, "host", "left")


def main_text(page: str, region: str | None, fixed: Collection[str] = ()) -> str:
    """Text of the host's article container; where the page lacks it, of all containers but the ``fixed`` ones."""
    texts = read_page(page)[1]
    inside = tuple(region.split(">")) if region else ()
    if region and any(t.path[: len(inside)] == inside and t.text.strip() for t in texts):
        texts = [t for t in texts if not t.path or t.path[: len(inside)] == inside]
    elif len(fixed):
        texts = [t for t in texts if ">".join(t.path) not in fixed]
    return " ".join("".join(t.text for t in texts).split())


def _extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for f in frames:
        text = [main_text(page or "", region, () if fixed is None else fixed) for page, region, fixed in zip(f["html"], f["region"], f["fixed"])]
        yield pd.DataFrame({"page_id": f["page_id"], "url": f["url"], "text": text, "n_chars": [len(t) for t in text]})


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page.

    Null pages count as empty and give an empty text.  Pages without a url form
    a host of their own.  Repeated rows are extracted one by one.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    sited = pages.select("page_id", "url", "html", host.alias("host"))
    regions = written(host_wrappers(sited).select("host", "region", "fixed"), "wrappers")
    return (sited.join(regions, "host", "left").select("page_id", "url", "html", "region", "fixed")
            .mapInPandas(_extract, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(load(spark, data_dir, "pages"))
