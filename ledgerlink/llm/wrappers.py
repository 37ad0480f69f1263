"""Main text of web pages, by wrappers inferred for each host.

A page is read as a stream of structure tokens and text slots.  Groups that
repeat fold into one.  The streams of a host's pages are then aligned one after
the other: what all have stays, what some lack becomes optional, and what comes
once or many times becomes a repeated group.  The result is a regular expression
without alternatives, the host's wrapper.  Its main part is the article, and a
page's text slots that fall there are its main text.

Many hosts mark no article.  There the texts of the pages are compared as well:
a text that most pages hold is part of the wrapper (a menu, a notice), and only
text that differs fills a slot.
"""

from __future__ import annotations

import html as markup
import re
from collections.abc import Container, Iterator
from difflib import SequenceMatcher
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm.vocabulary import text_slices
from ledgerlink.operators.prepare import dealt_anew
from ledgerlink.session import stage

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea|select|button|title|head)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<[/!?a-z][^>]*(?:>|\Z)|([^<]+|<)""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr img".split())
#: Elements that hold text and often lack an end tag.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr caption blockquote pre figcaption address summary".split())
VOID = frozenset("area base br col embed hr input link meta param source track".split())
ASIDE = frozenset("nav header footer aside form dialog menu".split())
ASIDE_NAMES = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies "
                        "footer header menu nav navbar navigation newsletter notice popup promo promotion related search share sharing "
                        "sidebar social sponsor sponsored subscribe toolbar".split())
MAIN = frozenset(["article", "main"])
#: Elements whose class, id and role say nothing about the place of their text.
NEVER_ASIDE = MAIN | frozenset("html body h1 h2 h3 h4 h5 h6".split())
#: Longest group of tokens that is looked for in repetition.
LONGEST_GROUP = 12
#: Streams that one task aligns at a time, on average.
MERGED = 64
#: Fewest pages of a host that can make a text part of its wrapper; more than half of its pages must hold it too.
LEAST_PAGES = 3


def named_aside(tag: str, attributes: str) -> bool:
    """Whether a class, id or role names a part beside the article.  All words of the name must do so: ``search-engines`` is a topic."""
    if tag in NEVER_ASIDE:
        return False
    names = (n for m in NAMES.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split())
    return any(words and words <= ASIDE_NAMES for words in ({w for w in re.split("[_-]+", n) if w} for n in names))


def read_page(page: str) -> tuple[list[str], list[str]]:
    """Structure tokens of a page, and its texts: one for each ``#`` token.

    Text beside the article (menus, adverts, forms, comments) gives the token ``~``.
    An element that holds the article is not beside it, whatever its name.
    """
    tokens: list[str] = []
    blocks: list[tuple[int, str, list[int]]] = []  # place among tokens, text, elements around it that may stand beside the article
    open_tags: list[tuple[str, int | None]] = []  # name, and number if it may stand beside the article
    around: set[int] = set()  # numbers of elements that hold the article
    number = 0
    held: list[str] = []

    def close_block() -> None:
        text = " ".join(markup.unescape("".join(held)).split())
        held.clear()
        if text:
            blocks.append((len(tokens), text, [n for _, n in open_tags if n is not None]))
            tokens.append("#")

    for m in TOKEN.finditer(page):
        if m[5]:
            held.append(m[5])
        elif m[3]:
            tag, ends = m[3].lower(), bool(m[2])
            named = not ends and tag not in ASIDE and named_aside(tag, m[4])
            aside = not ends and (tag in ASIDE or named)
            if tag in INLINE and not aside and not (ends and any(t == tag for t, _ in open_tags[-1:])):
                continue
            if tag == "br":
                held.append(" ")
                continue
            close_block()
            if tag in VOID:
                continue
            if ends:
                at = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
                if at is not None:
                    del open_tags[at:]
                    if tag not in LEAVES:
                        tokens.append(f"/{tag}")
            else:
                while open_tags and open_tags[-1][0] in LEAVES and tag in LEAVES and not (open_tags[-1][0], tag) in (("tr", "td"), ("tr", "th"), ("li", "p"), ("blockquote", "p"), ("td", "p"), ("dd", "p")):
                    open_tags.pop()
                if tag == "main" or tag == "article" and not MAIN.intersection(tokens):  # later ones may be comments or links to other pages
                    around.update(n for _, n in open_tags if n is not None and n > 0)
                number += 1
                open_tags.append((tag, (number if named else -number) if aside else None))  # names can be overruled, tags cannot
                tokens.append(tag)
        elif m[1] and m[1].lower() not in ("noscript", "template"):
            continue
    close_block()
    texts = []
    for at, text, beside in blocks:
        if around.issuperset(beside):
            texts.append(text)
        else:
            tokens[at] = "~"
    return tokens, texts


def fold(items: list[str]) -> list[str]:
    """Items with groups that follow each other written once, as ``(group)+``.  A block and its text always form a group."""
    for size in range(2, LONGEST_GROUP + 1):
        out: list[str] = []
        i = 0
        while i < len(items):
            group = items[i:i + size]
            n = 1
            while len(group) == size and items[i + n * size:i + (n + 1) * size] == group:
                n += 1
            if n > 1 or size == 2 and group[0] in LEAVES and group[1:] and group[1][0] in "#~=":
                out.append("(" + " ".join(group) + ")+")
                i += n * size
            else:
                out.append(items[i])
                i += 1
        single = out[:1]
        for item in out[1:]:
            if not (item == single[-1] and item.endswith(")+")):
                single.append(item)
        items = single
    return items


def optional(item: str) -> str:
    return item if item.endswith(")?") else f"({item})?"


def align(wrapper: list[str], other: list[str]) -> list[str]:
    """The wrapper widened so that it also covers another stream."""
    plain = lambda items: [i[1:-2] if i.endswith(")?") else i for i in items]

    def lift(items: list[str], groups: set[str]) -> list[str]:
        for group in sorted(groups, key=len, reverse=True):
            body, i, out = group[1:-2].split(" "), 0, []
            while i < len(items):
                if items[i:i + len(body)] == body:
                    out, i = [*out, group], i + len(body)
                else:
                    out, i = [*out, items[i]], i + 1
            items = out
        return items

    groups = {i for i in plain([*wrapper, *other]) if i.endswith(")+") and "(" not in i[1:]}
    wrapper, other = lift(wrapper, groups), lift(other, groups)
    out: list[str] = []
    for kind, a, b, c, d in SequenceMatcher(None, plain(wrapper), plain(other), autojunk=False).get_opcodes():
        if kind == "equal":
            out += [optional(x) if "?" in (x[-1], y[-1]) else x for x, y in zip(wrapper[a:b], other[c:d])]
        else:
            out += map(optional, [*wrapper[a:b], *other[c:d]])
    return out


def infer(streams: list[str]) -> str:
    """One wrapper for folded streams (or wrappers), given with items joined by tabs."""
    first, *rest = sorted(set(streams), key=lambda s: (len(s), s))
    wrapper = first.split("\t")
    for s in rest:
        wrapper = align(wrapper, s.split("\t"))
    return "\t".join(wrapper)


def compile_wrapper(wrapper: str) -> re.Pattern[str]:
    """The wrapper as an expression over tokens that each end in a space; group ``main`` is the article."""
    def expression(item: str) -> str:
        spaced = re.sub(r"([^()+? ]+) ?| ", lambda m: re.escape(m[1]) + " " if m[1] else "", item)
        return spaced.replace("(", "(?:").replace(")+", ")++").replace(")?", ")?+")

    items = wrapper.split("\t")
    plain = [i.strip("()?") for i in items]
    starts = [i for i, t in enumerate(plain) if t in MAIN]
    ends = [i for i, t in enumerate(plain) if t[:1] == "/" and t[1:] in MAIN]
    lo, hi = (starts[0], max([e for e in ends if e > starts[0]], default=len(items) - 1)) if starts else (0, len(items) - 1)
    parts = list(map(expression, items))
    return re.compile("".join(parts[:lo]) + "(?P<main>" + "".join(parts[lo:hi + 1]) + ")" + "".join(parts[hi + 1:]))


def name_texts(tokens: list[str], texts: list[str]) -> list[str]:
    """Tokens of a page without an article, each text slot replaced by a name for its text, such as ``=5f3a``."""
    names = iter("=" + blake2b(t.encode("utf-8", "replace"), digest_size=8).hexdigest() for t in texts)
    return [next(names) if t == "#" else t for t in tokens]


def open_slots(tokens: list[str], fixed: Container[str]) -> list[str]:
    """Tokens in which only the texts named in ``fixed`` keep their names; all others are slots."""
    return ["#" if t[0] == "=" and t not in fixed else t for t in tokens]


def main_text(tokens: list[str], texts: list[str], wrapper: re.Pattern[str] | None, fixed: Container[str] = ()) -> str:
    """Text slots of the article, joined by line breaks.  ``fixed`` names the texts that belong to the wrapper."""
    named = [t for t in tokens if t[0] in "#="]
    tokens = open_slots(tokens, fixed)
    texts = [text for name, text in zip(named, texts) if name not in fixed]
    if not texts:
        return ""
    stream = "".join(t + " " for t in tokens)
    found = wrapper.fullmatch(stream) if wrapper else None
    if not found:  # a form of page that the wrapper does not cover: its own stream is one
        found = compile_wrapper("\t".join(tokens)).fullmatch(stream)
    before, inside = stream[:found.start("main")].count("# "), found["main"].count("# ")
    return "\n".join(texts[before:before + inside])


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def read_pages(pages: DataFrame) -> DataFrame:
    """``key, url, host, tokens, texts`` from ``key, url, host, html``; texts of pages without an article are named in the tokens."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, htmls in text_slices(batches, "html"):
            streams, found = [], []
            for page in htmls:
                tokens, texts = read_page(page)
                streams.append(" ".join(tokens if MAIN.intersection(tokens) else name_texts(tokens, texts)))
                found.append(texts)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("key", "url", "host")), pa.array(streams, pa.string()),
                                              pa.array(found, pa.list_(pa.string()))], ["key", "url", "host", "tokens", "texts"])

    kind = pages.schema["key"].dataType.simpleString()
    return stage(pages.mapInArrow(read, f"key {kind}, url string, host string, tokens string, texts array<string>"), name="pages")


def shared_texts(read: DataFrame) -> DataFrame:
    """``host, fixed``: names of the texts that most pages of a host hold.  Equal pages count once.

    As more than half of the pages must hold each, there are at most twice as many as texts on an average page.
    """
    named = F.array_distinct(F.filter(F.split("tokens", " "), lambda t: t.startswith("=")))
    pages = read.where(F.col("tokens").contains("=")).select("host", named.alias("names")).distinct()
    sizes = pages.groupBy("host").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= LEAST_PAGES)
    held = pages.select("host", F.explode("names").alias("name")).groupBy("host", "name").agg(F.count(F.lit(1)).alias("holders"))
    return held.where(F.col("holders") >= LEAST_PAGES).join(sizes, "host").where(F.col("holders") * 2 > F.col("pages")).groupBy("host").agg(
        F.collect_list("name").alias("fixed"))


def infer_wrappers(read: DataFrame) -> DataFrame:
    """``host, wrapper`` from pages that were read.  Equal streams count once; a host's streams are aligned in rounds of small groups."""
    def streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {(host, "\t".join(fold(open_slots(tokens.split(" "), frozenset(fixed or ())))))
                    for host, tokens, fixed in zip(*(batch.column(c).to_pylist() for c in ("host", "tokens", "fixed")))}
            hosts, found = (pa.array([r[k] for r in rows], pa.string()) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([hosts, found], ["host", "wrapper"])

    def merge(table: pa.Table) -> pa.Table:
        return pa.table({"host": table.column("host")[:1], "wrapper": [infer(table.column("wrapper").to_pylist())]})

    forms, named = read.where("tokens != ''").select("host", "tokens"), F.col("tokens").contains("=")
    # Only pages with named texts need to know which of these are shared; the others stay where they are.
    compared = forms.where(named).join(dealt_anew(shared_texts(read)), "host", "left")
    forms = forms.where(~named).withColumn("fixed", F.lit(None).cast("array<string>")).unionByName(compared)
    found = stage(forms.select("host", "tokens", "fixed").mapInArrow(streams, "host string, wrapper string").distinct(), name="streams")
    while True:
        sizes = found.groupBy("host").agg(F.count(F.lit(1)).alias("forms"))
        if (sizes.agg(F.max("forms")).first()[0] or 0) <= 1:
            return found
        part = F.pmod(F.xxhash64("wrapper"), F.ceil(F.col("forms") / MERGED))
        found = stage(found.join(sizes, "host").select("host", "wrapper", part.alias("part")).groupBy("host", "part").applyInArrow(
            merge, "host string, wrapper string").distinct(), name="wrappers")


def extract_text(df: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key, url, text`` for every row.

    A null or empty page has an empty text, and so has one that marks no article and holds
    only text that most pages of its host share.  Pages without a host in their address
    share one wrapper.  Rows that repeat are kept; other columns are not read.
    """
    pages = read_pages(df.select(F.col(key).alias("key"), F.col(url).alias("url"), host_of(F.col(url)).alias("host"), F.col(html).alias("html")))
    kind = pages.schema["key"].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str | None, tuple[re.Pattern[str] | None, frozenset[str]]] = {None: (None, frozenset())}
        for batch in batches:
            texts = []
            for tokens, own, wrapper in zip(*(batch.column(c).to_pylist() for c in ("tokens", "texts", "wrapper"))):
                if wrapper not in known:
                    known[wrapper] = compile_wrapper(wrapper), frozenset(re.findall("=[0-9a-f]+", wrapper))
                texts.append(main_text(tokens.split(" "), own, *known[wrapper]) if own else "")
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("url"), pa.array(texts, pa.string())], ["key", "url", "text"])

    return pages.join(infer_wrappers(pages), "host", "left").select("key", "url", "tokens", "texts", "wrapper").mapInArrow(
        extract, f"key {kind}, url string, text string").withColumnRenamed("key", key)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet")).withColumn("n_chars", F.char_length("text").cast("long"))
