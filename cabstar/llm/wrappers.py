"""Extracting the main text of web pages by what pages of one host have in common.

Every page's layout is aligned with its host's most common one by simple tree
matching, so the same element of different pages gets the same slot. A text
that most pages of the host show in the same slot belongs to the template; the
slots that vary hold the content. Menus, notices, adverts and the like vary
too on many sites, so elements marked as such are left out beforehand.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from cabstar.llm import markup
from cabstar.llm.common import signed, stored

#: A text is part of the template if this share of a host's different articles, and so many, show it.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.5, 5
#: Facts of more numbers than this are joined with a shuffle instead of being sent to every task.
BROADCAST_NUMBERS = 4_000_000
SALTS = 64

READ = "layout string, article long, blocks array<struct<place: int, hash: long>>"
BLOCKS = "layout long, blocks array<struct<place: int, hash: long, text: string>>"


def _hash(text: str) -> int:
    return signed(xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")))


def _page(html: pa.Scalar) -> tuple[str, list[tuple[int, str]]]:
    page = markup.Page((html.as_py() or b"").decode("utf-8", "replace"))
    return markup.as_text(page.layout), page.main_blocks()


def _read(pages: pa.Array) -> pa.Array:
    rows = []
    for html in pages.cast(pa.binary()):
        layout, blocks = _page(html)
        hashes = [(place, _hash(text)) for place, text in blocks]
        article = _hash(" ".join(text for _, text in blocks))
        rows.append({"layout": layout, "article": article, "blocks": [{"place": p, "hash": h} for p, h in dict.fromkeys(hashes)]})
    block = pa.struct([("place", pa.int32()), ("hash", pa.int64())])
    return pa.array(rows, pa.struct([("layout", pa.string()), ("article", pa.int64()), ("blocks", pa.list_(block))]))


def _texts(pages: pa.Array) -> pa.Array:
    rows = []
    for html in pages.cast(pa.binary()):
        layout, blocks = _page(html)
        rows.append({"layout": _hash(layout), "blocks": [{"place": p, "hash": _hash(t), "text": t} for p, t in blocks]})
    block = pa.struct([("place", pa.int32()), ("hash", pa.int64()), ("text", pa.string())])
    return pa.array(rows, pa.struct([("layout", pa.int64()), ("blocks", pa.list_(block))]))


def _slots(layouts: pa.Array, references: pa.Array) -> pa.Array:
    pairs = zip(layouts.to_pylist(), references.to_pylist(), strict=True)
    return pa.array([markup.slots(markup.from_text(a), markup.from_text(b)) for a, b in pairs], pa.list_(pa.int64()))


def _layout_hash(layouts: pa.Array) -> pa.Array:
    return pa.array([_hash(layout) for layout in layouts.to_pylist()], pa.int64())


def host_of(url: Column) -> Column:
    """The host in lower case; empty for NULL and for addresses without `://`."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1)), F.lit(""))


def _with_facts(pages: DataFrame, facts: DataFrame, column: str, how: str, most: int) -> DataFrame:
    """Join a list of facts about (host, layout) to pages.

    Small facts go to every task. Larger ones are joined by (host, layout) and
    a salt, so the pages of a large host are spread over many tasks.
    """
    keys = ["host", "layout"]
    size = facts.agg(F.coalesce(F.sum(F.size(column) + 4), F.lit(0))).first()[0]
    if size <= most:
        return pages.join(F.broadcast(facts), keys, how)
    salted = facts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    spread = pages.withColumn("salt", F.pmod(F.xxhash64("blocks"), F.lit(SALTS)).cast("int"))
    return spread.join(salted, [*keys, "salt"], how).drop("salt")


def template_texts(pages: DataFrame, html: Column, url: Column, share: float, least: int, most: int) -> DataFrame:
    """The template texts by (host, layout): `template` lists (place, hash) structs.

    Articles with the same text count once, so a host full of copies does not
    turn an article into a template.
    """
    read = stored(
        pages.select(host_of(url).alias("host"), F.arrow_udf(_read, READ)(html).alias("page"))
        .select("host", F.arrow_udf(_layout_hash, LongType())("page.layout").alias("layout"), "page.article",
                "page.blocks", F.col("page.layout").alias("elements")),
        "layouts",
    )
    layouts = read.groupBy("host", "layout").agg(F.count("*").alias("pages"), F.min("elements").alias("elements"))
    common = layouts.groupBy("host").agg(
        F.min(F.struct(-F.col("pages"), F.length("elements"), "elements")).alias("most"))
    slots = F.arrow_udf(_slots, ArrayType(LongType()))
    aligned = stored(
        layouts.join(common, "host").select("host", "layout", slots("elements", "most.elements").alias("slots")), "slots")

    articles = read.select("host", "layout", "article", "blocks").dropDuplicates(["host", "article"])
    placed = _with_facts(articles, aligned, "slots", "inner", most)
    shown = placed.select("host", F.explode(F.array_distinct(
        F.transform("blocks", lambda b: F.struct(F.get("slots", b["place"]).alias("slot"), b["hash"].alias("hash")))
    )).alias("text")).groupBy("host", "text").agg(F.count("*").alias("n"))
    hosts = articles.groupBy("host").agg(F.count("*").alias("articles"))
    constant = (
        shown.where(F.col("n") >= least).join(hosts, "host").where(F.col("n") >= share * F.col("articles"))
        .select("host", "text.slot", "text.hash")
    )
    return (
        aligned.select("host", "layout", F.posexplode("slots").alias("place", "slot")).join(constant, ["host", "slot"])
        .groupBy("host", "layout").agg(F.collect_set(F.struct("place", "hash")).alias("template"))
    )


def main_texts(
    pages: DataFrame, html_col: str = "html", url_col: str = "url",
    share: float = TEMPLATE_SHARE, least: int = TEMPLATE_PAGES, most: int = BROADCAST_NUMBERS,
) -> DataFrame:
    """Each row's main text: returns the input's columns in the struct `page`, and `text`.

    Blocks stand in page order, joined by one space; white space inside a
    block counts as one space. NULL and empty pages, and pages without main
    text, have the empty text. Repeated rows stay. Pages without a host share
    one template. Broken markup is read as browsers do where that matters for
    the text; invalid UTF-8 becomes the replacement character.
    """
    html, url = F.col(html_col), F.col(url_col)
    template = stored(template_texts(pages, html, url, share, least, most), "template")
    every = pages.select(F.struct("*").alias("page"), host_of(url).alias("host"), F.arrow_udf(_texts, BLOCKS)(html).alias("read"))
    found = _with_facts(every.select("page", "host", "read.*"), template, "template", "left", most)
    varies = lambda b: ~F.coalesce(F.array_contains("template", F.struct(b["place"].alias("place"), b["hash"].alias("hash"))), F.lit(False))
    kept = F.transform(F.filter("blocks", varies), lambda b: b["text"])
    return found.select("page", F.array_join(kept, " ").alias("text"))
