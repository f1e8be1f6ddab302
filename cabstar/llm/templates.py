"""Removing lines that follow a template many documents share.

A fixed-depth tree sorts lines by their number of tokens and their leading
tokens. Within a leaf, a token is part of a line's template where a large share
of the documents with that template have it; tokens with digits and all others
are variable fields. As that is a share, the values of a field stay values
however large the corpus grows.
Lines whose template recurs across documents are dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from cabstar.llm.common import each_text, of_every_copy, stored, text_classes, unpacked, with_texts

#: Documents with different texts that must share a template before it is dropped.
MIN_DOCS = 5
#: Leading tokens that pick a leaf, besides the number of tokens.
DEPTH = 3
#: Share of a line's tokens, digits aside, that must belong to the template.
FIXED_SHARE = 0.7
#: Share of a template's documents that have each of its tokens; what fewer have is a field's value.
COMMON_SHARE = 0.5

DIGIT = re.compile(rb"[0-9]")

KEPT = StructType([
    StructField("n_lines", LongType()), StructField("n_dropped", LongType()), StructField("kept_text", StringType()),
])


def _key(parts: list[bytes]) -> int:
    return xxhash.xxh3_64_intdigest(b" ".join(parts)) - (1 << 63)


def parsed(line: bytes, depth: int = DEPTH) -> tuple[int, int, list[bytes]] | None:
    """(leaf, shape, tokens) of a line with digit fields as `*`; None for a blank line."""
    tokens = line.split()
    if not tokens:
        return None
    if DIGIT.search(line):
        tokens = [b"*" if DIGIT.search(token) else token for token in tokens]
    return _key([b"%d" % len(tokens), *tokens[:depth]]), _key(tokens), tokens


def _leaves(text: bytes, depth: int) -> list[int]:
    return list({found[0] for line in text.split(b"\n") if (found := parsed(line, depth))})


def without_templates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    min_docs: int = MIN_DOCS, depth: int = DEPTH, fixed_share: float = FIXED_SHARE,
) -> DataFrame:
    """Drop the lines whose template occurs in at least `min_docs` different texts.

    Returns one row per input row: doc_id, n_lines, n_dropped and kept_text
    (the other lines, unchanged and in order). NULL and empty texts have no
    lines, and blank lines always stay. Lines with fewer than `depth` tokens
    must agree in all of them, digit fields aside. Documents with exactly
    the same text count once, so copies of a page are no template.
    """

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, no, leaves in zip(*(batch.column(c) for c in ("packed", "no", "leaves")), strict=True):
                wanted, rows = set(leaves.as_py()), {}
                for line in unpacked(text.as_py()).split(b"\n"):
                    if (found := parsed(line, depth)) and found[0] in wanted:
                        rows[found[1]] = (no.as_py(), found[0], found[1], [
                            None if t == b"*" else xxhash.xxh3_64_intdigest(t) - (1 << 63) for t in found[2]
                        ])
                columns = zip(*rows.values(), strict=True) if rows else ((), (), (), ())
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["no", "leaf", "shape", "tokens"]
                )

    def drop(packed: pa.Array, shapes: pa.Array) -> pa.Array:
        rows = []
        for text, gone in zip(packed, shapes, strict=True):
            value = unpacked(text.as_py())
            every = value.split(b"\n") if value else []
            unwanted = set(gone.as_py() or ())
            kept = [x for x in every if not ((found := parsed(x, depth)) and found[1] in unwanted)] if unwanted else every
            rows.append((len(every), len(every) - len(kept), b"\n".join(kept).decode()))
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        kinds = (pa.int64(), pa.int64(), pa.string())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=KEPT.names)

    leaves = each_text(lambda text: _leaves(text, depth), ArrayType(LongType()))
    texts = text_classes(docs, id_col, text_col, leaves=leaves(F.col(text_col)))
    places = texts.select("no", F.explode("leaves").alias("leaf"))
    busy = places.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= min_docs).select("leaf")
    wanted = places.join(busy, "leaf").groupBy("no").agg(F.collect_list("leaf").alias("leaves"))
    chosen = texts.drop("leaves", "copies").join(wanted, "no")
    found = with_texts(docs, id_col, text_col, chosen, "inner").select("packed", "no", "leaves")
    rows = found.mapInArrow(lines, "no bigint, leaf bigint, shape bigint, tokens array<bigint>")
    # read several times below; only the first time parses texts
    rows = stored(rows.dropDuplicates(["no", "shape"]), "lines")

    shapes = rows.groupBy("leaf", "shape").agg(F.count("*").alias("docs"), F.first("tokens").alias("tokens"))
    tokens = shapes.select("leaf", "shape", "docs", F.posexplode("tokens").alias("place", "token")).where("token is not null")
    common = tokens.groupBy("leaf", "place", "token").agg(F.sum("docs").alias("n")).where(F.col("n") >= min_docs)
    lines_tokens = (
        tokens.join(common, ["leaf", "place", "token"], "left").groupBy("leaf", "shape")
        .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), F.xxhash64("place", "token").alias("part"))), asc=False).alias("parts"))
    )
    # so many of a template's tokens are fixed that the one at this rank tells how many documents have the template
    size = F.get("parts", F.ceil(F.size("parts") * fixed_share - 1e-9).cast("int") - 1)["n"]
    fixed = F.filter("parts", lambda p: (p["n"] >= min_docs) & (p["n"] >= F.col("size") * COMMON_SHARE))
    templates = lines_tokens.withColumn("size", size).where(F.col("size") >= min_docs).select(
        "leaf", "shape", F.aggregate(fixed, F.lit(0).cast("long"), lambda key, p: key.bitwiseXOR(p["part"])).alias("template")
    )
    # lines of digit fields only: their shape is the template
    fields_only = shapes.where(F.forall("tokens", lambda t: t.isNull())).select("leaf", "shape", F.lit(0).cast("long").alias("template"))
    templates = templates.unionByName(fields_only)
    # as a table of its own it joins through a plain exchange, where a line of very many documents can be split
    templates = stored(templates, "templates")
    used = rows.select("no", "leaf", "shape").join(templates, ["leaf", "shape"])
    recurring = (
        used.select("leaf", "template", "no").distinct().groupBy("leaf", "template").agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_docs).drop("n")
    )
    gone = used.join(recurring, ["leaf", "template"]).groupBy("no").agg(F.collect_set("shape").alias("shapes"))
    facts = texts.select("no", "text_key").join(gone, "no").select("text_key", "shapes")
    every = with_texts(docs, id_col, text_col, of_every_copy(docs, id_col, text_col, facts), "left")
    return every.select("doc_id", F.arrow_udf(drop, KEPT)("packed", "shapes").alias("out")).select("doc_id", "out.*")
