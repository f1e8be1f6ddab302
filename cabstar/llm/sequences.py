"""Token sequences in training order, in shards of fixed stride.

Documents are tokenized and packed into sequences of equal length. A keyed
Feistel permutation gives each sequence its slot in the training order without
a sort or a table of random numbers: values outside the range are permuted
again until they fall inside. Each shard holds one range of slots, so a reader
finds any slot by arithmetic and can resume anywhere.
"""

from __future__ import annotations

import base64
import os
import re
import sys
import uuid
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cabstar.llm.common import stored
from cabstar.plans.workspace import new_run_folder

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 4096
#: Jobs that write the shards one after another; only the sequences of one are on disk as shuffle files.
TURNS = 2
#: Where documents end, and what fills up the last sequence of a task; free in the 50,256-rank vocabularies.
END = 50256
KEY = 42
IDS = pa.list_(pa.int64())

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = "\t-\r \x85\xa0  -     　"
#: Pieces that PATTERN never joins: a word with the space before it, or white space.
PIECE = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def tokenizer_path(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder(dict):
    """Token ids of text pieces as little-endian 16-bit bytes; recent pieces are remembered."""

    LIMIT = 300_000

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.tokens = tiktoken.Encoding(
            "ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={}
        )

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.LIMIT:
            self.clear()
        ids = array("H", self.tokens.encode_ordinary(piece))
        if sys.byteorder == "big":
            ids.byteswap()
        self[piece] = ids.tobytes()
        return self[piece]

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, PIECE.findall(text)))


@lru_cache(maxsize=1)
def shared_encoder(ranks: bytes) -> Encoder:
    """One encoder for all tasks that a Python worker runs, so its memory of pieces stays warm."""
    return Encoder(ranks)


def _mix(values: np.ndarray, key: int) -> np.ndarray:
    values = (values + np.uint64(key)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def shuffled(index: np.ndarray, count: int, key: int = KEY) -> np.ndarray:
    """Each index's slot: a permutation of 0 .. count - 1 that depends on the key."""
    half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    keys = [int.from_bytes(sha256(f"{key}:{i}".encode()).digest()[:8], "little") for i in range(4)]
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & low
        for k in keys:
            left, right = right, left ^ (_mix(right, k) & low)
        out[todo] = left << np.uint64(half) | right
        todo = todo[out[todo] >= count]
    return out.astype(np.int64)


def packed_sequences(docs: DataFrame, ranks: bytes, id_col: str, text_col: str, length: int) -> DataFrame:
    """(part, place, doc_ids, tokens): all tokens in sequences of `length`, by the task that packed them."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, place = shared_encoder(shared.value), TaskContext.get().partitionId(), 0
        end, size = np.array([END], "<u2").tobytes(), 2 * length
        waiting, inside, ready = bytearray(), [], []

        def batch() -> pa.RecordBatch:
            columns = zip(*ready, strict=True)
            kinds = (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.binary())
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["part", "place", "doc_ids", "tokens"]
            )

        for rows in batches:
            for doc_id, text in zip(rows.column("doc_id"), rows.column("text"), strict=True):
                waiting += encoder.encode(text.as_py() or "") + end
                inside.append(doc_id.as_py())
                start = 0
                while len(waiting) - start >= size:
                    ready.append((part, place, inside, bytes(waiting[start : start + size])))
                    start, place = start + size, place + 1
                    inside = [doc_id.as_py()] if len(waiting) > start else []
                    if len(ready) >= 500:
                        yield batch()
                        ready = []
                del waiting[:start]
        if waiting:
            ready.append((part, place, inside, bytes(waiting) + end * (length - len(waiting) // 2)))
        if ready:
            yield batch()

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(pack, "part int, place bigint, doc_ids array<bigint>, tokens binary")


def placed_sequences(
    docs: DataFrame, tokenizer_file: str | None, id_col: str, text_col: str, length: int, per_shard: int, key: int
) -> tuple[DataFrame, int]:
    """(slot, shard, doc_ids, tokens) of all sequences as they were packed, and the number of shards."""
    with open(tokenizer_file or tokenizer_path(), "rb") as file:
        ranks = file.read()
    packs = stored(packed_sequences(docs, ranks, id_col, text_col, length), "sequences")
    parts = packs.groupBy("part").agg(F.count("*").alias("n"))
    count = parts.agg(F.sum("n")).first()[0] or 0
    offsets = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("offset"))
    slot = F.arrow_udf(lambda index: pa.array(shuffled(index.to_numpy(zero_copy_only=False), count, key)), LongType())
    # one row for each packing task; without the hint all sequences may be shuffled for this join as well
    placed = packs.join(F.broadcast(offsets), "part").select(slot(F.col("offset") + F.col("place")).alias("slot"), "doc_ids", "tokens")
    shard = F.floor(F.col("slot") / per_shard).cast("int")
    return placed.select("slot", shard.alias("shard"), "doc_ids", "tokens"), -(-count // per_shard)


def by_shard(placed: DataFrame, shards: int) -> DataFrame:
    """Sequences of so many successive shards, one partition for each shard, sorted by slot."""
    return placed.repartitionById(max(1, shards), "shard").sortWithinPartitions("slot")


def in_training_order(
    docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
    length: int = SEQUENCE_TOKENS, per_shard: int = SHARD_SEQUENCES, key: int = KEY,
) -> DataFrame:
    """All documents as token sequences, each in its slot of the training order.

    Returns slot (0 .. n - 1, each once), shard, doc_ids (whose tokens the
    sequence holds, in order) and tokens (`length` little-endian 16-bit ids).
    Partition k holds exactly shard k, sorted by slot. Every document ends
    with END; NULL and empty texts are only that. Repeated rows are packed
    again. tokenizer_file: a rank file the driver can read. No rows in, no rows out.
    """
    return by_shard(*placed_sequences(docs, tokenizer_file, id_col, text_col, length, per_shard, key))


def write_shards(ordered: DataFrame, folder: str) -> DataFrame:
    """Write each shard of `in_training_order` as one binary file of fixed stride.

    folder: a path or URI every executor can write to. A file gets its final
    name only when complete, so a repeated task does no harm. Returns, when
    evaluated, (shard, path, sequences, first_slot, sha256, doc_ids) per file;
    doc_ids has one list for each sequence.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, count, shard, first, inside = sha256(), 0, None, None, []
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        draft = f"{root}/.{uuid.uuid4().hex}"
        with store.open_output_stream(draft) as out:
            for batch in batches:
                for tokens in batch.column("tokens"):
                    out.write(tokens.as_py())
                    digest.update(tokens.as_py())
                if batch.num_rows and shard is None:
                    shard, first = batch.column("shard")[0].as_py(), batch.column("slot")[0].as_py()
                count += batch.num_rows
                inside.append(batch.column("doc_ids").cast(IDS))
        if shard is None:
            store.delete_file(draft)
            return
        path = f"{root}/shard-{shard:06d}.bin"
        store.move(draft, path)
        every = pa.ListArray.from_arrays(pa.array([0, count], pa.int32()), pa.concat_arrays(inside))
        facts = {"shard": pa.array([shard], pa.int32()), "path": [path], "sequences": [count], "first_slot": [first], "sha256": [digest.hexdigest()]}
        yield pa.RecordBatch.from_pydict(facts | {"doc_ids": every})

    return ordered.mapInArrow(
        write, "shard int, path string, sequences bigint, first_slot bigint, sha256 string, doc_ids array<array<bigint>>"
    )


def read_from(folder: str, slot: int, length: int = SEQUENCE_TOKENS, per_shard: int = SHARD_SEQUENCES) -> Iterator[np.ndarray]:
    """The sequences of written shards from `slot` on, in training order."""
    store, root = fs.FileSystem.from_uri(folder)
    while store.get_file_info(path := f"{root}/shard-{slot // per_shard:06d}.bin").type == fs.FileType.File:
        with store.open_input_file(path) as file:
            file.seek(slot % per_shard * length * 2)
            while data := file.read(length * 2):
                yield np.frombuffer(data, "<u2")
                slot += 1
        if slot % per_shard:
            return


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark removes a query's shuffle files when the query ends, not when its plan is collected as garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def in_shards(
    docs: DataFrame, folder: str | None = None, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
    length: int = SEQUENCE_TOKENS, per_shard: int = SHARD_SEQUENCES, key: int = KEY,
) -> DataFrame:
    """Write all documents as binary shards, and return the sequences as the shards hold them.

    The files are complete when this returns. folder: as for `write_shards`;
    by default a new one under the session's shared folder. Returns the
    columns and partitions of `in_training_order`, and the path of the file.
    """
    folder = folder or new_run_folder(docs.sparkSession, "shards")
    placed, shards = placed_sequences(docs, tokenizer_file, id_col, text_col, length, per_shard, key)
    step = max(1, -(-shards // TURNS))
    lists = []
    with shuffles_removed(docs.sparkSession):
        for first in range(0, max(1, shards), step):
            turn = placed.where(F.col("shard").between(first, first + step - 1))
            lists.append(stored(write_shards(by_shard(turn, min(step, shards - first)), folder), "shard-list"))
    files = reduce(DataFrame.union, lists)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, path, first, inside in zip(*(batch.column(c) for c in ("shard", "path", "first_slot", "doc_ids")), strict=True):
                tokens = read_from(folder, first.as_py(), length, per_shard)
                for start in range(0, len(inside), 500):
                    ids = inside.values.slice(start, 500)
                    yield pa.RecordBatch.from_pydict({
                        "slot": pa.array(range(first.as_py() + start, first.as_py() + start + len(ids)), pa.int64()),
                        "shard": pa.repeat(shard, len(ids)), "doc_ids": ids,
                        "tokens": pa.array([next(tokens).tobytes() for _ in range(len(ids))], pa.binary()),
                        "path": pa.repeat(path, len(ids)),
                    })

    return files.repartitionById(max(1, files.count()), "shard").mapInArrow(
        read, "slot bigint, shard int, doc_ids array<bigint>, tokens binary, path string"
    )
