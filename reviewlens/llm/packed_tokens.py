"""Token ids of a corpus in fixed-width bit-packed blocks.

Each id takes the fewest bits that hold every id of the vocabulary, lowest bit first. Documents
are stored in ascending id order, in blocks of whole documents. A row of the stored Parquet table
is one block:

``run``        number of the write task; runs are in document order
``run_start``  ids in the run's earlier blocks
``doc_ids``    documents of the block, in order
``ends``       offset after each document's last id, within the block
``bits``       width of an id
``packed``     the ids

The table keeps Spark's commit protocol and column statistics. A block decodes by itself, and any
range inside it by itself too: id ``i`` starts at bit ``i * bits``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext
from tokenizers import Tokenizer

from reviewlens.llm.word_cache import texts_or_empty, token_ids

BLOCK_IDS = 1 << 18
SCHEMA = (
    "run int, run_start long, doc_ids array<long>, ends array<long>, bits int, packed binary"
)


def bits_for(vocabulary: int) -> int:
    """Bits that hold every id from 0 to ``vocabulary`` - 1."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    if bits in (8, 16, 32):  # whole bytes: the plain little-endian numbers
        return ids.astype(f"<u{bits // 8}").tobytes()
    planes = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(planes.astype(np.uint8), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of a block, reading only the bytes that hold them."""
    if bits in (8, 16, 32):
        width = bits // 8
        return np.frombuffer(packed, f"<u{width}", end - start, start * width).astype(np.uint32)
    first, skip = divmod(start * bits, 8)
    need = (end - start) * bits
    raw = np.frombuffer(packed, np.uint8, -(-(skip + need) // 8), first)
    planes = np.unpackbits(raw, bitorder="little")[skip : skip + need].reshape(-1, bits)
    return planes @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


def write_packed(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int | None = None,
    id_col: str = "doc_id", text_col: str = "text",
) -> None:
    """Encode every text, append ``end_id`` if given, and write the blocks to ``path``.

    A null text counts as empty. Documents with equal ids are all stored, side by side; those
    without an id stand first. Other columns are ignored; an empty table gives an empty one.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab_size()
    bits = bits_for(max(vocabulary, (end_id or 0) + 1))
    end = np.array([] if end_id is None else [end_id], np.uint32)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, run, run_start = token_ids(tokenizer_json), TaskContext.get().partitionId(), 0
        docs_in, parts, size = [], [], 0

        def block() -> pd.DataFrame:
            ends = np.cumsum([len(p) for p in parts])
            row = (run, run_start, docs_in, ends, bits, pack(np.concatenate(parts), bits))
            return pd.DataFrame([row], columns=["run", "run_start", "doc_ids", "ends", "bits", "packed"])

        for batch in batches:
            for doc_id, text in zip(batch["id"].astype("Int64"), texts_or_empty(batch["text"]), strict=True):
                ids = np.concatenate([encode(text), end])
                docs_in.append(None if doc_id is pd.NA else int(doc_id))
                parts.append(ids)
                size += len(ids)
                if size >= BLOCK_IDS:
                    yield block()
                    run_start += size
                    docs_in, parts, size = [], [], 0
        if parts:
            yield block()

    (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInPandas(blocks, SCHEMA)
        .write.parquet(path)
    )


def read_packed(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: ``doc_id, start`` (ids of all documents before it), ``n_tokens, ids``."""

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ends = np.asarray(row.ends, np.int64)
                ids = unpack(row.packed, row.bits, 0, int(ends[-1]))
                starts = np.concatenate([[0], ends[:-1]])
                yield pd.DataFrame({
                    "doc_id": pd.array(row.doc_ids, "Int64"),
                    "start": row.start + starts,
                    "n_tokens": ends - starts,
                    "ids": np.split(ids, ends[:-1]),
                })

    blocks = _placed(spark.read.schema(SCHEMA).parquet(path))
    return blocks.mapInPandas(documents, "doc_id long, start long, n_tokens long, ids array<long>")


def packed_summary(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every stored document.

    The checksum is the unsigned CRC-32 of the ids as little-endian 32-bit numbers. It is taken
    where the block is unpacked, so the ids themselves don't travel.
    """

    def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ends = np.asarray(row.ends, np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                data = unpack(row.packed, row.bits, 0, int(ends[-1])).astype("<u4").tobytes()
                yield pd.DataFrame({
                    "doc_id": pd.array(row.doc_ids, "Int64"),
                    "start": row.start + starts,
                    "n_tokens": ends - starts,
                    "ids_crc32": [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts, ends, strict=True)],
                })

    blocks = _placed(spark.read.schema(SCHEMA).parquet(path))
    return blocks.mapInPandas(summaries, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _placed(blocks: DataFrame) -> DataFrame:
    """Blocks with ``start``, the number of ids before them in the whole corpus."""
    runs = blocks.groupBy("run").agg(F.sum(F.element_at("ends", -1)).alias("n"))
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each write task.
    starts = runs.select("run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("run_before"))
    return blocks.join(F.broadcast(starts), "run").select(
        (F.col("run_before") + F.col("run_start")).alias("start"), "doc_ids", "ends", "bits", "packed"
    )
