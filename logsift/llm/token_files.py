"""Token files: the ids of all documents one after the other, with compact boundaries.

A token file is a folder of Parquet files whose rows are blocks. A block holds a few
million ids of consecutive documents:

- `ids`: the ids, little-endian, `id_bytes` (2 or 4) bytes each, every document
  followed by the end id;
- `ends`: Elias-Fano coded end positions of the documents within the block;
- `doc_ids`: Elias-Fano coded distances of their ids from `first_id`; the first
  `n_unnamed` documents have no id;
- `shard`, `ids_before`: the block's place: shards follow each other in order of
  doc_id, and `ids_before` ids of the same shard stand before the block.

Spark's own writer commits the blocks, so the files can lie in any store Spark
writes to, and a task repeated after a lost executor leaves no second copy.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.llm.elias_fano import EliasFano, encode
from logsift.llm.pretokens import library_encoder, token_sizes
from logsift.llm.tables import map_arrow, shuffle_partitions

BLOCK_IDS = 1 << 21
END_ID = 0

BLOCKS = (
    "shard int, ids_before long, n_ids long, id_bytes int, n_unnamed int, first_id long, "
    "doc_ids binary, ends binary, ids binary"
)


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID) -> None:
    """Encode every whole text and write the token files to the new folder `path`.

    Documents are in ascending order of doc_id, null first; documents that share
    an id are in the order of their text's hash. A null text counts as empty and
    gets its end id only.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer_json)
        id_bytes = 2 if max(len(token_sizes(tokenizer_json)) - 1, end_id) < 1 << 16 else 4
        end = np.array([end_id], "<u4").tobytes()
        shard, before = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        texts: list[bytes] = []

        def block() -> pa.RecordBatch:
            nonlocal before, doc_ids, texts
            ends = np.cumsum([len(t) // 4 for t in texts])
            ids = np.frombuffer(b"".join(texts), "<u4").astype(f"<u{id_bytes}").tobytes()
            named = np.array([i for i in doc_ids if i is not None], np.int64)
            first = int(named[0]) if len(named) else 0
            row = {
                "shard": shard, "ids_before": before, "n_ids": int(ends[-1]), "id_bytes": id_bytes,
                "n_unnamed": len(doc_ids) - len(named), "first_id": first,
                "doc_ids": encode((named - first).astype(np.uint64)), "ends": encode(ends), "ids": ids,
            }
            before += int(ends[-1])
            doc_ids, texts = [], []
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), *[pa.binary()] * 3]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], list(row)
            )

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                doc_ids.append(doc_id.as_py())
                texts.append(encoder.encode(text.as_py() or "") + end)
                held += len(texts[-1]) // 4
                if held >= BLOCK_IDS:
                    yield block()
                    held = 0
        if texts:
            yield block()

    order = F.xxhash64("text")
    in_order = (
        docs.select("doc_id", "text")
        .repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id", order)
        .sortWithinPartitions("doc_id", order)
    )
    map_arrow(in_order, run, BLOCKS).write.parquet(path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BLOCKS).parquet(path)


def block_documents(row: dict) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Each document of a block: its doc_id, its start within the block and its ids."""
    ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}")
    ends = EliasFano(row["ends"]).values().astype(np.int64)
    named = EliasFano(row["doc_ids"]).values().astype(np.int64) + row["first_id"]
    doc_ids = [None] * row["n_unnamed"] + named.tolist()
    for doc_id, start, end in zip(doc_ids, [0, *ends[:-1].tolist()], ends.tolist(), strict=True):
        yield doc_id, start, ids[start:end]


def document_spans(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the token files: doc_id, start, n_tokens and ids_crc32.

    `start` counts the ids of all documents before it, `n_tokens` includes the end
    id, and the checksum is over the ids as little-endian 32-bit integers.
    """
    blocks = read_blocks(spark, path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard, that is per partition of the writing job.
    shards = (
        blocks.groupBy("shard")
        .agg(F.sum("n_ids").alias("n"))
        .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                spans = [
                    (doc_id, row["ids_before"] + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                    for doc_id, start, ids in block_documents(row)
                ]
                columns = [pa.array(values, pa.int64()) for values in zip(*spans, strict=True)]
                shard = pa.array([row["shard"]] * len(spans), pa.int32())
                yield pa.RecordBatch.from_arrays([shard, *columns], ["shard", "doc_id", "place", "n_tokens", "ids_crc32"])

    spans = map_arrow(blocks, run, "shard int, doc_id long, place long, n_tokens long, ids_crc32 long")
    return spans.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("shard_start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"
    )
