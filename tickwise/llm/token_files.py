"""Documents as files of packed token ids, and back.

A file holds blocks of consecutive documents, in ascending doc_id order or in
one that the caller names, such as the order of a training run. A block
has the documents' ids (doc_id), the number of token ids of each, and the token
ids themselves in Simple-8b words, with the offset of every 1,024th id, so any
part can be unpacked without the rest. Blocks are rows of Parquet files: Spark
commits each task's file once, on any storage that it can write to.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.simple8b import pack, unpack
from tickwise.llm.tokens import text_encoder

IDS_PER_BLOCK = 500_000
BLOCKS = ("shard int, block int, n_ids long, doc_ids array<long>, counts array<long>, "
          "words binary, first_words binary, aside binary")
_TEXTS_AT_ONCE = 1024


def write_token_files(documents: DataFrame, tokenizer_path: str, end_id: int, path: str,
                      order: Sequence[str] = ("doc_id",)) -> None:
    """Write every row of ``documents`` (doc_id, text) to the new folder ``path``.

    Whole texts are encoded without special tokens; ``end_id`` follows each document. Null texts count as
    empty. Rows are in the order of the columns ``order``, null first, and of their text where these repeat.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer_path), np.array([end_id], "<u4")
        ids, docs, counts, size, shard, number = [], [], [], 0, None, 0

        def block() -> pa.RecordBatch:
            words, first_words, aside = pack(np.concatenate(ids).astype(np.uint64))
            row = [shard, number, size, docs, counts, words.astype("<u8").tobytes(),
                   first_words.astype("<i8").tobytes(), aside.astype("<u8").tobytes()]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 3]
            names = [field.split()[0] for field in BLOCKS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        for batch in batches:
            for lo in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(lo, _TEXTS_AT_ONCE)
                shard = part["shard"][0].as_py()
                for doc, found in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"])):
                    ids += [found, end]
                    docs.append(doc)
                    counts.append(len(found) + 1)
                    size += counts[-1]
                    if size >= IDS_PER_BLOCK:
                        yield block()
                        ids, docs, counts, size, number = [], [], [], 0, number + 1
        if docs:
            yield block()

    ordered = documents.select(F.col("doc_id").cast("long"), "text", *[c for c in order if c != "doc_id"]).repartitionByRange(*order) \
        .sortWithinPartitions(*order, F.xxhash64("text")).select("doc_id", "text", F.spark_partition_id().alias("shard"))
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: doc_id, start (token ids of all documents before it), n_tokens, ids_crc32.

    ids_crc32 is the CRC-32 of the document's ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per file, then the rows of each file: no window covers all blocks.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    shards = shards.select(F.col("shard").alias("of_shard"), (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("before"))
    heads = blocks.select("shard", "block", "n_ids").withColumn(
        "earlier", F.sum("n_ids").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_ids"))
    heads = heads.join(shards, F.col("shard") == F.col("of_shard")).select(
        F.col("shard").alias("of_shard"), F.col("block").alias("of_block"), (F.col("before") + F.col("earlier")).alias("start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                of = {name: batch[name][row] for name in batch.schema.names}
                packed = [np.frombuffer(of[name].as_buffer(), kind) for name, kind in (("words", "<u8"), ("first_words", "<i8"), ("aside", "<u8"))]
                ids = unpack(*packed, of["n_ids"].as_py()).astype("<u4")
                ends = np.cumsum(np.array(of["counts"].as_py(), np.int64))
                starts = ends - of["counts"].values.to_numpy()
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([of["doc_ids"].values, pa.array(starts), pa.array(ends - starts), pa.array(crc, pa.int64()),
                                                  pa.array(np.full(len(crc), of["shard"].as_py(), np.int32)),
                                                  pa.array(np.full(len(crc), of["block"].as_py(), np.int32))],
                                                 ["doc_id", "place", "n_tokens", "ids_crc32", "shard", "block"])

    found = blocks.mapInArrow(documents, "doc_id long, place long, n_tokens long, ids_crc32 long, shard int, block int")
    return found.join(heads, (F.col("shard") == F.col("of_shard")) & (F.col("block") == F.col("of_block"))) \
        .select("doc_id", (F.col("start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
