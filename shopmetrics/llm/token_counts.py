"""Token files without an index, and the length of every document in them.

Pre-tokenised corpora are often flat files of token identifiers in which only
an end-of-document identifier separates documents. To count tokens per document
without an index, blocks of each file are searched for the separator in
parallel; running totals over the blocks then tell which document a block
starts in and where that document began.
"""

from __future__ import annotations

import base64
import os
import uuid

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmetrics.llm.storage import stored
from shopmetrics.session import job_dir

END_OF_DOCUMENT = 50256
BLOCK_TOKENS = 4 << 20
FILES = "file string, ordinal bigint, doc_id bigint, file_tokens bigint"
TOKEN = np.dtype("<u2")

# How the vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(ranks_file: str):
    """A byte-level BPE encoding from a file of base64 tokens and their ranks."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def write_token_files(docs: DataFrame, folder: str, ranks_file: str) -> DataFrame:
    """Write the texts as flat files of 16-bit token identifiers.

    Every document ends with the separator; a null text has no tokens before it.
    Returns which document is the n-th of which file. Each task writes a file
    under a name of its own, and only files of tasks that succeeded are listed,
    so a repeated task leaves no doubt about which file counts.
    """

    def write(batches):
        encoding = load_encoding(ranks_file)
        filesystem, base = FileSystem.from_uri(folder)
        filesystem.create_dir(base)
        name = f"tokens-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.bin"
        ids: list = []
        tokens = 0
        with filesystem.open_output_stream(f"{base}/{name}") as out:
            for batch in batches:
                ids.append(batch["doc_id"])
                for text in batch["text"]:
                    found = np.array([*encoding.encode_ordinary(text.as_py() or ""), END_OF_DOCUMENT], TOKEN)
                    out.write(found.tobytes())
                    tokens += len(found)
        count = 0
        for part in ids:
            n = len(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * n, pa.string()), pa.array(np.arange(count, count + n)), part,
                 pa.array(np.full(n, tokens))], ["file", "ordinal", "doc_id", "file_tokens"])
            count += n

    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(write, FILES), "token-files")


def count_tokens(files: DataFrame, folder: str, separator: int = END_OF_DOCUMENT,
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Length of every document in flat token files.

    ``files`` has ``file`` and ``file_tokens``. Returns ``file``, ``ordinal``
    (the document's place in its file), ``first_token`` and ``n_tokens``, the
    separator not counted. Two separators in a row enclose an empty document;
    tokens after a file's last separator are a last document; an empty file has
    none.
    """

    def search(batches):
        filesystem, base = FileSystem.from_uri(folder)
        for batch in batches:
            for file, size, block in zip(*(batch.column(k).to_pylist() for k in range(3))):
                start = block * block_tokens
                with filesystem.open_input_file(f"{base}/{file}") as source:
                    source.seek(start * TOKEN.itemsize)
                    tokens = np.frombuffer(source.read(min(block_tokens, size - start) * TOKEN.itemsize), TOKEN)
                ends = np.flatnonzero(tokens == separator) + start
                if start + len(tokens) == size and tokens[-1] != separator:
                    ends = np.append(ends, size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), pa.array([block]), pa.array([ends.tolist()], pa.list_(pa.int64()))],
                    ["file", "block", "ends"])

    blocks = files.where("file_tokens > 0").select(
        "file", "file_tokens", F.explode(F.expr(f"sequence(0, (file_tokens - 1) div {block_tokens})")).alias("block"))
    spread = blocks.repartition("file", "block")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return (spread.mapInArrow(search, "file string, block bigint, ends array<bigint>")
            .withColumn("documents_before", F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)))
            .withColumn("end_before", F.coalesce(F.max(F.array_max("ends")).over(earlier), F.lit(-1)))
            .select("file", "documents_before", "end_before", "ends", F.posexplode("ends").alias("i", "end"))
            .withColumn("first_token", 1 + F.when(F.col("i") == 0, F.col("end_before"))
                        .otherwise(F.expr("ends[i - 1]")))
            .select("file", (F.col("documents_before") + F.col("i")).alias("ordinal"), "first_token",
                    (F.col("end") - F.col("first_token")).alias("n_tokens")))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, counted in token files that the job writes first.

    The vocabulary is read from the folder that ``TOKENIZER_DIR`` names.
    """
    folder = job_dir(spark, "tokens", run_unique=True)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    written = write_token_files(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    files = written.groupBy("file").agg(F.max("file_tokens").alias("file_tokens"))
    return (count_tokens(files, folder).join(written.select("file", "ordinal", "doc_id"), ["file", "ordinal"])
            .select("doc_id", "n_tokens", "file", "ordinal", "first_token"))
