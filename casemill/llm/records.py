"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

A folder contains a `.records` and an `.index` file per shard (see `kernels.framing` for the format)
and a Parquet `manifest` table. The manifest is written last and lists only files from task attempts
that Spark accepted, so orphaned files from lost or speculative attempts are never read.
"""

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.errors import OutputError
from casemill.llm.kernels import framing
from casemill.llm.tasks import bound
from casemill.plans.parallel import get_shuffle_partitions
from casemill.sources import files


class RecordFolder:
    """A folder of token records on any file system accessible to both Spark and PyArrow."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._manifest = f"{path}/manifest"
        # PyArrow supports only the s3 scheme, not s3a or s3n.
        self._uri = re.sub("^s3[an]:", "s3:", files.qualified_uri(spark, path))

    def write(self, docs: DataFrame, tokenizer: str, end_id: int = 0) -> "RecordFolder":
        """Write one record per row: the token ids of its full `text`, followed by `end_id`.

        Records are sorted by ascending `doc_id` within and across shards, with at most one shard
        per shuffle partition. Null ids sort first, and ties are broken by text hash. Null or empty
        text yields only `end_id`, duplicate rows are preserved, and empty input produces an empty
        manifest. Raises `OutputError` if the manifest already exists.
        """
        if files.exists(self._spark, self._manifest):
            raise OutputError(f"{self._manifest} exists already")
        sort_keys = [F.col("doc_id"), F.xxhash64("text")]
        texts = docs.select(F.col("doc_id").cast("long"), "text")
        kernel = bound(
            framing.write_shard, folder=self._uri, tokenizer=tokenizer, end_id=end_id
        )
        shards = (
            texts.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                kernel, "shard long, name string, n_records long, n_tokens long"
            )
            .toArrow()
            .sort_by("shard")
        )
        n_tokens = shards["n_tokens"].to_numpy()
        shards = shards.append_column("start", [np.cumsum(n_tokens) - n_tokens])
        self._spark.createDataFrame(shards).coalesce(1).write.parquet(self._manifest)
        return self

    def manifest(self) -> DataFrame:
        """Return each `shard` with its `name`, `n_records`, `n_tokens` and `start` token offset."""
        return self._spark.read.parquet(self._manifest)

    def read(self, with_ids: bool = True) -> DataFrame:
        """Read each record's `doc_id`, `start`, `n_tokens`, `ids_crc32` and, optionally, `ids`.

        `start` is the total token count of all preceding records. `ids_crc32` is computed over the
        ids as little-endian 32-bit integers. All checksums are verified; corruption fails the read.
        """
        kernel = bound(framing.scan_shards, folder=self._uri, with_ids=with_ids)
        schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
        return self._shards().mapInArrow(kernel, schema + ", ids array<int>" * with_ids)

    def index(self) -> DataFrame:
        """Return each record's `shard`, `name`, `offset` and `size`, reading only index files."""
        kernel = bound(framing.scan_indexes, folder=self._uri)
        return self._shards().mapInArrow(
            kernel, "shard long, name string, offset long, size long"
        )

    def read_shuffled(self, seed: int) -> DataFrame:
        """Read all records in random order, sorted by `draw`. Only index entries are shuffled."""
        entries = self.index().withColumn(
            "draw", F.xxhash64(F.lit(seed), "shard", "offset")
        )
        return entries.orderBy("draw").mapInArrow(
            bound(framing.fetch_records, folder=self._uri),
            "doc_id long, draw long, n_tokens long, ids_crc32 long, ids array<int>",
        )

    def _shards(self) -> DataFrame:
        return self.manifest().repartition(get_shuffle_partitions(self._spark))
