"""A memory-mapped lookup table of sorted 64-bit xxHash digests, stored with their keys.

Spark sorts the entries by digest, and tasks write them to shared storage as Arrow shards. Each
executor, including any that replaces a lost one, fetches the shards once, and its workers share
the mapped pages. Only the shard metadata is collected to the driver.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    struct,
    transform,
    xxhash64,
)

from viewlake.llm.batches import column_to_numpy
from viewlake.storage.scratch import create_scratch_folder

# Maximum disk usage of an index on each executor: about 150 million entries.
MAX_INDEX_BYTES = 8 << 30

Digest = Callable[[Column], Column]


@dataclass(frozen=True)
class DigestIndex:
    """A sharded lookup index. ``shards`` holds each file's name, min digest and max digest."""

    shards: list[tuple[str, int, int]]
    digest: Digest

    def first_listed(self, df: DataFrame, column: str) -> DataFrame:
        """Replace an array of keys with the ``key, value`` of its first match, or nulls if none."""
        shards = self.shards

        def probe(keys: pa.Array, digests: pa.Array) -> pa.Array:
            flat_keys = keys.flatten()
            hits, values = _search_shards(
                shards, flat_keys, digests.flatten().to_numpy()
            )
            rows, first_hits = np.unique(
                keys.value_parent_indices().to_numpy()[hits], return_index=True
            )
            hit_idx = np.full(len(keys), -1)
            hit_idx[rows] = first_hits
            hit_idx = pa.array(hit_idx, mask=hit_idx < 0)
            fields = [flat_keys.take(hits).take(hit_idx), values.take(hit_idx)]
            return pa.StructArray.from_arrays(fields, ["key", "value"])

        digests = transform(column, lambda key: self.digest(key)).alias("digests")
        # The explode prevents the optimizer from inlining lambdas into the UDF's arguments.
        probe_input = explode(array(struct(col(column).alias("keys"), digests)))
        probe_udf = arrow_udf(probe, "key string, value string")
        first_match = probe_udf(f"{column}.keys", f"{column}.digests")
        return df.withColumn(column, probe_input).withColumn(column, first_match)


def build_index(
    entries: DataFrame, digest: Digest = xxhash64, max_bytes: int = MAX_INDEX_BYTES
) -> DigestIndex:
    """Index the string columns ``key`` and ``value``. Keys must be unique and non-null.

    Raises ``ValueError`` if the index exceeds ``max_bytes``, before any executor fetches it.
    """
    spark = entries.sparkSession
    index_dir = create_scratch_folder(spark)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(index_dir.replace("s3a://", "s3://", 1))
        if partition_batches := list(batches):
            shard = pa.concat_batches(partition_batches)
            name = f"digests-{uuid4().hex}.arrow"
            with fs.open_output_stream(f"{path}/{name}") as stream:
                with pa.ipc.new_file(stream, shard.schema) as writer:
                    writer.write_batch(shard)
            low, high = column_to_numpy(shard, "digest")[[0, -1]]
            yield pa.record_batch(
                {"name": [name], "low": [low], "high": [high], "size": [shard.nbytes]}
            )

    hashed = entries.select(
        digest(col("key")).cast("long").alias("digest"), "key", "value"
    )
    schema = "name string, low long, high long, size long"
    manifest = hashed.orderBy("digest").mapInArrow(write_shards, schema).collect()
    if (size := sum(shard.size for shard in manifest)) > max_bytes:
        raise ValueError(f"the index has {size} bytes; executors may hold {max_bytes}")
    for shard in manifest:
        spark.sparkContext.addFile(f"{index_dir}/{shard.name}")
    return DigestIndex(
        [(shard.name, shard.low, shard.high) for shard in manifest], digest
    )


def _search_shards(
    shards: list[tuple[str, int, int]], keys: pa.Array, digests: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the positions of the matching keys in ascending order, and their values."""
    order = np.argsort(digests)
    sorted_digests = digests[order]
    hits = [order[:0]]
    values = [pa.array([], pa.string())]
    for name, low, high in shards:
        key_idx = order[
            sorted_digests.searchsorted(low) : sorted_digests.searchsorted(
                high, "right"
            )
        ]
        shard = pa.ipc.open_file(pa.memory_map(SparkFiles.get(name))).get_batch(0)
        shard_digests = column_to_numpy(shard, "digest")
        pos, end = (
            shard_digests.searchsorted(digests[key_idx], side)
            for side in ("left", "right")
        )
        # Equal digests are adjacent. Compare the full key to rule out hash collisions.
        while (is_active := pos < end).any():
            key_idx, pos, end = key_idx[is_active], pos[is_active], end[is_active]
            is_match = pc.equal(shard["key"].take(pos), keys.take(key_idx)).to_numpy(
                False
            )
            hits.append(key_idx[is_match])
            values.append(shard["value"].take(pos[is_match]).cast(pa.string()))
            pos = pos + 1
    hits = np.concatenate(hits)
    hit_order = np.argsort(hits)
    return hits[hit_order], pa.concat_arrays(values).take(hit_order)
