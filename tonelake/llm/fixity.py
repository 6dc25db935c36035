"""Audit two replicas of a web archive by comparing their Merkle trees.

Each leaf is the hash of a record's stored bytes. The levels above are narrow and wide offset
ranges, files, file buckets and the root. Each node hashes its children in order, along with their
positions. Each tree is built where its replica is stored. An audit starts at the roots and
descends only into nodes that differ, so identical replicas need a single comparison.
"""

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tonelake.llm import batches
from tonelake.llm.warc import archive_files, scan_files
from tonelake.storage.filesystem import FileSystem
from tonelake.storage.scratch import stage

RECORD, NARROW_RANGE, WIDE_RANGE, FILE, BUCKET, ROOT = range(6)
RANGE_BYTES = {NARROW_RANGE: 64 << 10, WIDE_RANGE: 8 << 20}
FILE_BUCKETS = 1_024

_POSITION_COLUMNS = ["bucket", "file", "offset"]
_NODE_COLUMNS = (
    "bucket int, file string, level int, offset bigint, length bigint, digest binary,"
    " is_intact boolean, page_id bigint, url string"
)


class _MerkleNode(NamedTuple):
    level: int
    offset: int
    length: int
    digest: bytes
    is_intact: bool
    page_id: int | None = None
    url: str | None = None


@dataclass(frozen=True)
class MerkleTree:
    """A replica's Merkle tree, stored as a Parquet table partitioned by level."""

    spark: SparkSession
    path: str

    @classmethod
    def build(cls, spark: SparkSession, archive: str, path: str) -> "MerkleTree":
        """Hash every byte of an archive in one pass per file and write the tree to a new path.

        Unreadable byte ranges also become leaves. An archive with no files has only a root node.
        """
        tree = cls(spark, path)
        hash_files = partial(_hash_files, FileSystem(spark).arrow_uri(archive))
        nodes = batches.map_batches(
            archive_files(spark, archive), hash_files, _NODE_COLUMNS
        )
        nodes.write.partitionBy("level").parquet(path)
        buckets = _aggregate_nodes(tree.level(FILE).groupBy("bucket"), BUCKET)
        root = _aggregate_nodes(buckets.groupBy(), ROOT).withColumn("bucket", F.lit(0))
        buckets.unionByName(root).coalesce(1).write.partitionBy("level").parquet(
            path, "append"
        )
        return tree

    def level(self, level: int) -> DataFrame:
        """Read the nodes at the given level."""
        nodes = self.spark.read.schema(_NODE_COLUMNS).parquet(self.path)
        return nodes.filter(F.col("level") == level)

    def root(self) -> str:
        """Return the replica's root hash as a hex string."""
        return self.level(ROOT).first().digest.hex()


def audit(left: MerkleTree, right: MerkleTree) -> DataFrame:
    """Report each `file` and `offset` where the replicas differ or are damaged.

    `left_state` and `right_state` are `intact`, `damaged` or `absent`, and each side also has
    `_length` and `_sha256` columns. `page_id` and `url` come from an intact side. If both sides
    are intact, they contain different records. Records are compared by offset, so a change in
    length also causes subsequent records to differ.
    """
    mismatches = stage(_mismatches(left, right, ROOT, None))
    for level in reversed(range(ROOT)):
        if mismatches.isEmpty():
            break
        mismatches = stage(_mismatches(left, right, level, mismatches))

    def describe_side(side: str) -> list[Column]:
        is_intact = F.col(f"{side}.is_intact")
        state = (
            F.when(is_intact, "intact").when(~is_intact, "damaged").otherwise("absent")
        )
        details = {"state": state, "length": F.col(f"{side}.length")}
        details["sha256"] = F.lower(F.hex(f"{side}.digest"))
        return [column.alias(f"{side}_{name}") for name, column in details.items()]

    page_cols = [
        F.coalesce(f"left.{name}", f"right.{name}").alias(name)
        for name in ("page_id", "url")
    ]
    return mismatches.select(
        "file", "offset", *page_cols, *describe_side("left"), *describe_side("right")
    )


def _mismatches(
    left: MerkleTree, right: MerkleTree, level: int, parents: DataFrame | None
) -> DataFrame:
    """Return the positions at `level` under `parents` with differing, missing or damaged nodes."""

    def read_children(tree: MerkleTree, side: str) -> DataFrame:
        nodes = tree.level(level)
        if parents is not None:
            parent_keys = parents.select(F.struct(*_POSITION_COLUMNS).alias("parent"))
            nodes = nodes.withColumn("parent", _parent_position(level)).join(
                parent_keys, "parent", "semi"
            )
        details = F.struct("length", "digest", "is_intact", "page_id", "url")
        return nodes.select(*_POSITION_COLUMNS, details.alias(side))

    joined = read_children(left, "left").join(
        read_children(right, "right"), _POSITION_COLUMNS, "full"
    )
    is_valid = F.col("left.digest").eqNullSafe(F.col("right.digest")) & F.col(
        "left.is_intact"
    )
    return joined.filter(~is_valid)


def _parent_position(level: int) -> Column:
    """Return the parent's (bucket, file, offset) struct for a node at the given level."""
    width = RANGE_BYTES.get(level + 1)
    bucket = F.col("bucket") if level < BUCKET else F.lit(0)
    file = F.col("file") if level < FILE else F.lit("")
    offset = (
        F.col("offset") - F.col("offset") % width if width else F.lit(0).cast("bigint")
    )
    return F.struct(
        *(
            column.alias(name)
            for column, name in zip((bucket, file, offset), _POSITION_COLUMNS)
        )
    )


def _aggregate_nodes(children: GroupedData, level: int) -> DataFrame:
    """Aggregate each group of file or bucket nodes into a parent node."""
    sorted_children = F.sort_array(
        F.collect_list(F.concat_ws(" ", "bucket", "file", F.hex("digest")))
    )
    parents = children.agg(
        F.zeroifnull(F.sum("length")).alias("length"),
        F.unhex(F.sha2(F.concat_ws("\n", F.lit(level), sorted_children), 256)).alias(
            "digest"
        ),
        F.coalesce(F.every("is_intact"), F.lit(True)).alias("is_intact"),
    )
    return parents.withColumns(
        {"level": F.lit(level), "file": F.lit(""), "offset": F.lit(0).cast("bigint")}
    )


def _hash_files(uri: str, rows: Iterable[pa.RecordBatch]) -> Iterator[list]:
    """Yield each file's nodes from the record level to the file level, one wide range at a time."""
    for name, records in scan_files(uri, rows):
        leaves = (
            _MerkleNode(RECORD, *record[:4], record.page_id, record.url)
            for record in records
        )
        wide_nodes = []
        for start, range_leaves in _group_by_range(leaves, WIDE_RANGE):
            narrow_nodes = [
                _build_parent_node(NARROW_RANGE, *group)
                for group in _group_by_range(range_leaves, NARROW_RANGE)
            ]
            wide_nodes.append(_build_parent_node(WIDE_RANGE, start, narrow_nodes))
            yield _nodes_to_columns(name, [*range_leaves, *narrow_nodes])
        yield _nodes_to_columns(
            name, [*wide_nodes, _build_parent_node(FILE, 0, wide_nodes)]
        )


def _group_by_range(
    leaves: Iterable[_MerkleNode], level: int
) -> Iterator[tuple[int, list[_MerkleNode]]]:
    """Group leaves by the byte range they start in, yielding (range start, leaves) pairs."""
    width = RANGE_BYTES[level]
    for start, group in groupby(leaves, lambda leaf: leaf.offset - leaf.offset % width):
        yield start, list(group)


def _build_parent_node(
    level: int, offset: int, children: list[_MerkleNode]
) -> _MerkleNode:
    content = bytes([level]) + b"".join(
        child.offset.to_bytes(8) + child.digest for child in children
    )
    length = sum(c.length for c in children)
    is_intact = all(c.is_intact for c in children)
    return _MerkleNode(
        level, offset, length, hashlib.sha256(content).digest(), is_intact
    )


def _nodes_to_columns(file: str, nodes: list[_MerkleNode]) -> list[list]:
    bucket = zlib.crc32(file.encode()) % FILE_BUCKETS
    return [[bucket] * len(nodes), [file] * len(nodes), *map(list, zip(*nodes))]
