"""A Bloom filter over the target's row keys, used to identify keys that are definitely new.

At two bytes per key, the filter for a large target does not fit on one machine, so it is stored as a
table of 512-bit blocks. Each key sets one bit in each of the eight words of a single block (Putze, Sanders
and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). The filter is built with an
aggregation and probed with a join. Its false positive rate is about 0.1%.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_COLUMNS = [f"word_{word_index}" for word_index in range(8)]
KEYS_PER_BLOCK = 32

_SCHEMA = ", ".join(
    f"{name} bigint" for name in ["block", *WORD_COLUMNS, "block_count"]
)
_BLOCK_HASH = "xxhash64(table_name, row_key)"
_BITS_HASH = "xxhash64('bits', row_key, table_name)"


@dataclass(frozen=True)
class RowKeyBloomFilter:
    """A persisted Bloom filter over (``table_name``, ``row_key``) pairs. The keys themselves are not stored."""

    blocks: DataFrame
    block_count: int

    @staticmethod
    def write(cells: DataFrame, path: str) -> None:
        """Build the filter from the keys in ``cells`` and write it to a new folder."""
        key_count = cells.selectExpr(f"approx_count_distinct({_BLOCK_HASH})").first()[0]
        block_count = key_count // KEYS_PER_BLOCK + 1
        blocks_df = (
            _with_bloom_masks(cells, block_count)
            .groupBy("block")
            .agg(*(F.expr(f"bit_or({word}_bit) AS {word}") for word in WORD_COLUMNS))
        )
        blocks_df.selectExpr("*", f"{block_count}L AS block_count").write.parquet(path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> RowKeyBloomFilter:
        """Load a saved filter from ``path``."""
        blocks_df = spark.read.schema(_SCHEMA).parquet(path)
        first_row = blocks_df.select("block_count").first()
        return cls(
            blocks_df.drop("block_count"), first_row.block_count if first_row else 1
        )

    def probe(self, keys: DataFrame) -> DataFrame:
        """Return one row per distinct key with a ``maybe_stored`` flag, which has no false negatives."""
        probe_df = _with_bloom_masks(
            keys.select("table_name", "row_key").distinct(), self.block_count
        )
        all_bits_set = " AND ".join(
            f"({word} & {word}_bit) != 0" for word in WORD_COLUMNS
        )
        return probe_df.join(self.blocks, "block", "left").selectExpr(
            "table_name", "row_key", f"coalesce({all_bits_set}, false) AS maybe_stored"
        )


def _with_bloom_masks(keys: DataFrame, block_count: int) -> DataFrame:
    """Add each key's block index and a single-bit mask for each word in the block."""
    hashed_df = keys.selectExpr(
        "*", f"pmod({_BLOCK_HASH}, {block_count}L) AS block", f"{_BITS_HASH} AS bits"
    )
    masks = (
        f"shiftleft(1L, int(shiftright(bits, {6 * i}) & 63)) AS {word}_bit"
        for i, word in enumerate(WORD_COLUMNS)
    )
    return hashed_df.selectExpr("table_name", "row_key", "block", *masks)
