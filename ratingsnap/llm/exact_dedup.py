"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. Each new batch is reduced to one row per digest, anti-joined
against the index with sort-merge joins, and appended as a new ``lot`` partition. Each partition has one file per bucket,
so Spark can rely on its sort order: the batch is shuffled and sorted once, while the index is only scanned.
"""

import hashlib
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsnap.functions.literals import literal
from ratingsnap.llm.documents import TEXT
from ratingsnap.operators.joins import skew_join
from ratingsnap.operators.reduce import aggregate
from ratingsnap.sources.files import Folder
from ratingsnap.workspace import materialize_as_table

# Number of partitions joined individually in stored order. Later ones are sorted together to keep the query plan small.
MERGED_LOTS = 32

_BUCKET_ORDERING_SETTING = "spark.sql.legacy.bucketedTableScan.outputOrdering"


def materialize_text_digests(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id``, the SHA-256 ``digest`` of its text (A-Z lowercased) and a unique ``row_key``.

    Null text is treated as empty, and texts are hashed without truncation. Other columns are ignored.
    """
    translate_expr = f"translate({TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')"
    lowercase_expr = (
        f"IF(length(text) = octet_length(text), lower(text), {translate_expr})"
    )
    digests_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", f"unhex(sha2({lowercase_expr}, 256)) AS digest"
    )
    return materialize_as_table(
        digests_df.withColumn("row_key", F.monotonically_increasing_id())
    )


class DigestIndex:
    """Persistent index mapping the digest of each text seen so far to the ``keep_id`` of its retained document.

    The index is stored at ``path``, persists across sessions and supports one writer at a time. ``buckets`` applies
    only on creation and defaults to the session's shuffle partition count. Opening an index configures the session to
    use the stored sort order of bucketed tables.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        folder = Folder(spark, path)
        if not folder.holds("_buckets"):
            folder.publish_text(
                "_buckets",
                str(buckets or spark.conf.get("spark.sql.shuffle.partitions")),
            )
        self._spark, self._folder = spark, folder
        self._buckets = int(folder.read_text("_buckets"))
        self._table = (
            f"digest_index_{hashlib.sha256(folder.uri.encode()).hexdigest()[:24]}"
        )
        spark.conf.set(_BUCKET_ORDERING_SETTING, "true")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT, lot INT) USING parquet "
            f"PARTITIONED BY (lot) CLUSTERED BY (digest) SORTED BY (digest) INTO {self._buckets} BUCKETS "
            f"LOCATION {literal(folder.uri)}"
        )

    def entries(self) -> DataFrame:
        """Return the current index: one ``digest`` and ``keep_id`` per text, with the batch (``lot``) that added it."""
        self._spark.catalog.recoverPartitions(self._table)
        return self._spark.table(self._table)

    def unseen(self, digests_df: DataFrame) -> DataFrame:
        """Return the unindexed digests from :func:`materialize_text_digests`, each with its largest ``doc_id``."""
        # Without materializing, Spark may join before aggregating and send all duplicates of a text to one task.
        distinct_df = materialize_as_table(
            aggregate(digests_df, ["digest"], "max(doc_id) AS keep_id")
        )
        return reduce(
            lambda acc, partition_df: acc.join(partition_df, "digest", "left_anti"),
            self._sorted_lots(),
            distinct_df,
        )

    def add(self, digests_df: DataFrame) -> None:
        """Append unseen digests, one file per bucket. After a failure, retrying the same batch completes the write."""
        new_entries_df = self.unseen(digests_df).withColumn(
            "lot", F.lit(1 + max(self._lots(), default=-1))
        )
        new_entries_df.repartition(self._buckets, "digest").write.insertInto(
            self._table
        )

    def copy_to(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Copy all entries to another index as a single batch, to compact partitions or change the bucket count."""
        target_index = DigestIndex(self._spark, path, buckets or self._buckets)
        target_index.add(self.entries().selectExpr("digest", "keep_id AS doc_id"))
        return target_index

    def verdicts(self, digests_df: DataFrame) -> DataFrame:
        """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each row of an already indexed batch.

        ``group_size`` counts the rows of ``digests_df`` with that text. A text from an earlier batch keeps its original
        ``keep_id``. Null ids have the lowest priority, and ties on text and id are broken so only one row is ``kept``.
        """
        groups_df = aggregate(
            digests_df,
            ["digest"],
            "count(*) AS group_size",
            "max(struct(doc_id, row_key)) AS best",
        )
        resolved_df = groups_df.withColumn("keep_id", F.lit(None).cast("long"))
        for partition_df in self._sorted_lots():
            joined_df = resolved_df.join(
                partition_df.toDF("digest", "stored_id"), "digest", "left"
            )
            resolved_df = joined_df.withColumn(
                "keep_id", F.coalesce("keep_id", "stored_id")
            ).drop("stored_id")
        return skew_join(digests_df, resolved_df, ["digest"]).selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "row_key = best.row_key AND doc_id <=> keep_id AS kept",
            "lower(hex(digest)) AS text_sha256",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Index a batch of documents and return its :meth:`verdicts`. An empty batch is a no-op and returns no rows."""
        digests_df = materialize_text_digests(docs)
        self.add(digests_df)
        return self.verdicts(digests_df)

    def _lots(self) -> list[int]:
        return sorted(
            int(name.removeprefix("lot="))
            for name in self._folder.names()
            if name.startswith("lot=")
        )

    def _sorted_lots(self) -> list[DataFrame]:
        """Split the index into DataFrames that each form the right side of one sort-merge join."""
        entries_df = self.entries()
        batch_ids = self._lots()
        predicates = [
            f"lot {'=' if i < MERGED_LOTS else '>='} {batch_id}"
            for i, batch_id in enumerate(batch_ids)
        ]
        return [
            entries_df.filter(predicate).drop("lot").hint("merge")
            for predicate in predicates[: MERGED_LOTS + 1]
        ]
