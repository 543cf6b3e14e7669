"""Document schema conventions and helpers shared by all corpus operators.

A corpus has an integer ``doc_id`` and a ``text`` column; null text is treated as empty. Ids may be null or duplicated,
so results are joined back to rows on the composite key ``doc``, made of the id and a hash of the text. Keys sort by
id, nulls last. Additional input columns never collide with an operator's own columns, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from ratingsnap.operators.joins import skew_join

TEXT = "coalesce(text, '')"
DOC_KEY = f"named_struct('unnamed', doc_id IS NULL, 'doc_id', CAST(doc_id AS BIGINT), 'content', xxhash64({TEXT}))"
DOC_KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, content: bigint>"


def read_table(
    spark: SparkSession, source_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc`` key and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(f"{DOC_KEY} AS doc", f"{TEXT} AS text")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc`` key with all its columns in the struct ``row``; ``select("row.*")`` restores them."""
    return docs.selectExpr(f"{DOC_KEY} AS doc", "struct(*) AS row")


def join_findings(keyed_df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Left-join ``findings_df``, which must have at most one narrow row per ``doc``, onto ``keyed_df``.

    Findings scale with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    """
    return skew_join(keyed_df, findings_df.hint("shuffle_hash"), ["doc"], "left")


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` in ``body``.

    A plain column could be inlined into a lambda and re-evaluated for every element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
