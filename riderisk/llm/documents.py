"""A composite document key that handles null and duplicate ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOC_KEY = ["doc", "variant"]

_NULL_ID_SENTINEL = (1 << 63) - 1


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return ``doc, variant, text`` and a ``row`` struct containing all input columns.

    ``doc`` is the document id, with null mapped to the maximum long value. ``variant`` is a 31-bit
    hash of the text, used to distinguish and order rows that share an id.
    """
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)).alias("doc"),
        F.pmod(F.xxhash64("text"), F.lit(1 << 31)).alias("variant"),
        "text",
        F.struct("*").alias("row"),
    )
