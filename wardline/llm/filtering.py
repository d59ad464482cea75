"""Filter documents out of a DataFrame by id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.skew import fits_broadcast
from wardline.sources.scratch import materialize


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded_df` on `doc_id`, shuffling only if the ids can't be broadcast."""
    ids_df = materialize(excluded_df.select("doc_id"), "dropped")
    right_df = F.broadcast(ids_df) if fits_broadcast(ids_df) else ids_df
    return docs.join(right_df, docs["doc_id"] == ids_df["doc_id"], "left_anti")
