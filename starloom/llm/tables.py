"""Reader for the corpus tables in a data directory.

documents      doc_id, text, lang, source, n_chars
labels         doc_id, quality (0 or 1) for a subset of the documents
benchmark      item_id, text of the test items that must be excluded from training
embeddings     vec_id, embedding
pages          page_id, url, html
conversations  conv_id, turn, role, text
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.tables import source_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet, including any extra columns."""
    return spark.read.parquet(source_path(data_dir, name))
