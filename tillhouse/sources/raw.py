"""Raw landing: each extract stored unchanged as text, with the file it came from and the load time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def read_csv_extract(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """A headed CSV extract with every column as text; doubled quotes escape a quote.

    An empty field is NULL, quoted or not. All other text stays as it is, outer spaces, backslashes
    and quoted line breaks included. A row with more or fewer fields than the header stops the job,
    and so do files of one extract whose headers differ. multiline allows quoted line breaks, at the
    cost of reading each file in one task: a large extract should come as several files.
    """
    found = (spark.read.option("header", True).option("inferSchema", False).option("enforceSchema", False).option("escape", '"')
             .option("multiLine", multiline).option("mode", "FAILFAST").csv(path))
    return found.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in found.columns])


def land(extract: DataFrame) -> DataFrame:
    """An extract as its raw table: text columns plus lineage, no row dropped or changed."""
    cols = [F.col(c).cast("string").alias(c) for c in extract.columns]
    return extract.select(*cols, F.col("_metadata.file_path").alias("_source_file"),
                          F.current_timestamp().alias("_loaded_at"))
