"""Write accepted and quarantined rows to separate partitions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from daybook.sources.files import require_no_path_overlap


@dataclass(frozen=True)
class QuarantineResult:
    """Accepted and quarantined rows, read back from the written output."""

    accepted: DataFrame
    quarantined: DataFrame


def write_with_quarantine(
    df: DataFrame, is_valid: Column, output_dir: str
) -> QuarantineResult:
    """Write the Parquet tables `outcome=accepted` and `outcome=quarantined` in a folder.

    Both come from one pass and one commit, so every row lands in exactly one of them. Earlier
    output is replaced.
    """
    require_no_path_overlap(df, output_dir)
    labeled_df = df.withColumn(
        "outcome", when(is_valid, "accepted").otherwise("quarantined")
    )
    labeled_df.write.option("partitionOverwriteMode", "static").parquet(
        output_dir, mode="overwrite", partitionBy="outcome"
    )
    output_df = df.sparkSession.read.schema(labeled_df.schema).parquet(output_dir)
    return QuarantineResult(
        accepted=output_df.where(col("outcome") == "accepted").drop("outcome"),
        quarantined=output_df.where(col("outcome") == "quarantined").drop("outcome"),
    )
