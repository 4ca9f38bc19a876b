"""Cluster near-duplicate documents into connected components and keep one per component."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, monotonically_increasing_id

from daybook.llm.frames import Lookup, pack_with_unique_key, unpack_rows
from daybook.llm.jaccard.pivots import drop_isolated_sets
from daybook.llm.jaccard.regions import TaskCapacity, find_links
from daybook.llm.jaccard.shingles import JaccardSimilarity
from daybook.operators.components import find_linked_groups
from daybook.sources.scratch import ScratchFolder


def jaccard_join(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: TaskCapacity = TaskCapacity(),
) -> DataFrame:
    """Return the id, `n_shingles`, `component_id` and `n_links` of each input row.

    Rows are linked if their similarity is at or above the threshold. `component_id` is the minimum
    id in the row's connected component, and `n_links` counts its direct links to other rows. Texts
    that are null or have no words are never linked. Duplicate rows are linked to each other. Rows
    with null ids are included, and `component_id` is null only if every id in the component is
    null. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    components = _assign_components(
        pack_with_unique_key(documents, id_column), text_column, similarity, capacity
    )
    return components.select(
        col("key.id").alias(id_column),
        col("size").alias("n_shingles"),
        col("first.id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: TaskCapacity = TaskCapacity(),
) -> DataFrame:
    """Keep one row per `jaccard_join` component, preserving the input columns.

    The row with the minimum id is kept (only one in a tie). Rows with no words are always kept.
    """
    rows = pack_with_unique_key(documents, id_column)
    components = _assign_components(rows, text_column, similarity, capacity)
    duplicate_keys = components.where(col("key") != col("first")).select("key")
    duplicate_keys = Lookup.store(duplicate_keys, ScratchFolder(documents.sparkSession))
    return unpack_rows(duplicate_keys.remove_from(rows))


def _assign_components(
    rows: DataFrame,
    text_column: str,
    similarity: JaccardSimilarity,
    capacity: TaskCapacity,
) -> DataFrame:
    """Return each `key`, its shingle set `size`, minimum component key (`first`) and `n_links`."""
    texts = rows.select("key", col("row")[text_column].alias("text"))
    result_folder = ScratchFolder(rows.sparkSession)
    fingerprint = similarity.fingerprint(col("text")).alias("set")
    fingerprints = result_folder.store(
        texts.select("key", fingerprint).select("key", "set.*")
    )

    with ScratchFolder(rows.sparkSession) as scratch:
        # Deduplicate identical shingle sets so that later steps process each set only once.
        distinct_sets = scratch.store(
            fingerprints.where(col("size") > 0)
            .groupBy("digest", "size")
            .agg(F.min("key").alias("key"), count("*").alias("copies"))
            .withColumn("set_no", monotonically_increasing_id())
        )
        candidates = drop_isolated_sets(distinct_sets, texts, similarity).select(
            "key", "set_no", "copies"
        )
        candidate_shingles = scratch.store(
            Lookup.store(candidates, scratch)
            .pick_from(texts)
            .select(
                "key",
                "set_no",
                "copies",
                similarity.shingles(col("text")).alias("shingles"),
            )
        )
        links = scratch.store(
            find_links(candidate_shingles, similarity, capacity, scratch)
        )
        n_links = col("copies") - 1 + coalesce("links", lit(0))
        component_key = coalesce("group_id", "key")
        linked_sets = Lookup.store(
            distinct_sets.join(
                links.groupBy("key").agg(F.sum("links").alias("links")), "key", "left"
            )
            .join(find_linked_groups(links, "key", "leader"), "key", "left")
            .where(n_links > 0)
            .select("digest", component_key.alias("first"), n_links.alias("n_links")),
            result_folder,
        )
    return linked_sets.join(fingerprints, "digest", "left").select(
        "key",
        "size",
        coalesce("first", "key").alias("first"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
