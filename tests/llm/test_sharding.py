import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow.parquet as pq

from daybook.llm import queries
from daybook.llm.sharding import assign_shards, write_shards
from tests.helpers import to_multiset, collect_multiset
from tests.llm.helpers import uses_python_udf, read_parquet_rows

SCHEMA = "doc_id bigint, source string"


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1


def test_shards_follow_fractional_ranks_and_preserve_source_proportions(
    frame, without_broadcasts
):
    source_counts = {"hot": 600, "b": 251, None: 100, "rare": 9, "same": 70}
    sources = list(Counter(source_counts).elements())
    rows = [
        (None if source == "same" else n, source) for n, source in enumerate(sources)
    ]
    result, repartitioned = (
        assign_shards(frame(SCHEMA, rows).repartition(n), 7).collect() for n in (1, 5)
    )
    assert to_multiset(result) == to_multiset(repartitioned) and to_multiset(
        row[:2] for row in result
    ) == to_multiset(rows)
    assert_balanced_and_contiguous(result, 7)

    seen, fractional_ranks = Counter(), []
    for row in sorted(result, key=lambda row: (row.shard, row.slot)):
        fractional_ranks.append(
            Fraction(2 * seen[row.source] + 1, 2 * source_counts[row.source])
        )
        seen[row.source] += 1
    assert fractional_ranks == sorted(fractional_ranks)
    shard_source_counts = Counter((row.shard, row.source) for row in result)
    assert all(
        abs(shard_source_counts[shard, s] - source_counts[s] / 7) < 3
        for shard in range(7)
        for s in source_counts
    )


def test_seed_changes_assignment_and_files_preserve_slot_order(frame, tmp_path):
    docs_df = frame(SCHEMA, [(n, "a") for n in range(100)])
    sharded_df = assign_shards(docs_df, 3, seed=1)
    assert collect_multiset(sharded_df) != collect_multiset(
        assign_shards(docs_df, 3, seed=2)
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=0").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(34))


def test_handles_small_input_empty_input_and_column_name_collisions(frame):
    rows = [(1, None, "old", 0.5, "x" * 2_000_000), (1, "a", None, None, None)]
    docs_df = frame(f"{SCHEMA}, shard string, fraction double, text string", rows)
    sharded_rows = assign_shards(docs_df, 5).collect()
    assert_balanced_and_contiguous(sharded_rows, 5)
    assert to_multiset((row.fraction, row.text) for row in sharded_rows) == to_multiset(
        row[3:] for row in rows
    )
    assert assign_shards(docs_df.limit(0), 5).collect() == []


def test_shard_manifest_matches_documents(spark, sample_dir):
    manifest_df = queries.shard_manifest(spark, sample_dir)
    assert not uses_python_udf(manifest_df)
    rows = manifest_df.collect()
    assert_balanced_and_contiguous(rows, 40)
    payloads = [
        (doc["doc_id"], doc["text"].encode())
        for doc in read_parquet_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data), "rows") for doc_id, data in payloads
    ]
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
