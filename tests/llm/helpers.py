import random
import re

import duckdb
import pyarrow.parquet as pq

from daybook.llm.tables import SCHEMAS


def generate_words(seed, num_words: int) -> list[str]:
    """Generate seeded random words. Collisions between seeds are possible but rare."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(num_words)]


def generate_text(seed, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def connect_corpus_duckdb(data_dir: str):
    """Return a DuckDB connection with each corpus table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def uses_python_udf(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InPandas|InArrow", plan))
