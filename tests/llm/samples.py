"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ka ki ku ta to mi mo ra ri su shi no ya".split(),
    "bb": "ber ung sch lich keit ver ach zu pf ö ü ß ein".split(),
    "cc": "да не то ка ли ст во ры жи ум ов".split(),
}

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = """
    row found text_hash fingerprint group component_id count key cell spans blocks core part masked
    encoded audit seed around item_id word next hash offset origin start feature size host path rule
    verdict canonical block bits is_listed file token_ids stays
""".split()


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate `n_words` synthetic words, each with one to four syllables from `lang`."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return duplicate rows, null and duplicate ids, and null, blank, non-ASCII and long texts."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r"),
        (903, "One"),
        (904, "ÉCOLE  İstanbul\u00a0straße ΟΔΟΣ 😀 e\u0301 \x00 漢字 \u2028 it's 12,5"),
        (None, generate_text(905, 80)),
        (None, generate_text(906, 80)),
        (907, generate_text(907, 80)),
        (907, generate_text(907, 80)),
        (907, generate_text(908, 80)),
        (None, None),
        (-(2**63), "?!"),
        (2**63 - 1, generate_text(909, 60_000)),
    ]


def documents(spark, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang]) rows, plus `n_chars` and `CONFLICTING_COLUMNS`."""
    columns = [[row[i] if i < len(row) else None for row in rows] for i in range(3)]
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    df = spark.createDataFrame(pa.table(columns, schema=schema)).repartition(partitions)
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    return df.withColumns({"n_chars": F.length("text").cast("bigint")} | extra_columns)


def load_test_rows(
    test_data, table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    """Read the given columns of a test table as a list of tuples."""
    table = pq.read_table(
        test_data / scale / f"{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples ordered by `sort_rows`."""
    return sort_rows(map(tuple, df.select(*(columns or df.columns)).collect()))


def sort_rows(rows) -> list:
    """Sort rows by `repr` for a deterministic, null-safe order."""
    return sorted(rows, key=repr)
