"""Small test corpora. All text is synthetic, and the edge cases are intentional."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

_LONG, _TEXT = pa.int64(), pa.string()

SCHEMAS = {
    "documents": {
        "doc_id": _LONG,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _LONG,
    },
    "labels": {"doc_id": _LONG, "quality": pa.int32(), "toxic": pa.int32()},
    "embeddings": {"vec_id": _LONG, "embedding": pa.list_(pa.float32())},
    "pages": {"page_id": _LONG, "url": _TEXT, "html": _TEXT},
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row key size data spans start id piece leader tokens label score words weight range kept head".split()

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\r\n\x0b\x0c",
        "x",
        "12 34",
        "Four short words Here",
        "four  SHORT\twords here\n",
    ),
    *(
        "it's  'S we'll\n\n'd<|endoftext|> <|endoftext|",
        "no\xa0break\x1cor split\x85here \x00",
        "É é " * 40,
    ),
    *(
        "🙂" * 60,
        "a" * 5000,
        "same line\nsame line\n \n \nsame line\r\n# $ <b> 50% | & *",
        "one two " * 300,
    ),
]


def generate_text(rng: random.Random, n_words: int, letters: str = "etaoinshrd") -> str:
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def generate_edge_case_documents() -> list[dict]:
    """Generate rows with edge-case texts, a very long text, duplicate texts and rows, and nulls in every column."""
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 25_000),
        *(generate_text(rng, rng.randint(10, 90)) for _ in range(40)),
    ]
    texts += [
        texts[-1],
        texts[-2] + " more",
        f"{texts[-3][:130]} é {texts[-4]}",
        texts[14][65_480:65_700],
        None,
        "",
    ]
    rows = [
        {
            "doc_id": 7 * index - 20,
            "text": text,
            "lang": rng.choice(["aa", "bb", None]),
            "source": source,
        }
        for index, (text, source) in enumerate(
            zip(texts, rng.choices(["hot", "hot", "Z", "～", "🙂", "", None], k=99))
        )
    ]
    rows += [
        rows[20],
        rows[20],
        {"text": generate_text(rng, 30)},
        {"text": texts[21]},
        {},
    ]
    return [
        dict.fromkeys(SCHEMAS["documents"]) | row for row in rng.sample(rows, len(rows))
    ]


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema, plus columns that collide with internal column names."""
    df = spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name])))
    return df.withColumns(
        {
            column: create_map(lit("extra"), lit(1))
            for column in CONFLICTING_COLUMN_NAMES
        }
    ).coalesce(2)


def documents(
    spark: SparkSession, texts: list[str | None], **columns: list
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    rows = [
        {"doc_id": doc_id, "text": text}
        | {column: values[doc_id] for column, values in columns.items()}
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, "documents", rows)


def write_tables(output_dir: Path, **rows_by_table: list[dict]) -> str:
    for name, fields in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), pa.schema(fields)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
