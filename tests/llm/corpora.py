"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrove.workspace import local_table

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key copy cuts fingerprint component_id label score held_out part start stop n_words hits doc variant owner "
    "repository hex matches unit row lot rejected lang_pred seed piece_ids count _salt"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "Two WORDS",
    "  lead and  trail \n",
    "?! ... 123",
    "nul\x00inside and\x1cseparators\x85or\xa0spaces that aren't ASCII",
    "ÄÖÜ İstanbul ΟΔΟΣ é ́ ﬁ 語言模型 👩‍👩‍👧 ▁mark▁",
    "line\r\nline\r\n\n\nline\n",
    "<|endoftext|> <s> it's o'clock",
    "z" * 3000,
]


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random words, deterministically for the given arguments."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def edge_case_rows() -> list[tuple]:
    """Return the edge-case texts plus a very long text, a duplicate row, a duplicate ID, null IDs and int64 boundary IDs."""
    rows = list(enumerate(EDGE_CASE_TEXTS, start=1000))
    rows += [
        (1100, random_text(1100, 120_000)),
        (1101, random_text(1, 30)),
        (1101, random_text(1, 30)),
    ]
    rows += [
        (1102, random_text(2, 30)),
        (1102, random_text(3, 30)),
        (None, random_text(4, 30)),
        (None, None),
    ]
    return [*rows, (-(2**63), random_text(5, 30)), (2**63 - 1, random_text(6, 30))]


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a three-partition DataFrame of ``doc_id``, ``text`` and ``extra_schema``, plus columns that test name collisions."""
    df = local_table(
        spark, rows, ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    )
    return df.repartition(3).withColumns(
        {name: F.lit("other") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
