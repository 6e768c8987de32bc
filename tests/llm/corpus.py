"""Small test corpora and simple reference implementations. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\n ",
    "a",
    "it's  they'll   we've\n\n\nDone.  ",
    "naïve café, İstanbul ẞ ǅ",
    "日本語のテキスト、それから 한국어",
    "👩\u200d👩\u200d👧 🎉🎉 e\u0301\ufeff",
    "no\u00a0break\u3000 wide\u2028 next\u0085 line\x1c\x00 end",
    "12345 67.89, <|endoftext|>",
    "x" * 5000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row node label bucket fingerprint digest range ids located order_id text_hash repeated first shard slot place "
    "target file uri size count token _salt _metadata".split()
)


def generate_text(n_words: int, seed: int) -> str:
    """Generate ``n_words`` random words of one to four syllables, determined by ``seed``."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdgklmnprstv" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_one_word(text: str, seed: int) -> str:
    """Return the text with one randomly chosen word replaced."""
    words = text.split(" ")
    words[random.Random(seed).randrange(len(words))] = f"change{seed}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the ``CONFLICTING_COLUMNS`` and a column with a dotted name, each holding its own name as a literal."""
    return df.select(
        "*", *(lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, "dotted.name"])
    )


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a sample table as dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def reference_connected_components(nodes: Sequence, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_hamming_distance(left: int, right: int) -> int:
    """Return the Hamming distance between two signed or unsigned 64-bit integers."""
    return ((left ^ right) & (2**64 - 1)).bit_count()


def signed(word: int) -> int:
    """Interpret the low 64 bits as a signed integer."""
    return (word + 2**63) % 2**64 - 2**63


def flip_random_bits(word: int, n_bits: int, rng: random.Random) -> int:
    """Flip exactly ``n_bits`` random bits of ``word`` and return a signed 64-bit integer."""
    return signed(word ^ sum(1 << bit for bit in rng.sample(range(64), n_bits)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
