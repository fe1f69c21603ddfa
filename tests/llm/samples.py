"""Small test inputs for the corpus operators. All texts are synthetic."""

import random
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.compare import records

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "  padded   with  spaces  ",
    "line\n\nline\nline\r\nline \n \n ",
    "no break em　wide\x1c\x85   ends",
    "ÉCOLE École ǅ İstanbul ß ẞ K",
    "日本語のテキスト 😀 𓀀 é � \x00 nul",
    "▁marked ▁▁ <s> </s> <unk> <0x41> <|endoftext|> x<|endoftext|>  y",
    "it's  they'll 'd a\t b \n\n c",
    "a b c a b c a b c #1 *2 $3 %4 &5 |6 <7> a b c",
    "same text twice",
    "same text twice",
]

COMMON_WORDS = "the of and to in a is that for it as was with be by on".split()


def prose(seed: int, words: int = 120, common: Sequence[str] = COMMON_WORDS) -> str:
    """Generate sentences of random pseudo-words, with about 40% of the words drawn from ``common``."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.4:
            return rng.choices(
                common, [1 / rank for rank in range(1, len(common) + 1)]
            )[0]
        return "".join(
            rng.choice("bdfgklmnprstv") + rng.choice("aeiou")
            for _ in range(rng.randint(1, 4))
        )

    sentences = (
        [generate_word() for _ in range(min(12, words - offset))]
        for offset in range(0, words, 12)
    )
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(
    spark: SparkSession, texts: Sequence[str | None], **extra_columns: Sequence
) -> DataFrame:
    """Build a multi-partition DataFrame of the texts, with sequential ``doc_id`` values starting at 0."""
    columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        **extra_columns,
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return sorted(records(df), key=lambda row: row[key])
