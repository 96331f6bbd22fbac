"""Table locations and job configuration for the example corpus."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.files import escape_glob
from millrace.llm.budget import WILDCARD
from millrace.llm.mixing import MixConfig

TOKENIZER_FILENAME = "word_bpe_49k.json"
# Token ids that terminate a document in unpadded sequences and in padded context windows, respectively.
END_OF_DOCUMENT_ID = 1
WINDOW_SEPARATOR_ID = 2

# Each domain's weight and sources. Unlisted sources default to the web domain.
DOMAINS = {
    "web": (0.5, [*(f"src{i}" for i in range(12)), WILDCARD]),
    "books": (0.3, [f"src{i}" for i in range(12, 17)]),
    "science": (0.2, [f"src{i}" for i in range(17, 20)]),
}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.16, "fr": 0.16, "es": 0.16, WILDCARD: 0.02}
RECIPE = MixConfig(
    {
        domain: [
            weight,
            {
                lang: [lang_weight, dict.fromkeys(sources, 1)]
                for lang, lang_weight in LANGUAGE_WEIGHTS.items()
            },
        ]
        for domain, (weight, sources) in DOMAINS.items()
    },
    budget_share=0.9,
    max_epochs=2,
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{escape_glob(data_dir)}/{table}.parquet")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILENAME)


def domain() -> Column:
    domain_cases = (
        F.when(F.col("source").isin(sources), name)
        for name, (_, sources) in DOMAINS.items()
    )
    return F.coalesce(*domain_cases, F.lit("web"))


def levels() -> list[Column]:
    """Return the columns that form a document's path in the `RECIPE` weight tree."""
    return [domain(), F.col("lang"), F.col("source")]
