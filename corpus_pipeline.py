"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes the previous stage's output as ``(spark, docs, sf_dir)``. All but the last preserve the input
columns. Empty input produces empty output; see each stage for how null text and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from meterhouse.llm import jobs
from meterhouse.llm.credentials import redact_secrets
from meterhouse.llm.quality import evaluate_quality
from meterhouse.llm.simhash import drop_near_duplicates
from meterhouse.session import materialize_as_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules, with references fitted on the input. Null text is dropped."""
    return (
        evaluate_quality(_nest_document(docs, "text", "lang"))
        .filter("kept")
        .select("document.*")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in ``sf_dir``. Null text is scored as empty."""
    scored = jobs.toxicity_model(spark, sf_dir).score(_nest_document(docs, "text"))
    return scored.filter(col("score") < jobs.TOXIC_FROM).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to one row per near-duplicate group, by lowest id. Null and wordless texts form one group."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` to match. Rows without secrets pass through unchanged."""
    redacted = redact_secrets(_nest_document(docs, "text"), jobs.attacker_words())
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        changed = col("text") != col("document.text")
        document = document.withField(
            "n_chars", when(changed, length("text")).otherwise(col("document.n_chars"))
        )
    return redacted.select(document.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Null text encodes to just the end token."""
    return jobs.packing_plan(docs)


def _nest_document(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a ``document`` struct, so operators cannot overwrite input columns."""
    return docs.select(*columns, struct("*").alias("document"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
