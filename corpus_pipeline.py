"""Turn raw documents into packed training sequences in five stages.

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve their input columns, including any extra ones. Empty input produces empty output, and
null ids, texts and sources are handled as documented on each stage.

Stages that send text to Python workers cap the session's Arrow batch size at
``DEFAULT_BATCH_BYTES`` to reduce executor memory use. Their results are evaluated lazily, so only
:func:`run` restores the setting.

Run ``spark-submit corpus_pipeline.py DATA OUT`` to write each stage's output under ``OUT``.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.cluster import ARROW_BATCH_BYTES_CONF, limit_arrow_batches
from tablewright.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from tablewright.llm.mixing import apply_mixture, cyclic_weights, plan_mixture
from tablewright.llm.packing import pack_documents
from tablewright.llm.secret_scan import REDACTED, redact_secrets
from tablewright.llm.toxicity import learn_corpus_lexicon, drop_toxic
from tablewright.plans.run import Run
from tablewright.session import build_session

DEFAULT_BATCH_BYTES = 1 << 20


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labels in ``sf_dir``.

    Rows with null or empty text are kept.
    """
    limit_arrow_batches(spark, DEFAULT_BATCH_BYTES)
    return drop_toxic(docs, learn_corpus_lexicon(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping each group's lowest id.

    Exact duplicate rows are also removed. Texts with no words never match and are all kept.
    """
    limit_arrow_batches(spark, DEFAULT_BATCH_BYTES)
    return drop_near_duplicates(docs, SimilarityConfig(width=5, percent=80))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for redacted rows. No rows are dropped."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    redacted_length = F.when(F.col("text").contains(REDACTED), F.length("text"))
    return redacted_df.withColumn(
        "n_chars", redacted_length.otherwise(F.col("n_chars"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to weights that cycle through 1, 2 and 3, with the null source last."""
    return apply_mixture(docs, plan_mixture(docs, cyclic_weights()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences. Null text yields only the end-of-document token.

    Each segment includes its token ``ids``, so ``assemble_sequences`` needs no other input.
    """
    limit_arrow_batches(spark, DEFAULT_BATCH_BYTES)
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    job = Run.start(spark, sf_dir, output_dir)
    docs = job.table("documents")
    original_batch_bytes = spark.conf.get(ARROW_BATCH_BYTES_CONF)
    try:
        for name, stage in STAGES:
            docs = job.save(name, partial(stage, spark, docs, sf_dir))
    finally:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, original_batch_bytes)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for one output per stage")
    args = parser.parse_args()
    run(build_session(), args.data, args.output)


if __name__ == "__main__":
    main()
