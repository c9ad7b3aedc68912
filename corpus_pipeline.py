"""Five-stage pipeline that converts raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the
last preserve the columns of ``docs``, including extra ones. Empty input produces empty output.

When run as a script, it takes a data and an output directory; see :func:`run_with_checkpoints`.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, struct

from tallywatch.llm import queries
from tallywatch.llm.jaccard import drop_near_duplicates
from tallywatch.llm.mixing import materialise_documents
from tallywatch.llm.runtime import freeing_shuffles, staged_result
from tallywatch.llm.secret_scan import redacted
from tallywatch.operators.staging import staging_scope
from tallywatch.session import session_builder
from tallywatch.sources.locations import Location
from tallywatch.sources.tables import Table

log = logging.getLogger("corpus_pipeline")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``.

    Each row is scored independently on its full text. Null text is treated as empty.
    """
    return docs.filter(
        queries.fit_quality_classifier(spark, sf_dir).score(docs) >= queries.MIN_QUALITY
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Null and blank texts are kept unclustered. Null ids are dropped, and output ids are unique.
    """
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows. Rows with no secrets or no text are unchanged."""
    nested_df = docs.select(struct("*").alias("row"))
    nested_df = nested_df.withColumn("text", explode(array(redacted(col("row.text")))))
    redacted_row = col("row").withField("text", col("text")).alias("row")
    return _recompute_n_chars(nested_df.select(redacted_row).select("row.*"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target word shares. A row appears at most twice, whole or in part.

    Repeated rows keep their id. Texts with no words are dropped, and null is a separate source.
    """
    return _recompute_n_chars(
        materialise_documents(docs, queries.build_default_mix(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all rows, including repeats, into sequences, with one row per chunk.

    Null text becomes one EOS token. ``packing.assemble_sequences`` joins each sequence's chunks.
    """
    return queries.pack_with_defaults(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


@staged_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet."""
    docs = queries.read(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = staged_result(stage_fn)(spark, docs, sf_dir)
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage to a table of the same name in ``output_dir``.

    Stages already completed for the same document and label files are skipped, so an interrupted
    run can resume. Use a new output directory after changing a stage or the tokenizer.
    """
    data_root = Location(spark, sf_dir)
    output_root = Location(spark, output_dir)
    lineage = [
        (data_root / f"{name}.parquet").signature() for name in ("documents", "labels")
    ]
    docs = queries.read(spark, sf_dir)
    for name, stage_fn in STAGES:
        table = Table(output_root / name)
        if not table.exists() or table.version().details["made_from"] != lineage:
            with staging_scope(), freeing_shuffles(spark):
                table.replace(stage_fn(spark, docs, sf_dir), made_from=lineage)
        docs = table.read()
        version_dir = table.version().folder
        lineage = [version_dir.name]
        log.info("%s: %d rows in %s", name, docs.count(), version_dir)
    return docs


def main() -> None:
    """Turn a folder's documents into packed training sequences, or resume doing so."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of the documents and their labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the stages' results"
    )
    options = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    run_with_checkpoints(
        session_builder("corpus pipeline").getOrCreate(), options.data, options.output
    )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Set ``n_chars`` to the text length, keeping the existing value where the text is null."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(length, "n_chars"))


if __name__ == "__main__":
    main()
