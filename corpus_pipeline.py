"""Convert raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input schema.
The first stage drops rows with null or blank text or a null id; later stages handle such rows as
documented by their operators. Deduplication only compares documents with different ids, so a
repeated row passes both deduplication stages and is packed twice. Empty input produces empty
output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cohortkit.llm.corpus import read_table
from cohortkit.llm.decontamination import drop_contaminated
from cohortkit.llm.exact_repeats import remove_exact_repeats
from cohortkit.llm.packing import pack_pieces
from cohortkit.llm.quality import drop_rejected
from cohortkit.llm.reports import compute_quality_scores, build_training_pieces
from cohortkit.llm.simhash import drop_near_duplicates
from cohortkit.session import build_session
from cohortkit.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are low quality, toxic or contain no words."""
    return drop_rejected(
        docs, compute_quality_scores(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster; texts without words form one cluster."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings duplicated from earlier documents and drop documents left empty."""
    return remove_exact_repeats(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark; texts without words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's sequence position and token ids; empty text yields only the EOS token."""
    packed_df = pack_pieces(build_training_pieces(docs))
    return packed_df.select(*packed_df.drop("token_ids").columns, "token_ids")


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", drop_copies),
    ("suffix_dedup", cut_repeats),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
