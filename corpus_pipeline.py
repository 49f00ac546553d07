"""From raw documents to training sequences: filter, deduplicate, redact, mix and pack.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns.
See the operators' docstrings for how nulls, empty texts and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from slotwise.llm.corpus import save
from slotwise.llm.jaccard_join import drop_near_duplicates
from slotwise.llm.mixing import mix_sources
from slotwise.llm.quality import filter_by_quality
from slotwise.llm.queries import MIX_CONFIG, read_table, training_pieces
from slotwise.llm.secret_scan import redact_secrets


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or atypical for their language."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping the documents that contain them."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Repeated documents keep their ``doc_id``."""
    return mix_sources(docs, MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them as pieces of sequences. ``copy`` distinguishes repeats of a document."""
    return training_pieces(docs)


PIPELINE_STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = save(stage(spark, docs, sf_dir), name)
    return docs
