"""Jobs that each run one operator with default settings on a full table in a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.llm.jaccard import JaccardJoin
from barsignals.llm.labelled import is_held_out
from barsignals.llm.main_text import extract_main_text
from barsignals.llm.maxscore import quantize, top_k
from barsignals.llm.mixing import Mixture, repeating_weights
from barsignals.llm.packing import pack_documents
from barsignals.llm.quality import QualityModel
from barsignals.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from barsignals.llm.tables import read_table, read_training_labels
from barsignals.llm.tokenizing import resolve_vocabulary_path
from barsignals.llm.toxicity import ToxicityModel

QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBOURS = 5
VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def build_default_mixture() -> Mixture:
    """Build a mixture with source weights cycling through 3, 1, 2, a budget of 1.5x the corpus and at most two epochs."""
    return Mixture(repeating_weights([3, 1, 2]), budget=1.5, max_epochs=2)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count and the lowest id in its connected component at 80% Jaccard similarity."""
    return JaccardJoin(read_table(spark, folder, "documents")).components()


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth id by quantised inner product, excluding self-matches."""
    vectors = quantize(read_table(spark, folder, "embeddings"))
    return top_k(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors,
        NUM_NEIGHBOURS,
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model trained without the held-out labels."""
    docs = read_table(spark, folder, "documents")
    scored = QualityModel.fit(docs, read_training_labels(spark, folder)).score(docs)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity with a grammar model trained without the held-out labels."""
    docs = read_table(spark, folder, "documents")
    scored = ToxicityModel.fit(docs, read_training_labels(spark, folder)).score(docs)
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        F.size("clauses").alias("n_clauses"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = pack_documents(
        read_table(spark, folder, "documents"),
        resolve_vocabulary_path(VOCABULARY_FILE),
        EOS_TOKEN_ID,
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the default mixture samples from each document, with its source's size and target."""
    plan = build_default_mixture().plan(read_table(spark, folder, "documents"))
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match count per pattern, a digest of those spans, and all spans including high-entropy ones."""
    scanned = scan_secrets(read_table(spark, folder, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
