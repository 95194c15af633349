"""The corpus jobs over the stored tables: each reads whole tables and returns one full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapsheets.llm import chat, codebooks, exact, lines, mixing, neighbours, packing, pages, repair, search, secrets, simhash, toxicity
from mapsheets.llm.common import stored


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    out = pages.extract_text(read(spark, folder, "pages").select("page_id", "url", "html"))
    return out.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document: three-word shingles, at most three bits apart."""
    return simhash.near_copies(read(spark, folder, "documents"), words=3, radius=3)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 4096 tokens."""
    return packing.pack(read(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from a model that never saw the held-out labels."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    rated = toxicity.score(docs, toxicity.fit(docs, read(spark, folder, "labels")))
    return rated.select("doc_id", toxicity.held_out().alias("held_out"), "score").withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its lines an earlier document has, and a digest of the rest."""
    out = lines.drop_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mixture(read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products for every fiftieth embedding, against all others."""
    vectors = stored(search.integer_vectors(read(spark, folder, "embeddings"), "vec_id", "embedding"))
    return search.top_products(vectors, vectors.where(F.col("id") % 50 == 0), k=5)


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Digests of what can be read back from formatted conversations: all turns, and the text to train on."""
    out = chat.format_chats(turns)
    back = out.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                      chat.trained_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def credential_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its credentials: counts and places of the certain ones, places of all, and how
    widely each one's value is spread."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "source")
    order = F.array_position(F.array(*(F.lit(k[0]) for k in secrets.KINDS)), F.col("kind"))
    found = secrets.find_credentials(docs).groupBy(F.col("doc_id").alias("of")).agg(
        F.sort_array(F.collect_set(F.struct("start", order.alias("order"), "kind", "end", "documents", "texts", "owners", "live")))
        .alias("findings"))

    findings = F.coalesce("findings", F.array().cast(found.schema["findings"].dataType))
    # rows that repeat an id can have different values in one place
    spans = F.array_distinct(F.transform("findings", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def of(*kinds: str) -> F.Column:
        return F.filter("spans", lambda s: F.substring_index(s, ":", 1).isin(*kinds))

    return (docs.select("doc_id").join(found, F.col("doc_id").eqNullSafe(F.col("of")), "left")
            .withColumn("findings", findings).withColumn("spans", spans)
            .select("doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.BASE),
                    F.sha2(F.array_join(of(*secrets.BASE), ","), 256).alias("base_sha256"), F.array_join("spans", ",").alias("spans"),
                    F.transform("findings", lambda s: s.dropFields("order")).alias("findings")))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The set of equal texts that each document belongs to, and whether it is the one to keep."""
    return exact.exact_copies(read(spark, folder, "documents"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A four-byte code for every embedding, and how far the codes of each label lie from its vectors."""
    codes, fitted = codebooks.compress(read(spark, folder, "embeddings"))
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(codebooks.digest(fitted)).alias("codebooks_sha256"))


def tree_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty largest inner products that a tree search finds for every twentieth embedding."""
    found = neighbours.nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def repaired_chats(turns: DataFrame, known: DataFrame) -> DataFrame:
    """For each conversation of ``known``: the faults of its ``turns``, the cheapest edits and a digest of the repaired text.

    ``known`` has a column ``conv_id``. A conversation without turns has no faults and an empty text.
    """
    edits, report = repair.repair(turns)
    text = repair.text_digests(edits).withColumnRenamed("conv_id", "of")
    both = report.join(text, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of").withColumnRenamed("conv_id", "of")
    out = known.select("conv_id").distinct().join(both, F.col("conv_id").eqNullSafe(F.col("of")), "left")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return out.select("conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
                      F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
