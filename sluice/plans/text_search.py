"""Ranked search in the item texts of lake records, through a stored index from words to texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.checkpoints import cut_lineage
from sluice.session import job_folder, read_table

DEFAULT_QUERIES = ("steel valve", "urgent return pallet", "müller")
BEST = 10
#: BM25: how soon more hits of a word stop to count, and how much long texts are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def lower_words(text: Column) -> Column:
    """The words of a text in lower case, as an array; words are maximal runs without white space."""
    return F.filter(F.split(F.lower(text), r"\s+"), lambda word: word != "")


def index_texts(rows: DataFrame, text: str, root: str) -> None:
    """Index the different texts in column ``text`` under ``root``, replacing what is there.

    ``<root>/texts`` holds each text once, with a number, its ``records`` and its
    length in words; ``<root>/hits`` a row per word and text, ordered by word, so
    that a search skips all other words' parts; ``<root>/totals`` the number of
    texts and their mean length.  A frequent word spreads over several files.
    Null texts are left out.
    """
    spark = rows.sparkSession
    texts = rows.select(F.col(text).alias("text")).filter("text is not null").groupBy("text").agg(F.count(F.lit(1)).alias("records"))
    numbered = texts.select(F.monotonically_increasing_id().alias("id"), "text", "records", F.size(lower_words(F.col("text"))).alias("length"))
    numbered.write.mode("overwrite").parquet(f"{root}/texts")
    stored = spark.read.schema(numbered.schema).parquet(f"{root}/texts")
    hits = stored.select("id", "length", F.explode(lower_words(F.col("text"))).alias("word")).groupBy("word", "id", "length").agg(F.count(F.lit(1)).alias("hits"))
    hits.repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.mode("overwrite").parquet(f"{root}/hits")
    stored.agg(F.count(F.lit(1)).alias("texts"), F.avg("length").alias("mean_length")).write.mode("overwrite").parquet(f"{root}/totals")


def search_texts(spark: SparkSession, root: str, queries: Sequence[str], best: int = BEST) -> DataFrame:
    """The ``best`` texts for each query by BM25 over the index under ``root``, from rank 1.

    Scores are rounded to six decimals; equal ones are ordered by text.  Only the
    index parts of the queries' words are read, and texts only for those that
    reach the score of the last rank.  Case, word order and repeated words of a
    query don't matter; one without a known word has no row.
    """
    asked = spark.createDataFrame([(query,) for query in dict.fromkeys(queries)], "query string")
    wanted = cut_lineage(asked.select("query", F.explode(F.array_distinct(lower_words(F.col("query")))).alias("word")))
    words = [row.word for row in wanted.select("word").distinct().collect()]  # as many as the queries have
    totals = spark.read.parquet(f"{root}/totals").first()
    hits = spark.read.parquet(f"{root}/hits").filter(F.col("word").isin(words))
    spread = hits.groupBy("word").agg(F.count(F.lit(1)).alias("found_in"))
    rarity = F.log(1 + (totals.texts - F.col("found_in") + 0.5) / (F.col("found_in") + 0.5))
    held_back = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(totals.mean_length))
    gain = rarity * (SATURATION + 1) * F.col("hits") / (F.col("hits") + held_back)
    scores = cut_lineage(
        hits.join(wanted.join(spread, "word"), "word").groupBy("query", "id").agg(F.round(F.sum(gain), 6).alias("score"))
    )
    per_query = Window.partitionBy("query")
    leading = scores.withColumn("place", F.row_number().over(per_query.orderBy(F.desc("score")))).filter(F.col("place") <= best)
    last = leading.groupBy("query").agg(F.min("score").alias("last"))
    texts = spark.read.parquet(f"{root}/texts").select("id", "text", "records")
    reaching = scores.join(last, "query").filter("score >= last").join(texts, "id")
    ranked = reaching.withColumn("rank", F.row_number().over(per_query.orderBy(F.desc("score"), "text")))
    return ranked.filter(F.col("rank") <= best).select("query", "rank", "text", "score", "records")


def search_item_texts(spark: SparkSession, tables_dir: str, queries: Sequence[str] = DEFAULT_QUERIES) -> DataFrame:
    """Index the lake's item texts and return the ten best matches of each query, with the number of records that hold them."""
    root = job_folder(spark, "item_text_index")
    index_texts(read_table(spark, tables_dir, "lake_rows"), "item_text", root)
    return search_texts(spark, root, queries).withColumnRenamed("text", "item_text")


# Result SQL (DuckDB, views named as tables).
SEARCH_ITEM_TEXTS_SQL = r"""
WITH texts AS (
    SELECT item_text, count(*) AS records,
           list_filter(regexp_split_to_array(lower(item_text), '\s+'), lambda w: w <> '') AS words
    FROM lake_rows WHERE item_text IS NOT NULL GROUP BY item_text
), totals AS (
    SELECT count(*) AS n, avg(len(words)) AS mean_length FROM texts
), hits AS (
    SELECT item_text, records, len(words) AS length, word, count(*) AS f
    FROM (SELECT *, unnest(words) AS word FROM texts) GROUP BY ALL
), spread AS (
    SELECT word, count(*) AS df FROM hits GROUP BY word
), wanted AS (
    SELECT DISTINCT query, unnest(string_split(query, ' ')) AS word
    FROM (VALUES ('steel valve'), ('urgent return pallet'), ('müller')) asked(query)
), scores AS (
    SELECT query, item_text, records,
           round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean_length)), 6) AS score
    FROM wanted JOIN hits USING (word) JOIN spread USING (word) CROSS JOIN totals GROUP BY ALL
)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, item_text) AS INTEGER) AS rank,
       item_text, score, records
FROM scores QUALIFY rank <= 10
"""
