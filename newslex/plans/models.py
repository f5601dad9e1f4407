"""Learned models over headline vocabulary: stock clusters, topics, embeddings.

Words are hashed into vectors of a fixed width, so no word is left out and the
width does not grow with the vocabulary.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslex.operators.tokens import token_arrays
from newslex.plans import common
from newslex.plans.headlines import stock_term_counts
from newslex.session import ensure_checkpoint_dir


def stock_term_clusters(spark: SparkSession, data_dir: str, k: int = 8, width: int = 4096,
                        seed: int = 7) -> DataFrame:
    """Stock codes grouped by the vocabulary of their headlines: code, cluster, distance.

    k-means runs on unit vectors of word counts, in which a word counts with
    the logarithm of its frequency. ``distance`` is the distance to the
    cluster's centre.
    """
    ensure_checkpoint_dir(spark)
    repeats = F.array_repeat("term", F.ceil(F.log2(F.col("freq") + 1)).cast("int"))
    terms = (stock_term_counts(spark, data_dir).groupBy("code")
             .agg(F.flatten(F.collect_list(repeats)).alias("terms")))
    counted = HashingTF(numFeatures=width, inputCol="terms", outputCol="counts").transform(terms)
    vectors = (Normalizer(inputCol="counts", outputCol="features").transform(counted)
               .select("code", "features").checkpoint())
    if vectors.isEmpty():
        return vectors.select("code", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    centres = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(model.clusterCenters())],
                                    "cluster int, centre array<double>")
    squares = F.zip_with(vector_to_array("features"), "centre", lambda x, c: (x - c) * (x - c))
    return model.transform(vectors).join(F.broadcast(centres), "cluster").select(
        "code", "cluster", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)).alias("distance"))


def title_topics(spark: SparkSession, data_dir: str, k: int = 10, width: int = 8192,
                 max_iter: int = 20, seed: int = 7) -> DataFrame:
    """Latent topics of headline words (online LDA); each news item's topic mixture.

    A news item is a URL with the words of its distinct titles. Columns: url,
    top_topic, topics (array of k weights summing to 1).
    """
    ensure_checkpoint_dir(spark)
    rows = common.content_arrays(spark, data_dir, keep=("url", "title"))
    docs = (rows.dropDuplicates(["url", "title"]).groupBy("url")
            .agg(F.flatten(F.collect_list("tokens")).alias("terms"))
            .where(F.size("terms") > 0))
    counted = (HashingTF(numFeatures=width, inputCol="terms", outputCol="features").transform(docs)
               .select("url", "features").checkpoint())
    model = LDA(k=k, maxIter=max_iter, seed=seed, optimizer="online").fit(counted)
    mix = model.transform(counted).select("url", vector_to_array("topicDistribution").alias("topics"))
    top = F.array_position(F.col("topics"), F.array_max("topics")) - 1
    return mix.select("url", top.cast("int").alias("top_topic"), "topics")


def term_embeddings(spark: SparkSession, data_dir: str, size: int = 50, reach: int = 4) -> DataFrame:
    """Vectors of headline and article words learned from their contexts: term, vector."""
    words = common.words(spark, data_dir)
    lines = token_arrays(common.lines(spark, data_dir, "article_lines"), "line", (), words)
    return embed_terms(common.title_arrays(spark, data_dir, keep=()).unionByName(lines), size, reach)


def embed_terms(rows: DataFrame, size: int = 50, reach: int = 4) -> DataFrame:
    """Unit vectors of the terms in the column ``tokens``: term, vector.

    Terms that occur near the same words get similar vectors. Every pair of
    terms within ``reach`` places is weighted by its pointwise mutual
    information, as far as that is positive. A term's vector is the sum of its
    weighted contexts, each of which stands for a fixed direction of ``size``
    (at most 64) signs taken from its hash. Such sums keep the angles between
    rows of the whole table of contexts. Terms without any context are left out.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    first = rows.select("tokens", F.posexplode("tokens").alias("at", "term"))
    near = first.select("term", F.explode(F.slice("tokens", F.col("at") + 2, F.lit(reach))).alias("context"))
    both = near.unionByName(near.select(F.col("context").alias("term"), F.col("term").alias("context")))
    pairs = both.groupBy("term", "context").agg(F.count(F.lit(1)).alias("together")).checkpoint()
    totals = pairs.groupBy("term").agg(F.sum("together").alias("total"))
    overall = pairs.agg(F.sum("together").alias("overall"))
    information = F.log(F.col("together") * F.col("overall") / (F.col("total") * F.col("context_total")))
    weighted = (pairs.join(totals, "term")
                .join(totals.select(F.col("term").alias("context"), F.col("total").alias("context_total")), "context")
                .join(F.broadcast(overall))  # one row
                .select("term", F.greatest(information, F.lit(0.0)).alias("weight"), F.xxhash64("context").alias("signs")))
    sums = [F.sum(F.when(F.shiftright("signs", i).bitwiseAND(1) == 1, F.col("weight")).otherwise(-F.col("weight")))
            for i in range(size)]
    summed = weighted.groupBy("term").agg(F.array(*sums).alias("sums"))
    length = F.sqrt(F.aggregate("sums", F.lit(0.0), lambda total, x: total + x * x))
    return (summed.withColumn("length", length)
            .select("term", F.transform("sums", lambda x: F.when(F.col("length") > 0, x / F.col("length"))
                                        .otherwise(0.0)).alias("vector")))
