"""Graph and vector analyses of words, posts and blogs, based on co-occurrence counts."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from wordkin.operators.graph import words as word_graph
from wordkin.operators.graph.words import CommunityThresholds
from wordkin.operators.semantics import classifier, neighbors, projection, themes
from wordkin.operators.semantics.matrix import UnitVectors, context_matrix
from wordkin.operators.words.units import POST, SENTENCE
from wordkin.plans import inputs, sql
from wordkin.plans.inputs import MIN_SUPPORT


def word_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of words linked by post-level Jaccard similarity >= 0.2."""
    index = inputs.build_word_index(spark, data_dir, POST, MIN_SUPPORT)
    return word_graph.word_components(index, min_jaccard=Fraction(1, 5))


WORD_GRAPH_COMPONENTS_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT word_a AS word, word_b
        FROM {sql.POST_MARGINALS} WHERE c >= 5 AND 5 * c >= a + b - c),
    reached(word, other) AS (
        SELECT word, word FROM links
        UNION SELECT r.word, l.word_b FROM reached r JOIN links l ON l.word = r.other)
    SELECT word, min(other) AS family, count(*) AS family_size,
           (SELECT count(*) FROM links WHERE word = reached.word) AS n_links
    FROM reached GROUP BY word
"""


def word_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word centrality with 10 PageRank iterations over the sentence co-occurrence graph."""
    return word_graph.word_centrality(
        inputs.build_word_index(spark, data_dir, SENTENCE), iterations=10
    )


_RANK_STEPS = {
    "edges": f"""(
        SELECT word_a, word_b, c, sum(c) OVER (PARTITION BY word_a) AS outflow
        FROM {sql.SENTENCE_MARGINALS})""",
    "ranks_0": "(SELECT word_a AS word, 1 / count(*) OVER () AS centrality FROM edges GROUP BY 1)",
    **{
        f"ranks_{i + 1}": f"""(
            SELECT word_b AS word, sum(c)::BIGINT AS strength,
                   0.15 / count(*) OVER () + 0.85 * sum(r.centrality * c / outflow) AS centrality
            FROM edges JOIN ranks_{i} r ON r.word = word_a GROUP BY word_b)"""
        for i in range(10)
    },
}
WORD_GRAPH_RANK_SQL = f"{sql.with_clause(_RANK_STEPS)} SELECT * FROM ranks_10"


def word_graph_communities(
    spark: SparkSession,
    data_dir: str,
    thresholds: CommunityThresholds = CommunityThresholds(),
) -> DataFrame:
    """Detect communities in the post-level word association graph without fixing their number."""
    return word_graph.word_communities(
        inputs.read_word_sets(spark, data_dir, POST), thresholds
    )


def similar_context_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each word's 10 nearest neighbors by context vector, whether or not they co-occur."""
    index = inputs.build_word_index(spark, data_dir, SENTENCE, MIN_SUPPORT)
    return neighbors.nearest_neighbors(
        UnitVectors.of(context_matrix(index)), "word", k=10
    )


SIMILAR_CONTEXT_WORDS_SQL = f"""
    WITH vectors AS MATERIALIZED {sql.CONTEXT_VECTORS}
    SELECT x.word, y.word AS neighbor, sum(x.weight * y.weight) AS cosine,
           row_number() OVER (
               PARTITION BY x.word ORDER BY round(cosine, 9) DESC, y.word)::INT AS rank
    FROM vectors x JOIN vectors y USING (feature) WHERE x.word != y.word
    GROUP BY x.word, y.word QUALIFY rank <= 10
"""


def word_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group words into 20 clusters using k-means on their context vectors."""
    index = inputs.build_word_index(spark, data_dir, SENTENCE, MIN_SUPPORT)
    return themes.cluster_words(index, k=20, iterations=3)


def _word_cluster_ctes(iterations: int) -> dict[str, str]:
    ctes = {
        "vectors": sql.CONTEXT_VECTORS,
        "centers_0": """(
            SELECT dense_rank() OVER (ORDER BY md5('42:' || word)) - 1 AS cluster_id, feature,
                   weight AS x
            FROM vectors QUALIFY cluster_id < 20)""",
    }
    for i in range(iterations + 1):
        ctes[f"labels_{i}"] = f"""(
            SELECT word, first(cluster_id
                ORDER BY round(1 + square - 2 * coalesce(dot, 0), 9), cluster_id) AS cluster_id
            FROM (SELECT DISTINCT word FROM vectors)
            JOIN (SELECT cluster_id, sum(x * x) AS square FROM centers_{i} GROUP BY ALL) ON true
            LEFT JOIN (SELECT word, cluster_id, sum(x * weight) AS dot
                       FROM vectors JOIN centers_{i} USING (feature) GROUP BY ALL)
                USING (word, cluster_id)
            GROUP BY word)"""
        ctes[f"centers_{i + 1}"] = f"""(
            SELECT cluster_id, feature, sum(weight) / n AS x
            FROM (SELECT *, count(*) OVER (PARTITION BY cluster_id) AS n FROM labels_{i})
            JOIN vectors USING (word) GROUP BY cluster_id, feature, n
            UNION ALL FROM centers_{i} ANTI JOIN labels_{i} USING (cluster_id))"""
    return ctes


WORD_CLUSTERS_SQL = f"{sql.with_clause(_word_cluster_ctes(3))} SELECT * FROM labels_3"


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn 16-dimensional word embeddings from the pair counts, as input for clustering."""
    index = inputs.build_word_index(spark, data_dir, SENTENCE, MIN_SUPPORT)
    vectors = projection.word_vectors(index, dimensions=16)
    return vectors.selectExpr("word", "posexplode(vector) AS (dim, value)")


def post_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group posts into 16 clusters by their words, weighting rare words most heavily."""
    return themes.cluster_units(inputs.read_word_sets(spark, data_dir, POST), k=16)


def _blog_vectors(spark: SparkSession, data_dir: str) -> UnitVectors:
    n_files = inputs.corpus(spark, data_dir).count()
    return classifier.blog_vectors(
        inputs.read_word_sets(spark, data_dir, POST), n_files
    )


_BLOG_VECTORS = f"""
    WITH weights AS (
        SELECT file_name, word, count(*) * ln(
                   (SELECT count(*) FROM blog_corpus) / count(*) OVER (PARTITION BY word)) AS w
        FROM (SELECT file_name, unnest(words) AS word FROM {sql.POST_SETS})
        GROUP BY file_name, word),
    vectors AS MATERIALIZED (
        SELECT file_name, {sql.TOPIC} AS topic, word,
               w / sqrt(sum(w * w) OVER (PARTITION BY file_name)) AS w
        FROM weights WHERE w != 0)
"""


def blogger_topic_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the topic of each unlabelled blog with a classifier trained on the labelled blogs."""
    predictions = classifier.predict_labels(_blog_vectors(spark, data_dir))
    return predictions.toDF("file_name", "topic", "cosine")


BLOGGER_TOPIC_PREDICTION_SQL = f"""
    {_BLOG_VECTORS},
    centers AS MATERIALIZED (
        SELECT topic, word, sum(w) / sqrt(sum(sum(w) ** 2) OVER (PARTITION BY topic)) AS x
        FROM vectors WHERE topic != 'Unknown' GROUP BY topic, word)
    SELECT file_name, t.topic, coalesce(sum(w * x), 0) AS cosine
    FROM vectors v JOIN (SELECT DISTINCT topic FROM centers) t ON v.topic = 'Unknown'
    LEFT JOIN centers c ON c.topic = t.topic AND c.word = v.word GROUP BY file_name, t.topic
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY round(cosine, 9) DESC, t.topic) = 1
"""


def topic_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate topic prediction with a leave-one-out confusion matrix."""
    confusion = classifier.confusion_matrix(_blog_vectors(spark, data_dir))
    return confusion.toDF("topic", "predicted_topic", "n_files")


TOPIC_PREDICTION_ACCURACY_SQL = f"""
    {_BLOG_VECTORS},
    labelled AS MATERIALIZED (FROM vectors WHERE topic != 'Unknown'),
    centers AS (
        SELECT held.*, rest.topic AS candidate, word, sum(w) AS x
        FROM (SELECT DISTINCT file_name, topic FROM labelled) held
        JOIN labelled rest ON rest.file_name != held.file_name GROUP BY ALL),
    best AS (
        SELECT file_name, candidate, round(sum(w * x) / sqrt(sum(x * x)), 9) AS cosine
        FROM centers LEFT JOIN labelled USING (file_name, word)
        GROUP BY file_name, candidate HAVING cosine > 0
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY cosine DESC, candidate) = 1)
    SELECT topic, candidate AS predicted_topic, count(DISTINCT file_name) AS n_files
    FROM labelled LEFT JOIN best USING (file_name) GROUP BY ALL
"""
