"""Co-occurrence counts and association scores for word pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordkin.functions import blogs
from wordkin.operators.words import (
    coherence,
    frequent_sets,
    pairing,
    reports,
    requests,
    scoring,
    units,
)
from wordkin.operators.words.index import WordIndex
from wordkin.operators.words.units import POST, SENTENCE
from wordkin.plans import inputs, sql
from wordkin.plans.inputs import MIN_SUPPORT
from wordkin.sources.tables import read_table


def pair_marginals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's sentence-level joint and marginal counts, the inputs to every score."""
    return scoring.ordered_marginals(
        inputs.build_word_index(spark, data_dir, SENTENCE).marginals()
    )


PAIR_MARGINALS_SQL = f"""
    SELECT word_a, word_b, a::BIGINT AS n_a, (n - a)::BIGINT AS n_not_a, b::BIGINT AS n_b,
           (n - b)::BIGINT AS n_not_b, n_ab, (n - c)::BIGINT AS n_not_ab, n::BIGINT AS n_units
    FROM {sql.SENTENCE_MARGINALS}
"""


def pair_similarity_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each pair's sentence-level similarity into its four terms to explain the score."""
    return scoring.similarity_terms(
        inputs.build_word_index(spark, data_dir, SENTENCE).marginals()
    )


PAIR_SIMILARITY_TERMS_SQL = f"""
    SELECT word_a, word_b, {sql.SIMILARITY_TERMS[0]} AS t1, {sql.SIMILARITY} AS similarity,
           CASE WHEN a < n AND b < n THEN {sql.SIMILARITY_TERMS[1]} END AS t2,
           CASE WHEN a < n AND b < n THEN {sql.SIMILARITY_TERMS[2]} END AS t3,
           CASE WHEN a < n AND b < n THEN {sql.SIMILARITY_TERMS[3]} END AS t4
    FROM {sql.SENTENCE_MARGINALS}
"""


def pair_mutual_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's sentence-level mutual information, the recommended ranking metric."""
    marginals = inputs.build_word_index(spark, data_dir, SENTENCE).marginals()
    return pairing.symmetrize_word_pairs(scoring.mutual_information(marginals))


PAIR_MUTUAL_INFO_SQL = f"""
    SELECT word_a, word_b, n_ab, {sql.MUTUAL_INFO} AS mutual_info FROM {sql.SENTENCE_MARGINALS}
"""


def pair_association_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PMI, Jaccard, confidence and chi-square side by side for frequent pairs in posts."""
    index = inputs.build_word_index(spark, data_dir, POST, MIN_SUPPORT)
    return scoring.association_measures(index.marginals())


PAIR_ASSOCIATION_MEASURES_SQL = f"""
    SELECT word_a, word_b, n_ab, ln(c * n / (a * b)) AS pmi,
           CASE WHEN c = n THEN 1 ELSE pmi / ln(n / c) END AS npmi, c / (a + b - c) AS jaccard,
           c / a AS confidence_ab, c / b AS confidence_ba,
           n * (c * n - a * b) ** 2 / nullif(a * b * (n - a) * (n - b), 0) AS chi_square
    FROM {sql.POST_MARGINALS} WHERE word_a < word_b AND c >= 5
"""


def document_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentence-level similarity for frequent pairs, treating plain documents as posts."""
    documents = inputs.read_repartitioned_table(spark, data_dir, "documents").filter(
        "text IS NOT NULL"
    )
    sentences = units.split_sentences(units.trim_posts(documents))
    index = WordIndex.of(units.word_sets(sentences), min_count=MIN_SUPPORT)
    return scoring.similarities(index.marginals())


_DOCUMENTS = (
    f"(SELECT {sql.trim_sql('text')} AS text FROM documents WHERE text IS NOT NULL)"
)
DOCUMENT_PAIR_SIMILARITY_SQL = (
    f"{sql.similarities_sql(sql.sentences_sql(_DOCUMENTS))} WHERE c >= 5"
)


def folded_pair_mutual_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mutual information per language on whole lowercase words, including non-ASCII text."""
    word_sets = units.folded_word_sets(
        inputs.read_repartitioned_table(spark, data_dir, "documents")
    )
    index = WordIndex.of(word_sets, by=["lang"], min_count=MIN_SUPPORT)
    return scoring.mutual_information(index.marginals(), by=["lang"])


_FOLDED_SETS = r"""(
    SELECT lang,
           list_distinct([lower(w) FOR w IN regexp_extract_all(piece, '[\pL\pM\pN]+')]) AS words
    FROM (SELECT lang, unnest(regexp_split_to_array(text, '[.!?]')) AS piece FROM documents)
    WHERE len(words) > 0
)"""
FOLDED_PAIR_MUTUAL_INFO_SQL = f"""
    SELECT grp AS lang, word_a, word_b, n_ab, {sql.MUTUAL_INFO} AS mutual_info
    FROM {sql.marginals_sql(_FOLDED_SETS, "lang")} WHERE word_a < word_b AND c >= 5
"""


def topic_pair_mutual_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mutual information for frequent pairs per blog topic in a single run."""
    topic = F.coalesce(
        blogs.extract_name_field("file_name", "topic"), F.lit(blogs.UNKNOWN_TOPIC)
    )
    sentences = units.split_sentences(
        inputs.read_posts(spark, data_dir).withColumn("topic", topic)
    )
    index = WordIndex.of(
        units.word_sets(sentences), by=["topic"], min_count=MIN_SUPPORT
    )
    return scoring.mutual_information(index.marginals(), by=["topic"])


TOPIC_PAIR_MUTUAL_INFO_SQL = f"""
    SELECT grp AS topic, word_a, word_b, n_ab, {sql.MUTUAL_INFO} AS mutual_info
    FROM {sql.marginals_sql(sql.SENTENCE_SETS, sql.TOPIC)} WHERE word_a < word_b AND c >= 5
"""


def monthly_pair_mutual_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mutual information for frequent pairs per month; undated posts have a null month."""
    posts = units.extract_dated_posts(
        inputs.read_repartitioned_table(spark, data_dir, "blog_corpus")
    )
    sentences = units.split_sentences(
        posts.withColumn("month", F.trunc("post_date", "month"))
    )
    index = WordIndex.of(
        units.word_sets(sentences), by=["month"], min_count=MIN_SUPPORT
    )
    return scoring.mutual_information(index.marginals(), by=["month"])


_DATED_SETS = sql.word_sets_sql(sql.sentences_sql(sql.DATED_POSTS))
MONTHLY_PAIR_MUTUAL_INFO_SQL = f"""
    SELECT grp AS month, word_a, word_b, n_ab, {sql.MUTUAL_INFO} AS mutual_info
    FROM {sql.marginals_sql(_DATED_SETS, "date_trunc('month', post_date)::DATE")}
    WHERE word_a < word_b AND c >= 5
"""


def requested_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post-level counts and similarity for each user-requested pair."""
    pair_requests = read_table(spark, data_dir, "pair_requests")
    return requests.score_requested_pairs(
        inputs.read_word_sets(spark, data_dir, POST), pair_requests
    )


REQUESTED_PAIR_SCORES_SQL = f"""
    WITH singles AS (
        SELECT word, count(*) AS n
        FROM (SELECT unnest(words) AS word FROM {sql.POST_SETS}) GROUP BY word)
    SELECT r.*, coalesce(x.n, 0) AS n_a, coalesce(y.n, 0) AS n_b, coalesce(n_ab, 0) AS n_ab,
           similarity
    FROM pair_requests r LEFT JOIN ({sql.similarities_sql(sql.POSTS)}) USING (word_a, word_b)
    LEFT JOIN singles x ON x.word = r.word_a LEFT JOIN singles y ON y.word = r.word_b
"""


def post_versus_sentence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare post- and sentence-level results to distinguish phrases from topical associations."""
    return reports.compare_units(inputs.read_posts(spark, data_dir), MIN_SUPPORT)


POST_VERSUS_SENTENCE_PAIRS_SQL = f"""
    SELECT word_a, word_b, coalesce(p.n_ab, 0) AS n_posts, coalesce(s.n_ab, 0) AS n_sentences,
           p.similarity AS post_similarity, s.similarity AS sentence_similarity
    FROM ({sql.similarities_sql(sql.POSTS)}) p
    FULL JOIN ({sql.similarities_sql(sql.SENTENCES)}) s USING (word_a, word_b)
    WHERE word_a < word_b AND (p.n_ab >= 5 OR s.n_ab >= 5)
"""


def pair_blogger_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each frequent pair in the feed is used by many bloggers or dominated by one."""
    return reports.blogger_support(
        units.word_sets(inputs.read_feed_posts(spark, data_dir)), MIN_SUPPORT
    )


PAIR_BLOGGER_SUPPORT_SQL = f"""
    SELECT word_a, word_b, sum(n)::BIGINT AS n_ab, count(*) AS n_bloggers,
           first(blog_id ORDER BY n DESC, blog_id) AS top_blog_id, max(n) / sum(n) AS top_share
    FROM (SELECT word_a, word_b, blog_id, count(*) AS n
          FROM {sql.pair_occurrences_sql(sql.word_sets_sql(sql.FEED))} WHERE word_a < word_b GROUP BY ALL)
    GROUP BY word_a, word_b HAVING sum(n) >= 5
"""


def new_post_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new post's coherence against the archive and count its out-of-vocabulary words."""
    new_word_sets = units.word_sets(
        inputs.read_feed_posts(spark, data_dir).select("post_id", "text")
    )
    return coherence.score_units(
        inputs.read_word_sets(spark, data_dir, POST), new_word_sets
    )


NEW_POST_COHERENCE_SQL = f"""
    WITH fresh AS MATERIALIZED (SELECT post_id, words FROM {sql.word_sets_sql(sql.FEED)}),
    strange AS (
        SELECT post_id, count(*) AS n FROM (SELECT post_id, unnest(words) AS word FROM fresh)
        WHERE word NOT IN (SELECT unnest(words) FROM {sql.POST_SETS}) GROUP BY post_id),
    seen AS (
        SELECT post_id, count(*) AS n_seen, avg(ln(c * n / (a * b))) AS coherence
        FROM {sql.pair_occurrences_sql("fresh")} JOIN {sql.POST_MARGINALS} USING (word_a, word_b)
        WHERE word_a < word_b GROUP BY post_id)
    SELECT post_id, len(words) AS n_words, coalesce(strange.n, 0) AS n_unknown,
           n_words * (n_words - 1) // 2 AS n_pairs, coalesce(n_seen, 0) AS n_seen, coherence
    FROM fresh LEFT JOIN strange USING (post_id) LEFT JOIN seen USING (post_id)
"""


def nearby_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word pairs at most five positions apart, which scales linearly with post length."""
    return pairing.count_nearby_pairs(inputs.read_posts(spark, data_dir), reach=5)


NEARBY_WORD_PAIRS_SQL = f"""
    WITH tokens AS MATERIALIZED (
        SELECT file_name, post_idx, generate_subscripts(words, 1) AS pos, unnest(words) AS word
        FROM (SELECT *, {sql.WORDS} AS words FROM {sql.POSTS}))
    SELECT least(x.word, y.word) AS word_a, greatest(x.word, y.word) AS word_b,
           count(*) AS n_meetings, count(*) FILTER (x.word < y.word) AS n_a_first,
           sum(1 / (y.pos - x.pos)) AS weight
    FROM tokens x JOIN tokens y USING (file_name, post_idx)
    WHERE y.pos - x.pos BETWEEN 1 AND 5 AND x.word != y.word GROUP BY ALL
"""


def frequent_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of three or four words that occur in at least 0.1% of sentences."""
    word_sets = inputs.read_word_sets(spark, data_dir, SENTENCE)
    itemsets = frequent_sets.frequent_word_sets(word_sets, (3, 4), 0.001, MIN_SUPPORT)
    return itemsets.selectExpr(
        "array_join(words, ' ') AS words",
        "size(words) AS n_words",
        "n_units AS n_sentences",
    )


FREQUENT_WORD_SETS_SQL = f"""
    WITH sentences AS MATERIALIZED (SELECT words FROM {sql.SENTENCE_SETS}),
    support AS (SELECT greatest(5, count(*) / 1000) FROM sentences),
    triples AS MATERIALIZED (
        SELECT * FROM (SELECT *, unnest([w FOR w IN words IF w > y]) AS z
            FROM (SELECT *, unnest([w FOR w IN words IF w > x]) AS y
                FROM (SELECT *, unnest(words) AS x FROM sentences)))
        QUALIFY count(*) OVER (PARTITION BY x, y, z) >= (FROM support))
    SELECT array_to_string(found, ' ') AS words, len(found)::INT AS n_words, count(*) AS n_sentences
    FROM (SELECT [x, y, z] AS found FROM triples
          UNION ALL SELECT [x, y, z, unnest([w FOR w IN words IF w > z])] FROM triples)
    GROUP BY found HAVING count(*) >= (FROM support)
"""
