"""Parts that the queries' DuckDB statements share.

They restate the rules in the most direct way, with none of the operators' shortcuts and none of
their constants, so that agreement between the two means something.
"""

from __future__ import annotations

WORDS = r"regexp_extract_all(text, '(?:^|\x20)[\x00-\x1f]*([a-zA-Z0-9]+)', 1)"
FILE_NAME_FIELDS = "string_split(file_name, '.')"
TOPIC = f"CASE WHEN len({FILE_NAME_FIELDS}) = 6 THEN {FILE_NAME_FIELDS}[4] ELSE 'Unknown' END"

# Formulas in the double columns a, b, c and n.
SIMILARITY_TERMS = (
    "(c / n) * ln(c * n / (a * b))",
    "((a - c) / n) * ln((a - c / n) * n * n / (a * (n - b)))",
    "((b - c) / n) * ln((b - c / n) * n * n / ((n - a) * b))",
    "((n - c) / n) * ln((n - c / n) * n * n / ((n - a) * (n - b)))",
)
SIMILARITY = f"CASE WHEN a = n OR b = n THEN 'NaN'::DOUBLE ELSE {' + '.join(SIMILARITY_TERMS)} END"
MUTUAL_INFO = """(
    c * ln(c * n / (a * b))
    + CASE WHEN a > c THEN (a - c) * ln((a - c) * n / (a * (n - b))) ELSE 0 END
    + CASE WHEN b > c THEN (b - c) * ln((b - c) * n / ((n - a) * b)) ELSE 0 END
    + CASE WHEN n - a - b + c > 0
           THEN (n - a - b + c) * ln((n - a - b + c) * n / ((n - a) * (n - b))) ELSE 0 END
) / n"""


def with_clause(tables: dict[str, str]) -> str:
    return "WITH " + ", ".join(
        f"{name} AS MATERIALIZED {query}" for name, query in tables.items()
    )


def trim_sql(text: str) -> str:
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def posts_sql(corpus: str) -> str:
    return f"""(
        SELECT file_name, (generate_subscripts(bodies, 1) - 1)::INT AS post_idx,
               {trim_sql("unnest(bodies)")} AS text
        FROM (SELECT file_name, regexp_extract_all(content, '(?s)<post>(.*?)</post>', 1) AS bodies
              FROM {corpus})
    )"""


def sentences_sql(posts: str) -> str:
    return f"""(
        SELECT * EXCLUDE (text, pieces), (generate_subscripts(pieces, 1) - 1)::INT AS unit_idx,
               unnest(pieces) AS text
        FROM (SELECT *, string_split(rtrim(text, '.'), '.') AS pieces
              FROM {posts} WHERE text = '' OR rtrim(text, '.') != '')
    )"""


def word_sets_sql(units: str) -> str:
    return f"(SELECT *, list_distinct({WORDS}) AS words FROM {units})"


def pair_occurrences_sql(word_sets: str) -> str:
    """One row per unit and ordered pair of different words."""
    return f"""(
        SELECT * FROM (
            SELECT * EXCLUDE (words), unnest(words) AS word_b
            FROM (SELECT *, unnest(words) AS word_a FROM {word_sets})
        ) WHERE word_a != word_b
    )"""


def marginals_sql(word_sets: str, group: str = "0") -> str:
    """Per ``grp`` and ordered pair: ``n_ab``, and the doubles a, b, c and n."""
    return f"""(
        WITH grouped AS MATERIALIZED (SELECT {group} AS grp, words FROM {word_sets}),
        totals AS (SELECT grp, count(*)::DOUBLE AS n FROM grouped GROUP BY grp),
        singles AS (
            SELECT grp, word, count(*)::DOUBLE AS n
            FROM (SELECT grp, unnest(words) AS word FROM grouped) GROUP BY grp, word),
        doubles AS (
            SELECT grp, word_a, word_b, count(*) AS n_ab
            FROM {pair_occurrences_sql("grouped")} GROUP BY grp, word_a, word_b)
        SELECT p.*, x.n AS a, y.n AS b, n_ab::DOUBLE AS c, t.n AS n
        FROM doubles p
        JOIN singles x ON x.word = word_a AND x.grp IS NOT DISTINCT FROM p.grp
        JOIN singles y ON y.word = word_b AND y.grp IS NOT DISTINCT FROM p.grp
        JOIN totals t ON t.grp IS NOT DISTINCT FROM p.grp
    )"""


def similarities_sql(units: str) -> str:
    marginals = marginals_sql(word_sets_sql(units))
    return f"SELECT word_a, word_b, n_ab, {SIMILARITY} AS similarity FROM {marginals}"


def unit_sets_sql(posts: str) -> str:
    """The word sets of all posts and all sentences, with their kind as ``unit``."""
    return word_sets_sql(f"""(
        SELECT 'post' AS unit, text FROM {posts}
        UNION ALL SELECT 'sentence', text FROM {sentences_sql(posts)}
    )""")


DELIVERY = """(
    SELECT file_path AS file_name, modified_at, coalesce(array_to_string(
        [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(content), '..')], ''
    ), '') AS content
    FROM blog_files WHERE NOT contains(file_path, '/')
)"""
FEED = f"(SELECT DISTINCT *, {trim_sql('body')} AS text FROM post_feed WHERE body IS NOT NULL)"
POSTS = posts_sql("blog_corpus")
SENTENCES = sentences_sql(POSTS)
POST_SETS = word_sets_sql(POSTS)
SENTENCE_SETS = word_sets_sql(SENTENCES)
UNIT_SETS = unit_sets_sql(POSTS)
POST_MARGINALS = marginals_sql(POST_SETS)
SENTENCE_MARGINALS = marginals_sql(SENTENCE_SETS)
DATED_POSTS = f"""(
    WITH gaps AS (
        SELECT file_name, generate_subscripts(gaps, 1) - 1 AS post_idx,
               regexp_extract_all(unnest(gaps), '<date>([^<]*)</date>', 1)[-1] AS written,
               CASE WHEN len({FILE_NAME_FIELDS}) = 6 THEN {FILE_NAME_FIELDS} END AS fields
        FROM (SELECT *, regexp_split_to_array(content, '(?s)<post>.*?</post>') AS gaps
              FROM blog_corpus)),
    parsed AS (SELECT *, try_strptime(written, '%d,%B,%Y')::DATE AS day FROM gaps)
    SELECT file_name, p.post_idx, text, fields[2] AS gender, fields[4] AS topic, fields[5] AS sign,
           CASE WHEN regexp_full_match(fields[3], '[0-9]{{1,3}}') THEN fields[3]::INT END AS age,
           CASE WHEN strftime(day, '%d,%B,%Y') = written AND year(day) BETWEEN 1900 AND 2099
                THEN day END AS post_date
    FROM {POSTS} p JOIN parsed USING (file_name, post_idx)
)"""
CONTEXT_VECTORS = f"""(
    SELECT word, feature, pmi, pmi / sqrt(sum(pmi * pmi) OVER (PARTITION BY word)) AS weight
    FROM (SELECT word_a AS word, word_b AS feature, ln(c * n / (a * b)) AS pmi
          FROM {SENTENCE_MARGINALS} WHERE c >= 5 AND c * n > a * b)
)"""


def utc_day_sql(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def is_valid_vector_sql(vector: str, width: int) -> str:
    return f"(len({vector}) = {width} AND len([x FOR x IN {vector} IF isfinite(x)]) = {width})"


def squared_distance_sql(left: str, right: str) -> str:
    return (
        f"list_sum([(z[1] - z[2]) * (z[1] - z[2]) FOR z IN list_zip({left}, {right})])"
    )


def explode_dimensions_sql(centers: str, *columns: str) -> str:
    return f"""
        SELECT {", ".join(columns)}, (generate_subscripts(center, 1) - 1)::INT AS dim,
               unnest(center) AS value
        FROM {centers}
    """


# Tables of points and of centers carry a ``grp``; a point is compared with its group's centers.
FEATURE_POINTS = f"""(
    SELECT 0 AS grp, point_id, source_id, observed_at, features AS vector
    FROM feature_points WHERE {is_valid_vector_sql("features", 12)}
)"""
EMBEDDINGS = f"""(
    SELECT 0 AS grp, vec_id AS point_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings WHERE {is_valid_vector_sql("embedding", 64)}
)"""
START_CENTERS = (
    f"(SELECT 0 AS grp, * FROM start_centers WHERE {is_valid_vector_sql('center', 12)})"
)
EUCLIDEAN = squared_distance_sql("vector", "center")
SEED_ORDER = "md5('42:' || point_id)"


def first_points_sql(points: str, k: int, order: str) -> str:
    """The first ``k`` points of each group, as centers."""
    return f"""(
        SELECT grp, point_id, vector AS center,
               row_number() OVER (PARTITION BY grp ORDER BY {order}) - 1 AS cluster_id
        FROM {points} QUALIFY cluster_id < {k}
    )"""


def labelled(points: str, centers: str, distance: str = EUCLIDEAN) -> str:
    return f"""(
        SELECT p.*, cluster_id, center, {distance} AS sq_dist
        FROM {points} p JOIN (SELECT grp, cluster_id, center FROM {centers}) USING (grp)
        QUALIFY row_number() OVER (PARTITION BY grp, point_id ORDER BY sq_dist, cluster_id) = 1
    )"""


def cluster_sums_sql(labelled_points: str, keys: str = "grp, cluster_id") -> str:
    return f"""(
        SELECT {keys}, max(n) AS n, list(total ORDER BY dim) AS sums FROM (
            SELECT {keys}, dim, count(*) AS n, sum(x) AS total
            FROM (SELECT {keys}, generate_subscripts(vector, 1) AS dim, unnest(vector) AS x
                  FROM {labelled_points})
            GROUP BY ALL)
        GROUP BY ALL
    )"""


def lloyd_sql(
    iterations: int,
    points: str = FEATURE_POINTS,
    start: str = START_CENTERS,
    distance: str = EUCLIDEAN,
) -> str:
    """A WITH clause that defines ``points``, ``centers_0`` and so on, and ``labels_0`` and so on.

    ``centers_i`` are the centers after i moves, and ``labels_i`` the points labelled by them.
    """
    tables = {"points": points, "centers_0": start}
    for i in range(iterations):
        tables[f"labels_{i}"] = labelled("points", f"centers_{i}", distance)
        tables[f"centers_{i + 1}"] = f"""(
            SELECT grp, cluster_id, coalesce(n, 0) AS n_points, s.sums,
                   coalesce([x / n FOR x IN s.sums], center) AS center
            FROM centers_{i} LEFT JOIN {cluster_sums_sql(f"labels_{i}")} s USING (grp, cluster_id)
        )"""
    tables[f"labels_{iterations}"] = labelled(
        "points", f"centers_{iterations}", distance
    )
    return with_clause(tables)
