"""Reference DuckDB SQL queries that define the expected output of jobs with exact results."""

REPEATED_PASSAGES_SQL = r"""
WITH words AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS first_word,
           unnest([md5(array_to_string(words[i : i + 49], ' ')) FOR i IN range(1, len(words) - 48)]) AS phrase
    FROM words
), repeats AS (
    SELECT doc_id, first_word FROM windows QUALIFY min(doc_id) OVER (PARTITION BY phrase) < doc_id
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(first_word, first_word + 50)) AS place FROM repeats
), remainders AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS remainder
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(remainder, '')) AS kept_sha256
FROM words LEFT JOIN remainders USING (doc_id)
"""

EXACT_DUPLICATES_SQL = """
WITH hashed AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS digest
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, digest AS text_sha256
FROM hashed
WINDOW copies AS (PARTITION BY digest)
"""

ARCHIVED_PAGES_SQL = """
WITH measured AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS owner
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 1000 AND page_id < owner THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN record_type = 'revisit' THEN owner END AS refers_to
FROM measured
"""

EMBEDDING_CLUSTERS_SQL = """
WITH RECURSIVE points AS MATERIALIZED (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centroids AS (
    SELECT 0 AS moves, (row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1)::INT AS cluster, point AS centroid
    FROM points
    QUALIFY cluster < 40
    UNION ALL (
        WITH members AS (
            SELECT cluster, point, list_sum([(point[i] - centroid[i]) ** 2 FOR i IN range(1, 65)]) AS distance
            FROM points, centroids
            QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
        ), components AS (
            SELECT cluster, axis, floor(sum(point[axis]) / count(*))::BIGINT AS component
            FROM members, range(1, 65) AS axes(axis)
            GROUP BY cluster, axis
        ), means AS (
            SELECT cluster, list(component ORDER BY axis) AS mean FROM components GROUP BY cluster
        )
        SELECT moves + 1, cluster, coalesce(mean, centroid)
        FROM centroids LEFT JOIN means USING (cluster)
        WHERE moves < 5
    )
), assigned AS (
    SELECT vec_id, cluster, centroid,
           list_sum([(point[i] - centroid[i]) ** 2 FOR i IN range(1, 65)])::BIGINT AS distance
    FROM points, centroids
    WHERE moves = 5
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned
"""
