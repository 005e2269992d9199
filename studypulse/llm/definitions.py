"""Reference DuckDB SQL for some corpus queries. Tests validate the jobs against it; it is not written to scale."""

# Appended to a recursive CTE that defines ``links(id, other)``, with edges in both directions, and ``ids(id)``.
_CONNECTED_COMPONENTS_SQL = """
reachable(id, other) AS (
    SELECT id, id FROM ids
    UNION
    SELECT reachable.id, links.other FROM reachable JOIN links ON links.id = reachable.other
),
components AS (SELECT id, min(other) AS component_id FROM reachable GROUP BY id)"""

NEAR_DUPLICATE_CLUSTERS_SQL = rf"""
WITH RECURSIVE ids AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
sets AS (
    SELECT id, list_distinct([array_to_string(words[i:i + 1], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 1, least(len(words), 1)))]) AS shingles
    FROM ids
),
members AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.id, b.id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),{_CONNECTED_COMPONENTS_SQL}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
FROM sets JOIN components USING (id)
"""

SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
windows AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - 34)) AS start,
        unnest([array_to_string(words[i:i + 34], ' ') FOR i IN generate_series(1, len(words) - 34)]) AS passage
    FROM split
),
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(generate_series(start, start + 34)) AS place FROM repeated),
placed AS (SELECT doc_id, unnest(generate_series(1, len(words))) AS place, unnest(words) AS word FROM split),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

EMBEDDING_CLUSTERS_SQL = f"""
WITH RECURSIVE ids AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT id, vector, sqrt(list_sum([x * x FOR x IN vector])) AS norm FROM ids
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0
),
links AS (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.id <> b.id AND len(a.vector) = len(b.vector)
    WHERE list_inner_product(a.vector, list_resize(b.vector, len(a.vector), 0)) / (a.norm * b.norm) >= 0.95
),{_CONNECTED_COMPONENTS_SQL}
SELECT id AS vec_id, count(other) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links USING (id)
GROUP BY id, component_id
"""
