"""DuckDB SQL reference implementations of the queries that have exact results."""

EXACT_DUPLICATE_GROUPS = r"""
    SELECT doc_id,
        first(doc_id) OVER (copies ORDER BY length(coalesce(text, '')) DESC, doc_id) AS keep_id,
        count(*) OVER copies AS group_size,
        doc_id = keep_id AS kept,
        sha256(content) AS text_sha256
    FROM (
        SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
        FROM documents
    )
    WINDOW copies AS (PARTITION BY content)
"""

NEAR_DUPLICATE_CLUSTERS = r"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\s\x0B\pZ]+') AS words
        FROM documents
    ), shingles AS (
        SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS size
        FROM (
            SELECT DISTINCT doc_id,
                unnest([words[at_word : at_word + 4]
                    FOR at_word IN range(1, greatest(len(words) - 3, 2))]) AS shingle
            FROM texts
        )
    ), links AS (
        SELECT one.doc_id, other.doc_id AS similar_id
        FROM shingles AS one JOIN shingles AS other USING (shingle)
        GROUP BY one.doc_id, other.doc_id, one.size, other.size
        HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
    ), reached AS (
        SELECT doc_id, similar_id FROM links
        UNION
        SELECT reached.doc_id, links.similar_id
        FROM reached JOIN links ON links.doc_id = reached.similar_id
    )
    SELECT doc_id, class_id, n_links
    FROM (SELECT doc_id, min(similar_id) AS class_id FROM reached GROUP BY 1) AS classes
    JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY 1) AS counts USING (doc_id)
"""

# Expected URL filter verdicts for pages without aliases.
VERDICTS_BY_RULE = r"""
    WITH rules (verdict, domain, prefix) AS (
        VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
            ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
    ), parts AS (
        SELECT page_id,
            translate(
                regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ) AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
    FROM parts
    LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

# Per-source target sizes for the training mix, before documents are sampled.
SOURCE_TARGETS = r"""
    WITH sized AS (
        SELECT doc_id, source,
            len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
        FROM documents
    ), sources AS (
        SELECT source, sum(size)::BIGINT AS source_size,
            [2, 3, 1][row_number() OVER (ORDER BY source NULLS LAST) % 3 + 1] AS weight
        FROM sized
        GROUP BY source
    ), levels AS (
        SELECT (1.5 * sum(source_size) OVER () - 2 * coalesce(sum(source_size) OVER capped, 0))
            / (sum(weight) OVER () - coalesce(sum(weight) OVER capped, 0)) AS level
        FROM sources
        WINDOW capped AS (
            ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
    )
    SELECT doc_id, size, source_size,
        least(2 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
    FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
