"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATES = r"""
WITH digests AS (
    SELECT doc_id,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id) = 1 AS kept, text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""

READMITTED_COPIES = f"""
WITH withdrawn AS (
    SELECT doc_id FROM documents WHERE source IS NOT DISTINCT FROM (
        SELECT source FROM documents GROUP BY ALL ORDER BY count(*) DESC, source NULLS FIRST LIMIT 1
    )
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = min(doc_id) OVER copies AND NOT earlier.kept AS kept, text_sha256
FROM ({EXACT_DUPLICATES}) AS earlier ANTI JOIN withdrawn USING (doc_id)
WINDOW copies AS (PARTITION BY text_sha256)
"""

_LINKED_DOCUMENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place
        ROWS BETWEEN CURRENT ROW AND {width} - 1 FOLLOWING) AS shingle
    FROM words QUALIFY place <= greatest(n_words - {width}, 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    JOIN sizes sa ON sa.doc_id = a.doc_id JOIN sizes sb ON sb.doc_id = b.doc_id
    GROUP BY a.doc_id, b.doc_id, sa.n_shingles, sb.n_shingles
    HAVING 100 * count(*) >= {percent} * (sa.n_shingles + sb.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

NEAR_DUPLICATE_LINKS = _LINKED_DOCUMENTS.format(width=5, percent=80)

NEAR_DUPLICATES = (
    f"SELECT doc_id, n_shingles, component_id FROM ({NEAR_DUPLICATE_LINKS})"
)

MINHASH_DUPLICATES = f"""
SELECT doc_id, n_shingles, component_id, doc_id = component_id AS kept
FROM ({_LINKED_DOCUMENTS.format(width=3, percent=85)})
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        CAST(CAST(unhex(sha1(coalesce(html, ''))) AS BIT) AS VARCHAR) AS bits,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + CAST('0b' || digit AS INTEGER)]
        FOR digit IN regexp_extract_all(bits, '.{5}')
    ], '') AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM payloads
"""
