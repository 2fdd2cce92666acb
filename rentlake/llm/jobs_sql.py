"""Brute-force DuckDB SQL reference implementations of the corpus jobs whose results are exactly specified."""

_REACHABLE = """
reachable(id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT reachable.id, links.other FROM reachable JOIN links ON links.id = reachable.other
)"""

GROUP_DOCUMENTS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT id, string_agg(word, ' ') OVER (PARTITION BY id ORDER BY place ROWS 4 PRECEDING) AS shingle
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS total FROM worded)
    QUALIFY place >= least(5, total)
), nodes AS (
    SELECT id, count(shingle) AS size FROM worded LEFT JOIN shingles USING (id) GROUP BY id
), shared AS (
    SELECT a.id, b.id AS other, count(*) AS common FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT shared.id, other FROM shared JOIN nodes a ON a.id = shared.id JOIN nodes b ON b.id = other
    WHERE 100 * common >= 80 * (a.size + b.size - common)
), {_REACHABLE}
SELECT id AS doc_id, size AS n_shingles, min(other) AS component_id FROM nodes JOIN reachable USING (id) GROUP BY ALL
"""

GROUP_EMBEDDINGS = f"""
WITH RECURSIVE nodes AS (
    SELECT vec_id AS id,
           CASE WHEN len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
                 AND len([x FOR x IN embedding IF x != 0]) > 0 THEN embedding::DOUBLE[] END AS vector
    FROM embeddings
), links AS (
    SELECT a.id, b.id AS other FROM nodes a, nodes b
    WHERE a.id != b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
), {_REACHABLE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.id = reachable.id) AS n_links,
       min(other) AS component_id, id = min(other) AS kept
FROM reachable GROUP BY id
"""

DEDUPLICATE_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT *, lead(trimmed) OVER onward AS next_line, lead(line_no) OVER onward AS next_line_no
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed FROM lines)
    WHERE trimmed != ''
    WINDOW onward AS (PARTITION BY doc_id ORDER BY line_no)
), doomed AS (
    SELECT doc_id, unnest(generate_series(line_no, next_line_no)) AS line_no, true AS goes
    FROM (FROM filled QUALIFY row_number() OVER (PARTITION BY trimmed, next_line ORDER BY doc_id, line_no) > 1)
    UNION
    SELECT doc_id, line_no, true FROM filled
    QUALIFY row_number() OVER (PARTITION BY trimmed ORDER BY doc_id, line_no) > 1
)
SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (goes IS NULL), left(min(line), 0)) AS text,
       count(goes) AS lines_removed
FROM (SELECT doc_id FROM documents) LEFT JOIN lines USING (doc_id) LEFT JOIN doomed USING (doc_id, line_no)
GROUP BY doc_id
"""
