"""Reference implementations of the exact corpus queries in DuckDB SQL. Input tables must have unique ids."""

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

DEDUPLICATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents WHERE text <> ''),
numbered AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split),
trimmed AS (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM numbered),
windows AS (
    SELECT doc_id, number AS first, max(number) OVER ahead AS last, list(content) OVER ahead AS contents
    FROM trimmed WHERE content <> ''
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
),
later AS (
    SELECT * FROM windows WHERE len(contents) = 3
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first) > 1
),
covered AS (SELECT DISTINCT doc_id, unnest(range(first, last + 1)) AS number, true AS is_cut FROM later),
kept AS (
    SELECT doc_id, count(*) AS n_lines, count(is_cut) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_cut IS NULL), '') AS rest
    FROM numbered LEFT JOIN covered USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, coalesce(rest, text) AS text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN kept USING (doc_id)
"""

DEDUPLICATED_PASSAGES_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL.format(text="text")} AS words FROM documents),
numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS number FROM split),
windows AS (
    SELECT doc_id, number, md5(string_agg(word, ' ') OVER ahead) AS passage FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
),
later AS (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
covered AS (SELECT DISTINCT doc_id, unnest(range(number, number + 50)) AS number, true AS is_cut FROM later),
kept AS (
    SELECT doc_id, count(is_cut) AS n_removed, string_agg(word, ' ' ORDER BY number) FILTER (is_cut IS NULL) AS rest
    FROM numbered LEFT JOIN covered USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed, sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

SIMILAR_DOCUMENTS_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS_SQL.format(text=_LOWER_CASE_SQL)} AS words FROM documents),
numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS number FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY number = 1 OR count(*) OVER ahead = 4
),
sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized AS one JOIN sized AS other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT other_id, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n_shingles FROM sized GROUP BY doc_id) USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""
