"""DuckDB reference implementations of the corpus queries expressible in SQL, using brute-force all-pairs comparison."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BASE_LICENSE_PHRASES = rf"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
), ahead AS (
    SELECT doc_id, place,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS rest
    FROM numbered
), phrases (phrase, label) AS (
    VALUES ('under the mit license', 'mit'), ('apache license version 2', 'apache-2'), ('cc by nc', 'cc-by-nc')
), places AS (
    SELECT doc_id, place, label FROM ahead JOIN phrases ON starts_with(rest || ' ', phrase || ' ')
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i:i + 2] FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
), reached (doc_id, node) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON node = one
)
SELECT doc_id, n AS n_shingles, min(node) AS component_id, doc_id = min(node) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

_FIVE_WORD_SHINGLES = r"""
    SELECT DISTINCT {0}, unnest([words[i:i + 4] FOR i IN range(1, len(words) - 3)]) AS shingle
    FROM (SELECT {0}, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM {1})
"""

CONTAINED_ITEMS = f"""
WITH held AS ({_FIVE_WORD_SHINGLES.format("doc_id", "documents")}),
items AS ({_FIVE_WORD_SHINGLES.format("item_id", "benchmark")}),
sized AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS n_shingles FROM items)
SELECT doc_id, item_id, count(*) AS n_shared, n_shingles, count(*) / n_shingles AS containment
FROM held JOIN sized USING (shingle) GROUP BY doc_id, item_id, n_shingles HAVING 100 * count(*) >= 80 * n_shingles
"""

LARGEST_INNER_PRODUCTS = """
WITH usable AS (
    SELECT vec_id, [floor(256 * CAST(x AS DOUBLE)) FOR x IN embedding] AS weights
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT a.vec_id AS query_id, b.vec_id, CAST(list_inner_product(a.weights, b.weights) AS BIGINT) AS score
    FROM usable a JOIN usable b ON a.vec_id != b.vec_id WHERE a.vec_id % 50 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""

DEDUPLICATED_LINES = f"""
WITH numbered AS (
    SELECT doc_id, unnest(lines) AS text, unnest(range(len(lines))) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)
), keyed AS (
    SELECT *, trim({_LOWERCASE_TEXT}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS key FROM numbered
), shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT doc_id, place, text, coalesce(keeper != doc_id, false) AS dropped FROM keyed LEFT JOIN shared USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
