"""What some corpus queries return, stated in DuckDB's SQL with no regard for cost. The tests compare the two."""

from riskloom.llm.tables import WORD_PATTERN

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = f"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{WORD_PATTERN}')"

# From a table ``links`` of ordered pairs a and b: each linked id's number of links and component.
_COMPONENTS_CTE = """
reach(id, other) AS (SELECT a, a FROM links UNION SELECT id, b FROM reach JOIN links ON other = a),
components AS (SELECT id, min(other) AS root FROM reach GROUP BY id),
linked AS (SELECT id, root, count(*) AS n_links FROM components JOIN links ON id = a GROUP BY id, root)
"""

_VALID_VECTORS_CTE = """
usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0)
"""

SIMILAR_DOCUMENTS_SQL = f"""
WITH RECURSIVE worded AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
placed AS (
    SELECT doc_id, words, unnest(range(1, greatest(len(words) - 1, 2))) AS place FROM worded WHERE len(words) > 0),
shingles AS (SELECT DISTINCT doc_id, array_to_string(words[place : place + 2], ' ') AS shingle FROM placed),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle) WHERE x.doc_id != y.doc_id GROUP BY a, b),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 90 * (x.size + y.size - common)),
{_COMPONENTS_CTE}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(root, doc_id) AS component_id, coalesce(n_links, 0) AS n_links
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN linked ON id = doc_id
"""

EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE {_VALID_VECTORS_CTE},
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y USING (label)
    WHERE x.vec_id != y.vec_id AND list_cosine_similarity(x.vector, y.vector) >= 0.98),
{_COMPONENTS_CTE}
SELECT vec_id, coalesce(n_links, 0) AS n_links, coalesce(root, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN linked ON id = vec_id
"""

# What ``nearest_embeddings`` approximates.
EXACT_NEIGHBOURS_SQL = f"""
WITH {_VALID_VECTORS_CTE},
measured AS (
    SELECT x.vec_id AS query_id, y.vec_id, list_distance(x.vector, y.vector) AS score
    FROM usable x JOIN usable y ON x.vec_id != y.vec_id WHERE x.vec_id % 100 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)::INT AS rank, vec_id, score
FROM measured QUALIFY rank <= 10
"""

# All columns of ``katz_scores`` but the model's own score.
UNIGRAM_BASELINE_SQL = f"""
WITH RECURSIVE checksums(doc_id, bit, crc) AS (
    SELECT doc_id, 0, 4294967295 FROM documents
    UNION ALL
    SELECT doc_id, bit + 1, xor(crc >> 1, 3988292384 * (xor(crc, ascii(concat(doc_id)[bit // 8 + 1]) >> bit % 8) & 1))
    FROM checksums WHERE bit < 8 * len(doc_id::TEXT)),
folds AS (SELECT doc_id, xor(crc, 4294967295) % 10 = 0 AS held_out FROM checksums WHERE bit = 8 * len(doc_id::TEXT)),
tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_WORDS_SQL}, ' ')) AS token FROM documents JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * (vocabulary + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""
