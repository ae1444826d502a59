"""DuckDB reference queries for the corpus query columns that can be expressed in SQL. Not designed to scale."""

from string import ascii_lowercase, ascii_uppercase

_WORDS = rf"""regexp_extract_all(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
                                 '[^\x20\x09-\x0D]+')"""

SOURCE_TARGETS = f"""
WITH RECURSIVE sized AS (SELECT doc_id, source, len({_WORDS}) AS size FROM documents),
sources AS (
  SELECT source, sum(size)::BIGINT AS source_size,
         [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
  FROM sized GROUP BY source),
rates AS (
  SELECT 0 AS step, 0::DOUBLE AS rate
  UNION ALL
  SELECT step + 1, (SELECT (1.5 * sum(source_size) - sum(if(rate * weight > 2 * source_size, 2 * source_size, 0)))
                           / sum(if(rate * weight > 2 * source_size, 0, weight)) FROM sources)
  FROM rates WHERE step <= (SELECT count(*) FROM sources))
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(rate) FROM rates)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

UNIGRAM_SCORES = f"""
WITH RECURSIVE checksums AS (
  SELECT doc_id, 0 AS bit, 4294967295 AS crc FROM documents
  UNION ALL
  SELECT doc_id, bit + 1, xor(crc >> 1, 3988292384 * (xor(crc, ascii((doc_id::VARCHAR)[bit // 8 + 1]) >> bit % 8) & 1))
  FROM checksums WHERE bit < 8 * len(doc_id::VARCHAR)),
folds AS (SELECT doc_id, xor(arg_max(crc, bit), 4294967295) % 5 = 1 AS held_out FROM checksums GROUP BY doc_id),
tokens AS (SELECT doc_id, held_out, unnest({_WORDS} || ['']) AS token FROM documents JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.5) / (train_tokens + 0.5 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, train_tokens
"""

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)"""

SECRETS_PER_FORMAT = f"""
SELECT doc_id,
       len(list_filter(regexp_extract_all(whole, '{_ASSIGNMENT}', 2), lambda found: len(found) >= 6)) AS n_assign,
       len(list_filter(regexp_extract_all(whole, 'AKIA[A-Z0-9]+'), lambda found: len(found) >= 20)) AS n_access,
       len(list_filter(regexp_extract_all(whole, '[0-9a-f]+'), lambda found: len(found) >= 24)) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)
"""

COSINE_GROUPS = """
WITH RECURSIVE usable AS MATERIALIZED (
  SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
  WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    AND len(list_filter(embedding, lambda x: x != 0)) > 0),
links AS (
  SELECT a.vec_id, b.vec_id AS other FROM usable a, usable b
  WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95),
reached AS (
  SELECT vec_id, vec_id AS other FROM embeddings
  UNION SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reached GROUP BY vec_id
"""
