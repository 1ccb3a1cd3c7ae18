"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

import string

_TERMS_SQL = (
    f"regexp_extract_all(translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}'),"
    r" '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"
)

BEST_MATCHES = f"""
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM documents),
counts AS MATERIALIZED (
    SELECT row_no, doc_id, term, count(*) AS tf
    FROM (SELECT row_no, doc_id, unnest({_TERMS_SQL}) AS term FROM numbered) GROUP BY ALL),
lengths AS (SELECT row_no, sum(tf) AS own_terms FROM counts GROUP BY ALL),
corpus AS (SELECT count(*) AS all_documents, sum(own_terms) AS all_terms FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * all_documents + 2) / (2 * df + 1)))::BIGINT AS weight
    FROM (SELECT term, count(*) AS df FROM counts GROUP BY ALL), corpus),
norms AS (
    SELECT row_no, 50 + 50 * own_terms * all_documents // all_terms AS m FROM lengths, corpus),
asked AS (SELECT DISTINCT item_id, unnest({_TERMS_SQL}) AS term FROM benchmark),
scores AS (
    SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (row_no)
    GROUP BY item_id, row_no, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 AND doc_id IS NOT NULL QUALIFY rank <= 50"""

# The {embeddings} placeholder takes a table name or a subquery.
TRAINING_TRIPLES_TEMPLATE = """
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id, label,
           [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM {embeddings}
    WHERE vec_id IS NOT NULL AND label IS NOT NULL
      AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS MATERIALIZED (
    SELECT a.row_no AS anchor_no, a.vec_id AS anchor_id, b.row_no, b.vec_id,
           a.label = b.label AS own_label, list_inner_product(a.vector, b.vector)::BIGINT AS score
    FROM vectors a, vectors b WHERE a.vec_id % 100 = 0),
positives AS (
    FROM scores WHERE own_label AND vec_id <> anchor_id
    QUALIFY row_number() OVER (PARTITION BY anchor_no ORDER BY score DESC, vec_id) <= 5)
SELECT p.anchor_id, p.vec_id AS positive_id,
       row_number() OVER (
           PARTITION BY anchor_no, p.row_no ORDER BY n.score DESC, n.vec_id)::INT AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_no)
WHERE NOT n.own_label AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score
QUALIFY rank <= 10"""
TRAINING_TRIPLES = TRAINING_TRIPLES_TEMPLATE.format(embeddings="embeddings")
