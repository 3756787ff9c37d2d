WITH texts AS (
    SELECT row_number() OVER () AS number, *
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)
),
terms AS MATERIALIZED (
    SELECT number, id, is_item, term, count(*) AS tf, (sum(count(*)) OVER (PARTITION BY number))::BIGINT AS n
    FROM (
        SELECT * EXCLUDE (text),
               unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                         '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts
    )
    GROUP BY number, id, is_item, term
),
corpus AS (SELECT count(DISTINCT number) AS n_docs, sum(tf)::BIGINT AS n_terms FROM terms WHERE NOT is_item),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM terms, corpus WHERE NOT is_item GROUP BY term, n_docs
),
scores AS (
    SELECT i.number AS item, i.id AS item_id, d.id AS doc_id,
           sum(i.tf * w * (1000000000 * d.tf // (1000 * d.tf + 12 * (75 + 25 * d.n * n_docs // n_terms))))::BIGINT
               AS score
    FROM terms i JOIN terms d USING (term) JOIN weights USING (term), corpus
    WHERE i.is_item AND NOT d.is_item
    GROUP BY i.number, i.id, d.number, d.id
)
SELECT item_id, (row_number() OVER (PARTITION BY item ORDER BY score DESC, doc_id NULLS LAST))::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
