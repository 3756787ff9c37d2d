WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
           )), '[^\x20\x09]+') AS words
    FROM documents
),
starts AS (SELECT lang, unnest([words[place:place + 3] FOR place IN range(1, len(words) + 1)]) AS ahead FROM pieces),
counts AS (
    SELECT lang, ahead[:size] AS words, count(*) AS f
    FROM starts, range(1, 5) sizes(size) WHERE size <= len(ahead) GROUP BY ALL HAVING f >= 30
),
inside AS (
    SELECT lang, words[head:tail] AS words, max(f) AS longer
    FROM counts, range(1, 5) heads(head), range(1, 5) tails(tail)
    WHERE head < tail AND tail <= len(words) AND tail - head + 1 < len(words) GROUP BY ALL
),
weakest AS (
    SELECT c.lang, c.words, c.f AS a, x.f AS l, y.f AS r, (2000000::HUGEINT * c.f // (x.f + y.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) c
    JOIN counts x ON x.lang = c.lang AND x.words = c.words[:k]
    JOIN counts y ON y.lang = c.lang AND y.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(words, ' ')) AS rank,
       array_to_string(words, ' ') AS phrase, a, l, r, n, score
FROM weakest LEFT JOIN inside USING (lang, words)
JOIN (SELECT lang, count(*) AS n FROM starts GROUP BY lang) USING (lang)
WHERE 100 * coalesce(longer, 0) < 80 * a
QUALIFY rank <= 2000
