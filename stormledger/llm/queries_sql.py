"""DuckDB SQL equivalents of the corpus queries that can be expressed in plain SQL."""

BENCHMARK_DECONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id AS id, false AS is_item, text FROM documents UNION ALL SELECT item_id, true, text FROM benchmark
),
normalised AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
sizes AS (SELECT DISTINCT least(len(words), 10) AS size FROM normalised WHERE is_item AND len(words) > 0),
windows AS (
    SELECT id, is_item, size, unnest(range(len(words) - size + 1)) AS start,
           unnest([array_to_string(words[n + 1:n + size], ' ') FOR n IN range(len(words) - size + 1)]) AS phrase
    FROM normalised, sizes WHERE NOT is_item OR size = least(len(words), 10)
),
hit_words AS (
    SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.start, doc.start + doc.size)) AS word
    FROM windows doc JOIN windows item USING (phrase) WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM normalised WHERE NOT is_item) LEFT JOIN hit_words USING (id)
GROUP BY id, n_words"""

SUBSTRING_DEDUP = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT *, if(count(*) OVER ahead = 35, array_to_string(list(word) OVER ahead, ' '), NULL) AS phrase FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
counted AS (SELECT *, count(phrase) OVER (PARTITION BY phrase) > 1 AS is_repeated FROM windows),
judged AS (
    SELECT *, bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS is_removed
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

EXACT_NEAREST_NEIGHBOURS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_cosine_similarity(q.v, c.v) AS score
    FROM usable q JOIN usable c ON len(q.v) = len(c.v) AND q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5"""


def _kmeans_iteration_sql(number: int) -> str:
    return f"""
assigned_{number} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance
    FROM components JOIN centroids_{number} USING (place) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
),
centroids_{number + 1} AS MATERIALIZED (
    SELECT cluster, place, coalesce((total - (total % n + n) % n) // n, c)::BIGINT AS c
    FROM centroids_{number} LEFT JOIN (
        SELECT cluster, place, sum(x) AS total, count(*) AS n
        FROM assigned_{number} JOIN components USING (vec_id) GROUP BY ALL
    ) USING (cluster, place)
),"""


CENTROID_CLUSTERING = f"""
WITH kept AS (
    SELECT * FROM embeddings
    WHERE len(embedding) = 64 AND list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
),
components AS MATERIALIZED (
    SELECT vec_id, unnest(range(64)) AS place, floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS x FROM kept
),
seeds AS (SELECT vec_id, row_number() OVER (ORDER BY sha256('3:' || vec_id))::INT - 1 AS cluster FROM kept),
centroids_0 AS (SELECT cluster, place, x AS c FROM seeds JOIN components USING (vec_id) WHERE cluster < 8),
{"".join(map(_kmeans_iteration_sql, range(11)))}
digests AS (SELECT cluster, sha256(string_agg(c, ',' ORDER BY place)) AS centroid_sha256 FROM centroids_10 GROUP BY 1)
SELECT vec_id, cluster, distance, sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
       sum(distance) OVER ()::BIGINT AS inertia, centroid_sha256
FROM assigned_10 JOIN digests USING (cluster)"""

# DuckDB has no CRC-32 function, so it is computed bit by bit; 3988292384 is the reflected polynomial.
TARGET_RESAMPLING = r"""
WITH texts AS (
    SELECT doc_id, false AS is_target, text FROM documents UNION ALL SELECT NULL, true, text FROM benchmark
),
split AS MATERIALIZED (
    SELECT doc_id, is_target, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
pairs AS (SELECT doc_id, is_target, unnest(words) AS word, unnest(words[2:]) AS next_word FROM split),
features AS MATERIALIZED (
    FROM (SELECT doc_id, is_target, unnest([word, word || ' ' || next_word]) AS feature FROM pairs)
    WHERE feature IS NOT NULL
),
hashed AS MATERIALIZED (
    SELECT feature, xor(4294967295, list_reduce(
        [4294967295] || [get_bit(bits, xor(n, 7)::INT)::BIGINT FOR n IN range(bit_length(bits))],
        lambda crc, next_bit: xor(crc >> 1, (xor(crc, next_bit) & 1) * 3988292384)
    )) % 10000 AS bucket
    FROM (SELECT DISTINCT feature, encode(feature)::BIT AS bits FROM features)
),
counts AS (
    SELECT bucket, count_if(is_target)::DOUBLE AS t, count_if(NOT is_target)::DOUBLE AS s
    FROM features JOIN hashed USING (feature) GROUP BY bucket
),
gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
),
weights AS (
    SELECT doc_id, count(*) AS n, floor(sum(gain) / count(*))::BIGINT AS mean_gain
    FROM features JOIN hashed USING (feature) JOIN gains USING (bucket) WHERE NOT is_target GROUP BY doc_id
),
scored AS (
    SELECT doc_id, len(words) >= 20 AS is_eligible, coalesce(n, 0) AS n_features, coalesce(mean_gain, 0) AS weight,
           (('0x' || sha256('7:' || doc_id)[:8])::BIGINT::DOUBLE + 0.5) / 4294967296 AS uniform,
           weight + floor(-1000 * ln(-ln(uniform)))::BIGINT AS score
    FROM split LEFT JOIN weights USING (doc_id) WHERE NOT is_target
),
ranked AS (SELECT *, row_number() OVER (ORDER BY is_eligible DESC, score DESC, doc_id) AS place FROM scored)
SELECT doc_id, n_features, weight, score, if(place <= 25 * count_if(is_eligible) OVER () // 100, place, NULL) AS rank
FROM ranked"""
