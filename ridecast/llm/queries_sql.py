"""DuckDB equivalents of the :mod:`ridecast.llm.queries` expressible in plain SQL. Intended for small tables."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_ASCII = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

SUBSTRING_DEDUP = f"""
WITH split AS (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents),
tokens AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS content, count(*) OVER ahead = 20 AS whole
    FROM tokens WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
repeats AS (
    SELECT *, whole AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS repeated FROM windows
),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS.format(_LOWER_ASCII)} AS words FROM documents),
tokens AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM tokens
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id AS here, b.doc_id AS there FROM sized a JOIN sized b USING (shingle)
    GROUP BY here, there, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, there FROM reached JOIN links ON other = here
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
),
hashed AS (SELECT *, unhex(sha1(payload))::BIT::VARCHAR AS bits FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[first:first + 4])::INT + 1] FOR first IN range(1, 160, 5)], ''
    ) AS payload_digest,
    if(page_id = response, 'response', 'revisit') AS record_type, nullif(response, page_id) AS refers_to
FROM hashed
"""

TOP_COLLOCATIONS = rf"""
WITH split AS (SELECT lang, unnest(regexp_split_to_array({_LOWER_ASCII}, '[.,;:!?\x0A-\x0D]')) AS piece FROM documents),
pieces AS (SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM split),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
places AS (SELECT *, generate_subscripts(words, 1) AS place FROM pieces),
counts AS MATERIALIZED (
    SELECT lang, array_to_string(words[place:place + size - 1], ' ') AS phrase, size, count(*) AS f
    FROM places JOIN range(1, 6) sizes(size) ON place + size - 1 <= len(words) GROUP BY ALL HAVING f >= 100
),
cuts AS (
    SELECT *, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS k FROM counts own
    WHERE NOT EXISTS (
        FROM counts longer WHERE longer.lang = own.lang AND longer.size > own.size AND longer.f >= own.f
            AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ')
    )
),
weakest AS (
    SELECT cuts.lang, cuts.phrase, cuts.f AS a, head.f AS l, rest.f AS r, n,
        (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts JOIN totals USING (lang)
    JOIN counts head ON head.lang = cuts.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN counts rest ON rest.lang = cuts.lang AND rest.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE lang
FROM weakest QUALIFY rank <= 2000
"""
