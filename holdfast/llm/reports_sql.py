"""DuckDB queries for the corpus reports that can be expressed in SQL."""

_SPACE = r"[\x20\x09-\x0D]"
_NOT_SPACE = r"[^\x20\x09-\x0D]"
_TEXTS = "texts AS (SELECT doc_id, coalesce(text, '') AS text, source FROM documents)"

COPY_GROUPS = f"""
WITH {_TEXTS}, stripped AS (SELECT *, regexp_replace(text, '{_SPACE}', '', 'g') AS bare FROM texts)
SELECT doc_id, first(doc_id) OVER (PARTITION BY bare ORDER BY length(text) DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size, doc_id = keep_id AS kept, sha256(bare) AS text_sha256
FROM stripped"""

SHINGLE_COMPONENTS = f"""
WITH RECURSIVE {_TEXTS},
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{_NOT_SPACE}+') AS words
    FROM texts),
shingles AS MATERIALIZED (
    SELECT doc_id, unnest(list_distinct(
        [array_to_string(words[i : i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))])) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id AS own, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT own, other FROM pairs JOIN sizes a ON a.doc_id = own JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)),
reached(doc_id, own) AS (
    SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, other FROM reached JOIN links USING (own))
SELECT doc_id, n_shingles, min(own) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL"""

QUALITY_VERDICTS = f"""
WITH {_TEXTS},
parted AS MATERIALIZED (
    SELECT doc_id, text, regexp_extract_all(text, '{_NOT_SPACE}+') AS words,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '{_NOT_SPACE}')] AS worded_lines
    FROM texts),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
           unnest([array_to_string(words[i : i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS content
    FROM parted),
repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1), range(3) AS steps(step)
    GROUP BY doc_id),
lines AS (
    SELECT doc_id, source, md5(text) AS content,
           unnest([trim(regexp_replace(regexp_replace(lower(raw), '{_SPACE}+', ' ', 'g'), '[0-9]+', '0', 'g'), ' ')
                   FOR raw IN string_split(text, chr(10))]) AS line
    FROM texts),
counted AS (
    SELECT doc_id, line, count(DISTINCT content) OVER (PARTITION BY source, line) AS holders,
           line <> '' AND holders > 5 AND 100 * holders > count(DISTINCT content) OVER (PARTITION BY source) AS removed
    FROM lines),
cleaned AS (
    SELECT doc_id, 2 * sum(if(removed, 0, length(line))) < sum(length(line)) AS depleted,
           count(*) FILTER (removed) AS n_removed_lines
    FROM counted GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '{_SPACE}', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(worded_lines) - len(list_distinct(worded_lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, NOT (base_failed OR depleted) AS kept,
       depleted, n_removed_lines
FROM parted LEFT JOIN repeated USING (doc_id) JOIN cleaned USING (doc_id)"""
