WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT
        source,
        sum(size) AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized
    GROUP BY source
), levels AS (
    -- The words per unit of weight, if just the sources that fill up before this one are capped.
    SELECT *, (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER filling - source_size))
        / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS level
    FROM sources
    WINDOW filling AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
), targets AS (
    SELECT source, source_size, least(2 * source_size, weight * max(level) OVER ()) AS target FROM levels
)
SELECT doc_id, size, source_size, CAST(target AS DOUBLE) AS target
FROM sized JOIN targets ON sized.source IS NOT DISTINCT FROM targets.source
