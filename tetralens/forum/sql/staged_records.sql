-- Every record of the delimited feeds.
-- In a layout, i is an integer, s text, d a date, t a timestamp.
WITH layouts (feed, sep, types) AS (
    VALUES
        ('badges', ',', 'iisti'),
        ('post_history', ',', 'iiitiss'),
        ('post_links', ',', 'itiii'),
        ('posts', ',', 'iitiissiittsiiiit'),
        ('tags', chr(9), 'isiii'),
        ('users', ',', 'issittiiii'),
        ('votes', '|', 'iiid')
),
lines AS (
    SELECT path, feed, sep, types, line_no, regexp_replace(line, '\r?\n$', '') AS raw
    FROM stage_files
    JOIN layouts ON starts_with(path, feed || '/'),
    unnest(regexp_extract_all(
        regexp_replace(content, '^[^\n]*', ''),
        replace('(?:"(?:[^"]|"")*"?)?[^S\n]*(?:[S](?:"(?:[^"]|"")*"?)?[^S\n]*)*\n?', 'S', sep)
    )) WITH ORDINALITY AS cut (line, line_no)
),
records AS (
    SELECT
        path, feed, types,
        row_number() OVER (PARTITION BY path ORDER BY line_no) AS record_no,
        replace('("(?:[^"]|"")*"|[^"S][^S]*|)[S]', 'S', sep) AS field_pattern,
        regexp_full_match(raw || sep, '(?:' || field_pattern || ')*') AS well_quoted,
        list_transform(
            regexp_extract_all(raw || sep, field_pattern, 1),
            lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
        ) AS f
    FROM lines
    WHERE raw != ''
),
checked AS (
    SELECT
        *,
        well_quoted AND len(f) = len(types) AS well_shaped,
        list_position(list_transform(f, lambda x, i: x IS NULL OR CASE types[i]
            WHEN 'i' THEN regexp_full_match(x, '-?\d+') AND try_cast(x AS BIGINT) IS NOT NULL
            WHEN 'd' THEN regexp_full_match(x, '\d{4}-\d\d-\d\d')
                AND try_cast(x AS DATE) IS NOT NULL
            WHEN 't' THEN
                regexp_full_match(x, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
                AND try_cast(x AS TIMESTAMP) IS NOT NULL
            ELSE true
        END), false) AS misfit
    FROM records
)
SELECT
    path, feed, record_no, f,
    CASE WHEN NOT well_shaped THEN 'bad_shape' WHEN misfit > 0 THEN 'bad_value' END AS reason,
    CASE WHEN well_shaped THEN misfit END AS field_no
FROM checked
