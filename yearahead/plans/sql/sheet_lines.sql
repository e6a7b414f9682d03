WITH lines AS (
    SELECT
        *,
        [trim(cell, ' ' || chr(13)) FOR cell IN string_split(line_text, ',')] AS cells
    FROM (SELECT DISTINCT * FROM return_sheets)
)
SELECT
    line.sheet_id,
    line.line_no,
    head.cells[2:] AS stocks,
    line.cells[2:] AS texts,
    [
        CASE
            WHEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE)
        END
        FOR cell IN line.cells[2:]
    ] AS rets,
    try_cast(regexp_extract(line.cells[1], '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS line_date,
    CASE
        WHEN head.line_text IS NULL THEN 'no_header'
        WHEN line.line_no = 1 THEN 'header'
        WHEN coalesce(trim(line.line_text, ' ' || chr(13)), '') = '' THEN 'blank'
        WHEN len(line.cells) <> len(head.cells) THEN 'bad_width'
        WHEN line_date IS NULL OR year(line_date) < 1 THEN 'bad_date'
        ELSE 'good'
    END AS verdict
FROM lines AS line
LEFT JOIN lines AS head ON head.sheet_id = line.sheet_id AND head.line_no = 1
