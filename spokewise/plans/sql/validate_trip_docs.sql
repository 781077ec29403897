SELECT source_file, line_no,
       CASE WHEN reason IS NULL THEN 'ok' ELSE 'quarantined' END AS status,
       reason
FROM (
    SELECT source_file, line_no,
        CASE
            WHEN coalesce(json_type(j), '') <> 'OBJECT' THEN 'not_json'
            WHEN NOT coalesce(
                regexp_full_match(j ->> '$.STARTTIME', '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?')
                AND TRY_CAST(j ->> '$.STARTTIME' AS TIMESTAMP) IS NOT NULL, false) THEN 'bad_starttime'
            WHEN NOT coalesce(
                regexp_full_match(j ->> '$.START_STATION_ID', '-?[0-9]+')
                AND TRY_CAST(j ->> '$.START_STATION_ID' AS BIGINT) IS NOT NULL
                AND regexp_full_match(j ->> '$.END_STATION_ID', '-?[0-9]+')
                AND TRY_CAST(j ->> '$.END_STATION_ID' AS BIGINT) IS NOT NULL, false) THEN 'bad_station'
        END AS reason
    FROM (SELECT source_file, line_no, doc,
                 CASE WHEN coalesce(json_valid(doc), false) THEN doc END AS j
          FROM lines))
