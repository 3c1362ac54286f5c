-- Weather fields decoded from the JSON value j (obj: j is an object), by the decoding rules.
       CASE WHEN obj THEN
         CASE json_type(j, '$.date')
           WHEN 'UBIGINT' THEN to_timestamp(CAST(j ->> '$.date' AS BIGINT)) AT TIME ZONE 'UTC'
           WHEN 'BIGINT' THEN to_timestamp(CAST(j ->> '$.date' AS BIGINT)) AT TIME ZONE 'UTC'
           WHEN 'VARCHAR' THEN
             CASE
               WHEN regexp_full_match(j ->> '$.date', '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 THEN try_strptime(j ->> '$.date', '%Y-%m-%d')
               WHEN regexp_full_match(j ->> '$.date',
                      '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
                 THEN TRY_CAST(j ->> '$.date' AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
             END
         END
       END AS date,
       CASE WHEN obj THEN
         CASE json_type(j, '$.hour_data')
           WHEN 'VARCHAR' THEN j ->> '$.hour_data'
           WHEN 'NULL' THEN NULL
           ELSE CAST(json_extract(j, '$.hour_data') AS VARCHAR)
         END
       END AS hour_data,
       CASE WHEN obj AND json_type(j, '$.temperature') IN ('UBIGINT', 'BIGINT')
                 AND TRY_CAST(j ->> '$.temperature' AS BIGINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(j ->> '$.temperature' AS INTEGER) END AS temperature,
       CASE WHEN obj AND json_type(j, '$.wind') IN ('UBIGINT', 'BIGINT')
                 AND TRY_CAST(j ->> '$.wind' AS BIGINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(j ->> '$.wind' AS INTEGER) END AS wind