-- Station fields decoded from the JSON value j (obj: j is an object), by the decoding rules.
       CASE WHEN obj THEN
         CASE json_type(j, '$.duedate')
           WHEN 'UBIGINT' THEN to_timestamp(CAST(j ->> '$.duedate' AS BIGINT)) AT TIME ZONE 'UTC'
           WHEN 'BIGINT' THEN to_timestamp(CAST(j ->> '$.duedate' AS BIGINT)) AT TIME ZONE 'UTC'
           WHEN 'VARCHAR' THEN
             CASE
               WHEN regexp_full_match(j ->> '$.duedate', '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 THEN try_strptime(j ->> '$.duedate', '%Y-%m-%d')
               WHEN regexp_full_match(j ->> '$.duedate',
                      '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
                 THEN TRY_CAST(j ->> '$.duedate' AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
             END
         END
       END AS duedate,
       CASE WHEN obj THEN
         CASE json_type(j, '$.stationcode')
           WHEN 'VARCHAR' THEN j ->> '$.stationcode'
           WHEN 'NULL' THEN NULL
           ELSE CAST(json_extract(j, '$.stationcode') AS VARCHAR)
         END
       END AS stationcode,
       CASE WHEN obj AND json_type(j, '$.numbikesavailable') IN ('UBIGINT', 'BIGINT')
                 AND TRY_CAST(j ->> '$.numbikesavailable' AS BIGINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(j ->> '$.numbikesavailable' AS INTEGER) END AS numbikesavailable,
       CASE WHEN obj AND json_type(j, '$.numdocksavailable') IN ('UBIGINT', 'BIGINT')
                 AND TRY_CAST(j ->> '$.numdocksavailable' AS BIGINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(j ->> '$.numdocksavailable' AS INTEGER) END AS numdocksavailable,
       CASE WHEN obj AND json_type(j, '$.capacity') IN ('UBIGINT', 'BIGINT')
                 AND TRY_CAST(j ->> '$.capacity' AS BIGINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(j ->> '$.capacity' AS INTEGER) END AS capacity,
       CASE WHEN obj THEN
         CASE json_type(j, '$.nom_arrondissement_communes')
           WHEN 'VARCHAR' THEN j ->> '$.nom_arrondissement_communes'
           WHEN 'NULL' THEN NULL
           ELSE CAST(json_extract(j, '$.nom_arrondissement_communes') AS VARCHAR)
         END
       END AS nom_arrondissement_communes,
       CASE WHEN obj AND json_type(j, '$.mechanical') IN ('UBIGINT', 'BIGINT')
                 AND TRY_CAST(j ->> '$.mechanical' AS BIGINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(j ->> '$.mechanical' AS INTEGER) END AS mechanical,
       CASE WHEN obj AND json_type(j, '$.ebike') IN ('UBIGINT', 'BIGINT')
                 AND TRY_CAST(j ->> '$.ebike' AS BIGINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(j ->> '$.ebike' AS INTEGER) END AS ebike,
       CASE WHEN obj THEN
         CASE json_type(j, '$.name') WHEN 'VARCHAR' THEN j ->> '$.name' WHEN 'NULL' THEN NULL
           ELSE CAST(json_extract(j, '$.name') AS VARCHAR) END
       END AS name,
       CASE WHEN obj THEN
         CASE json_type(j, '$.is_installed') WHEN 'VARCHAR' THEN j ->> '$.is_installed' WHEN 'NULL' THEN NULL
           ELSE CAST(json_extract(j, '$.is_installed') AS VARCHAR) END
       END AS is_installed,
       CASE WHEN obj THEN
         CASE json_type(j, '$.is_renting') WHEN 'VARCHAR' THEN j ->> '$.is_renting' WHEN 'NULL' THEN NULL
           ELSE CAST(json_extract(j, '$.is_renting') AS VARCHAR) END
       END AS is_renting,
       CASE WHEN obj THEN
         CASE json_type(j, '$.is_returning') WHEN 'VARCHAR' THEN j ->> '$.is_returning' WHEN 'NULL' THEN NULL
           ELSE CAST(json_extract(j, '$.is_returning') AS VARCHAR) END
       END AS is_returning
