SELECT field_name, field_value, count(*) AS records,
       (sum(count(*)) OVER (PARTITION BY field_name))::BIGINT AS field_total
FROM (SELECT unnest(['ip', 'uuid', 'appid']) AS field_name, unnest([ip, uuid, appid]) AS field_value
      FROM archive)
WHERE field_value <> ''
GROUP BY field_name, field_value
