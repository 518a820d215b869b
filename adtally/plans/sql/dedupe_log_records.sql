SELECT min(record_id) AS record_id, sessionid, advertisersid, count(*) AS copies,
       (count(*) - 1) * min(cost) AS excess_cost
FROM archive
GROUP BY $field_names
