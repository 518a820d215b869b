SELECT kind, row_key, min(arrived_at) AS first_arrived_at
FROM (SELECT unnest(['show', 'click']) AS kind, unnest([show_key, click_key]) AS row_key, arrived_at
      FROM messages)
ANTI JOIN audience_keys USING (row_key)
GROUP BY ALL
