SELECT provider, adspacetype, list(win_price ORDER BY win_price) AS prices
FROM archive
WHERE won AND win_price > 0
GROUP BY ALL
