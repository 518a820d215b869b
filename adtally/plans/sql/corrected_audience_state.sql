SELECT concat_ws(',', if(audience_show, 'show', 'click'), advertisersid, adorderid, adcreativeid, uuid)
           AS row_key,
       min(ts) AS written_at
FROM archive
WHERE audience_show OR audience_click
GROUP BY ALL
