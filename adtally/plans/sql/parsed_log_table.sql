SELECT file_name, line_no, $field_names,
       shown::INTEGER AS isshow, clicked::INTEGER AS isclick,
       bid::INTEGER AS istakebid, won::INTEGER AS issuccessbid, reqdate, reqhour,
       audience_show::INTEGER AS independentaudience,
       audience_click::INTEGER AS independentaudienceclickaudience, payment, cost,
       (turn = 1 AND show_key NOT IN (SELECT row_key FROM audience_keys))::INTEGER AS newaudience,
       (turn = 1 AND click_key NOT IN (SELECT row_key FROM audience_keys))::INTEGER AS newclickaudience
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY show_key
        ORDER BY requestdate = '', requestdate, sessionid, line, file_name, line_no) AS turn
    FROM pending
)
