count(*) FILTER (shown) AS isshowsum,
count(*) FILTER (clicked) AS isclicksum,
count(*) FILTER (bid) AS istakebidsum,
count(*) FILTER (won) AS issuccessbidsum,
sum(payment) AS paymentsum,
sum(cost) AS costsum,
count(*) FILTER (audience_show) AS independentaudiencesum,
count(*) FILTER (audience_click) AS independentaudienceclickaudiencesum
