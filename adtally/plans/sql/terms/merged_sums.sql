sum(isshowsum)::BIGINT AS isshowsum,
sum(isclicksum)::BIGINT AS isclicksum,
sum(istakebidsum)::BIGINT AS istakebidsum,
sum(issuccessbidsum)::BIGINT AS issuccessbidsum,
sum(paymentsum) AS paymentsum,
sum(costsum) AS costsum,
sum(independentaudiencesum)::BIGINT AS independentaudiencesum,
sum(independentaudienceclickaudiencesum)::BIGINT AS independentaudienceclickaudiencesum
