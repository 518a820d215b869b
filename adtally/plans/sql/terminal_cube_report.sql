SELECT ispid, networkmannerid, client, devicetype, $delivery
FROM archive
GROUP BY CUBE (ispid, networkmannerid, client, devicetype)
