SELECT count(*) AS investors,
       count(*) FILTER (trim(mobile, ' ') <> '') AS with_mobile,
       count(*) FILTER (trim(email, ' ') <> '') AS with_email
FROM investors
