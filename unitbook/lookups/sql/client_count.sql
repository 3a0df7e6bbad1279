SELECT count(DISTINCT client_code) AS clients FROM investors
