SELECT (SELECT count(*) FROM investors) AS investors,
       (SELECT count(*) FROM accounts) AS accounts,
       (SELECT count(*) FROM unit_orders) AS unit_orders,
       (SELECT count(*) FROM unit_stock) AS unit_stock,
       (SELECT count(*) FROM cash_txns) AS cash_txns,
       (SELECT count(*) FROM navs) AS navs,
       (SELECT count(*) FROM funds) AS funds,
       (SELECT count(*) FROM managers) AS managers,
       (SELECT count(*) FROM occupations) AS occupations,
       (SELECT count(*) FROM business_days) AS business_days
